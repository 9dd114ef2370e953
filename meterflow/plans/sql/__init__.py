"""Reference SQL (DuckDB dialect) stating what each query returns.

Each ``NAME.sql`` file holds one query over the stored tables registered as
views under their table names; ``{parsed}`` and ``{holidays}`` mark shared
common table expressions that :func:`load_sql` fills in. The statements are
written independently of the Spark plans (calendar joins instead of array
functions, range joins instead of two-level windows) so tests can compare the
two.
"""

from __future__ import annotations

from importlib import resources

_SHARED = {}


def _shared(name: str) -> str:
    if name not in _SHARED:
        _SHARED[name] = resources.files(__package__).joinpath(f"_{name}.sql").read_text().strip()
    return _SHARED[name]


def load_sql(name: str) -> str:
    """The full statement for query ``name`` with shared expressions filled in."""
    text = resources.files(__package__).joinpath(f"{name}.sql").read_text()
    for part in ("parsed", "holidays", "gaps", "slots", "donors", "monthly", "enriched", "usage", "sales"):
        text = text.replace("{" + part + "}", _shared(part))
    return text


def available() -> list[str]:
    """Names of all queries with reference SQL."""
    return sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__package__).iterdir()
        if p.name.endswith(".sql") and not p.name.startswith("_")
    )
