"""Text rules of the usage and sales reports as Column expressions.

These mirror how utility extracts key their rows: a ZIP cut from a free-text
service address, ``yyMM`` month keys, four-character county codes and the
reported period built from year and month text. Each rule keeps the exact
behaviour on odd input (no digit checks, cut rather than reject) because the
reports join on the resulting text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.parsing import parse_mdy_date

# Audit time styles: a 12-hour local style and the ``Date.toString`` style.
AUDIT_TIME_STYLES = {
    "short": "MM/dd/yyyy h:mm:ss a",
    "long": "EEE MMM dd HH:mm:ss zzz yyyy",
}


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def extract_zip(address, token: str = "CA") -> Column:
    """ZIP text from a service address.

    Drops any run of ``token`` at the very end, keeps the text after the last
    remaining ``token`` (the whole text if none), cuts it before the first ``-``
    and trims blanks. Case matters. A null address gives ``''``.
    """
    text = _col(address)
    stripped = F.regexp_replace(text, f"({token})+$", "")
    after = F.substring_index(stripped, token, -1)
    return F.coalesce(F.trim(F.substring_index(after, "-", 1)), F.lit(""))


def year_month(date_text) -> Column:
    """``yyMM`` of a month/day/year text, ``''`` when it does not parse."""
    return F.coalesce(F.date_format(parse_mdy_date(date_text), "yyMM"), F.lit(""))


def is_filled_status(status) -> Column:
    """True when the status text contains an upper-case ``Y`` (filled reading)."""
    return F.coalesce(F.instr(_col(status), "Y") > 0, F.lit(False))


def extrapolated_value(status, kwh) -> Column:
    """The energy of a filled reading, null for observed ones."""
    return F.when(is_filled_status(status), _col(kwh))


def county_code(fips, width: int = 4) -> Column:
    """First ``width`` characters of a FIPS county text (``6037.0`` gives ``6037``)."""
    return F.substring(_col(fips), 1, width)


def pad_month(month) -> Column:
    """Month text left-padded with ``0`` to two characters; longer text is cut to two."""
    return F.lpad(_col(month), 2, "0")


def year_part(year) -> Column:
    """Year text without its first two characters (``2017`` gives ``17``)."""
    return F.substring(_col(year), 3, 1 << 20)


def reported_period(year, month) -> Column:
    """Reported ``yyMM`` period from year and month text, ``''`` if either is null."""
    return F.coalesce(F.concat(year_part(year), pad_month(month)), F.lit(""))


def audit_time(ts, style: str = "short") -> Column:
    """Run time as audit text in one of :data:`AUDIT_TIME_STYLES`."""
    return F.date_format(_col(ts), AUDIT_TIME_STYLES[style])


def format_audit_time(run_ts, style: str = "short") -> str:
    """Driver-side text of a fixed run time (a naive or UTC ``datetime``).

    A job stamps every audit row of a run with the same time, so the text is
    built once and passed as a literal; this keeps it independent of the
    session time zone.
    """
    if style == "short":
        hour = run_ts.hour % 12 or 12
        return f"{run_ts:%m/%d/%Y} {hour}:{run_ts:%M:%S} {'AM' if run_ts.hour < 12 else 'PM'}"
    if style == "long":
        return f"{run_ts:%a %b %d %H:%M:%S} UTC {run_ts:%Y}"
    raise ValueError(f"unknown audit time style {style!r}")
