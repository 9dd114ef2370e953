"""Writers: single headed delimited files, per-key outputs and versioned tables.

Every writer stages its output under a fresh folder and publishes it only
after Spark's job commit succeeds: a single file is moved over the target in
one atomic rename, per-key outputs use Spark's dynamic partition overwrite
(only the keys present in the run are replaced), and versioned tables commit
by swapping a pointer file that lists the folder of each part. Nothing the caller named is deleted; a staging
folder is removed only by the run that created it.
"""

from meterflow.sinks.files import (
    current_parts,
    exists,
    is_folder,
    publish_version,
    read_version,
    remove_own,
    replace_parts,
    write_per_key,
    write_single_delimited,
)

__all__ = [
    "current_parts",
    "exists",
    "is_folder",
    "publish_version",
    "read_version",
    "remove_own",
    "replace_parts",
    "write_per_key",
    "write_single_delimited",
]
