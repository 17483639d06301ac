"""Writers: appends with a checked schema, partition replacement, and report tables."""

from bodega.sinks.files import (
    append_table,
    check_target_columns,
    overwrite_partitions,
    overwrite_table,
    replace_partitions,
)

__all__ = ["append_table", "check_target_columns", "overwrite_partitions", "overwrite_table", "replace_partitions"]
