"""Table writers: full overwrite, day-partitioned layout and partition refresh."""

from pedalflow.sinks.writers import (
    materialize_view,
    overwrite_partitions,
    read_back,
    write_partitioned,
    write_snapshot,
    write_table,
)

__all__ = ["materialize_view", "overwrite_partitions", "read_back", "write_partitioned", "write_snapshot", "write_table"]
