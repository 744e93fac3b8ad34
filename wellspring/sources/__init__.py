"""Reading, snapshotting and writing the survey and project tables."""

from wellspring.sources.tables import Survey, read_table, snapshot, write_table

__all__ = ["Survey", "read_table", "snapshot", "write_table"]
