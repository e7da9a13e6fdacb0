"""Writers: partitioned Parquet and CSV, and Arrow IPC export."""

from paddock.sinks.arrow import export_arrow

__all__ = ["export_arrow"]
