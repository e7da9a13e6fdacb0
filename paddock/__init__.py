"""paddock: Spark jobs over student motorsport competition results.

The library turns tables extracted from results documents into cleaned event
tables partitioned by competition and year, exposes them as named views, and
offers composable ``DataFrame -> DataFrame`` operators (filter, select, join,
group, normalize, rank, sort, season-to-season change) plus writers for
Parquet, CSV and Arrow IPC.

Every stored column is text, exactly as extracted and cleaned; operators read
numbers with :func:`paddock.functions.to_number` at the point of use.
"""

from paddock.sources import Source, read_table, view
from paddock.functions import to_number

__all__ = ["Source", "read_table", "view", "to_number"]
