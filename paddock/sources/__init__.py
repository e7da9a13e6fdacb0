"""Stored tables, season pruning and named views."""

from paddock.sources.tables import Source, prune, read_table, union_layouts, view

__all__ = ["Source", "prune", "read_table", "union_layouts", "view"]
