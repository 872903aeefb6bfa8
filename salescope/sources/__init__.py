"""Table sources and sinks."""

from salescope.sources.tables import SCHEMAS, FEED_SALE_COLUMNS, load_table

__all__ = ["SCHEMAS", "FEED_SALE_COLUMNS", "load_table"]
