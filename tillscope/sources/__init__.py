"""Reading the stored tables and the delivered CSV feed lines."""

from tillscope.sources.tables import read_feed_lines, read_purchases, read_shoppers, read_table

__all__ = ["read_feed_lines", "read_purchases", "read_shoppers", "read_table"]
