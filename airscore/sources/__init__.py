"""Table sources and sinks."""

from airscore.sources.tables import read_feed_lines, read_readings, read_saved_models, read_table

__all__ = ["read_feed_lines", "read_readings", "read_saved_models", "read_table"]
