"""Data sources and sinks: input tables, delivered files, feeds and the store."""
