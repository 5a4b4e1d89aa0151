"""Build and maintain a table of non-overlapping trips from raw bike-share exports."""

__version__ = "0.1.0"
