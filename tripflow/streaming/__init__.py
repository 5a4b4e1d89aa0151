"""Structured Streaming jobs. Each takes a stream and a `Store`, and returns the started query.

No job sets a watermark, so late data is never dropped. With `until_idle`, a job processes all
available data and stops; when restarted on the same store, it resumes from its checkpoint.
"""
