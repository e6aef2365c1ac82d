"""Structured Streaming jobs for the invoice feed and segment requests.

Each job starts its queries and returns their :class:`~basketlens.streaming.runner.StreamJob`.
When restarted with the same output directory, it resumes without losing or duplicating rows.
"""
