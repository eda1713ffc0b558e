"""Streaming jobs.

Each job reads an input table as a file stream and incrementally updates a table under ``output_dir``.
When restarted with the same ``output_dir``, it resumes from its checkpoint. Readings can arrive months late
and must still be included, so no job sets a watermark. ``sql/`` has DuckDB reference queries for the final tables.
"""
