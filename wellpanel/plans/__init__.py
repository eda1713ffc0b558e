"""Batch jobs.

Every job takes a session and the folder of the input tables, and returns its result. A job that
stores tables also takes ``output_dir``; without one it writes to a new folder in the shared workspace.
``sql/`` states the same results in plain DuckDB SQL, and the tests hold the jobs to it.
"""
