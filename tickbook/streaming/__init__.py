"""Structured Streaming jobs that update a store as files arrive.

Each job starts and returns a query. Given a trigger interval ``every``, such as ``"5 minutes"``, it
runs until stopped; otherwise it processes the available data and terminates. Checkpoints are kept
in the store, so a restarted job resumes without losing or duplicating rows.
"""
