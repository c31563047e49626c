"""Data sources and sinks: input files, stored tables and SQL databases."""
