"""Data sources and sinks: input tables, interchange files, output tables and scratch storage."""
