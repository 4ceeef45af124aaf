"""Data sources and sinks: input tables, files and the output store."""
