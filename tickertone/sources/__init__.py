"""Data sources and sinks: directories, the warehouse, raw files and databases."""
