"""Data sources and sinks: input files, scratch tables and job output."""
