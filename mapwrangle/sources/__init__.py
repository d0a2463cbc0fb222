"""Readers and writers: raw element tables, XML extract files and CSV exports."""
