"""Readers and writers for the files and tables used by the jobs."""
