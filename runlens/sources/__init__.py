"""Readers and writers: export files, the staging table, the statistics table."""
