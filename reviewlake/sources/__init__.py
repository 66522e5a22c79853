"""Readers and writers: the stored review tables, landing tables of raw feed
files, and raw feed files on disk."""
