"""Readers and writers: raw tables, the file archive, and stored stage tables."""
