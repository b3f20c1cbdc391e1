"""Readers and writers: declared-schema tables, CSV reports, survey files."""
