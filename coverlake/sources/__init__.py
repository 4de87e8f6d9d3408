"""Readers and writers: declared-schema tables, raw CSV feeds, report sinks and run state."""
