"""Readers and writers: source tables, CSV feeds, nested order documents, result sinks."""
