"""Readers and writers: stored tables, API documents, landing files and sinks."""
