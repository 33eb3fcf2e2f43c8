"""Readers and writers: tables, the schema catalogue, topics and sinks."""
