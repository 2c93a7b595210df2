"""Readers and writers: raw input tables, raw page bodies, HTTP pages, table sinks."""
