"""Readers and writers: table scans, raw line parsers and text sinks."""
