"""Readers for the input tables, upload parsing and file sinks."""
