"""Readers with declared schemas, curation of raw feeds, and sinks."""
