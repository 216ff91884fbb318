"""Sinks: catalog tables (append, atomic replace, keyed merge) and text files."""
