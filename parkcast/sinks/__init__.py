"""Sinks for job output: tables, documents and reports that are replaced atomically."""
