"""Readers for input directories, and parsers that convert raw text into typed rows.

Parsers never drop malformed rows. They record the error in a `problem` column and retain the raw
text for those rows only, so that a job can quarantine them.
"""
