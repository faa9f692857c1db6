"""Readers for the event tables, landed text files and topic records."""
