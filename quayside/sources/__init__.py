"""Readers and writers for the files and tables shared between jobs."""
