"""Readers and writers: tables, CSV landing files, results."""
