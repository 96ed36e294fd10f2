"""Readers for source files and stored tables, and writers for results."""
