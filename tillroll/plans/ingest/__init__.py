"""Ingest source files into typed tables."""
