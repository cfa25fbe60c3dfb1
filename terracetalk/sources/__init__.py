"""Readers for the source tables and for raw lineup files."""
