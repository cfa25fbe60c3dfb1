"""Reusable DataFrame transformations for queries and jobs."""
