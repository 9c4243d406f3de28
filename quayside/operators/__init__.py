"""Reusable DataFrame transformations for the jobs and queries."""
