"""Reusable DataFrame transformations for building warehouse jobs."""
