"""The three processing profiles that a warehouse can apply to its raw data."""

from enum import StrEnum


class Profile(StrEnum):
    """A set of cleaning and modelling rules. Profiles share table names but differ in results."""

    REPAIRING = "a"
    """Deduplicates customers and products, and drops or repairs invalid order lines."""

    MATERIALIZED = "b"
    """Ingests strings, casts without repairs, and stores matched lines with a date dimension."""

    LIGHT = "c"
    """Zero-fills measures, takes their absolute values, keeps all lines, and joins on raw IDs."""
