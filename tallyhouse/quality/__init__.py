"""Data quality jobs: key checks, referential integrity, rejected and repaired rows, profiling."""
