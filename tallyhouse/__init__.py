"""Tallyhouse: a Spark sales warehouse, from raw CRM/ERP extracts to a star schema and reports."""
