"""Incremental loads that apply new deliveries to stored tables without a full reload."""
