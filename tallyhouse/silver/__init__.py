"""The silver layer: raw feeds cleaned with profile-specific rules."""
