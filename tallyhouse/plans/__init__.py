"""Warehouse load plans that define each layer's tables and their build order."""
