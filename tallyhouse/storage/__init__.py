"""Table storage: scratch space, the layered warehouse and incrementally updated tables."""
