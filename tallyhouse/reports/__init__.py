"""Business reports. Each takes a ``Star``, so it runs on both derived and stored star schemas."""
