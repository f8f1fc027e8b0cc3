"""Analytics on profile A data: margins, identity resolution, baskets, sketches and ML models."""
