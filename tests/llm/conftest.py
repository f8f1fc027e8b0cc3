"""Spark configuration for the corpus tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(configure) -> None:
    """Use enough partitions to exercise partition boundaries without one Python task per row."""
    configure("spark.sql.shuffle.partitions", 3)
