"""Spark settings for the corpus operator tests."""

import pytest


@pytest.fixture(autouse=True)
def few_partitions(request):
    """Reduce shuffle partitions: the test tables are tiny, and each task in a Python stage costs about 100 ms."""
    if "spark" in request.fixturenames:
        request.getfixturevalue("configure")({"spark.sql.shuffle.partitions": "3"})
