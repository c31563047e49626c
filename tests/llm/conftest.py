"""Fixtures for the corpus tests."""

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tickbook.session import session_settings


@pytest.fixture(params=["10m", "-1"], ids=["broadcast", "shuffled"])
def either_join(request: pytest.FixtureRequest, spark: SparkSession) -> Iterator[None]:
    """Run a test with automatic broadcast joins enabled, and again with them disabled."""
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": request.param}
    ):
        yield
