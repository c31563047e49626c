"""Write to different tables concurrently, so small jobs use the cores a large job leaves idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from tickbook.sources.writing import write_settings


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps and return their results. Errors are raised after all steps finish."""
    # Settings are session-wide, so apply them here to stop one step from resetting another's.
    with write_settings(spark), ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
