"""Model persistence, so that new data can be scored without retraining."""

from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import SparkSession

from tickbook.sources import files


@dataclass(frozen=True)
class SavedModel:
    """Base class for small models whose parameters are stored in a single JSON file."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        files.publish_json(spark, path, asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(**files.read_json(spark, path))
