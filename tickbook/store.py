"""The tick store: a directory containing the tick table, its rollups and job-specific tables."""

from pyspark.sql import SparkSession

from tickbook.sources import files
from tickbook.sources.history import register_history
from tickbook.sources.layout import TableLayout
from tickbook.sources.table import ChunkTable
from tickbook.tables import MAINTAINED_ROLLUPS, TICKS


class TickStore:
    """A handle to a store's tables. The jobs that use them are in ``plans`` and ``streaming``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._tables: dict[str, ChunkTable] = {}

    @classmethod
    def create(
        cls, spark: SparkSession, path: str, history: str | None = None
    ) -> "TickStore":
        """Create an empty tick table and both rollup tables if they do not already exist.

        ``history`` is the path to historical tick Parquet files, which are registered in place.
        """
        store = cls(spark, path)
        for layout in (TICKS, *(rollup.layout for rollup in MAINTAINED_ROLLUPS)):
            store.table(layout)
        if history is not None:
            register_history(store.ticks, history)
        return store

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "TickStore":
        """Open an existing store. A mistyped path raises instead of creating an empty store."""
        store = cls(spark, path)
        if not files.exists(spark, f"{store.path}/{TICKS.name}"):
            raise FileNotFoundError(f"there is no tick store at {path}")
        return store

    @property
    def ticks(self) -> ChunkTable:
        return self.table(TICKS)

    def table(self, layout: TableLayout) -> ChunkTable:
        """Return a table declared in ``tickbook.tables``, creating it on first use."""
        if layout.name not in self._tables:
            self._tables[layout.name] = ChunkTable(
                self.spark, f"{self.path}/{layout.name}", layout
            )
        return self._tables[layout.name]
