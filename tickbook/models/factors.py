"""Principal component analysis (PCA) of changes in the volatility term structure."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.conventions import EXPIRY_CYCLE
from tickbook.functions.clock import local_day
from tickbook.functions.numeric import is_positive
from tickbook.schema import TICK_KEY

EXPIRIES = 4
MIN_EXPLAINED_VARIANCE_RATIO = 1e-6
FACTOR_SCHEMA = """
    factor int, expiry_index int, loading double, variance double, share double, moves bigint"""


def term_structure_changes(ticks: DataFrame, expiries: int = EXPIRIES) -> DataFrame:
    """Return tick-to-tick log volatility changes of the front weeklies within each exchange day."""
    point = F.struct("expiry_date", F.ln("volatility").alias("level"))
    curves = (
        ticks.where(
            (F.col("expiry_cycle") == EXPIRY_CYCLE) & is_positive("base_volatility")
        )
        .groupBy(*TICK_KEY, "expiry_date")
        .agg(F.max("base_volatility").alias("volatility"))
        .groupBy(*TICK_KEY)
        .agg(
            F.slice(F.sort_array(F.collect_list(point))["level"], 1, expiries).alias(
                "curve"
            )
        )
        .where(F.size("curve") == expiries)
    )
    previous = F.lag("curve").over(
        Window.partitionBy("fund", local_day()).orderBy("time")
    )
    diff = F.zip_with("curve", "previous", lambda curr, prev: curr - prev).alias("move")
    return (
        curves.withColumn("previous", previous)
        .dropna(subset="previous")
        .select(*TICK_KEY, diff)
    )


def term_structure_factors(ticks: DataFrame, expiries: int = EXPIRIES) -> DataFrame:
    """Return the principal components of the changes by decreasing variance, one row per loading.

    Each component's sign is chosen so that its largest-magnitude loading is positive.
    """
    changes = [F.col("move")[index] for index in range(expiries)]
    covariance = F.array(
        *(F.covar_samp(left, right) for left in changes for right in changes)
    )
    summary = term_structure_changes(ticks, expiries).agg(
        F.count("*").alias("moves"), covariance
    )

    def decompose(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for num_changes, matrix in (
            row for batch in batches for row in batch.to_numpy()
        ):
            variances, vectors = np.linalg.eigh(matrix.reshape(expiries, expiries))
            for factor, column in enumerate(reversed(range(expiries)), start=1):
                variance = variances[column]
                vector = vectors[:, column]
                if variance > MIN_EXPLAINED_VARIANCE_RATIO * variances.sum():
                    yield pd.DataFrame(
                        {
                            "factor": factor,
                            "expiry_index": range(expiries),
                            "loading": vector
                            * np.sign(vector[np.abs(vector).argmax()]),
                            "variance": variance,
                            "share": variance / variances.sum(),
                            "moves": num_changes,
                        }
                    )

    return summary.where(F.col("moves") >= 2).mapInPandas(decompose, FACTOR_SCHEMA)
