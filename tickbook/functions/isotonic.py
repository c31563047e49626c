"""Least-squares isotonic regression of an array column."""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def pool_adjacent_violators(values: np.ndarray) -> np.ndarray:
    """Replace decreasing runs with their mean until the sequence is non-decreasing (PAVA)."""
    totals: list[float] = []
    counts: list[int] = []
    for total in values.tolist():
        count = 1
        while totals and totals[-1] / counts[-1] > total / count:
            total += totals.pop()
            count += counts.pop()
        totals.append(total)
        counts.append(count)
    return np.repeat(np.divide(totals, counts), counts)


def _fit_batch(arrays: pd.Series) -> pd.Series:
    return arrays.map(pool_adjacent_violators, na_action="ignore")


def isotonic_fit(values: Column) -> Column:
    """Fit the closest non-decreasing array of doubles. Sorted arrays are not sent to Python."""
    unsorted_values = F.when(values != F.sort_array(values), values)
    return F.coalesce(
        F.pandas_udf(_fit_batch, ArrayType(DoubleType()))(unsorted_values), values
    )
