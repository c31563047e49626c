"""Helpers for checking results against brute-force reference implementations in pandas."""

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickbook.schema import QUOTE_KEY, TICK_COLUMNS
from tickbook.sources.inputs import input_path


def _upcast_floats(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.astype(dict.fromkeys(pdf.select_dtypes("float32"), "float64"))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return _upcast_floats(df.toArrow().to_pandas())


def read_ticks_pandas(data_dir: str) -> pd.DataFrame:
    return _upcast_floats(pd.read_parquet(input_path(data_dir, "raw_pricing")))


def read_quotes_pandas(data_dir: str) -> pd.DataFrame:
    """Read ticks in key order and deduplicate by quote key, keeping the row that sorts first."""
    sorted_pdf = read_ticks_pandas(data_dir).sort_values(list(TICK_COLUMNS))
    return sorted_pdf.drop_duplicates(list(QUOTE_KEY)).reset_index(drop=True)


def filter_finite(pdf: pd.DataFrame, *columns: str) -> pd.DataFrame:
    return pdf[np.isfinite(pdf[list(columns)]).all(axis=1)]


def filter_positive(pdf: pd.DataFrame, *columns: str) -> pd.DataFrame:
    return filter_finite(pdf[(pdf[list(columns)] > 0).all(axis=1)], *columns)


def normal(x: float) -> float:
    return math.erfc(-x / math.sqrt(2)) / 2


def black_price_and_greeks(
    option_kind: str, forward: float, strike: float, years: float, volatility: float
) -> dict:
    """Return an option's Black model price and Greeks in the tick table's units."""
    total_vol = volatility * math.sqrt(years) / 100
    d1 = math.log(forward / strike) / total_vol + total_vol / 2
    density = math.exp(-d1 * d1 / 2) / math.sqrt(2 * math.pi)
    sign = 1 if option_kind == "call" else -1
    return {
        "price": sign
        * (forward * normal(sign * d1) - strike * normal(sign * (d1 - total_vol))),
        "delta": sign * normal(sign * d1),
        "gamma": density / (forward * total_vol),
        "vega": forward * density * math.sqrt(years) / 100,
        "theta": -forward * density * total_vol / (2 * years * 365),
    }
