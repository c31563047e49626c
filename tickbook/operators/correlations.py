"""Find the funds with the most highly correlated daily returns.

Each correlation uses only the days two funds have in common, so it is not a metric that an index
could prune by, and an exact result must compare every pair. To avoid a row per pair, funds are
hashed into blocks of a fixed target size. Each task multiplies the return matrices of two blocks
(a tile) and emits only each fund's top-k peers. The global top-k are among those candidates.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickbook.operators.prices import daily_returns
from tickbook.session import get_parallelism
from tickbook.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_COMMON_DAYS = 5
TIE_DECIMALS = 9
FUNDS_PER_BLOCK = 1000
CANCELLATION_LIMIT = 1e-4
MAX_BATCH_VALUES = 1 << 21

PEER_SCHEMA = (
    "fund string, peer string, common_days bigint, correlation double, score double"
)


def closest_peers(
    ticks: DataFrame, places: int = 5, funds_per_block: int = FUNDS_PER_BLOCK
) -> DataFrame:
    """Return each fund's top ``places`` peers by Pearson correlation of close-to-close returns."""
    returns = daily_returns(ticks).dropna(subset="close_return")
    day_return = F.struct(F.unix_seconds("bucket").alias("day"), "close_return")
    series = (
        returns.groupBy("fund")
        .agg(F.collect_list(day_return).alias("series"))
        .where(F.size("series") >= MIN_COMMON_DAYS)
        .select("fund", "series.day", "series.close_return")
        .where(F.array_min("close_return") < F.array_max("close_return"))
    )
    series = materialize(series, "return-series")
    num_blocks = max(1, math.ceil(series.count() / funds_per_block))

    def find_tile_peers(tile: tuple[int, int], funds: pd.DataFrame) -> pd.DataFrame:
        return _top_peers_in_tile(funds, *tile, places)

    candidates = (
        series.withColumn("block", F.pmod(F.xxhash64("fund"), F.lit(num_blocks)))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .repartition(get_parallelism(ticks.sparkSession), "low", "high")
        .groupBy("low", "high")
        .applyInPandas(find_tile_peers, PEER_SCHEMA)
    )
    rank_window = Window.partitionBy("fund").orderBy(F.desc("score"), "peer")
    rank = F.row_number().over(rank_window).alias("place")
    ranked = candidates.select("fund", rank, "peer", "common_days", "correlation")
    return ranked.where(F.col("place") <= places)


def _top_peers_in_tile(
    funds: pd.DataFrame, low_block: int, high_block: int, places: int
) -> pd.DataFrame:
    funds = funds.sort_values("fund")
    names = funds["fund"].to_numpy()
    days, col_idx = np.unique(
        np.concatenate(funds["day"].to_list()), return_inverse=True
    )
    row_idx = np.repeat(np.arange(len(funds)), funds["day"].map(len))
    returns = np.full((len(funds), len(days)), np.nan)
    returns[row_idx, col_idx] = np.concatenate(funds["close_return"].to_list())

    left_mask, right_mask = (
        funds["block"].to_numpy() == block for block in (low_block, high_block)
    )
    common_days, correlation = pairwise_correlation(
        returns[left_mask], returns[right_mask]
    )
    if low_block == high_block:
        np.fill_diagonal(correlation, np.nan)
        return _top_peers_per_row(names, names, common_days, correlation, places)
    return pd.concat(
        [
            _top_peers_per_row(
                names[left_mask], names[right_mask], common_days, correlation, places
            ),
            _top_peers_per_row(
                names[right_mask],
                names[left_mask],
                common_days.T,
                correlation.T,
                places,
            ),
        ]
    )


def _top_peers_per_row(
    funds: np.ndarray,
    peers: np.ndarray,
    common_days: np.ndarray,
    correlation: np.ndarray,
    places: int,
) -> pd.DataFrame:
    """Select the top peers for each fund.

    ``peers`` is sorted by name, so a stable sort breaks ties by name. NaN sorts last.
    """
    score = np.round(correlation, TIE_DECIMALS)
    top_idx = np.argsort(-score, axis=1, kind="stable")[:, :places]
    row_idx = np.repeat(np.arange(len(funds)), top_idx.shape[1])
    col_idx = top_idx.ravel()
    top_peers = {
        "fund": funds[row_idx],
        "peer": peers[col_idx],
        "common_days": common_days[row_idx, col_idx].astype("int64"),
        "correlation": correlation[row_idx, col_idx],
        "score": score[row_idx, col_idx],
    }
    return pd.DataFrame(top_peers).dropna(subset="correlation")


def pairwise_correlation(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the common day count and correlation for every pair of left and right rows.

    NaN inputs mark missing days. The correlation is NaN if the pair has too few common days or
    either side is constant on them.
    """
    has_x = (~np.isnan(left)).astype(float)
    has_y = (~np.isnan(right)).astype(float)
    x, y = (
        np.nan_to_num(side - np.nanmean(side, axis=1, keepdims=True))
        for side in (left, right)
    )
    common_days = has_x @ has_y.T
    sum_x, sum_y = x @ has_y.T, has_x @ y.T
    sum_sq_x = (x * x) @ has_y.T
    sum_sq_y = has_x @ (y * y).T
    with np.errstate(all="ignore"):
        sq_dev_x = sum_sq_x - sum_x**2 / common_days
        sq_dev_y = sum_sq_y - sum_y**2 / common_days
        correlation = (x @ y.T - sum_x * sum_y / common_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
    has_enough_days = common_days >= MIN_COMMON_DAYS
    correlation[~has_enough_days] = np.nan

    # A nearly constant side causes catastrophic cancellation, so recompute those few pairs.
    is_unstable = (sq_dev_x <= CANCELLATION_LIMIT * sum_sq_x) | (
        sq_dev_y <= CANCELLATION_LIMIT * sum_sq_y
    )
    unstable_pairs = np.argwhere(is_unstable & has_enough_days)
    batch_size = max(1, MAX_BATCH_VALUES // left.shape[1])
    for start in range(0, len(unstable_pairs), batch_size):
        i, j = unstable_pairs[start : start + batch_size].T
        correlation[i, j] = _centred_correlation(left[i], right[j])
    return common_days, np.clip(correlation, -1, 1)


def _centred_correlation(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute the row-wise correlation of two matrices, centring each pair on its common days."""
    aligned = np.where(np.isnan(left + right), np.nan, [left, right])
    has_variance = (np.nanmax(aligned, axis=2) > np.nanmin(aligned, axis=2)).all(axis=0)
    x, y = np.nan_to_num(aligned - np.nanmean(aligned, axis=2, keepdims=True))
    denom = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    return np.divide(
        (x * y).sum(axis=1), denom, out=np.full(len(x), np.nan), where=has_variance
    )
