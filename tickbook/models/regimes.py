"""Detect market regimes by k-means clustering of daily fund features.

K-means needs many initializations to avoid a poor local optimum. They all share each pass over the
data: a task aggregates its partition for every initialization at once, and only a few statistics
per centroid are collected to the driver.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbook.functions.clock import day_bucket
from tickbook.functions.numeric import double, is_positive
from tickbook.models.saving import SavedModel
from tickbook.sources.scratch import cached

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ("mean_volatility", "price_range", "relative_width")
NUM_REGIMES = 4

CONSTANT_FEATURE_TOLERANCE = 1e-12
NUM_INITS = 40
# A run has converged when another iteration would reduce its cost by less than this fraction.
CONVERGENCE_TOLERANCE = 1e-4


def daily_fund_features(ticks: DataFrame) -> DataFrame:
    """Compute the clustering features for each fund and UTC day."""
    valid_ticks = ticks.where(
        is_positive("base_price", "base_volatility", "market_width")
    )
    return valid_ticks.groupBy("fund", day_bucket().alias("bucket")).agg(
        F.avg("base_volatility").alias("mean_volatility"),
        F.ln(double(F.max("base_price")) / double(F.min("base_price"))).alias(
            "price_range"
        ),
        F.avg(double("market_width") / double("base_price")).alias("relative_width"),
    )


@dataclass(frozen=True)
class RegimeModel(SavedModel):
    """A k-means model with centroids in standardized units: ``(value - offset) * weight``."""

    offsets: list[float]
    weights: list[float]
    centres: list[list[float]]

    @classmethod
    def fit(
        cls, daily_features: DataFrame, num_regimes: int = NUM_REGIMES
    ) -> "RegimeModel":
        """Fit regimes, numbered by increasing volatility. Scans ``daily_features`` twice."""
        count, means, stddevs = daily_features.agg(
            F.count("*"),
            F.array(*(F.coalesce(F.avg(name), F.lit(0.0)) for name in FEATURES)),
            F.array(*(F.coalesce(F.stddev_pop(name), F.lit(0.0)) for name in FEATURES)),
        ).first()
        weights = [
            1 / stddev if stddev > CONSTANT_FEATURE_TOLERANCE * abs(mean) else 0.0
            for mean, stddev in zip(means, stddevs, strict=True)
        ]
        model = cls(means, weights, [[0.0] * len(FEATURES)])
        if not count:
            return model
        # Hash in single precision so that sampling does not depend on summation order.
        row_hash = F.xxhash64(*(F.col(name).cast("float") for name in FEATURES))
        with cached(
            daily_features.select(*model._scaled(), row_hash).toDF(*FEATURES, "draw")
        ) as points:
            return replace(
                model,
                centres=_fit_centroids(
                    points, _init_centroids(points, num_regimes)
                ).tolist(),
            )

    def assign(self, daily_features: DataFrame) -> DataFrame:
        """Add a ``regime`` column with the index of the nearest centroid."""
        point = self._scaled()

        def squared_distance(centroid: list[float]) -> Column:
            return sum(
                (x - c) ** 2 for x, c in zip(point, centroid, strict=True)
            ).alias("distance")

        candidates = (
            F.struct(squared_distance(centroid), F.lit(regime).alias("regime"))
            for regime, centroid in enumerate(self.centres)
        )
        return daily_features.withColumn(
            "regime", F.array_min(F.array(*candidates))["regime"]
        )

    def _scaled(self) -> list[Column]:
        scaling = zip(FEATURES, self.offsets, self.weights, strict=True)
        return [(F.col(name) - offset) * weight for name, offset, weight in scaling]


def _feature_matrix(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.column_stack([rows[name].to_numpy() for name in FEATURES])


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.square(points[:, None, :] - centroids[None, :, :]).sum(axis=2)


def _sample_next_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Sample one point per initialization, weighted by squared distance to the nearest centroid.

    Taking the point that maximizes ``weight / exponential variate`` gives a weighted sample.
    """
    salts = (
        np.random.default_rng(centroids.shape[1]).integers(
            0, 2**64, NUM_INITS, np.uint64
        )
        | 1
    )

    def sample_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = _feature_matrix(batch)
            hashes = batch["draw"].to_numpy().view(np.uint64)
            samples = []
            for init_idx, salt in enumerate(salts):
                weights = (
                    _squared_distances(features, centroids[init_idx]).min(axis=1)
                    if centroids.size
                    else 1.0
                )
                scores = weights / -np.log(((hashes * salt >> 12) + 0.5) / 2**52)
                point = features[scores.argmax()].tolist()
                samples.append(
                    {"start": init_idx, "score": scores.max(), "point": point}
                )
            yield pa.RecordBatch.from_pylist(samples)

    candidates = points.mapInArrow(
        sample_candidates, "start bigint, score double, point array<double>"
    )
    selected = (
        candidates.groupBy("start")
        .agg(F.max(F.struct("score", "point"))["point"])
        .collect()
    )
    return np.array([[point] for _, point in sorted(selected)])


def _init_centroids(points: DataFrame, num_regimes: int) -> np.ndarray:
    """Return k-means++ initial centroids, indexed by (initialization, centroid, feature)."""
    centroids = np.empty((NUM_INITS, 0, len(FEATURES)))
    for _ in range(num_regimes):
        centroids = np.concatenate(
            (centroids, _sample_next_centroids(points, centroids)), axis=1
        )
    return centroids


def _cluster_stats(
    points: DataFrame, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each cluster's count, cost and mean. Empty clusters keep their current centroid."""
    num_inits, num_regimes, _ = centroids.shape
    sum_cols = ("count", "cost", *FEATURES)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(sum_cols), num_inits, num_regimes))
        for features in map(_feature_matrix, batches):
            for init_idx in range(num_inits):
                distances = _squared_distances(features, centroids[init_idx])
                labels, terms = distances.argmin(axis=1), (
                    None,
                    distances.min(axis=1),
                    *features.T,
                )
                sums[:, init_idx] += [
                    np.bincount(labels, term, num_regimes) for term in terms
                ]
        columns = dict(zip(sum_cols, sums.reshape(len(sum_cols), -1), strict=True))
        yield pa.record_batch({"centre": np.arange(num_inits * num_regimes), **columns})

    partial_sums = points.mapInArrow(
        aggregate_partition, f"centre bigint, {' double, '.join(sum_cols)} double"
    )
    sums = partial_sums.groupBy("centre").agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    table = sums.toArrow().sort_by("centre")
    counts, costs = (
        table[name].to_numpy().reshape(num_inits, num_regimes)
        for name in ("count", "cost")
    )
    sizes = counts[..., None]
    feature_sums = _feature_matrix(table).reshape(centroids.shape)
    return (
        counts,
        costs,
        np.divide(feature_sums, sizes, out=centroids.copy(), where=sizes > 0),
    )


def _fit_centroids(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Run Lloyd's algorithm until every initialization converges, and keep the lowest-cost result.

    Each iteration reduces the cost of every active run by at least a fixed fraction, so the loop
    always terminates.
    """
    while True:
        counts, costs, means = _cluster_stats(points, centroids)
        improvements = (counts * np.square(means - centroids).sum(axis=2)).sum(axis=1)
        is_active = improvements > CONVERGENCE_TOLERANCE * costs.sum(
            axis=1
        ) + CONSTANT_FEATURE_TOLERANCE**2 * counts.sum(axis=1)
        if not is_active.any():
            break
        centroids = np.where(is_active[:, None, None], means, centroids)
    best_init = np.lexsort(
        (costs.sum(axis=1).astype(np.float32), (counts == 0).sum(axis=1))
    )[0]
    sort_order = np.lexsort(means[best_init].T[::-1])
    return centroids[best_init][sort_order[counts[best_init][sort_order] > 0]]
