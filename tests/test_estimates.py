"""Tests of sketch-based estimates against exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.brute import filter_finite, read_ticks_pandas
from tests.builders import make_df, make_tick
from tests.compare import to_records, run_duckdb
from tickbook.operators import sketches
from tickbook.queries import quality, rollups, rollups_sql


def test_approx_distinct_options_are_close_to_exact_counts(spark, data_dir):
    def index_by_fund_and_period(result):
        return {(row["fund"], row["period"]): row for row in to_records(result)}

    estimates = index_by_fund_and_period(
        rollups.approx_distinct_options(spark, data_dir)
    )
    exact = index_by_fund_and_period(
        run_duckdb(data_dir, rollups_sql.EXACT_DISTINCT_OPTIONS)
    )
    assert estimates.keys() == exact.keys()
    for key, row in exact.items():
        assert estimates[key]["row_count"] == row["row_count"]
        assert estimates[key]["option_count"] == pytest.approx(
            row["option_count"], rel=0.05, abs=2
        )


def test_sketch_size_is_bounded_for_large_option_chain():
    strikes = F.explode(F.sequence(F.lit(1), F.lit(300_000)).cast("array<float>"))
    sketches_df = sketches.daily_option_sketches(
        make_df([make_tick()]).withColumn("strike", strikes)
    )
    assert len(sketches_df.first().options) < 17_000
    assert sketches.distinct_options(sketches_df).first().option_count == pytest.approx(
        300_000, rel=0.03
    )


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    ticks_pdf = read_ticks_pandas(data_dir)
    sorted_values = {
        (fund, measure): np.sort(values)
        for measure in sketches.QUOTE_MEASURES
        for fund, values in filter_finite(ticks_pdf, measure).groupby("fund")[measure]
    }
    estimates = to_records(quality.approx_quote_quantiles(spark, data_dir))
    assert sorted((row["fund"], row["measure"]) for row in estimates) == sorted(
        sorted_values
    )
    for row in estimates:
        values = sorted_values[row["fund"], row["measure"]]
        count = len(values)
        rank_tolerance = 0.001 * len(values) + 1
        assert [row["value_count"], row["min_value"], row["max_value"]] == [
            count,
            *values[[0, -1]],
        ]
        for label, quantile in sketches.QUANTILES.items():
            ranks = np.flatnonzero(values == row[label]) + 1
            assert np.abs(ranks - quantile * count).min() <= rank_tolerance
