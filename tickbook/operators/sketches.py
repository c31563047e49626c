"""Approximate distinct option counts and quantiles, using mergeable sketches of bounded size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tickbook.functions.clock import day_bucket, utc_day, week_bucket
from tickbook.functions.numeric import finite_or_null
from tickbook.schema import BAR_SCHEMA, OPTION_KEY

# 2**14 registers: a standard error of 0.8% in at most 16 kB.
REGISTER_BITS = 14

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
QUOTE_MEASURES = ("market_width", "volatility", "price_error", "vola_error")
# A quantile's relative rank error is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 5000

SKETCH_SCHEMA = StructType(
    [
        BAR_SCHEMA["fund"],
        BAR_SCHEMA["bucket"],
        StructField("row_count", LongType()),
        StructField("options", BinaryType()),
    ]
)


def daily_option_sketches(ticks: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of quoted options per fund and UTC day."""
    return ticks.groupBy("fund", day_bucket().alias("bucket")).agg(
        F.count("*").alias("row_count"),
        F.hll_sketch_agg(F.xxhash64(*OPTION_KEY), REGISTER_BITS).alias("options"),
    )


def merge_sketches(sketches: DataFrame, period: str = "bucket") -> DataFrame:
    """Merge the sketches of the same fund and period."""
    return sketches.groupBy("fund", period).agg(
        F.sum("row_count").alias("row_count"),
        F.hll_union_agg("options").alias("options"),
    )


def distinct_options(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each fund's distinct options per week (labeled by Monday) and overall (``all``)."""
    week_start = utc_day(week_bucket("bucket")).cast("string")
    periods = daily_sketches.withColumn(
        "period", F.explode(F.array(week_start, F.lit("all")))
    )
    return merge_sketches(periods, "period").select(
        "fund",
        "period",
        "row_count",
        F.hll_sketch_estimate("options").alias("option_count"),
    )


def quote_quantiles(
    ticks: DataFrame, measures: Sequence[str] = QUOTE_MEASURES
) -> DataFrame:
    """Summarize finite values per fund and measure: exact count and range, estimated quantiles."""

    def summarize_measure(name: str) -> Column:
        value = finite_or_null(name)
        estimates = F.percentile_approx(value, list(QUANTILES.values()), RANK_ACCURACY)
        return F.struct(
            F.lit(name).alias("measure"),
            F.count(value).alias("value_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            *(estimates[i].alias(label) for i, label in enumerate(QUANTILES)),
        )

    stats = ticks.groupBy("fund").agg(
        F.array(*map(summarize_measure, measures)).alias("summaries")
    )
    return stats.select("fund", F.inline("summaries")).where(F.col("value_count") > 0)
