"""As-of joins and lags that avoid shuffling a fund's full history into a single task.

Time is split into hourly blocks, and windows are partitioned by fund and block. Each block needs
only one carry-over value from other blocks, which a second window computes over one row per
fund and block.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickbook.functions.clock import HOUR
from tickbook.functions.numeric import floor_div

BLOCK_KEY = ("fund", "block")


def _partition_into_blocks(df: DataFrame, value_col: str, ahead: bool) -> DataFrame:
    """Add ``block`` and ``position``, plus one carry-over row per block with a null position."""
    micros = F.unix_micros("time")
    df = df.withColumns(
        {"block": floor_div(micros, HOUR), "position": -micros if ahead else micros}
    )
    blocks = df.groupBy(*BLOCK_KEY).agg(
        F.max_by(
            value_col, F.when(F.col(value_col).isNotNull(), F.col("position"))
        ).alias(value_col)
    )
    window = (
        Window.partitionBy("fund")
        .orderBy(F.desc("block") if ahead else F.asc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over = blocks.withColumn(
        value_col, F.last(value_col, ignorenulls=True).over(window)
    )
    return df.unionByName(carry_over, allowMissingColumns=True)


def _point_struct(points: DataFrame) -> Column:
    return F.struct(*(name for name in points.columns if name != "fund"))


def as_of(probes: DataFrame, points: DataFrame, ahead: bool = False) -> DataFrame:
    """Match each distinct probe ``fund`` and ``time`` to the fund's latest point at or before it.

    With ``ahead``, match the earliest point at or after it. Points must be unique by fund and
    time. The point's columns are returned in the ``match`` struct, which is null if unmatched.
    """
    probe_df = (
        probes.select("fund", "time").distinct().withColumn("is_probe", F.lit(True))
    )
    point_df = points.select("fund", "time", _point_struct(points).alias("match"))
    df = _partition_into_blocks(
        point_df.unionByName(probe_df, allowMissingColumns=True), "match", ahead
    )
    window = (
        Window.partitionBy(*BLOCK_KEY)
        .orderBy(F.asc_nulls_first("position"), F.asc_nulls_first("is_probe"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    matched = df.withColumn("match", F.last("match", ignorenulls=True).over(window))
    return matched.where("is_probe").select("fund", "time", "match")


def with_previous(points: DataFrame) -> DataFrame:
    """Add the fund's preceding point as the struct ``previous``, and the point's ``block``.

    Points must be unique by fund and time. The result is partitioned by ``BLOCK_KEY``.
    """
    df = _partition_into_blocks(
        points.withColumn("point", _point_struct(points)), "point", ahead=False
    )
    window = Window.partitionBy(*BLOCK_KEY).orderBy(F.asc_nulls_first("position"))
    lagged = df.withColumn("previous", F.lag("point").over(window))
    return lagged.where(F.col("position").isNotNull()).drop("point", "position")
