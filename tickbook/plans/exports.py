"""Export requested rows as plain Parquet. The output directory must not already exist."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickbook.functions.clock import midnight, utc_day
from tickbook.operators.batch_reads import requested_days, resolve_snapshots
from tickbook.operators.joins import broadcast_if_small
from tickbook.operators.reads import chains_at
from tickbook.schema import OPTION_KEY, TICK_COLUMNS
from tickbook.session import get_parallelism
from tickbook.sources.scans import TickSource, scan, scan_days
from tickbook.sources.scratch import materialize
from tickbook.sources.writing import write_parquet


def export_snapshots(
    source: TickSource, requests: DataFrame, output_dir: str
) -> DataFrame:
    """Resolve snapshot requests and write each matched chain once to ``<output_dir>/chains``.

    Returns the resolved requests, which are also written to ``<output_dir>/answers``.
    """
    resolved = write_parquet(
        resolve_snapshots(requests, scan(source)), f"{output_dir}/answers"
    )
    snapshot_keys = resolved.select(
        "fund", F.col("snapshot_time").alias("time")
    ).dropna()
    write_parquet(
        chains_at(source, snapshot_keys).hint("rebalance"), f"{output_dir}/chains"
    )
    return resolved


def export_days(source: TickSource, requests: DataFrame, output_dir: str) -> DataFrame:
    """Export each requested (fund, day) once, sorted by time descending, and return the manifest.

    Rows are partitioned as ``<output_dir>/rows/export_day=<day>/fund_key=<MD5 of the name>``. Fund
    names are hashed because they may be too long or unsafe for a path. A large partition spans
    several files, ordered by file name. The manifest in ``<output_dir>/manifest`` is computed from
    the exported files and written last.
    """
    requested = materialize(requested_days(requests), "requested-days")
    join_keys = ["fund", "export_day"]
    day_starts = requested.select(
        "fund", F.timestamp_micros(midnight("export_day")).alias("time")
    )
    sort_keys = ("export_day", "fund_key", F.desc("time"), *OPTION_KEY)
    rows = (
        scan_days(source, day_starts, positions=True)
        .withColumn("export_day", utc_day())
        .join(broadcast_if_small(requested), join_keys, "left_semi")
        .withColumn("fund_key", F.md5("fund"))
        .repartitionByRange(
            get_parallelism(requests.sparkSession), *sort_keys, "position"
        )
        .select(*TICK_COLUMNS, "export_day", "fund_key")
        .sortWithinPartitions(*sort_keys)
    )
    exported = write_parquet(rows, f"{output_dir}/rows", "export_day", "fund_key")
    export_stats = exported.groupBy(*join_keys).agg(
        F.count("*").alias("row_count"),
        F.max("time").alias("newest_time"),
        F.min("time").alias("oldest_time"),
        F.max("fund_key").alias("fund_key"),
    )
    manifest = requested.join(export_stats, join_keys, "left").fillna(0, "row_count")
    return write_parquet(manifest, f"{output_dir}/manifest")
