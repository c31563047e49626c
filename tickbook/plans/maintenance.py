"""Scheduled store maintenance: load new rows, refresh the rollups and compact old days.

Any scheduler can call ``run_maintenance`` every twelve hours. The run time is passed in rather than
read from the system clock, so retries and backfills are deterministic.
"""

from dataclasses import asdict, dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tickbook.functions.clock import ONE_MICROSECOND, as_utc, in_range
from tickbook.plans.compaction import compact
from tickbook.plans.loading import checked_keys, load_rows
from tickbook.plans.parallel import run_concurrently
from tickbook.plans.refresh import apply_policy, is_stream_managed
from tickbook.sources import files
from tickbook.store import TickStore
from tickbook.tables import MAINTAINED_ROLLUPS, Rollup


@dataclass(frozen=True)
class MaintenanceReport:
    """Summary of a single maintenance run."""

    loaded_days: int
    refreshed_days: dict[str, int]
    compacted_chunks: dict[str, int]


def _maintain_rollup(
    store: TickStore, rollup: Rollup, as_of: datetime
) -> tuple[int, int]:
    if is_stream_managed(store, rollup):
        return 0, 0
    refreshed = apply_policy(store, rollup, as_of)
    if rollup.compact_after is None:
        return len(refreshed), 0
    return len(refreshed), len(
        compact(store.table(rollup.layout), as_of, rollup.compact_after)
    )


def run_maintenance(
    store: TickStore, feed: DataFrame, as_of: datetime
) -> MaintenanceReport:
    """Run maintenance for ``as_of``, loading all rows sent by then that no job has loaded yet.

    A completed run saves its report in the store and is skipped on retry. An interrupted run
    resumes, because each step skips the work it has already completed.
    """
    as_of = as_utc(as_of)
    spark = store.spark
    report_path = f"{store.path}/maintenance/{as_of:%Y%m%dT%H%M%S%fZ}.json"
    if files.exists(spark, report_path):
        return MaintenanceReport(**files.read_json(spark, report_path))

    received_rows = feed.where(in_range("sent_at", None, as_of + ONE_MICROSECOND))
    with checked_keys(received_rows) as keys:
        loaded_days = len(load_rows(store, received_rows, keys=keys))
    *rollup_results, tick_chunks = run_concurrently(
        spark,
        *(
            partial(_maintain_rollup, store, rollup, as_of)
            for rollup in MAINTAINED_ROLLUPS
        ),
        partial(compact, store.ticks, as_of),
    )
    report = MaintenanceReport(
        loaded_days, {}, {store.ticks.layout.name: len(tick_chunks)}
    )
    for rollup, (day_count, chunk_count) in zip(
        MAINTAINED_ROLLUPS, rollup_results, strict=True
    ):
        report.refreshed_days[rollup.name] = day_count
        report.compacted_chunks[rollup.name] = chunk_count
    files.publish_json(spark, report_path, asdict(report))
    return report
