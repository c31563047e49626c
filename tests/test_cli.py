"""End-to-end CLI tests, from creating a store to querying it."""

import json
import shlex

import pyarrow.parquet as pq
import pytest

from tests.builders import parse_utc, make_feed_row, make_tick, write_parquet
from tickbook.cli import COMMANDS, main


@pytest.fixture
def run(tmp_path, capsys):
    def run_command(command: str) -> str:
        main([*shlex.split(command), "--store", str(tmp_path / "store")])
        return capsys.readouterr().out

    run_command("create")
    return run_command


def count_output_rows(output: str) -> int:
    return output.count("\n") - 1


def test_ingest_uses_default_session_and_reads_use_exchange_timezone(run, tmp_path):
    times = ("11-06 14:25", "11-06 14:30", "11-06 14:33", "11-06 21:00")
    marks = [
        make_tick(time, mark_id=mark_id, vol_clock=1.0)
        for mark_id, time in enumerate(times)
    ]
    options_path = write_parquet(tmp_path / "options", marks, "option_marks")
    prices_path = write_parquet(tmp_path / "prices", marks, "underlying_marks")
    source_args = f"--option-marks {options_path} --underlying-marks {prices_path}"
    for expected in ("loaded 2 new rows", "loaded 0 new rows"):
        assert expected in run(
            f"ingest {source_args} --fund AAA --start 2023-11-06 --end 2023-11-06"
        )

    expected_counts = {
        "show --start 2023-11-06": 2,
        "show --table dropped_marks": 0,
        "day-data --fund AAA --day 2023-11-06": 2,
        "open-data-daily --fund AAA --start 2023-11-06 --end 2023-11-07": 1,
        "exact-snapshot --fund AAA --ts 2023-11-06T08:30": 1,
        "exact-snapshot --fund AAA --ts 2023-11-06T08:30 --tz UTC": 0,
        "one-strike-series --fund AAA --expiry 2023-11-17 --strike 100": 2,
        "expiry-history --fund AAA --expiry 2023-11-17": 2,
        "time-range --start 2023-11-06T12:00": 1,
        "analyse --job intraday_bars --fund AAA --end 2023-11-06T15:00": 3,
        "chain-as-of --ts 2023-11-08": 1,
        "sql --query 'SELECT * FROM expiry_pricing WHERE fund = :f' --text f=AAA": 2,
    }
    assert {
        command: count_output_rows(run(command)) for command in expected_counts
    } == expected_counts

    run(
        f"snapshot --fund AAA --start 2023-11-06 --end 2023-11-07 --output {tmp_path}/chain"
    )
    assert pq.read_table(tmp_path / "chain")["time"].to_pylist() == [
        parse_utc("11-06 21:00")
    ]


def test_feed_load_correction_rollup_and_stats_commands(run, tmp_path):
    rows = [
        make_feed_row(1, make_tick()),
        make_feed_row(2, make_tick()),
        make_feed_row(3, make_tick(rho=None), batch_id=2),
    ]
    feed_arg = f"--feed {write_parquet(tmp_path / 'feed', rows, 'pricing_feed')}"
    as_of_arg = "--as-of 2023-11-29T06:00"
    assert "|rho" in run(f"load {feed_arg}")
    assert "loaded 0 days" in run(f"load-rows {feed_arg}")
    assert (
        count_output_rows(
            run("show --table quarantine --start 2023-11-28 --end 2023-11-29")
        )
        == 1
    )
    assert "|1|1|" in run("remove-repeats")
    assert "replaced" in run(f"reload {feed_arg}")
    assert "updated" in run(f"upsert {feed_arg}")
    assert "refreshed 0" in run(f"apply-policy --rollup daily_ohlc {as_of_arg}")
    assert "refreshed 1" in run(
        f"apply-policy --rollup daily_ohlc {as_of_arg} --start-offset 30D"
    )
    assert "refreshed 1" in run("refresh --rollup daily_open_data --end 2023-11-28")
    feed_arg = f"--feed {write_parquet(tmp_path / 'more', [*rows, make_feed_row(4, make_tick())], 'pricing_feed')}"
    run(f"stream {feed_arg} --job ingest")
    assert count_output_rows(run(f"repair {as_of_arg}")) == 1
    assert "compacted 1" in run(f"compact {as_of_arg}")
    assert "loaded_days=0" in run(f"maintain {feed_arg} {as_of_arg}")
    assert " bytes|" in run("size") or " kB|" in run("size")
    assert "|Compressed" in run("compression-stats")
    assert count_output_rows(run("rollup-sizes")) == 2
    assert "chunk_day=2023-11-06" in run("unused-folders")


def test_prints_all_rows_unless_limit_is_given(run, tmp_path):
    run(f"adopt --history {write_parquet(tmp_path / 'history', [make_tick()] * 1500)}")
    assert (
        count_output_rows(run("show")),
        count_output_rows(run("show --show 7")),
    ) == (1500, 7)


def test_writes_predefined_query_output_as_json(sample_dir, tmp_path):
    output_args = f"--output {tmp_path}/out --format json"
    main(f"run --query tick_table_size --data {sample_dir} {output_args}".split())
    (output_file,) = (tmp_path / "out").glob("*.json")
    assert json.loads(output_file.read_text())["files"] > 0


@pytest.mark.parametrize(
    "line",
    [
        "day-data --day 2023-11-06",
        "snapshot --fund AAA --start 2023-11-06 --end 2023-11-07 --dir up",
        "exact-snapshot --fund AAA --ts 2023-11-06 --tz Nowhere/Land",
    ],
)
def test_rejects_invalid_arguments(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)


def test_every_command_has_help(capsys):
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert f"tickbook {name}" in capsys.readouterr().out
