"""Generators for input tables that cover query edge cases.

All rows are synthetic, and many are deliberately corrupted. Values are drawn from small
pools so that ties, duplicates and boundary cases are common.
"""

import random
from datetime import date, datetime, timedelta
from itertools import product
from zoneinfo import ZoneInfo

from tests.builders import INF, NAN, parse_utc, parse_date, make_tick
from tickbook.schema import MEASURES, TICK_COLUMNS

EDGE_CASE_FUNDS = (
    *("QVZ1", "qvz1", "QVZ1 ", "", "a/b='c'%2F\\"),
    *("café", "café", "～", "\U0001f4c8", "long " * 70),
)
EDGE_CASE_FLOATS = (NAN, NAN, INF, -INF, 0.0, -0.0, -3.5)
MICROSECOND = timedelta(microseconds=1)

# Midnights in UTC and Chicago, the repeated DST hour, holidays, and the bounds that queries use.
BOUNDARY_TIMESTAMPS = [
    parse_utc(text) + offset * MICROSECOND
    for text in (
        *("11-01", "11-03 17:00", "11-03 20:00", "11-05 06:30", "11-05 07:30", "11-06"),
        *("11-06 06:00", "11-06 14:30", "11-07", "11-07 01:00", "11-10 21:30", "11-11"),
        *("11-16 18:00", "11-17 14:30", "11-18", "11-23 15:00", "11-24"),
    )
    for offset in (-1, 0, 1)
]


def _random_value(rng: random.Random, baseline: float) -> float:
    if rng.random() < 0.04:
        return rng.choice(EDGE_CASE_FLOATS)
    return baseline * rng.choice((1, 1, 1, 1, 1, 1.25, 0.5))


def _generate_option_chain(
    rng: random.Random, time: datetime, fund: str, size: int
) -> list[dict]:
    chain_baselines = {
        "base_price": rng.uniform(90, 110),
        "forward": 102.5,
        "base_volatility": rng.uniform(15, 40),
        "basevol_moneyness": rng.choice((0.01, -0.01, 0.004)),
        "vola_time_to_expiry": rng.choice((0.02, 0.1, 0.0005)),
    }
    rows = []
    for _ in range(size):
        week = rng.choice((0, 1, 2, 2, 2, 3, 4))
        baselines = chain_baselines | {
            "price": 6.0,
            "volatility": 30.0,
            "time_to_expiry": 0.03 * (week + 1),
        }
        row = make_tick(
            time,
            fund,
            expiry_date=parse_date("11-03") + timedelta(weeks=week),
            expiry_time=rng.choice(("15:30:00",) * 9 + ("08:30:00",)),
            expiry_cycle=rng.choice(("WEEKLY",) * 12 + ("MONTHLY", "weekly")),
            contract_type=rng.choice(("Option",) * 9 + ("Mini",)),
            option_kind=rng.choice(("call", "put")),
            strike=rng.choice(
                (100.0, 105.0, 3200.0, 50.1) * 12 + (NAN, INF, 0.0, -5.0)
            ),
        )
        for _ in range(rng.choice((1, 1, 1, 2, 3))):
            version = row | {
                name: _random_value(rng, baselines.get(name, 0.5)) for name in MEASURES
            }
            rows += [version] * rng.choice((1, 1, 1, 1, 2))
    return rows


def _generate_ticks(rng: random.Random) -> list[dict]:
    rows = _generate_option_chain(rng, parse_utc("11-25"), "QVZ1", 1)
    for time in BOUNDARY_TIMESTAMPS:
        rows += _generate_option_chain(rng, time, "QVZ1", 12) + _generate_option_chain(
            rng, time, rng.choice(EDGE_CASE_FUNDS), 2
        )
    for fund, day in product(EDGE_CASE_FUNDS, range(0, 30, 3)):
        for minutes in rng.sample((0, 5, 10, 67, 390), rng.choice((0, 1, 2, 3))):
            rows += _generate_option_chain(
                rng,
                parse_utc("10-24 14:30") + timedelta(days=day, minutes=minutes),
                fund,
                3,
            )
    return rows


def _generate_feed(rng: random.Random, stored_ticks: list[dict]) -> list[dict]:
    rows = (
        rng.sample(stored_ticks, 60)
        + [row | {"price": 7.5} for row in rng.sample(stored_ticks, 40)] * 2
    )
    for start, minutes in product(
        ("11-15 06:00", "11-27 23:40", "11-30"), (0, 10, 20, 31, 41)
    ):
        time = (
            parse_utc(start)
            + timedelta(minutes=minutes)
            + rng.choice((0, 0, 1, -1)) * MICROSECOND
        )
        for fund in rng.sample(EDGE_CASE_FUNDS[:5], 4):
            rows += _generate_option_chain(rng, time, fund, 3)
    send_times = ("11-25", "11-29 06:00", "11-29 18:00", "11-30 18:00", "12-01 06:00")
    feed = []
    for row_id, row in enumerate(rows):
        sent_at = (
            parse_utc(rng.choice(send_times)) + rng.choice((0, 0, 1)) * MICROSECOND
        )
        row = {"row_id": row_id, "batch_id": row_id // 4, "sent_at": sent_at, **row}
        if rng.random() < 0.1:
            row |= dict.fromkeys(rng.sample(TICK_COLUMNS, rng.choice((1, 1, 3, 35))))
        if rng.random() < 0.03:
            row["option_kind"] = rng.choice(("CALL", " put", "", "put" * 500))
        feed += [row] * rng.choice((1, 1, 1, 1, 2))
    return feed


# Start date, end date, open time, close time, seconds between ticks, time zone, expiries, strikes.
REQUESTS = (
    ("11-02", "11-13", "08:30:00", "15:00:00", 7800, "America/Chicago", 3, 22),
    ("11-02", "11-13", "08:30:00", "15:00:00", 7800, "America/Chicago", 3, 22),
    ("11-06", "11-09", "08:30:00", "15:00:00", 3900, "America/Chicago", 2, 21),
    ("11-06", "11-07", "08:30:00", "15:00:00", 7800, "Asia/Tokyo", 2, 20),
    ("2021-12-22", "2022-01-04", "09:00:00", "09:00:00", 60, "Asia/Kolkata", 60, 20),
    ("2020-06-18", "2020-07-06", "00:00:00", "23:59:59", 86399, "Europe/London", 1, 20),
    # Cairo's DST transitions skip an hour on a Friday and repeat one on a Thursday.
    ("04-27", "04-28", "00:00:00", "02:00:00", 1800, "Africa/Cairo", 1, 20),
    ("04-28", "04-28", "00:10:00", "01:20:00", 1500, "Africa/Cairo", 1, 20),
    ("10-26", "10-26", "22:30:00", "23:59:00", 1800, "Africa/Cairo", 2, 20),
    ("11-09", "11-06", "08:30:00", "15:00:00", 300, "America/Chicago", 2, 22),
    ("11-06", "11-06", "08:30:00", "08:29:59", 300, "America/Chicago", 2, 22),
    ("11-06", "11-06", "08:30:00", "15:00:00", 0, "America/Chicago", 2, 22),
    ("11-06", "11-06", "15:00:00", "08:30:00", -300, "America/Chicago", 2, 22),
    ("11-06", "11-06", "08:30:00", "15:00:00", 7800, "America/Chicago", 0, 22),
    ("11-06", "11-06", "08:30:00", "15:00:00", 7800, "America/Chicago", -1, -4),
    ("11-06", "11-06", "08:30:00", "15:00:00", 7800, "America/Chicago", 2, 19),
    ("11-10", "11-12", "08:30:00", "15:00:00", 7800, "America/Chicago", 2, 22),
)


def _build_load_requests() -> list[dict]:
    columns = (
        "open_time",
        "close_time",
        "freq_seconds",
        "tz",
        "num_expiries",
        "num_strikes",
    )
    return [
        {
            "request_id": request_id,
            "fund": fund,
            "start_date": parse_date(start),
            "end_date": parse_date(end),
        }
        | dict(zip(columns, values, strict=True))
        for request_id, (fund, (start, end, *values)) in enumerate(
            product(EDGE_CASE_FUNDS[:5:2], REQUESTS)
        )
    ]


def _generate_marks(rng: random.Random) -> tuple[list[dict], list[dict]]:
    time_specs = [
        *product(
            ("11-03", "11-06", "11-10"),
            ("08:30", "10:40", "15:00"),
            ["America/Chicago"],
        ),
        *product(("11-06", "11-07"), ("08:30", "10:40"), ["Asia/Tokyo"]),
        *product(["04-28"], ("01:00", "01:30"), ["Africa/Cairo"]),
        ("10-26", "23:30", "Africa/Cairo"),
    ]
    local_times = (
        parse_utc(f"{day} {time_of_day}").replace(tzinfo=ZoneInfo(tz))
        for day, time_of_day, tz in time_specs
    )
    times = [
        local_time.astimezone(ZoneInfo("UTC")) for local_time in local_times
    ] + BOUNDARY_TIMESTAMPS[6:24]
    option_marks, underlying_marks = [], []
    for time, fund in product(times, EDGE_CASE_FUNDS[:5]):
        for _ in range(rng.choice((0, 1, 1, 1, 1, 2, 3))):
            price = (
                rng.choice((None, *EDGE_CASE_FLOATS))
                if rng.random() < 0.15
                else rng.uniform(90, 110)
            )
            underlying_marks.append({"time": time, "fund": fund, "base_price": price})
        friday = time.date() + timedelta(days=(4 - time.weekday()) % 7)
        for _ in range(rng.choice((0, 4, 12))):
            mark = {name: _random_value(rng, 1.1) for name in (*MEASURES, "vol_clock")}
            if rng.random() < 0.1:
                mark[rng.choice(list(mark))] = None
            key = {
                "time": time,
                "fund": fund,
                "expiry_date": friday
                + timedelta(days=rng.choice((-7, 0, 0, 1, 7, 7, 14, 21))),
                "option_kind": rng.choice(("call", "put") * 8 + ("CALL",)),
                "strike": rng.choice(
                    (100, 105, 110) * 6 + (95, 102.5, 115, 0, NAN, INF)
                ),
            }
            option_marks.append(mark | key)
    for marks in (option_marks, underlying_marks):
        for mark, mark_id in zip(
            marks, rng.sample(range(10**6), len(marks)), strict=True
        ):
            mark["mark_id"] = mark_id
    return option_marks, underlying_marks


def _generate_read_requests(rng: random.Random) -> list[dict]:
    read_names = (
        "day_data",
        "open_data_daily",
        "snapshot",
        "exact_snapshot",
        "one_strike_series",
    )
    dates = (
        None,
        date(1990, 1, 1),
        date(2900, 1, 1),
        *sorted({time.date() for time in BOUNDARY_TIMESTAMPS}),
    )
    return [
        {
            "request_id": request_id,
            "read_name": rng.choice((*read_names, "snapshot", "Snapshot")),
            "fund": rng.choice(("QVZ1",) * 10 + (*EDGE_CASE_FUNDS, "unknown")),
            "start_date": rng.choice(dates),
            "end_date": rng.choice(dates),
            "start_time": rng.choice([None] * 6 + BOUNDARY_TIMESTAMPS[:36]),
            "end_time": rng.choice([None] * 6 + BOUNDARY_TIMESTAMPS[12:]),
            "direction": rng.choice((None, "asc", "asc", "desc", "ASC")),
            "expiry_date": rng.choice(
                (None, parse_date("11-10"), parse_date("11-17"), parse_date("11-17"))
            ),
            "strike": rng.choice((None, 100.0, 3200.0, 50.1, 0.0, INF)),
        }
        for request_id in range(500)
    ]


def _generate_file_metadata(rng: random.Random) -> list[dict]:
    file_sizes = [
        ("raw_pricing", rng.choice((0, 0, 1, 4096, 10**9))) for _ in range(40)
    ]
    file_sizes += [
        ("RAW_PRICING", 5),
        ("dropped", 7),
        ("store_1", 0),
        ("store_2", 10239),
    ]
    file_sizes += [
        ("store_3", 10240),
        ("store_4", 10485247),
        ("store_5", 10485248),
        ("store_6", 2**62),
    ]
    return [
        {
            "file_id": file_id,
            "table_name": table_name,
            "chunk_day": parse_date("11-01") + timedelta(days=rng.randrange(6)),
            "fund_slot": rng.choice((None, 0, 15)),
            "file_path": f"store/{rng.randrange(20)}.parquet",
            "file_bytes": size,
            "bytes_before": rng.choice((None, None, 0, 12345)),
            "written_at": parse_utc("11-20"),
        }
        for file_id, (table_name, size) in enumerate(file_sizes)
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return randomly ordered rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    ticks = _generate_ticks(rng)
    option_marks, underlying_marks = _generate_marks(rng)
    tables = {
        "raw_pricing": ticks,
        "pricing_feed": _generate_feed(rng, ticks),
        "load_requests": _build_load_requests(),
        "option_marks": option_marks,
        "underlying_marks": underlying_marks,
        "read_requests": _generate_read_requests(rng),
        "storage_files": _generate_file_metadata(rng),
        "rollup_views": [
            {"view_name": f"view_{i}", "table_name": f"store_{min(i, 6)}"}
            for i in range(8)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
