"""A small synthetic market dataset full of ties, gaps, duplicates, nulls and corrupt files.

Prices are sums of powers of two, so sums are exact in any order and rounding cannot affect ties.
"""

import json
import math
import random
from datetime import timedelta, timezone

from tests.support import make_observation, make_record, parse_utc

START = parse_utc("2023-12-12T00:00")
IDS = [*"abcdefghijkl", "A", "é", "\U0001f600", "", None]
NAMES = ["Alpha", "alpha", " Alpha ", "Café", "Café", "ÉTA", "éta", "", None]
INVALID_TIMESTAMPS = ["", "n/a", "2024-02-30T08:15:00.000Z", "2024", "10:30"]


def make_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    history = _with_duplicates(
        rng, [_make_random_observation(rng) for _ in range(1500)]
    )
    fetch_times = [START + timedelta(days=36, hours=7 * step) for step in range(14)]
    files = {
        f"markets_{time:%Y-%m-%d_%H-%M-%S}.json": _make_fetch_records(rng, history)
        for time in fetch_times
    }
    file_names = list(files)
    files[file_names[3]] = [
        make_record(str(n), total_supply=None if n else 20.0) for n in range(10)
    ]
    files[file_names[5]] = files[file_names[4]]
    rows_by_path = {f"feed/{name}": rows for name, rows in files.items()}
    rows_by_path |= {
        f"other/{file_names[0]}": _make_fetch_records(rng, history),
        "no-time.json": _make_fetch_records(rng, history),
    }
    rows_by_path["unreadable.json"] = [make_record(at="n/a")]
    fetch_log = [
        {
            "fetch_id": fetch_id,
            "feed": rng.choice(["lead", "page"]),
            "requested_at": rng.choice(fetch_times),
            "status_code": rng.choice([200, 200, 200, 429, None]),
            "source_file": rng.choice([*list(rows_by_path)[2:], "lost.json", None]),
        }
        for fetch_id in range(30)
    ]
    return {
        "market_history": history,
        "market_snapshots": [
            {"source_file": "broken.json"},
            *(
                {**row, "source_file": path}
                for path, rows in rows_by_path.items()
                for row in rows
            ),
        ],
        "landed_files": _make_landed_files(files),
        "fetch_log": _with_duplicates(rng, fetch_log),
    }


def _maybe_edge_case(rng, default, *edge_cases, rate=0.05):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _with_duplicates(rng, rows):
    return rows + rng.choices(rows, k=len(rows) // 8)


def _price(rng) -> float:
    return _maybe_edge_case(rng, rng.randint(8, 14) / 8, 0.0, 16.0, 2**-12)


def _make_market_fields(rng) -> dict:
    asset = _maybe_edge_case(rng, rng.choice(IDS), "a", rate=0.3)
    market_cap = rng.choice([64, 1024, 1024, 4096, 2**40]) if asset != "c" else 1024
    return {
        "asset": asset,
        "name": _maybe_edge_case(rng, f"Name of {asset}", *NAMES, rate=0.15),
        "price": 1.0 if asset == "c" else _price(rng),
        "market_cap": market_cap,
        "total_volume": (
            0.0 if asset == "d" else rng.choice([0.0, 1.0, 2.0, 2.0, 3.0, 32.0])
        ),
        "low_24h": rng.choice([1.0, 2.0, None]),
        "high_24h": rng.choice([1.5, None]),
    }


def _make_random_observation(rng) -> dict:
    days = rng.choice([day for day in range(40) if day not in (9, 20, 21)])
    hours = rng.choice([0, 0, 12, 23])
    microseconds = rng.randrange(2)
    timestamp = START + timedelta(days=days, hours=hours, microseconds=microseconds)
    row = make_observation(
        at=timestamp, ath=rng.choice([1.25, math.nan, None]), **_make_market_fields(rng)
    )
    if row["id"] == "e":
        row["current_price"] = _maybe_edge_case(rng, row["current_price"], math.inf)
    row["last_updated"] = _maybe_edge_case(rng, timestamp, None, rate=0.02)
    wrong_date = timestamp.date() - timedelta(days=30)
    row["updated_date"] = _maybe_edge_case(
        rng, timestamp.date(), None, wrong_date, rate=0.03
    )
    return row


def _make_fetch_records(rng, history) -> list[dict]:
    rows = []
    for _ in range(25):
        market_fields = _make_market_fields(rng)
        hours = rng.randrange(12) * 12
        minutes = rng.choice([0, 0, 30])
        timestamp = START + timedelta(days=36, hours=hours, minutes=minutes)
        if rng.random() < 0.15:
            existing_row = rng.choice(history)
            market_fields["asset"], timestamp = (
                existing_row["id"],
                existing_row["last_updated"] or timestamp,
            )
        tz = timezone(timedelta(hours=_maybe_edge_case(rng, 0, -8, 5.5, rate=0.2)))
        iso_timestamp = timestamp.astimezone(tz).isoformat().replace("+00:00", "Z")
        row = make_record(
            at=_maybe_edge_case(
                rng, iso_timestamp, None, None, *INVALID_TIMESTAMPS, rate=0.1
            ),
            sparkline=rng.choice(
                [None, [], [None], [1.0, None, 3.0], [1.0, 2.0] * 15, [4.0] * 20]
            ),
            symbol=_maybe_edge_case(
                rng, market_fields["asset"], "ALPHA", "alpha ", "", None
            ),
            ath_date=rng.choice(["2021-01-01T00:00:00.5+05:30", "never", None]),
            roi=rng.choice(
                [None, None, {"currency": None}, {"currency": "usd", "times": 0.0}]
            ),
            **market_fields,
        )
        field = rng.choice(
            ["current_price", "total_volume", "circulating_supply", "total_supply"]
        )
        row[field] = _maybe_edge_case(
            rng, row[field], None, math.nan, -1.0, -0.0, 1024.0, rate=0.2
        )
        rows.append(row)
        if rng.random() < 0.2:
            rows.append(
                {**row, "last_updated": (timestamp + timedelta(minutes=5)).isoformat()}
            )
    return _with_duplicates(rng, rows)


def _make_landed_files(files) -> list[dict]:
    def to_json(rows, **json_kwargs):
        records = [
            {key: row[key] for key in row if key != "source_file"} for row in rows
        ]
        return json.dumps(records, ensure_ascii=False, **json_kwargs).replace(
            "NaN", "null"
        )

    bodies = {name: to_json(rows, indent=4) for name, rows in files.items()}
    # Synthetic test files that are intentionally corrupt or cover edge cases.
    bodies |= {
        "a cut+short.json": to_json([make_record("cut")])[:-9],
        "blank.json": " \n",
        "empty.json": "",
        "error.json": '{"status": {"error_code": 429}}',
        "lone.json": to_json([make_record("lone")])[1:-1],
        "list.json": "[]",
        "drift.json": to_json(
            [
                make_record("x", market_cap=1.5),
                make_record("y", price="2", tags=[], ok=True),
            ]
        ),
        "z.json.tmp": to_json([make_record("unfinished")]),
    }
    return [{"file_name": name, "body": body} for name, body in bodies.items()]
