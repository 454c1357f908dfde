"""Small synthetic input tables covering the edge cases their schemas allow.

The data is skewed: one symbol holds a third of the rows, many with the same timestamp. Timestamps
fall on window and day boundaries, lag by exactly the grace period or precede the Unix epoch, and
ranges extend to the minimum and maximum long values.
"""

import json
import math
import random

from quoteloom.defaults import DAY_MS, HOUR_MS, MINUTE_MS, WINDOW_MS
from quoteloom.schemas import INPUT_TABLES
from quoteloom.sources.inputs import table_path
from tests import avro_by_hand
from tests.building import write_parquet_file

START_MS = 1_709_510_400_000
HOT_TIMESTAMP_MS = START_MS + 30 * HOUR_MS
SYMBOLS = ["APPL"] * 8 + [
    *("appl", " APPL", "APPL\n", "GOOGL", "Googl", "GOOGL\t", "", "7203", "true"),
    *("ÖKRØZ", "ökrøz", "ＡＰＰＬ", "𝒜", 'A/B,"N"', "L" * 300, "NOLEV"),
]
PRICES = [100.0, 101.5, 99.25, 110.0, 90.0] * 4
PRICES += [0.0, -0.0, -3.0, math.nan, math.inf, 1e300, 5e-324]
LAGS_MS = [0] * 12
LAGS_MS += [
    1,
    WINDOW_MS,
    5 * MINUTE_MS,
    DAY_MS - WINDOW_MS,
    DAY_MS - 1,
    DAY_MS,
    3 * DAY_MS,
]
LONG_MIN, LONG_MAX = -(2**63), 2**63 - 1


def _times(rng: random.Random, count: int) -> list[int]:
    """Generate publish times in arrival order, clustered so quotes share windows and timestamps."""
    base_times = sorted(
        START_MS
        + 6 * HOUR_MS * rng.randrange(16)
        + WINDOW_MS * rng.choice([0, 0, 1, 2, 10, 11, 21])
        + rng.choice([-1, 0, 0, 1, 12_345])
        for _ in range(count)
    )
    times = [
        HOT_TIMESTAMP_MS if rng.random() < 0.2 else base_ms - rng.choice(LAGS_MS)
        for base_ms in base_times
    ]
    times[count // 2] = -45_001
    return times


def _generate_envelopes(rng: random.Random, count: int, keys: list) -> list[tuple]:
    offsets = sorted(rng.sample(range(-count, 50 * count), count))
    return [(seq, rng.choice(keys), ms) for seq, ms in zip(offsets, _times(rng, count))]


def _with_duplicates(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    return rows + rng.sample(rows, len(rows) // 10) + rows[:1] * (len(rows) // 2)


def _generate_payload(rng: random.Random) -> bytes | None:
    trade_time = rng.choice([None, 0, -1, START_MS, LONG_MIN, LONG_MAX])
    payload = avro_by_hand.encode_quote(
        rng.choice([1, 2, 2, 2, 9]), rng.choice(SYMBOLS), rng.choice(PRICES), trade_time
    )
    offset = rng.randrange(len(payload))
    corrupted = payload[:offset] + rng.randbytes(1) + payload[offset + 1 :]
    return rng.choice(
        [payload] * 4 + [None, payload[:offset], corrupted, payload + b"\x80"]
    )


def _generate_leverage_payload(rng: random.Random) -> bytes | None:
    symbol = rng.choice([*SYMBOLS, b"\xff"])
    price = rng.choice(PRICES)
    record = avro_by_hand.encode_string(symbol) + avro_by_hand.double_bytes(price)
    payload = avro_by_hand.encode_header(rng.choice([4, 4, 4, 1])) + record
    return rng.choice(
        [
            payload,
            payload,
            None,
            payload[: rng.randrange(len(payload))],
            payload + b"\1",
        ]
    )


def _generate_json_body(rng: random.Random, amount_field: str) -> str | None:
    fields = {
        "symbol": rng.choice(SYMBOLS + [None, 7203, ["APPL"]]),
        amount_field: rng.choice(
            [1.5, 7, -2.25, 0, "3e2", 123.456] * 3 + [None, "1,5", True]
        ),
        "isoDateTime": rng.choice(
            [None, "2024-03-10T02:30:00Z", "2024-02-29T23:59:59.123456789-05:00"] * 3
            + ["2023-02-29T00:00:00Z", "2024-03-05", 17]
        ),
    }
    body = json.dumps(
        fields, ensure_ascii=rng.random() < 0.5, indent=rng.choice([None, 1])
    )
    return rng.choice([body] * 12 + [None, body[:-1], f"[{body}]", body + "}"])


def _posts(rng: random.Random, count: int, amount_fields: list[str]) -> list[tuple]:
    ids = rng.sample(range(10 * count), count)
    bodies = [_generate_json_body(rng, rng.choice(amount_fields)) for _ in ids]
    return _with_duplicates(rng, list(zip(ids, _times(rng, count), bodies)))


def generate_dirty_rows(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    keys, choice = SYMBOLS + [None], rng.choice
    requests = [
        (seq, ms, symbol)
        for seq, symbol, ms in _generate_envelopes(rng, 200, SYMBOLS + ["NEW"])
    ]
    durations_ms = [
        -1,
        0,
        1,
        WINDOW_MS - 1,
        WINDOW_MS,
        HOUR_MS,
        3 * DAY_MS,
        40 * DAY_MS,
    ]
    lookback_minutes = [None, -1, 0, 1, 5, 300, 1440, 4320, 2**31 - 1]
    amounts = PRICES + [None]
    return {
        "quote_log": [
            (
                seq,
                key,
                ms,
                choice(keys),
                choice(amounts),
                choice([None, ms, ms - 7, -1, 2**62]),
            )
            for seq, key, ms in _generate_envelopes(rng, 3000, keys)
        ],
        "leverage_log": [
            (seq, key, ms, choice([key, key, None, "X"]), choice(PRICES + [None] * 6))
            for seq, key, ms in _generate_envelopes(
                rng, 300, SYMBOLS[:-1] + ["UNQUOTED"]
            )
        ],
        "quote_wire": [
            (*envelope, _generate_payload(rng))
            for envelope in _generate_envelopes(rng, 1500, keys)
        ],
        "quote_posts": _posts(rng, 500, ["tradeValue"] * 9 + ["TradeValue"]),
        "leverage_posts": _posts(rng, 200, ["leverage", "leveragePrice"]),
        "leverage_lookups": _with_duplicates(rng, requests),
        "count_requests": _with_duplicates(
            rng, [(*request, choice(lookback_minutes)) for request in requests]
        ),
        "interval_requests": _with_duplicates(
            rng,
            [
                (
                    request_id,
                    choice([symbol] * 9 + [None]),
                    choice([ms] * 8 + [None, LONG_MIN, 0]),
                    choice([ms + choice(durations_ms)] * 8 + [None, LONG_MAX]),
                )
                for request_id, ms, symbol in requests
            ],
        ),
        "route_rules": [
            (30, "APPL", "shadowed"),
            (-1, "aPPl", "first/choice=100%"),
            (2, "öKRØz", ""),
            (3, "GOOG_", "unused"),
            (4, "", "0042"),
            (5, "Ökrøz", "shadowed"),
        ],
        "leverage_wire": [
            (*envelope, _generate_leverage_payload(rng))
            for envelope in _generate_envelopes(rng, 200, SYMBOLS)
        ],
    }


def write_dirty_tables(data_dir: str, seed: int = 7) -> None:
    """Write each input table as Parquet, with its rows in random order."""
    for name, rows in generate_dirty_rows(seed).items():
        random.Random(seed).shuffle(rows)
        write_parquet_file(table_path(data_dir, name), rows, INPUT_TABLES[name])
