"""Test validation of posted JSON. The invalid request bodies are synthetic."""

import pytest

from quoteloom import schemas
from quoteloom.jobs.ingest import PostIngestor
from quoteloom.operators.posts import LEVERAGE_FEED, QUOTE_FEED, validate_posts
from tests.building import make_df
from tests.comparing import assert_rows_equal


def _quote_body_with_time(time_json: str) -> str:
    return f'{{"symbol": "A", "tradeValue": 1, "isoDateTime": {time_json}}}'


def _quote_body_with_price(price_json: str) -> str:
    return f'{{"symbol": "A", "tradeValue": {price_json}}}'


_DEEPLY_NESTED_JSON = '{"k": [' * 600 + "]}" * 600
QUOTE_BODIES = {
    _quote_body_with_price('"1.5", "extra": {"symbol": "B", "k": 1, "k": 2}'): (
        "A",
        1.5,
        None,
    ),
    _quote_body_with_price("-0.25E+1"): ("A", -2.5, None),
    _quote_body_with_price("0"): ("A", 0.0, None),
    _quote_body_with_price("1e-999"): ("A", 0.0, None),
    _quote_body_with_price("9007199254740993"): ("A", 9007199254740992.0, None),
    _quote_body_with_price("14.1999999999999992894573"): ("A", 14.2, None),
    _quote_body_with_price("2." + "0" * 5000): ("A", 2.0, None),
    _quote_body_with_price('null, "tradeValue": 2'): ("A", 2.0, None),
    ' \n{"tradeValue":1,\t"symbol":""}\r\n': ("", 1.0, None),
    '{"symbol": "7203", "tradeValue": 1}': ("7203", 1.0, None),
    f'{{"symbol": "7203", "tradeValue": 2.{"0" * 1500}}} ': ("7203", 2.0, None),
    _quote_body_with_price(f'1, "extra": {_DEEPLY_NESTED_JSON}'): ("A", 1.0, None),
    '{"symbol": "\\"q\\\\", "tradeValue": 1}': ('"q\\', 1.0, None),
    '{"symbol": "true", "tradeValue": 1}': ("true", 1.0, None),
    '{"symbol": 1, "symbol": "[x]", "tradeValue": 1}': ("[x]", 1.0, None),
    '{"\\u0073ymbol": " \\u00d6\\t\\"\\ud835\\udc9c", "tradeValue": 1}': (
        ' Ö\t"𝒜',
        1.0,
        None,
    ),
    _quote_body_with_time("null"): ("A", 1.0, None),
    _quote_body_with_time('"2021-11-04T10:22:35+02:00"'): ("A", 1.0, 1636014155000),
    _quote_body_with_time('"2021-12-04T09:02:22.000999999Z"'): (
        "A",
        1.0,
        1638608542000,
    ),
    _quote_body_with_time('"1969-12-31T23:59:59.9999Z"'): ("A", 1.0, -1),
    None: "malformed",
    "": "malformed",
    "null": "malformed",
    "{bad": "malformed",
    "{'symbol': 'A', 'tradeValue': 1}": "malformed",
    f"[{_quote_body_with_price('1')}]": "malformed",
    _quote_body_with_price("1") + " x": "malformed",
    _quote_body_with_price("1") + "}": "malformed",
    _quote_body_with_price("1") + "]": "malformed",
    _quote_body_with_price("1") + _quote_body_with_price("2"): "malformed",
    _quote_body_with_price("1")
    + ', "post": '
    + _quote_body_with_price("2"): "malformed",
    _quote_body_with_price("1,"): "malformed",
    _quote_body_with_price('1, "extra": {"k": 1'): "malformed",
    'null, "post": ' + _quote_body_with_price("2"): "malformed",
    _quote_body_with_price("01"): "malformed",
    _quote_body_with_price("NaN"): "malformed",
    _quote_body_with_price('1, "note": "raw\ttab"'): "malformed",
    "{}": "no_symbol",
    '{"Symbol": "A", "tradeValue": 1}': "no_symbol",
    '{"symbol": 7203, "tradeValue": 1}': "no_symbol",
    '{"symbol": 1e999, "tradeValue": 1}': "no_symbol",
    '{"symbol": false, "tradeValue": 1}': "no_symbol",
    '{"symbol": {"k": 1, "k": 2}, "tradeValue": 1}': "no_symbol",
    '{"symbol": "A", "symbol": null, "tradeValue": 1}': "no_symbol",
    '{"symbol": "A", "origin": {"tradeValue": 1}}': "no_value",
    _quote_body_with_price("null"): "no_value",
    **{
        _quote_body_with_price(amount): "bad_value"
        for amount in (
            *("1e999", "true", "[1]", '""', '"NaN"'),
            *('"1,5"', '" 1"', '"1\\n"', '"+1"', '"1d"'),
        )
    },
    **{
        _quote_body_with_time(time): "bad_time"
        for time in (
            "1636014155000",
            '""',
            '"2021-11-04"',
            '"2021-11-04T10:22:35"',
            '"2021-11-04 10:22:35Z"',
            '"2021-02-30T10:22:35Z"',
            '"2021-11-04T24:00:00Z"',
            '"2021-11-04T10:22:60Z"',
            '"2021-11-04T10:22:35+0200"',
            '"2021-11-04T10:22:35+02:60"',
            '"2021-11-04T10:22:35.1234567890Z"',
        )
    },
}
LEVERAGE_BODIES = {
    '{"symbol": "A", "leverage": 2, "leveragePrice": 3}': ("A", 2.0, None),
    '{"symbol": "A", "leverage": null, "leveragePrice": "3"}': ("A", 3.0, None),
    '{"symbol": "A", "leveragePrice": -3, "isoDateTime": "soon"}': ("A", -3.0, None),
    '{"symbol": "A", "leverage": "high", "leveragePrice": 3}': "bad_value",
    '{"symbol": "A", "leverage": null}': "no_value",
}


@pytest.mark.parametrize(
    ("feed", "expected"), [(QUOTE_FEED, QUOTE_BODIES), (LEVERAGE_FEED, LEVERAGE_BODIES)]
)
def test_validation_returns_parsed_values_or_rejection_reason(spark, feed, expected):
    bodies = list(expected)
    posts_df = make_df(
        spark,
        [(post_id, 0, body) for post_id, body in enumerate(bodies)],
        schemas.POSTS,
    )
    actual = {
        bodies[row.post_id]: row.reason
        or (row.symbol, row[feed.amount_column], row.trade_time)
        for row in validate_posts(posts_df, feed).collect()
    }
    assert actual == expected


def test_ingestion_deduplicates_posts_across_overlapping_loads(spark, tmp_path):
    valid = (1, 10, _quote_body_with_price("5"))
    retried = (2, 10, _quote_body_with_price("5"))
    malformed = (3, 30, "{")
    ingestor = PostIngestor(spark, QUOTE_FEED, str(tmp_path))
    ingestor.add(make_df(spark, [valid, valid, malformed], schemas.POSTS))
    ingestor.add(make_df(spark, [valid, retried, malformed, malformed], schemas.POSTS))
    assert_rows_equal(
        ingestor.log.read(),
        [(1, "A", 10, "A", 5.0, None), (2, "A", 10, "A", 5.0, None)],
    )
    assert_rows_equal(ingestor.quarantine.read(), [(*malformed, "malformed")])
