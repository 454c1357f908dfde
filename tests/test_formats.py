"""Tests for record serialization and Avro files. The malformed payloads are synthetic."""

import datetime
import json
import math
import random
import struct
import threading
from collections import Counter

import pytest

from quoteloom import records, schemas
from quoteloom.defaults import LEVERAGE_TOPIC, QUOTES_TOPIC, TOTALS_TOPIC, WINDOWS_TOPIC
from quoteloom.operators.topics import encode_routed, encode_totals
from quoteloom.operators.wire import decode_records
from quoteloom.plans import application, application_sql, formats, ingest_sql
from quoteloom.plans.inputs_sql import LOG_CTES, topic_sql
from quoteloom.sources import kafka
from quoteloom.sources.avro_files import write_avro
from quoteloom.sources.inputs import table_path
from tests.avro_by_hand import (
    decode_quote,
    double_bytes,
    encode_header,
    long_bytes,
    optional,
    encode_quote,
    encode_string,
)
from tests.building import make_df, write_parquet_file
from tests.comparing import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted_rows,
    fetch_sql_rows,
)


def test_decoding_matches_reference_decoder(spark, data_dir):
    encoded_rows = fetch_sql_rows("FROM quote_wire", data_dir)
    expected = [
        (*envelope, *decode_quote(payload)) for *envelope, payload in encoded_rows
    ]
    assert_rows_equal(formats.wire_decode(spark, data_dir), expected)


def test_malformed_leverage_record_does_not_upsert_or_delete_key(spark, data_dir):
    # A leverage record has the same layout as a quote without a trade time, but its own schema ID.
    header_mapping = {
        encode_header(4): encode_header(1),
        encode_header(1): encode_header(9),
        encode_header(2): encode_header(9),
    }
    rows, latest_seq_by_key = [], {}
    for seq, key, record_ms, payload in fetch_sql_rows(
        "FROM leverage_wire ORDER BY seq", data_dir
    ):
        payload = payload and header_mapping.get(payload[:5], payload[:5]) + payload[5:]
        status, symbol, leverage, _ = decode_quote(payload)
        rows.append(
            (
                seq,
                key,
                record_ms,
                status.replace("no_payload", "delete"),
                symbol,
                leverage,
            )
        )
        if status in ("ok", "no_payload"):
            latest_seq_by_key[key] = seq
    expected = [
        (*row, row[3] == "ok" and latest_seq_by_key[row[1]] == row[0]) for row in rows
    ]
    assert_rows_equal(formats.leverage_wire_decode(spark, data_dir), expected)


def test_malformed_payloads_get_expected_status(spark):
    payload_prefix = encode_header(2) + encode_string("A") + double_bytes(1.0)
    cases = [
        (None, "no_payload"),
        (b"", "bad_header"),
        (b"\0\0\0\1", "bad_header"),
        (b'{"symbol": "A"}', "bad_header"),
        (encode_header(2**32 - 1), "unknown_schema"),
        (encode_header(1), "bad_record"),
        (encode_header(1) + long_bytes(-1) + bytes(20), "bad_record"),
        (encode_header(1) + long_bytes(2**63 - 1) + bytes(20), "bad_record"),
        (encode_header(1) + b"\x80" * 10 + bytes(20), "bad_record"),
        (payload_prefix, "bad_record"),
        (payload_prefix + long_bytes(2) + bytes(9), "bad_record"),
        (payload_prefix + long_bytes(-1) + bytes(9), "bad_record"),
        (payload_prefix + long_bytes(1) + b"\x80", "bad_record"),
        (payload_prefix + b"\x80\x00", "ok"),
        (payload_prefix + long_bytes(0) + b"trailing", "ok"),
        (encode_quote(1, b"a\xff\xe2\x82", 1.0, None), "ok"),
    ]
    rows = [(seq, "K", 0, payload) for seq, (payload, _) in enumerate(cases)]
    decoded_df = decode_records(
        make_df(spark, rows, schemas.ENCODED_LOG), records.QUOTE_VERSIONS
    )
    actual = collect_sorted_rows(decoded_df.select("seq", "status", "symbol"))
    assert [status for _, status, _ in actual] == [status for _, status in cases]
    assert actual[-1][2] == "a��"


def test_encode_decode_round_trip_is_bit_exact(spark):
    rng = random.Random(1)
    doubles = [0.0, -0.0, 5e-324, math.inf, -math.inf, math.nan, -math.nan]
    doubles += struct.unpack("<500d", rng.randbytes(4000))
    longs = [None, -(2**63), 2**63 - 1] + [
        sign * 2**bits for sign in (1, -1) for bits in range(63)
    ]
    rows = [
        (
            seq,
            "é" * rng.choice([0, 1, 32, 9000]),
            0,
            value,
            rng.choice(longs),
            leverage,
            "t",
        )
        for seq, (value, leverage) in enumerate(zip(doubles, [None, *doubles]))
    ]
    expected = [
        (seq, encode_quote(3, symbol, value, time) + optional(double_bytes, leverage))
        for seq, symbol, _, value, time, leverage, _ in rows
    ]
    encoded_df = encode_routed(make_df(spark, rows, schemas.ROUTED_QUOTES))
    assert_rows_equal(encoded_df.select("seq", "payload"), expected)
    decoded_df = decode_records(encoded_df, {3: records.PROCESSED_QUOTE}).drop(
        "payload"
    )
    assert_rows_equal(encode_routed(decoded_df).select("seq", "payload"), expected)


def test_rejects_schema_versions_that_are_not_append_only(spark):
    versions = {1: records.LEVERAGE_PRICE, 2: records.STOCK_QUOTE}
    with pytest.raises(ValueError, match="only append"):
        decode_records(make_df(spark, [], schemas.ENCODED_LOG), versions)


def test_routed_export_contains_processed_quotes(spark, data_dir):
    columns = "seq, topic, symbol, record_ms, trade_value, trade_time, leverage"
    expected = []
    for *envelope, value, time, leverage in fetch_sql_rows(
        f"WITH {LOG_CTES} SELECT {columns} FROM replayed", data_dir
    ):
        payload = encode_quote(3, envelope[2], value, time) + optional(
            double_bytes, leverage
        )
        expected.append((*envelope, payload.hex().upper()))
    assert_rows_equal(formats.routed_topic_export(spark, data_dir), expected)


def test_post_export_contains_accepted_posts_from_both_feeds(spark, data_dir):
    quotes = fetch_sql_rows(ingest_sql.QUOTE_INGEST, data_dir)
    prices = fetch_sql_rows(ingest_sql.LEVERAGE_INGEST, data_dir)
    messages = [
        (seq, QUOTES_TOPIC, key, ms, encode_quote(2, *quote))
        for seq, key, ms, *quote in quotes
    ]
    messages += [
        (
            seq,
            LEVERAGE_TOPIC,
            key,
            ms,
            encode_header(4) + encode_string(symbol) + double_bytes(leverage),
        )
        for seq, key, ms, symbol, leverage in prices
    ]
    expected = [(*envelope, payload.hex().upper()) for *envelope, payload in messages]
    assert_rows_equal(formats.post_topic_export(spark, data_dir), expected)


def test_count_export_contains_totals_and_live_windows(spark, data_dir):
    totals = [
        ("count-total-by-symbol-topic", symbol, count.to_bytes(8, "big"))
        for symbol, count in fetch_sql_rows(f"WITH {LOG_CTES} FROM totals", data_dir)
    ]
    windows = [
        (
            "count-window-by-symbol-topic",
            symbol,
            encode_header(5)
            + encode_string(symbol)
            + b"".join(map(long_bytes, long_fields)),
        )
        for symbol, *long_fields in fetch_sql_rows(
            f"WITH {LOG_CTES} FROM live_windows", data_dir
        )
    ]
    expected = [
        (topic, key, payload.hex().upper()) for topic, key, payload in totals + windows
    ]
    assert_rows_equal(formats.count_topic_export(spark, data_dir), expected)


def test_leverage_export_writes_deletes_as_tombstones(spark, data_dir):
    expected = []
    for seq, key, record_ms, symbol, leverage in fetch_sql_rows(
        "FROM leverage_log", data_dir
    ):
        payload_prefix = encode_header(4) + encode_string(
            key if symbol is None else symbol
        )
        payload = (
            None
            if leverage is None
            else (payload_prefix + double_bytes(leverage)).hex().upper()
        )
        expected.append((seq, "leverage-prices-topic", key, record_ms, payload))
    assert_rows_equal(formats.leverage_topic_export(spark, data_dir), expected)


def test_wire_stream_routes_all_decodable_keyed_records(spark, data_dir):
    keyed_records_sql = f"""
        WITH {LOG_CTES} SELECT w.seq, record_key, payload, leverage, {topic_sql("record_key")}
        FROM quote_wire w LEFT JOIN last_records USING (record_key) WHERE record_key IS NOT NULL"""
    expected = [
        (seq, key, *decode_quote(payload)[2:], leverage, topic)
        for seq, key, payload, leverage, topic in fetch_sql_rows(
            keyed_records_sql, data_dir
        )
        if decode_quote(payload)[0] == "ok"
    ]
    assert_rows_equal(application.wire_stream_job(spark, data_dir), expected)


def test_encoded_outputs_decode_to_typed_stream_results(spark, data_dir, tmp_path):
    decoded_rows = [
        (*envelope, *decode_quote(payload)[1:])
        for *envelope, payload in fetch_sql_rows("FROM quote_wire", data_dir)
    ]
    write_parquet_file(f"{tmp_path}/decoded.parquet", decoded_rows, schemas.QUOTE_LOG)
    expected_sql = f"""
        WITH quote_log AS (FROM '{tmp_path}/decoded.parquet')
        SELECT * EXCLUDE seq FROM ({application_sql.QUOTE_STREAM_JOB})"""
    assert_matches_sql(
        application.topic_service_job(spark, data_dir), expected_sql, data_dir
    )


def test_posts_produce_expected_messages_on_all_seven_topics(spark, data_dir, tmp_path):
    prices = fetch_sql_rows(ingest_sql.LEVERAGE_INGEST, data_dir)
    messages = [
        (
            LEVERAGE_TOPIC,
            key,
            seq,
            ms,
            None,
            encode_header(4) + encode_string(key) + double_bytes(price + 0),
        )
        for seq, key, ms, _, price in prices
    ]
    routed_sql = f"""
        SELECT post_id, record_ms, r.symbol, r.trade_value + 0, r.trade_time, leverage, topic
        FROM ({application_sql.LIVE_POSTS_JOB}) r
        JOIN ({ingest_sql.QUOTE_INGEST}) USING (post_id)"""
    totals, windows = Counter(), Counter()
    for seq, ms, key, value, time, leverage, topic in fetch_sql_rows(
        routed_sql, data_dir
    ):
        enriched_payload = encode_quote(3, key, value + 0, time)
        enriched_payload += optional(lambda price: double_bytes(price + 0), leverage)
        messages.append(
            (QUOTES_TOPIC, key, seq, ms, None, encode_quote(2, key, value + 0, time))
        )
        messages.append((topic, key, seq, ms, None, enriched_payload))
        totals[key] += 1
        windows[key, ms - ms % 30_000] += 1
    messages += [
        (TOTALS_TOPIC, key, None, None, None, n.to_bytes(8))
        for key, n in totals.items()
    ]
    for (key, start), count in windows.items():
        record = encode_string(key) + b"".join(
            map(long_bytes, (start, start + 30_000, count))
        )
        messages.append(
            (WINDOWS_TOPIC, key, None, None, start, encode_header(5) + record)
        )
    actual_df = application.posts_to_topics_job(
        spark, data_dir, str(tmp_path), "org.example.quotes"
    )
    assert_rows_equal(
        actual_df,
        [(*envelope, payload.hex().upper()) for *envelope, payload in messages],
    )
    avro_schemas = [
        json.loads(file.read_text()) for file in tmp_path.glob("schemas/*.avsc")
    ]
    assert [schema["namespace"] for schema in avro_schemas] == [
        "org.example.quotes"
    ] * 4


def test_publisher_runs_concurrently_with_service(spark, tmp_path, monkeypatch):
    posts = [(post_id, post_id, "{}") for post_id in range(30)]
    for name in ("quote_posts", "leverage_posts"):
        write_parquet_file(table_path(tmp_path, name), posts, schemas.POSTS)
    run_counts = Counter()
    barrier = threading.Barrier(2, timeout=20)

    def fake_wait_for(job: str) -> None:
        run_counts[job] += 1
        if (job, run_counts[job]) not in [("publisher", 1), ("service", 3)]:
            barrier.wait()

    monkeypatch.setattr(
        application, "start_publisher", lambda *_, settings: "publisher"
    )
    monkeypatch.setattr(
        application, "start_ordered_topic_service", lambda *_: "service"
    )
    monkeypatch.setattr(application, "wait_for", fake_wait_for)
    application.posts_to_topics_job(spark, str(tmp_path))
    assert run_counts == {"publisher": 3, "service": 3}


def test_avro_files_embed_service_schema(spark, tmp_path):
    quotes_df = make_df(spark, [(1, "A", 0, 1.5)], schemas.QUOTES).coalesce(1)
    write_avro(quotes_df, str(tmp_path), records.STOCK_QUOTE)
    content = next(tmp_path.rglob("part-*.avro")).read_bytes().decode("latin-1")
    writer_schema, _ = json.JSONDecoder().raw_decode(content, content.index('{"type"'))
    assert writer_schema["name"] == "StockQuote"
    assert writer_schema["fields"] == [
        {"name": "symbol", "type": "string"},
        {"name": "tradeValue", "type": "double"},
        {"name": "tradeTime", "type": ["null", "long"], "default": None},
    ]


def test_kafka_messages_convert_to_log_records_preserving_per_key_order(spark):
    sent_at = datetime.datetime.fromtimestamp(1.5, datetime.timezone.utc)
    messages_df = make_df(
        spark,
        [
            (b"A", b"\1", 3, 7, sent_at),
            (b"A", None, 3, 8, sent_at),
            (None, b"\2", 0, 8, sent_at),
        ],
        "key binary, value binary, partition int, offset long, timestamp timestamp",
    )
    actual = collect_sorted_rows(kafka.to_encoded_log(messages_df))
    assert len({seq for seq, *_ in actual}) == 3
    expected = [["A", 1500, b"\1"], [None, 1500, b"\2"], ["A", 1500, None]]
    assert [rest for _, *rest in actual] == expected


def test_encoded_records_convert_to_kafka_messages(spark):
    messages_df = kafka.to_messages(
        encode_totals(make_df(spark, [("Ö", 258)], schemas.TOTALS))
    )
    assert_rows_equal(
        messages_df, [("count-total-by-symbol-topic", "Ö".encode(), bytes(6) + b"\1\2")]
    )
