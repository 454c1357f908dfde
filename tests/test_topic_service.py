"""The service reads each record from both encoded input topics once, whether valid or not."""

from quoteloom import schemas
from quoteloom.defaults import LEVERAGE_TOPIC, QUOTES_TOPIC
from quoteloom.operators.topics import encode_leverage, encode_quotes
from quoteloom.sources.folder_topics import FolderTopics
from quoteloom.streaming.application import start_ordered_topic_service
from quoteloom.streaming.runner import wait_for
from quoteloom.tables.leverage import BY_PUBLISH_TIME
from quoteloom.tables.outputs import Outputs
from tests.building import make_df, make_log_record
from tests.comparing import assert_rows_equal


def test_reads_each_record_once_and_quarantines_invalid_records(spark, tmp_path):
    quote_rows = [
        make_log_record(1, "A", 10),
        *[make_log_record(2, "A", 30)] * 2,
        (3, None, 30, "A", 1.0),
    ]
    leverage_rows = [make_log_record(1, "A", 5, 2.0), make_log_record(3, "A", 20, None)]
    # The corrupt payloads are synthetic test data.
    corrupt_rows = [
        (4, "A", 40, None, QUOTES_TOPIC),
        (2, "A", 6, b"junk", LEVERAGE_TOPIC),
    ]
    messages_df = (
        make_df(
            spark,
            corrupt_rows,
            schemas.build_schema(schemas.ENCODED_LOG, topic=schemas.STRING),
        )
        .unionByName(encode_quotes(make_df(spark, quote_rows, schemas.QUOTE_LOG)))
        .unionByName(
            encode_leverage(make_df(spark, leverage_rows, schemas.LEVERAGE_LOG))
        )
    )
    topics = FolderTopics(spark, f"{tmp_path}/topics")
    topics.send(messages_df.coalesce(1), 0)
    outputs = Outputs(spark, f"{tmp_path}/service", leverage_order=BY_PUBLISH_TIME)

    checkpoint_dir = f"{tmp_path}/progress"
    query = start_ordered_topic_service(
        topics.stream(), outputs, lambda *_: None, checkpoint_dir
    )
    wait_for(query)

    assert_rows_equal(
        outputs.routed.read().select("seq", "leverage"),
        [(1, 2.0), (2, None), (2, None)],
    )
    assert_rows_equal(outputs.totals.read(), [("A", 3)])
    skipped_quotes_df = outputs.skipped_quotes.read().select("seq", "reason")
    assert_rows_equal(skipped_quotes_df, [(3, "no_key"), (4, "no_payload")])
    skipped_leverage_df = outputs.skipped_leverage.read().select("payload", "reason")
    assert_rows_equal(skipped_leverage_df, [(b"junk", "bad_header")])
    assert sum(progress.numInputRows for progress in query.recentProgress) == 8
