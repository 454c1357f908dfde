"""Plans that encode and decode topic records and Avro archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom import records
from quoteloom.jobs.formats import (
    archive_quotes,
    decode_dump,
    decode_leverage_dump,
    export_topics,
)
from quoteloom.operators.counts import count_totals, count_windows
from quoteloom.operators.lateness import filter_on_time_quotes
from quoteloom.operators.leverage import with_final_leverage
from quoteloom.operators.posts import (
    FEEDS,
    to_accepted_records,
    validate_and_deduplicate_posts,
)
from quoteloom.operators.routing import route
from quoteloom.operators.topics import (
    encode_leverage,
    encode_quotes,
    encode_routed,
    encode_totals,
    encode_windows,
)
from quoteloom.plans.inputs import read_leverage_log, read_posts, read_quotes
from quoteloom.runtime import new_workspace_path
from quoteloom.sources.avro_files import read_avro
from quoteloom.sources.inputs import read_table


def wire_decode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decode a quote topic dump into a typed log, reporting a failure reason per invalid record."""
    output_dir = output_dir or new_workspace_path(spark, "wire-decode")
    return decode_dump(read_table(spark, data_dir, "quote_wire"), output_dir)


def leverage_wire_decode(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_id: int = records.LEVERAGE_PRICE_ID,
) -> DataFrame:
    """Decode a leverage topic dump, distinguishing tombstones from corrupt records."""
    output_dir = output_dir or new_workspace_path(spark, "leverage-decode")
    return decode_leverage_dump(
        read_table(spark, data_dir, "leverage_wire"), output_dir, schema_id
    )


def _export_records(encoded: DataFrame, output_dir: str | None) -> DataFrame:
    exported = export_topics(
        encoded, output_dir or new_workspace_path(encoded.sparkSession, "export")
    )
    return exported.withColumn("payload_hex", F.hex("payload")).drop("payload")


def post_topic_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    quote_schema_id: int = records.STOCK_QUOTE_ID,
    leverage_schema_id: int = records.LEVERAGE_PRICE_ID,
) -> DataFrame:
    """Export valid posts as serialized key-value records for the two input topics."""
    quotes, leverage = (
        to_accepted_records(
            validate_and_deduplicate_posts(read_posts(spark, data_dir, feed), feed),
            feed,
        )
        for feed in FEEDS
    )
    quotes = encode_quotes(quotes, quote_schema_id)
    return _export_records(
        quotes.union(encode_leverage(leverage, leverage_schema_id)), output_dir
    )


def routed_topic_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_id: int = records.PROCESSED_QUOTE_ID,
) -> DataFrame:
    """Export routed quotes as serialized key-value records for the three output topics."""
    quotes = read_quotes(spark, data_dir)
    log = read_leverage_log(spark, data_dir)
    routed = route(with_final_leverage(quotes, log))
    return _export_records(encode_routed(routed, schema_id), output_dir)


def count_topic_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_id: int = records.QUOTES_PER_WINDOW_ID,
) -> DataFrame:
    """Export final totals and window counts as serialized key-value records for their topics."""
    quotes = read_quotes(spark, data_dir)
    windows = encode_windows(count_windows(filter_on_time_quotes(quotes)), schema_id)
    return _export_records(
        encode_totals(count_totals(quotes)).union(windows), output_dir
    )


def leverage_topic_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema_id: int = records.LEVERAGE_PRICE_ID,
) -> DataFrame:
    """Export the serialized leverage log, with deletes as tombstones, to seed a new topic."""
    return _export_records(
        encode_leverage(read_leverage_log(spark, data_dir), schema_id), output_dir
    )


def avro_roundtrip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive quotes as Avro files and read them back with the wider processed-quote schema."""
    output_dir = output_dir or new_workspace_path(spark, "avro")
    archive = archive_quotes(read_table(spark, data_dir, "quote_log"), output_dir)
    return read_avro(spark, archive, records.PROCESSED_QUOTE)
