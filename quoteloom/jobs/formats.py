"""Convert records between typed logs, encoded topic dumps and Avro archives."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from quoteloom import records, schemas
from quoteloom.operators.joins import lookup_join
from quoteloom.operators.topics import decode_leverage
from quoteloom.operators.wire import (
    decode_records,
    find_undecoded_records,
    clear_valid_payloads,
)
from quoteloom.runtime import cached, truncate_lineage, run_concurrently
from quoteloom.sources.avro_files import write_avro
from quoteloom.sources.datasets import Snapshot
from quoteloom.sources.files import Folder


def decode_dump(
    encoded: DataFrame,
    output_dir: str,
    versions: Mapping[int, records.Record] = records.QUOTE_VERSIONS,
) -> DataFrame:
    """Decode quotes into a typed log and a quarantine; return their union with a ``status``."""
    valid, rejected = _write_log_and_quarantine(
        decode_records(encoded, versions), output_dir, "quote_log"
    )
    return rejected.unionByName(
        valid.withColumn("status", lit("ok")), allowMissingColumns=True
    )


def decode_leverage_dump(
    encoded: DataFrame, output_dir: str, schema_id: int = records.LEVERAGE_PRICE_ID
) -> DataFrame:
    """Decode leverage records into a typed log, including tombstones, and a quarantine.

    Returns their union with ``status`` and ``is_current``, which flags each key's latest record
    unless it is a tombstone. Corrupt records are not logged, so they never update or delete a key.
    """
    log, rejected = _write_log_and_quarantine(
        decode_leverage(encoded, schema_id), output_dir, "leverage_log"
    )
    latest_seq = truncate_lineage(
        log.groupBy("record_key").agg(F.max("seq").alias("last_seq"))
    )
    valid = lookup_join(log, latest_seq, ["record_key"]).selectExpr(
        *schemas.ENVELOPE.names,
        "if(leverage IS NULL, 'delete', 'ok') AS status",
        "symbol",
        "leverage",
        "leverage IS NOT NULL AND seq <=> last_seq AS is_current",
    )
    return valid.unionByName(
        rejected.withColumn("is_current", lit(False)), allowMissingColumns=True
    )


def _write_log_and_quarantine(
    decoded: DataFrame, output_dir: str, log_name: str
) -> tuple[DataFrame, DataFrame]:
    """Write both datasets; return the log and the envelope and ``status`` of quarantined rows."""
    spark = decoded.sparkSession
    log = Snapshot(spark, f"{output_dir}/{log_name}", schemas.INPUT_TABLES[log_name])
    quarantine = Snapshot(spark, f"{output_dir}/quarantine", schemas.REJECTED_RECORDS)
    with cached(clear_valid_payloads(decoded)) as df:
        valid = log.replace(df.filter("status = 'ok'"))
        rejected = quarantine.replace(find_undecoded_records(df))
    return valid, rejected.selectExpr(*schemas.ENVELOPE.names, "reason AS status")


def write_record_schemas(spark: SparkSession, path: str, namespace: str | None) -> None:
    """Write each topic record's Avro schema to ``NAME.avsc`` for downstream consumers."""
    folder = Folder(spark, path)
    for record in records.TOPIC_RECORDS:
        folder.write_text(f"{record.name}.avsc", record.avro_schema(namespace))


def export_topics(encoded: DataFrame, output_dir: str) -> DataFrame:
    """Write encoded records partitioned by ``topic`` and return the stored records."""
    dump = Snapshot(
        encoded.sparkSession, f"{output_dir}/topics", encoded.schema, ["topic"]
    )
    return dump.replace(encoded)


def archive_quotes(quote_log: DataFrame, output_dir: str) -> str:
    """Archive quote payloads as Avro, quarantine incomplete ones, and return the archive path."""
    reason = when(col("symbol").isNull(), "no_symbol").when(
        col("trade_value").isNull(), "no_value"
    )
    validated = quote_log.withColumn("reason", reason)
    spark = quote_log.sparkSession
    archive_path = f"{output_dir}/archive"
    quarantine = Snapshot(spark, f"{output_dir}/quarantine", schemas.REJECTED_QUOTES)
    run_concurrently(
        spark,
        lambda: write_avro(
            validated.filter("reason IS NULL"), archive_path, records.STOCK_QUOTE
        ),
        lambda: quarantine.replace(validated.filter("reason IS NOT NULL")),
    )
    return archive_path
