"""Queries that apply each operator to a full table, as functions of ``(spark, data_dir)``.

Texts, ids and spans are reported as digests, so that two runs can be compared row by row.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from quoteloom.llm.decontamination import find_contamination
from quoteloom.llm.documents import KEY_COLUMNS, select_keyed_texts, join_results
from quoteloom.llm.expressions import WORD_PATTERN, extract_matches
from quoteloom.llm.license_scan import scan_licenses
from quoteloom.llm.packing import SEQUENCE_TOKENS, pack_pieces
from quoteloom.llm.quality import evaluate_quality
from quoteloom.llm.secret_scan import PATTERNS, find_secrets
from quoteloom.llm.sharding import MAX_SHARD_BYTES, Sharding, text_bytes
from quoteloom.llm.simhash import find_near_duplicate_groups
from quoteloom.llm.substring_dedup import remove_repeated_words
from quoteloom.llm.suffix_dedup import remove_repeated_bytes
from quoteloom.llm.tokenizing import tokenize_into_pieces, resolve_tokenizer_path
from quoteloom.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from quoteloom.runtime import new_workspace_path
from quoteloom.sources.inputs import table_path

# The training tokenizer, which drops whitespace, and its end-of-document token id.
TOKENIZER = "word_bpe_49k.json"
END_ID = 1

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def build_training_pieces(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces that fit the training sequence length."""
    path = resolve_tokenizer_path(TOKENIZER, tokenizer_dir)
    return tokenize_into_pieces(docs, path, END_ID, SEQUENCE_TOKENS, by_word=True)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each document's length, repetition and distance from its language reference."""
    return evaluate_quality(read_corpus_table(spark, data_dir)).drop("text_hash")


def packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize the documents and assign each piece to a training sequence."""
    pieces = build_training_pieces(read_corpus_table(spark, data_dir), tokenizer_dir)
    packed = pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))
    return packed.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def sharding(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    max_bytes: int = MAX_SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-limited shards and return each document's shard assignment."""
    output_dir = output_dir or new_workspace_path(spark, "shards")
    shards, manifest = Sharding(max_bytes).write(
        read_corpus_table(spark, data_dir), output_dir
    )
    assignments = shards.select("doc_id", text_bytes().alias("n_bytes"), "shard_id")
    return assignments.join(manifest, "shard_id").select(
        "doc_id", "n_bytes", *manifest.columns
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings, keeping the first occurrence of each."""
    return remove_repeated_bytes(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using URL rules, falling back to models trained from the rules."""
    return filter_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the license families whose notices appear in each document."""
    licenses = scan_licenses(read_corpus_table(spark, data_dir))
    return licenses.withColumn("families", array_join("families", ",")).drop(
        "text_hash"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets and count those classified as live or as examples.

    The table has no repository column, so each document is treated as a repository owned by its
    source. Spans of base kinds cover the full match, so an assignment's span starts at the name.
    """
    docs = read_corpus_table(spark, data_dir)
    base_kinds = [pattern.kind for pattern in PATTERNS if pattern.base]
    is_base = col("kind").isin(base_kinds)
    start = when(is_base, col("match_start")).otherwise(col("start"))
    span = struct(start, "kind_no", concat_ws(":", "kind", start, "end").alias("label"))
    span_filters = {"base_spans": is_base, "spans": col("reported")}
    count_filters = {f"n_{kind}": col("kind") == kind for kind in base_kinds} | {
        "n_live": col("reported") & (col("verdict") == "live"),
        "n_examples": col("reported") & (col("verdict") == "example"),
    }
    findings = (
        find_secrets(docs)
        .groupBy(*KEY_COLUMNS)
        .agg(
            *(
                count_if(condition).alias(name)
                for name, condition in count_filters.items()
            ),
            *(
                collect_list(when(condition, span)).alias(name)
                for name, condition in span_filters.items()
            ),
        )
    )
    base_spans, spans = (
        concat_ws(",", sort_array(name)["label"]) for name in span_filters
    )
    return join_results(select_keyed_texts(docs).select(*KEY_COLUMNS), findings).select(
        "doc_id",
        *(zeroifnull(f"n_{kind}").alias(f"n_{kind}") for kind in base_kinds),
        sha2(base_spans, 256).alias("base_sha256"),
        spans.alias("spans"),
        *(zeroifnull(name).alias(name) for name in ("n_live", "n_examples")),
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components of SimHashes within Hamming distance 2."""
    fingerprint_hex = lower(lpad(F.hex("fingerprint"), 16, "0"))
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's overlap with benchmark items using word 13-grams."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all occurrences of every repeated sequence of 35 words."""
    deduped = remove_repeated_words(read_corpus_table(spark, data_dir))
    return deduped.withColumn(
        "kept", extract_matches(col("kept"), WORD_PATTERN)
    ).select(
        "doc_id",
        "n_words",
        (col("n_words") - size("kept")).alias("n_removed"),
        sha2(concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )
