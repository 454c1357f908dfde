"""Classify paragraphs by license family using a trained model and built-in Spark functions.

Each paragraph is represented by its set of word unigrams and bigrams. Multinomial logistic
regression, with an extra class for non-license text, predicts a family and a probability calibrated
on held-out paragraphs. A prediction is confirmed only if the paragraph also overlaps enough with
one of that family's templates, including a distinctive bigram. Generic wording such as "released
under the terms of" matches many families and cannot confirm any of them.

Paragraphs are split at blank lines, so hard-wrapped notices stay intact. The classifier predicts
one family per input, but a paragraph may contain several notices or mostly unrelated text. Its
individual lines, and its groups of lines up to a sentence-ending line, are therefore classified too.
"""

import re
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_max,
    array_position,
    arrays_overlap,
    arrays_zip,
    broadcast,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    desc,
    exists,
    exp,
    explode,
    get,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from quoteloom.llm.documents import KEY_COLUMNS, select_keyed_texts, join_results
from quoteloom.llm.expressions import (
    nested_literal,
    constant_table,
    let,
    extract_matches,
    total,
)
from quoteloom.llm.license_notices import NOTICES, UNKNOWN, generate_labelled_paragraphs
from quoteloom.llm.staging import staged
from quoteloom.operators.columns import with_column_no_pushdown

MAX_EXAMPLES = 50_000
MAX_FEATURES = 20_000
MIN_PROBABILITY = 0.5
MIN_TEMPLATE_SHARE = 0.5
# Lines without letters or digits count as blank, such as a bare "#" or " *" in a comment.
PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}]*\n"

_SENTENCE_END_PATTERN = r"[.!?][ \t\r]*\n"
# Do not split names that wrap at a hyphen, such as BY-NC.
_LINE_END_PATTERN = r"\n(?<!\w-\r?\n)"
_WORD_PATTERN = r"[a-z0-9\p{L}]+"
# Stop words are only informative in a bigram with a non-stop word.
_STOP_WORD_PATTERN = (
    "(a|an|and|are|as|at|be|by|for|from|in|is|it|no|of|on|or|that|the|this|to|was|with)"
)
_FOLDS = 5
_TEMPERATURES = [2 ** (step / 4) for step in range(-8, 9)]
_PARAGRAPH_KEYS = [*KEY_COLUMNS, "paragraph_no"]
_PASSAGE_KEYS = [*_PARAGRAPH_KEYS, "passage_no", "is_line"]
_LABELLED_SCHEMA = "family string, text string"
_TEMPLATES_TYPE = "map<string, array<struct<pairs array<int>, telling array<int>>>>"


@dataclass(frozen=True)
class LicenseModel:
    """Classifier parameters: n-gram ``features``, ``weights[feature][family]`` and template bigrams."""

    families: list[str]
    features: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    templates: dict[str, list[dict[str, list[int]]]]
    temperature: float = 1.0


def fit_license_model(
    spark: SparkSession,
    examples: DataFrame | None = None,
    templates: Mapping[str, Sequence[str]] = NOTICES,
    max_examples: int = MAX_EXAMPLES,
    max_features: int = MAX_FEATURES,
) -> LicenseModel:
    """Train on examples with ``text`` and ``family`` columns, defaulting to augmented templates.

    At most ``max_examples`` paragraphs are sampled by hash, and one in five is held out for
    temperature scaling. The vocabulary is limited to the ``max_features`` most frequent n-grams.
    """
    if examples is None:
        examples = constant_table(
            spark, list(generate_labelled_paragraphs(templates)), _LABELLED_SCHEMA
        )
    sample = (
        examples.select("family", "text").dropna().orderBy(xxhash64("text"), "family")
    )
    template_rows = [
        {"family": family, "text": text}
        for family in templates
        for text in templates[family]
    ]
    is_held_out = pmod(xxhash64("text"), lit(_FOLDS)) == 0
    labelled = (
        sample.limit(max_examples)
        .withColumn("role", when(is_held_out, "held out").otherwise("example"))
        .union(
            constant_table(spark, template_rows, _LABELLED_SCHEMA).withColumn(
                "role", lit("template")
            )
        )
        .coalesce(1)
    )
    vocabulary = _frequent_ngrams(labelled, max_features)
    with staged(
        _with_features(labelled, labelled.columns, vocabulary), "license-examples"
    ) as featurized:
        model = _fit_logistic_regression(
            featurized.filter("role != 'held out'"), vocabulary
        )
        return replace(
            model,
            temperature=_fit_temperature(featurized.filter("role = 'held out'"), model),
        )


def classify_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    paragraph_break: str = PARAGRAPH_BREAK_PATTERN,
    min_probability: float = MIN_PROBABILITY,
    min_template_share: float = MIN_TEMPLATE_SHARE,
) -> DataFrame:
    """Classify each paragraph and its passages, keeping predictions that meet ``min_probability``.

    Texts are split on the ``paragraph_break`` regex. Returns one row per paragraph and family with
    ``doc_id``, ``text_hash``, ``paragraph_no`` (zero-based), ``family``, ``probability``,
    ``template_share`` (the largest fraction of any one template's bigrams matched) and
    ``confirmed`` (true if that fraction meets ``min_template_share``). A template is only
    considered if at least one of its distinctive bigrams matches.
    """

    def compute_overlap(template: Column) -> Column:
        matched_bigrams = array_intersect(template["pairs"], "features")
        share = try_divide(size(matched_bigrams), size(template["pairs"]))
        has_distinctive_bigram = arrays_overlap(template["telling"], "features")
        return when(
            has_distinctive_bigram,
            struct(share.alias("share"), matched_bigrams.alias("pairs")),
        )

    passages = _with_features(
        _split_passages(docs, paragraph_break), _PASSAGE_KEYS, model.features
    )
    probabilities = _predict_probabilities(model, lit(model.temperature)).alias(
        "probability"
    )
    families = nested_literal(model.families, "array<string>").alias("family")
    overlaps = transform(
        nested_literal(model.templates, _TEMPLATES_TYPE)[col("family")], compute_overlap
    )
    return _deduplicate_notices(
        with_column_no_pushdown(
            passages, "best", array_max(arrays_zip(probabilities, families))
        )
        .select(*_PASSAGE_KEYS, "best.family", "best.probability", "features")
        .filter((col("family") != UNKNOWN) & (col("probability") >= min_probability))
        .withColumn("overlap", array_max(overlaps))
        .withColumn("template_share", zeroifnull("overlap.share"))
        .withColumn("confirmed", col("template_share") >= min_template_share)
    )


def scan_licenses(
    docs: DataFrame, model: LicenseModel | None = None, **options
) -> DataFrame:
    """Detect the licenses in each document. ``options`` are passed to ``classify_paragraphs``.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``license`` (the most probable
    confirmed family, or ``unknown``), its ``probability`` and ``template_share``, ``families`` (all
    confirmed families, sorted), and counts of confirmed (``n_notices``) and unconfirmed
    (``n_unconfirmed``) notices. Each family counts once per paragraph.

    Null and empty texts are ``unknown``. Probability ties go to the family name that sorts last.
    Duplicate rows get the same result. Other columns are ignored, and empty input returns no rows.
    """
    paragraphs = classify_paragraphs(
        docs, model or fit_license_model(docs.sparkSession), **options
    )
    is_confirmed = col("confirmed")
    doc_licenses = paragraphs.groupBy(*KEY_COLUMNS).agg(
        F.max(
            when(is_confirmed, struct("probability", "family", "template_share"))
        ).alias("best"),
        sort_array(collect_set(when(is_confirmed, col("family")))).alias("families"),
        count_if(is_confirmed).alias("n_notices"),
        count_if(~is_confirmed).alias("n_unconfirmed"),
    )
    return join_results(
        select_keyed_texts(docs).select(*KEY_COLUMNS), doc_licenses
    ).select(
        *KEY_COLUMNS,
        coalesce("best.family", lit(UNKNOWN)).alias("license"),
        "best.probability",
        "best.template_share",
        coalesce("families", array()).alias("families"),
        *(zeroifnull(name).alias(name) for name in ("n_notices", "n_unconfirmed")),
    )


def _split_passages(docs: DataFrame, paragraph_break: str) -> DataFrame:
    """Explode each paragraph into distinct passages: its full text, line groups and single lines."""
    paragraphs = posexplode(split("text", paragraph_break)).alias(
        "paragraph_no", "text"
    )
    parts = concat(
        array("text"),
        split("text", _SENTENCE_END_PATTERN),
        split("text", _LINE_END_PATTERN),
    )
    # Splitting into groups drops the closing punctuation. Trim it from every part so that a
    # single-line group deduplicates against the same line.
    distinct_parts = array_distinct(
        transform(parts, lambda part: btrim(part, lit(".!? \t\r\n")))
    )
    return (
        select_keyed_texts(docs)
        .select(*KEY_COLUMNS, paragraphs)
        .select(
            *_PARAGRAPH_KEYS, posexplode(distinct_parts).alias("passage_no", "text")
        )
        .withColumn("is_line", ~col("text").contains("\n"))
    )


def _deduplicate_notices(passages: DataFrame) -> DataFrame:
    """Keep the best passage per paragraph and family, dropping fragments of multiline notices.

    For example, the first line of a wrapped CC-BY-NC notice can be a false positive for CC-BY.
    """
    best_match = F.max(
        struct("confirmed", "template_share", "is_line", "probability", "overlap.pairs")
    )
    multiline_bigrams = collect_list(
        when(col("confirmed") & ~col("is_line"), col("pairs"))
    )
    is_covered = exists(
        "wrapped", lambda bigrams: size(array_except("pairs", bigrams)) == 0
    )
    is_fragment = col("is_line") & (col("template_share") < 1) & is_covered
    return (
        passages.groupBy(*_PARAGRAPH_KEYS, "family")
        .agg(best_match.alias("best"))
        .select(*_PARAGRAPH_KEYS, "family", "best.*")
        .withColumn(
            "wrapped", multiline_bigrams.over(Window.partitionBy(*_PARAGRAPH_KEYS))
        )
        .filter(~is_fragment.eqNullSafe(True))
        .select(
            *_PARAGRAPH_KEYS, "family", "probability", "template_share", "confirmed"
        )
    )


def _extract_bigrams(paragraphs: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return one row per ``word`` with the ``next`` word, which is null at the end of a paragraph."""
    return (
        paragraphs.select(
            *key_cols, extract_matches(lower("text"), _WORD_PATTERN).alias("words")
        )
        .select("*", posexplode_outer("words").alias("place", "word"))
        .select(*key_cols, "word", get("words", col("place") + 1).alias("next"))
    )


def _frequent_ngrams(examples: DataFrame, limit: int) -> list[str]:
    unigram_and_bigram = array("word", concat("word", lit(" "), "next"))
    ngrams = _extract_bigrams(examples, []).select(
        explode(unigram_and_bigram).alias("gram")
    )
    counts = (
        ngrams.filter(
            ~col("gram").rlike(f"^{_STOP_WORD_PATTERN}( {_STOP_WORD_PATTERN})?$")
        )
        .groupBy("gram")
        .count()
    )
    return [row.gram for row in counts.orderBy(desc("count"), "gram").take(limit)]


def _with_features(
    paragraphs: DataFrame, key_cols: Sequence[str], vocabulary: list[str]
) -> DataFrame:
    """Encode each paragraph as n-gram feature IDs, dropping paragraphs with no known n-grams.

    The vocabulary is bounded in size and broadcast; that join filters out most n-grams.
    """
    vocab_rows = [
        {"feature": i, "words": ngram.split(" ")} for i, ngram in enumerate(vocabulary)
    ]
    vocab_df = constant_table(
        paragraphs.sparkSession, vocab_rows, "feature int, words array<string>"
    )
    vocab_df = vocab_df.select(
        "feature", xxhash64(get("words", 0), get("words", 1)).alias("gram")
    )
    ngram_hashes = explode(array(xxhash64("word"), xxhash64("word", "next")))
    return (
        _extract_bigrams(paragraphs, key_cols)
        .select(*key_cols, ngram_hashes.alias("gram"))
        .join(broadcast(vocab_df), "gram")
        .groupBy(*key_cols)
        .agg(sort_array(collect_set("feature")).alias("features"))
    )


def _fit_logistic_regression(
    train_df: DataFrame, vocabulary: list[str]
) -> LicenseModel:
    template_features = when(col("role") == "template", col("features"))
    templates_by_family = dict(
        train_df.groupBy("family").agg(collect_list(template_features)).collect()
    )
    families = sorted(templates_by_family)
    terms = train_df.select(
        (array_position(lit(families), col("family")) - 1).alias("label"),
        col("features").cast("array<string>").alias("terms"),
    )
    feature_ids = [str(i) for i in range(len(vocabulary))]
    vectors = CountVectorizerModel.from_vocabulary(
        feature_ids, "terms", "features"
    ).transform(terms)
    lr_model = LogisticRegression(
        family="multinomial", regParam=1e-3, standardization=False, maxIter=40
    ).fit(vectors)
    return LicenseModel(
        families,
        vocabulary,
        lr_model.coefficientMatrix.toArray().T.tolist(),
        lr_model.interceptVector.toArray().tolist(),
        _build_template_bigrams(templates_by_family, vocabulary),
    )


def _build_template_bigrams(
    templates_by_family: Mapping[str, list[list[int]]], vocabulary: list[str]
) -> dict:
    """Return each template's bigrams (``pairs``) and its distinctive bigrams (``telling``).

    Distinctive bigrams are those used by the fewest families. Version numbers vary within a
    family, so they are excluded from template matching.
    """
    bigram_ids = {
        i for i, ngram in enumerate(vocabulary) if re.fullmatch(r"\D\S* \D\S*", ngram)
    }
    family_counts = Counter(
        i for templates in templates_by_family.values() for i in set().union(*templates)
    )

    def build_entry(template: list[int]) -> dict[str, list[int]]:
        bigrams = sorted(bigram_ids.intersection(template))
        min_count = min((family_counts[bigram] for bigram in bigrams), default=0)
        return {
            "pairs": bigrams,
            "telling": [
                bigram for bigram in bigrams if family_counts[bigram] == min_count
            ],
        }

    return {
        family: list(map(build_entry, sorted(templates)))
        for family, templates in templates_by_family.items()
    }


def _fit_temperature(held_out_df: DataFrame, model: LicenseModel) -> float:
    """Grid search for the temperature that maximizes the log-likelihood of the held-out labels."""
    label = array_position(lit(model.families), col("family")).cast("int") - 1
    label_probability = get(_predict_probabilities(model, col("temperature")), label)
    best = (
        held_out_df.withColumn("temperature", explode(lit(_TEMPERATURES)))
        .groupBy("temperature")
        .agg(F.sum(log(label_probability + 1e-12)).alias("fit"))
        .orderBy(desc("fit"), "temperature")
        .first()
    )
    return best.temperature if best else model.temperature


def _predict_probabilities(model: LicenseModel, temperature: Column) -> Column:
    """Compute the softmax probability of each family from the ``features`` column."""
    weights = nested_literal(model.weights, "array<array<double>>")
    logits = aggregate(
        "features",
        nested_literal(model.intercepts, "array<double>"),
        lambda acc, feature: zip_with(acc, weights[feature], lambda x, y: x + y),
    )

    def exponentiate(values: Column) -> Column:
        return transform(
            values, lambda value: exp((value - array_max(values)) / temperature)
        )

    def normalize(values: Column) -> Column:
        return let(
            total(values, "double"),
            lambda denominator: transform(values, lambda x: x / denominator),
        )

    return let(let(logits, exponentiate), normalize)
