"""Quality filtering by length, repetition and distance from a per-language reference.

Each document is profiled with two histograms: character classes and its language's common words.
Each is compared with the language's reference distribution by Jensen-Shannon distance. Only
built-in Spark functions are used, and document text is never shuffled.
"""

import math
import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    array_remove,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    expr,
    flatten,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    median,
    regexp_replace,
    rint,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
    xxhash64,
    zip_with,
)

from quoteloom.llm.documents import KEY_COLUMNS, select_keyed_texts
from quoteloom.llm.expressions import WORD_PATTERN, let, extract_matches, total
from quoteloom.llm.staging import store

# Character classes: whitespace, lowercase or caseless letters, digits, uppercase letters,
# punctuation, exclamation and question marks, and all others.
_CHARACTER_BINS = 7
# Explicitly listed letters are matched by table lookup, which is faster than a range or category.
_PLAIN_TEXT_PATTERN = (
    rf"[{string.ascii_lowercase} ]+|[\s\p{{Ll}}\p{{Lo}}\p{{Lm}}\p{{M}}]+"
)
_DIGIT_PATTERN = r"\p{N}"
_CHARACTER_CLASS_PATTERNS = (
    r"[\p{Lu}\p{Lt}]",
    r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}、。，]""",
    r"[!?¡¿！？]",
)
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_REPEAT_WINDOW = 3
_SHARE_STEPS = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Quality filter thresholds. Distances range from 0 (identical distributions) to 1.

    A language's common words are its top ``common_words`` function words by document frequency.
    Any word of up to ``function_word_length`` characters is treated as a function word.

    Three settings limit false positives on short texts. Distances are not computed below
    ``min_words``. The allowed divergence grows by ``sampling_margin`` times the expected divergence
    of a random sample of the same length. The first ``stray_digits`` digits, such as a single key
    or phone number, are ignored.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 20
    function_word_length: int = 5
    max_character_distance: float = 0.16
    max_word_distance: float = 0.25
    stray_digits: int = 80
    sampling_margin: float = 2.0
    min_reference_texts: int = 10


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Compute quality metrics for each document and apply ``rules``. Requires a ``lang`` column.

    Language references are built from all of ``trusted``, which defaults to ``docs``. Returns one
    row per input row with ``doc_id``, ``text_hash`` and:

    - ``n_words`` (split on ASCII whitespace) and ``word_chars`` (code points in those words);
    - ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and
      ``n_repeat_words`` (words covered by a word trigram that is repeated in the text);
    - ``base_failed``: the text has too few words or too many repeated words;
    - ``character_distance`` and ``word_distance``, null below ``min_words`` or without a reference;
    - ``kept``: ``base_failed`` is false and neither distance exceeds its threshold.

    A null or empty text has no words and fails. A language with too few texts has no reference, so
    only the base rules apply. Texts with a null language form one group and are compared by
    character distribution only. Word frequency ties are broken lexicographically. Duplicate rows
    get the same result and count once in a reference. Other columns are ignored. Empty input
    returns no rows.
    """
    return _evaluate_texts(_select_texts_with_lang(docs), rules, trusted).select(
        *KEY_COLUMNS,
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "character_distance", "word_distance"),
    )


def drop_low_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    trusted: DataFrame | None = None,
) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, unchanged.

    Each row is stored alongside its metrics to avoid joining the results back to the input.
    """
    rows = _select_texts_with_lang(docs, struct("*").alias("row"))
    return _evaluate_texts(rows, rules, trusted).filter("kept").select("row.*")


def jensen_shannon_distance(counts: Column, other_counts: Column) -> Column:
    """Return the square root of the base-2 Jensen-Shannon divergence of two aligned histograms."""

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    terms = zip_with(
        _normalize_counts(counts),
        _normalize_counts(other_counts),
        lambda p, q: kl_term(p, q) + kl_term(q, p),
    )
    return sqrt(F.abs(total(terms, "double")) / 2)


def _normalize_counts(counts: Column) -> Column:
    total_count = greatest(total(counts, "double"), lit(1.0))
    return let(
        total_count, lambda divisor: transform(counts, lambda count: count / divisor)
    )


def _select_texts_with_lang(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    lang = coalesce(col("lang").cast("string"), lit(""))
    return select_keyed_texts(docs, lang.alias("lang"), *extra_columns)


def _evaluate_texts(
    texts: DataFrame, rules: QualityRules, trusted: DataFrame | None
) -> DataFrame:
    reference_texts = texts if trusted is None else _select_texts_with_lang(trusted)
    vocabulary = store(_find_common_words(reference_texts, rules), "common-words")
    profiles = store(_build_profiles(texts, vocabulary, rules), "text-profiles")
    reference_profiles = (
        profiles
        if trusted is None
        else _build_profiles(reference_texts, vocabulary, rules)
    )
    references = store(
        _build_language_references(reference_profiles, rules), "language-references"
    )
    return _with_verdicts(profiles.join(references, "lang", "left"), rules)


def _find_common_words(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Find each language's top words by document frequency, which is robust to repetitive spam."""
    short_words = extract_matches(
        col("text"), rf"(?<!\S)\S{{1,{rules.function_word_length}}}+(?!\S)"
    )
    word = explode(array_distinct(short_words)).alias("word")
    rank_window = Window.partitionBy("lang").orderBy(desc("count"), "word")
    doc_frequencies = (
        texts.filter("lang != ''").select("lang", word).groupBy("lang", "word").count()
    )
    return (
        doc_frequencies.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= rules.common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list("word")).alias("common"))
    )


def _build_profiles(
    texts: DataFrame, vocabulary: DataFrame, rules: QualityRules
) -> DataFrame:
    text = col("text")
    common_words = coalesce("common", array().cast("array<string>"))

    def compute_word_metrics(words: Column) -> Column:
        return struct(
            size(words).cast("long").alias("n_words"),
            length(concat_ws("", words)).cast("long").alias("word_chars"),
            _count_repeated_words(words).alias("n_repeat_words"),
            _word_histogram(words, common_words, rules).alias("word_counts"),
        )

    def compute_char_metrics(chars: Column) -> Column:
        return struct(
            length(chars).alias("n_marks"),
            _count_characters(chars, _SYMBOL_PATTERN).alias("n_symbols"),
            _count_characters(chars, _DIGIT_PATTERN).alias("n_digits"),
            array(
                *(
                    _count_characters(chars, pattern)
                    for pattern in _CHARACTER_CLASS_PATTERNS
                )
            ).alias("class_counts"),
        )

    passthrough_columns = texts.drop("text").columns
    metrics = texts.join(vocabulary, "lang", "left").select(
        *passthrough_columns,
        length(text).alias("n_chars"),
        _count_duplicate_lines(text).alias("n_dup_lines"),
        let(extract_matches(text, WORD_PATTERN), compute_word_metrics).alias("words"),
        let(regexp_replace(text, _PLAIN_TEXT_PATTERN, ""), compute_char_metrics).alias(
            "marks"
        ),
    )
    n_words = col("n_words")
    character_counts = concat(
        expr("array(n_chars - word_chars, word_chars - n_marks)"),
        array(greatest(col("n_digits") - rules.stray_digits, lit(0))),
        _append_remainder_bin(col("class_counts"), expr("n_marks - n_digits")),
    )
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    return (
        metrics.select(
            *passthrough_columns, "n_chars", "n_dup_lines", "words.*", "marks.*"
        )
        .withColumn("character_counts", character_counts)
        .withColumn("base_failed", (n_words < rules.min_words) | is_repetitive)
        .drop("n_marks", "n_digits", "class_counts")
    )


def _count_characters(text: Column, pattern: str) -> Column:
    return (length(text) - length(regexp_replace(text, f"{pattern}+", ""))).cast("long")


def _append_remainder_bin(counts: Column, total_count: Column) -> Column:
    """Append a bin holding ``total_count`` minus the sum of the existing bins."""
    return let(counts, lambda bins: array_append(bins, total_count - total(bins)))


def _word_histogram(words: Column, common_words: Column, rules: QualityRules) -> Column:
    def build_histogram(word_ids: Column) -> Column:
        bins = sequence(lit(1).cast("long"), lit(rules.common_words))
        counts = transform(
            bins, lambda n: size(word_ids) - size(array_remove(word_ids, n))
        )
        return _append_remainder_bin(counts.cast("array<long>"), size(words))

    def lookup_word_ids(vocabulary: Column) -> Column:
        short_words = F.filter(
            words, lambda word: length(word) <= rules.function_word_length
        )
        return array_remove(
            transform(short_words, lambda word: array_position(vocabulary, word)), 0
        )

    # Copy the array so its strings are unpacked once instead of on every comparison.
    return let(
        let(transform(common_words, lambda word: word), lookup_word_ids),
        build_histogram,
    )


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda values: size(values) - size(array_distinct(values))).cast(
        "long"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams.

    N-grams are sorted as longs, with the hash in the high bits and the position in the low bits.
    Their text is only built and compared when hashes match.
    """

    def encode_ngram(_: Column, start: Column) -> Column:
        ngram = (words[start + offset] for offset in range(_REPEAT_WINDOW))
        return shiftleft(xxhash64(*ngram), 32) + start

    def decode_ngram(ngram: Column) -> Column:
        start = ngram.bitwiseAND(2**32 - 1).cast("int")
        phrase = concat_ws(" ", F.slice(words, start + 1, _REPEAT_WINDOW))
        return struct(phrase.alias("phrase"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(lit(_REPEAT_WINDOW), start - get(starts, index - 1))

        return total(transform(starts, count_newly_covered))

    ngrams = transform(F.slice(words, _REPEAT_WINDOW, size(words)), encode_ngram)
    candidates = _values_with_duplicate_keys(
        ngrams, lambda ngram: shiftright(ngram, 32)
    )
    repeated = _values_with_duplicate_keys(
        transform(candidates, decode_ngram), lambda ngram: ngram["phrase"]
    )
    return let(sort_array(repeated["start"]), count_covered_words)


def _values_with_duplicate_keys(
    values: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the values whose key is not unique. The key must be a prefix of their sort order."""

    def find_adjacent_duplicates(sorted_values: Column) -> Column:
        def equals_previous(index: Column) -> Column:
            return key(get(sorted_values, index)) == key(
                try_element_at(sorted_values, index)
            )

        indexes = sequence(lit(1), greatest(size(sorted_values), lit(1)))
        pairs = transform(F.filter(indexes, equals_previous), lambda n: array(n - 1, n))
        return transform(
            array_distinct(flatten(pairs)), lambda index: sorted_values[index]
        )

    return let(sort_array(values), find_adjacent_duplicates)


def _build_language_references(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    """Build per-language reference histograms from the distinct texts that pass the base rules.

    Character frequencies use the median, which is robust to outliers. Word frequencies use the
    mean, since short texts lack most common words. Frequencies are quantized to bound the
    aggregation state of the exact median.
    """

    def quantize(counts_col: str) -> Column:
        rounded = transform(
            _normalize_counts(col(counts_col)), lambda freq: rint(freq * _SHARE_STEPS)
        )
        return rounded.cast("array<int>").alias(counts_col)

    character_medians = [
        median(col("character_counts")[n]) for n in range(_CHARACTER_BINS)
    ]
    word_means = [avg(col("word_counts")[n]) for n in range(rules.common_words + 1)]
    return (
        profiles.filter("NOT base_failed")
        .select(
            "lang", "text_hash", quantize("character_counts"), quantize("word_counts")
        )
        .distinct()
        .groupBy("lang")
        .agg(
            F.count("*").alias("n_texts"),
            array(*character_medians).alias("usual_characters"),
            array(*word_means).alias("usual_words"),
        )
        .filter(col("n_texts") >= rules.min_reference_texts)
    )


def _with_verdicts(profiles: DataFrame, rules: QualityRules) -> DataFrame:
    def compute_distance(counts_col: str, reference_col: str) -> Column:
        has_min_words = col("n_words") >= max(rules.min_words, 1)
        return when(
            has_min_words, jensen_shannon_distance(col(counts_col), col(reference_col))
        )

    def is_within_threshold(
        distance_col: str, threshold: float, n_bins: int, size_col: str
    ) -> Column:
        expected_divergence = try_divide(
            lit((n_bins - 1) / (8 * math.log(2))), col(size_col)
        )
        max_divergence = threshold**2 + rules.sampling_margin * expected_divergence
        return coalesce(col(distance_col) ** 2 <= max_divergence, lit(True))

    passes_rules = (
        ~col("base_failed")
        & is_within_threshold(
            "character_distance",
            rules.max_character_distance,
            _CHARACTER_BINS,
            "n_chars",
        )
        & is_within_threshold(
            "word_distance", rules.max_word_distance, rules.common_words + 1, "n_words"
        )
    )
    distances = {
        "character_distance": compute_distance("character_counts", "usual_characters"),
        "word_distance": compute_distance("word_counts", "usual_words"),
    }
    return profiles.withColumns(distances).withColumn("kept", passes_rules)
