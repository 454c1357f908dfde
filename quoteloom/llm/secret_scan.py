"""Detect credentials and classify them as live or examples by ownership, using Spark built-ins.

A value published by many unrelated owners is treated as a documentation example. A value with a
single owner is probably a real credential, however many repositories contain it. Candidates are
hashed on extraction, so plaintext secrets are never shuffled or stored.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    col,
    collect_list,
    concat,
    count_distinct,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zeroifnull,
)

from quoteloom.llm.documents import KEY_COLUMNS, join_rows, select_keyed_texts
from quoteloom.llm.expressions import let, extract_matches
from quoteloom.llm.staging import store


@dataclass(frozen=True)
class SecretPattern:
    """A detection rule for one kind of secret.

    The candidate is capture ``group`` of ``regex``, if it has at least ``min_length`` characters.
    The group must end where the match ends. A ``base`` kind is always reported. Other kinds are
    reported only when classified as live, which also requires matching the ``shape`` regex.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1
    base: bool = False
    shape: str = r"^(?=.*[0-9])(?=.*[A-Za-z])"


PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        base=True,
    ),
    SecretPattern("access", r"AKIA[A-Z0-9]{16,}", base=True, shape=""),
    SecretPattern("hex", r"[0-9a-f]{24,}", base=True),
    SecretPattern("bearer", r"Bearer\x20+([\w.~+/=-]{16,})", group=1),
    SecretPattern("url_password", r"://[^\s/:@]+:([^\s/@]{6,})(?=@)", group=1),
    SecretPattern(
        "random", r"[\w+/-]{24,}={0,2}", shape=r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])"
    ),
)
MIN_EXAMPLE_OWNERS = 3
MIN_EXAMPLE_REPOSITORIES = 5
REDACTED = "[SECRET]"

# Keywords and character sequences that indicate a placeholder value.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|change_?me|placeholder|your[_-]|xxxx|0000000|1234567"
)


def find_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    patterns: Sequence[SecretPattern] = PATTERNS,
    min_example_owners: int = MIN_EXAMPLE_OWNERS,
    min_example_repositories: int = MIN_EXAMPLE_REPOSITORIES,
) -> DataFrame:
    """Find candidate secrets and classify them by their distinct repository and owner counts.

    ``repository`` and ``owner`` are column names. Returns one row per candidate with ``doc_id``,
    ``text_hash``, ``kind``, ``kind_no`` (its index in ``patterns``), ``start`` and ``end`` offsets in
    both code points and bytes, ``secret_sha256``, ``n_repositories``, ``n_owners`` and:

    - ``match_start``: the code point offset of the full match, such as an assignment's name;
    - ``verdict``: ``example`` if both counts reach their minimum; otherwise ``live`` if the value
      matches its pattern's ``shape`` and has no placeholder keyword; otherwise ``placeholder``;
    - ``reported``: true for base kinds, and for live candidates not inside another reported span.

    Null and empty texts have no candidates. Null repositories and owners are not counted, so they
    never cause a secret to be classified as an example. Candidates with the same start follow the
    order of ``patterns``. Candidates from duplicate rows are deduplicated. Other columns are
    ignored. Empty input returns no rows.
    """
    texts = select_keyed_texts(
        docs, col(repository).alias("repository"), col(owner).alias("owner")
    )
    match_arrays = [
        _extract_candidates(col("text"), pattern, n)
        for n, pattern in enumerate(patterns)
    ]
    candidates = texts.select(
        *KEY_COLUMNS, "repository", "owner", inline(concat(*match_arrays))
    )
    candidates = store(candidates, "secret-candidates")
    ownership = (
        candidates.filter("secret_sha256 IS NOT NULL")
        .groupBy("secret_sha256")
        .agg(
            count_distinct("repository").alias("n_repositories"),
            count_distinct("owner").alias("n_owners"),
        )
    )
    is_example = (col("n_owners") >= min_example_owners) & (
        col("n_repositories") >= min_example_repositories
    )
    verdict = (
        when(is_example, "example")
        .when(col("looks_live"), "live")
        .otherwise("placeholder")
    )
    classified = (
        _with_match_offsets(candidates)
        .join(store(ownership, "secret-ownership"), "secret_sha256")
        .withColumn("verdict", verdict)
    )
    return classified.select(
        *KEY_COLUMNS,
        *("kind", "kind_no", "match_start", "start", "end", "byte_start", "byte_end"),
        *("secret_sha256", "n_repositories", "n_owners", "verdict"),
        _is_reported().alias("reported"),
    )


def redact_secrets(
    docs: DataFrame, secrets: DataFrame, marker: str = REDACTED
) -> DataFrame:
    """Replace each span of ``docs`` reported by ``find_secrets`` with ``marker``.

    Overlapping spans share one marker. If ``docs`` has an ``n_chars`` column, it is recomputed for
    redacted rows. All other values, including null texts, are unchanged.
    """
    prev_max_end = F.max("byte_end").over(_preceding_rows_window("byte_start"))
    spans = (
        secrets.filter("reported")
        .withColumn(
            "gap", struct(col("byte_start").alias("end"), prev_max_end.alias("start"))
        )
        .groupBy(*KEY_COLUMNS)
        .agg(
            sort_array(collect_list("gap")).alias("gaps"),
            F.max("byte_end").alias("tail"),
        )
    )

    def redact_text(text_bytes: Column) -> Column:
        def slice_bytes(start: Column, end: Column) -> Column:
            return substring(
                text_bytes, (start + 1).cast("int"), (end - start).cast("int")
            )

        gaps = F.filter("gaps", lambda gap: zeroifnull(gap["start"]) <= gap["end"])
        segments = transform(
            gaps, lambda gap: slice_bytes(zeroifnull(gap["start"]), gap["end"])
        )
        segments = array_append(segments, slice_bytes(col("tail"), length(text_bytes)))
        return array_join(segments.cast("array<string>"), marker)

    def update_row(text: Column) -> Column:
        row = col("row").withField("text", text)
        if "n_chars" in docs.columns:
            row = row.withField(
                "n_chars", length(text).cast(docs.schema["n_chars"].dataType)
            )
        return row

    redacted_row = let(let(col("row.text").cast("binary"), redact_text), update_row)
    row = when(isnull("tail"), col("row")).otherwise(redacted_row)
    return join_rows(docs, store(spans, "secret-spans"), "left").select(
        inline(array(row))
    )


def _extract_candidates(text: Column, pattern: SecretPattern, kind_no: int) -> Column:
    """Extract all matches of ``pattern``, each with its offset from the end of the previous match.

    Values shorter than ``min_length`` get a null hash and are kept only to compute offsets.
    """

    def build_candidate(match: Column, index: Column) -> Column:
        value = match["value"]
        segment = concat(match["gap"], match["whole"])
        digest = when(length(value) >= pattern.min_length, sha2(value, 256))
        return struct(
            lit(pattern.kind).alias("kind"),
            lit(kind_no).alias("kind_no"),
            lit(pattern.base).alias("base"),
            index.alias("match_no"),
            digest.alias("secret_sha256"),
            (value.rlike(pattern.shape) & ~value.rlike(_PLACEHOLDER_PATTERN)).alias(
                "looks_live"
            ),
            length(match["whole"]).alias("match_chars"),
            length(value).alias("chars"),
            octet_length(value).alias("bytes"),
            length(segment).alias("chars_ahead"),
            octet_length(segment).alias("bytes_ahead"),
        )

    parts = arrays_zip(
        split(text, pattern.regex).alias("gap"),
        extract_matches(text, pattern.regex).alias("whole"),
        extract_matches(text, pattern.regex, pattern.group).alias("value"),
    )
    candidates = transform(
        F.filter(parts, lambda match: match["whole"].isNotNull()), build_candidate
    )
    return when(text.rlike(pattern.regex), candidates).otherwise(array())


def _with_match_offsets(candidates: DataFrame) -> DataFrame:
    window = Window.partitionBy(*KEY_COLUMNS, "kind_no").orderBy("match_no")
    end = F.sum("chars_ahead").over(window)
    byte_end = F.sum("bytes_ahead").over(window)
    offsets = {
        "match_start": end - col("match_chars"),
        "start": end - col("chars"),
        "end": end,
        "byte_start": byte_end - col("bytes"),
        "byte_end": byte_end,
    }
    return candidates.drop("repository", "owner").distinct().withColumns(offsets)


def _preceding_rows_window(start_col: str) -> Window:
    window = Window.partitionBy(*KEY_COLUMNS).orderBy(start_col, "kind_no")
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _is_reported() -> Column:
    is_live = col("verdict") == "live"
    prev_max_end = F.max(when(col("base") | is_live, col("end"))).over(
        _preceding_rows_window("start")
    )
    return col("base") | (is_live & (zeroifnull(prev_max_end) < col("end")))
