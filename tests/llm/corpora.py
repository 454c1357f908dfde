"""Small test corpora. All text is synthetic and all credentials are fake."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quoteloom.sources.inputs import table_path
from tests.building import make_df, write_parquet_file

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
BENCHMARK_SCHEMA = "item_id long, text string"
PAGES_SCHEMA = "page_id long, url string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "text_hash",
        "document",
        "row",
        "start",
        "end",
        "length",
        "count",
        "words",
        "kept",
        "ids",
    ),
    *(
        "fingerprint",
        "address",
        "shard_id",
        "owner",
        "gaps",
        "tail",
        "host",
        "score",
        "a.b",
    ),
)

_COMMON_WORDS = (
    "the of and to a in is that it for was on with as be by this are at from".split()
)
_SYLLABLES = "an ber cu del en fi gor ha il jo ka lem mo nu or pé qui ra sel tü".split()


def generate_prose(seed: object, n_words: int = 120) -> str:
    """Generate sentences of synthetic words mixed with English stop words at typical frequencies."""
    rng = random.Random(str(seed))
    weights = [1 / rank for rank in range(1, len(_COMMON_WORDS) + 1)]

    def generate_word(position: int) -> str:
        common_word = rng.choices(_COMMON_WORDS, weights)[0]
        word = (
            common_word
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=3))
        )
        return (
            word.capitalize()
            if position % 12 == 0
            else word + "." * (position % 12 == 11)
        )

    return " ".join(map(generate_word, range(n_words)))


EDGE_CASE_BENCHMARK_ITEMS = [
    (2, generate_prose("question", 30)),
    (10, generate_prose("question", 20).upper()),
    (10, "Just three words"),
    (7, "solitaire"),
    (None, generate_prose("unnamed", 15)),
    (8, "la " * 40),
    (8, "la " * 40),
    (9, None),
    (11, " ,;"),
]


def build_edge_case_texts() -> dict[int, str | None]:
    """Build texts covering every operator's edge cases, keyed by sparse, unordered IDs."""
    shared = generate_prose("shared", 60)
    key = "3f9a" * 8
    texts = [
        *(
            None,
            "",
            " \t\n\x0b\x0c\r",
            "one",
            "Two words",
            "É é\xa0É \x1c 𝒜\x00𝒜",
            "solitaire",
        ),
        *[generate_prose("copied")] * 3,
        generate_prose("copied").replace(" ", " \n"),
        generate_prose("copied").upper(),
        generate_prose("long", 20_000),
        generate_prose("long", 20_000)[:-400] + " and a new ending",
        *(
            f"{generate_prose(n, n)} {shared} {generate_prose(-n, 9)}"
            for n in range(1, 12)
        ),
        *(shared.encode()[:size].decode(errors="ignore") for size in (99, 100, 101)),
        *(" ".join(shared.split()[:size]) for size in (34, 35, 36)),
        *(
            "x" * 5000,
            "la " * 900,
            "ab" * 70 + "é" * 200,
            "same line\n\n \nsame line\r\nsame line",
        ),
        f"{generate_prose('question', 13)}, {generate_prose('rest', 247)}",
        f"{generate_prose('question', 13)}, {generate_prose('more', 248)}",
        f"{generate_prose('question', 12)} JUST-three_words {generate_prose('unnamed', 15)}",
        f'é𝒜 Token = "{key}" API_KEY:short token=token: abcdefgh {key[:23]} AKIA{"Q7" * 8}',
        f"AKIA{'Q7' * 7} pAſſword=abcdefgh secret' = 'a+b/c_d.e'",
        "it's <|endoftext|> ΟΔΟΣ e\u0301 \u0301",
    ]
    ids = random.Random(0).sample(range(-50, 10**12), len(texts) - 1)
    return dict(zip([*ids, -7], texts))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create documents from (doc_id, text) tuples, optionally followed by lang and source."""
    return make_df(spark, _fill_document_defaults(rows), DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(
    folder: str, docs: Iterable[tuple], items: Iterable[tuple] = ()
) -> str:
    tables = {
        "documents": (_fill_document_defaults(docs), DOCUMENTS_SCHEMA),
        "benchmark": (items, BENCHMARK_SCHEMA),
        "pages": ([], PAGES_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        write_parquet_file(table_path(folder, name), rows, StructType.fromDDL(schema))
    return str(folder)


def stored_rows(folder: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(table_path(folder, table_name))
    return list(zip(*(table[column].to_pylist() for column in columns)))


def read_document_texts(folder: str) -> dict[int, str | None]:
    return dict(stored_rows(folder, "documents", "doc_id", "text"))


def _fill_document_defaults(rows: Iterable[tuple]) -> list[tuple]:
    return [(*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows]
