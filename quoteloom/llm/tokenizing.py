"""Tokenize documents and split the token IDs into pieces that fit a training sequence."""

import os
import string
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from quoteloom.llm.arrays import (
    build_binary_array,
    chunk_batches,
    flatten_bytes,
    sizes_to_offsets,
    spread,
)
from quoteloom.llm.documents import KEY_COLUMNS, KEY_SCHEMA, select_keyed_texts
from quoteloom.llm.tokens import WordTokens
from quoteloom.runtime import register_module_by_value

register_module_by_value(__name__)

ID_TYPE = np.dtype("<u4")

_CACHE_BYTES = 2**25
_WORDS_PER_CALL = 256
_PROBE_TEXT = f"It's  the END,\tisn't it?!\nÉté, 2024. {' x'.join(string.punctuation)}"
# UTF-8 sequences with a lead byte below this value are never combining marks.
_FIRST_MARK_BYTE = 0xCC
_PIECES_SCHEMA = f"{KEY_SCHEMA}, start long, length long, doc_tokens long, ids binary"


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the tokenizers' folder, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Encode each text, append ``end_id``, and split it into pieces of at most ``max_tokens`` IDs.

    ``tokenizer_path`` is a ``tokenizers`` JSON file and does not need to exist on executors.
    ``by_word`` encodes each distinct word only once, which is several times faster. It requires a
    tokenizer that lowercases, drops whitespace and splits letters from punctuation. ``ValueError``
    is raised if the two modes encode a probe text differently.

    Returns one row per piece with ``doc_id``, ``text_hash``, ``start`` (the token offset within the
    document), ``length``, ``doc_tokens`` and ``ids`` (packed little-endian uint32 values).

    A null or empty text encodes to just ``end_id``. Every row is encoded, including duplicates and
    rows with a null ID. Other columns are ignored, and empty input produces no rows.
    """
    tokenizer_json = Path(tokenizer_path).read_bytes()
    if by_word:
        encoders = _TextEncoder(tokenizer_json), _CachedWordEncoder(tokenizer_json)
        if not np.array_equal(
            *(encoder.encode(pa.array([_PROBE_TEXT]))[0] for encoder in encoders)
        ):
            raise ValueError(f"{tokenizer_path} cannot be applied word by word")
    # Each Python worker caches the broadcast value, so its tasks can share one encoder.
    broadcast_state = docs.sparkSession.sparkContext.broadcast((tokenizer_json, {}))

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_json, worker_cache = broadcast_state.value
        if not worker_cache:
            worker_cache["encoder"] = (_CachedWordEncoder if by_word else _TextEncoder)(
                tokenizer_json
            )
        for batch in chunk_batches(batches, "text"):
            ids, offsets = worker_cache["encoder"].encode(batch["text"])
            terminated_ids = np.insert(ids, offsets[1:], end_id)
            yield _split_into_pieces(
                batch, terminated_ids, np.diff(offsets) + 1, max_tokens
            )

    texts = select_keyed_texts(docs).withColumn("text", make_valid_utf8("text"))
    return texts.mapInArrow(encode_batches, _PIECES_SCHEMA)


def _split_into_pieces(
    batch: pa.RecordBatch, ids: np.ndarray, doc_lengths: np.ndarray, limit: int
) -> pa.RecordBatch:
    piece_counts = -(-doc_lengths // limit)
    row_indices = np.repeat(np.arange(len(batch)), piece_counts)
    starts = limit * spread(np.zeros_like(piece_counts), piece_counts)
    lengths = np.minimum(doc_lengths[row_indices] - starts, limit)
    pieces = build_binary_array(ids, ID_TYPE.itemsize * sizes_to_offsets(lengths))
    keys = {name: batch[name].take(row_indices) for name in KEY_COLUMNS}
    return pa.record_batch(
        keys
        | {
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[row_indices],
            "ids": pieces,
        }
    )


class _TextEncoder:
    def __init__(self, tokenizer_json: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs of all texts and the offsets that delimit each text."""
        ids_per_text = [
            np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, ID_TYPE)
            for text in texts.to_pylist()
        ]
        return np.concatenate(ids_per_text), sizes_to_offsets(
            [len(ids) for ids in ids_per_text]
        )


class _CachedWordEncoder(_TextEncoder):
    """Caches token IDs per word, up to ``_CACHE_BYTES``.

    Entries are never evicted, since frequent words tend to appear early.
    """

    def __init__(self, tokenizer_json: bytes):
        super().__init__(tokenizer_json)
        self.known_words = self.known_ids = pa.array([], pa.binary())
        # Words containing only a-z need no normalization or pre-tokenization.
        self.bare_model = Tokenizer(self.tokenizer.model)
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.added_tokens = [token.content.encode().lower() for token in added_tokens]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = WordTokens(self._with_fewer_spellings(texts))
        dict_encoded = words.numbered()
        data, offsets = flatten_bytes(
            self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        )
        return data.view(ID_TYPE), offsets[words.bounds] // ID_TYPE.itemsize

    def _ids_of(self, distinct_words: pa.Array) -> pa.Array:
        cache_to_input = pc.index_in(self.known_words, distinct_words)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[cache_to_input.drop_null()] = pc.indices_nonzero(
            cache_to_input.is_valid()
        )
        is_alpha = pc.match_substring_regex(distinct_words, "^[a-z]+$").to_numpy(
            zero_copy_only=False
        )
        alpha_misses, other_misses = (
            np.flatnonzero((cache_indices < 0) & mask) for mask in (is_alpha, ~is_alpha)
        )
        new_words = distinct_words.take(np.append(alpha_misses, other_misses))
        cache_indices[np.append(alpha_misses, other_misses)] = len(
            cache_to_input
        ) + np.arange(len(new_words))
        ids = pa.concat_arrays(
            [
                self.known_ids,
                *_encode_words(self.bare_model, new_words[: len(alpha_misses)]),
                *_encode_words(self.tokenizer, new_words[len(alpha_misses) :]),
            ]
        )
        if ids.nbytes + self.known_words.nbytes + new_words.nbytes <= _CACHE_BYTES:
            self.known_words, self.known_ids = (
                pa.concat_arrays([self.known_words, new_words]),
                ids,
            )
        return ids.take(cache_indices)

    def _with_fewer_spellings(self, texts: pa.Array) -> pa.Array:
        """Normalize case and spacing ("Word," to "word ,") where tokenization is unaffected."""
        data, offsets = flatten_bytes(texts)
        lowercased = data.tobytes().lower()
        if any(token in lowercased for token in self.added_tokens):
            return texts
        normalized = np.frombuffer(lowercased, np.uint8).copy()
        before_marks = np.flatnonzero(data[1:] >= _FIRST_MARK_BYTE)
        normalized[before_marks] = data[before_marks]
        is_letter, is_punctuation = (
            np.frombuffer(
                lowercased.translate(
                    bytes(chr(byte) in charset for byte in range(256))
                ),
                bool,
            )
            for charset in (string.ascii_lowercase, string.punctuation)
        )
        split_points = np.flatnonzero(is_letter[:-1] & is_punctuation[1:]) + 1
        spaced = np.insert(normalized, split_points, ord(" "))
        return build_binary_array(
            spaced, offsets + np.searchsorted(split_points, offsets)
        )


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> Iterator[pa.Array]:
    word_strings = words.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
    for start in range(0, len(word_strings), _WORDS_PER_CALL):
        batch = word_strings[start : start + _WORDS_PER_CALL]
        encoded = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(
            np.fromiter(encoded.word_ids, int), np.arange(len(batch) + 1)
        )
        yield build_binary_array(
            np.fromiter(encoded.ids, ID_TYPE), ID_TYPE.itemsize * offsets
        )
