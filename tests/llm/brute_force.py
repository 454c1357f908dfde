"""Brute-force reference implementations of the operators in pure Python.

Documents are passed as a dictionary mapping document ID to text.
"""

import hashlib
import re
import string
from collections import Counter, defaultdict
from itertools import combinations, groupby

import xxhash

Texts = dict[int, str | None]

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SECRET_ASSIGNMENT_PATTERN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def sliding_windows(tokens, size: int) -> list[tuple]:
    return [
        tuple(tokens[start : start + size]) for start in range(len(tokens) - size + 1)
    ]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def _find_duplicated_positions(windows: list[tuple], counts: Counter) -> set[int]:
    return {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(len(window))
    }


def base_quality(texts: Texts) -> list[tuple]:
    rows = []
    for doc_id, text in texts.items():
        words = split_words(text)
        lines = [line for line in (text or "").split("\n") if split_words(line)]
        n_repeated = len(
            _find_duplicated_positions(
                sliding_windows(words, 3), Counter(sliding_windows(words, 3))
            )
        )
        n_symbols = sum(character in "#*$%&|<>" for character in text or "")
        counts = (
            len(words),
            sum(map(len, words)),
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeated,
        )
        rows.append((doc_id, *counts, len(words) < 50 or 2 * n_repeated > len(words)))
    return rows


def suffix_dedup(texts: Texts, size: int = 100) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - size + 1):
            if data[start : start + size] in seen:
                duplicate_mask[start : start + size] = b"\1" * size
            seen.add(data[start : start + size])
        deduplicated = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        n_spans = sum(is_duplicate for is_duplicate, _ in groupby(duplicate_mask))
        rows.append(
            (doc_id, len(data), sum(duplicate_mask), n_spans, sha256(deduplicated))
        )
    return rows


def substring_dedup(texts: Texts, size: int = 35) -> list[tuple]:
    counts = Counter(
        window
        for text in texts.values()
        for window in sliding_windows(split_words(text), size)
    )
    rows = []
    for doc_id, text in texts.items():
        words = split_words(text)
        duplicate_positions = _find_duplicated_positions(
            sliding_windows(words, size), counts
        )
        deduplicated = " ".join(
            word for i, word in enumerate(words) if i not in duplicate_positions
        )
        rows.append(
            (doc_id, len(words), len(duplicate_positions), sha256(deduplicated))
        )
    return rows


def base_secrets(texts: Texts) -> list[tuple]:
    rules = (
        ("assign", _SECRET_ASSIGNMENT_PATTERN, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    )
    rows = []
    for doc_id, text in texts.items():
        matches = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, group, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text or "")
            if len(match[group]) >= min_length
        )
        counts = Counter(rule_index for _, rule_index, _ in matches)
        digest = sha256(",".join(label for _, _, label in matches))
        rows.append((doc_id, counts[0], counts[1], counts[2], digest))
    return rows


def simhash(text: str | None) -> int:
    words = split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))
    shingles = sliding_windows(words, min(len(words), 3)) if words else []
    bits = [
        f"{xxhash.xxh64_intdigest(' '.join(shingle).encode(), seed=42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * votes.count("1") > len(bits)] for votes in zip(*bits)), 2
    )


def find_connected_components(
    fingerprints: dict[int, int], max_distance: int
) -> dict[int, int]:
    """Map each ID to the smallest ID in its connected component by comparing all pairs."""
    roots = {node: node for node in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= max_distance:
            low, high = sorted((roots[left], roots[right]))
            if low != high:
                roots = {
                    node: low if root == high else root for node, root in roots.items()
                }
    return roots


def simhash_dedup(texts: Texts) -> list[tuple]:
    fingerprints = {doc_id: simhash(text) for doc_id, text in texts.items()}
    return [
        (doc_id, f"{fingerprints[doc_id]:016x}", root)
        for doc_id, root in find_connected_components(fingerprints, 2).items()
    ]


def decontamination(texts: Texts, items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
            (text or "").translate(_ASCII_LOWERCASE_TABLE),
        )

    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in filter(
            None, sliding_windows(tokenize(text), min(len(tokenize(text)), 13))
        ):
            item_ids_by_ngram[ngram].add(item_id)
    sizes, rows = set(map(len, item_ids_by_ngram)), []
    for doc_id, text in texts.items():
        tokens = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in sizes:
            for start, ngram in enumerate(sliding_windows(tokens, size)):
                if ngram in item_ids_by_ngram:
                    hit_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram] - {None}
        digest = sha256(",".join(sorted(map(str, matched_ids))))
        contaminated = bool(hit_positions) and 20 * len(hit_positions) >= len(tokens)
        rows.append(
            (
                doc_id,
                len(tokens),
                len(hit_positions),
                len(matched_ids),
                digest,
                contaminated,
            )
        )
    return rows
