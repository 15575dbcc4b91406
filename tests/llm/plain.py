"""Simple Python reference implementations used to verify the distributed operators."""

import hashlib
import math
import re
from itertools import combinations

import xxhash

from tests.comparison import find_connected_components

SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def remove_repeated_spans(texts: list[str | None], window_size: int) -> list[list[str]]:
    seen, deduplicated = set(), []
    for words in map(words_of, texts):
        duplicate_positions = set()
        for start in range(len(words) - window_size + 1):
            ngram = tuple(words[start : start + window_size])
            if ngram in seen:
                duplicate_positions.update(range(start, start + window_size))
            seen.add(ngram)
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return deduplicated


def find_secret_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (secret_type, *match.span())
        for secret_type, (pattern, min_length) in SECRET_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def compute_top_k_scores(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(x * y for x, y in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scored[:k], 1)
        ]
    return rows


def simhash(text: str | None) -> int:
    words = words_of(lowercase_ascii(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def cluster_by_hamming_distance(
    fingerprints: list[int], max_distance: int
) -> dict[int, set[int]]:
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        [(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance],
    )


def simhash_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [simhash(text) for _, text in rows]
    components = cluster_by_hamming_distance(fingerprints, 2)
    docs_with_id = [
        (doc_id, fp)
        for (doc_id, _), fp in zip(rows, fingerprints, strict=True)
        if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for (doc_id, _), fp in zip(rows, fingerprints, strict=True)
    ]


def tokenise_benchmark_text(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text)))


def compute_contamination(
    rows: list[tuple], benchmark_items: list[tuple], containment: float = 1.0
) -> list[tuple]:
    """Return each document's ID, word count, contaminated word positions and matching benchmark item IDs."""
    ngram_index = {}
    for item_id, words in (
        (item_id, tokenise_benchmark_text(text)) for item_id, text in benchmark_items
    ):
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(words[start : start + 10], set()).add(item_id)
    lengths = set(map(len, ngram_index))

    def is_match(ngram: tuple, span: tuple) -> bool:
        starts = range(max(len(ngram) - 2, 1))
        matching_trigrams = sum(
            ngram[start : start + 3] == span[start : start + 3] for start in starts
        )
        return len(ngram) == len(span) and matching_trigrams >= math.ceil(
            containment * len(starts)
        )

    results = []
    for doc_id, words in (
        (doc_id, tokenise_benchmark_text(text)) for doc_id, text in rows
    ):
        matched_positions, matched_item_ids = set(), set()
        for start, length in (
            (start, length)
            for length in lengths
            for start in range(len(words) - length + 1)
        ):
            span = words[start : start + length]
            for ngram in (
                ngram_index.keys() & {span}
                if containment == 1
                else (key for key in ngram_index if is_match(key, span))
            ):
                matched_positions.update(range(start, start + length))
                matched_item_ids |= ngram_index[ngram]
        results.append(
            (
                doc_id,
                len(words),
                sorted(matched_positions),
                sorted(matched_item_ids - {None}),
            )
        )
    return results
