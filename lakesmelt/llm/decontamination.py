"""Detect benchmark contamination with a prefix-filtered set similarity join (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008).

Each window of a benchmark item is a set of positional shingles. A document span that contains enough of them must
contain at least one shingle from the window's prefix, which consists of its rarest shingles. The first pass counts
benchmark shingle frequencies across all documents, and the second joins document shingles against the prefixes only.
Candidate pairs are filtered by length and position, then verified word by word.

The benchmark is split into size-bounded parts as needed and broadcast. If it fits in one part, no documents are
shuffled, regardless of how many match.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from lakesmelt.functions.columns import evaluate_once
from lakesmelt.llm.documents import document_key, with_struct_fields, join_findings
from lakesmelt.llm.kernels import apply_kernel, byte_sizes, share, slice_by_size
from lakesmelt.llm.ragged import (
    lengths_to_bounds,
    coverage_mask,
    list_array,
    owners,
    concat_ranges,
    struct_array,
)
from lakesmelt.llm.words import (
    ASCII_NON_ALPHANUMERICS,
    Words,
    split_words,
    window_hashes,
)
from lakesmelt.operators.joins import union_all
from lakesmelt.workspace import materialise

_UNKNOWN, _PADDING = -1, -2


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shingle_words: int = 3,
    containment: float = 1.0,
    part_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (matched word positions) and the ``item_ids`` of matching ``benchmark`` items.

    Text is split into words on non-alphanumeric ASCII characters, and A to Z are lowercased. Each item yields sliding
    windows of ``window`` words, or a single window if it is shorter. A window matches an equally long document span
    that has at least a ``containment`` fraction of its shingles at the same offsets; 1.0 requires identical words.

    Null or empty text on either side has no words and never matches. Duplicate rows and rows with null or duplicate
    ids each get the result for their own text. Each item is listed once; items with a null id contribute to
    ``hit_words`` but are not listed. Existing columns with the output names are replaced. A benchmark larger than
    ``part_bytes`` is joined in parts of roughly that size, which gives the same result but takes two passes over the
    documents per part. Either input may be empty.
    """
    if not 0 < containment <= 1:
        raise ValueError("The containment must be above 0 and at most 1")
    spark = documents.sparkSession
    ids_type = ArrayType(benchmark.schema["item_id"].dataType).simpleString()
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
    ).first()[0]
    n_parts = math.ceil((total_bytes or 1) / part_bytes)

    def match_part(part: int) -> Column:
        rows = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part
        ).collect()
        index = BenchmarkIndex(rows, window, shingle_words)
        index.choose_prefixes(_count_shingles(documents, index), containment)
        return apply_kernel(
            spark,
            index,
            F.col("text"),
            "n_words bigint, hit_words array<int>, item_ids array<string>",
        )

    results = with_struct_fields(documents, match_part(0))
    if n_parts > 1:
        results = _merge_hits(
            results,
            [
                _materialise_hits(documents, match_part(part))
                for part in range(1, n_parts)
            ],
        )
    return results.withColumn(
        "item_ids", F.sort_array(F.array_distinct("item_ids").cast(ids_type))
    )


def _materialise_hits(documents: DataFrame, result: Column) -> DataFrame:
    hits = documents.select(
        "doc_id", "text", evaluate_once(result).alias("found")
    ).filter(F.size("found.hit_words") > 0)
    return materialise(hits.select(document_key().alias("key"), "found.*"), "hits")


def _merge_hits(results: DataFrame, hits: Sequence[DataFrame]) -> DataFrame:
    """Merge each document's result with its ``hits`` from the remaining benchmark parts."""
    array_columns = ("hit_words", "item_ids")
    merged = F.struct(
        *[F.flatten(F.collect_set(column)).alias(column) for column in array_columns]
    ).alias("finding")
    joined, hits_col = join_findings(
        results, materialise(union_all(hits).groupBy("key").agg(merged), "findings")
    )
    extra_hits = {
        column: F.coalesce(F.col(hits_col)[column], F.array())
        for column in array_columns
    }
    return joined.withColumns(
        {
            name: F.sort_array(F.array_union(name, extra))
            for name, extra in extra_hits.items()
        }
    ).drop(hits_col)


def _tokenise(texts: pa.Array) -> Words:
    return split_words(texts, ASCII_NON_ALPHANUMERICS, lower=True)


def _count_shingles(documents: DataFrame, index: "BenchmarkIndex") -> np.ndarray:
    """Count the occurrences of each indexed shingle across all documents."""
    shared = share(documents.sparkSession, index)
    partial_counts = documents.select("text").mapInArrow(
        partial(_count_partition_shingles, shared), "shingle bigint, count bigint"
    )
    totals = (
        partial_counts.groupBy("shingle").agg(F.sum("count").alias("count")).toArrow()
    )
    shared.destroy()
    counts = np.zeros(len(index.shingles), np.int64)
    counts[totals["shingle"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _count_partition_shingles(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = shared.value
    counts = np.zeros(len(index.shingles), np.int64)
    for batch in batches:
        for row_slice in slice_by_size(byte_sizes(batch["text"])):
            words = _tokenise(batch["text"][row_slice])
            np.add.at(counts, index.known_shingles(words, index.codes(words))[1], 1)
    yield pa.record_batch(
        {"shingle": np.flatnonzero(counts), "count": counts[counts > 0]}
    )


class BenchmarkIndex:
    """Inverted index from prefix shingles to distinct benchmark windows, which are stored as rows of word codes."""

    def __init__(
        self,
        items: Sequence[tuple[str | None, str | None]],
        window: int,
        shingle_words: int,
    ) -> None:
        self._item_ids = pa.array([item_id for item_id, _ in items], pa.string())
        words = _tokenise(pa.array([text for _, text in items], pa.string()))
        self._vocabulary = words.to_arrow().unique()

        lengths = np.minimum(words.counts(), window)
        window_counts = np.where(lengths > 0, words.counts() - lengths + 1, 0)
        item_idx = owners(lengths_to_bounds(window_counts))
        padded = np.pad(self.codes(words), (0, window))
        windows = sliding_window_view(padded, window)[
            concat_ranges(words.bounds[:-1], window_counts)
        ]
        windows[np.arange(window) >= lengths[item_idx, None]] = _PADDING
        self._windows, inverse = np.unique(windows, axis=0, return_inverse=True)
        windows_with_id = np.flatnonzero(
            self._item_ids.is_valid().to_numpy(zero_copy_only=False)[item_idx]
        )
        self._items = item_idx[windows_with_id[np.argsort(inverse[windows_with_id])]]
        self._item_bounds = lengths_to_bounds(
            np.bincount(inverse[windows_with_id], minlength=len(self._windows))
        )

        self._lengths = (self._windows != _PADDING).sum(axis=1)
        self._widths = np.minimum(self._lengths, shingle_words)
        self._sizes = self._lengths - self._widths + 1
        self.shingles = np.unique(
            self._window_shingles()[np.arange(window) < self._sizes[:, None]]
        )

    def _window_shingles(self) -> np.ndarray:
        """Hash the shingle at each offset of each window. Only offsets below the window's shingle count are valid."""
        hashes = np.zeros(self._windows.shape, np.uint64)
        for width in np.unique(self._widths):
            width_mask = self._widths == width
            width_hashes = window_hashes(
                self._windows[width_mask].T.astype(np.uint64), width
            ).T
            hashes[width_mask, : width_hashes.shape[1]] = width_hashes
        return hashes

    def choose_prefixes(self, counts: np.ndarray, containment: float) -> None:
        """Index each window by its k + 1 rarest shingles, where k is the number of shingles a match may miss."""
        self._needed = np.maximum(np.ceil(containment * self._sizes - 1e-9), 1).astype(
            np.int64
        )
        shingles = np.minimum(
            self.shingles.searchsorted(self._window_shingles()), len(self.shingles) - 1
        )
        offsets = np.arange(self._windows.shape[1])
        rarest = np.argsort(
            np.where(offsets < self._sizes[:, None], counts[shingles], np.inf),
            axis=1,
            kind="stable",
        )
        window, rank = np.nonzero(offsets <= (self._sizes - self._needed)[:, None])
        offset = rarest[window, rank]
        order = np.argsort(shingles[window, offset])
        self._posted_windows, self._posted_offsets = window[order], offset[order]
        self._posting_bounds = lengths_to_bounds(
            np.bincount(shingles[window, offset], minlength=len(self.shingles))
        )

    def codes(self, words: Words) -> np.ndarray:
        """Return each word's index in the benchmark vocabulary, or ``_UNKNOWN`` if it is out of vocabulary."""
        return (
            pc.index_in(words.to_arrow(), value_set=self._vocabulary)
            .fill_null(_UNKNOWN)
            .to_numpy()
        )

    def known_shingles(
        self, words: Words, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and shingle index of every benchmark shingle found in ``words``."""
        positions = [np.empty(0, np.int64)]
        shingles = [np.empty(0, np.int64)]
        unknown_cumsum = lengths_to_bounds(codes == _UNKNOWN)
        for width in np.unique(self._widths):
            starts = np.flatnonzero(unknown_cumsum[width:] == unknown_cumsum[:-width])
            starts = starts[words.remaining()[starts] >= width]
            hashes = window_hashes(codes.astype(np.uint64), width)[starts]
            shingle_idx = np.minimum(
                self.shingles.searchsorted(hashes), len(self.shingles) - 1
            )
            is_known = self.shingles[shingle_idx] == hashes
            positions.append(starts[is_known])
            shingles.append(shingle_idx[is_known])
        return np.concatenate(positions), np.concatenate(shingles)

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = _tokenise(texts)
        doc_idx = owners(words.bounds)
        starts, windows = self._occurrences(words, doc_idx)
        hits = np.flatnonzero(
            coverage_mask(starts, starts + self._lengths[windows], len(words))
        )

        doc_windows = np.unique(doc_idx[starts] << 32 | windows)
        first, stop = (
            self._item_bounds[(doc_windows & 0xFFFFFFFF) + offset] for offset in (0, 1)
        )
        doc_items = np.unique(
            np.repeat(doc_windows >> 32, stop - first) << 32
            | self._items[concat_ranges(first, stop - first)]
        )
        doc_item_bounds = lengths_to_bounds(
            np.bincount(doc_items >> 32, minlength=len(texts))
        )
        return struct_array(
            n_words=words.counts(),
            hit_words=list_array(
                (hits - words.bounds[doc_idx[hits]]).astype(np.int32),
                hits.searchsorted(words.bounds),
            ),
            item_ids=list_array(
                self._item_ids.take(doc_items & 0xFFFFFFFF), doc_item_bounds
            ),
        )

    def _occurrences(
        self, words: Words, doc_idx: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's start position and window index, processing candidates in size-bounded batches."""
        codes = self.codes(words)
        positions, shingles = self.known_shingles(words, codes)
        first = self._posting_bounds[shingles]
        counts = np.diff(self._posting_bounds)[shingles]
        matches = [np.empty((2, 0), np.int64)]
        for batch in slice_by_size(counts, 200_000):
            postings = concat_ranges(first[batch], counts[batch])
            position = np.repeat(positions[batch], counts[batch])
            windows = self._posted_windows[postings]
            starts = position - self._posted_offsets[postings]
            start_in_bounds = starts >= words.bounds[doc_idx[position]]
            end_in_bounds = (
                starts + self._lengths[windows] <= words.bounds[doc_idx[position] + 1]
            )
            candidates = np.stack([starts, windows])[:, start_in_bounds & end_in_bounds]
            matches.append(candidates[:, self._contained(codes, *candidates)])
        return tuple(np.hstack(matches))

    def _contained(
        self, codes: np.ndarray, starts: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Check which candidates meet the containment threshold, comparing word codes rather than hashes."""
        run_length, matched_shingles = np.zeros((2, len(starts)), np.int64)
        widths = self._widths[windows]
        for offset in range(self._windows.shape[1]):
            is_match = (
                codes.take(starts + offset, mode="clip")
                == self._windows[windows, offset]
            )
            run_length = (run_length + 1) * is_match
            matched_shingles += run_length >= widths
        return matched_shingles >= self._needed[windows]
