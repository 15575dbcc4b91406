"""Passage-level deduplication using prefix doubling over word windows.

A window can only repeat if both its halves do. All windows are therefore compared at a short initial length, and
each later level doubles the length and compares only the windows whose halves both repeated (Karp, Miller and
Rosenberg, "Rapid Identification of Repeated Patterns in Strings, Trees and Arrays", 1972).

Texts are materialised once, in blocks of a few megabytes, and never shuffled. At each level, a block's candidate
window hashes are shuffled to buckets, packed into one row per bucket, and each bucket returns the positions that
repeat. A block sends at most two occurrences of a window to its bucket, so very frequent passages cause no skew.
Each level's repeated windows (``survivors``) are materialised as a bitmap with one bit per word, so losing an
executor requires recomputing at most that level.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lakesmelt.llm.kernels import SLICE_BYTES, byte_sizes
from lakesmelt.llm.ragged import (
    binary_array,
    lengths_to_bounds,
    coverage_mask,
    flat_bytes,
    list_array,
    owners,
    find_run_bounds,
    struct_array,
)
from lakesmelt.llm.words import Words, split_words, window_hashes
from lakesmelt.operators.joins import union_all
from lakesmelt.session import get_shuffle_partitions
from lakesmelt.sources.literals import literal_rows
from lakesmelt.workspace import materialise_with_count, materialise_bucketed

# A position is a word's index within its block. Its upper and lower 16 bits are shuffled in separate columns,
# because the upper bits compress to almost nothing.
_POSITIONS_SCHEMA = "block bigint, upper binary, lower binary"
_WINDOWS_SCHEMA = (
    f"{_POSITIONS_SCHEMA}, bucket int, key binary, proof binary, doc_ids binary"
)
_SURVIVORS_SCHEMA = "block bigint, marks binary"
_RESULT_SCHEMA = "doc_id bigint, text string, n_words bigint, n_removed bigint, removed array<struct<start:bigint,end:bigint>>"
_MAX_DOC_ID = np.iinfo(np.int64).max
_ROW_OVERHEAD_BYTES = 16
_RESOLVED_PER_ROW = 4096
# A bucket receives as many windows as a block has words, regardless of corpus size. A few percent of the keys collide.
_KEY_BYTES = 3


def remove_repeats(
    documents: DataFrame,
    window: int = 20,
    first_length: int = 5,
    block_bytes: int = 2 * SLICE_BYTES,
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by document id, then by position in the document. Words are split on ASCII
    whitespace. Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words``, ``n_removed`` and
    the ``removed`` word index ranges. Other input columns are ignored.

    The window length doubles from ``first_length`` until no candidates remain or it reaches ``window``; longer
    repeats are covered by repeats of that length. At the final level, windows are considered equal if their bucket
    and 88 more hash bits match. Earlier levels need only a short hash, since a collision just adds a candidate.

    Null text stays null and has no words. Null ids sort last. The second of two identical rows counts as a repeat.
    Empty input gives empty output. A text is never split across blocks and needs about 40 times its size in memory.
    """
    if not 0 < first_length <= window:
        raise ValueError("The first length must lie between 1 and the window")
    corpus = _Corpus.of(documents, block_bytes)
    *_, repeated = corpus.levels(first_length, window)
    return corpus.per_block(
        repeated, partial(_remove_block_repeats, window), _RESULT_SCHEMA
    )


def longest_repeats(
    documents: DataFrame, first_length: int = 5, block_bytes: int = 2 * SLICE_BYTES
) -> DataFrame:
    """Return each row's ``doc_id`` and ``repeat_length``, the largest tested length at which it has a repeated window.

    The length doubles until no candidates remain, so the longest passage that also occurs elsewhere has at least
    that many words and fewer than twice as many. Use this to estimate what a given ``window`` would remove. The
    length is 0 if no window repeats, as for null text. Ids do not affect it, and other input columns are ignored.
    """
    corpus = _Corpus.of(documents, block_bytes)
    survivors = union_all(list(corpus.levels(first_length)))
    return corpus.per_block(
        survivors, _get_repeat_lengths, "doc_id bigint, repeat_length bigint"
    )


@dataclass(frozen=True)
class _Level:
    """Settings for one doubling step, which extends repeats of ``known`` words to repeats of ``length`` words."""

    known: int
    length: int
    is_exact: bool
    spares_first: bool


@dataclass(frozen=True)
class _Corpus:
    """The materialised ``texts`` with their ``block`` ids, and the number of hash ``buckets`` for their windows."""

    texts: DataFrame
    buckets: int

    @classmethod
    def of(cls, documents: DataFrame, block_bytes: int) -> "_Corpus":
        metrics = Observation()
        total_bytes = F.zeroifnull(F.sum(F.octet_length("text"))).alias("bytes")
        texts = documents.select(F.col("doc_id").cast("bigint"), "text")
        blocks = texts.mapInArrow(
            partial(_assign_blocks, block_bytes),
            "doc_id bigint, text string, block bigint",
        )
        blocks = materialise_bucketed(
            blocks.observe(metrics, total_bytes), "block", "texts"
        )
        return cls(
            blocks,
            max(
                math.ceil(metrics.get["bytes"] / block_bytes),
                get_shuffle_partitions(texts.sparkSession),
            ),
        )

    def per_block(
        self, survivors: DataFrame, kernel: Callable[..., pa.Table], schema: str
    ) -> DataFrame:
        return (
            self.texts.groupBy("block")
            .cogroup(survivors.groupBy("block"))
            .applyInArrow(kernel, schema)
        )

    def levels(
        self, first_length: int, max_length: float = math.inf
    ) -> Iterator[DataFrame]:
        """Yield the bitmaps of repeated windows for each window length.

        The level at ``max_length`` is exact and excludes first occurrences. With no maximum, every level is exact.
        """
        spark = self.texts.sparkSession
        survivors = literal_rows(spark, [], _SURVIVORS_SCHEMA)
        prev_length = 0
        has_survivors = True
        while has_survivors and prev_length < max_length:
            length = min(2 * prev_length, max_length) or first_length
            level = _Level(
                prev_length,
                length,
                max_length in (length, math.inf),
                length == max_length,
            )
            windows = self.per_block(
                survivors,
                partial(_candidate_windows, level, self.buckets),
                _WINDOWS_SCHEMA,
            )
            buckets = windows.repartitionById(
                get_shuffle_partitions(spark), "bucket"
            ).groupBy("bucket")
            positions = buckets.applyInArrow(
                _find_repeated_positions, _POSITIONS_SCHEMA
            ).groupBy("block")
            bitmaps = positions.applyInArrow(
                _build_position_bitmap, _SURVIVORS_SCHEMA
            ).withColumn("length", F.lit(length))
            survivors, has_survivors = materialise_with_count(bitmaps, "survivors")
            prev_length = length
            yield survivors


def _assign_blocks(
    block_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    bytes_seen = 0
    for batch in batches:
        offsets = bytes_seen + lengths_to_bounds(
            byte_sizes(batch["text"]) + _ROW_OVERHEAD_BYTES
        )
        yield batch.append_column(
            "block", pa.array(first_block_id + offsets[:-1] // block_bytes)
        )
        bytes_seen = offsets[-1]


def _sort_block(block: pa.Table) -> tuple[pa.Table, Words]:
    """Sort the block and split it into words, so that word positions are stable across levels and retries."""
    block = block.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    return block, split_words(block["text"])


def _candidate_windows(
    level: _Level, buckets: int, block: pa.Table, survivors: pa.Table
) -> pa.Table:
    """Hash and bucket the block's windows of ``level.length`` words whose prefix and suffix are in ``survivors``."""
    block_id = block["block"][0].as_py()
    block, words = _sort_block(
        block if len(survivors) or not level.known else block.slice(0, 0)
    )
    starts = np.flatnonzero(words.remaining() >= level.length)
    if level.known:
        repeat_mask = _unpack_repeat_mask(survivors, len(words))
        starts = starts[
            repeat_mask[starts] & repeat_mask[starts + level.length - level.known]
        ]

    vocabulary, codes = words.distinct()
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, vocabulary)), np.uint64
    ).reshape(-1, 2)
    lanes = [
        window_hashes(hashes[:, lane][codes], level.length)[starts]
        for lane in range(1 + level.is_exact)
    ]
    duplicate_idx, ranks = _rank_duplicates(lanes, [starts])
    is_resolved = np.zeros(len(starts), bool)
    is_resolved[duplicate_idx[ranks >= 2]] = True

    bucket_ids = ((lanes[0] >> np.uint64(32)) % np.uint64(buckets)).astype(np.int64)
    unresolved_idx = (
        np.sort((bucket_ids << 32 | np.arange(len(starts)))[~is_resolved]) & 0xFFFFFFFF
    )
    bounds = find_run_bounds(bucket_ids[unresolved_idx])
    candidates = _pack_positions(
        np.full(len(bounds) - 1, block_id), starts[unresolved_idx], bounds
    )
    candidates["bucket"] = bucket_ids[unresolved_idx[bounds[:-1]]].astype(np.int32)
    key_bytes = (
        lanes[0][unresolved_idx]
        .astype("<u4")
        .view(np.uint8)
        .reshape(-1, 4)[:, :_KEY_BYTES]
    )
    candidates["key"] = binary_array(key_bytes.ravel(), bounds * _KEY_BYTES)
    candidates["proof"] = candidates["doc_ids"] = pa.nulls(len(bounds) - 1, pa.binary())
    if level.is_exact:
        candidates["proof"] = binary_array(lanes[1][unresolved_idx], bounds)
    if level.spares_first:
        doc_ids = block["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        candidates["doc_ids"] = binary_array(
            doc_ids[owners(words.bounds)[starts[unresolved_idx]]], bounds
        )
    # Third and later occurrences are known repeats. Spread them over random buckets in small batches with a null key.
    batch_bounds = np.append(
        np.arange(0, is_resolved.sum(), _RESOLVED_PER_ROW), is_resolved.sum()
    )
    resolved = _pack_positions(
        np.full(len(batch_bounds) - 1, block_id), starts[is_resolved], batch_bounds
    )
    resolved["bucket"] = np.random.default_rng(block_id).integers(
        buckets, size=len(batch_bounds) - 1, dtype=np.int32
    )
    return pa.concat_tables(
        [pa.table(candidates), pa.table(resolved)], promote_options="default"
    )


def _find_repeated_positions(windows: pa.Table) -> pa.Table:
    """Return a bucket's repeated window positions per block, excluding first occurrences if ``doc_ids`` is set."""
    resolved = windows.filter(windows["key"].is_null()).select(
        ["block", "upper", "lower"]
    )
    windows = windows.filter(windows["key"].is_valid())
    block_ids, (positions, bounds) = windows["block"].to_numpy(), _unpack_positions(
        windows
    )
    key_bytes = flat_bytes(windows["key"])[0].reshape(-1, _KEY_BYTES)
    keys = np.pad(key_bytes, ((0, 0), (0, 4 - _KEY_BYTES))).view("<u4").ravel()
    secondary_hashes, doc_ids = (
        flat_bytes(windows[name])[0].view(np.int64) for name in ("proof", "doc_ids")
    )
    if len(doc_ids):
        duplicate_idx, ranks = _rank_duplicates(
            [secondary_hashes, keys], [doc_ids, block_ids[owners(bounds)], positions]
        )
        repeat_idx = np.sort(duplicate_idx[ranks > 0])
    elif len(secondary_hashes):
        duplicate_idx, ranks = _rank_duplicates([secondary_hashes, keys], [])
        repeat_idx = np.sort(duplicate_idx[(ranks > 0) | (np.roll(ranks, -1) > 0)])
    else:
        repeat_idx = np.sort(_find_duplicate_indices(keys))
    result = pa.concat_tables(
        [
            pa.table(
                _pack_positions(
                    block_ids, positions[repeat_idx], repeat_idx.searchsorted(bounds)
                )
            ),
            resolved,
        ]
    )
    return result.filter(byte_sizes(result["lower"]) > 0)


def _build_position_bitmap(answers: pa.Table) -> pa.Table:
    """Merge one block's repeated positions into a bitmap with one bit per word."""
    positions, _ = _unpack_positions(answers)
    mask = np.zeros(positions.max() + 1, bool)
    mask[positions] = True
    return pa.table(
        {"block": answers["block"][:1], "marks": [np.packbits(mask).tobytes()]}
    )


def _unpack_repeat_mask(survivors: pa.Table, n_words: int) -> np.ndarray:
    """Return a mask of the words that start a repeat, from the block's single ``survivors`` row, if present."""
    bits = np.unpackbits(flat_bytes(survivors["marks"])[0])[:n_words]
    return np.pad(bits, (0, n_words - len(bits))).view(bool)


def _get_repeat_lengths(block: pa.Table, survivors: pa.Table) -> pa.Table:
    block, words = _sort_block(block)
    lengths = np.zeros(len(block), np.int64)
    doc_idx = owners(words.bounds)
    for row_idx, length in enumerate(survivors["length"].to_pylist()):
        np.maximum.at(
            lengths,
            doc_idx[_unpack_repeat_mask(survivors.slice(row_idx, 1), len(words))],
            length,
        )
    return pa.table({"doc_id": block["doc_id"], "repeat_length": lengths})


def _remove_block_repeats(window: int, block: pa.Table, repeated: pa.Table) -> pa.Table:
    """Remove the ``repeated`` windows from the block's documents, preserving whitespace outside the removed ranges."""
    block, words = _sort_block(block)
    starts = np.flatnonzero(_unpack_repeat_mask(repeated, len(words)))
    is_removed = coverage_mask(starts, starts + window, len(words))
    doc_idx = owners(words.bounds)
    run_bounds = find_run_bounds(is_removed, doc_idx)
    span_starts = run_bounds[:-1][is_removed[run_bounds[:-1]]]
    span_ends = run_bounds[1:][is_removed[run_bounds[:-1]]]
    doc_bounds = span_starts.searchsorted(words.bounds)

    byte_starts = words.starts[span_starts]
    byte_ends = words.ends[span_ends - 1]
    retained_bytes = words.content[
        ~coverage_mask(byte_starts, byte_ends, len(words.content))
    ]
    texts = binary_array(
        retained_bytes,
        words.text_bounds - lengths_to_bounds(byte_ends - byte_starts)[doc_bounds],
    ).view(pa.string())
    doc_starts = words.bounds[doc_idx[span_starts]]
    return pa.table(
        {
            "doc_id": block["doc_id"],
            "text": texts.take(
                pa.array(np.arange(len(block)), mask=block["text"].is_null().to_numpy())
            ),
            "n_words": words.counts(),
            "n_removed": np.diff(
                lengths_to_bounds(span_ends - span_starts)[doc_bounds]
            ),
            "removed": list_array(
                struct_array(
                    start=span_starts - doc_starts, end=span_ends - doc_starts
                ),
                doc_bounds,
            ),
        }
    )


def _find_duplicate_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all keys that occur more than once."""
    order = np.argsort(keys)
    run_lengths = np.diff(find_run_bounds(keys[order]))
    return order[np.repeat(run_lengths > 1, run_lengths)]


def _rank_duplicates(
    keys: list[np.ndarray], order_by: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of candidate duplicates and their zero-based ranks.

    Candidates are rows whose first key is not unique. Ranks are partitioned by all ``keys`` and follow ``order_by``.
    """
    row_idx = _find_duplicate_indices(keys[0])
    row_idx = row_idx[
        np.lexsort([column[row_idx] for column in reversed(keys + order_by)])
    ]
    bounds = find_run_bounds(*(key[row_idx] for key in keys))
    return row_idx, np.arange(len(row_idx)) - bounds[owners(bounds)]


def _pack_positions(
    block_ids: np.ndarray, positions: np.ndarray, bounds: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    return {
        "block": block_ids,
        "upper": binary_array((positions >> 16).astype(np.uint16), bounds),
        "lower": binary_array(positions.astype(np.uint16), bounds),
    }


def _unpack_positions(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    (upper, bounds), (lower, _) = flat_bytes(table["upper"]), flat_bytes(table["lower"])
    return (
        upper.view(np.uint16).astype(np.int64) << 16 | lower.view(np.uint16),
        bounds // 2,
    )
