"""SimHash near-duplicate detection, using covering locality-sensitive hashing (LSH) to find every close pair.

The masks follow Pagh, "Locality-sensitive Hashing without False Negatives" (2016): for any two fingerprints within
the Hamming radius, at least one mask clears all differing bits and places both in the same bucket.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.llm.documents import document_key, unique_column_name
from lakesmelt.llm.kernels import apply_kernel
from lakesmelt.llm.ragged import lengths_to_bounds, owners, concat_ranges
from lakesmelt.llm.words import split_words
from lakesmelt.operators.graphs import connected_components
from lakesmelt.operators.joins import lookup_join
from lakesmelt.workspace import materialise

SEED = 42

_BITS_OF_BYTE = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_limit: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id``, 64-bit ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components of fingerprints within Hamming distance ``radius``. Identical fingerprints
    are deduplicated first. ``bucket_limit`` bounds the work per bucket and does not affect the result.

    Texts with no words, including nulls, have fingerprint zero and are matched like any other. Rows with null or
    duplicate ids are included; a group with only null ids has a null ``component_id``. Other columns are ignored.
    Empty input produces empty output.
    """
    simhashes = documents.select("doc_id", _fingerprint(documents, shingle_words))
    return _assign_components(simhashes, radius, bucket_limit).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 3,
    radius: int = 2,
    bucket_limit: int = 256,
) -> DataFrame:
    """Keep one row with the smallest id from each of the ``near_duplicate_groups``, preserving all columns."""
    key = unique_column_name(documents, "_key")
    simhashes = documents.select(
        "doc_id", document_key().alias(key), _fingerprint(documents, shingle_words)
    )
    min_id_rows = _assign_components(simhashes, radius, bucket_limit).filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    keep_keys = min_id_rows.groupBy("group").agg(F.min(key).alias(key)).hint("merge")
    return (
        documents.withColumn(key, document_key())
        .join(keep_keys, key, "left_semi")
        .dropDuplicates([key])
        .drop(key)
    )


def fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    """Compute each text's signed 64-bit SimHash: the bits set in more than half of its XXH64 shingle hashes.

    A shingle is ``shingle_words`` consecutive words (or all words of a shorter text), ASCII-lowercased and joined
    by single spaces.
    """
    words = split_words(texts, lower=True)
    offsets = lengths_to_bounds(words.ends - words.starts + 1)
    is_word_byte = np.ones(offsets[-1], bool)
    is_word_byte[offsets[1:] - 1] = False
    joined = np.full(offsets[-1], ord(" "), np.uint8)
    joined[is_word_byte] = words.content[words.in_word]

    widths = np.minimum(words.counts(), shingle_words)
    shingle_counts = np.where(widths > 0, words.counts() - widths + 1, 0)
    first_words = concat_ranges(words.bounds[:-1], shingle_counts)
    text_indices = owners(lengths_to_bounds(shingle_counts))
    spans = map(
        slice,
        offsets[first_words].tolist(),
        (offsets[first_words + widths[text_indices]] - 1).tolist(),
    )
    shingles = map(joined.tobytes().__getitem__, spans)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8", len(first_words)
    )

    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=len(texts) * 256).reshape(
            -1, 256
        )
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def covering_masks(radius: int, fixed_mask: int = 0) -> list[int]:
    """Return signed 64-bit masks such that any ``radius`` bits outside ``fixed_mask`` are all unset in at least one.

    Each free bit and each mask is assigned a non-zero vector of ``radius + 1`` bits. A mask includes the bits whose
    vectors have an odd inner product with its own. No ``radius`` vectors span the space, so some mask is
    orthogonal to all of them.
    """
    vectors = range(1, 2 ** (radius + 1))
    free_bits = [bit for bit in range(64) if not fixed_mask >> bit & 1]
    masks = set()
    for vector in vectors:
        set_bits = [
            bit
            for i, bit in enumerate(free_bits)
            if (vectors[i % len(vectors)] & vector).bit_count() % 2
        ]
        masks.add(
            fixed_mask | sum(-(2**63) if bit == 63 else 2**bit for bit in set_bits)
        )
    return sorted(masks)


def find_near_duplicate_edges(
    simhashes: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Return edges between distinct fingerprints that give the same components as all pairs within ``radius``.

    Buckets larger than ``bucket_limit`` are split using covering masks over the bits masked out so far. Each
    iteration roughly halves those bits, so the loop terminates after a few iterations with no false negatives.
    """
    # A bucket with at most ``radius`` masked-out bits cannot be split further.
    bucket_limit = max(bucket_limit, 2**radius)
    bucket_keys = ["mask", "shown"]
    pending, masks, completed = (
        simhashes.select("fingerprint", F.lit(0).cast("bigint").alias("mask")),
        [0],
        [],
    )
    while masks:
        refined_masks = F.array(
            *(
                F.lit(covering_masks(radius, mask)).cast("array<bigint>")
                for mask in masks
            )
        )
        row_masks = F.map_from_arrays(
            F.lit(masks).cast("array<bigint>"), refined_masks
        )[F.col("mask")]
        entries = pending.select("fingerprint", F.explode(row_masks).alias("mask"))
        entries = entries.withColumn(
            "shown", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        oversized = materialise(
            entries.groupBy(*bucket_keys).count().filter(F.col("count") > bucket_limit),
            "buckets",
        )
        masks = [row.mask for row in oversized.select("mask").distinct().collect()]
        completed.append(
            entries.join(oversized, bucket_keys, "left_anti") if masks else entries
        )
        pending = entries.join(oversized, bucket_keys, "left_semi")
    members = F.sort_array(F.collect_set("fingerprint")).alias("members")
    buckets = (
        reduce(DataFrame.unionByName, completed)
        .repartition(*bucket_keys)
        .groupBy(*bucket_keys)
        .agg(members)
    )
    candidate_buckets = buckets.filter(F.size("members") > 1).select("members")
    return candidate_buckets.mapInArrow(
        partial(_build_spanning_edges, radius), "source bigint, target bigint"
    )


def _build_spanning_edges(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Run union-find within each bucket and link each component's smallest fingerprint to its other members."""
    for batch in batches:
        simhashes = batch["members"].flatten().to_numpy()
        bounds = lengths_to_bounds(batch["members"].value_lengths().to_numpy())
        bucket_ends = bounds[1:][owners(bounds)]
        roots = np.arange(len(simhashes))
        left, offset = roots.copy(), 1
        while len(left := left[left + offset < bucket_ends[left]]):
            matches = left[
                np.bitwise_count(
                    (simhashes[left] ^ simhashes[left + offset]).view(np.uint64)
                )
                <= radius
            ]
            while len(matches := matches[roots[matches] != roots[matches + offset]]):
                left_roots = roots[matches]
                right_roots = roots[matches + offset]
                np.minimum.at(
                    roots,
                    np.maximum(left_roots, right_roots),
                    np.minimum(left_roots, right_roots),
                )
                while not np.array_equal(ancestors := roots[roots], roots):
                    roots = ancestors
            offset += 1
        is_non_root = simhashes[roots] != simhashes
        yield pa.record_batch(
            {"source": simhashes[roots[is_non_root]], "target": simhashes[is_non_root]}
        )


def _fingerprint(documents: DataFrame, shingle_words: int) -> Column:
    kernel = partial(fingerprints, shingle_words=shingle_words)
    return apply_kernel(documents.sparkSession, kernel, F.col("text"), "bigint").alias(
        "fingerprint"
    )


def _assign_components(
    simhashes: DataFrame, radius: int, bucket_limit: int
) -> DataFrame:
    """Add ``group`` (the smallest fingerprint in the connected component) and ``component_id``."""
    simhashes = materialise(simhashes, "fingerprints")
    distinct = simhashes.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    distinct = materialise(distinct, "fingerprints")
    groups = connected_components(
        find_near_duplicate_edges(distinct, radius, bucket_limit)
    ).withColumnRenamed("node", "fingerprint")
    groups = materialise(groups, "groups")

    def with_group(df: DataFrame) -> DataFrame:
        return lookup_join(df, groups, ["fingerprint"]).withColumn(
            "group", F.coalesce("group", "fingerprint")
        )

    # Most groups are singletons; filter them out to keep the lookup table small.
    sizes = (
        with_group(distinct)
        .groupBy("group")
        .agg(F.min("first_id").alias("leader"), F.sum("copies").alias("size"))
    )
    representatives = materialise(
        sizes.filter(F.col("size") > 1).drop("size"), "leaders"
    )
    labelled = lookup_join(with_group(simhashes), representatives, ["group"])
    return labelled.withColumn("component_id", F.coalesce("leader", "doc_id"))
