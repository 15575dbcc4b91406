import random
from itertools import combinations

import pytest

from lakesmelt.llm.queries import simhash_groups
from lakesmelt.llm.simhash import (
    find_near_duplicate_edges,
    covering_masks,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.comparison import assert_same_rows, find_connected_components, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_table_rows,
    with_edge_case_rows,
)
from tests.llm.plain import cluster_by_hamming_distance, simhash, simhash_components


@pytest.fixture(scope="module")
def rows():
    near_duplicates = [f"{generate_text(1, 400)} {suffix}" for suffix in range(60)]
    return with_edge_case_rows(
        [
            *near_duplicates,
            *[generate_text(2, 50)] * 200,
            generate_text(2, 50).upper(),
            generate_text(3, 30_000),
            "a b c d",
        ]
    )


def test_simhash_groups_match_reference(spark, small_dir):
    expected = simhash_components(
        read_table_rows(small_dir, "documents", "doc_id", "text")
    )
    assert_same_rows(
        simhash_groups(spark, small_dir),
        [
            (doc_id, f"{fingerprint:016x}", canonical_id)
            for doc_id, fingerprint, canonical_id in expected
        ],
    )


def test_groups_edge_case_rows_duplicates_and_near_duplicates(
    spark, rows, as_on_a_cluster
):
    actual = collect_rows(
        near_duplicate_groups(
            make_documents_df(spark, rows, "fingerprint", "component_id", "group")
        )
    )
    assert_same_rows(
        [
            (doc_id, fingerprint % 2**64, canonical_id)
            for doc_id, fingerprint, canonical_id in actual
        ],
        simhash_components(rows),
    )


def test_deduplication_keeps_one_row_per_group(spark, rows):
    deduplicated = collect_rows(
        drop_near_duplicates(
            make_documents_df(spark, rows, "_key", "fingerprint", "group")
        )
    )
    components = simhash_components(rows)
    groups = cluster_by_hamming_distance(
        [fingerprint for _, fingerprint, _ in components], 2
    )
    expected = {
        (canonical_id, min(groups[fingerprint]), "extra", "extra", "extra")
        for _, fingerprint, canonical_id in components
    }
    assert_same_rows(
        [
            (doc_id, min(groups[simhash(text)]), *extra)
            for doc_id, text, *extra in deduplicated
        ],
        expected,
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3])
def test_masks_cover_all_bit_differences_within_radius(radius):
    for fixed_bits in (0, covering_masks(radius)[0]):
        masks = covering_masks(radius, fixed_bits)
        for flipped_bits in combinations(
            [1 << bit for bit in range(64) if not fixed_bits >> bit & 1], radius
        ):
            assert any(mask & sum(flipped_bits) == 0 for mask in masks)


@pytest.mark.parametrize("bucket_limit", [1, 10_000])
def test_oversized_buckets_preserve_connected_components(spark, bucket_limit):
    rng = random.Random(0)
    centres = [rng.randrange(-(2**63), 2**63) for _ in range(3)]
    fingerprints = list(
        {
            centre ^ sum(1 << bit for bit in rng.sample(range(30), 4))
            for centre in centres * 250
        }
    )
    df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint bigint"
    ).coalesce(2)
    assert find_connected_components(
        fingerprints, collect_rows(find_near_duplicate_edges(df, 2, bucket_limit))
    ) == cluster_by_hamming_distance(fingerprints, 2)


def test_empty_input_returns_no_rows(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        near_duplicate_groups(empty_df).collect()
        == drop_near_duplicates(empty_df).collect()
        == []
    )
