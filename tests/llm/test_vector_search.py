import math

import numpy as np
from pyspark.sql import functions as F

from lakesmelt.llm.ball_tree import NO_SCORE, BallTree
from lakesmelt.llm.queries import nearest_embeddings
from lakesmelt.llm.vector_search import quantise, top_inner_products
from tests.comparison import assert_same_rows
from tests.llm.corpus import read_table_rows
from tests.llm.plain import compute_top_k_scores


def make_quantised_vectors(spark, rows):
    rows = [
        (vec_id, vector and [x if x is None else float(x) for x in vector])
        for vec_id, vector in rows
    ]
    embeddings = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return quantise(
        embeddings.withColumns(
            dict.fromkeys(["vector", "scaled", "shard", "score"], F.lit("extra"))
        ),
        1,
    )


def test_nearest_embeddings_match_reference(spark, small_dir):
    embeddings = read_table_rows(small_dir, "embeddings", "vec_id", "embedding")
    rows = [
        (vec_id, [math.floor(64 * x) for x in vector]) for vec_id, vector in embeddings
    ]
    result = nearest_embeddings(spark, small_dir)
    assert_same_rows(
        result,
        compute_top_k_scores([row for row in rows if row[0] % 20 == 0], rows, 20),
    )
    assert result.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]


def test_handles_ties_and_duplicates_across_shards_blocks_and_waves(
    spark, as_on_a_cluster
):
    vectors = np.random.default_rng(0).integers(-2, 3, (600, 3))
    vectors[::3] = 2
    rows = list(enumerate(vectors.tolist()))
    queries = make_quantised_vectors(spark, rows[::10])
    candidates = make_quantised_vectors(spark, rows)
    result = top_inner_products(
        queries, candidates, 7, shard_numbers=480, block_numbers=400, leaf_size=4
    )
    assert_same_rows(result, compute_top_k_scores(rows[::10], rows, 7))


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [3, 4]),
        (2, []),
        (3, [0, 0]),
        (4, [-1]),
        (5, [2**30 + 1] * 2),
        (6, [2**30 + 3, 1]),
        (7, [1] * 5000),
    ]
    invalid_rows = [
        (8, None),
        (9, [1, None]),
        (10, [math.nan]),
        (11, [math.inf]),
        (12, [-1e30]),
        (None, [1, 1]),
    ]
    duplicate_id_rows = [(1, [3, 4]), (4, [-2])]
    vectors = make_quantised_vectors(
        spark, valid_rows + invalid_rows + duplicate_id_rows
    )
    assert_same_rows(
        top_inner_products(vectors, vectors, 20),
        compute_top_k_scores(valid_rows, valid_rows + duplicate_id_rows, 20),
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    non_empty_df = make_quantised_vectors(spark, [(1, [1])])
    empty_df = make_quantised_vectors(spark, [])
    assert (
        top_inner_products(non_empty_df, empty_df, 3).collect()
        == top_inner_products(empty_df, non_empty_df, 3).collect()
        == []
    )


def test_bounds_and_score_threshold_prune_search():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-1000, 1000, (16, 8)).repeat(256, axis=0) + rng.integers(
        -5, 5, (4096, 8)
    )
    ids = np.arange(len(vectors))

    def count_scored_pairs(min_score):
        tree = BallTree(ids, vectors, leaf_size=32)
        tree.search(ids[:1], vectors[:1], np.array([min_score]), 5)
        return tree.scored_pairs

    assert (
        count_scored_pairs(10**9) == 0 < count_scored_pairs(NO_SCORE) < len(vectors) / 4
    )
