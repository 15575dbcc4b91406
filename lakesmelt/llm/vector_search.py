"""Exact top-k maximum inner product search over sharded integer vectors, using a ball tree per shard.

Queries are batched into blocks, so a task holds one block and one shard regardless of input size. Shards are
searched in rounds of increasing size. After each round, every query's current kth score is passed to the remaining
shards as a lower bound, which they use to prune tree nodes and filter their results.
"""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakesmelt.functions.columns import evaluate_once
from lakesmelt.llm.ball_tree import NO_SCORE, BallTree
from lakesmelt.session import get_shuffle_partitions
from lakesmelt.workspace import materialise

_WAVE_GROWTH = 16
# Inner products of vectors within this squared norm fit in 64 bits.
_MAX_SQUARED_NORM = 2.0**62


def quantise(df: DataFrame, scale: float, vector: str = "embedding") -> DataFrame:
    """Return ``vec_id`` and an integer ``vector``, quantising each component ``x`` as ``floor(scale * x)``.

    Rows are dropped if the id or vector is null, a component is null or non-finite, or the scaled norm exceeds
    2**31, which could overflow a 64-bit score.
    """
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    # A null component makes the sum null, and NaN compares greater than any number, so both fail the norm filter.
    squared_norm = F.aggregate("scaled", F.lit(0.0), lambda acc, x: acc + x * x)
    scaled_df = df.filter(F.col("vec_id").isNotNull()).select(
        "vec_id", evaluate_once(scaled).alias("scaled")
    )
    quantised = F.transform("scaled", lambda x: F.floor(x)).alias("vector")
    return scaled_df.filter(squared_norm <= _MAX_SQUARED_NORM).select(
        F.col("vec_id").cast("bigint"), quantised
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_numbers: int = 2**19,
    block_numbers: int = 2**18,
    leaf_size: int = 128,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    Both inputs must come from ``quantise``. ``shard_numbers`` and ``block_numbers`` set the approximate number of
    vector components per shard and query block; neither affects the result. Candidates with the query's own id are
    excluded, and ties are broken by the smaller id. Shorter vectors, including empty ones, are zero-padded.
    Duplicate candidates are ranked separately, while queries are deduplicated by id, keeping the greatest vector.
    The result is empty if either input is empty.
    """
    num_partitions = get_shuffle_partitions(queries.sparkSession)
    queries, num_blocks = _assign_balanced_groups(
        queries.groupBy("vec_id").agg(F.max("vector").alias("vector")),
        "block",
        block_numbers,
    )
    candidates, num_shards = _assign_balanced_groups(candidates, "shard", shard_numbers)
    search = partial(_search_shard, k, leaf_size)
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def replicate_and_group(df: DataFrame, group_col: str, start: int, stop: int):
        replicated = df.withColumn(
            group_col, F.explode(F.sequence(F.lit(start), F.lit(stop - 1)))
        )
        return replicated.repartition(num_partitions, "shard", "block").groupBy(
            "shard", "block"
        )

    top_k, next_shard = None, 0
    bounded_queries = queries.withColumn("floor", F.lit(None).cast("bigint"))
    while next_shard < num_shards:
        if top_k is not None:
            top_k = materialise(top_k, "best")
            kth_scores = top_k.filter(F.col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS floor"
            )
            bounded_queries = queries.join(kth_scores, "vec_id", "left")
        stop = min(next_shard * _WAVE_GROWTH, num_shards) or 1
        candidate_groups = replicate_and_group(
            candidates.filter(F.col("shard").between(next_shard, stop - 1)),
            "block",
            0,
            num_blocks,
        )
        cogrouped = candidate_groups.cogroup(
            replicate_and_group(bounded_queries, "shard", next_shard, stop)
        )
        matches = cogrouped.applyInArrow(
            search, "query_id bigint, vec_id bigint, score bigint"
        )
        matches = matches if top_k is None else matches.unionByName(top_k.drop("rank"))
        top_k = matches.withColumn("rank", F.row_number().over(rank_window)).filter(
            F.col("rank") <= k
        )
        next_shard = stop
    return top_k.select("query_id", "rank", "vec_id", "score")


def _assign_balanced_groups(
    df: DataFrame, group_col: str, target_size: int
) -> tuple[DataFrame, int]:
    """Hash rows into groups of about ``target_size`` vector components and return them with the group count."""
    # Materialising a row id distributes even duplicate rows and keeps group assignments stable across task retries.
    df = materialise(
        df.select("vec_id", "vector", F.monotonically_increasing_id().alias("serial")),
        "vectors",
    )
    row_count, dim = df.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_groups = max(math.ceil(row_count * max(dim or 0, 16) / target_size), 1)
    group_id = F.pmod(F.xxhash64("serial"), F.lit(num_groups)).cast("int")
    return df.select("vec_id", "vector", group_id.alias(group_col)), num_groups


def _search_shard(k: int, leaf_size: int, shard: pa.Table, block: pa.Table) -> pa.Table:
    if len(shard) == 0 or len(block) == 0:
        return pa.table(
            dict.fromkeys(["query_id", "vec_id", "score"], pa.array([], pa.int64()))
        )
    dim = max(
        pc.max(pc.list_value_length(table["vector"])).as_py()
        for table in (shard, block)
    )
    tree = BallTree(
        shard["vec_id"].to_numpy(), _to_matrix(shard["vector"], dim), leaf_size
    )
    query_ids = block["vec_id"].to_numpy()
    min_scores = block["floor"].fill_null(NO_SCORE).to_numpy()
    ids, scores = tree.search(
        query_ids, _to_matrix(block["vector"], dim), min_scores, k
    )
    query, rank = np.nonzero(scores != NO_SCORE)
    return pa.table(
        {
            "query_id": query_ids[query],
            "vec_id": ids[query, rank],
            "score": scores[query, rank],
        }
    )


def _to_matrix(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
