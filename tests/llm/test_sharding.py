import zlib
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from lakesmelt.llm.queries import document_shards
from lakesmelt.llm.sharding import (
    Shard,
    Topology,
    assign_shards,
    get_shard_id,
    write_shards,
)
from tests.comparison import assert_same_rows, physical_plan, collect_rows
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    read_table_rows,
    with_edge_case_rows,
)

NUM_KEYS = 100_000


def count_shard_reassignments(spark, old_topology, new_topology):
    shard_columns = get_shard_id(F.col("id"), old_topology).alias("old"), get_shard_id(
        F.col("id"), new_topology
    ).alias("new")
    return collect_rows(
        spark.range(NUM_KEYS).groupBy(*shard_columns).count().filter("old != new")
    )


def assert_contiguous_slots(sharded_df):
    slots_by_shard = defaultdict(list)
    for shard, slot in collect_rows(sharded_df.select("shard", "slot")):
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_document_shards_assigns_every_document(spark, medium_dir, as_on_a_cluster):
    result = document_shards(spark, medium_dir)
    rows = read_table_rows(medium_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for doc_id, text in rows
    ]
    assert_same_rows(result.select("doc_id", "size", "text_crc32", "law"), expected)
    assert_contiguous_slots(result)
    pairs = set(collect_rows(result.select("shard", "grown_shard")))
    assert {shard for shard, _ in pairs} == set(range(40)) and {
        new for old, new in pairs if new != old
    } == {40}
    assert "Python" not in physical_plan(result)


def test_row_counts_are_proportional_to_shard_weights(spark):
    shards = (
        Shard(0, "a", "x", 1),
        Shard(1, "a", "x", 2),
        Shard(2, "a", "y", 3),
        Shard(7, "b", "x", 4),
    )
    counts = dict(
        collect_rows(
            spark.range(NUM_KEYS)
            .groupBy(get_shard_id(F.col("id"), Topology(shards)))
            .count()
        )
    )
    assert counts == {
        shard.number: pytest.approx(NUM_KEYS * shard.weight / 10, rel=0.04)
        for shard in shards
    }


@pytest.mark.parametrize("count", [1, 2, 3, 7, 40])
def test_adding_shard_reassigns_rows_only_to_new_shard(spark, count):
    reassignments = count_shard_reassignments(
        spark, Topology.even(count), Topology.even(count + 1)
    )
    assert {new for _, new, _ in reassignments} == {count}
    assert sum(row_count for *_, row_count in reassignments) == pytest.approx(
        NUM_KEYS / (count + 1), rel=0.3
    )


def test_increasing_rack_weight_reassigns_rows_only_within_region(spark):
    before = Topology.even(12)
    after = replace(before, weights={**before.weights, ("region-0", "rack-1"): 3.0})
    racks = {shard.number: (shard.region, shard.rack) for shard in before.shards}
    reassignments = {
        (racks[old], racks[new])
        for old, new, _ in count_shard_reassignments(spark, before, after)
    }
    assert reassignments == {(("region-0", "rack-0"), ("region-0", "rack-1"))}


def test_write_preserves_edge_case_rows_and_keeps_hot_key_in_one_shard(
    spark, tmp_path, as_on_a_cluster
):
    rows = (
        with_edge_case_rows(["first", generate_text(1, 400_000)]) + [(77, "copy")] * 500
    )
    documents = make_documents_df(
        spark, rows, "shard", "slot", "key", "row", "position", "_slice"
    )
    write_shards(documents, Topology.even(5), str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(stored.drop("shard", "slot"), documents.drop("shard", "slot"))
    assert_contiguous_slots(stored)
    assert stored.select("doc_id", "shard").distinct().count() == len(
        {doc_id for doc_id, _ in rows}
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), Topology.even(3)).collect() == []


@pytest.mark.parametrize(
    "shards", [(), (Shard(0, "a", "x"), Shard(0, "a", "y")), (Shard(0, "a", "x", 0),)]
)
def test_rejects_invalid_topologies(shards):
    with pytest.raises(ValueError):
        Topology(shards)
