"""Assign rows to shards using weighted rendezvous hashing over a hierarchy of regions, racks and shards.

At each level, every child of the selected node gets an exponentially distributed score, derived from a hash of the
row key and the child's name and divided by its weight. The lowest score is selected (the straw buckets of Weil et
al., "CRUSH", 2006). Scores are independent of other nodes, so adding, removing or reweighting a node only moves
rows between that node and its siblings. The rest of the tree is unaffected.
"""

import json
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakesmelt.functions.columns import named
from lakesmelt.operators.sequencing import with_sequence_columns


@dataclass(frozen=True)
class Shard:
    """A shard's number, location and weight relative to the other shards in its rack."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


@dataclass(frozen=True)
class Topology:
    """A set of ``shards`` with optional ``weights``, keyed by ``(region,)`` or ``(region, rack)``.

    A region or rack weight defaults to the sum of its shard weights. This gives every shard its exact proportional
    share, but changing one shard also reweights its rack and region. Explicit weights limit rebalancing to the rack.
    """

    shards: tuple[Shard, ...]
    weights: Mapping[tuple[str, ...], float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.shards or len({shard.number for shard in self.shards}) < len(
            self.shards
        ):
            raise ValueError(
                "A topology needs at least one shard, and each number once"
            )
        if not all(
            weight > 0
            for weight in [
                *self.weights.values(),
                *(shard.weight for shard in self.shards),
            ]
        ):
            raise ValueError("Weights must be positive")

    @classmethod
    def even(
        cls, count: int, regions: int = 2, racks_per_region: int = 2
    ) -> "Topology":
        """Distribute ``count`` shards round-robin across racks with equal explicit weights.

        Adding a shard only moves rows to the new shard.
        """
        racks = [
            (f"region-{region}", f"rack-{rack}")
            for rack in range(racks_per_region)
            for region in range(regions)
        ]
        shards = tuple(
            Shard(number, *racks[number % len(racks)]) for number in range(count)
        )
        return cls(shards, {path: 1.0 for rack in racks for path in (rack, rack[:1])})

    def levels(self) -> list[list[list[dict]]]:
        """Return each child node's name, weight and ``next`` pointer, grouped by level and parent.

        ``next`` is the node's index among the next level's parents, or the shard number for a leaf.
        """
        levels, parents = [], [()]
        for depth in (1, 2, 3):
            total_weights: dict[tuple, float] = defaultdict(float)
            for shard in self.shards:
                total_weights[
                    (shard.region, shard.rack, shard.number)[:depth]
                ] += shard.weight
            children = {parent: [] for parent in parents}
            for index, (path, total_weight) in enumerate(total_weights.items()):
                child = {
                    "name": json.dumps(path),
                    "weight": self.weights.get(path, total_weight),
                }
                children[path[:-1]].append(
                    child | {"next": path[-1] if depth == 3 else index}
                )
            levels.append(list(children.values()))
            parents = list(total_weights)
        return levels


def get_shard_id(key: Column, topology: Topology) -> Column:
    """Return the shard number for ``key``. Keys are hashed as strings, and all null keys map to the same shard."""
    key_hash = F.xxhash64(key.cast("string"))

    def score_child(child: Column) -> Column:
        uniform = (
            F.shiftrightunsigned(F.xxhash64(key_hash, child["name"]), 11) + 1
        ) / 2.0**53
        return F.struct(
            (-F.ln(uniform) / child["weight"]).alias("time"),
            child["next"].alias("next"),
        )

    node = F.lit(0)
    for level in topology.levels():
        children = F.from_json(
            F.lit(json.dumps(level)),
            "array<array<struct<name:string,weight:double,next:int>>>",
        )
        node = F.array_min(F.transform(children[node], score_child))["next"]
    return node


def assign_shards(df: DataFrame, topology: Topology, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``slot``, the row's zero-based position within its shard when ordered by ``key``.

    No task holds an entire shard. Rows with the same key, including null, share a shard and get consecutive slots,
    with nulls first. Existing ``shard`` and ``slot`` columns are overwritten; all other columns pass through
    unchanged, regardless of type. Empty input produces empty output.
    """
    row_struct = F.struct(*map(named, df.columns)).alias("row")
    sharded = df.select(
        get_shard_id(named(key), topology).alias("shard"),
        named(key).alias("key"),
        row_struct,
    )
    data_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in ("shard", "slot")
    ]
    return with_sequence_columns(sharded, ["shard"], ["key"]).select(
        *data_cols, "shard", (F.col("position") - 1).alias("slot")
    )


def write_shards(
    df: DataFrame, topology: Topology, path: str, key: str = "doc_id"
) -> None:
    """Assign shards and slots, then write Parquet partitioned by shard to the new directory ``path``."""
    assign_shards(df, topology, key).write.partitionBy("shard").parquet(path)
