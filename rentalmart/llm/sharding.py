"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, SODA 2018).

Each shard owns many virtual nodes on a hash ring. Rows are assigned in ring order to the first node clockwise whose
shard has remaining capacity. This ordering means the assignment can be computed from just the row count of each arc
(the hash range between two adjacent nodes).
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentalmart.llm.frames import unpack_row, pack_row
from rentalmart.operators.numbering import with_row_number


class HashRing:
    """A hash ring with sorted virtual node `positions` and the shard ID of each node in `owners`."""

    def __init__(self, num_shards: int, virtual_nodes: int) -> None:
        node_keys = (
            f"{shard}/{node}".encode()
            for shard in range(num_shards)
            for node in range(virtual_nodes)
        )
        positions = np.fromiter(map(xxhash.xxh64_intdigest, node_keys), np.uint64).view(
            np.int64
        )
        order = np.argsort(positions, kind="stable")
        self.positions = positions[order]
        self.owners = order // virtual_nodes

    def arc(self, position: Column) -> Column:
        """Return the index of the first node at or after `position`, or the node count if there is none."""
        positions = self.positions

        @F.arrow_udf("long")
        def find_arc(values: pa.Array) -> pa.Array:
            return pa.array(np.searchsorted(positions, values.to_numpy()))

        return find_arc(position)

    def fill(self, arc_counts: Mapping[int, int], capacities: list[int]) -> np.ndarray:
        """Assign each arc's rows to shards, returning (first rank, shard, first slot) per contiguous row range."""
        loads = [0] * len(capacities)
        ranges = []
        rank = 0
        node = 0
        for arc, remaining in sorted(arc_counts.items()):
            # Nodes skipped for earlier rows are still at capacity.
            node = max(node, arc)
            while remaining:
                shard = self.owners[node % len(self.owners)]
                num_assigned = min(remaining, capacities[shard] - loads[shard])
                if num_assigned:
                    ranges.append((rank, shard, loads[shard]))
                    loads[shard] += num_assigned
                    rank += num_assigned
                    remaining -= num_assigned
                else:
                    node += 1
        return np.array(ranges, np.int64).reshape(-1, 3)


def shard_capacities(num_rows: int, num_shards: int, slack: float) -> list[int]:
    """Return each shard's row capacity. With no slack, capacities sum to `num_rows` and differ by at most one."""
    if slack:
        return [math.ceil((1 + slack) * num_rows / num_shards)] * num_shards
    return [
        num_rows // num_shards + (shard < num_rows % num_shards)
        for shard in range(num_shards)
    ]


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add or replace `shard`, a zero-based shard ID, and `slot`, a consecutive row index within the shard.

    No shard receives more than `1 + slack` times the mean row count, rounded up. Adding a shard reassigns close to
    the minimum number of rows needed to fill it; more slack or more virtual nodes reduce the excess.

    Null keys are treated like any other key. Rows with the same key are assigned individually in a deterministic,
    content-based order, so a hot key overflows into other shards. Empty input produces empty output.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "There must be at least one shard and one virtual node, and slack can't be negative."
        )
    ring = HashRing(num_shards, virtual_nodes)
    hashed_df = df.select(pack_row(), F.xxhash64(key).alias("position"))
    # Identical rows are interchangeable; the partition ID only keeps them from all landing in one range partition.
    hashed_df = hashed_df.withColumns(
        {
            "tie": F.xxhash64(F.col("row").cast("string")),
            "origin": F.spark_partition_id(),
        }
    )
    ranked_df = with_row_number(
        hashed_df, "rank", ["position", "tie", "origin"], start=0
    )

    arc_counts = dict(
        ranked_df.select(ring.arc(F.col("position")).alias("arc"))
        .groupBy("arc")
        .count()
        .collect()
    )
    first_ranks, shard_ids, first_slots = ring.fill(
        arc_counts, shard_capacities(sum(arc_counts.values()), num_shards, slack)
    ).T

    @F.arrow_udf("shard int, slot long")
    def find_shard_slot(ranks: pa.Array) -> pa.Array:
        rank = ranks.to_numpy()
        range_index = np.searchsorted(first_ranks, rank, side="right") - 1
        slot = first_slots[range_index] + rank - first_ranks[range_index]
        return pa.StructArray.from_arrays(
            [shard_ids[range_index].astype(np.int32), slot], ["shard", "slot"]
        )

    return unpack_row(
        ranked_df.withColumn("seat", find_shard_slot("rank")),
        shard=F.col("seat.shard"),
        slot=F.col("seat.slot"),
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the output of `assign_shards` as a new Parquet dataset, partitioned by shard and sorted by slot."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(output_dir)
