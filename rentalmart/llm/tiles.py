"""Split buckets of any size into bounded-size tiles, so that each pair of members is compared in exactly one tile."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE_KEYS = ("bucket", "low_block", "high_block")


def assign_tiles(members_df: DataFrame) -> DataFrame:
    """Hash each `node` to a block within its `bucket`, replicate it per paired block, and add the `TILE_KEYS` columns.

    Members whose `label` equals the bucket's `settled` label don't need to be compared with each other. They go into
    `settled_blocks` separate blocks, paired only with the other members' `blocks`, so their cost is linear rather
    than quadratic.

    A tile contains either two blocks, distinguished by `side`, or one block compared with itself, where `side` is 0.
    """
    node_hash = F.xxhash64("node")
    num_blocks = F.col("blocks")
    is_settled = F.col("label") == F.col("settled")
    block_id = F.when(
        is_settled, num_blocks + F.pmod(node_hash, "settled_blocks")
    ).otherwise(F.pmod(node_hash, num_blocks))
    num_paired_blocks = F.when(is_settled, num_blocks).otherwise(
        num_blocks + F.col("settled_blocks")
    )
    replicated_df = members_df.filter(num_blocks > 0).select(
        "*",
        block_id.alias("own"),
        F.explode(F.sequence(F.lit(0).cast("long"), num_paired_blocks - 1)).alias(
            "partner"
        ),
    )
    return replicated_df.withColumns(
        {
            "low_block": F.least("own", "partner"),
            "high_block": F.greatest("own", "partner"),
            "side": F.signum(F.col("own") - F.col("partner")).cast("byte"),
        }
    ).drop("own", "partner")


def candidate_pair_mask(sides: np.ndarray) -> np.ndarray:
    """Return a square boolean mask that selects each candidate pair of rows in a tile exactly once."""
    return (
        sides[:, None] < sides if sides[0] else np.tri(len(sides), k=-1, dtype=bool).T
    )
