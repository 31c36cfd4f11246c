"""Co-occurrence counts and similarity based on shared groups, such as the baskets or users two products share.

Both operators take `memberships_df`, which holds distinct, non-null (`group`, `member`) rows and is read several times.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count_if,
    desc,
    expr,
    floor,
    greatest,
    least,
    row_number,
)

from shoplore.operators.kernels import SIMILARITY_PRECISION, nearest_by_hot_groups
from shoplore.operators.keys import MAX_BROADCAST_KEYS
from shoplore.runtime import materialize, task_count

TILE_SIZE = 256

# Maximum number of hot groups, which are broadcast and never expanded into pairs. Other large groups are tiled.
MAX_GIANTS = 2048

# Target sizes of candidate shards and query blocks. A shard takes 130 MB if every member is in every hot group.
_SHARD_MEMBERS = 32_000
_BLOCK_MEMBERS = 2_000


def count_shared_groups(
    memberships_df: DataFrame,
    *,
    tile_size: int = TILE_SIZE,
    large: DataFrame | None = None,
    including: DataFrame | None = None,
    both_ways: bool = True,
) -> DataFrame:
    """Count the groups shared by each co-occurring pair of members, returning `member`, `other` and `shared`.

    With `both_ways`, each pair appears in both directions. Otherwise it appears once, with the smaller member first.

    Groups larger than `tile_size` are hashed into tiles, and each pair of tiles is processed separately. This bounds
    the collected lists and distributes large groups across the cluster. If the large groups are already counted, pass
    them as `large` (`group`, `count`). Pairs in `including` (`member`, `other`) are returned even if they share no
    group.
    """
    if large is None:
        large = _find_large_groups(memberships_df, tile_size)
    tile_pairs_df = (
        memberships_df.join(
            large.select("group", ceil(col("count") / tile_size).alias("tiles")),
            "group",
            "left",
        )
        .fillna({"tiles": 1})
        .selectExpr(
            "*",
            "pmod(xxhash64(member), tiles) AS tile",
            "explode(sequence(0, tiles - 1)) AS partner",
        )
        .selectExpr(
            "group",
            "member",
            "tile",
            "least(tile, partner) AS low",
            "greatest(tile, partner) AS high",
        )
        .repartition(task_count(memberships_df.sparkSession), "group", "low", "high")
        .groupBy("group", "low", "high")
        .agg(
            expr("collect_list(member) FILTER (WHERE tile = low) AS lows"),
            expr("collect_list(member) FILTER (WHERE tile = high) AS highs"),
        )
    )
    pairs_df = (
        tile_pairs_df.selectExpr("low < high AS apart", "highs", "explode(lows) AS one")
        .selectExpr("apart", "one", "explode(highs) AS two")
        .filter("apart OR one < two")
        .selectExpr("one", "two", "true AS in_group")
    )
    if including is not None:
        pairs_df = pairs_df.unionByName(
            including.selectExpr("member AS one", "other AS two", "false AS in_group")
        )
    canonical_pair = least("one", "two").alias("member"), greatest("one", "two").alias(
        "other"
    )
    counts_df = pairs_df.groupBy(*canonical_pair).agg(
        count_if("in_group").alias("shared")
    )
    return _symmetrize_pairs(counts_df) if both_ways else counts_df


def top_k_similar(
    memberships_df: DataFrame, k: int, *, giant_size: int = TILE_SIZE
) -> DataFrame:
    """Find each member's `k` nearest neighbors by cosine similarity of their group memberships.

    Returns `member`, `rank`, `other`, `shared` and `similarity`, breaking ties by the smaller `other`.

    The result is exact, although hot groups (the largest above `giant_size`) are never expanded into pairs. Each
    member stores a list of its hot groups. A candidate that shares only hot groups can be in the top `k` only if it
    is also in the top `k` by hot groups alone. Those candidates are found inside tasks and are the only rows that hot
    groups generate. Cosine similarity is symmetric, so each pair is scored once and mirrored only for ranking.
    """
    large_groups_df = materialize(_find_large_groups(memberships_df, giant_size))
    flagged_df = memberships_df.join(
        broadcast(_select_hot_groups(large_groups_df)), "group", "left"
    )
    profiles_df = materialize(
        flagged_df.groupBy("member").agg(
            expr("count(*) AS size"), expr("collect_list(giant) AS giants")
        )
    )
    candidates_df = count_shared_groups(
        flagged_df.filter("giant IS NULL").drop("giant"),
        tile_size=giant_size,
        large=(
            broadcast(large_groups_df)
            if large_groups_df.count() <= MAX_BROADCAST_KEYS
            else large_groups_df
        ),
        including=partners_through_giants(profiles_df, k),
        both_ways=False,
    )
    scored_df = (
        candidates_df.join(profiles_df, "member")
        .join(profiles_df.toDF("other", "other_size", "other_giants"), "other")
        .withColumn(
            "shared", expr("shared + size(array_intersect(giants, other_giants))")
        )
        .selectExpr(
            "member",
            "other",
            "shared",
            "shared / sqrt(double(size) * other_size) AS similarity",
        )
    )
    rounded_similarity = floor(col("similarity") / SIMILARITY_PRECISION + 0.5)
    rank_window = Window.partitionBy("member").orderBy(
        rounded_similarity.desc(), "other"
    )
    return (
        _symmetrize_pairs(scored_df)
        .select(
            "member",
            row_number().over(rank_window).alias("rank"),
            "other",
            "shared",
            "similarity",
        )
        .filter(col("rank") <= k)
    )


def _symmetrize_pairs(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.selectExpr(
        "stack(2, member, other, other, member) AS (member, other)",
        "* EXCEPT (member, other)",
    )


def _find_large_groups(memberships_df: DataFrame, size: int) -> DataFrame:
    return memberships_df.groupBy("group").count().filter(col("count") > size)


def _select_hot_groups(large: DataFrame) -> DataFrame:
    largest_first = [desc("count"), "group"]
    hot_group_id = row_number().over(Window.orderBy(*largest_first)) - 1
    return (
        large.orderBy(*largest_first)
        .limit(MAX_GIANTS)
        .select("group", hot_group_id.cast("short").alias("giant"))
    )


def partners_through_giants(profiles: DataFrame, k: int) -> DataFrame:
    """Find each member's `k` nearest neighbors per shard, counting only shared hot groups.

    `profiles` has columns `member`, `size` and `giants` (hot group ids). Returns (`member`, `other`) pairs.
    """
    hot_members_df = profiles.filter("size(giants) > 0")
    member_count = hot_members_df.count()
    member_type = dict(profiles.dtypes)["member"]
    blocks, shards = (
        max(1, math.ceil(member_count / size))
        for size in (_BLOCK_MEMBERS, _SHARD_MEMBERS)
    )

    def replicate(
        hash_col: str, buckets: int, copy_col: str, copies: int
    ) -> GroupedData:
        exprs = (
            f"pmod(hash(member), {buckets}) AS {hash_col}",
            f"explode(sequence(0, {copies - 1})) AS {copy_col}",
        )
        replicated_df = hot_members_df.selectExpr("*", *exprs).repartition(
            blocks * shards, "block", "shard"
        )
        # Both sides derive from the same DataFrame, so re-alias the columns to avoid ambiguity in the cogroup.
        return replicated_df.toDF(*replicated_df.columns).groupBy("block", "shard")

    def find_neighbors(block: pa.Table, shard: pa.Table) -> pa.Table:
        return nearest_by_hot_groups(block, shard, k)

    cogrouped = replicate("block", blocks, "shard", shards).cogroup(
        replicate("shard", shards, "block", blocks)
    )
    return cogrouped.applyInArrow(
        find_neighbors, f"member {member_type}, other {member_type}"
    )
