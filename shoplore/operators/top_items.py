"""Exact top-k search by dot product, without a cross join of users and items."""

import math
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    expr,
    get,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
)

from shoplore.operators.kernels import ROUNDING_MARGIN, best_items, chunk_items
from shoplore.operators.ranking import with_row_number
from shoplore.runtime import materialize, task_count

# With 10-dimensional vectors, this many items take about 45 MB.
MAX_ITEMS_IN_MEMORY = 500_000

_USERS_PER_BLOCK = 200_000
_USERS_PER_BATCH = 10_000
_L2_NORM_SQL = "sqrt(aggregate(features, 0D, (total, value) -> total + double(value) * double(value)))"
_TOP_ITEMS_DDL = "best array<struct<item_int bigint, prediction double>>"
_RANKING_COMPARATOR = """(a, b) -> CASE WHEN a.prediction != b.prediction THEN int(sign(b.prediction - a.prediction))
                                ELSE int(a.item_int > b.item_int) - int(a.item_int < b.item_int) END"""


class ItemRanker:
    """Ranks a fixed set of items (`item_int`, `features`) for any number of users.

    Items are sorted by descending L2 norm into shards of `max_items_in_memory`. The first shard is broadcast once to
    compute each user's initial top-k. Users are then shuffled only to the remaining shards that could still change it.
    """

    def __init__(
        self, items: DataFrame, *, max_items_in_memory: int = MAX_ITEMS_IN_MEMORY
    ):
        first_shard = items.select("item_int", "features")
        self._further = None
        self._bounds = []
        if first_shard.count() > max_items_in_memory:
            ranked = with_row_number(
                first_shard.withColumn("length", expr(_L2_NORM_SQL)),
                [desc("length"), "item_int"],
                "place",
            )
            first_shard = ranked.filter(col("place") < max_items_in_memory)
            sharded = ranked.selectExpr(
                "*", f"int(place div {max_items_in_memory}) - 1 AS _shard"
            )
            self._further = sharded.filter("_shard >= 0")
            bound_aggs = F.max("length").alias("longest"), F.min("item_int").alias(
                "lowest_id"
            )
            self._bounds = sorted(
                self._further.groupBy("_shard").agg(*bound_aggs).collect()
            )
        self._chunks = items.sparkSession.sparkContext.broadcast(
            chunk_items(first_shard.toArrow())
        )

    def best(self, users: DataFrame, k: int, *, slack: float = 0.0) -> DataFrame:
        """Replace each user's `features` with `best`, an array of up to `k` top (`item_int`, `prediction`) structs.

        Ties go to the lower `item_int`. Items in the optional array column `excluded` are skipped. The other columns
        must uniquely identify a user. A positive `slack` allows early termination: the last item returned then scores
        at least 1 - `slack` times any missed item.
        """
        if "excluded" not in users.columns:
            users = users.withColumn("excluded", lit(None).cast("array<bigint>"))
        key_cols = users.drop("features", "excluded").columns
        repartitioned = users.repartition(task_count(users.sparkSession), *key_cols)
        if self._further is None:
            return self._best_of_first(repartitioned, k, slack)

        initial_top_k = self._best_of_first(
            repartitioned.withColumn("_asked", struct("features", "excluded")), k, slack
        )
        initial_top_k = materialize(initial_top_k.select(*key_cols, "_asked.*", "best"))
        shard_top_k = self._best_of_further(
            shards_in_reach(initial_top_k, self._bounds, k, slack).drop("best"),
            k,
            slack,
        )
        merge_sql = f"slice(array_sort(flatten(collect_list(best)), {_RANKING_COMPARATOR}), 1, {k}) AS best"
        return (
            initial_top_k.select(shard_top_k.columns)
            .union(shard_top_k)
            .groupBy(*key_cols)
            .agg(expr(merge_sql))
        )

    def _best_of_first(self, users: DataFrame, k: int, slack: float) -> DataFrame:
        """Compute each user's top-k from the broadcast shard.

        Scores use far more memory than vectors, so large Arrow batches are ranked in slices.
        """
        chunks = self._chunks

        def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for start in range(0, batch.num_rows, _USERS_PER_BATCH):
                    yield best_items(
                        batch.slice(start, _USERS_PER_BATCH), chunks.value, k, slack
                    )

        return users.mapInArrow(rank_batches, _ranked_schema(users))

    def _best_of_further(self, visits: DataFrame, k: int, slack: float) -> DataFrame:
        """Compute the top-k for each user-shard pair in `visits`.

        Each shard is replicated once per block of users assigned to it, so shards with no users are never shuffled.
        """
        users_per_shard = dict(visits.groupBy("_shard").count().collect())
        block_counts = [
            math.ceil(users_per_shard.get(shard, 0) / _USERS_PER_BLOCK)
            for shard in range(len(self._bounds))
        ]
        num_blocks = lit(block_counts)[col("_shard")]
        key_cols = visits.drop("features", "excluded", "_shard").columns
        user_blocks = visits.withColumn("_block", pmod(F.hash(*key_cols), num_blocks))
        block_id = explode(sequence(lit(0), num_blocks - 1)).alias("_block")
        replicated_items = self._further.filter(num_blocks > 0).select(
            "item_int", "features", "_shard", block_id
        )

        def group_by_block(df: DataFrame) -> GroupedData:
            return df.repartition(
                max(1, sum(block_counts)), "_shard", "_block"
            ).groupBy("_shard", "_block")

        def rank_block(user_block: pa.Table, item_shard: pa.Table) -> pa.Table:
            chunks = chunk_items(item_shard)
            batches = user_block.drop_columns(["_block", "_shard"]).to_batches(
                _USERS_PER_BATCH
            )
            return pa.Table.from_batches(
                [
                    best_items(batch, chunks, k, slack)
                    for batch in batches
                    if batch.num_rows
                ]
            )

        return (
            group_by_block(user_blocks)
            .cogroup(group_by_block(replicated_items))
            .applyInArrow(rank_block, _ranked_schema(visits.drop("_shard")))
        )


def shards_in_reach(
    lists: DataFrame, bounds: Sequence[Row], k: int, slack: float
) -> DataFrame:
    """Explode `lists` (`features`, `best`) into one row per user and `_shard` that could improve the user's top-k.

    `bounds` gives each shard's maximum L2 norm (`longest`), which bounds its scores, and its `lowest_id` to break ties.
    """
    kth_item = get("best", k - 1)
    upper_bound = col("_reach") * col("_longest")
    wins_tie = (
        lit([bound.lowest_id for bound in bounds])[col("_shard")] < kth_item["item_int"]
    )
    is_candidate = (
        kth_item.isNull()
        | (upper_bound > kth_item["prediction"])
        | ((upper_bound == kth_item["prediction"]) & wins_tie)
    )
    with_norm = lists.withColumn(
        "_reach", expr(_L2_NORM_SQL) * (1 + ROUNDING_MARGIN - slack)
    )
    shards = posexplode(lit([bound.longest for bound in bounds])).alias(
        "_shard", "_longest"
    )
    return with_norm.select("*", shards).filter(is_candidate).drop("_reach", "_longest")


def explode_recommendations(ranked: DataFrame) -> DataFrame:
    """Explode `best` into rows of `rec_rank` (1-based), `item_int` and `prediction`."""
    key_cols = ranked.drop("best").columns
    exploded = ranked.select(*key_cols, posexplode("best").alias("_place", "_entry"))
    return exploded.selectExpr(*key_cols, "_place + 1 AS rec_rank", "_entry.*")


def _ranked_schema(users: DataFrame) -> str:
    return f"{users.drop('features', 'excluded').schema.toNullable().toDDL()}, {_TOP_ITEMS_DDL}"
