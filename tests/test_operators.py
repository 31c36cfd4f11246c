"""Tests comparing distributed operators with brute-force results on data with ties and a hot key."""

import math
import random
from collections import Counter, defaultdict
from datetime import UTC, date, datetime, timedelta
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lit

from shoplore.functions.dates import HOUR, MINUTE, WEEK
from shoplore.operators import keys, overlap, ranking, sampling, temporal, top_items
from shoplore.operators.metrics import area_under_roc
from shoplore.operators.scaling import standardize_features
from shoplore.operators.series import fill_gaps
from shoplore.operators.top_items import ItemRanker, explode_recommendations
from tests.comparing import assert_rows_equal, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

TIMESTAMPED_SCHEMA = "key string, time timestamp, id int"


@pytest.fixture
def dice():
    return random.Random(3)


def generate_timestamped_rows(rng, count):
    start = datetime(2018, 1, 1, tzinfo=UTC)
    return [
        (rng.choice("aaaabcd"), start + timedelta(minutes=10 * rng.randrange(200)), n)
        for n in range(count)
    ]


def strip_timezone(timestamp):
    return timestamp and timestamp.replace(tzinfo=None)


def test_row_numbers_follow_sort_order_across_partitions(spark, dice):
    rows = [(dice.choice([7, 7, dice.randrange(50)]), row_id) for row_id in range(500)]
    numbered_df = ranking.with_row_number(
        spark.createDataFrame(rows, "value int, id int"), [desc("value"), "id"], "place"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_rows_equal(
        numbered_df, [(*row, row_number) for row_number, row in enumerate(sorted_rows)]
    )


@pytest.mark.parametrize(
    "count, share", [(1, 0.9), (11, 0.9), (300, 0.0), (300, 0.37), (300, 1.0)]
)
def test_exact_quantile_interpolates_like_numpy(spark, dice, count, share):
    values = [dice.choice([5.0, dice.uniform(-9, 9)]) for _ in range(count)]
    df = spark.createDataFrame([(value,) for value in [*values, None]], "amount double")
    assert ranking.exact_quantile(df, "amount", share) == pytest.approx(
        np.quantile(values, share)
    )


def test_auc_matches_pairwise_definition_with_half_weight_for_ties(spark, dice):
    rows = [
        (dice.randrange(2), dice.choice([None, 3, dice.randrange(20)]), None)
        for _ in range(200)
    ]
    positives, negatives = (
        [score for label, score, _ in rows if label == target and score is not None]
        for target in (1, 0)
    )
    auc = np.mean(
        [(pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives]
    )
    assert_rows_equal(
        area_under_roc(
            spark.createDataFrame(rows, "label int, score int, blank int"),
            "label",
            ["score", "blank"],
        ),
        [("score", len(positives), len(negatives), float(auc)), ("blank", 0, 0, None)],
    )


def test_constant_feature_is_standardized_to_zero(spark):
    df = spark.createDataFrame(
        [(1, 0.1), (2, 0.1), (3, 0.1)], "rising int, flat double"
    )
    scaled_df = standardize_features(df, {name: col(name) for name in df.columns})
    assert_rows_equal(scaled_df, [(-1.0, 0.0), (0.0, 0.0), (1.0, 0.0)])


def test_gaps_are_filled_from_start_of_each_series(spark):
    mondays = [date(2018, 1, 1) + offset * WEEK for offset in range(4)]
    observed = [("a", mondays[0], 5), ("a", mondays[2], 7), ("b", mondays[3], 1)]
    series = spark.createDataFrame(observed, "name string, week date, units int")
    filled_df = fill_gaps(series, "week", WEEK, through=mondays[3], by=["name"])
    assert_rows_equal(
        filled_df, [*observed, ("a", mondays[1], 0), ("a", mondays[3], 0)]
    )


def test_key_operators_are_null_safe(spark):
    df = spark.createDataFrame(
        [("a", 1), ("b", 2), (None, 3), (None, 4)], "key string, version int"
    )
    keys_df = spark.createDataFrame([("a",), (None,), (None,)], "key string")
    assert_rows_equal(
        keys.semi_join(df, keys_df, ["key"]), [("a", 1), (None, 3), (None, 4)]
    )
    assert_rows_equal(keys.anti_join(df, keys_df, ["key"]), [("b", 2)])
    assert_rows_equal(
        keys.latest_per_key(df, ["key"], "version"), [("a", 1), ("b", 2), (None, 4)]
    )


def test_prefilter_is_skipped_above_max_keys(spark):
    assert [
        keys.prefilter_by_keys(
            spark.range(9), spark.range(3), "id", max_keys=max_keys
        ).count()
        for max_keys in (3, 2)
    ] == [3, 9]


@pytest.mark.parametrize(
    "choose",
    [
        lambda df: sampling.random_split(df, ["id"]),
        lambda df: sampling.stratified_split(df, ["id"], "label"),
        lambda df: sampling.exact_sample(df, "id", 40),
    ],
)
def test_sampling_is_independent_of_row_order_and_partitioning(spark, choose):
    df = spark.range(300).withColumn("label", expr("int(id % 7 = 0)"))
    assert_rows_equal(
        choose(df.orderBy(desc("id")).repartition(3)), collect_sorted_rows(choose(df))
    )


def test_exact_sample_ignores_duplicates(spark):
    df = spark.range(3000)
    sample = collect_sorted_rows(sampling.exact_sample(df, "id", 100))
    assert len(set(sample)) == 100
    assert_rows_equal(
        sampling.exact_sample(df.union(df.selectExpr("id % 10")), "id", 100), sample
    )
    assert sampling.exact_sample(df, "id", 5000).count() == 3000


def test_forward_asof_join_matches_earliest_target_within_tolerance(spark, dice):
    probes = generate_timestamped_rows(dice, 200)
    targets = generate_timestamped_rows(dice, 60)
    tolerance = 3 * HOUR
    joined_df = temporal.asof_join_forward(
        spark.createDataFrame(probes, TIMESTAMPED_SCHEMA),
        spark.createDataFrame(targets, "key string, hit_at timestamp, hit int"),
        ["key"],
        "time",
        "hit_at",
        within=tolerance,
    )
    expected = []
    for key, time, row_id in probes:
        candidates = [
            (target_time, target_id)
            for target_key, target_time, target_id in targets
            if target_key == key and time <= target_time <= time + tolerance
        ]
        target_time, target_id = min(candidates, default=(None, None))
        expected.append(
            (key, strip_timezone(time), row_id, strip_timezone(target_time), target_id)
        )
    assert_rows_equal(joined_df, expected)


@pytest.mark.parametrize(
    "part, aggregate, plain",
    [(MINUTE, F.sum, sum), (25 * MINUTE, F.sum, sum), (WEEK, F.min, min)],
)
@pytest.mark.parametrize("slot_rows", [0, 10, temporal.MAX_BUCKET_ROWS])
def test_trailing_aggregates_include_both_window_bounds(
    spark, dice, part, aggregate, plain, slot_rows
):
    probes = generate_timestamped_rows(dice, 150)
    events = generate_timestamped_rows(dice, 400)
    result_df = temporal.with_trailing_aggregates(
        spark.createDataFrame(probes, TIMESTAMPED_SCHEMA),
        spark.createDataFrame(events, "key string, seen_at timestamp, amount int"),
        ["key"],
        "time",
        "seen_at",
        length=HOUR,
        aggregates={"amount": aggregate},
        part=part,
        slot_rows=slot_rows,
    )
    expected = []
    for key, time, row_id in probes:
        amounts = [
            amount
            for event_key, seen_at, amount in events
            if event_key == key and time - HOUR <= seen_at <= time
        ]
        expected.append(
            (key, strip_timezone(time), row_id, plain(amounts) if amounts else None)
        )
    assert_rows_equal(result_df, expected)


def test_spans_are_merged_when_overlapping_or_within_gap(spark, dice):
    gap = timedelta(minutes=20)
    spans = [
        (key, time, time + dice.choice([0, 0, 1, 9]) * gap, 1)
        for key, time, _ in generate_timestamped_rows(dice, 80)
    ]
    expected = []
    for key, start, end, _ in sorted(spans):
        if (
            expected
            and expected[-1][0] == key
            and strip_timezone(start) <= expected[-1][2] + gap
        ):
            expected[-1] = (
                key,
                expected[-1][1],
                max(expected[-1][2], strip_timezone(end)),
                expected[-1][3] + 1,
            )
        else:
            expected.append((key, strip_timezone(start), strip_timezone(end), 1))
    df = spark.createDataFrame(
        spans, "key string, first timestamp, last timestamp, parts bigint"
    )
    assert_rows_equal(
        temporal.merge_spans(
            df, ["key"], "first", "last", gap=gap, aggregates={"parts": F.sum}
        ),
        expected,
    )


def generate_memberships(spark, rng, group_sizes, members=40):
    groups = [rng.sample(range(members), size) for size in group_sizes]
    rows = [
        (group_id, member)
        for group_id, members in enumerate(groups)
        for member in members
    ]
    pair_counts = Counter(
        pair for members in groups for pair in permutations(members, 2)
    )
    return (
        spark.createDataFrame(rows, "group int, member int"),
        pair_counts,
        Counter(member for _, member in rows),
    )


def test_tiling_large_groups_preserves_pair_counts(spark, dice):
    memberships, pair_counts, _ = generate_memberships(spark, dice, [40, 9, 4, 4, 2, 1])
    assert_rows_equal(
        overlap.count_shared_groups(memberships, tile_size=4),
        [(*pair, count) for pair, count in pair_counts.items()],
    )


def brute_force_nearest_neighbors(pair_counts, group_counts, k):
    neighbors_by_member = defaultdict(list)
    for (member, other), count in pair_counts.items():
        neighbors_by_member[member].append(
            (
                other,
                count,
                count / math.sqrt(group_counts[member] * group_counts[other]),
            )
        )
    return [
        (member, rank, *neighbor)
        for member, neighbors in neighbors_by_member.items()
        for rank, neighbor in enumerate(
            sorted(neighbors, key=lambda x: (-round(x[2], 9), x[0]))[:k], 1
        )
    ]


@pytest.mark.parametrize(
    "sizes", [[2, 3, 1] * 20, [40], [40, 25, 12] + [2, 3, 1] * 20, [6, 7, 2] * 40]
)
def test_top_k_similar_is_exact_with_any_number_of_large_groups(
    spark, dice, monkeypatch, sizes
):
    for name, value in {
        "MAX_GIANTS": 63,
        "_SHARD_MEMBERS": 15,
        "_BLOCK_MEMBERS": 9,
    }.items():
        monkeypatch.setattr(overlap, name, value)
    memberships, pair_counts, group_counts = generate_memberships(spark, dice, sizes)
    assert_rows_equal(
        overlap.top_k_similar(memberships, 3, giant_size=4),
        brute_force_nearest_neighbors(pair_counts, group_counts, 3),
    )


@pytest.mark.parametrize("giants", [1, 63, 200])
def test_large_groups_produce_at_most_k_candidates_per_member(
    spark, dice, configure, monkeypatch, giants
):
    memberships, pair_counts, group_counts = generate_memberships(
        spark, dice, [550] + [90] * (giants - 1) + [2, 3] * 100, members=600
    )
    original_search = overlap.partners_through_giants
    candidate_counts = []

    def search_spy(profiles, k):
        for partitions in ("200", "4"):
            configure("spark.sql.shuffle.partitions", partitions)
            candidate_counts.append(original_search(profiles, k).count())
        return original_search(profiles, k)

    monkeypatch.setattr(overlap, "partners_through_giants", search_spy)
    assert_rows_equal(
        overlap.top_k_similar(memberships, 10, giant_size=20),
        brute_force_nearest_neighbors(pair_counts, group_counts, 10),
    )
    assert candidate_counts[0] == candidate_counts[1] <= 10 * len(group_counts)


@pytest.mark.parametrize(
    "item_count, max_items_in_memory", [(900, 1000), (900, 200), (3, 1000), (3, 1)]
)
def test_top_k_items_are_exact_whether_broadcast_or_sharded(
    spark, dice, item_count, max_items_in_memory
):
    def generate_vector():
        return [dice.choice([0.0, 0.0, 0.5, 1.0, -1.0, 2.0]) for _ in range(4)]

    items = [(item, generate_vector()) for item in dice.sample(range(1000), item_count)]
    users = [
        (user, generate_vector(), dice.sample(range(1000), dice.choice([0, 0, 300])))
        for user in range(60)
    ]
    users += [
        (60, [0.0] * 4, list(range(50))),
        (61, generate_vector(), list(range(1000))),
    ]
    expected = [
        (user, rank, item, 0.0 - negated_score)
        for user, user_vector, excluded in users
        for rank, (negated_score, item) in enumerate(
            sorted(
                (-float(np.dot(user_vector, item_vector)), item)
                for item, item_vector in items
                if item not in excluded
            )[:5],
            1,
        )
    ]
    items_df = spark.createDataFrame(items, "item_int bigint, features array<float>")
    users_df = spark.createDataFrame(
        users, "user int, features array<float>, excluded array<bigint>"
    )
    ranker = ItemRanker(items_df, max_items_in_memory=max_items_in_memory)
    assert_rows_equal(explode_recommendations(ranker.best(users_df, 5)), expected)


@pytest.mark.parametrize("shrinking, fewest, most", [(0.5, 0, 0), (0.99, 31, 100)])
def test_ranker_prunes_shards_that_cannot_affect_top_k(
    spark, monkeypatch, shrinking, fewest, most
):
    """Without pruning there are 700 user-shard pairs. More than 30 pairs require a second block."""
    rng = np.random.default_rng(1)
    pair_counts = []
    original_select_shards = top_items.shards_in_reach
    item_vectors = rng.permutation(
        rng.normal(size=(400, 4)) * shrinking ** np.arange(400)[:, None]
    )
    user_vectors = rng.normal(size=(100, 4))

    def select_shards_spy(*args):
        pair_counts.append(original_select_shards(*args).count())
        return original_select_shards(*args)

    monkeypatch.setattr(top_items, "shards_in_reach", select_shards_spy)
    monkeypatch.setattr(top_items, "_USERS_PER_BLOCK", 30)
    items_df = spark.createDataFrame(
        enumerate(item_vectors.tolist()), "item_int bigint, features array<double>"
    )
    users_df = spark.createDataFrame(
        enumerate(user_vectors.tolist()), "user int, features array<double>"
    )
    recommendations = ItemRanker(items_df, max_items_in_memory=50).best(users_df, 5)
    expected = np.argsort(-user_vectors @ item_vectors.T)[:, :5].tolist()
    assert_rows_equal(
        recommendations.select("user", "best.item_int"), list(enumerate(expected))
    )
    assert fewest <= pair_counts[0] <= most


def test_large_arrow_batch_is_ranked_in_bounded_chunks(spark, configure, monkeypatch):
    original_search = top_items.best_items

    def search_with_row_limit(users, *args):
        if users.num_rows > 10_000:
            raise MemoryError(f"{users.num_rows} users at once")
        return original_search(users, *args)

    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "0")
    monkeypatch.setattr(top_items, "task_count", lambda _: 1)
    monkeypatch.setattr(top_items, "best_items", search_with_row_limit)
    items_df = spark.range(3).selectExpr(
        "id AS item_int", "array(double(id)) AS features"
    )
    users_df = spark.range(1, 25_000).selectExpr(
        "id", "array(double(id)) AS features", "array(id % 3) AS excluded"
    )
    expected = [
        (user, 1, item := 1 if user % 3 == 2 else 2, float(user * item))
        for user in range(1, 25_000)
    ]
    assert (
        sorted(
            map(
                tuple,
                explode_recommendations(
                    ItemRanker(items_df).best(users_df, 1)
                ).collect(),
            )
        )
        == expected
    )


@pytest.mark.parametrize("item_count", [1, 256, 257, 513])
@pytest.mark.parametrize("max_items_in_memory", [1000, 129])
def test_equal_vectors_tie_exactly_at_full_precision(
    spark, item_count, max_items_in_memory
):
    item_vector, *user_vectors = (
        np.random.default_rng(0).lognormal(size=(201, 10)).astype(np.float32).tolist()
    )
    items_df = spark.range(item_count).select(
        col("id").alias("item_int"), lit(item_vector).alias("features")
    )
    users_df = spark.createDataFrame(
        enumerate(user_vectors), "user int, features array<float>"
    )
    recommendations = ItemRanker(
        items_df, max_items_in_memory=max_items_in_memory
    ).best(users_df, 5)
    assert_rows_equal(
        recommendations.select("best.item_int").distinct(),
        [(list(range(min(item_count, 5))),)],
    )
