"""Tests comparing scoring responses, approximate recommendations and user fold-in with brute-force results."""

import json
from collections import defaultdict
from itertools import product

import numpy as np
import pytest

from shoplore.operators import kernels
from shoplore.plans.recommendations import queries, serving
from shoplore.plans.recommendations.model import FactorModel
from shoplore.sources import schemas
from shoplore.sources.exports import ExportReader
from shoplore.streaming.queries import stream_score_requests
from tests.comparing import assert_rows_equal, run_reference_sql, collect_sorted_rows
from tests.odd_shop import read_export

# Synthetic request bodies, many of them intentionally malformed.
REQUEST_BODIES = [
    '{"user_id": 7}',
    ' {\n"page": {"user_id": 1}, "user_id" : -3}\n',
    '{"user_id": 1, "user_id": 2}',
    '{"user_id": "1", "user_id": 2}',
    '{"user_id": 1, "user_id": "2"}',
    '{"user_id": 1, "user_id": null}',
    '{"user\\u005fid": 4, "a": {"b": 1, "b": 2}}',
    '{"user_id": 9223372036854775807}',
    '{"user_id": -9223372036854775808}',
    '{"user_id": 9223372036854775808}',
    '{"user_id": 1, "trail": "' + "x" * 100_000 + '"}',
    *[
        f'{{"user_id": {value}}}'
        for value in (
            "1.0",
            "1e2",
            "01",
            "+1",
            "-0",
            '"1"',
            "true",
            "null",
            "[1]",
            "NaN",
        )
    ],
    *[
        '{"user_id": 1}' + suffix
        for suffix in (
            " x",
            "]",
            "}",
            ",",
            ", {}",
            '{"user_id": 2}',
            "] {}",
            " // note",
        )
    ],
    *[
        f'{{"user_id": 1, {suffix}}}'
        for suffix in (
            "",
            '"a": NaN',
            '"a": "\t"',
            '"a": [1,',
            "a: 1",
            '"_checksum": 3',
        )
    ],
    *["{'user_id': 1}", '{"User_Id": 1}', '[{"user_id": 1}]', '{"user_id": 1'],
    *["user_id=1", "1", "null", "{}", "", None],
]


def parse_user_id(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        user_id = json.loads(body, parse_constant=reject_constant)["user_id"]
    except (ValueError, TypeError, KeyError):
        return None
    return user_id if type(user_id) is int and -(2**63) <= user_id < 2**63 else None


def read_valid_vectors(data_dir, export_name, key_column):
    vectors = {
        row[key_column]: np.array(row["features"], dtype=float)
        for row in read_export(data_dir, export_name)
    }
    return {
        vector_id: vector
        for vector_id, vector in vectors.items()
        if len(vector) == 10 and np.isfinite(vector).all()
    }


def test_parse_requests_requires_strict_json_with_integer_user_id(spark):
    rows = [(request_id, None, body) for request_id, body in enumerate(REQUEST_BODIES)]
    parsed_df = serving.parse_requests(
        spark.createDataFrame(rows, schemas.EXPORT_SCHEMAS["score_requests"])
    )
    assert_rows_equal(
        parsed_df,
        [(request_id, None, parse_user_id(body)) for request_id, _, body in rows],
    )


@pytest.mark.parametrize(
    "query", [queries.answer_score_requests, stream_score_requests]
)
@pytest.mark.parametrize("shop", ["odd_shop", "small_shop"])
def test_every_request_gets_exactly_one_response(spark, request, shop, query):
    data_dir = request.getfixturevalue(shop)
    user_vectors = read_valid_vectors(data_dir, "served_user_factors", "user_int")
    item_vectors = read_valid_vectors(data_dir, "served_item_factors", "item_int")
    bodies = {
        row["request_id"]: row["request_body"]
        for row in read_export(data_dir, "score_requests")
    }
    results = query(spark, data_dir).collect()
    assert sorted(result.request_id for result in results) == sorted(bodies)
    assert {result.status for result in results} == {"success", "error"}
    for result in results:
        response = json.loads(result.response)
        assert result.user_int == parse_user_id(bodies[result.request_id])
        if result.user_int in user_vectors:
            top_items = sorted(
                (-user_vectors[result.user_int] @ vector, item)
                for item, vector in item_vectors.items()
            )[:5]
            assert (result.status, result.item_ints) == (
                "success",
                [item for _, item in top_items],
            )
            assert response == {
                "status": "success",
                "recommendations": [
                    [item, -negated_score] for negated_score, item in top_items
                ],
            }
        else:
            assert (result.status, result.item_ints, response["status"]) == (
                "error",
                None,
                "error",
            )
            assert response["message"]


def test_responses_can_include_product_ids(spark, odd_shop):
    exports = ExportReader(spark, odd_shop)
    requests = serving.parse_requests(exports.read("score_requests"))
    model = queries.load_deployed_model(exports)
    responses = serving.build_responses(requests, model, product_ids=True)
    assert_rows_equal(
        responses.drop("product_ids"),
        collect_sorted_rows(serving.build_responses(requests, model)),
    )
    product_id_by_item = {
        row["item_int"]: row["product_id"]
        for row in read_export(odd_shop, "served_item_factors")
    }
    for item_ints, product_ids in responses.select(
        "item_ints", "product_ids"
    ).collect():
        assert product_ids == (
            item_ints and [product_id_by_item[item] for item in item_ints]
        )


def test_model_without_products_returns_error_responses(spark, odd_shop):
    exports = ExportReader(spark, odd_shop)
    model = queries.load_deployed_model(exports)
    requests = serving.parse_requests(exports.read("score_requests"))
    responses = serving.build_responses(
        requests, FactorModel(model.persons, model.products.limit(0))
    )
    assert_rows_equal(responses.select("status").distinct(), [("error",)])


@pytest.mark.parametrize("shop", ["odd_shop", "medium_shop"])
def test_service_health_counts_daily_requests_by_outcome(spark, request, shop):
    data_dir = request.getfixturevalue(shop)
    known_users = read_valid_vectors(data_dir, "served_user_factors", "user_int")
    requests_by_day = defaultdict(list)
    for row in read_export(data_dir, "score_requests"):
        requests_by_day[row["received_at"].date()].append(
            (row["request_id"], parse_user_id(row["request_body"]))
        )
    expected = []
    for day, daily_requests in requests_by_day.items():
        users = [user for _, user in set(daily_requests)]
        retry_count = len(daily_requests) - len(users)
        unknown_count = sum(
            user not in known_users for user in users if user is not None
        )
        expected.append(
            (
                day,
                len(users),
                retry_count,
                len(set(users) - {None}),
                users.count(None),
                unknown_count,
            )
        )
    assert_rows_equal(queries.scoring_service_health(spark, data_dir), expected)


def compute_recommendation_precision(recommendations, user_vectors, item_vectors):
    item_matrix = np.stack(list(item_vectors.values()))
    assert (
        len(recommendations) == 10 * len(user_vectors)
        and not recommendations.duplicated(["customer_unique_id", "product_id"]).any()
    )
    hits = 0
    for user_id, user_recs in recommendations.sort_values("rec_rank").groupby(
        "customer_unique_id"
    ):
        true_scores = [
            user_vectors[user_id] @ item_vectors[product_id]
            for product_id in user_recs.product_id
        ]
        np.testing.assert_allclose(user_recs.prediction, true_scores)
        assert user_recs.prediction.is_monotonic_decreasing
        hits += (
            user_recs.prediction
            >= np.sort(item_matrix @ user_vectors[user_id])[-10] - 1e-12
        ).sum()
    return hits / len(recommendations)


@pytest.mark.parametrize("shop", ["small_shop", "medium_shop", "large_shop"])
def test_approximate_search_scores_fewer_pairs_with_high_precision(
    spark, request, monkeypatch, shop
):
    data_dir = request.getfixturevalue(shop)
    user_vectors = read_valid_vectors(
        data_dir, "served_user_factors", "customer_unique_id"
    )
    item_vectors = read_valid_vectors(data_dir, "served_item_factors", "product_id")
    recommendations = queries.approx_served_recommendations(spark, data_dir).toPandas()
    assert (
        compute_recommendation_precision(recommendations, user_vectors, item_vectors)
        > 0.95
    )

    model = queries.load_deployed_model(ExportReader(spark, data_dir))
    pair_counts = defaultdict(int)
    [user_batch] = (
        model.persons.selectExpr("features", "array(-1L) AS excluded")
        .toArrow()
        .combine_chunks()
        .to_batches()
    )

    def dot_products_spy(vectors, columns):
        pair_counts[slack] += len(vectors) * columns.shape[1]
        return vectors @ columns

    monkeypatch.setattr(kernels, "_dot_products", dot_products_spy)
    for slack in (0.0, 0.2):
        kernels.best_items(
            user_batch, kernels.chunk_items(model.products.toArrow()), 10, slack
        )
    assert (
        pair_counts[0.2] < pair_counts[0.0] < len(user_vectors) * len(item_vectors) / 10
    )


def test_approximate_search_has_high_precision_on_random_unit_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(3000, 10))
    vectors = (
        (vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
        .astype("float32")
        .astype(float)
    )
    rows = [
        (index, str(index), vector.tolist()) for index, vector in enumerate(vectors)
    ]
    model = FactorModel(
        spark.createDataFrame(rows[:2000], schemas.PERSON_FACTORS_SCHEMA),
        spark.createDataFrame(rows[2000:], schemas.PRODUCT_FACTORS_SCHEMA),
    )
    user_vectors, item_vectors = (
        {vector_id: np.array(vector) for _, vector_id, vector in subset}
        for subset in (rows[:2000], rows[2000:])
    )
    recommendations = model.recommend(slack=0.2).toPandas()
    assert (
        compute_recommendation_precision(recommendations, user_vectors, item_vectors)
        > 0.95
    )


def test_fold_in_vectors_minimize_loss(spark, odd_shop, like_a_cluster):
    known_users = read_valid_vectors(
        odd_shop, "served_user_factors", "customer_unique_id"
    )
    item_vectors = read_valid_vectors(odd_shop, "served_item_factors", "product_id")
    interactions = {}
    for user_id, product_id, strength in run_reference_sql(
        "interaction_matrix", odd_shop
    )[1]:
        if (
            user_id is not None
            and user_id not in known_users
            and product_id in item_vectors
            and strength > 0
        ):
            interactions.setdefault(user_id, {})[product_id] = strength

    fold_in_rows = queries.new_person_fold_in(spark, odd_shop).collect()
    assert {row.customer_unique_id: row.liked_products for row in fold_in_rows} == {
        user: len(interactions[user]) for user in interactions
    }
    for row in fold_in_rows:
        strengths = np.array(
            [
                interactions[row.customer_unique_id].get(product_id, 0)
                for product_id in item_vectors
            ]
        )
        weights = np.sqrt(1 + strengths)
        ridge = np.sqrt(0.1 * row.liked_products) * np.eye(10)
        design = np.vstack(
            [np.stack(list(item_vectors.values())) * weights[:, None], ridge]
        )
        target = np.concatenate([weights * (strengths > 0), np.zeros(10)])
        fits = [
            np.linalg.lstsq(design * free_mask, target)[0] * free_mask
            for free_mask in product([0, 1], repeat=10)
        ]
        min_loss = min(
            ((design @ fit - target) ** 2).sum() for fit in fits if fit.min() >= 0
        )
        assert min(row.features) >= 0
        assert (
            row.loss
            == pytest.approx(min_loss)
            == ((design @ row.features - target) ** 2).sum()
        )
