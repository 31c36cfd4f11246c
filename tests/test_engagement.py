"""Tests for approximate distinct counts, sampling, fallback person IDs and the synthetic clickstream."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import pandas as pd
import pytest

from shoplore.plans.customers.queries import order_person_lookup
from shoplore.plans.engagement import queries
from shoplore.plans.engagement.augmentation import TrafficConfig, generate_clickstream
from shoplore.plans.ingest.shop import ShopDataset
from shoplore.plans.sales.queries import order_sample
from tests.comparing import assert_rows_equal, run_reference_sql, collect_sorted_rows


def get_reference_df(query_name, data_dir):
    columns, rows = run_reference_sql(query_name, data_dir)
    return pd.DataFrame(rows, columns=columns)


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_proportions(values, expected_shares):
    counts = Counter(values)
    assert set(counts) <= set(expected_shares)
    for value, share in expected_shares.items():
        assert abs(counts[value] - share * len(values)) <= 3 + 4 * math.sqrt(
            len(values) * share * (1 - share)
        ), value


@pytest.fixture(scope="module", params=["odd_shop", "large_shop"])
def site(request):
    """Return an export directory and its silver clickstream as a pandas DataFrame."""
    data_dir = request.getfixturevalue(request.param)
    return data_dir, get_reference_df("silver_clickstream", data_dir)


def test_product_reach_is_within_five_percent(spark, site):
    data_dir, events_pdf = site
    by_product = events_pdf[events_pdf.product_id != "nan"].groupby("product_id")
    event_counts = by_product.size()
    visitor_counts = by_product.customer_unique_id.nunique()
    session_counts = by_product.session_id.nunique()
    reach = queries.approx_product_reach(spark, data_dir).collect()
    assert {row.product_id: row.event_rows for row in reach} == event_counts.to_dict()
    assert all(is_close(row.visitors, visitor_counts[row.product_id]) for row in reach)
    assert all(is_close(row.sessions, session_counts[row.product_id]) for row in reach)


def test_active_visitors_are_within_five_percent(spark, site):
    data_dir, events_pdf = site
    visitors_by_date = defaultdict(list)
    for person_id, timestamp in (
        events_pdf[["customer_unique_id", "event_timestamp"]]
        .dropna()
        .itertuples(index=False)
    ):
        visitors_by_date[timestamp.date()].append(person_id)
    estimates = queries.approx_active_visitors(spark, data_dir).collect()
    assert {row.activity_date: row.event_rows for row in estimates} == {
        day: len(visitors_by_date[day]) for day in visitors_by_date
    }
    for row in estimates:
        for window_days in (1, 30, 90):
            active_visitors = set().union(
                *[
                    visitors_by_date.get(row.activity_date - timedelta(lag), ())
                    for lag in range(window_days)
                ]
            )
            assert is_close(row[f"active_{window_days}d"], len(active_visitors))


def test_order_sample_preserves_status_and_month_distributions(spark, large_shop):
    orders = {order[:4] for order in run_reference_sql("silver_orders", large_shop)[1]}
    sample = collect_sorted_rows(order_sample(spark, large_shop))
    assert len(sample) == len(set(sample) & orders) == 10_000
    for key_fn in (lambda order: order[2], lambda order: str(order[3])[:7]):
        expected_shares = {
            value: count / len(orders)
            for value, count in Counter(map(key_fn, orders)).items()
        }
        assert_proportions(list(map(key_fn, sample)), expected_shares)


def test_unmatched_orders_get_unique_fallback_person_ids(spark, odd_shop):
    person_by_customer = {
        customer: person
        for customer, person, *_ in run_reference_sql("silver_customers", odd_shop)[1]
    }
    orders = {
        order[:2]
        for order in run_reference_sql("silver_orders", odd_shop)[1]
        if order[0]
    }
    resolved_df = order_person_lookup(spark, odd_shop)
    expected = [
        (
            order,
            customer,
            person_by_customer.get(customer),
            not person_by_customer.get(customer),
        )
        for order, customer in orders
    ]
    assert_rows_equal(resolved_df.drop("person_id"), expected)

    rows = resolved_df.collect()
    fallback_ids = [row.person_id for row in rows if row.used_fallback]
    assert all(
        row.person_id == row.customer_unique_id for row in rows if not row.used_fallback
    )
    assert (
        len(set(fallback_ids) - {None, *person_by_customer.values()})
        == len(fallback_ids)
        > 0
    )


def test_synthetic_clickstream_matches_configured_distributions(spark, medium_shop):
    synthetic_df = queries.clickstream_augmentation(spark, medium_shop)
    events_pdf = pd.DataFrame(
        collect_sorted_rows(synthetic_df), columns=synthetic_df.columns
    )
    assert events_pdf.event_id.nunique() == len(events_pdf) == 50_000
    assert_proportions(events_pdf.event_type, TrafficConfig().event_types)
    assert_proportions(events_pdf.device, TrafficConfig().devices)
    assert_proportions(events_pdf.product_id.isna(), {True: 0.3, False: 0.7})
    product_ids = sorted(get_reference_df("silver_products", medium_shop).product_id)
    decile_by_product = {
        product_id: 10 * i // len(product_ids)
        for i, product_id in enumerate(product_ids)
    }
    assert_proportions(
        events_pdf.product_id.dropna().map(decile_by_product),
        dict.fromkeys(range(10), 0.1),
    )

    orders_pdf = (
        get_reference_df("silver_orders", medium_shop)
        .dropna(subset="order_purchase_timestamp")
        .drop_duplicates()
    )
    persons_pdf = (
        order_person_lookup(spark, medium_shop)
        .select("order_id", "person_id")
        .toPandas()
    )
    joined_pdf = events_pdf.merge(orders_pdf, on="order_id").merge(
        persons_pdf, on="order_id"
    )
    session_sizes = joined_pdf.groupby(["order_id", "session_id"]).size()
    assert len(session_sizes) == joined_pdf.order_id.nunique() == len(orders_pdf)
    assert_proportions(session_sizes, dict.fromkeys(range(3, 9), 1 / 6))
    assert (joined_pdf.customer_unique_id == joined_pdf.person_id).all() and set(
        joined_pdf.location_state
    ) == {"SP"}
    assert set(
        (joined_pdf.order_purchase_timestamp - joined_pdf.event_timestamp)
        / timedelta(minutes=1)
    ) <= set(range(-2, 61))

    background_pdf = events_pdf[events_pdf.order_id.isna()]
    is_known_customer = background_pdf.customer_unique_id.isin(
        get_reference_df("silver_customers", medium_shop).customer_unique_id
    )
    assert events_pdf.session_id.nunique() == len(session_sizes) + len(background_pdf)
    assert_proportions(is_known_customer, {True: 0.5, False: 0.5})
    assert_proportions(
        background_pdf.location_state, dict.fromkeys(["SP", "RJ", "MG"], 1 / 3)
    )
    assert set(
        (background_pdf.event_timestamp - pd.Timestamp("2018-01-01")) / timedelta(1)
    ) == set(range(301))


def test_synthetic_clickstream_is_independent_of_input_partitioning(spark, odd_shop):
    shop = ShopDataset(spark, odd_shop)
    config = TrafficConfig(min_events=500, sampled_orders=40)
    input_dfs = [shop.orders, shop.customers, shop.products]
    events_df = generate_clickstream(*input_dfs, config)
    assert_rows_equal(
        generate_clickstream(*[df.repartition(5) for df in input_dfs], config),
        collect_sorted_rows(events_df),
    )
    assert events_df.selectExpr("count(*)", "count(DISTINCT order_id)").first() == (
        500,
        40,
    )
