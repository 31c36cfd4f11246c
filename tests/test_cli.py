"""End-to-end tests of the daily CLI workflow against a single lakehouse."""

import json
import re
import shutil

import pytest

from shoplore.cli import main
from shoplore.plans.refresh.full import STAGES
from shoplore.plans.refresh.history import OrderHistory
from shoplore.queries import all_queries
from shoplore.sources.lakehouse import Lakehouse
from tests.comparing import assert_as_defined, assert_rows_equal, run_reference_sql


def run_cli(lake, command, *args):
    main([command, lake.root, *map(str, args), "--lake-name", lake.name])


def test_single_stage_runs_with_custom_churn_threshold(lake, odd_shop):
    run_cli(lake, "land", odd_shop)
    run_cli(lake, "refresh", "first", "--stages", "bronze_to_silver")
    run_cli(
        lake, "refresh", "second", "--stages", "silver_to_gold", "--churn-days", 300
    )
    labels_df = lake.gold.read("customer_360").selectExpr(
        "(recency_days > 300) IS TRUE", "churn_risk_label"
    )
    assert_rows_equal(labels_df.distinct(), [(True, 1), (False, 0)])


def test_queries_read_lakehouse_silver_tables(lake, odd_shop):
    run_cli(lake, "land", odd_shop)
    run_cli(lake, "clean")
    for name in ("category_weekly_demand", "abandoned_carts"):
        assert_as_defined(all_queries()[name](lake.spark, lake.root), name, odd_shop)


def test_augment_requires_sources_and_generates_synthetic_clickstream(lake, odd_shop):
    with pytest.raises(SystemExit, match="orders.*customers.*products"):
        run_cli(lake, "augment")
    run_cli(lake, "land", odd_shop, "--sources", "orders", "customers", "products")
    run_cli(lake, "augment", "--min-events", 2000)
    assert lake.raw.read("clickstream").count() == 2000


def test_drops_command_ingests_csv_files(lake, tmp_path):
    (tmp_path / "one.csv").write_text(
        "event_type,event_id\npage_view,e1\nadd_to_cart,e2\n"
    )
    run_cli(lake, "drops", tmp_path)
    assert_rows_equal(
        lake.silver.read("dropped_events").select("file_name", "event_id"),
        [("one.csv", "e1")],
    )


def test_lists_queries_and_previews_and_writes_results(
    spark, odd_shop, tmp_path, capsys
):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_queries()
    )
    main(["query", "one_time_buyer_share", odd_shop])
    assert "one_time_share" in capsys.readouterr().out
    main(["query", "daily_sales", odd_shop, "--output", str(tmp_path / "days")])
    assert_as_defined(
        spark.read.parquet(str(tmp_path / "days")), "daily_sales", odd_shop
    )


def test_preview_is_deterministic_across_partition_counts(configure, odd_shop, capsys):
    def get_preview_dates(num_partitions, *args):
        configure("spark.sql.shuffle.partitions", num_partitions)
        main(["query", "daily_sales", odd_shop, "--rows", "3", *args])
        return [
            line.split("|")[1].strip()
            for line in capsys.readouterr().out.splitlines()[3:6]
        ]

    _, daily_rows = run_reference_sql("daily_sales", odd_shop)
    assert (
        get_preview_dates("3")
        == get_preview_dates("7")
        == [str(row[0]) for row in sorted(daily_rows)[:3]]
    )
    top_rows = sorted(daily_rows, key=lambda row: (-row[1], row[0]))[:3]
    assert get_preview_dates("3", "--highest", "line_count") == [
        str(row[0]) for row in top_rows
    ]


def test_builds_cube_cart_scores_and_history_from_stored_tables(lake, odd_shop):
    run_cli(lake, "land", odd_shop)
    run_cli(lake, "clean")
    run_cli(lake, "refresh", "features", "--stages", "silver_to_gold")
    run_cli(lake, "dashboards")
    run_cli(lake, "carts")
    run_cli(lake, "history", odd_shop)
    assert_as_defined(
        lake.gold.read("dashboard_sales_cube"), "dashboard_sales_cube", odd_shop
    )
    scores_df = lake.gold.read("cart_abandonment_scores")
    assert_as_defined(
        scores_df.drop("split", "abandon_probability"), "cart_features", odd_shop
    )
    assert_as_defined(OrderHistory(lake.silver).read(), "order_history", odd_shop)
