"""Tests for the raw zone, the cleaning job and drop folder ingestion."""

import csv
import gzip
import random
import re
from functools import partial
from pathlib import Path

import pytest

from shoplore.plans.ingest import cleaning, drops, queries, silver
from shoplore.sources.exports import ExportReader
from shoplore.sources.files import MissingSourceError
from shoplore.sources.raw_zone import RawZone
from shoplore.sources.schemas import EVENT_COLUMNS, PRODUCT_COLUMNS, string_schema
from tests.comparing import assert_as_defined, assert_rows_equal, run_reference_sql
from tests.odd_shop import read_export, write_export, write_exports
from tests.stopping import Stopped, run_with_injected_failures, stopping_after

# Synthetic text fragments that CSV writers and readers often mishandle.
CSV_EDGE_CASE_TOKENS = [
    ",",
    '"',
    '""',
    "\\",
    '\\"',
    "\n",
    "\r",
    "\r\n",
    " ",
    "\t",
    "#",
    "'",
    "null",
    "é",
    "\U0001f600",
    "\ufeff",
]


def test_raw_zone_round_trips_arbitrary_text(spark, lake):
    rng = random.Random(5)
    rows = [
        tuple(
            "".join(rng.choices(CSV_EDGE_CASE_TOKENS, k=rng.randrange(5))) or None
            for _ in range(4)
        )
        for _ in range(3000)
    ]
    lake.raw.write(
        "products", spark.createDataFrame(rows[:9], string_schema(PRODUCT_COLUMNS))
    )
    lake.raw.write(
        "products", spark.createDataFrame(rows, string_schema(PRODUCT_COLUMNS))
    )
    assert_rows_equal(lake.raw.read("products"), rows)


def test_error_lists_all_missing_sources_before_any_write(spark, tmp_path, lake):
    write_export(tmp_path / "raw_orders.parquet", "raw_orders", [])
    with pytest.raises(
        MissingSourceError, match="items.*customers.*clickstream.*products"
    ):
        queries.bronze_landing(spark, str(tmp_path))

    lake.raw.land(ExportReader(spark, str(tmp_path)).sources("orders"))
    with pytest.raises(MissingSourceError, match="items.*customers.*clickstream"):
        silver.build_silver(lake.raw, lake.silver)
    assert not lake.silver.table(silver.ORDERS.name).exists()


def test_columns_are_resolved_by_header_and_unknown_columns_pass_through(
    spark, tmp_path, odd_shop, lake
):
    silver.build_silver(
        ExportReader(spark, odd_shop), lake.silver, [silver.ORDER_ITEMS]
    )
    header = "price,order_id,seller no.,order_item_id,product_id,freight_value"
    (tmp_path / "lines.csv").write_text(f"{header}\n2.5,o,007,1,p,\n")
    raw_zone = RawZone(
        spark, str(tmp_path), {"items": "lines.csv"}, single_line=("items",)
    )
    silver.build_silver(raw_zone, lake.silver, [silver.ORDER_ITEMS])
    assert_rows_equal(
        lake.silver.read(silver.ORDER_ITEMS.name), [(2.5, "o", "007", 1, "p", None)]
    )
    assert dict(raw_zone.read("items", infer_types=True).dtypes)["price"] == "double"


def test_source_files_can_have_different_headers(spark, tmp_path):
    source_dir = tmp_path / "products"
    source_dir.mkdir()
    (source_dir / "a.csv").write_text("product_id,product_category_name\np,toys\n")
    (source_dir / "b [new].csv").write_text(
        "colour,product_category_name,product_id\nred,tools,q\n"
    )
    (source_dir / "c.csv.gz").write_bytes(
        gzip.compress(b"product_id,product_category_name\r\nr,\r\n")
    )
    (source_dir / "empty.csv").touch()
    df = (
        RawZone(spark, str(tmp_path))
        .read("products")
        .select("product_id", "product_category_name", "colour")
    )
    assert_rows_equal(
        df, [("p", "toys", None), ("q", "tools", "red"), ("r", None, None)]
    )


def test_long_order_statuses_and_event_types_are_preserved(spark, tmp_path):
    # Synthetic values that simulate a broken tracker.
    values = ["x" * 300, "__HIVE_DEFAULT_PARTITION__", "usual"]
    orders = [{"order_id": value, "order_status": value} for value in values]
    events = [
        {"event_id": value, "event_type": value, "product_id": "p"} for value in values
    ]
    data_dir = write_exports(tmp_path, raw_orders=orders, raw_clickstream=events)
    assert_rows_equal(
        queries.silver_orders(spark, data_dir).select("order_id", "order_status"),
        zip(values, values),
    )
    assert_rows_equal(
        queries.silver_clickstream(spark, data_dir).select("event_id", "event_type"),
        zip(values, values),
    )


def test_raw_zone_accepts_timestamp_alias_and_rejects_missing_required_columns(
    spark, tmp_path
):
    header = ",".join(EVENT_COLUMNS).replace("event_timestamp", "timestamp")
    for source in ("clickstream", "orders"):
        (tmp_path / source).write_text(header + "\n")
    raw_zone = RawZone(spark, str(tmp_path))
    assert tuple(raw_zone.read("clickstream").columns) == EVENT_COLUMNS
    with pytest.raises(ValueError, match="lacks order_id"):
        raw_zone.read("orders")


def test_descriptive_columns_are_optional(spark, tmp_path):
    (tmp_path / "products").write_text(
        "product_id,product_category_name,product_weight_g\np,toys,12\n"
    )
    assert_rows_equal(
        cleaning.clean_products(RawZone(spark, str(tmp_path)).read("products")),
        [("p", "toys", 12, None)],
    )


def test_silver_rebuild_after_failure_produces_same_tables(spark, odd_shop):
    lake = queries.create_raw_lakehouse(
        spark, odd_shop, *[table.source for table in silver.CORE_TABLES]
    )
    with stopping_after(2, lake.name), pytest.raises(Stopped):
        silver.build_silver(lake.raw, lake.silver)
    silver.build_silver(lake.raw, lake.silver)
    assert_as_defined(silver.describe_silver(lake.silver), "bronze_to_silver", odd_shop)
    for table in silver.CORE_TABLES:
        columns = spark.catalog.listColumns(f"{lake.silver.name}.{table.name}")
        assert (
            tuple(column.name for column in columns if column.isPartition)
            == table.partition_by
        )


def test_every_event_is_either_accepted_or_rejected(spark, odd_shop):
    raw_df = ExportReader(spark, odd_shop).read("raw_clickstream")
    combined_df = cleaning.clean_events(raw_df).unionByName(
        cleaning.rejected_events(raw_df).drop("reason")
    )
    assert (
        combined_df.exceptAll(cleaning.parse_events(raw_df)).isEmpty()
        and combined_df.count() == raw_df.count()
    )


def parse_csv_line(line):
    try:
        return next(csv.reader([line], strict=True))
    except csv.Error:
        return []


def expected_lines(data_dir, tmp_path):
    """Return the expected drop file rows, parsed with Python's CSV reader and cast by the reference SQL."""
    malformed_lines, parsed_lines = [], {}
    for drop in read_export(data_dir, "clickstream_drops"):
        header_line, *lines = re.split(r"\r?\n", drop["csv_text"] or "")
        header = parse_csv_line(header_line)
        for line_number, line in enumerate(lines, 2):
            if line and not {"event_id", "event_type"} <= set(header):
                malformed_lines.append(
                    (drop["file_name"], line_number, "bad_header", *[None] * 8)
                )
            elif line and len(parse_csv_line(line)) != len(header):
                malformed_lines.append(
                    (drop["file_name"], line_number, "bad_line", *[None] * 8)
                )
            elif line:
                parsed_lines[str(len(parsed_lines))] = (
                    drop["file_name"],
                    line_number,
                    dict(zip(header, parse_csv_line(line))),
                )

    events = [
        event | {"event_id": line_id} for line_id, (_, _, event) in parsed_lines.items()
    ]
    export_dir = write_exports(tmp_path / "events", raw_clickstream=events)
    return malformed_lines + [
        (
            *parsed_lines[line_id][:2],
            outcome,
            parsed_lines[line_id][2]["event_id"] or None,
            *typed_values[:7],
        )
        for outcome, query_name in [
            ("accepted", "silver_clickstream"),
            ("no_product", "clickstream_rejects"),
        ]
        for line_id, *typed_values in run_reference_sql(query_name, export_dir)[1]
    ]


@pytest.mark.parametrize("shop", ["odd_shop", "medium_shop"])
def test_drop_ingest_classifies_every_line(spark, request, tmp_path, shop):
    data_dir = request.getfixturevalue(shop)
    expected = expected_lines(data_dir, tmp_path)
    assert {line[2] for line in expected} == {
        "accepted",
        "no_product",
        "bad_line",
        "bad_header",
    }
    assert_rows_equal(queries.clickstream_drop_ingest(spark, data_dir), expected)


def test_drop_ingest_is_idempotent_across_failures_and_reruns(
    spark, odd_shop, tmp_path, lake
):
    drop_dir = tmp_path / "drops"
    drop_dir.mkdir()
    drop_files = read_export(odd_shop, "clickstream_drops")
    for new_files in (drop_files[:15], drop_files[15:]):
        for drop in new_files:
            Path(drop_dir, drop["file_name"]).write_bytes(
                (drop["csv_text"] or "").encode()
            )
        load = partial(
            drops.load_drops, drops.read_drop_folder(spark, str(drop_dir)), lake.silver
        )
        assert run_with_injected_failures(load, lake.name) > 0
    load()
    assert_rows_equal(
        drops.read_loaded_lines(lake.silver), expected_lines(odd_shop, tmp_path)
    )

    lines_by_file = {
        drop["file_name"]: re.split(r"\r?\n", drop["csv_text"] or "")
        for drop in drop_files
    }
    quarantined = lake.silver.read(drops.QUARANTINE_TABLE).collect()
    assert all(
        line.line_text == lines_by_file[line.file_name][line.line_number - 1]
        for line in quarantined
    )
