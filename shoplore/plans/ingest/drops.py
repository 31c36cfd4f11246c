"""Ingest event files from partner file drops, handling varying headers and malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    replace,
    split,
    transform,
    when,
)

from shoplore.functions.csv_lines import split_fields, unquote
from shoplore.plans.ingest.cleaning import is_valid_event, parse_events
from shoplore.runtime import run_concurrently, materialize
from shoplore.sources.schemas import EVENT_COLUMNS
from shoplore.sources.tables import Database, Table

ACCEPTED_TABLE = "dropped_events"
QUARANTINE_TABLE = "dropped_events_quarantine"
LEDGER_TABLE = "dropped_files"

_REQUIRED_COLUMNS = ("event_id", "event_type")
_LINE_KEY = ["file_name", "line_number"]


def read_drop_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a drop folder as one row per file, with `file_name` and `csv_text` columns."""
    return spark.read.text(folder, wholetext=True).selectExpr(
        "_metadata.file_name", "value AS csv_text"
    )


def validate_drops(drops: DataFrame) -> DataFrame:
    """Return one row per data line with its raw text, validation `outcome` and, if parseable, typed event columns.

    Columns are resolved by header name. The outcome is the first match among "bad_header" (missing event ID or
    type column), "bad_line" (unclosed quote or wrong field count), "no_product" and "accepted".
    """
    position_exprs = [f"array_position(header, '{name}')" for name in EVENT_COLUMNS]
    lines = (
        drops.select(
            "file_name",
            split(replace("csv_text", lit("\r\n"), lit("\n")), "\n").alias("lines"),
        )
        .withColumn("header", transform(split_fields(get("lines", 0)), unquote))
        .selectExpr(
            "file_name",
            " AND ".join(
                f"array_contains(header, '{name}')" for name in _REQUIRED_COLUMNS
            )
            + " AS sound_header",
            "size(header) AS width",
            f"array({', '.join(position_exprs)})::array<int> AS positions",
            "lines",
        )
        .selectExpr(
            "* EXCEPT (lines)", "posexplode_outer(lines) AS (line_index, line_text)"
        )
        .filter("line_index > 0 AND line_text != ''")
        .hint(
            "rebalance", "file_name", "line_index"
        )  # Parallelize parsing of large files across tasks.
    )
    error_expr = """CASE WHEN sound_header IS NOT TRUE THEN 'bad_header'
                    WHEN fields IS NULL OR size(fields) != width THEN 'bad_line' END AS fault"""
    field_exprs = [
        f"if(fault IS NULL, get(fields, positions[{i}] - 1), NULL) AS {name}"
        for i, name in enumerate(EVENT_COLUMNS)
    ]
    events = (
        lines.withColumn("fields", split_fields(col("line_text")))
        .selectExpr("*", error_expr)
        .selectExpr(
            "struct(file_name, line_index + 1 AS line_number, line_text) AS origin",
            "fault",
            *field_exprs,
        )
        .withColumns({name: unquote(col(name)) for name in EVENT_COLUMNS})
    )
    outcome = coalesce(
        "fault", when(is_valid_event(), "accepted").otherwise("no_product")
    )
    return parse_events(events).select(
        "origin.*", outcome.alias("outcome"), *EVENT_COLUMNS
    )


def load_drops(drops: DataFrame, silver: Database) -> None:
    """Load new files, appending valid events to the accepted table and rejected lines to the quarantine table.

    A ledger table records each file before and after loading, and completed files are skipped. Lines are
    deduplicated against the target tables only when resuming an interrupted load.
    """
    ledger = silver.table(LEDGER_TABLE)
    is_first_load = not ledger.exists()
    if not is_first_load:
        drops = drops.join(ledger.read().filter("is_loaded"), "file_name", "left_anti")
    file_names = materialize(drops.select("file_name"))
    is_resuming = (
        not is_first_load
        and not ledger.read().join(file_names, "file_name", "left_semi").isEmpty()
    )

    lines = materialize(validate_drops(drops))
    accepted_table = silver.table(ACCEPTED_TABLE, ["event_type"], raw_text=True)
    rows_by_table = {
        accepted_table: lines.filter("outcome = 'accepted'").drop(
            "outcome", "line_text"
        ),
        silver.table(QUARANTINE_TABLE): lines.filter("outcome != 'accepted'"),
    }

    def append_new_rows(table: Table) -> None:
        df = rows_by_table[table]
        if is_resuming and table.exists():
            table.recover()
            df = df.join(table.read(), _LINE_KEY, "left_anti")
        table.append(df)

    ledger.append(file_names.withColumn("is_loaded", lit(False)))
    run_concurrently(silver.spark, append_new_rows, rows_by_table)
    ledger.append(file_names.withColumn("is_loaded", lit(True)))


def read_loaded_lines(silver: Database) -> DataFrame:
    """Return all accepted and quarantined lines loaded so far, with their validation outcome."""
    columns = [*_LINE_KEY, "outcome", *EVENT_COLUMNS]
    accepted = silver.read(ACCEPTED_TABLE).withColumn("outcome", lit("accepted"))
    return accepted.select(columns).unionByName(
        silver.read(QUARANTINE_TABLE).select(columns)
    )
