"""Run shoplore jobs and built-in queries from the command line."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession
from pyspark.sql.functions import desc

from shoplore import rules
from shoplore.functions.dates import DEFAULT_GRANULARITY, PartitionGranularity
from shoplore.plans.engagement import abandonment
from shoplore.plans.engagement.augmentation import (
    TrafficConfig,
    write_synthetic_clickstream,
)
from shoplore.plans.ingest import drops, silver
from shoplore.plans.ingest.shop import ShopDataset
from shoplore.plans.recommendations import serving, training
from shoplore.plans.refresh.dashboards import publish_dashboards
from shoplore.plans.refresh.full import STAGES, FullRefresh
from shoplore.plans.refresh.history import OrderHistory
from shoplore.plans.refresh.previews import show_previews
from shoplore.plans.refresh.updates import CurrentOrdersTable, apply_updates
from shoplore.plans.tracking.runs import RunLog
from shoplore.queries import all_queries
from shoplore.runtime import build_session, materialize
from shoplore.sources.exports import ExportReader
from shoplore.sources.files import MissingSourceError
from shoplore.sources.lakehouse import Lakehouse
from shoplore.sources.raw_zone import RawZone
from shoplore.sources.schemas import SOURCE_COLUMNS, SchemaMismatchError
from shoplore.sources.upserts import NUM_BUCKETS
from shoplore.streaming.live import STREAMS, StreamLauncher

Command = Callable[[argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On a missing source or schema mismatch, exit with an error message instead of a traceback."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("shoplore").setLevel(logging.INFO)
    try:
        options.command(options)
    except (MissingSourceError, SchemaMismatchError) as error:
        raise SystemExit(f"shoplore: {error}") from error


def _list_queries(_: argparse.Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{inspect.getdoc(query)}")


def _run_query(options: argparse.Namespace) -> None:
    """Run a built-in query on a directory of exports or on a lakehouse's silver tables."""
    result = all_queries()[options.name](_create_session(options), options.folder)
    if options.output:
        result.write.parquet(options.output)
    else:
        # Use all columns as tiebreakers so the preview is deterministic.
        result.orderBy(*map(desc, options.highest), *result.columns).show(
            options.rows, truncate=False
        )


def _ingest_raw(options: argparse.Namespace) -> None:
    """Copy Parquet exports into the raw zone as CSV."""
    lake = _lake(options)
    lake.raw.land(ExportReader(lake.spark, options.exports).sources(*options.sources))


def _generate_clickstream(options: argparse.Namespace) -> None:
    """Overwrite the raw zone's clickstream with synthetic events generated from its orders."""
    raw = _create_raw_zone(_lake(options), options)
    write_synthetic_clickstream(
        raw,
        raw,
        TrafficConfig(
            min_events=options.min_events, sampled_orders=options.sampled_orders
        ),
    )


def _clean(options: argparse.Namespace) -> None:
    """Rebuild silver tables from the raw zone."""
    lake = _lake(options)
    tables = [table for table in silver.ALL_TABLES if table.name in options.tables]
    silver.build_silver(_create_raw_zone(lake, options), lake.silver, tables)
    silver.describe_silver(lake.silver, tables).orderBy(
        "table_name", "partition_value"
    ).show(100, truncate=False)


def _refresh(options: argparse.Namespace) -> None:
    """Rebuild tables and models from the raw zone. Rerun with the same ID to resume."""
    lake = _lake(options)
    refresh = FullRefresh(
        lake,
        options.id,
        raw=_create_raw_zone(lake, options),
        churn_days=options.churn_days,
        valuable_spend=options.valuable_spend,
        sales_cutoff=options.sales_cutoff,
        holdout_start=options.holdout_start,
        model_name=options.model_name,
    )
    refresh.run(options.stages).show(truncate=False)


def _build_dashboards(options: argparse.Namespace) -> None:
    """Write the tables for the revenue and retention dashboards."""
    lake = _lake(options)
    names = publish_dashboards(
        lake.silver,
        lake.gold,
        cutoff=options.sales_cutoff,
        holdout_start=options.holdout_start,
    )
    print("\n".join(names))


def _preview(options: argparse.Namespace) -> None:
    """Show the first rows of the refreshed tables, both weekly charts and the model metrics."""
    show_previews(
        _lake(options), cutoff=options.sales_cutoff, holdout_start=options.holdout_start
    )


def _score_cart_abandonment(options: argparse.Namespace) -> None:
    """Train the cart abandonment model and write a risk score for every add-to-cart event."""
    lake = _lake(options)
    tables = silver.ORDERS, silver.ORDER_ITEMS, silver.CUSTOMERS, silver.CLICKSTREAM
    features = abandonment.cart_features(
        *(lake.silver.read(table.name) for table in tables)
    )
    date_kwargs = {
        "holdout_start": options.holdout_start,
        "cutoff": options.sales_cutoff,
    }
    abandonment.refresh_scores(features, lake.gold, RunLog.of(lake), **date_kwargs)


def _update_order_history(options: argparse.Namespace) -> None:
    """Apply a batch of order updates to the version history. The first run initializes it from the silver orders."""
    lake = _lake(options)
    history = OrderHistory(lake.silver, options.buckets)
    if not history.table.exists():
        history.start(lake.silver.read(silver.ORDERS.name))
    history.apply(ShopDataset(lake.spark, options.exports).order_updates)


def _apply_order_updates(options: argparse.Namespace) -> None:
    """Apply a batch of order updates to the current orders, customer features and weekly revenue."""
    lake = _lake(options)
    orders = lake.silver.read(silver.ORDERS.name)
    items = lake.silver.read(silver.ORDER_ITEMS.name)
    updates = ShopDataset(lake.spark, options.exports).order_updates
    current_orders = CurrentOrdersTable(
        lake.silver, PartitionGranularity[options.grain]
    )
    apply_updates(
        updates,
        orders,
        items,
        current_orders,
        lake.gold,
        churn_days=options.churn_days,
        buckets=options.buckets,
    )


def _ingest_event_files(options: argparse.Namespace) -> None:
    """Ingest new event files from a directory and quarantine invalid lines."""
    lake = _lake(options)
    drops.load_drops(drops.read_drop_folder(lake.spark, options.folder), lake.silver)


def _serve_recommendations(options: argparse.Namespace) -> None:
    """Batch-score exported requests with a registered recommendation model."""
    lake = _lake(options)
    model = training.registered_model(lake, options.model_name, options.model_version)
    requests = serving.parse_requests(
        ExportReader(lake.spark, options.exports).read("score_requests")
    ).distinct()
    serving.build_responses(
        materialize(requests), model, product_ids=True
    ).write.parquet(options.output)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming query that updates a table as files arrive in the inbox directory."""
    partitioning = PartitionGranularity[options.grain], options.buckets
    launcher = StreamLauncher(
        _lake(options), options.inbox, options.every, options.model_name, *partitioning
    )
    launcher.start(options.name).awaitTermination()


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(settings=dict(options.conf))


def _lake(options: argparse.Namespace) -> Lakehouse:
    return Lakehouse(_create_session(options), options.lake, options.lake_name)


def _create_raw_zone(lake: Lakehouse, options: argparse.Namespace) -> RawZone:
    return RawZone(
        lake.spark,
        options.raw or lake.raw.base_path,
        dict(options.source),
        tuple(options.single_line),
    )


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shoplore", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}
    shared_args = {
        "lake": {"help": "root folder of the lakehouse"},
        "exports": {"help": "folder of Parquet exports"},
        "--conf": {
            **key_value_kwargs,
            "metavar": "NAME=VALUE",
            "help": "a Spark setting",
        },
        "--lake-name": {
            "default": Lakehouse.name,
            "help": "prefix of the lakehouse's databases",
        },
        "--raw": {"help": "folder of the CSV sources, if not the lakehouse's own"},
        "--source": {
            **key_value_kwargs,
            "metavar": "SOURCE=PATH",
            "help": "where a source lies in that folder",
        },
        "--single-line": {
            "nargs": "+",
            "default": [],
            "metavar": "SOURCE",
            "help": "no value of these spans lines",
        },
        "--grain": {
            "type": str.upper,
            "choices": PartitionGranularity.__members__,
            "default": DEFAULT_GRANULARITY.name,
            "help": "the time that one partition spans; a table keeps the grain that it was created with",
        },
        "--buckets": {
            "type": int,
            "default": NUM_BUCKETS,
            "help": "partitions of tables by key; fixed once they exist",
        },
        "--model-name": {
            "default": training.MODEL_NAME,
            "help": "the recommender's name in the registry",
        },
        "--churn-days": {
            "type": int,
            "default": rules.CHURN_DAYS,
            "help": "days of absence that mean churn",
        },
        "--sales-cutoff": {
            "type": date.fromisoformat,
            "default": rules.SALES_CUTOFF,
            "help": "first day left out",
        },
        "--holdout-start": {
            "type": date.fromisoformat,
            "default": rules.HOLDOUT_START,
            "help": "first test day",
        },
    }
    lake_args = ("lake", "--lake-name", "--conf")
    date_args = ("--sales-cutoff", "--holdout-start")
    raw_args = (*lake_args, "--raw", "--source", "--single-line")

    def add_command(
        name: str, handler: Command, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **shared_args[arg_name])
        return subparser

    add_command("list", _list_queries)

    query = add_command("query", _run_query, "--conf")
    query.add_argument(
        "name",
        choices=all_queries(),
        metavar="name",
        help="one of those that `list` shows",
    )
    query.add_argument(
        "folder", help="folder of Parquet exports, or root of a lakehouse"
    )
    query.add_argument("--output", help="new folder for the whole result as Parquet")
    query.add_argument(
        "--rows",
        type=int,
        default=20,
        help="rows to show when there is no output folder",
    )
    query.add_argument(
        "--highest",
        nargs="+",
        default=[],
        metavar="COLUMN",
        help="show the rows highest in these",
    )

    land = add_command("land", _ingest_raw, *lake_args, "exports")
    land.add_argument(
        "--sources", nargs="+", choices=SOURCE_COLUMNS, default=list(SOURCE_COLUMNS)
    )

    augment = add_command("augment", _generate_clickstream, *raw_args)
    augment.add_argument("--min-events", type=int, default=TrafficConfig.min_events)
    augment.add_argument(
        "--sampled-orders", type=int, help="orders that get a session, by default all"
    )

    tables = [table.name for table in silver.ALL_TABLES]
    add_command("clean", _clean, *raw_args).add_argument(
        "--tables", nargs="+", choices=tables, default=tables
    )

    refresh = add_command(
        "refresh", _refresh, *raw_args, "--model-name", "--churn-days", *date_args
    )
    refresh.add_argument("id", help="a name for this refresh, such as the date")
    refresh.add_argument(
        "--stages",
        nargs="+",
        choices=STAGES,
        default=STAGES,
        metavar="STAGE",
        help="%(choices)s",
    )
    refresh.add_argument(
        "--valuable-spend", type=float, default=rules.HIGH_VALUE_SPEND_THRESHOLD
    )

    add_command("dashboards", _build_dashboards, *lake_args, *date_args)
    add_command("preview", _preview, *lake_args, *date_args)
    add_command("carts", _score_cart_abandonment, *lake_args, *date_args)
    add_command("history", _update_order_history, *lake_args, "exports", "--buckets")
    add_command(
        "update",
        _apply_order_updates,
        *lake_args,
        "exports",
        "--churn-days",
        "--grain",
        "--buckets",
    )
    add_command("drops", _ingest_event_files, *lake_args).add_argument(
        "folder", help="folder of CSV files"
    )

    answer = add_command(
        "answer", _serve_recommendations, *lake_args, "exports", "--model-name"
    )
    answer.add_argument("output", help="new folder for the responses as Parquet")
    answer.add_argument("--model-version", type=int, help="by default the highest")

    stream = add_command(
        "stream", _stream, *lake_args, "--model-name", "--grain", "--buckets"
    )
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "inbox", help="folder with one folder of Parquet files per export"
    )
    stream.add_argument(
        "--every",
        help='such as "5 minutes"; without it the stream ends when the inbox is done',
    )
    return parser
