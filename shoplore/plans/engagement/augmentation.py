"""Generate a synthetic clickstream from real orders so shops without tracking can run the event-based jobs.

All random values are derived from a hash of the event key, so the output is deterministic on any cluster.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from shoplore.functions.dates import DAY, midnight
from shoplore.functions.draws import (
    integer_between,
    synthetic_uuid,
    uniform,
    weighted_choice,
)
from shoplore.operators.ranking import with_row_number
from shoplore.operators.sampling import exact_sample
from shoplore.plans.ingest.cleaning import clean_customers, clean_orders, clean_products
from shoplore.plans.orders import PURCHASE_TIME, resolve_persons
from shoplore.rules import SEED
from shoplore.runtime import run_concurrently, materialize
from shoplore.sources.exports import ExportReader
from shoplore.sources.raw_zone import RawZone
from shoplore.sources.schemas import EVENT_COLUMNS

_EVENTS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class TrafficConfig:
    """Configuration for synthetic traffic generation. All ranges are inclusive."""

    # Background events pad the clickstream to the larger of these two targets.
    min_events: int = 50_000
    events_per_order: int = 6
    # Number of orders to generate sessions for, or None for all orders.
    sampled_orders: int | None = None

    session_events: tuple[int, int] = (3, 8)
    minutes_before_purchase: tuple[int, int] = (5, 60)
    session_state: str = "SP"

    background_start: date = date(2018, 1, 1)
    background_days: tuple[int, int] = (0, 300)
    background_states: tuple[str, ...] = ("SP", "RJ", "MG")
    known_person_share: float = 0.5

    event_types: Mapping[str, float] = field(
        default_factory=lambda: {
            "page_view": 0.6,
            "product_view": 0.25,
            "add_to_cart": 0.1,
            "checkout_start": 0.05,
        }
    )
    devices: Mapping[str, float] = field(
        default_factory=lambda: {"mobile": 0.65, "desktop": 0.35}
    )
    product_share: float = 0.7
    seed: int = SEED

    def draw(self, salt: str) -> Column:
        """Return a deterministic uniform value keyed by `salt` and the event's `session_id` and `step`."""
        return uniform(salt, self.seed, "session_id", "step")


@dataclass(frozen=True)
class _Pool:
    """The distinct non-null values of a column, indexed so they can be randomly sampled with a join."""

    numbered: DataFrame
    size: int

    @classmethod
    def of(cls, values: DataFrame) -> "_Pool":
        numbered = with_row_number(
            values.toDF("_picked").dropna().distinct(), ["_picked"], "_ticket"
        )
        return cls(numbered, numbered.count())

    def pick(
        self, df: DataFrame, output_column: str, draw: Column, condition: Column
    ) -> DataFrame:
        """Add a sampled value where `condition` is true. Every row gets a join key to avoid null-key skew."""
        return (
            df.withColumn("_ticket", integer_between(draw, 0, self.size - 1))
            .join(self.numbered, "_ticket", "left")
            .select(*df.columns, when(condition, col("_picked")).alias(output_column))
        )


def generate_clickstream(
    orders: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    config: TrafficConfig = TrafficConfig(),
) -> DataFrame:
    """Generate a session before each timestamped order, plus standalone background events with a null `order_id`."""
    eligible_orders = orders.filter(col(PURCHASE_TIME).isNotNull())
    if config.sampled_orders is not None:
        eligible_orders = exact_sample(
            eligible_orders, "order_id", config.sampled_orders, seed=config.seed
        )
    length = integer_between(
        uniform("length", config.seed, "order_id"), *config.session_events
    ).alias("length")
    sessions = materialize(
        resolve_persons(eligible_orders, customers).select(
            "order_id", "person_id", "purchased_at", length
        )
    )
    session_count, session_event_count = sessions.selectExpr(
        "count(*)", "zeroifnull(sum(length))"
    ).first()
    shortfall = (
        max(config.min_events, config.events_per_order * session_count)
        - session_event_count
    )

    id_dfs = [customers.select("customer_unique_id"), products.select("product_id")]
    person_pool, product_pool = run_concurrently(orders.sparkSession, _Pool.of, id_dfs)
    events = _generate_session_events(sessions, config).unionByName(
        _generate_background_events(max(shortfall, 0), person_pool, config),
        allowMissingColumns=True,
    )
    event_attributes = {
        "event_id": synthetic_uuid("event", config.seed, "session_id", "step"),
        "event_type": weighted_choice(config.draw("type"), config.event_types),
        "device": weighted_choice(config.draw("device"), config.devices),
    }
    has_product = config.draw("has product") < config.product_share
    with_product = product_pool.pick(
        events, "product_id", config.draw("product"), has_product
    )
    return with_product.withColumns(event_attributes).select(*EVENT_COLUMNS, "order_id")


def write_synthetic_clickstream(
    reader: RawZone | ExportReader,
    raw: RawZone,
    config: TrafficConfig = TrafficConfig(),
) -> None:
    """Overwrite the raw zone's clickstream with synthetic events generated from the sources in `reader`."""
    orders, customers, products = reader.sources(
        "orders", "customers", "products"
    ).values()
    events = generate_clickstream(
        clean_orders(orders),
        clean_customers(customers),
        clean_products(products),
        config,
    )
    raw.write("clickstream", events)


def _generate_session_events(sessions: DataFrame, config: TrafficConfig) -> DataFrame:
    minutes_before = integer_between(
        config.draw("offset"), *config.minutes_before_purchase
    ) - col("step")
    return (
        sessions.withColumn(
            "session_id", synthetic_uuid("order session", config.seed, "order_id")
        )
        .withColumn("step", expr("explode(sequence(0, int(length) - 1))"))
        .select(
            "session_id",
            "step",
            col("person_id").alias("customer_unique_id"),
            _add_seconds(col("purchased_at"), -60 * minutes_before).alias(
                "event_timestamp"
            ),
            lit(config.session_state).alias("location_state"),
            "order_id",
        )
    )


def _generate_background_events(
    event_count: int, person_pool: _Pool, config: TrafficConfig
) -> DataFrame:
    spark = person_pool.numbered.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism, event_count // _EVENTS_PER_TASK
    )
    events = spark.range(0, event_count, numPartitions=num_partitions).select(
        synthetic_uuid("background session", config.seed, "id").alias("session_id"),
        lit(0).alias("step"),
    )
    is_known = config.draw("is known") < config.known_person_share
    day_offset = integer_between(config.draw("day"), *config.background_days)
    return person_pool.pick(
        events, "known_person", config.draw("person"), is_known
    ).select(
        "session_id",
        "step",
        coalesce(
            "known_person", synthetic_uuid("visitor", config.seed, "session_id")
        ).alias("customer_unique_id"),
        _add_seconds(
            midnight(config.background_start), day_offset * int(DAY.total_seconds())
        ).alias("event_timestamp"),
        weighted_choice(
            config.draw("state"), dict.fromkeys(config.background_states, 1)
        ).alias("location_state"),
    )


def _add_seconds(timestamp: Column, seconds: Column) -> Column:
    return timestamp_micros(unix_micros(timestamp) + seconds * 1_000_000)
