"""Key uniqueness and referential integrity checks for silver tables. Violations duplicate or drop rows downstream."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def check_key_integrity(
    orders: DataFrame,
    items: DataFrame,
    customers: DataFrame,
    events: DataFrame,
    products: DataFrame,
) -> DataFrame:
    """Return checked and failed row counts per check. Each check name is prefixed with the table it validates.

    Tables that share a key are unioned and counted per key rather than joined. Partial aggregation reduces a hot key
    to one row before the shuffle, and all checks on that key reuse the same counts.
    """
    reports = [
        _build_report(
            _count_by(["order_id"], orders=orders, items=items),
            orders_repeated=("orders", "greatest(orders - 1, 0)"),
            orders_without_items=(
                "orders",
                "if(items = 0 OR order_id IS NULL, orders, 0)",
            ),
            items_without_order=(
                "items",
                "if(orders = 0 OR order_id IS NULL, items, 0)",
            ),
        ),
        _build_report(
            _count_by(["customer_id"], orders=orders, customers=customers),
            orders_without_customer=(
                "orders",
                "if(customers = 0 OR customer_id IS NULL, orders, 0)",
            ),
            customers_without_order=(
                "customers",
                "if(orders = 0 OR customer_id IS NULL, customers, 0)",
            ),
        ),
        _build_report(
            _count_by(["product_id"], items=items, products=products),
            items_unlisted_product=(
                "items",
                "if(products = 0 AND product_id IS NOT NULL, items, 0)",
            ),
        ),
        _build_report(
            _count_by(["customer_unique_id"], events=events, customers=customers),
            events_unknown_person=(
                "events",
                "if(customers = 0 AND customer_unique_id IS NOT NULL, events, 0)",
            ),
        ),
        _build_report(
            _count_by(["order_id", "order_item_id"], items=items),
            items_repeated=("items", "items - 1"),
        ),
        _build_report(
            _count_by(["event_id"], events=events),
            events_repeated=("events", "events - 1"),
        ),
    ]
    return reduce(DataFrame.unionByName, reports)


def _count_by(keys: list[str], **tables: DataFrame) -> DataFrame:
    tagged_dfs = [
        df.selectExpr(*keys, f"{index} AS origin")
        for index, df in enumerate(tables.values())
    ]
    count_exprs = [
        expr(f"count_if(origin = {index}) AS {name}")
        for index, name in enumerate(tables)
    ]
    return reduce(DataFrame.unionByName, tagged_dfs).groupBy(*keys).agg(*count_exprs)


def _build_report(counts: DataFrame, **checks: tuple[str, str]) -> DataFrame:
    """Aggregate `counts` to one row per check, given SQL expressions for its checked and failed rows per key."""
    check_structs = [
        f"struct('{name}' AS check_name, zeroifnull(sum({checked_expr})) AS checked_rows, "
        f"zeroifnull(sum({failed_expr})) AS failed_rows)"
        for name, (checked_expr, failed_expr) in checks.items()
    ]
    return counts.selectExpr(f"array({', '.join(check_structs)}) AS checks").selectExpr(
        "inline(checks)"
    )
