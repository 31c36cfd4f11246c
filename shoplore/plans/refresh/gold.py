"""The feature job, which builds the two gold tables used for model training from the silver tables."""

from functools import reduce

from pyspark.sql import DataFrame

from shoplore.plans.customers.features import CUSTOMER_360_TABLE, customer_360
from shoplore.plans.engagement.interactions import (
    MATRIX_TABLE,
    interaction_matrix,
    is_complete_pair,
)
from shoplore.plans.ingest.silver import CORE_TABLES
from shoplore.rules import CHURN_DAYS
from shoplore.runtime import run_concurrently
from shoplore.sources.tables import Database


def build_gold(
    silver: Database, gold: Database, *, churn_days: int = CHURN_DAYS
) -> None:
    """Overwrite the customer features and interaction matrix. Their schemas must stay stable for downstream readers."""
    orders, items, customers, events = (
        silver.read(table.name) for table in CORE_TABLES
    )
    tables = {
        CUSTOMER_360_TABLE: customer_360(orders, items, churn_days=churn_days),
        MATRIX_TABLE: interaction_matrix(orders, items, customers, events),
    }
    gold.create()
    run_concurrently(
        gold.spark, lambda name: gold.table(name).overwrite(tables[name]), tables
    )


def describe_gold(gold: Database) -> DataFrame:
    """Return control totals for both gold feature tables, for comparison across runs."""

    def compute_totals(
        table_name: str, null_key_condition: str, sum_column: str, flag_condition: str
    ) -> DataFrame:
        return gold.read(table_name).selectExpr(
            f"'{table_name}' AS table_name",
            "count(*) AS row_count",
            f"count_if({null_key_condition}) AS null_key_rows",
            f"zeroifnull(sum({sum_column})) AS control_total",
            f"count_if({flag_condition}) AS flagged_rows",
        )

    customer_totals = compute_totals(
        CUSTOMER_360_TABLE,
        "customer_id IS NULL",
        "total_items_bought",
        "churn_risk_label = 1",
    )
    has_null_key = "customer_unique_id IS NULL OR product_id IS NULL"
    return customer_totals.unionByName(
        compute_totals(
            MATRIX_TABLE,
            has_null_key,
            "interaction_strength",
            "interaction_strength = 0",
        )
    )


def model_input_counts(
    matrix: DataFrame, features: DataFrame, weekly_df: DataFrame
) -> DataFrame:
    """Count the rows at each preprocessing `stage` of the matrix, customer features and weekly train/test split."""
    flagged_matrix = matrix.withColumn("is_complete", is_complete_pair())
    counts = [
        flagged_matrix.selectExpr(
            "count(*) AS interactions_all",
            "count_if(is_complete) AS interactions_clean",
            "count_if(is_complete AND interaction_strength > 0) AS interactions_positive",
            "count(DISTINCT if(is_complete, customer_unique_id, NULL)) AS persons",
            "count(DISTINCT if(is_complete, product_id, NULL)) AS products",
        ),
        features.selectExpr(
            "count(*) AS customers_all", "count(total_monetary) AS customers_usable"
        ),
        weekly_df.selectExpr(
            "count_if(split = 'train') AS weeks_train",
            "count_if(split = 'test') AS weeks_test",
        ),
    ]
    return reduce(
        DataFrame.unionByName,
        [df.unpivot([], df.columns, "stage", "row_count") for df in counts],
    )
