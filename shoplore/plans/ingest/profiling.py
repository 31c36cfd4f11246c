"""Column-level profiling of raw string data. All functions take a mapping of source name to raw DataFrame."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, inline, lit, struct, when

from shoplore.functions.parsing import (
    is_decimal,
    is_plain_text,
    parse_integer,
    parse_text,
    parse_time,
    quoted,
)
from shoplore.plans.ingest import cleaning
from shoplore.runtime import literal_rows

# Maps each source with timestamps or amounts to (ID column for reporting an example row, parsing rules to check).
_CAST_CHECKS = {
    "orders": ("order_id", cleaning.ORDER_RULES),
    "items": ("order_id", cleaning.AMOUNT_RULES),
    "clickstream": ("event_id", cleaning.EVENT_RULES),
}


def profile_text_columns(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, null or empty values and characters per column, for reconciling a copy against its source."""

    def profile_source(source: str, df: DataFrame) -> DataFrame:
        column_stats = [
            struct(
                lit(name).alias("column_name"),
                expr("count(*) AS row_count"),
                expr(f"count(*) - count_if({quoted(name)} != '') AS null_count"),
                expr(f"zeroifnull(sum(length({quoted(name)}))) AS total_chars"),
            )
            for name in df.columns
        ]
        return df.agg(array(column_stats).alias("all")).select(
            lit(source).alias("source_name"), inline("all")
        )

    return reduce(
        DataFrame.unionByName,
        [profile_source(source, df) for source, df in sources.items()],
    )


def infer_types(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Infer each column's narrowest type from all its values, with per-type counts to explain any widening."""
    spark = next(iter(sources.values())).sparkSession
    unpivoted_dfs = [
        df.unpivot(
            [lit(source).alias("source_name")],
            list(map(quoted, df.columns)),
            "column_name",
            "value",
        )
        for source, df in sources.items()
    ]
    numeric_type = (
        when(parse_integer("value").isNotNull(), "int")
        .when(parse_integer("value", "bigint").isNotNull(), "bigint")
        .otherwise("double")
    )
    value_type = (
        when(parse_text("value").isNull(), "null")
        .when(is_plain_text("value"), "string")
        .when(is_decimal("value"), numeric_type)
        .when(parse_time("value").isNotNull(), "timestamp")
        .otherwise("string")
    )
    # Add a placeholder row per column so that empty sources still appear in the result.
    columns = [
        {"source_name": source, "column_name": name}
        for source in sources
        for name in sources[source].columns
    ]
    return (
        reduce(DataFrame.unionByName, unpivoted_dfs)
        .select("source_name", "column_name", value_type.alias("kind"))
        .unionByName(
            literal_rows(
                spark, columns, "source_name string, column_name string, kind string"
            )
        )
        .groupBy("source_name", "column_name")
        .agg(
            expr("count_if(kind = 'null') AS null_count"),
            expr("count_if(kind IN ('int', 'bigint')) AS integer_count"),
            expr("count_if(kind = 'double') AS decimal_count"),
            expr("count_if(kind = 'timestamp') AS timestamp_count"),
            expr("count_if(kind = 'string') AS text_count"),
            expr("count_if(kind = 'bigint') AS wide_count"),
        )
        .selectExpr(
            "* EXCEPT (wide_count)",
            """CASE WHEN text_count > 0 THEN 'string'
                    WHEN timestamp_count > 0 THEN if(integer_count + decimal_count = 0, 'timestamp', 'string')
                    WHEN decimal_count > 0 THEN 'double'
                    WHEN wide_count > 0 THEN 'bigint'
                    WHEN integer_count > 0 THEN 'int'
                    ELSE 'string' END AS inferred_type""",
        )
    )


def find_cast_failures(sources: Mapping[str, DataFrame]) -> DataFrame:
    """Return the raw timestamps and amounts that fail to cast, with the row count and minimum ID for each value."""

    def find_source_failures(source: str, df: DataFrame) -> DataFrame:
        id_column, rules = _CAST_CHECKS[source]
        failed_values = [
            when(rule(name).isNull(), parse_text(name)).alias(name)
            for name, rule in rules.items()
        ]
        checked = df.select(
            lit(source).alias("source_name"), col(id_column).alias("id"), *failed_values
        )
        return checked.unpivot(
            ["source_name", "id"], list(rules), "column_name", "raw_value"
        )

    failure_dfs = [
        find_source_failures(source, df)
        for source, df in sources.items()
        if source in _CAST_CHECKS
    ]
    return (
        reduce(DataFrame.unionByName, failure_dfs)
        .filter("raw_value IS NOT NULL")
        .groupBy("source_name", "column_name", "raw_value")
        .agg(count("*").alias("row_count"), F.min("id").alias("first_id"))
    )
