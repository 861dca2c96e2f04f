"""Dry run of logged refresh requests: resolve their parameters and count their input rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_contains,
    coalesce,
    col,
    concat,
    count,
    from_json,
    get,
    json_object_keys,
    lit,
    map_from_arrays,
    schema_of_variant,
    size,
    trunc,
    upper,
    when,
)

from kitchenstars.functions.calendar import partition_month, review_month
from kitchenstars.operators.cleaning import keep_product_lines
from kitchenstars.settings import APP_CODES, CHANNELS, DEFAULT_APP, DEFAULT_COUNTRY
from kitchenstars.sources.tables import read_lines_and_reviews, read_table
from kitchenstars.workspace import save, new_temp_path

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_TRUE_OR_NON_ZERO_INTEGER = r"\A(true|-?[1-9]\d*)\z"


def resolve_requests(requests: DataFrame) -> DataFrame:
    """Apply the entry point's defaults and validation to each JSON ``payload``.

    Rejected requests have a ``reason`` and nulls for all resolved parameters.
    """
    # Spark's JSON reader stops after the first value. Wrap in an array to reject trailing text.
    payload_array = from_json(
        concat(lit("["), "payload", lit("]")),
        "array<struct<country: variant, app: variant, fg_history: variant>>",
        _STRICT_JSON,
    )
    payload = when(size(payload_array) == 1, get(payload_array, 0))
    keys = json_object_keys("payload")

    def is_string(key: str) -> Column:
        return schema_of_variant(payload[key]) == "STRING"

    def get_upper_or_default(key: str, default: str) -> Column:
        missing = ~array_contains(keys, key)
        return when(missing, default).when(
            is_string(key), upper(payload[key].cast("string"))
        )

    flag = from_json("payload", "fg_history string")["fg_history"]
    full_refresh = when(
        ~is_string("fg_history") & flag.rlike(_TRUE_OR_NON_ZERO_INTEGER), True
    )
    parsed = requests.select(
        "request_id",
        (payload.isNotNull() & keys.isNotNull()).alias("is_object"),
        get_upper_or_default("country", DEFAULT_COUNTRY).alias("country"),
        _look_up(APP_CODES, get_upper_or_default("app", DEFAULT_APP)).alias("app"),
        full_refresh.otherwise(False).alias("history"),
        add_months(trunc(col("requested_at").cast("date"), "month"), -1).alias("start"),
    )
    reason = (
        when(~col("is_object"), "the payload is not a JSON object")
        .when(col("country").isNull(), "country is not a string")
        .when(col("app").isNull(), f"app is not one of {', '.join(APP_CODES)}")
    )
    resolved_params = {
        "country": col("country"),
        "app": col("app"),
        "channel": _look_up(CHANNELS, col("app")),
        "history": col("history"),
        "orders_from": when(~col("history"), col("start")),
    }
    return parsed.select(
        "request_id",
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        *(
            when(reason.isNull(), value).alias(name)
            for name, value in resolved_params.items()
        ),
    )


def with_input_sizes(
    resolved: DataFrame,
    lines: DataFrame,
    reviews: DataFrame,
    reviews_app: str = DEFAULT_APP,
) -> DataFrame:
    """Add the number of product lines and reviews that each accepted request would read.

    The inputs are counted once per monthly partition, regardless of the number of requests.
    """
    grouped_lines = keep_product_lines(lines).groupBy(
        "country",
        col("app").alias("folder_app"),
        partition_month().alias("folder_month"),
    )
    grouped_reviews = reviews.filter(col("app") == reviews_app).groupBy(
        "country", review_month().alias("folder_month")
    )
    partition_counts = grouped_lines.agg(count("*").alias("n_lines")).unionByName(
        grouped_reviews.agg(count("*").alias("n_reviews")), allowMissingColumns=True
    )
    month = col("folder_month")
    start = col("orders_from")
    full_refresh = col("history")
    partition_filters = {
        "n_lines": (col("folder_app") == col("channel"))
        & (full_refresh | (month >= start)),
        "n_reviews": full_refresh | month.between(start, add_months(start, 1)),
    }
    size_exprs = (
        coalesce(F.sum(when(predicate, col(name))), when(col("accepted"), 0)).alias(
            name
        )
        for name, predicate in partition_filters.items()
    )
    return (
        resolved.join(partition_counts, "country", "left")
        .groupBy(resolved.columns)
        .agg(*size_exprs)
    )


def refresh_request_plan(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the validation result, refresh mode, date range and input size of each request.

    The resolved requests are also written to ``output``, with the reason for each rejection.
    """
    requests = read_table(spark, data_dir, "refresh_requests")
    resolved = save(
        resolve_requests(requests), output or new_temp_path(spark, "verdicts")
    )
    return with_input_sizes(
        resolved.drop("reason"), *read_lines_and_reviews(spark, data_dir)
    )


def _look_up(mapping: dict[str, str], key: Column) -> Column:
    return map_from_arrays(lit(list(mapping)), lit(list(mapping.values())))[key]
