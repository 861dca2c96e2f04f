"""Build the three rating fact tables: by slot, by review tag and by product.

Each fact counts the distinct combinations of an order's slot and its reviews' star vectors. Joining
raw lines to reviews would fan out rows only to deduplicate them again, so each side is reduced
before the join. Calendar labels are derived from date and slot after aggregation, which keeps them
out of every shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    explode,
    isnull,
    lit,
    when,
)

from kitchenstars.functions.calendar import (
    calendar_labels,
    order_date,
    order_hour,
    order_slot,
)
from kitchenstars.functions.scores import days_per_review, rating_count, sum_columns
from kitchenstars.functions.values import all_not_null, value_or_raise
from kitchenstars.operators.cleaning import (
    drop_null_rows,
    select_review_columns,
    with_app,
)
from kitchenstars.operators.joins import (
    join_aggregate,
    salted_join,
    repartition_for_join,
    skew_left_join,
)
from kitchenstars.schemas import (
    OPTION_FACT,
    PRODUCT_FACT,
    SELLER_COLUMNS,
    SLOT_FACT,
    STAR_COLUMNS,
)
from kitchenstars.settings import DEFAULT_APP, ProductEligibility, SlotBounds
from kitchenstars.workspace import materialize

SLOT_GRAIN = (*SELLER_COLUMNS, "date", "country", "slot")


def with_calendar_labels(df: DataFrame) -> DataFrame:
    """Replace the ``slot`` number with the weekday, weekend and slot labels."""
    return df.withColumns(calendar_labels(col("date"), col("slot"))).drop("slot")


def with_slot_features(
    lines: DataFrame, bounds: SlotBounds = SlotBounds()
) -> DataFrame:
    """Add the date, hour and calendar labels. A null ``created_datetime`` fails the job."""
    time_cols = {
        "date": _require_order_time(order_date()),
        "hour": order_hour(),
        "slot": order_slot(bounds),
    }
    return with_calendar_labels(lines.withColumns(time_cols))


def join_reviews(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Left join order lines to reviews on ``order_id``, giving one row per line and review."""
    return skew_left_join(lines, select_review_columns(reviews), "order_id")


def get_line_slots(
    lines: DataFrame, *extra_cols: str, bounds: SlotBounds = SlotBounds()
) -> DataFrame:
    """Select the order ID, slot grain and ``extra_cols`` of lines with a seller and country.

    A null ``created_datetime`` fails the job, even if the line would otherwise be filtered out.
    """
    return lines.filter(
        _require_order_time(all_not_null(*SELLER_COLUMNS, "country"))
    ).select(
        "order_id",
        *SELLER_COLUMNS,
        order_date(),
        "country",
        order_slot(bounds),
        *extra_cols,
    )


def get_order_slots(
    lines: DataFrame, *extra_cols: str, bounds: SlotBounds = SlotBounds()
) -> DataFrame:
    """Deduplicate the slots of product lines, typically to one row per order and ``extra_cols``."""
    return get_line_slots(lines, *extra_cols, bounds=bounds).distinct()


def get_product_and_order_slots(
    lines: DataFrame, bounds: SlotBounds = SlotBounds()
) -> DataFrame:
    """Return distinct order slots at product grain and at order grain (null ``product_name``).

    One shuffle produces both and leaves them partitioned for ``with_stars``. A line with no product
    name is deduplicated into its order-level row.
    """
    grains = explode(array("product_name", lit(None)))
    return (
        _repartition_sales(lines, bounds).withColumn("product_name", grains).distinct()
    )


def get_distinct_star_vectors(reviews: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct star flags per order and ``extra_cols``. A null flag differs from 0."""
    valid_reviews = drop_null_rows(reviews, "order_id", *extra_cols)
    return valid_reviews.select("order_id", *extra_cols, *STAR_COLUMNS).distinct()


def aggregate_order_stars(reviews: DataFrame, by_tag: bool = False) -> DataFrame:
    """Count (``n_vectors``) and sum the distinct star vectors of each order.

    ``by_tag`` adds one row per order and tag. The order-level row then has a null ``option``.
    """
    vectors = (
        _group_by_order_and_tag(reviews)
        if by_tag
        else get_distinct_star_vectors(reviews).groupBy("order_id")
    )
    return vectors.agg(count("*").alias("n_vectors"), *sum_columns(*STAR_COLUMNS))


def with_stars(df: DataFrame, reviews: DataFrame, by_tag: bool = False) -> DataFrame:
    """Left join ``aggregate_order_stars`` on ``order_id``, leaving nulls for unreviewed orders.

    ``by_tag`` repeats each order-level row per tag. Product-level rows are not expanded by tag.
    """
    joined = join_aggregate(df, aggregate_order_stars(reviews, by_tag), "order_id")
    if by_tag and "product_name" in df.columns:
        return joined.filter(isnull("product_name") | isnull("option"))
    return joined


def build_sales_with_stars(
    lines: DataFrame, reviews: DataFrame, bounds: SlotBounds = SlotBounds()
) -> DataFrame:
    """Return one row per order and product, with order-level stars. Lines are shuffled once."""
    return with_stars(_repartition_sales(lines, bounds).distinct(), reviews)


def replace_order_id_with_count(orders_with_stars: DataFrame) -> DataFrame:
    """Replace ``order_id`` with the row weight ``n_orders``, which is all the histograms need."""
    weight = when(col("order_id").isNotNull(), coalesce("n_vectors", lit(1)))
    return orders_with_stars.withColumn("n_orders", weight).drop("order_id")


def build_slot_histogram(
    orders_with_stars: DataFrame, by_date: bool = False
) -> DataFrame:
    """Aggregate orders and stars per slot. An order with two different ratings counts twice."""
    weighted = (
        replace_order_id_with_count(orders_with_stars)
        if "order_id" in orders_with_stars.columns
        else orders_with_stars
    )
    return _group_by_slot(weighted, by_date=by_date).agg(
        *sum_columns("n_orders", *STAR_COLUMNS)
    )


def build_option_histogram(
    orders: DataFrame, reviews: DataFrame | None = None, by_date: bool = False
) -> DataFrame:
    """Aggregate reviews and stars per slot and tag, excluding unreviewed and untagged orders.

    Omit ``reviews`` if ``orders`` already comes from ``with_stars`` with ``by_tag=True``.
    """
    if reviews is None:
        tagged = drop_null_rows(orders, "option").withColumnRenamed(
            "n_vectors", "n_reviews"
        )
    else:
        vectors = get_distinct_star_vectors(reviews, "option")
        tagged = salted_join(orders, vectors, "order_id").withColumn(
            "n_reviews", lit(1)
        )
    grouped = _group_by_slot(
        tagged, col("option").alias("score_option"), by_date=by_date
    )
    return grouped.agg(*sum_columns("n_reviews", *STAR_COLUMNS))


def build_product_histogram(sales: DataFrame, by_date: bool = False) -> DataFrame:
    """Sum stars from ``build_sales_with_stars`` per slot and product, with zeros if unreviewed."""
    return (
        _group_by_slot(
            drop_null_rows(sales, "product_name"), "product_name", by_date=by_date
        )
        .agg(*sum_columns(*STAR_COLUMNS))
        .withColumn("n_reviews", rating_count())
    )


def compute_product_totals(sales: DataFrame) -> DataFrame:
    """Compute each product's days from first to last sale, review count and days per review."""
    return (
        drop_null_rows(sales, "product_name")
        .groupBy("product_name")
        .agg(
            datediff(F.max("date"), F.min("date")).alias("days_product"),
            F.sum(rating_count()).alias("n_reviews"),
        )
        .withColumn("coeff", days_per_review())
    )


def is_eligible(eligibility: ProductEligibility) -> Column:
    """Return whether a row from ``compute_product_totals`` qualifies for the product fact."""
    n_reviews = col("n_reviews")
    return (n_reviews > eligibility.min_reviews) & (
        col("days_product") >= eligibility.min_coeff * n_reviews
    )


def filter_eligible_sales(
    sales: DataFrame, eligibility: ProductEligibility = ProductEligibility()
) -> DataFrame:
    """Keep all sales of eligible products, whether reviewed or not.

    The product list is materialized first so that Spark knows its size and can broadcast a small
    list instead of shuffling the sales.
    """
    eligible = materialize(
        compute_product_totals(sales)
        .filter(is_eligible(eligibility))
        .select("product_name")
    )
    return salted_join(sales, eligible, "product_name", how="left_semi")


def as_slot_fact(histogram: DataFrame, app: str) -> DataFrame:
    """Convert the output of ``build_slot_histogram`` to the slot fact schema."""
    labelled = with_calendar_labels(histogram).withColumn(
        "score_n_orders", rating_count()
    )
    return with_app(labelled, app).select(SLOT_FACT.names)


def as_option_fact(histogram: DataFrame, app: str) -> DataFrame:
    """Convert the output of ``build_option_histogram`` to the tag fact schema."""
    return with_app(with_calendar_labels(histogram), app).select(OPTION_FACT.names)


def as_product_fact(histogram: DataFrame, app: str) -> DataFrame:
    """Convert the output of ``build_product_histogram`` to the product fact schema."""
    return with_app(with_calendar_labels(histogram), app).select(PRODUCT_FACT.names)


def slot_fact(
    lines: DataFrame,
    reviews: DataFrame,
    app: str = DEFAULT_APP,
    bounds: SlotBounds = SlotBounds(),
) -> DataFrame:
    """Count orders, rated orders and stars per branch, brand, day and slot from product lines."""
    return as_slot_fact(
        build_slot_histogram(
            with_stars(get_order_slots(lines, bounds=bounds), reviews)
        ),
        app,
    )


def option_fact(
    lines: DataFrame,
    reviews: DataFrame,
    app: str = DEFAULT_APP,
    bounds: SlotBounds = SlotBounds(),
) -> DataFrame:
    """Count reviews and stars per slot and tag from product lines and synonym-mapped reviews."""
    return as_option_fact(
        build_option_histogram(get_order_slots(lines, bounds=bounds), reviews), app
    )


def build_product_fact(
    lines: DataFrame,
    reviews: DataFrame,
    app: str = DEFAULT_APP,
    bounds: SlotBounds = SlotBounds(),
    eligibility: ProductEligibility = ProductEligibility(),
) -> DataFrame:
    """Aggregate stars per slot and product for eligible products.

    The eligibility filter runs before the aggregation, so excluded best sellers are never grouped.
    Both steps read the sales, so they are materialized once.
    """
    sales = filter_eligible_sales(
        materialize(build_sales_with_stars(lines, reviews, bounds)), eligibility
    )
    return as_product_fact(build_product_histogram(sales), app)


def _repartition_sales(lines: DataFrame, bounds: SlotBounds) -> DataFrame:
    return repartition_for_join(
        get_line_slots(lines, "product_name", bounds=bounds), "order_id", *SLOT_GRAIN
    )


def _group_by_order_and_tag(reviews: DataFrame) -> GroupedData:
    """Group star vectors at order and tag grain, deduplicating before repartitioning by order."""
    distinct_reviews = (
        drop_null_rows(reviews, "order_id")
        .select("order_id", "option", *STAR_COLUMNS)
        .distinct()
    )
    grains = explode(array("option", lit(None)))
    vectors = (
        distinct_reviews.repartition("order_id").withColumn("option", grains).distinct()
    )
    return vectors.groupBy("order_id", "option")


def _group_by_slot(
    df: DataFrame, *extra_cols: Column | str, by_date: bool
) -> GroupedData:
    """Group by the slot grain and ``extra_cols``.

    ``by_date`` range-partitions by date first, so the result can be written without another shuffle.
    """
    if by_date:
        df = df.repartitionByRange("date", "slot", "branch_id", "brand_id")
    return df.groupBy(*SLOT_GRAIN, *extra_cols)


def _require_order_time(value: Column) -> Column:
    return value_or_raise(
        value, all_not_null("created_datetime"), "an order line has no created_datetime"
    )
