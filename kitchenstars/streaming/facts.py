"""Streaming updates to the fact and product eligibility tables.

Lines and reviews may arrive in any order. Order slots and star vectors are deduplicated, and the
remaining updates are additive, so each micro-batch is aggregated and merged into the affected rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    inline,
    isnotnull,
    lit,
    struct,
)
from pyspark.sql.streaming import DataStreamWriter

from kitchenstars.functions.scores import days_per_review, rating_count, sum_columns
from kitchenstars.operators import facts
from kitchenstars.operators.cleaning import (
    drop_null_rows,
    apply_synonyms,
    keep_product_lines,
)
from kitchenstars.schemas import (
    DATE,
    DOUBLE,
    INT,
    LONG,
    OPTION_FACT,
    SELLER_COLUMNS,
    SLOT_FACT,
    STAR_COLUMNS,
    STRING,
    build_schema,
)
from kitchenstars.settings import ProductEligibility, Selection, SlotBounds
from kitchenstars.sinks.keyed import UpsertTable
from kitchenstars.sources.scans import line_filter, review_filter
from kitchenstars.sources.tables import read_table
from kitchenstars.streaming.lookup import OrderLookup
from kitchenstars.streaming.matching import for_each_match
from kitchenstars.streaming.replay import StreamReplayer
from kitchenstars.streaming.running import deduplicate_stream, for_each_batch

_SLOT_KEY = ("date", "country", "slot_time", *SELLER_COLUMNS)
PRODUCT_SPANS = build_schema(
    product_name=STRING, first_date=DATE, last_date=DATE, n_reviews=LONG
)
ELIGIBLE_PRODUCTS = build_schema(
    product_name=STRING, days_product=INT, n_reviews=LONG, coeff=DOUBLE
)


def slot_fact_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the slot fact table for one country and channel."""
    return UpsertTable(spark, path, SLOT_FACT, _SLOT_KEY)


def option_fact_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the option (review tag) fact table for one country and channel."""
    return UpsertTable(spark, path, OPTION_FACT, (*_SLOT_KEY, "score_option"))


def product_eligibility_tables(
    spark: SparkSession, path: str
) -> tuple[UpsertTable, UpsertTable]:
    """Return two tables: sales date span and review count per product, and eligible products."""
    return (
        UpsertTable(spark, f"{path}/spans", PRODUCT_SPANS, ["product_name"]),
        UpsertTable(spark, f"{path}/passing", ELIGIBLE_PRODUCTS, ["product_name"]),
    )


def maintain_slot_fact(
    lines: DataFrame,
    reviews: DataFrame,
    table: UpsertTable,
    selection: Selection = Selection(),
    bounds: SlotBounds = SlotBounds(),
) -> DataStreamWriter:
    """Update the slot fact from a stream of order lines and a stream of reviews.

    An order adds 1 to ``n_orders`` when placed and 1 for each distinct star vector. Its first
    review subtracts 1, so the order is counted once per vector, or once if it has no reviews.
    """
    lines, reviews = _filter_inputs(lines, reviews, selection)
    order_slots = deduplicate_stream(facts.get_line_slots(lines, bounds=bounds))
    vector_increment = struct(lit(1).alias("n_orders"), *STAR_COLUMNS)
    first_review_decrement = struct(
        lit(-1).alias("n_orders"), *map(lit(0).alias, STAR_COLUMNS)
    )
    adjustment = inline(array(vector_increment, first_review_decrement))
    adjustments = deduplicate_stream(reviews.select("order_id", adjustment))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        measures = sum_columns("n_orders", *STAR_COLUMNS)
        order_delta = coalesce("n_orders", isnotnull("order_id").cast(INT))
        by_slot = batch.withColumn("n_orders", order_delta).groupBy(*facts.SLOT_GRAIN)
        updates = facts.as_slot_fact(by_slot.agg(*measures), selection.app)
        table.merge(updates, [*measures, *sum_columns("score_n_orders")], batch_id)

    return for_each_match(order_slots, adjustments, table.path, process_batch)


def maintain_option_fact(
    lines: DataFrame,
    reviews: DataFrame,
    synonyms: DataFrame,
    table: UpsertTable,
    selection: Selection = Selection(),
    bounds: SlotBounds = SlotBounds(),
) -> DataStreamWriter:
    """Update the option fact from a stream of reviews joined to static order lines."""
    lines, reviews = _filter_inputs(lines, reviews, selection)
    tagged_reviews = apply_synonyms(drop_null_rows(reviews, "option"), synonyms)
    star_vectors = deduplicate_stream(
        tagged_reviews.select("order_id", "option", *STAR_COLUMNS)
    )
    lookup = OrderLookup(facts.get_order_slots(lines, bounds=bounds))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        orders = lookup.orders_of(batch)
        updates = facts.as_option_fact(
            facts.build_option_histogram(orders, batch), selection.app
        )
        table.merge(updates, sum_columns("n_reviews", *STAR_COLUMNS), batch_id)

    return for_each_batch(star_vectors, process_batch)


def maintain_product_eligibility(
    lines: DataFrame,
    reviews: DataFrame,
    spans_table: UpsertTable,
    eligible_table: UpsertTable,
    selection: Selection = Selection(),
    bounds: SlotBounds = SlotBounds(),
    eligibility: ProductEligibility = ProductEligibility(),
) -> DataStreamWriter:
    """Add eligible products as their sales span grows, and remove them as reviews accumulate."""
    lines, reviews = _filter_inputs(lines, reviews, selection)
    sales = facts.get_line_slots(
        drop_null_rows(lines, "product_name"), "product_name", bounds=bounds
    )
    star_vectors = deduplicate_stream(reviews.select("order_id", *STAR_COLUMNS))

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        span_aggs = [
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
        ]
        aggs = [*span_aggs, *sum_columns("n_reviews")]
        sale_date = col("date")
        span_rows = batch.withColumns(
            {
                "first_date": sale_date,
                "last_date": sale_date,
                "n_reviews": rating_count(),
            }
        )
        spans_table.merge(span_rows.groupBy("product_name").agg(*aggs), aggs, batch_id)
        product_metrics = (
            spans_table.last_changes()
            .withColumn("days_product", datediff("last_date", "first_date"))
            .withColumn("coeff", days_per_review())
        )
        eligible_table.upsert(
            product_metrics, batch_id, keep=facts.is_eligible(eligibility)
        )

    return for_each_match(
        deduplicate_stream(sales), star_vectors, spans_table.path, process_batch
    )


def stream_slot_fact(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    output: str | None = None,
) -> DataFrame:
    """Replay all order lines and reviews as streams and return the slot fact."""
    replayer = StreamReplayer(spark, data_dir, output)
    table = slot_fact_table(spark, f"{replayer.folder}/slot_fact")
    lines = replayer.stream("order_lines")
    reviews = replayer.stream("reviews")
    replayer.run({"slot_fact": maintain_slot_fact(lines, reviews, table, selection)})
    return table.read()


def stream_option_fact(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    output: str | None = None,
) -> DataFrame:
    """Replay all reviews as a stream and return the option fact."""
    replayer = StreamReplayer(spark, data_dir, output)
    table = option_fact_table(spark, f"{replayer.folder}/option_fact")
    lines = read_table(spark, data_dir, "order_lines")
    reviews = replayer.stream("reviews")
    synonyms = read_table(spark, data_dir, "option_synonyms")
    replayer.run(
        {
            "option_fact": maintain_option_fact(
                lines, reviews, synonyms, table, selection
            )
        }
    )
    return table.read()


def stream_product_gate(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    output: str | None = None,
) -> DataFrame:
    """Replay all order lines and reviews as streams and return the eligible products."""
    replayer = StreamReplayer(spark, data_dir, output)
    spans_table, eligible_table = product_eligibility_tables(
        spark, f"{replayer.folder}/product_gate"
    )
    lines = replayer.stream("order_lines")
    reviews = replayer.stream("reviews")
    replayer.run(
        {
            "product_gate": maintain_product_eligibility(
                lines, reviews, spans_table, eligible_table, selection
            )
        }
    )
    return eligible_table.read()


def _filter_inputs(
    lines: DataFrame, reviews: DataFrame, selection: Selection
) -> tuple[DataFrame, DataFrame]:
    return (
        keep_product_lines(lines.filter(line_filter(selection))),
        drop_null_rows(reviews.filter(review_filter(selection)), "order_id"),
    )
