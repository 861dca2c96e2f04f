"""Map spelling variants to a canonical product name, since products have no other identifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, count, md5, min_by, struct

from kitchenstars.functions.text import normalize_text
from kitchenstars.operators.cleaning import drop_null_rows, keep_product_lines
from kitchenstars.operators.components import with_component
from kitchenstars.operators.facts import (
    is_eligible,
    compute_product_totals,
    build_sales_with_stars,
)
from kitchenstars.operators.joins import salted_join
from kitchenstars.operators.similar_text import find_one_edit_edges
from kitchenstars.settings import ProductEligibility, Selection
from kitchenstars.sources.scans import read_selected_inputs
from kitchenstars.sources.tables import read_table
from kitchenstars.workspace import materialize


def cluster_product_names(lines: DataFrame) -> DataFrame:
    """Cluster each brand's product names into connected components of single-edit matches.

    Accents, case and spacing are ignored. ``main_name`` is the cluster's most frequent spelling.
    """
    names = materialize(
        drop_null_rows(keep_product_lines(lines), "brand_id", "product_name")
        .groupBy("brand_id", "product_name")
        .agg(count("*").alias("n_lines"))
        .withColumn("text", normalize_text(col("product_name")))
        .withColumn("node", md5(concat_ws(" ", "brand_id", "text")))
    )
    edges = find_one_edit_edges(
        names.select("node", "brand_id", "text").distinct(), "brand_id"
    )
    members = with_component(names, edges)
    clusters = members.groupBy("component").agg(
        min_by("product_name", struct(-col("n_lines"), "product_name")).alias(
            "main_name"
        ),
        count("*").alias("family_size"),
    )
    return salted_join(members, clusters, "component").select(
        "brand_id", "product_name", "n_lines", "main_name", "family_size"
    )


def product_name_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product name per brand with the canonical name of its spelling cluster."""
    return cluster_product_names(read_table(spark, data_dir, "order_lines"))


def gate_spelling_leaks(
    spark: SparkSession,
    data_dir: str,
    selection: Selection = Selection(),
    eligibility: ProductEligibility = ProductEligibility(),
) -> DataFrame:
    """Find names in the product fact that are spelling variants of another product name.

    The eligibility filter favours rare names, so a misspelled best seller can pass even when its
    canonical name does not (see ``main_kept``).
    """
    lines, reviews = read_selected_inputs(spark, data_dir, selection)
    eligible = materialize(
        compute_product_totals(build_sales_with_stars(lines, reviews)).filter(
            is_eligible(eligibility)
        )
    )
    eligible_main_names = eligible.selectExpr(
        "product_name AS main_name", "true AS main_kept"
    )
    return (
        cluster_product_names(lines)
        .filter(col("product_name") != col("main_name"))
        .join(eligible, "product_name")
        .join(eligible_main_names, "main_name", "left")
        .fillna({"main_kept": False})
        .select("brand_id", "product_name", "n_reviews", "main_name", "main_kept")
    )
