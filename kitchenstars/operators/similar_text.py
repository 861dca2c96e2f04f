"""Near-duplicate text matching without an all-pairs comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    col,
    explode,
    least,
    lit,
    md5,
    overlay,
    row_number,
    sequence,
    size,
    unhex,
    xxhash64,
)

from kitchenstars.operators.joins import salted_join
from kitchenstars.workspace import materialize


def find_one_edit_edges(texts: DataFrame, *group_cols: str) -> DataFrame:
    """Return edges connecting all texts that differ by one insertion, deletion or substitution.

    ``texts`` has one row per ``node``, and ``text`` must be unique within each ``group_cols``
    group. Each position in a text yields two deletion keys: one that deletes nothing and one that
    deletes the character at that position. Two texts have edit distance 1 exactly when they share
    a key, so linking each node to the minimum node for that key is enough. A key matches at most
    one text per character of the alphabet and is shuffled as a 128-bit digest regardless of text
    length.
    """
    min_node = F.min("node").over(Window.partitionBy("rest", "at", *group_cols))
    edges = _generate_deletion_keys(texts, *group_cols).select(
        "node", min_node.alias("other")
    )
    return edges.filter(col("node") != col("other"))


def find_one_edit_pairs(texts: DataFrame) -> DataFrame:
    """Return all ``(node, other)`` pairs at edit distance 1, given distinct ``text`` values."""
    keys = _generate_deletion_keys(texts)
    pairs = keys.join(keys.withColumnRenamed("node", "other"), ["rest", "at"])
    return pairs.filter(col("node") != col("other")).select("node", "other").distinct()


def _generate_deletion_keys(texts: DataFrame, *group_cols: str) -> DataFrame:
    remaining_text = overlay("text", lit(""), "at", "width")
    return (
        _find_deletion_ranges(texts, *group_cols)
        .withColumn("at", explode(sequence("start", "end")))
        .select("node", *group_cols, "at", unhex(md5(remaining_text)).alias("rest"))
    )


def _find_deletion_ranges(texts: DataFrame, *group_cols: str) -> DataFrame:
    """Return the ``start`` to ``end`` ranges where a deletion key of each ``width`` could match.

    Texts that share a deletion key in one half are identical in the other, so the intact half
    serves as a blocking key. Texts with no matching half are skipped, which matters because key
    generation is quadratic in text length.
    """
    halves_expr = """stack(2,
        1, middle, right(text, kept - middle + 1),
        middle + 1, kept + 1, left(text, middle)) AS (start, end, intact)"""
    blocks = (
        texts.withColumn("width", explode(lit([0, 1])))
        .selectExpr(
            "*", "length(text) - width AS kept", "int(floor(kept / 2)) + 1 AS middle"
        )
        .selectExpr("*", halves_expr)
        .filter("start <= end")
        .withColumn("block", xxhash64(*group_cols, "kept", "start", "intact"))
    )
    shared_blocks = blocks.groupBy("block").count().filter(col("count") > 1)
    # Set the partition count explicitly, or Spark would coalesce the small input into a few tasks.
    num_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return salted_join(blocks, shared_blocks, "block", how="left_semi").repartition(
        num_partitions, "node"
    )


def jaccard_similarity_join(texts: DataFrame, threshold: float) -> DataFrame:
    """Return all ``(node, other)`` pairs whose ``phrases`` have ``jaccard >= threshold``.

    Uses prefix filtering (Xiao, Wang, Lin and Yu, 2008): with phrases sorted by ascending
    frequency, the first phrase that two similar texts share falls in the prefix of both. Only
    these rare phrases need to be joined, and no pair is missed.
    """
    postings = texts.select(
        "node", size("phrases").alias("size"), explode("phrases").alias("key")
    )
    postings = postings.withColumn("key", xxhash64("key"))
    frequency_window = Window.partitionBy("node").orderBy("count", "key")
    # Upper bound on the overlap if this is the first shared phrase; epsilon covers rounding error.
    max_overlap = col("size") - row_number().over(frequency_window) + 1 + 1e-9
    prefixes = materialize(
        salted_join(postings, postings.groupBy("key").count(), "key")
        .withColumn("reach", max_overlap)
        .filter((col("count") > 1) & (col("reach") >= threshold * col("size")))
    )
    overlap_ratio = threshold / (1 + threshold)
    index_prefixes = prefixes.filter(col("reach") >= 2 * overlap_ratio * col("size"))
    candidates = (
        index_prefixes.alias("a")
        .join(prefixes.alias("b"), "key")
        .filter("(a.size, a.node) < (b.size, b.node)")
        .filter(
            least("a.reach", "b.reach")
            >= overlap_ratio * (col("a.size") + col("b.size"))
        )
        .select("a.node", col("b.node").alias("other"))
        .distinct()
    )
    texts = texts.select("node", "phrases")
    other_texts = texts.toDF("other", "other_phrases")
    intersection_size = size(array_intersect("phrases", "other_phrases"))
    union_size = size(array_union("phrases", "other_phrases"))
    return (
        salted_join(salted_join(candidates, texts, "node"), other_texts, "other")
        .withColumn("jaccard", intersection_size / union_size)
        .filter(col("jaccard") >= threshold)
        .selectExpr("stack(2, node, other, other, node) AS (node, other)", "jaccard")
    )
