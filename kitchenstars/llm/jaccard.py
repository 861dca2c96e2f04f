"""Cluster near duplicates with an exact Jaccard join on word shingles (the grouped prefix join).

With shingles ordered from rare to common, the prefixes of two similar sets must overlap. Texts with
the same prefix and size pass or fail every filter together, so they are joined as one group, and
only the group pairs that pass are expanded and verified (Bouros, Ge and Mamoulis, 2012). Shingles
unique to one text are excluded from the prefixes, which gives near duplicates identical prefixes.

Clustering needs no edges between texts that are already connected, so the join runs in two passes.
The first compares each group with only a few likely candidates, which connects a cluster of
thousands in linear work. The second joins all remaining pairs, but only across different clusters.
No connectivity is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    bit_and,
    bitwise_not,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode_outer,
    row_number,
    sequence,
    sha1,
    struct,
    unhex,
    when,
    xxhash64,
)

from kitchenstars.llm.shingle_sets import BITMAP_WORDS, build_ordered_sets
from kitchenstars.llm.tasks import temp_column_name, sanitize_text
from kitchenstars.operators.components import with_component
from kitchenstars.operators.joins import salted_join
from kitchenstars.session import session_settings
from kitchenstars.workspace import materialize

LIKELY_PARTNERS = 2
GROUPS_PER_SALT = 500
# Every step materializes its result, so shuffle cleanup need not wait for garbage collection.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def cluster_near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Cluster texts, returning ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per row.

    Two texts are linked if their sets of ``words``-word shingles have a Jaccard similarity of at
    least ``percent``; shingles are compared by 64-bit hashes. ``component_id`` is the smallest
    ``doc_id`` in the connected component, or null if all its ids are null. ``kept`` flags that
    document, with ties between texts sharing an id broken by digest. A text that is null or has no
    words has no links, and long texts are not truncated. Duplicate rows get identical results.
    Other columns are ignored.
    """
    return _assign_clusters(documents, words, percent).drop("digest")


def drop_near_duplicates(
    documents: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep one row per cluster, with all its columns. Exact duplicate rows are also removed."""
    key = temp_column_name(documents)
    representatives = _assign_clusters(documents, words, percent).filter("kept")
    return (
        documents.withColumn(key, struct("doc_id", _digest()))
        .dropDuplicates([key])
        .join(
            representatives.select(struct("doc_id", "digest").alias(key)),
            key,
            "left_semi",
        )
        .drop(key)
    )


def _digest() -> Column:
    return unhex(sha1(sanitize_text())).alias("digest")


def _assign_clusters(documents: DataFrame, words: int, percent: int) -> DataFrame:
    if words < 1 or not 0 < percent <= 100:
        raise ValueError(
            "shingles need a word or more, and the similarity 1 to 100 percent"
        )
    with session_settings(documents.sparkSession, FREE_SHUFFLES):
        rows = materialize(
            documents.select("doc_id", _digest(), octet_length("text").alias("n"))
        )
        texts = documents.select(_digest(), sanitize_text().alias("text"))
        text_bytes = rows.agg(F.sum("n")).first()[0] or 0
        sets = materialize(build_ordered_sets(texts, text_bytes, words, percent))
        components = _find_components(sets.filter(F.size("shared") > 0), percent)
        min_ids = rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
        clusters = materialize(
            sets.join(components, "node", "left")
            .select("digest", "size", coalesce("component", "node").alias("component"))
            .join(min_ids, "digest")
        )
    representative = F.min(struct(isnull("first_id"), "first_id", "digest")).alias(
        "first"
    )
    clusters = salted_join(
        clusters, clusters.groupBy("component").agg(representative), "component"
    )
    is_representative = expr("doc_id <=> first.first_id AND digest = first.digest")
    is_empty = col("size") == 0
    return salted_join(rows, clusters, "digest").select(
        "doc_id",
        col("size").alias("n_shingles"),
        when(is_empty, col("doc_id"))
        .otherwise(col("first.first_id"))
        .alias("component_id"),
        (is_empty | is_representative).alias("kept"),
        "digest",
    )


def _find_components(sets: DataFrame, percent: int) -> DataFrame:
    """Return the connected ``component`` of each ``node``."""
    min_overlap = expr(f"({percent} * size + 99) DIV 100")
    members = sets.select(
        "node",
        "size",
        "bitmap",
        (col("size") - F.size("shared")).alias("own"),
        F.slice("shared", 1, (F.size("shared") - min_overlap + 1).cast("int")).alias(
            "prefix"
        ),
    ).withColumn("group", xxhash64("size", "prefix"))

    initial_edges = _verified(_leader_candidate_pairs(members), sets, percent)
    members = materialize(
        with_component(members, initial_edges).withColumn(
            "group", xxhash64("group", "component")
        )
    )
    remaining_edges = _verified(
        _expand_group_pairs(_candidate_group_pairs(members, percent), members),
        sets,
        percent,
    )
    clusters = members.select(
        col("node").alias("member"), col("component").alias("node")
    )
    edges = remaining_edges.select("component", "other_component").toDF("node", "other")
    return with_component(clusters, edges).select(
        col("member").alias("node"), "component"
    )


def _build_prefix_index(groups: DataFrame) -> DataFrame:
    """Return a row per group and prefix ``shingle``, with the number of shingles ``before`` it."""
    postings = groups.select("*", posexplode_outer("prefix").alias("before", "shingle"))
    return postings.withColumn("before", col("before") + col("own")).drop("prefix")


def _most_central(column: str) -> Column:
    """Select ``column`` from the group with the smallest fraction of rarer shingles."""
    return F.min(struct(col("before") / col("size"), column))[column]


def _leader_candidate_pairs(members: DataFrame) -> DataFrame:
    """Pair each member with its group leader and the leaders its prefix shingles vote for most."""
    groups = members.groupBy("group", "size", "own", "prefix").agg(
        F.min("node").alias("leader")
    )
    postings = _build_prefix_index(groups)
    central_leaders = postings.groupBy("shingle").agg(
        _most_central("leader").alias("other")
    )
    by_votes = Window.partitionBy("group").orderBy(desc("count"), "other")
    candidates = (
        salted_join(postings, central_leaders, "shingle")
        .groupBy("group", "leader", "other")
        .count()
        .withColumn("place", row_number().over(by_votes))
        .filter(col("place") <= LIKELY_PARTNERS)
        .groupBy("group", "leader")
        .agg(array_union(collect_list("other"), array("leader")).alias("others"))
    )
    pairs = salted_join(members.select("node", "group"), candidates, "group")
    return pairs.select("node", explode("others").alias("other")).filter(
        "node != other"
    )


def _candidate_group_pairs(members: DataFrame, percent: int) -> DataFrame:
    """Return the pairs of unconnected groups that pass the prefix, positional and bitmap filters.

    Each shingle has one ``home`` component. Only groups from other components probe the index, so a
    large cluster is never self-joined. Long posting lists are salted.
    """
    bitmap = [col("bitmap")[word] for word in range(BITMAP_WORDS)]
    groups = members.groupBy("group", "component", "size", "own", "prefix").agg(
        array(*(bit_and(word) for word in bitmap)).alias("ones"),
        array(*(bit_and(bitwise_not(word)) for word in bitmap)).alias("zeros"),
    )
    postings = _build_prefix_index(groups)
    cross_component_shingles = (
        postings.groupBy("shingle")
        .agg(
            _most_central("component").alias("home"),
            ceil(count("*") / GROUPS_PER_SALT).alias("salts"),
            (F.min("component") < F.max("component")).alias("contested"),
        )
        .filter("contested")
    )
    postings = materialize(salted_join(postings, cross_component_shingles, "shingle"))
    salted_index = postings.withColumn("salt", pmod("group", "salts"))
    probes = postings.filter("component != home").withColumn(
        "salt", explode(sequence(lit(0), col("salts") - 1))
    )

    # Count the bits in which every member of one group differs from every member of the other.
    min_hamming_distance = " + ".join(
        f"bit_count(a.ones[{word}] & b.zeros[{word}] | a.zeros[{word}] & b.ones[{word}])"
        for word in range(BITMAP_WORDS)
    )
    max_overlap = expr(
        "least(a.size - a.before, b.size - b.before,"
        f" (a.size + b.size - a.own - b.own - ({min_hamming_distance})) DIV 2)"
    )
    return (
        probes.alias("a")
        .join(salted_index.alias("b"), ["shingle", "salt"])
        .filter("b.component = b.home OR a.component < b.component")
        .filter(_is_similar(max_overlap, col("a.size"), col("b.size"), percent))
        .select("a.group", col("b.group").alias("other_group"))
        .distinct()
    )


def _expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    members = members.select("group", "node", "component")
    others = members.toDF("other_group", "other", "other_component")
    return salted_join(
        salted_join(group_pairs, members, "group"), others, "other_group"
    )


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep the pairs of ``node`` and ``other`` whose sets meet the Jaccard threshold."""
    sets = sets.select("node", "size", "shared")
    others = sets.toDF("other", "other_size", "other_shared")
    overlap = F.size(array_intersect("shared", "other_shared")).cast("long")
    pairs = salted_join(salted_join(pairs, others, "other"), sets, "node")
    return pairs.filter(_is_similar(overlap, col("size"), col("other_size"), percent))


def _is_similar(
    overlap: Column, size: Column, other_size: Column, percent: int
) -> Column:
    return overlap * (100 + percent) >= (size + other_size) * percent
