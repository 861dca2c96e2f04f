"""Audit the fixity of replicated WARC files using Merkle trees.

One tree is built per file and replica. Its leaves are the records, and each internal node hashes,
in order, the children that start within its byte range. The ranges are fixed, so the trees of all
replicas have the same shape even when records are missing. The audit compares the roots, then
descends only into mismatched nodes until it reaches the corrupt records.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    get,
    isnull,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from kitchenstars.llm.warc import hash_records
from kitchenstars.operators.joins import broadcast_if_small
from kitchenstars.workspace import materialize


@dataclass(frozen=True)
class MerkleForest:
    """The materialized levels of all Merkle trees, from the leaf records up to the roots.

    Each level has ``replica``, ``archive``, ``offset``, ``length`` and ``digest``. The parent of a
    node at level ``k`` covers an offset range of ``spans[k]`` bytes.
    """

    levels: Sequence[DataFrame]
    spans: Sequence[int]

    @property
    def roots(self) -> DataFrame:
        """The root digest of each file in each replica."""
        return self.levels[-1].drop("offset")


def audit_replicas(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Find corrupt records across named directories that should contain the same WARC files.

    See ``find_corrupt_records`` for the output. List the most trusted replica first.
    """
    return find_corrupt_records(
        build_forest(hash_records(spark, replicas)), list(replicas)
    )


def build_forest(
    records: DataFrame, range_bytes: int = 1 << 16, fan_out: int = 32
) -> MerkleForest:
    """Build Merkle trees over hashed records, which may also come from a stored manifest.

    Duplicate rows count once. A row containing a null cannot be verified, so its record is treated
    as missing. Other columns are ignored.
    """
    if range_bytes < 1 or fan_out < 2:
        raise ValueError(
            "a range needs a byte or more, and a node two children or more"
        )
    records = records.select(
        "replica", "archive", "offset", "length", "digest"
    ).dropna()
    levels = [materialize(records)]
    max_offset = levels[0].agg(F.max("offset")).first()[0] or 0
    spans = [range_bytes]
    while spans[-1] <= max_offset:
        spans.append(spans[-1] * fan_out)
    for span in spans:
        levels.append(materialize(_build_parent_level(levels[-1], span)))
    return MerkleForest(levels, spans)


def find_corrupt_records(forest: MerkleForest, replicas: Sequence[str]) -> DataFrame:
    """Return a row for each replica record that differs from the consensus; none if all agree.

    The expected record at an ``offset`` is chosen by plurality vote, and may be no record at all.
    Ties go to the replica listed first, and ``votes`` is the number of replicas that agree. The
    ``fault`` is ``altered``, ``missing``, ``unexpected`` or ``moved``. An intact record whose
    offset has changed is reported as ``moved`` at both offsets. If a file is absent or empty, all
    of its records are missing.
    """
    candidates = forest.levels[-1]
    for children, span in reversed(list(zip(forest.levels, forest.spans))):
        mismatched = (
            candidates.groupBy("archive", col("offset").alias("parent"))
            .agg(count("*").alias("copies"), collect_set("digest").alias("digests"))
            .filter((col("copies") < len(replicas)) | (size("digests") > 1))
        )
        parents = broadcast_if_small(
            materialize(mismatched.select("archive", "parent"))
        )
        candidates = _with_parent(children, span).join(
            parents, ["archive", "parent"], "left_semi"
        )
    return _faults(candidates, replicas)


def _with_parent(nodes: DataFrame, span: int) -> DataFrame:
    return nodes.withColumn("parent", col("offset") - col("offset") % span)


def _build_parent_level(nodes: DataFrame, span: int) -> DataFrame:
    children = sort_array(collect_set(struct("offset", "length", "digest")))
    by_parent = _with_parent(nodes, span).groupBy("replica", "archive", "parent")
    return by_parent.agg(children.alias("children")).selectExpr(
        "replica",
        "archive",
        "parent AS offset",
        "aggregate(children, 0L, (total, child) -> total + child.length) AS length",
        "sha2(to_json(children), 256) AS digest",
    )


def _faults(records: DataFrame, replicas: Sequence[str]) -> DataFrame:
    version = struct("length", "digest")
    versions = array(
        *(F.max(when(col("replica") == name, version)) for name in replicas)
    )
    votes = expr("transform(held, one -> size(filter(held, other -> other <=> one)))")
    by_content = Window.partitionBy("archive", "place", coalesce("expected", "found"))
    is_missing = isnull("found")
    is_unexpected = isnull("expected")
    fault = (
        when(~is_missing & ~is_unexpected, "altered")
        .when(
            F.max(is_missing).over(by_content) & F.max(is_unexpected).over(by_content),
            "moved",
        )
        .when(is_missing, "missing")
        .otherwise("unexpected")
    )
    return (
        records.groupBy("archive", "offset")
        .agg(versions.alias("held"))
        .withColumn("votes", votes)
        .withColumn(
            "expected", expr("held[int(array_position(votes, array_max(votes))) - 1]")
        )
        .select("*", posexplode("held").alias("place", "found"))
        .filter("NOT found <=> expected")
        .select(
            get(lit(list(replicas)), "place").alias("replica"),
            "archive",
            "offset",
            coalesce("expected.length", "found.length").alias("length"),
            fault.alias("fault"),
            col("expected.digest").alias("expected_sha256"),
            col("found.digest").alias("found_sha256"),
            array_max("votes").alias("votes"),
        )
    )
