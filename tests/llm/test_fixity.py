"""Tests for WARC round trips and replica audits, using synthetic corruption."""

import gzip
import re
from datetime import UTC, datetime
from hashlib import sha256
from io import BytesIO
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from kitchenstars.llm import fixity, warc
from kitchenstars.llm.fixity import audit_replicas, build_forest, find_corrupt_records
from kitchenstars.llm.warc import (
    PLAIN_START,
    hash_records,
    split_records,
    write_archives,
)
from tests.llm.corpus import random_text, table, with_placeholder_columns
from tests.rows import values

PAGES_SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2024, 1, 1, tzinfo=UTC)
WARC_RECORDS = [
    f"WARC/1.1\r\n\r\n{random_text(5 + n % 9, n)}\r\n\r\n".encode() for n in range(200)
]
OFFSETS = list(accumulate(map(len, WARC_RECORDS), initial=0))


def replica(root_dir, **archives):
    (root_dir / "crawl").mkdir(parents=True)
    for name, records in archives.items():
        (root_dir / "crawl" / f"{name}.warc").write_bytes(b"".join(records))
    return str(root_dir)


def altered(index):
    return [
        *WARC_RECORDS[:index],
        WARC_RECORDS[index].upper(),
        *WARC_RECORDS[index + 1 :],
    ]


@pytest.mark.parametrize("read_bytes", [1, 7, 10, 11, 1000])
def test_split_records_is_independent_of_read_size(read_bytes):
    records = [b"junk", *WARC_RECORDS[:9], b"WARC/1.0\r\n", b"WARC/1.1\r\nWARC/1."]
    actual = split_records(BytesIO(b"".join(records)), PLAIN_START, read_bytes)
    offsets = accumulate(map(len, records), initial=0)
    assert list(actual) == [
        (offset, len(record), sha256(record).hexdigest())
        for offset, record in zip(offsets, records)
    ]


def test_edge_case_pages_round_trip_through_archives(spark, tmp_path):
    rows = [
        (1, "http://a.test/é\r\nX: y", "<p>WARC/1.1\r\n</p>"),
        (None, None, None),
        (2, "", ""),
    ]
    rows += [(3, "http://a.test/", random_text(200_000))] * 2
    output_dir = tmp_path / "with space"
    pages_df = with_placeholder_columns(
        table(spark, PAGES_SCHEMA, rows).coalesce(1), "archive", "bytes"
    )
    archives_df = write_archives(
        pages_df, str(output_dir), CAPTURED_AT, archive_bytes=100_000
    )
    assert values(archives_df, "records") == [(1,), (4,)]

    bodies = []
    for archive_path in sorted(output_dir.iterdir()):
        content = gzip.decompress(archive_path.read_bytes())
        while content:
            header, content = content.split(b"\r\n\r\n", 1)
            assert header.startswith(b"WARC/1.1\r\n") and b"\nX:" not in header
            length = int(re.search(rb"Content-Length: (\d+)", header)[1])
            bodies.append(content[:length].decode())
            content = content[length + 4 :]
    assert bodies == [html or "" for _, _, html in rows]
    records_by_archive = hash_records(spark, {"only": str(output_dir)}).groupBy(
        "archive"
    )
    assert values(records_by_archive.agg(count("*"), F.sum("length"))) == values(
        archives_df
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, str(output_dir), CAPTURED_AT)


def test_majority_vote_classifies_faults(spark, tmp_path):
    intact = dict.fromkeys(["flip", "cut", "extra", "shift", "same"], WARC_RECORDS)
    intact["gone"] = WARC_RECORDS[:2]
    corrupted = {
        "cut": WARC_RECORDS[:-1],
        "extra": [*WARC_RECORDS, WARC_RECORDS[0]],
        "gone": [],
    }
    corrupted["shift"] = [*WARC_RECORDS[:198], WARC_RECORDS[199]]
    replicas = {
        "a": replica(tmp_path / "a", **intact | {"flip": altered(77)}),
        "b": replica(tmp_path / "b", **intact | corrupted),
        "c": replica(tmp_path / "c", **intact),
    }
    faults_df = audit_replicas(spark, replicas)
    assert values(faults_df, "replica", "archive", "offset", "fault", "votes") == [
        ("a", "crawl/flip.warc", OFFSETS[77], "altered", 2),
        ("b", "crawl/cut.warc", OFFSETS[199], "missing", 2),
        ("b", "crawl/extra.warc", OFFSETS[200], "unexpected", 2),
        ("b", "crawl/gone.warc", 0, "missing", 2),
        ("b", "crawl/gone.warc", OFFSETS[1], "missing", 2),
        ("b", "crawl/shift.warc", OFFSETS[198], "altered", 2),
        ("b", "crawl/shift.warc", OFFSETS[199], "missing", 2),
    ]


def test_audit_skips_matching_subtrees_and_breaks_ties_by_replica_order(
    spark, tmp_path, monkeypatch
):
    with_extra_byte = [*WARC_RECORDS[:198], WARC_RECORDS[198] + b"!", WARC_RECORDS[199]]
    replicas = {
        "a": replica(
            tmp_path / "a", one=WARC_RECORDS, two=WARC_RECORDS, three=WARC_RECORDS
        ),
        "b": replica(
            tmp_path / "b", one=WARC_RECORDS, two=altered(123), three=with_extra_byte
        ),
    }
    forest = build_forest(hash_records(spark, replicas), range_bytes=256, fan_out=8)
    assert len(forest.levels) == 4 and len(set(values(forest.roots, "digest"))) == 3
    assert values(
        find_corrupt_records(forest, ["a", "b"]), "replica", "offset", "fault"
    ) == [
        ("b", OFFSETS[123], "altered"),
        ("b", OFFSETS[198], "altered"),
        ("b", OFFSETS[199], "moved"),
        ("b", OFFSETS[199] + 1, "moved"),
    ]
    monkeypatch.setattr(fixity, "_faults", lambda records, _: records)
    assert find_corrupt_records(forest, ["a", "b"]).count() <= 20


def test_audit_handles_manifest_with_nulls_duplicates_and_extra_columns(spark):
    rows = [(name, "f", offset, 5, "x") for name in "aab" for offset in (0, 5)]
    rows[-1:] = [("b", "f", 5, 5, None), (None,) * 5]
    forest = build_forest(
        with_placeholder_columns(
            table(spark, warc.RECORD_SCHEMA, rows), "parent", "votes"
        )
    )
    faults_df = find_corrupt_records(forest, ["a", "b"])
    assert values(faults_df, "replica", "offset", "fault") == [("b", 5, "missing")]


def test_empty_input_returns_no_archives_or_faults(spark, tmp_path):
    assert (
        write_archives(
            table(spark, PAGES_SCHEMA, []), f"{tmp_path}/a", CAPTURED_AT
        ).collect()
        == []
    )
    replicas = {"a": f"{tmp_path}/a", "b": replica(tmp_path / "b")}
    assert audit_replicas(spark, replicas).collect() == []
