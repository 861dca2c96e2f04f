"""Tests for overwriting rows of a stored table by date."""

import random
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from kitchenstars.schemas import DATE, LONG, STRING, build_schema, create_small_df
from kitchenstars.sinks.parquet import ParquetTable
from tests.rows import delete_paths, values

SCHEMA = build_schema(country=STRING, date=DATE, load=LONG)
AR = {"country": "AR"}
EXISTING_ROWS = ["AR 11-30", "AR 12-01", "AR 12-05", "AR 12-09", "CL 12-06"]
BATCH_ROWS = ["AR 12-05", "AR 12-07"]
SPARK_JOB_ERRORS = (PySparkException, Py4JJavaError)


def rows(row_specs, load_id):
    parts = (spec.rsplit(" ", 1) for spec in row_specs)
    return [
        (country, date.fromisoformat(f"2023-{day}"), load_id) for country, day in parts
    ]


def batch(spark, row_specs=BATCH_ROWS, load_id=2):
    return create_small_df(
        spark,
        [dict(zip(SCHEMA.names, row)) for row in rows(row_specs, load_id)],
        SCHEMA,
    )


def test_random_writes_match_delete_and_insert_semantics(spark, tmp_path):
    table, rng, expected = (
        ParquetTable(spark, str(tmp_path), SCHEMA),
        random.Random(0),
        [],
    )
    for load_id in range(25):
        countries = rng.choice([["AR"], ["AR"], ["CL"], ["CL"], ["AR", "CL"]])
        scope = {"country": countries[0]} if len(countries) == 1 else None
        row_specs = [
            f"{rng.choice(countries)} 12-0{day}" for day in rng.sample(range(1, 10), 2)
        ]
        replaced_dates = [day for _, day, _ in rows(row_specs, load_id)]
        if load_id % 2:
            table.replace_dates(batch(spark, row_specs, load_id), replaced_dates, scope)
        else:
            table.replace_from_date(batch(spark, row_specs, load_id), scope)
            replaced_dates = [
                day for _, day, _ in expected if day >= min(replaced_dates)
            ]
        retained_rows = [
            row
            for row in expected
            if row[0] not in countries or row[1] not in replaced_dates
        ]
        expected = sorted(retained_rows + rows(row_specs, load_id))
        if load_id == 15:
            table.compact()
        delete_paths(table.superseded_paths())
        assert values(table.read()) == expected
