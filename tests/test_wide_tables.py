"""Test parsing, writing and profiling wide tables."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from fieldmark.frames import create_local_df
from fieldmark.functions.values import parse_double, parse_int
from fieldmark.jobs.loader import load_lines
from fieldmark.operators import typed_table
from fieldmark.session import settings
from fieldmark.sources import wide_parquet
from fieldmark.sources.dictionary import Field
from tests.comparing import get_physical_plan

FIELDS = [
    Field(position, name, name, declared_type)
    for position, (name, declared_type) in enumerate(
        {"id": "string", "size": "continuous", "code": "1,2", "note": "string"}.items()
    )
]

# Synthetic test values, many of them deliberately malformed.
RAW_VALUES = [
    *[
        "0",
        "-0",
        "+1",
        "1.",
        ".5",
        "+.5e+1",
        "1.e2",
        "007",
        " 3\t",
        "\x003\x1f",
        "2147483648",
    ],
    *[
        "1e999",
        "-1e999",
        "1e-999",
        "4.9e-324",
        "1e99999999999",
        "9" * 400,
        "0." + "3" * 400,
    ],
    *[
        "",
        "?",
        "X",
        ".",
        "-",
        "1e",
        "1f",
        "0x10",
        "NaN",
        "inf",
        "1 2",
        "1_0",
        "٣",
        "1\xa0",
    ],
]


def test_batch_numeric_parsing_matches_column_parsers(spark):
    rows = [(text, f"S{i:02},{text},{text}") for i, text in enumerate(RAW_VALUES)]
    lines_df = create_local_df(spark, rows, "text string, line string").repartition(2)
    typed_df = typed_table.parse_typed_records(lines_df, FIELDS)
    expected_df = lines_df.orderBy("line").select(
        parse_double("text"), parse_int("text"), lit(None)
    )
    assert [repr(row[1:]) for row in sorted(typed_df.collect())] == [
        repr(row[:]) for row in expected_df.collect()
    ]
    assert "lambdafunction" not in get_physical_plan(typed_df)


def test_profiles_columns_without_exploding_rows(spark, monkeypatch):
    monkeypatch.setattr(typed_table, "COLUMNS_PER_SCAN", 3)
    rows = [("a", -1.5, None, 4), (None, None, None, 8), ("", -2.5, None, None)]
    df = create_local_df(spark, rows, "text string, low double, void double, code int")
    profile_df = typed_table.describe_columns(df)
    assert [row[1:] for row in sorted(profile_df.collect())] == [
        ("text", "string", 3, 2, None, None, None),
        ("low", "double", 3, 2, -2.5, -1.5, -2.0),
        ("void", "double", 3, 0, None, None, None),
        ("code", "int", 3, 2, 4.0, 8.0, 6.0),
    ]
    assert "Generate" not in get_physical_plan(profile_df)


def test_task_writes_multiple_valid_parquet_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(wide_parquet, "ROW_GROUP_BYTES", 4000)
    monkeypatch.setattr(wide_parquet, "FILE_BYTES", 4000)
    df = spark.range(0, 3000, 1, 3).filter("id >= 1000")
    df = df.selectExpr(
        "int(id) a", "id / 7 b", "string(id) c", "nullif(id % 3, 0) / 2 d"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}):
        wide_parquet.write_wide_parquet(df, tmp_path / "out")
    files = [pq.ParquetFile(file) for file in (tmp_path / "out").glob("*.parquet")]
    assert len(files) > 3 and max(file.num_row_groups for file in files) > 1
    assert sum(len(file.read()) for file in files) == 2000
    stored_df = spark.read.parquet(str(tmp_path / "out"))
    assert stored_df.dtypes == df.dtypes
    assert sorted(stored_df.collect()) == df.collect()


@pytest.mark.parametrize("texts", [[], ["SAMPLING_EVENT_ID,x", ""]])
def test_empty_table_preserves_schema(spark, tmp_path, texts):
    profile_df = load_lines(
        create_local_df(spark, zip(texts), "line string"), FIELDS, tmp_path / "out"
    )
    assert [row[1:5] for row in sorted(profile_df.collect())] == [
        (field.column, field.data_type, 0, 0) for field in FIELDS
    ]
