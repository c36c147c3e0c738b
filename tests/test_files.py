"""Tests for text file I/O, output publishing and the shared scratch directory."""

import gzip
from pathlib import Path
from types import SimpleNamespace

import pytest

from fieldmark.session import settings
from fieldmark.sources.folders import (
    is_published,
    list_published_entries,
    publishing,
    require_path,
)
from fieldmark.sources.scratch import materialize, get_shared_folder
from fieldmark.sources.text import (
    RESULT_HEADER,
    read_lines,
    write_lines,
    write_result_file,
)
from tests.builders import make_line_rows, make_lines_df, read_part_file_lines
from tests.comparing import assert_same_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def collect_rows(df):
    return df.toArrow().to_pylist()


def publish_text(spark, path, text, **options):
    with publishing(spark, path, **options) as staging_path:
        staging_dir = Path(staging_path.removeprefix("file:"))
        staging_dir.mkdir()
        (staging_dir / "data").write_text(text)


@pytest.mark.parametrize("room", [1000, 2], ids=["few splits", "many splits"])
def test_lines_are_numbered_across_file_splits(spark, tmp_path, monkeypatch, room):
    monkeypatch.setattr("fieldmark.frames.SMALL_TABLE_ROWS", room)
    files = {
        "a b+%.csv": [f"line {i}" for i in range(3000)],
        "deeper/a.csv": ["", "x", ""],
    }
    (tmp_path / "deeper").mkdir()
    for name, lines in files.items():
        (tmp_path / name).write_text("\r\n".join(lines) + "\n")
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(b"one\ntwo"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4000"}):
        actual = collect_rows(read_lines(spark, tmp_path))
    assert_same_rows(actual, make_line_rows(files | {"packed.csv.gz": ["one", "two"]}))


def test_part_files_are_read_as_one_file_in_numeric_order(spark, tmp_path):
    (tmp_path / "run").mkdir()
    for part, text in {
        "100000": "c\n",
        "00002": "a\n",
        "00003": "",
        "99999": "b\n",
    }.items():
        (tmp_path / "run" / f"part-{part}-x.txt").write_text(text)
    for path in (tmp_path, tmp_path / "run"):
        assert_same_rows(
            collect_rows(read_lines(spark, path)),
            make_line_rows({"run": ["a", "b", "c"]}),
        )


def test_glob_pattern_selects_matching_files(spark, tmp_path):
    for name in ("a.csv", "b.csv", "notes.txt"):
        (tmp_path / name).write_text(name)
    require_path(spark, tmp_path / "*.csv", "Input")
    with pytest.raises(FileNotFoundError):
        require_path(spark, tmp_path / "*.tsv", "Input")
    expected = make_line_rows(
        {str(tmp_path / name): [name] for name in ("a.csv", "b.csv")}
    )
    assert_same_rows(collect_rows(read_lines(spark, tmp_path / "*.csv")), expected)


def test_write_and_read_lines_round_trip(spark, tmp_path):
    files = {
        "007": [f"S{i},\t1" for i in range(500)],
        "a/b=c d+%.csv": ["", '"quoted', "é"],
    }
    with settings(spark, NO_COALESCE_CONF):
        write_lines(make_lines_df(spark, files).repartition(5), tmp_path / "out")
    assert_same_rows(
        collect_rows(read_lines(spark, tmp_path / "out")), make_line_rows(files)
    )


@pytest.mark.parametrize("row_count", [0, 2000])
def test_result_file_has_one_header_and_preserves_order(spark, tmp_path, row_count):
    predictions_df = spark.range(row_count).selectExpr(
        "id",
        "concat('S', 5000 - id) AS sampling_event_id",
        "double(id % 2) AS prediction",
    )
    with settings(spark, NO_COALESCE_CONF):
        write_result_file(predictions_df.repartition(3), tmp_path / "out", ["id"])
    expected = [f"S{5000 - i},{i % 2}" for i in range(row_count)]
    assert read_part_file_lines(tmp_path / "out") == [RESULT_HEADER, *expected]


def test_failed_publish_leaves_no_files(spark, tmp_path):
    with pytest.raises(RuntimeError), publishing(
        spark, tmp_path / "out"
    ) as staging_path:
        spark.range(1).write.parquet(staging_path)
        raise RuntimeError("stopped")
    assert list(tmp_path.iterdir()) == []


def test_existing_output_requires_replace_and_is_backed_up(spark, tmp_path):
    publish_text(spark, tmp_path / "out", "first")
    with pytest.raises(FileExistsError):
        publish_text(spark, tmp_path / "out", "second")
    publish_text(spark, tmp_path / "out", "third", replace=True)
    assert (tmp_path / "out" / "data").read_text() == "third"
    assert [path.read_text() for path in tmp_path.glob("_out.replaced-*/data")] == [
        "first"
    ]
    assert list_published_entries(spark, tmp_path) == ["out"]


def test_partially_moved_output_is_treated_as_unpublished(spark, tmp_path):
    (tmp_path / "out").mkdir()
    (tmp_path / "_out.moving").touch()
    assert not is_published(spark, tmp_path / "out")
    assert list_published_entries(spark, tmp_path) == []
    publish_text(spark, tmp_path / "out", "whole")
    assert is_published(spark, tmp_path / "out")


def test_materialize_writes_to_configured_shared_folder(spark):
    materialized_df = materialize(spark.range(3))
    assert all(
        get_shared_folder(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )


def test_local_session_reuses_shared_folder_without_changing_conf():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    assert get_shared_folder(session) == get_shared_folder(session)
    assert get_shared_folder(session).startswith("file:") and session.conf == {}


def test_cluster_session_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
    local_disk_conf = {"spark.checkpoint.dir": "file:/scratch"}
    with pytest.warns(UserWarning, match="Every machine"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf=local_disk_conf))
