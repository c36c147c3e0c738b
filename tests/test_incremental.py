"""Tests that streaming and merge results are independent of batching, order and restarts."""

import re
from collections import Counter
from datetime import UTC, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id

from fieldmark.frames import create_local_df
from fieldmark.operators.deliveries import (
    NUM_BUCKETS,
    CurrentDeliveries,
    latest_deliveries,
)
from fieldmark.plans import preparation_sql, streams, streams_sql
from fieldmark.session import settings
from fieldmark.sources.tables import read_table, stream_table
from fieldmark.sources.versions import VersionedTable
from fieldmark.streaming.presence import daily_presence
from tests.builders import (
    make_checklist,
    append_table_file,
    create_input_df,
    make_line_rows,
    read_arrow_table,
)
from tests.comparing import assert_matches_sql, get_physical_plan

STREAM_CASES = {
    streams.stream_prepare_examples: (
        streams_sql.SPLIT_LINE_EXAMPLES,
        ["labeled_lines"],
    ),
    streams.stream_predict_checklists: (
        streams_sql.CHECKLIST_PREDICTIONS,
        ["checklists"],
    ),
    streams.stream_accuracy_monitor: (streams_sql.PERIOD_ACCURACY, ["checklists"]),
    streams.stream_daily_presence: (streams_sql.DAILY_PRESENCE, ["checklists"]),
    streams.stream_score_results: (
        streams_sql.RUNNING_SCORES,
        ["result_lines", "observed_lines"],
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def committed(monkeypatch):
    """Capture the DataFrames passed to ``VersionedTable.commit``, in call order."""
    original_commit = VersionedTable.commit
    committed_dfs = []

    def commit_spy(table, version, df, **options):
        committed_dfs.append(df)
        original_commit(table, version, df, **options)

    monkeypatch.setattr(VersionedTable, "commit", commit_spy)
    return committed_dfs


def create_numbered_feed(spark, start, end, event_expr="id"):
    """Create deliveries ``start`` to ``end - 1``, deriving event IDs from SQL ``event_expr``."""
    return spark.range(start, end, 1, 4).selectExpr(
        f"concat('S', {event_expr}) AS sampling_event_id",
        "timestamp_seconds(id) AS received_at",
        "id AS delivery_id",
    )


def remove_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash just after writing that batch."""
    commits_dir = output_dir / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


@pytest.mark.parametrize("job", STREAM_CASES, ids=lambda job: job.__name__)
def test_stream_matches_batch_with_out_of_order_input_and_replay(
    spark, awkward_tables, tmp_path, job
):
    sql, sources = STREAM_CASES[job]
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out"
    for name in ("model_nodes", "model_weights"):
        append_table_file(input_dir, name, read_arrow_table(awkward_tables, name))

    for is_last in (False, True):
        for name in sources:
            table = read_arrow_table(awkward_tables, name)
            in_last_batch = np.random.default_rng(len(name)).random(len(table)) < 0.5
            append_table_file(input_dir, name, table.filter(in_last_batch == is_last))
        result_df = job(spark, input_dir, output_dir)
        if not is_last:
            assert_matches_sql(result_df, sql, input_dir)
            remove_last_commit(output_dir)
    assert_matches_sql(result_df, sql, awkward_tables)


def test_single_file_stream_quarantines_malformed_lines(
    spark, awkward_tables, tmp_path
):
    streams.stream_prepare_examples(spark, awkward_tables, tmp_path)
    quarantine_df = spark.read.parquet(f"{tmp_path}/quarantine/*").drop("line")
    assert_matches_sql(quarantine_df, preparation_sql.BROKEN_LINES, awkward_tables)


def test_correction_retracts_daily_counts_in_running_stream(spark, tmp_path):
    def append_delivery(delivery_id, month, **overrides):
        received_at = datetime(2012, month, 10, tzinfo=UTC)
        row = make_checklist(
            delivery_id, sampling_event_id="S1", received_at=received_at, **overrides
        )
        append_table_file(
            tmp_path,
            "checklists",
            create_input_df(spark, "checklists", [row]).toArrow(),
        )

    def await_counts():
        stream.query.processAllAvailable()
        return [tuple(row)[1:] for row in stream.read().collect()]

    append_delivery(1, month=5, tallies={26: "2"})
    feed_df = stream_table(spark, tmp_path, "checklists")
    stream = daily_presence(feed_df, tmp_path / "out", interval="200 milliseconds")
    try:
        assert await_counts() == [(13, 1, 1, 0)]
        append_delivery(2, month=8, bcr="?")
        assert await_counts() == [(0, 1, 0, 1)]
        append_delivery(3, month=9, tallies={26: "X"})
        assert await_counts() == []
        append_delivery(4, month=6, tallies={26: "5"})
        assert await_counts() == []
    finally:
        stream.query.stop()


def test_matched_result_lines_are_evicted_from_state(spark, tmp_path):
    def ingest_and_count_state(name, rows):
        append_table_file(tmp_path, name, create_input_df(spark, name, rows).toArrow())
        streams.stream_score_results(spark, tmp_path, tmp_path / "out")
        state_df = spark.read.format("statestore").load(
            str(tmp_path / "out" / "checkpoint")
        )
        return Counter(
            name
            for row in state_df.collect()
            for name in row.value.groupState.file_name
        )

    lines = [f"S{i},1" for i in range(600)]
    truth_rows = make_line_rows({"truth": lines})
    append_table_file(
        tmp_path,
        "observed_lines",
        create_input_df(spark, "observed_lines", truth_rows[:400]).toArrow(),
    )
    assert ingest_and_count_state(
        "result_lines", make_line_rows({"a": lines, "b": lines[:9]})
    ) == {
        None: 400,
        "a": 200,
    }
    assert ingest_and_count_state("observed_lines", truth_rows[400:]) == {None: 600}


def test_state_stores_latest_delivery_per_event(spark, small_tables, tmp_path):
    streams.stream_daily_presence(spark, small_tables, tmp_path)
    state_df = spark.read.format("statestore").load(str(tmp_path / "checkpoint"))
    stored_ids = [
        delivery_id
        for row in state_df.collect()
        for delivery_id in row.value.groupState.delivery_id
    ]
    latest_df = latest_deliveries(read_table(spark, small_tables, "checklists")).select(
        "delivery_id"
    )
    assert sorted(stored_ids) == sorted(row.delivery_id for row in latest_df.collect())


def test_merge_is_order_independent_and_idempotent(spark, awkward_tables, tmp_path):
    feed_df = read_table(spark, awkward_tables, "checklists")
    table = CurrentDeliveries(spark, tmp_path, feed_df.schema)
    for batch in (2, 0, 2, 1, 0):
        table.merge(feed_df.filter(f"pmod(hash(delivery_id), 3) = {batch}"))
    assert sorted(table.read().collect()) == sorted(
        latest_deliveries(feed_df).collect()
    )
    assert len(list(tmp_path.iterdir())) == 2


def test_small_merge_reads_only_affected_files(spark, tmp_path):
    def create_feed(event_numbers, version):
        return create_local_df(spark, zip(event_numbers), "no long").selectExpr(
            "format_string('S%05d', no) AS sampling_event_id",
            f"timestamp_seconds({version}) AS received_at",
            f"no * 10 + {version} AS delivery_id",
        )

    table = CurrentDeliveries(spark, tmp_path, create_feed([], 0).schema)
    table.merge(create_feed(range(5000), 0))
    files = {
        path: pq.ParquetFile(path).read() for path in tmp_path.glob("*/*/*.parquet")
    }
    unaffected_paths = [
        path
        for path, rows in files.items()
        if 70 not in rows["delivery_id"].to_pylist()
    ]
    assert len(unaffected_paths) == NUM_BUCKETS - 1
    (bucket,) = (
        create_feed([6000], 1)
        .selectExpr(f"pmod(hash(sampling_event_id), {NUM_BUCKETS})")
        .first()
    )
    unaffected_paths = [
        path
        for path in unaffected_paths
        if path.parent.name != f"event_bucket={bucket}"
    ]
    # Temporarily corrupt the unaffected files so the merge fails if it opens them.
    original_contents = {path: path.read_bytes() for path in unaffected_paths}
    for path in unaffected_paths:
        path.write_bytes(b"unreadable")
    table.merge(create_feed([7, 6000], 1))
    for path, content in original_contents.items():
        path.write_bytes(content)
    expected = {*range(0, 50_000, 10), 71, 60001} - {70}
    assert sorted(row.delivery_id for row in table.read().collect()) == sorted(expected)


def test_merge_shuffles_and_sorts_once(spark, tmp_path, committed):
    table = CurrentDeliveries(spark, tmp_path, create_numbered_feed(spark, 0, 1).schema)
    table.merge(create_numbered_feed(spark, 0, 2000))
    table.merge(create_numbered_feed(spark, 2000, 4000, "id - 100"))
    write_plan = get_physical_plan(committed[-1].sortWithinPartitions("event_bucket"))
    assert re.findall(r"\(\d+\) (Exchange|Sort)\b", write_plan) == ["Exchange", "Sort"]
    assert table.read().count() == 3900


def test_merge_tasks_scale_with_table_size_and_write_one_file_each(
    spark, tmp_path, monkeypatch, committed
):
    monkeypatch.setattr("fieldmark.operators.deliveries.ROWS_PER_TASK", 150)
    table = CurrentDeliveries(spark, tmp_path, create_numbered_feed(spark, 0, 1).schema)
    table.merge(create_numbered_feed(spark, 0, 6400))
    table.merge(create_numbered_feed(spark, 6400, 12_800))
    file_counts = [
        len(list(version_dir.glob("*/*.parquet")))
        for version_dir in sorted(tmp_path.iterdir())
    ]
    assert (
        file_counts
        == [df.rdd.getNumPartitions() for df in committed]
        == [NUM_BUCKETS, 2 * NUM_BUCKETS]
    )


@pytest.mark.parametrize("every, hot", [(5, "7"), (5, "NULL"), (80, "7")])
def test_hot_event_key_does_not_skew_partitions(
    spark, tmp_path, monkeypatch, every, hot
):
    dedup_inputs = []

    def latest_deliveries_spy(df, *event_keys):
        dedup_inputs.append(df)
        return latest_deliveries(df, *event_keys)

    monkeypatch.setattr(
        "fieldmark.operators.deliveries.latest_deliveries", latest_deliveries_spy
    )
    monkeypatch.setattr("fieldmark.operators.deliveries.ROWS_PER_TASK", 600)
    feed_df = create_numbered_feed(spark, 0, 64_000, f"if(id % {every} = 0, {hot}, id)")
    table = CurrentDeliveries(spark, tmp_path, feed_df.schema)
    table.merge(feed_df)
    assert (
        max(
            dict(
                dedup_inputs[-1].groupBy(spark_partition_id()).count().collect()
            ).values()
        )
        <= 600
    )
    assert Counter(table.read().collect()) == Counter(
        latest_deliveries(feed_df).collect()
    )


def test_merge_handles_nulls_ties_duplicates_and_empty_batches(spark, tmp_path):
    later = datetime(2013, 1, 1, tzinfo=UTC)
    latest_rows = [
        make_checklist(1, sampling_event_id=None, received_at=later),
        make_checklist(
            2, sampling_event_id="", received_at=later, loc_id=None, species_counts=None
        ),
        make_checklist(3, sampling_event_id="S1", tallies={26: None}),
        make_checklist(9, sampling_event_id="s1 "),
    ]
    superseded_rows = [
        make_checklist(4, sampling_event_id=None),
        make_checklist(5, sampling_event_id=""),
        make_checklist(6, sampling_event_id="S1", received_at=None),
        make_checklist(7, sampling_event_id="s1 "),
    ]
    expected_df = create_input_df(spark, "checklists", latest_rows)
    table = CurrentDeliveries(spark, tmp_path, expected_df.schema)
    for batch in (
        [],
        superseded_rows[:1],
        latest_rows * 2 + superseded_rows[2:],
        superseded_rows,
    ):
        table.merge(create_input_df(spark, "checklists", batch))
    assert table.read().orderBy("delivery_id").collect() == expected_df.collect()


def test_supersede_removes_only_versions_written_by_current_run(spark, tmp_path):
    VersionedTable(spark, tmp_path, "id bigint").supersede(0, spark.range(1))
    table = VersionedTable(spark, tmp_path, "id bigint")
    for version in range(4):
        table.supersede(version, spark.range(1))
    assert table.versions() == [0, 2, 3]


def test_failed_commit_leaves_previous_version_readable(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, "id bigint")
    table.commit(0, spark.range(3))
    failing_df = spark.range(8).selectExpr(
        "if(id = 7, raise_error('stopped'), id) AS id"
    )
    with pytest.raises(Exception, match="stopped"):
        table.commit(1, failing_df)
    table.commit(0, spark.range(50))
    assert table.versions() == [0]
    assert table.latest().count() == 3
