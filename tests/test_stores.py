"""Test importing wide files into tables and refreshing the model store."""

import shutil

from fieldmark.models.store import ModelStore
from fieldmark.plans import preparation, shared_sql, training
from fieldmark.sources.tables import read_table, table_path
from tests.builders import append_table_file, make_lines_df, make_wide_line
from tests.comparing import run_sql


def test_import_keeps_most_frequent_covariates_per_site(spark, tmp_path):
    def make_site_line(site, elevation, overrides=None):
        id_fields = dict.fromkeys((1, 954, 1017), site)
        return make_wide_line(
            changes=id_fields
            | {958: elevation, 1074: "4", 1075: "10"}
            | (overrides or {})
        )

    lines = [
        make_site_line("L1", "9"),
        make_site_line("L1", "10"),
        make_site_line("L1", "9", {19: "3", 26: "X", 952: ""}),
    ]
    lines += [
        make_site_line("L2", "9"),
        make_site_line("L2", "10"),
        make_site_line("?", "1"),
    ]
    lines += [
        make_site_line("L3", "1", {953: "other"}),
        make_wide_line(width=1656),
        "",
        "SAMPLING_EVENT_ID",
    ]
    append_table_file(
        tmp_path, "labeled_lines", make_lines_df(spark, {"wide": lines}).toArrow()
    )
    output_dir = tmp_path / "out"
    preparation.import_wide_files(spark, tmp_path, output_dir)
    report = sorted(
        preparation.import_wide_files(spark, tmp_path, output_dir).collect()
    )

    assert [row.site_conflict for row in report] == [
        False,
        True,
        False,
        True,
        False,
        None,
    ]
    assert [row.tallies for row in report[1:3]] == ["", "19:3,26:X,952:"]
    sites = sorted(read_table(spark, output_dir, "site_covariates").collect())
    assert [(site.loc_id, site.elev_gt) for site in sites] == [
        ("L1", "9"),
        ("L2", "10"),
    ]
    assert sites[0].caus_snow_months == [*"0004?????", "10", "0", "0"]
    assert read_table(spark, output_dir, "checklists").filter("bcr = '13'").count() == 6
    quarantine_df = spark.read.parquet(str(output_dir / "quarantine")).select(
        "line_no", "reason"
    )
    assert dict(quarantine_df.collect()) == {7: "ids", 8: "width"}


def test_refresh_promotes_only_improved_models(spark, medium_tables, tmp_path):
    tables_dir = tmp_path / "tables"
    store = ModelStore(spark, tmp_path / "store")
    degraded_nodes_df = read_table(spark, medium_tables, "model_nodes").replace(
        1.0, 0.0, "prediction"
    )
    append_table_file(tables_dir, "model_nodes", degraded_nodes_df.toArrow())
    for name in ("checklists", "model_weights"):
        shutil.copy(table_path(medium_tables, name), tables_dir)
    sql = f"""
        WITH RECURSIVE {shared_sql.VOTED_EXAMPLES}
        SELECT delivery_id, label, prediction FROM voted
        WHERE {shared_sql.BUCKET} >= 80
          AND delivery_id IN (SELECT delivery_id FROM checklists QUALIFY {shared_sql.IS_CURRENT})"""

    first_run = sorted(
        training.refresh_stored_models(spark, tables_dir, tmp_path / "store").collect()
    )
    promoted_set = store.current()
    assert [row[:3] for row in first_run] == sorted(
        zip(*run_sql(sql, tables_dir).to_pydict().values())
    )
    assert sum(row.new_prediction == row.label for row in first_run) >= 0.8 * len(
        first_run
    )
    for row in first_run:
        assert row.promoted and row.live_prediction == row.new_prediction == (
            row.new_votes >= 2
        )

    second_run = sorted(
        training.refresh_stored_models(spark, tables_dir, tmp_path / "store").collect()
    )
    assert store.current() == promoted_set and not any(
        row.promoted for row in second_run
    )
    assert [row.old_prediction for row in second_run] == [
        row.new_prediction for row in first_run
    ]
    stored_sets = sorted(path.name for path in (tmp_path / "store" / "sets").iterdir())
    assert [name.split("-")[0] for name in stored_sets] == [
        "candidates",
        "candidates",
        "given",
    ]
    assert len(store.read(stored_sets[-1]).trees.all_trees()) == 16
