"""Tests for parsing wide-format lines and the data dictionaries that define their schema."""

import gzip
import hashlib

import pytest

from fieldmark.frames import create_local_df
from fieldmark.jobs.loader import load_lines
from fieldmark.operators import records, sites
from fieldmark.operators.examples import build_examples
from fieldmark.plans import preparation
from fieldmark.sources.dictionary import parse_dictionary
from fieldmark.sources.tables import SCHEMAS, read_table
from fieldmark.sources.text import read_lines
from tests.builders import (
    make_checklist,
    create_input_df,
    make_lines_df,
    make_wide_line,
)

# The malformed lines below are intentional test inputs.
EXPECTED_CLASSIFICATIONS = {
    make_wide_line(changes={26: "3"}): ("example", None, None, None),
    make_wide_line(changes={10: "junk", 1200: "junk"}): ("example", None, None, None),
    make_wide_line(width=27): ("example", None, None, None),
    make_wide_line(changes={26: "?"}): ("unlabeled", None, None, None),
    make_wide_line(changes={26: "X", 2: "junk"}): ("unlabeled", None, None, None),
    "SAMPLING_EVENT_ID,LOC_ID": ("header", None, None, None),
    None: ("broken", "blank", None, None),
    " \t": ("broken", "blank", None, None),
    make_wide_line(width=26): ("broken", "short", None, None),
    make_wide_line(width=26) + ",": ("broken", "bad_target", 26, ""),
    make_wide_line(changes={26: " ?", 2: "junk"}): ("broken", "bad_target", 26, " ?"),
    make_wide_line(changes={26: "3.0"}): ("broken", "bad_target", 26, "3.0"),
    make_wide_line(changes={960: "x", 12: "1h30"}): (
        "broken",
        "bad_feature",
        12,
        "1h30",
    ),
    make_wide_line(changes={967: "NaN"}): ("broken", "bad_feature", 967, "NaN"),
    make_wide_line(changes={10: '"Lake, North"'}): ("broken", "bad_feature", 12, "P22"),
}


def classify(spark, lines, species=26):
    lines_df = make_lines_df(spark, {"a.csv": list(lines)})
    return records.classify_lines(lines_df, species).orderBy("line_no").collect()


def dictionary(spark, *lines):
    rows = [(1, line_no, line) for line_no, line in enumerate(lines)]
    return parse_dictionary(
        create_local_df(spark, rows[::-1], SCHEMAS["dictionary_lines"])
    )


def test_classifies_each_line(spark):
    actual = [
        (r.kind, r.reason, r.field_no, r.raw_value)
        for r in classify(spark, EXPECTED_CLASSIFICATIONS)
    ]
    assert actual == list(EXPECTED_CLASSIFICATIONS.values())


def test_missing_and_truncated_features_default_to_zero(spark):
    (row,) = classify(
        spark,
        [make_wide_line(changes={2: " X\t", 3: "", 5: "01", 6: "1e2"}, width=961)],
    )
    assert row.features == [0, 0, 1, 100, 1.5, 2, 0, 1, 120.5, 13, 0, 0, 0, 0, 0, 0]


def test_species_position_is_configurable(spark):
    line = make_wide_line(changes={19: "2", 26: "X", 952: "-1"})
    assert [classify(spark, [line], species)[0].label for species in (19, 26, 952)] == [
        1,
        None,
        0,
    ]


@pytest.mark.parametrize("species", [5, 18, 953, "26"])
def test_invalid_species_position_is_rejected(spark, species):
    with pytest.raises(ValueError, match="from 19 to 952"):
        classify(spark, [], species)


def test_quarantine_preserves_original_lines(spark, awkward_tables, tmp_path):
    report_df = preparation.quarantine_broken_lines(
        spark, awkward_tables, tmp_path / "held"
    )
    quarantine_df = spark.read.parquet(str(tmp_path / "held")).select(
        "file_name", "line_no", "line"
    )
    assert quarantine_df.count() == report_df.count() > 0
    assert quarantine_df.exceptAll(
        read_table(spark, awkward_tables, "labeled_lines")
    ).isEmpty()


def test_assembled_files_and_feed_yield_same_training_examples(
    spark, small_tables, tmp_path
):
    preparation.assemble_trainer_input(spark, small_tables, tmp_path / "wide")
    file_examples_df = records.filter_example_lines(
        records.classify_lines(read_lines(spark, tmp_path / "wide"))
    )
    feed_examples_df = build_examples(read_table(spark, small_tables, "checklists"))
    columns = ["sampling_event_id", "label", "features"]
    assert sorted(file_examples_df[columns].collect()) == sorted(
        feed_examples_df[columns].collect()
    )


def test_assembled_files_are_compressed_and_respect_line_limit(
    spark, small_tables, tmp_path, monkeypatch
):
    monkeypatch.setattr(preparation, "LINES_PER_FILE", 300)
    digests = preparation.assemble_trainer_input(
        spark, small_tables, tmp_path / "wide"
    ).collect()
    compressed_parts = [
        path.read_bytes() for path in (tmp_path / "wide").glob("part-*")
    ]
    parts = [gzip.decompress(content).splitlines() for content in compressed_parts]
    assert max(map(len, parts)) == 300
    assert sum(map(len, compressed_parts)) < sum(row.line_chars for row in digests) / 8
    written_digests = [hashlib.md5(line).hexdigest() for part in parts for line in part]
    assert sorted(written_digests) == sorted(row.line_md5 for row in digests)


def test_assemble_lines_zero_fills_tally_gaps_of_any_length(spark):
    tally_cases = [{}, *({19 + gap: "1\n", 21 + 2 * gap: "X"} for gap in range(20))]
    feed_df = create_input_df(
        spark,
        "checklists",
        [make_checklist(*entry) for entry in enumerate(tally_cases)],
    )
    lines = dict(
        sites.assemble_lines(
            feed_df, create_input_df(spark, "site_covariates", [])
        ).collect()
    )
    for delivery_id, tallies in enumerate(tally_cases):
        expected = [
            tallies.get(species, "0").replace("\n", "_") for species in range(19, 953)
        ]
        assert lines[delivery_id].split(",")[19:-63] == expected


def test_embedded_delimiters_and_nulls_do_not_shift_assembled_fields(spark):
    feed_df = create_input_df(
        spark, "checklists", [make_checklist(1, {952: None, 19: "2,5"}, county="A,\nB")]
    )
    (row,) = sites.assemble_lines(
        feed_df, create_input_df(spark, "site_covariates", [])
    ).collect()
    fields = row.line.split(",")
    assert len(fields) == 1016
    assert [fields[i] for i in (10, 19, 20, 952, 1015)] == [
        "A__B",
        "2_5",
        "0",
        "?",
        "?",
    ]


def test_dictionary_names_and_types(spark):
    lines = [
        "ID: string.",
        " ",
        " X :\tcontinuous . \r",
        "ID: 01,2.0.",
        "ID: P1,P2.",
        "Y: 1,1.5.",
    ]
    fields = dictionary(spark, *lines)
    assert [(field.position, field.column, field.data_type) for field in fields] == [
        (0, "ID", "string"),
        (1, "X", "double"),
        (2, "ID_2", "int"),
        (3, "ID_3", "string"),
        (4, "Y", "string"),
    ]


def test_load_accepts_any_column_name_and_reload_does_not_duplicate_rows(
    spark, tmp_path
):
    fields = dictionary(
        spark, "id: string.", "ID: continuous.", "a.b `{c}`: 1,2.", "line: string."
    )
    lines = ["SAMPLING_EVENT_ID,x", "S1,1.5,7.0, as is ,more", "", "?,x,1.5"]
    lines_df = make_lines_df(spark, {"a.csv": lines})
    output_dir = tmp_path / "typed"
    load_lines(lines_df, fields, output_dir)
    with pytest.raises(FileExistsError):
        load_lines(lines_df, fields, output_dir)
    profile_df = load_lines(lines_df, fields, output_dir, replace=True).orderBy(
        "field_no"
    )
    assert [tuple(row)[1:6] for row in profile_df.collect()] == [
        ("id", "string", 2, 1, None),
        ("ID", "double", 2, 1, 1.5),
        ("a.b `{c}`", "int", 2, 1, 7),
        ("line", "string", 2, 1, None),
    ]
