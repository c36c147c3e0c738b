"""Edge-case rows for every parsing and validation rule. The test data is deliberately malformed."""

from datetime import UTC, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fieldmark.sources.tables import SCHEMAS, table_path
from tests.builders import (
    make_checklist,
    make_line_rows,
    read_arrow_table,
    make_wide_line,
)

FIELD_TEXTS = [
    *(None, "", " ", "?", " ? ", "X", "\tX", "x", "??", "\x00?\x1f", "\xa0"),
    *(
        "0",
        "-0",
        "03",
        "3.0",
        "+4",
        " 5\t",
        ".5",
        "5.",
        "4.9e+02",
        "1E1",
        "8.4",
        "-1",
        "13",
        "367",
    ),
    *(
        ".",
        "-",
        "1.2.3",
        "1-2",
        "1,5",
        "1h30",
        "1f",
        "2D",
        "0x1p3",
        "1e",
        "1e999",
        "1 2",
        "٣",
    ),
    *("NaN", "Infinity", "inf", "9" * 400),
]
TALLIES = [
    *(None, "", "?", "X", "x", " ?", " 4", "4\t", "3.0", "many", "٣", "+"),
    *("0", "00", "-0", "-1", "+2", "007", "1", "2147483647", "2147483648"),
]
COORDINATES = [
    *(
        ("10", "179.95"),
        ("10", "-179.95"),
        ("10", "180"),
        ("10", "-180"),
        ("10", "180.01"),
    ),
    *(
        ("90", "0"),
        ("89.9", "120"),
        ("89.9", "-60"),
        ("-90", "5"),
        ("90.1", "0"),
        ("-0.0", "-0.5"),
    ),
]
DATES = [
    ("2012", "366"),
    ("2013", "366"),
    ("2013", "1"),
    ("2013", "30"),
    ("2013", "31.0"),
]
DATES += [
    ("1899", "5"),
    ("1900", "366"),
    ("2000", "366"),
    ("2100", "365"),
    ("2005", "0"),
]


def _build_checklists() -> list[dict]:
    ids = count(1)
    rows = [
        make_checklist(next(ids), {26: "2"}, **{column: text})
        for column in (
            "effort_hrs",
            "obs_month",
            "bcr",
            "obs_year",
            "loc_id",
            "group_id",
        )
        for text in FIELD_TEXTS
    ]
    rows += [
        make_checklist(next(ids), {952: "1", 26: t, 19: t}, group_id="G-odd")
        for t in TALLIES
    ]
    rows += [
        make_checklist(next(ids), {26: str(visit % 2)}, latitude=lat, longitude=lon)
        for lat, lon in COORDINATES
        for visit in range(6)
    ]
    rows += [
        make_checklist(next(ids), {26: "1"}, obs_year=year, obs_day=day, loc_id=site)
        for year, day in DATES
        for site in ("L-ties", "L-short", "L-bare")
    ]
    rows += [
        make_checklist(next(ids), dict.fromkeys(range(19, 953, 7), "3"))
        for _ in range(5)
    ]
    rows.append(make_checklist(next(ids), {30: "1,\n2"}, county="Île, \r\n𝓍"))

    # One event whose corrections change its group and region. Two versions tie on received_at.
    sunday_night = datetime(2012, 6, 10, 23, 59, 59, 999_999, tzinfo=UTC)
    monday = datetime(2012, 6, 11, tzinfo=UTC)
    resent = {"sampling_event_id": "S-resent", "group_id": "G-odd", "obs_day": "132"}
    return rows + [
        make_checklist(next(ids), {26: "1"}, **resent, received_at=monday, bcr="3"),
        make_checklist(
            next(ids), {26: "4"}, **resent | {"group_id": None}, received_at=monday
        ),
        make_checklist(
            next(ids), {26: "9"}, **resent, received_at=sunday_night, bcr="4"
        ),
        make_checklist(
            next(ids),
            sampling_event_id="",
            received_at=datetime(1969, 12, 28, tzinfo=UTC),
        ),
    ]


def _build_sites() -> list[dict]:
    tied_cover_site = {
        "loc_id": "L-ties",
        "latitude": "-0.5",
        "longitude": "180",
        "elev_ned": "-9999.0",
        "elev_gt": " 12 ",
        "bailey_ecoregion": "M,2",
        "cover_2001": ["?"] * 16,
        "cover_2011": ["x", None, "40", "4e1", *["1"] * 14],
        "caus_prec_months": ["3", "junk", None],
    }
    short_array_site = {
        "loc_id": "L-short",
        "latitude": "91",
        "longitude": "0",
        "cover_2011": ["-2", "-1"],
    }
    return [
        tied_cover_site,
        tied_cover_site,
        short_array_site,
        {"loc_id": "L-bare"},
        {"loc_id": "?", "elev_gt": "7"},
    ]


def _build_wide_lines() -> list[str | None]:
    texts = [text for text in FIELD_TEXTS if text is not None]
    widths = (1, 2, 26, 27, 500, 954, 955, 960, 1017, 1018, 1656, 1658)
    return [
        *(
            None,
            "",
            " \t",
            ",",
            "SAMPLING_EVENT_ID",
            "sampling_event_id,x",
            " SAMPLING_EVENT_ID,y",
        ),
        *(make_wide_line(f"S-w{width}", width=width) for width in widths),
        *(make_wide_line("S-same", {5: text, 967: text, 1500: text}) for text in texts),
        *(
            make_wide_line("S-tally", {19: t, 26: t, 952: t})
            for t in TALLIES
            if t is not None
        ),
        make_wide_line("S-late-junk", {963: "junk", 11: "p22"}),
        make_wide_line("S-unlabeled-junk", {26: "X", 2: "junk"}),
        make_wide_line("S-shifted", {10: '"Lake, North"'}),
        make_wide_line("S-ids", {953: "s-ids", 1017: "L1 "}),
        make_wide_line("", {1: "", 954: "", 1017: ""}, width=1018),
        make_wide_line("A", {9: " Ünter ", 5: "3.0", 1: "L9"}),
        make_wide_line("A", {9: "Over", 5: "04", 1: "L10"}),
        make_wide_line("B", {9: "X", 5: "13"}),
        "C",
    ]


def _build_scorer_lines() -> tuple[list[dict], list[dict]]:
    ground_truth = [
        "A,1",
        " B , 0 ,,",
        "C,1",
        "D,1",
        "D,1",
        ",0",
        "E,?",
        "F,",
        None,
        "G,1,x",
        "H,0",
    ]
    files = {
        "only a header.csv": ["id,value"],
        "exact.csv": ["A,0", *ground_truth[:7]],
        "Wrong=Id+50%.csv": [
            None,
            "A,1.0",
            "b,0",
            "C",
            "C,\xa01",
            "\x0bH\f,1\r",
            ",1",
            "E,?",
        ],
        "éparse.csv": ["h", "A,1.0", ",,,", "C,1", "C,1", "", "H,1\n", "Z,1", "B,,0"],
    }
    # These line numbers start at an offset and are not contiguous.
    results = [
        row | {"line_no": 997 + 3 * row["line_no"]} for row in make_line_rows(files)
    ]
    results += [
        {"file_name": "early.csv", "line_no": line_no, "line": "A,1"}
        for line_no in (-1, 0, 1, 1003)
    ]
    return results, [
        {"line_no": 1003 + 3 * i, "line": line} for i, line in enumerate(ground_truth)
    ]


def _corrupt_nodes(nodes: list[dict]) -> list[dict]:
    """Corrupt the split condition or a child reference of some non-root internal nodes in place."""
    corruptions = [
        {"left_id": None},
        {"right_id": -1},
        {"feature_slot": None},
        {"threshold": None},
    ]
    corruptions += [{"categories": []}, {"categories": [None, 1.5, 0.0, 6.0]}]
    internal_nodes = [
        node
        for node in nodes
        if node["feature_slot"] is not None and not node["is_root"]
    ]
    for i, node in enumerate(internal_nodes[7::23]):
        node |= corruptions[i % len(corruptions)]
    return nodes


def write_edge_case_tables(sample_dir: str, output_dir: Path) -> str:
    """Write the sample tables with the edge-case rows added, in reverse row order."""
    results, ground_truth = _build_scorer_lines()
    edge_case_rows = {
        "checklists": _build_checklists(),
        "site_covariates": _build_sites(),
        "labeled_lines": make_line_rows(
            {"awkward.csv": _build_wide_lines(), "blank.csv": [None]}
        ),
        "unlabeled_lines": make_line_rows({"awkward.csv": _build_wide_lines()}),
        "result_lines": results,
        "observed_lines": ground_truth,
    }
    for name in SCHEMAS:
        sample = read_arrow_table(sample_dir, name)
        rows = sample.to_pylist() + edge_case_rows.get(name, [])
        if name == "model_nodes":
            rows = _corrupt_nodes(rows)
        pq.write_table(
            pa.Table.from_pylist(rows[::-1], sample.schema),
            table_path(output_dir, name),
        )
    return str(output_dir)
