"""Builders for small test inputs. All checklists, sites and lines are synthetic."""

from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from fieldmark.frames import create_local_df
from fieldmark.layout import BLOCK_STARTS, FEATURE_FIELDS, EVENT_COLUMNS, RECORD_WIDTH
from fieldmark.sources.tables import LINES_SCHEMA, SCHEMAS, table_path

DEFAULT_OUTING = {
    "loc_id": "L1",
    "latitude": "40.5",
    "longitude": "-80.25",
    "obs_year": "2012",
    "obs_month": "05",
    "obs_day": "130",
    "state_province": "Northshire",
    "count_type": "P22",
    "effort_hrs": "1.5",
    "effort_distance_km": "2",
    "effort_area_ha": "?",
    "observer_id": "obs1",
    "number_observers": "1",
    "group_id": "?",
    "pop00_sqmi": "120.5",
    "bcr": "13",
    "omernik_l3_ecoregion": "61",
    "caus_temp_avg": "6",
    "caus_temp_min": "5",
    "caus_temp_max": "7",
    "caus_prec": "4",
    "caus_snow": "?",
}


def make_checklist(delivery_id: int, tallies: dict | None = None, **changes) -> dict:
    """Build a default checklist with column overrides. ``tallies`` maps species to raw counts."""
    return {
        "delivery_id": delivery_id,
        "received_at": datetime(2012, 5, 10, 12, tzinfo=UTC),
        "sampling_event_id": f"S{delivery_id}",
        "species_counts": [
            {"species_no": species_no, "tally": t}
            for species_no, t in (tallies or {}).items()
        ],
        **DEFAULT_OUTING,
        **changes,
    }


def make_wide_line(
    event_id: str = "S1", changes: dict | None = None, width: int = RECORD_WIDTH
) -> str:
    """Build a default wide-format CSV line. ``changes`` overrides fields by position."""
    fields = dict.fromkeys(range(max(width, RECORD_WIDTH)), "0")
    fields |= dict(enumerate(DEFAULT_OUTING.get(name, "?") for name in EVENT_COLUMNS))
    fields |= {
        position: DEFAULT_OUTING[name] for name, position in FEATURE_FIELDS.items()
    }
    for start in (0, *BLOCK_STARTS.values()):
        fields |= {start: event_id, start + 1: DEFAULT_OUTING["loc_id"]}
    return ",".join(list((fields | (changes or {})).values())[:width])


def make_line_rows(files: dict[str, list[str | None]]) -> list[dict]:
    """Build one row per line, numbered from 1 within each file."""
    return [
        {"file_name": name, "line_no": line_no, "line": line}
        for name, lines in files.items()
        for line_no, line in enumerate(lines, 1)
    ]


def make_lines_df(spark, files: dict[str, list[str | None]]):
    """Build a DataFrame with one row per line of the given files."""
    return create_local_df(
        spark, [row.values() for row in make_line_rows(files)], LINES_SCHEMA
    )


def create_input_df(spark, table_name: str, rows: list[dict]):
    """Create a DataFrame with the schema of an input table. Omitted columns are null."""
    columns = create_local_df(spark, [], SCHEMAS[table_name]).columns
    return create_local_df(
        spark, [list(map(row.get, columns)) for row in rows], SCHEMAS[table_name]
    )


def read_arrow_table(tables_dir: str, table_name: str) -> pa.Table:
    """Read an input table with PyArrow, without Spark."""
    return pq.read_table(table_path(tables_dir, table_name))


def append_table_file(tables_dir: Path, table_name: str, rows: pa.Table) -> None:
    """Append a Parquet part file to a table directory."""
    output_dir = Path(table_path(tables_dir, table_name))
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        rows, output_dir / f"part-{len(list(output_dir.iterdir())):05d}.parquet"
    )


def read_part_file_lines(directory: Path) -> list[str]:
    """Read the lines of all part files in a directory, in file name order."""
    parts = sorted(directory.glob("part-*"))
    return [line for part in parts for line in part.read_text().splitlines()]
