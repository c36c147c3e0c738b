"""Parse data dictionaries, which have one ``NAME: type.`` line per field of the wide files."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fieldmark.frames import collect_bounded, union_all
from fieldmark.functions.values import TRIM_CHARS, INT32_RANGE, trim_text
from fieldmark.sources.tables import read_table
from fieldmark.sources.text import read_lines

MAX_FIELDS = 100_000

_DECIMAL = re.compile(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", re.ASCII)


@dataclass(frozen=True)
class Field:
    """Schema definition for one field of a wide line."""

    position: int
    name: str
    column: str
    declared_type: str

    @property
    def allowed(self) -> list[str] | None:
        """The allowed category codes, or None if the field is free text or continuous."""
        if self.declared_type in ("string", "continuous"):
            return None
        return [code.strip(TRIM_CHARS) for code in self.declared_type.split(",")]

    @property
    def data_type(self) -> str:
        """The Spark data type of the field's column."""
        if self.declared_type == "continuous":
            return "double"
        return "int" if self.allowed and all(map(_is_int32, self.allowed)) else "string"


def _is_int32(code: str) -> bool:
    return (
        bool(_DECIMAL.fullmatch(code))
        and float(code).is_integer()
        and int(float(code)) in INT32_RANGE
    )


def parse_dictionary(lines: DataFrame) -> list[Field]:
    """Parse ``(file_no, line_no, line)`` rows into an ordered list of field definitions.

    Some names repeat across the blocks of a wide line. Duplicate column names are suffixed with
    ``_2``, ``_3`` and so on.
    """
    entries = lines.filter(trim_text("line") != "").select("file_no", "line_no", "line")
    fields, seen_columns = [], set()
    for position, entry in enumerate(
        sorted(collect_bounded(entries, MAX_FIELDS, "dictionary"))
    ):
        name, colon, declaration = (
            part.strip(TRIM_CHARS) for part in entry.line.partition(":")
        )
        if not colon:
            raise ValueError(
                f"A dictionary line must read 'NAME: type.', not {entry.line!r}"
            )
        column, occurrence = name, 1
        while column in seen_columns:
            occurrence += 1
            column = f"{name}_{occurrence}"
        seen_columns.add(column)
        fields.append(
            Field(
                position, name, column, declaration.removesuffix(".").strip(TRIM_CHARS)
            )
        )
    return fields


def read_dictionary(spark: SparkSession, tables: str) -> list[Field]:
    """Read field definitions from the ``dictionary_lines`` table."""
    return parse_dictionary(read_table(spark, tables, "dictionary_lines"))


def read_dictionary_files(spark: SparkSession, paths: Sequence[str]) -> list[Field]:
    """Read field definitions from text files. ``paths`` must be in column block order."""
    file_dfs = (
        read_lines(spark, path).withColumn("file_no", lit(file_no))
        for file_no, path in enumerate(paths)
    )
    return parse_dictionary(union_all(file_dfs))
