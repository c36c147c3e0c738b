"""Coordinate validation and grid cell assignment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import floor, isnotnull

from fieldmark.frames import with_columns_evaluated_once
from fieldmark.functions.values import parse_double, parse_int
from fieldmark.layout import MONTHS


def filter_valid_coordinates(df: DataFrame) -> DataFrame:
    """Keep rows with valid coordinates, parsed into the double columns ``lat`` and ``lon``."""
    parsed = with_columns_evaluated_once(
        df, lat=parse_double("latitude", 90), lon=parse_double("longitude", 180)
    )
    return parsed.filter(isnotnull("lat") & isnotnull("lon"))


def filter_valid_coordinates_and_month(df: DataFrame) -> DataFrame:
    """Keep rows with valid coordinates and a valid month, parsing ``obs_month`` as an int."""
    parsed = with_columns_evaluated_once(
        filter_valid_coordinates(df), obs_month=parse_int("obs_month", MONTHS)
    )
    return parsed.filter(isnotnull("obs_month"))


def degree_cell() -> dict[str, Column]:
    """Return the south-west corner of the one-degree grid cell containing ``lat`` and ``lon``."""
    return {"cell_lat": floor("lat").cast("int"), "cell_lon": floor("lon").cast("int")}
