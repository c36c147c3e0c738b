"""Enrich checklists with site attributes.

Columns that depend only on the site are computed once per site, before the join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    greatest,
    isnotnull,
    lit,
    nullif,
    repeat,
    replace,
    size,
    sort_array,
    transform,
    when,
)

from fieldmark.frames import with_columns_evaluated_once
from fieldmark.functions.values import parse_double, parse_int
from fieldmark.layout import (
    CLIMATE_FEATURES,
    COVER_CLASSES,
    COVER_YEARS,
    EVENT_ID,
    EVENT_COLUMNS,
    SPECIES_POSITIONS,
    UNKNOWN,
)
from fieldmark.operators.joins import join_lookup
from fieldmark.sources.scratch import materialize

NO_ELEVATION = -9999.0
HABITAT_FEATURES = 2 + COVER_CLASSES

_SEPARATORS = ",\r\n"

# For the join, each run of this many zero tallies is encoded as one character no field can contain.
_ZEROS_PER_MARKER = 8
_ZERO_RUN_MARKER = "\n"


def join_sites(checklists: DataFrame, sites: DataFrame, **columns: Column) -> DataFrame:
    """Add flat ``columns`` computed from each checklist's site, with nulls for unmatched sites."""
    lookup = sites.select(
        "loc_id", *(column.alias(name) for name, column in columns.items())
    )
    return join_lookup(
        checklists, materialize(lookup.distinct()), ["loc_id"], ["delivery_id"]
    )


def pad_or_truncate(array_col: str, length: int) -> Column:
    """Truncate or null-pad an array to ``length`` elements, treating a null array as empty."""
    nulls = array_repeat(lit(None).cast("string"), length)
    return F.slice(coalesce(concat(array_col, nulls), nulls), 1, length)


def parse_numbers(values: Column | str) -> Column:
    """Parse an array of strings as doubles, with null for non-numeric values."""
    return transform(values, lambda text: parse_double(text))


def parse_numbers_or_zeros(values: Column) -> Column:
    """Parse an array of strings as doubles, with 0 for non-numeric values."""
    return transform(values, lambda text: coalesce(parse_double(text), lit(0.0)))


def attach_covariates(checklists: DataFrame, sites: DataFrame) -> DataFrame:
    """Return each checklist's site elevation and dominant land cover as of the observation year."""
    parsed_sites = with_columns_evaluated_once(
        sites, **{f"cover_{y}": parse_numbers(f"cover_{y}") for y in COVER_YEARS}
    )
    elevations = (
        nullif(parse_double(source), lit(NO_ELEVATION))
        for source in ("elev_ned", "elev_gt")
    )
    columns = {"site_found": lit(True), "elevation": coalesce(*elevations)}
    for year in COVER_YEARS:
        max_percent = array_max(f"cover_{year}")
        columns[f"top_class_{year}"] = (
            array_position(f"cover_{year}", max_percent) - 1
        ).cast("int")
        columns[f"top_percent_{year}"] = max_percent

    def select_for_cover_year(name: str) -> Column:
        candidates = (
            when(col("cover_year") == y, col(f"{name}_{y}")) for y in COVER_YEARS
        )
        return coalesce(*candidates).alias(name)

    cover_year = greatest(*(when(col("year") >= year, year) for year in COVER_YEARS))
    events = checklists.select(
        "delivery_id", "loc_id", parse_int("obs_year").alias("year")
    )
    return join_sites(
        events.withColumn("cover_year", cover_year), parsed_sites, **columns
    ).select(
        "delivery_id",
        isnotnull("site_found").alias("site_found"),
        "elevation",
        "cover_year",
        select_for_cover_year("top_class"),
        select_for_cover_year("top_percent"),
    )


def with_habitat_features(examples: DataFrame, sites: DataFrame) -> DataFrame:
    """Append the site's elevation, housing density and 2006 land cover to ``features``."""
    raw_features = concat(
        array("elev_ned", "housing_density"),
        pad_or_truncate("cover_2006", COVER_CLASSES),
    )
    parsed_sites = with_columns_evaluated_once(
        sites, habitat=parse_numbers_or_zeros(raw_features)
    )
    columns = {
        f"habitat_{index}": col("habitat")[index] for index in range(HABITAT_FEATURES)
    }
    return (
        join_sites(examples, parsed_sites, **columns)
        .fillna(0.0, list(columns))
        .withColumn("features", concat("features", array(*columns)))
        .drop(*columns)
    )


def assemble_lines(checklists: DataFrame, sites: DataFrame) -> DataFrame:
    """Serialize each checklist as a wide ``line`` of 1,016 fields, through the core covariates.

    Each checklist is packed into a few short strings before the join, which are much cheaper to
    shuffle and sort than either its original columns or the complete line.
    """
    segments_df = checklists.withColumn("listed", sort_array("species_counts")).select(
        "delivery_id",
        "loc_id",
        concat(
            _sanitize_fields(array(*EVENT_COLUMNS)), _format_tally_fields(col("listed"))
        ).alias("outing"),
        _sanitize_fields(array(EVENT_ID, "loc_id", "pop00_sqmi")).alias("core_start"),
        _sanitize_field("bcr").alias("bcr"),
        _sanitize_fields(array("omernik_l3_ecoregion", *CLIMATE_FEATURES)).alias(
            "climate"
        ),
    )
    joined_df = join_sites(
        segments_df,
        sites,
        terrain=_sanitize_fields(
            array("housing_density", "housing_percent_vacant", "elev_gt", "elev_ned")
        ),
        bailey=_sanitize_field(col("bailey_ecoregion")),
        cover=_sanitize_fields(
            concat(
                *(
                    pad_or_truncate(f"cover_{year}", COVER_CLASSES)
                    for year in COVER_YEARS
                )
            )
        ),
    )

    def fill_missing_segment(name: str, field_count: int) -> Column:
        return coalesce(name, lit(",".join([UNKNOWN] * field_count)))

    line = concat_ws(
        ",",
        replace("outing", lit(_ZERO_RUN_MARKER), lit(",0" * _ZEROS_PER_MARKER)),
        "core_start",
        fill_missing_segment("terrain", 4),
        "bcr",
        fill_missing_segment("bailey", 1),
        "climate",
        fill_missing_segment("cover", len(COVER_YEARS) * COVER_CLASSES),
    )
    return joined_df.select("delivery_id", line.alias("line"))


def _sanitize_field(text: Column | str) -> Column:
    """Replace field and line delimiters with underscores, and null with ``UNKNOWN``."""
    for separator in _SEPARATORS:
        text = replace(text, lit(separator), lit("_"))
    return coalesce(text, lit(UNKNOWN))


def _sanitize_fields(values: Column) -> Column:
    """Join fields with commas, sanitizing them individually only if any contains a delimiter."""
    has_separator = concat_ws("", values).rlike(f"[{_SEPARATORS}]")
    sanitized = when(has_separator, transform(values, _sanitize_field)).otherwise(
        values
    )
    return array_join(sanitized, ",", UNKNOWN)


def _format_tally_fields(sorted_counts: Column) -> Column:
    """Format a sorted sparse array as 934 comma-prefixed tallies, encoding zero runs as markers."""

    def get_previous_species(index: Column) -> Column:
        return coalesce(
            get(sorted_counts, index - 1)["species_no"], lit(SPECIES_POSITIONS[0] - 1)
        )

    def encode_zeros(count: Column) -> Column:
        markers = repeat(lit(_ZERO_RUN_MARKER), (count / _ZEROS_PER_MARKER).cast("int"))
        return concat(markers, repeat(lit(",0"), count % _ZEROS_PER_MARKER))

    def format_padded_entry(entry: Column, index: Column) -> Column:
        gap_size = entry["species_no"] - get_previous_species(index) - 1
        return concat(encode_zeros(gap_size), lit(","), _sanitize_field(entry["tally"]))

    trailing_zeros = encode_zeros(
        SPECIES_POSITIONS[-1] - get_previous_species(size(sorted_counts))
    )
    return concat_ws("", transform(sorted_counts, format_padded_entry), trailing_zeros)
