"""Record layout of a wide checklist line: comma-separated, unquoted, zero-indexed fields."""

EVENT_ID = "sampling_event_id"

# Field 0 of a header line.
HEADER_TOKEN = "SAMPLING_EVENT_ID"

# Sentinel values for "unknown" and "observed but not counted".
UNKNOWN = "?"
PRESENT_UNCOUNTED = "X"

RECORD_WIDTH = 1657

# Fields 0 to 18, which describe the sampling event.
EVENT_COLUMNS = (
    "sampling_event_id",
    "loc_id",
    "latitude",
    "longitude",
    "obs_year",
    "obs_month",
    "obs_day",
    "obs_time",
    "country",
    "state_province",
    "county",
    "count_type",
    "effort_hrs",
    "effort_distance_km",
    "effort_area_ha",
    "observer_id",
    "number_observers",
    "group_id",
    "primary_checklist_flag",
)

# One count field per species. A species is identified by its field position.
SPECIES_POSITIONS = range(19, 953)
DEFAULT_SPECIES = 26

# Start position of each covariate block. Each block begins by repeating the event id and site id.
BLOCK_STARTS = {"core": 953, "extended": 1016}

# Field position of each model feature, in feature vector order.
FEATURE_FIELDS = {
    "latitude": 2,
    "longitude": 3,
    "obs_month": 5,
    "obs_day": 6,
    "effort_hrs": 12,
    "effort_distance_km": 13,
    "effort_area_ha": 14,
    "number_observers": 16,
    "pop00_sqmi": 955,
    "bcr": 960,
    "omernik_l3_ecoregion": 962,
    "caus_temp_avg": 963,
    "caus_temp_min": 964,
    "caus_temp_max": 965,
    "caus_prec": 966,
    "caus_snow": 967,
}
FEATURES = tuple(FEATURE_FIELDS)
FEATURE_INDEX = {name: index for index, name in enumerate(FEATURES)}

# Features that the decision tree treats as categorical, with their arity (largest code plus one).
CATEGORY_ARITY = {
    "obs_month": 13,
    "obs_day": 367,
    "bcr": 38,
    "omernik_l3_ecoregion": 121,
}

MONTHS = range(1, 13)
REGIONS = range(1, 38)

CLIMATE_FEATURES = tuple(name for name in FEATURES if name.startswith("caus_"))
COVER_YEARS = (2001, 2006, 2011)
COVER_CLASSES = 16

# Inclusive field ranges that make up a site row, in column order: id and coordinates, core
# covariates, district, land cover, four monthly climate series, and snow before and after the
# months that have no snow field in the source files.
SITE_FIELD_RANGES = (
    (1, 3),
    (955, 962),
    (1018, 1018),
    (968, 1015),
    (1019, 1030),
    (1032, 1043),
    (1045, 1056),
    (1058, 1069),
    (1071, 1074),
    (1075, 1077),
)
SNOWLESS_MONTHS = range(5, 10)


def check_species(species: int) -> int:
    """Return ``species`` if it is a valid species position, otherwise raise ``ValueError``."""
    if not isinstance(species, int) or species not in SPECIES_POSITIONS:
        raise ValueError(
            f"The species position must be from {SPECIES_POSITIONS[0]} to {SPECIES_POSITIONS[-1]}, not {species!r}"
        )
    return species
