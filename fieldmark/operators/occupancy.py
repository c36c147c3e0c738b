"""Single-season occupancy models (MacKenzie et al., 2002) for all species, fitted by EM.

"Absent" on a checklist can mean that the species was present but undetected. Repeat visits to one
site in one year, a *unit*, allow occupancy and detection probabilities to be estimated separately.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, isnotnull, when

from fieldmark.frames import collect_bounded, named_struct, with_columns_evaluated_once
from fieldmark.functions.values import is_missing, parse_int
from fieldmark.operators.species import ALL_CHECKLISTS, aggregate_tallies
from fieldmark.sources.scratch import materialize

ITERATIONS = 20

# Reaching this many distinct visit counts would require two trillion checklists.
MAX_VISIT_COUNTS = 2_000_000

_SCHEMA = "species_no int, units bigint, detected_units bigint, occupancy double, detection double"


def fit_occupancy(checklists: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Estimate ``occupancy`` and ``detection`` for each species detected at least once.

    The model treats units with the same visit count and no detections identically. A single scan
    therefore reduces the data to a small histogram per species, and all iterations run on those.
    """
    histograms = materialize(_visit_histograms(checklists))
    is_baseline = col("species_no") == ALL_CHECKLISTS
    baseline_rows = collect_bounded(
        histograms.filter(is_baseline).select("visits", "silent"),
        MAX_VISIT_COUNTS,
        "visit histogram",
    )
    baseline_histogram = np.array(baseline_rows, np.int64).reshape(-1, 2)

    def fit(histogram: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            [_fit_species(histogram, baseline_histogram, iterations)]
        )

    return (
        histograms.filter(~is_baseline)
        .repartition(
            checklists.sparkSession.sparkContext.defaultParallelism, "species_no"
        )
        .groupBy("species_no")
        .applyInArrow(fit, _SCHEMA)
        .filter(col("detected_units") > 0)
    )


def _visit_histograms(checklists: DataFrame) -> DataFrame:
    """Count ``silent`` units, ``detected`` units and ``detections`` per species and visit count.

    The ``ALL_CHECKLISTS`` baseline counts every unit as ``silent`` (no detections). Each species
    stores only its delta from that baseline, for the units that list it.
    """
    valid_checklists = with_columns_evaluated_once(
        checklists.filter(~is_missing("loc_id")), obs_year=parse_int("obs_year")
    ).filter(isnotnull("obs_year"))
    detected = (col("present") > 0).cast("int")
    observed_counts = named_struct(
        visits=col("labeled"),
        silent=1 - detected,
        detected=detected,
        detections=col("present"),
    )
    baseline_correction = named_struct(
        visits=when(col("species_no") != ALL_CHECKLISTS, col("checklists")),
        silent=-1,
        detected=0,
        detections=0,
    )
    return (
        aggregate_tallies(valid_checklists, ["loc_id", "obs_year"])
        .select("species_no", inline(array(observed_counts, baseline_correction)))
        .filter(col("visits") > 0)
        .groupBy("species_no", "visits")
        .agg(
            *(F.sum(name).alias(name) for name in ("silent", "detected", "detections"))
        )
    )


def _fit_species(
    histogram: pa.Table, baseline_histogram: np.ndarray, iterations: int
) -> dict:
    columns = {name: histogram[name].to_numpy() for name in histogram.column_names}
    visits, bins = np.unique(
        np.r_[baseline_histogram[:, 0], columns["visits"]], return_inverse=True
    )
    undetected_units = np.bincount(
        bins, np.r_[baseline_histogram[:, 1], columns["silent"]]
    )
    detected_units = columns["detected"].sum()
    detections = columns["detections"].sum()
    detected_visits = columns["detected"] @ columns["visits"]
    total_units = detected_units + int(undetected_units.sum())

    occupancy = detection = 0.5
    for _ in range(iterations if detected_units else 0):
        miss_probability = occupancy * (1 - detection) ** visits
        posterior = np.divide(
            miss_probability,
            miss_probability + (1 - occupancy),
            out=np.zeros_like(miss_probability),
            where=miss_probability > 0,
        )
        expected_occupied = undetected_units * posterior
        occupancy = (detected_units + expected_occupied.sum()) / total_units
        detection = detections / (detected_visits + expected_occupied @ visits)
    return {
        "species_no": columns["species_no"][0],
        "units": total_units,
        "detected_units": detected_units,
        "occupancy": occupancy,
        "detection": detection,
    }
