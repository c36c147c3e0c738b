"""Test approximate and iterative jobs against brute-force references."""

from collections import defaultdict

import numpy as np
import pytest

from fieldmark.models.habitats import cluster_sites
from fieldmark.plans import exploration, shared_sql, training
from tests.builders import (
    make_checklist,
    append_table_file,
    create_input_df,
    read_arrow_table,
)
from tests.comparing import assert_same_rows, load_parsed_checklists, run_sql


def compute_reference_occupancy(units: list[tuple[int, int]]) -> tuple[float, float]:
    occupancy = detection = 0.5
    for _ in range(20):
        miss_probs = [occupancy * (1 - detection) ** visits for visits, _ in units]
        posteriors = [
            1 if k else p and p / (p + 1 - occupancy)
            for p, (_, k) in zip(miss_probs, units)
        ]
        occupancy = sum(posteriors) / len(units)
        detection = sum(k for _, k in units) / sum(
            z * n for z, (n, _) in zip(posteriors, units)
        )
    return occupancy, detection


def test_occupancy_matches_per_unit_reference_fit(spark, tmp_path):
    rng = np.random.default_rng(2)
    tallies = {
        20: ["2", "0", "X", "-1", None],
        21: ["1"],
        22: ["X", "0"],
        23: ["1", *"0" * 60],
    }
    rows = [
        make_checklist(
            i,
            {
                s: rng.choice(tallies[s])
                for s in tallies
                if s == 21 or rng.random() < 0.6
            },
            loc_id=rng.choice(["hot", "hot", f"L{rng.integers(300)}", " ? "]),
            obs_year=rng.choice(["2012", "2012.0", "2013", "?"]),
        )
        for i in range(3000)
    ]
    expected = []
    for species in (20, 21, 23):
        detection_histories = defaultdict(list)
        for row in rows:
            tally = {e["species_no"]: e["tally"] for e in row["species_counts"]}.get(
                species, "0"
            )
            if "?" not in row["loc_id"] + row["obs_year"] and tally not in ("X", None):
                detection_histories[row["loc_id"], float(row["obs_year"])].append(
                    int(tally) > 0
                )
        units = [(len(visits), sum(visits)) for visits in detection_histories.values()]
        num_detected = sum(k > 0 for _, k in units)
        expected.append(
            (species, len(units), num_detected, *compute_reference_occupancy(units))
        )

    append_table_file(
        tmp_path, "checklists", create_input_df(spark, "checklists", rows).toArrow()
    )
    result_df = training.fit_occupancy(spark, tmp_path)
    assert_same_rows(
        result_df.toArrow().to_pylist(),
        [dict(zip(result_df.columns, row)) for row in expected],
    )


def test_species_reach_estimate_is_within_tolerance(spark, awkward_tables):
    reference_sql = f"""
        WITH {shared_sql.CHECKLISTS}
        SELECT e.species_no, coalesce(year_no, 0), count(*),
               count(DISTINCT loc_id) FILTER (NOT {shared_sql.is_missing("loc_id")}),
               count(DISTINCT observer_id) FILTER (NOT {shared_sql.is_missing("observer_id")})
        FROM (SELECT *, unnest(species_counts) AS e FROM parsed WHERE obs_date IS NOT NULL)
        WHERE {shared_sql.count("e.tally")} > 0
        GROUP BY e.species_no, ROLLUP (year_no) ORDER BY 1, 2"""
    expected = run_sql(reference_sql, awkward_tables).to_pandas().to_numpy()
    actual = np.array(
        sorted(exploration.species_reach_estimate(spark, awkward_tables).collect())
    )
    assert actual[:, :3].tolist() == expected[:, :3].tolist()
    assert actual[:, 3:] == pytest.approx(expected[:, 3:], rel=0.03, abs=1)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, awkward_tables):
    features = np.stack(load_parsed_checklists(awkward_tables).v)
    edges = exploration.feature_quantiles(spark, awkward_tables).collect()
    assert (
        len({(edge.feature_slot, edge.edge_no) for edge in edges})
        == len(edges)
        == 16 * 31
    )
    for slot, edge_no, num_examples, value in edges:
        values = features[:, slot]
        rank = num_examples * edge_no / 32
        tolerance = num_examples / 1000 + 1
        assert num_examples == len(values)
        assert value in values
        assert (
            (values < value).sum() - tolerance
            <= rank
            <= (values <= value).sum() + tolerance
        )


def test_habitat_clusters_are_compact_around_centroids(spark, medium_tables):
    actual = training.cluster_habitats(spark, medium_tables).toPandas()
    sites = read_arrow_table(medium_tables, "site_covariates").to_pylist()
    cover_by_site = {site["loc_id"]: site["cover_2011"] for site in sites}
    covers = np.array([cover_by_site[site] for site in actual.loc_id], float)
    centroids = np.array(
        [covers[actual.habitat == habitat].mean(axis=0) for habitat in range(8)]
    )
    squared_distances = ((covers[:, None] - centroids) ** 2).sum(axis=2)

    assert actual.loc_id.is_unique
    assert actual.squared_distance.to_numpy() == pytest.approx(
        squared_distances[actual.index, actual.habitat]
    )
    assert (squared_distances.argmin(axis=1) == actual.habitat).mean() >= 0.97
    assert (
        actual.squared_distance.sum() <= ((covers - covers.mean(axis=0)) ** 2).sum() / 2
    )


def test_clustering_drops_invalid_cover_vectors_and_handles_few_sites(spark):
    valid_covers = {"a": ["1"] * 16, "b": ["1.0"] * 16, "c": ["2"] * 16}
    invalid_covers = {
        "short": ["1"] * 15,
        "junk": ["x", *["1"] * 15],
        "hole": [None] * 16,
        "none": None,
    }

    def run_clustering(cover_by_site):
        sites = [
            {"loc_id": site, "cover_2011": cover}
            for site, cover in cover_by_site.items()
        ]
        return sorted(
            cluster_sites(
                create_input_df(spark, "site_covariates", sites * 2)
            ).collect()
        )

    a, b, c = run_clustering(valid_covers | invalid_covers)
    assert a.habitat == b.habitat != c.habitat
    assert a.squared_distance == c.squared_distance == 0
    assert run_clustering(invalid_covers) == []
