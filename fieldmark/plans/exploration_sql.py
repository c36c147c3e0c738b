"""DuckDB reference queries for the ``exploration`` jobs."""

from fieldmark.layout import FEATURES
from fieldmark.plans.shared_sql import (
    BUCKET,
    CHECKLISTS,
    DICTIONARY,
    LABELED,
    count,
    is_missing,
    try_double,
    safe_divide,
    int_in_range,
    wide_line_ctes,
)

_TALLIES = f"""
tallies AS (
    SELECT delivery_id, e.species_no, e.tally, {count('e.tally')} AS n
    FROM (SELECT delivery_id, unnest(species_counts) AS e FROM checklists))"""


def _located_cte(relation: str) -> str:
    return f"""
located AS (
    SELECT *, {try_double('latitude')} AS lat, {try_double('longitude')} AS lon,
           {int_in_range(try_double('obs_month'), 1, 12)} AS month_no
    FROM {relation} WHERE abs(lat) <= 90 AND abs(lon) <= 180 AND month_no IS NOT NULL)"""


PREVALENCE = f"""
WITH {_TALLIES}, {DICTIONARY},
counted AS (
    SELECT no::INT AS species_no, count(*) FILTER (n > 0) AS present,
           (SELECT count(*) FROM checklists) - count(delivery_id) + count(*) FILTER (n <= 0)
               AS absent,
           count(*) FILTER (tally = 'X') AS uncounted,
           count(delivery_id) FILTER (n IS NULL AND tally IS DISTINCT FROM 'X') AS unreadable,
           coalesce(sum(n) FILTER (n > 0), 0)::BIGINT AS individuals
    FROM range(19, 953) species(no) LEFT JOIN tallies ON species_no = no GROUP BY no)
SELECT species_no, name AS species_name, present, absent, uncounted, unreadable, individuals,
       {safe_divide('greatest(present, absent)', 'present + absent')} AS majority_accuracy
FROM counted LEFT JOIN dictionary ON field_no = species_no
"""

PRESENCE_GRID = f"""
WITH {_TALLIES}, {_located_cte('checklists')},
cells AS (
    SELECT delivery_id, floor(lat)::INT AS cell_lat, floor(lon)::INT AS cell_lon, month_no,
           count(*) OVER (PARTITION BY cell_lat, cell_lon, month_no) AS checklists_there
    FROM located)
SELECT species_no, cell_lat, cell_lon, month_no AS obs_month,
       checklists_there - count(*) FILTER (n IS NULL) AS labeled,
       count(*) FILTER (n > 0) AS present, present / labeled AS reporting_rate
FROM cells JOIN tallies USING (delivery_id)
GROUP BY species_no, cell_lat, cell_lon, month_no, checklists_there HAVING present > 0
"""

COOCCURRENCE = f"""
WITH {_TALLIES},
present AS (
    SELECT *, count(*) OVER (PARTITION BY species_no) AS reports FROM tallies WHERE n > 0)
SELECT a.species_no AS species_a, b.species_no AS species_b, count(*) AS together,
       a.reports AS present_a, b.reports AS present_b,
       together / (a.reports + b.reports - together) AS jaccard,
       together * (SELECT count(*) FROM checklists) / (a.reports * b.reports) AS lift
FROM present a JOIN present b ON a.delivery_id = b.delivery_id AND a.species_no < b.species_no
GROUP BY a.species_no, b.species_no, a.reports, b.reports HAVING together >= 5
"""

FEATURE_PROFILE = f"""
WITH {CHECKLISTS},
cells AS (
    SELECT *, {is_missing('text')} AS is_missing, {try_double('text')} AS value
    FROM (SELECT label, unnest({list(FEATURES)}) AS feature, unnest(texts) AS text
          FROM parsed WHERE label IS NOT NULL))
SELECT feature, label, count(*) FILTER (is_missing) AS missing,
       count(*) FILTER (NOT is_missing AND value IS NULL) AS junk, count(value) AS numbers,
       count(*) FILTER (value = 0) AS zeros, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean_value, stddev_pop(value) AS std_value
FROM cells GROUP BY ALL
"""

CORRELATIONS = f"""
WITH {CHECKLISTS},
slot_pairs AS (SELECT a, unnest(range(a + 1, 17)) AS b FROM range(17) slots(a)),
points AS (
    SELECT a, b, list_append(v, label)[a + 1] AS x, list_append(v, label)[b + 1] AS y
    FROM slot_pairs LEFT JOIN examples ON true)
SELECT a::INT AS slot_a, b::INT AS slot_b, count(y) AS examples,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) END AS correlation
FROM points GROUP BY a, b
"""

DRIFT = f"""
WITH {LABELED}, {wide_line_ctes('unlabeled')},
cells AS (
    SELECT is_new, unnest(range(16)) AS slot, unnest(v) AS value,
           unnest([{is_missing('t')} FOR t IN texts]) AS is_missing
    FROM (SELECT false AS is_new, v, texts FROM line_examples
          UNION ALL SELECT true, v, texts FROM unlabeled_parsed WHERE junk IS NULL)),
shares AS (
    SELECT *,
           {safe_divide('sum(is_new::INT) OVER up_to', 'sum(is_new::INT) OVER whole')} AS new_share,
           {safe_divide('sum(1 - is_new::INT) OVER up_to', 'sum(1 - is_new::INT) OVER whole')}
               AS old_share
    FROM cells
    WINDOW whole AS (PARTITION BY slot), up_to AS (PARTITION BY slot ORDER BY value))
SELECT slot::INT AS feature_slot, count(*) FILTER (NOT is_new) AS old_rows,
       count(*) FILTER (is_new) AS new_rows,
       count(*) FILTER (NOT is_new AND is_missing) AS old_missing,
       count(*) FILTER (is_new AND is_missing) AS new_missing,
       max(abs(old_share - new_share)) AS max_gap
FROM range(16) slots(slot) LEFT JOIN shares USING (slot) GROUP BY slot
"""

SITE_HISTORY = f"""
WITH {CHECKLISTS},
history AS (
    SELECT delivery_id, label, count(*) OVER recent AS prior_rows,
           count(*) FILTER (label = 1) OVER recent AS prior_present,
           obs_date - max(obs_date) FILTER (label = 1) OVER earlier AS days_since
    FROM examples WHERE obs_date IS NOT NULL AND NOT {is_missing('loc_id')}
    WINDOW recent AS (PARTITION BY loc_id ORDER BY obs_date
                      RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING),
           earlier AS (PARTITION BY loc_id ORDER BY obs_date
                       RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING))
SELECT delivery_id, label, prior_rows, prior_present,
       (prior_rows > 0 AND 2 * prior_present >= prior_rows)::INT AS prediction,
       days_since::INT AS days_since_present
FROM history
"""

NEARBY_PRESENCE = f"""
WITH {CHECKLISTS}, {_located_cte('examples')},
places AS MATERIALIZED (
    SELECT delivery_id, label, month_no, radians(lat) AS y, radians(lon) AS x,
           {BUCKET} >= 80 AS is_test
    FROM located),
near AS (
    SELECT a.delivery_id, b.label AS neighbor_label
    FROM places a JOIN places b ON a.month_no = b.month_no AND a.is_test AND NOT b.is_test
    WHERE 2 * 6371 * asin(least(1, sqrt(
        sin((a.y - b.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ** 2))) <= 25)
SELECT delivery_id, label, count(neighbor_label) AS neighbors,
       count(*) FILTER (neighbor_label = 1) AS neighbors_present,
       (neighbors > 0 AND 2 * neighbors_present >= neighbors)::INT AS prediction
FROM places LEFT JOIN near USING (delivery_id) WHERE is_test GROUP BY delivery_id, label
"""
