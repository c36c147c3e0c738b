"""DuckDB reference queries for the ``prediction`` jobs."""

from fieldmark.layout import CLIMATE_FEATURES
from fieldmark.plans.shared_sql import (
    CHECKLISTS,
    LOGISTIC_SCORE,
    MONTH_OR_ZERO,
    VOTED_EXAMPLES,
    VOTED_ROWS,
    fill_missing,
    try_double,
    safe_divide,
    stored_model_ctes,
    wide_line_ctes,
)

TREE_PREDICTIONS = f"""
WITH RECURSIVE {VOTED_ROWS}
SELECT id AS delivery_id, node_id AS leaf_id, steps AS steps_taken, prediction::INT AS prediction
FROM leaves WHERE model_name = 'tree'
"""

FOREST_PREDICTIONS = f"""
WITH RECURSIVE {VOTED_ROWS}
SELECT delivery_id, forest_score AS votes, forest_vote AS prediction FROM voted
"""

BOOSTED_PREDICTIONS = f"""
WITH RECURSIVE {VOTED_ROWS}
SELECT delivery_id, boosted_score AS score, boosted_vote AS prediction FROM voted
"""

_SCORED = f"""{CHECKLISTS},
scored AS (
    SELECT *, 1 / (1 + exp(-score)) AS probability
    FROM (SELECT delivery_id, label, {LOGISTIC_SCORE} AS score FROM usable))"""

LOGISTIC_PREDICTIONS = f"""
WITH {_SCORED}
SELECT delivery_id, score, probability, (score > 0)::INT AS prediction FROM scored
"""

_REQUESTS = """
    SELECT line_no || ' ' || file_name AS id, file_name, line_no, sampling_event_id, v
    FROM unlabeled_parsed WHERE junk IS NULL"""

ENSEMBLE_PREDICTIONS = f"""
WITH RECURSIVE {wide_line_ctes('unlabeled')}, {stored_model_ctes(_REQUESTS)}
SELECT file_name, line_no, sampling_event_id, tree_vote, forest_vote, boosted_vote, logistic_vote,
       votes / 4 AS mean_vote, prediction
FROM voted
"""

_STANDARD_OUTINGS = f"""
    SELECT obs_month || ' ' || loc_id AS id, obs_month, [coalesce({try_double('t')}, 0) FOR t IN [
        latitude, longitude, obs_month::VARCHAR, dayofyear(make_date(2001, obs_month, 15))::VARCHAR,
        '1', '1', '0', '1', pop00_sqmi, bcr, omernik_l3_ecoregion,
        {', '.join(f'{name}_months[obs_month]' for name in CLIMATE_FEATURES)}]] AS v
    FROM (SELECT *, unnest(range(1, 13))::INT AS obs_month
          FROM (SELECT DISTINCT * FROM site_covariates))
    WHERE abs({try_double('latitude')}) <= 90 AND abs({try_double('longitude')}) <= 180"""

RANGE_MAP = f"""
WITH RECURSIVE {stored_model_ctes(_STANDARD_OUTINGS)}
SELECT floor(v[1])::INT AS cell_lat, floor(v[2])::INT AS cell_lon, obs_month, count(*) AS sites,
       count(*) FILTER (prediction = 1) AS present_sites, avg(votes / 4) AS mean_vote
FROM voted GROUP BY ALL
"""

_TIMED_OUTINGS = """
    SELECT minutes || ' ' || delivery_id AS id, minutes, v[1:4] || [minutes / 60] || v[6:16] AS v
    FROM (SELECT delivery_id, v, unnest([15, 30, 60, 120, 240, 480]) AS minutes FROM usable)"""

EFFORT_RESPONSE = f"""
WITH RECURSIVE {CHECKLISTS}, {stored_model_ctes(_TIMED_OUTINGS)}
SELECT minutes, {MONTH_OR_ZERO} AS obs_month, count(*) AS row_count,
       count(*) FILTER (prediction = 1) AS predicted_present, avg(votes / 4) AS mean_vote
FROM voted GROUP BY ALL
"""

# Slot -1 masks no feature and provides the baseline prediction.
_MASKED_FEATURE_EXAMPLES = """
    SELECT lost || ' ' || delivery_id AS id, delivery_id, lost, label, usual[lost + 1] AS was,
           [CASE WHEN slot = lost THEN 0 ELSE usual[slot + 1] END FOR slot IN range(16)] AS v
    FROM (SELECT delivery_id, label, v AS usual, unnest(range(-1, 16)) AS lost FROM examples)"""

MISSING_SENSITIVITY = f"""
WITH RECURSIVE {CHECKLISTS}, {stored_model_ctes(_MASKED_FEATURE_EXAMPLES)},
flips AS (
    SELECT *, max(prediction) FILTER (lost = -1) OVER (PARTITION BY delivery_id) AS usual
    FROM voted)
SELECT slot::INT AS feature_slot, count(*) FILTER (was <> 0) AS changed_rows,
       count(*) FILTER (prediction > usual) AS to_present,
       count(*) FILTER (prediction < usual) AS to_absent,
       count(*) FILTER (prediction = label) AS correct
FROM range(16) slots(slot) LEFT JOIN flips ON lost = slot GROUP BY slot
"""

BOOSTED_CONTRIBUTIONS = f"""
WITH RECURSIVE {VOTED_ROWS},
credits AS (
    SELECT id, parent.feature_slot,
           sum(parent.tree_weight * (child.prediction - parent.prediction)) AS credit
    FROM walk
    JOIN model_nodes parent ON parent.node_id = parent_id
    JOIN model_nodes child ON child.node_id = walk.node_id
    WHERE parent.model_name = 'boosted' GROUP BY ALL),
every_slot AS (
    SELECT id, {MONTH_OR_ZERO} AS obs_month, unnest(range(16))::INT AS feature_slot FROM inputs)
SELECT obs_month, feature_slot, count(*) AS row_count, avg(coalesce(credit, 0)) AS mean_credit,
       avg(abs(coalesce(credit, 0))) AS mean_abs_credit
FROM every_slot LEFT JOIN credits USING (id, feature_slot) GROUP BY ALL
"""

NODE_COVERAGE = f"""
WITH RECURSIVE {VOTED_EXAMPLES}
SELECT node_id, model_name, tree_no, count(label) AS examples,
       count(*) FILTER (label = 1) AS present, avg(label) AS present_share
FROM model_nodes LEFT JOIN walk USING (node_id) LEFT JOIN inputs USING (id) GROUP BY ALL
"""

SEGMENT_ACCURACY = f"""
WITH RECURSIVE {VOTED_EXAMPLES},
segments AS (
    SELECT model, said, label, unnest(['all', 'obs_year', 'bcr', 'count_type']) AS dimension,
           unnest([{fill_missing('t', '?')} FOR t IN ['all', obs_year, bcr, count_type]]) AS segment
    FROM by_model)
SELECT model, dimension, segment, count(*) AS examples, count(*) FILTER (label = 1) AS present,
       count(*) FILTER (said = 1) AS predicted_present, count(*) FILTER (said = label) AS correct,
       avg((said = label)::INT) AS accuracy
FROM segments GROUP BY ALL
"""

VOTE_PATTERNS = f"""
WITH RECURSIVE {VOTED_EXAMPLES}
SELECT tree_vote, forest_vote, boosted_vote, logistic_vote, prediction, count(*) AS examples,
       count(*) FILTER (label = 1) AS present, avg((prediction = label)::INT) AS accuracy
FROM voted GROUP BY ALL
"""

ROC_AUC = f"""
WITH RECURSIVE {VOTED_EXAMPLES},
scores AS (
    SELECT model, label, round(CASE model WHEN 'tree' THEN tree_vote WHEN 'forest' THEN forest_score
        WHEN 'boosted' THEN boosted_score WHEN 'logistic' THEN logistic_score ELSE votes END, 9)
        AS score
    FROM by_model),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY model ORDER BY score)
              + (count(*) OVER (PARTITION BY model, score) - 1) / 2 AS mid_rank
    FROM scores)
SELECT model, count(*) FILTER (label = 1) AS present, count(*) FILTER (label = 0) AS absent,
       {safe_divide('sum(mid_rank * label) - present * (present + 1) / 2', 'present * absent')} AS auc
FROM unnest(['tree', 'forest', 'boosted', 'logistic', 'ensemble']) models(model)
LEFT JOIN ranked USING (model) GROUP BY model
"""

CUTOFF_OUTCOMES = f"""
WITH {_SCORED},
outcomes AS (
    SELECT cutoff::INT AS cutoff_percent,
           count(*) FILTER (probability > cutoff / 100 AND label = 1) AS true_pos,
           count(*) FILTER (probability > cutoff / 100 AND label = 0) AS false_pos,
           count(*) FILTER (probability <= cutoff / 100 AND label = 1) AS false_neg,
           count(*) FILTER (probability <= cutoff / 100 AND label = 0) AS true_neg
    FROM range(1, 100) cutoffs(cutoff) LEFT JOIN scored ON true GROUP BY cutoff)
SELECT *, {safe_divide('true_pos', 'true_pos + false_pos')} AS precision,
       {safe_divide('true_pos', 'true_pos + false_neg')} AS recall,
       {safe_divide('true_pos + true_neg', 'true_pos + true_neg + false_pos + false_neg')} AS accuracy,
       row_number() OVER (ORDER BY true_pos + true_neg DESC, cutoff_percent) = 1 AS best
FROM outcomes
"""

CALIBRATION = f"""
WITH {_SCORED},
placed AS (
    SELECT *, row_number() OVER (ORDER BY round(score, 9), delivery_id) - 1 AS place,
           count(*) OVER () AS n
    FROM scored WHERE label IS NOT NULL)
SELECT (1 + 10 * place // n)::INT AS decile, count(*) AS examples,
       count(*) FILTER (label = 1) AS present, avg(probability) AS mean_probability,
       avg((probability - label) ** 2) AS brier
FROM placed GROUP BY ALL
"""
