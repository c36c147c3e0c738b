"""DuckDB reference queries for the jobs in ``steps``."""

from fieldmark.plans.scoring_sql import SCORES_BY_ID
from fieldmark.plans.shared_sql import (
    BUCKET,
    CHECKLISTS,
    FEATURE_COLUMNS,
    FOLD,
    LABELED,
    RESULTS,
    SUBSET,
    VOTED_EXAMPLES,
    VOTED_ROWS,
    fill_missing,
    try_double,
    int_in_range,
)

_LABELED_RECORDS = f"""{LABELED},
tallied AS (
    SELECT *, coalesce(f[27], '') AS tally FROM labeled_parsed WHERE tally NOT IN ('?', 'X'))"""

LINES_WITHOUT_HEADERS = f"""
WITH {LABELED} SELECT file_name, line_no, sampling_event_id FROM labeled_split WHERE NOT is_header
"""

LABELED_RECORDS = f"""
WITH {_LABELED_RECORDS} SELECT file_name, line_no, sampling_event_id, tally FROM tallied
"""

FEATURE_TEXTS = f"""
WITH {_LABELED_RECORDS}
SELECT file_name, line_no, tally, {FEATURE_COLUMNS}
FROM (SELECT file_name, line_no, tally, [coalesce(t, '') FOR t IN texts] AS v FROM tallied)
"""

PRESENCE_LABELS = (
    f"WITH {_LABELED_RECORDS} SELECT file_name, line_no, tally, label FROM tallied"
)

IMPUTED_TEXTS = f"""
WITH {CHECKLISTS}
SELECT delivery_id, {FEATURE_COLUMNS}
FROM (SELECT delivery_id, [{fill_missing('t', '0')} FOR t IN texts] AS v FROM gathered)
"""

FEATURE_VALUES = f"""
WITH {CHECKLISTS},
imputed AS (SELECT delivery_id, [{fill_missing('t', '0')} FOR t IN texts] AS texts FROM gathered)
SELECT delivery_id, {FEATURE_COLUMNS}
FROM (SELECT delivery_id, [{try_double('t')} FOR t IN texts] AS v FROM imputed)
"""

FEED_EXAMPLES = f"""
WITH {CHECKLISTS} SELECT delivery_id, sampling_event_id, label, {FEATURE_COLUMNS} FROM examples
"""

VECTOR_SLOTS = f"""
WITH {CHECKLISTS}
SELECT delivery_id, label, {', '.join(f'v[{index + 1}] AS slot_{index}' for index in range(16))}
FROM examples
"""

CATEGORY_CODES = f"""
WITH {CHECKLISTS}
SELECT delivery_id, coalesce({int_in_range('v[3]', 0, 12)}, 0) AS obs_month,
       coalesce({int_in_range('v[4]', 0, 366)}, 0) AS obs_day, coalesce({int_in_range('v[10]', 0, 37)}, 0) AS bcr,
       coalesce({int_in_range('v[11]', 0, 120)}, 0) AS omernik_l3_ecoregion
FROM examples
"""

SPLIT_BUCKETS = f"""
WITH {CHECKLISTS} SELECT delivery_id, {BUCKET} AS bucket, {SUBSET} AS subset FROM examples
"""

TRAINING_FOLDS = f"""
WITH {CHECKLISTS} SELECT delivery_id, {FOLD} AS fold FROM examples WHERE fold IS NOT NULL
"""

MEMBER_FIT_ROWS = f"""
SELECT model, delivery_id, fold
FROM ({TRAINING_FOLDS})
JOIN (VALUES ('tree', 0), ('forest', 1), ('boosted', 2), ('logistic', 3)) members(model, spare)
    ON fold <> spare
"""

MEAN_VOTES = (
    f"WITH RECURSIVE {VOTED_ROWS} SELECT delivery_id, votes / 4 AS mean_vote FROM voted"
)

ENSEMBLE_VOTES = f"""
WITH RECURSIVE {VOTED_ROWS}
SELECT delivery_id, tree_vote, forest_vote, boosted_vote, logistic_vote, prediction FROM voted
"""

HOLDOUT_ACCURACY = f"""
WITH RECURSIVE {VOTED_EXAMPLES}
SELECT model, count(label) AS test_rows, count(*) FILTER (label = 1) AS test_present,
       count(*) FILTER (said = label) AS correct, correct / nullif(test_rows, 0) AS accuracy
FROM unnest(['tree', 'forest', 'boosted', 'logistic', 'ensemble']) models(model)
LEFT JOIN (SELECT * FROM by_model WHERE {BUCKET} >= 80) USING (model) GROUP BY model
"""

REPORT_LINES = f"""
SELECT 'model' AS subject, model AS name, 'Accuracy = ' || accuracy AS report
FROM ({HOLDOUT_ACCURACY})
UNION ALL SELECT 'file', file_name, report FROM ({SCORES_BY_ID})
"""

STRIPPED_LINES = f"""
WITH {RESULTS} SELECT file_name, line_no, bare AS line FROM stripped WHERE side = 'result'
"""

RESULT_FIELDS = f"""
WITH {RESULTS}
SELECT file_name, line_no, (generate_subscripts(f, 1) - 1)::INT AS field_no, unnest(f) AS value
FROM stripped WHERE side = 'result'
"""
