"""DuckDB reference queries for the output of the ``streams`` jobs once all rows are processed."""

from fieldmark.plans.shared_sql import (
    CHECKLISTS,
    FEATURE_COLUMNS,
    FOLD,
    IS_CURRENT,
    LABELED,
    RESULTS,
    SUBSET,
    VOTED_EXAMPLES,
    VOTED_ROWS,
    line_pairs_cte,
    try_double,
    safe_divide,
    int_in_range,
)

_RECEIVED_ON = "make_timestamp(epoch_us(received_at))::DATE"

SPLIT_LINE_EXAMPLES = f"""
WITH {LABELED}
SELECT file_name, line_no, sampling_event_id, label, {SUBSET} AS subset, {FOLD} AS fold,
       {FEATURE_COLUMNS}
FROM line_examples
"""

CHECKLIST_PREDICTIONS = f"""
WITH RECURSIVE {VOTED_ROWS}
SELECT delivery_id, parsed.sampling_event_id, votes, prediction, parsed.label,
       coalesce(parsed.label = 1 AND votes = 0, false) AS unexpected
FROM parsed LEFT JOIN voted USING (delivery_id)
"""

PERIOD_ACCURACY = f"""
WITH RECURSIVE {VOTED_EXAMPLES},
periods AS (
    SELECT date_trunc('week', {_RECEIVED_ON})::DATE - unnest([0, 7, 14, 21]) AS period_start,
           label, prediction
    FROM voted)
SELECT period_start, count(*) AS examples, count(*) FILTER (label = 1) AS present,
       count(*) FILTER (label = prediction) AS correct, avg((label = prediction)::INT) AS accuracy
FROM periods GROUP BY period_start
"""

DAILY_PRESENCE = f"""
WITH {CHECKLISTS}
SELECT obs_date, coalesce({int_in_range(try_double('bcr'), 1, 37)}, 0) AS region, count(*) AS events,
       count(*) FILTER (label = 1) AS present,
       count(*) FILTER ({_RECEIVED_ON} - obs_date > 30) AS late
FROM (SELECT * FROM parsed QUALIFY {IS_CURRENT})
WHERE obs_date IS NOT NULL AND label IS NOT NULL GROUP BY ALL
"""

RUNNING_SCORES = f"""
WITH {RESULTS}, {line_pairs_cte('line_no')}
SELECT file_name, count(*) FILTER (fault = 'field_count') AS field_faults,
       count(*) FILTER (fault = 'id_mismatch') AS id_faults,
       count(*) FILTER (fault IS NULL) AS total,
       count(*) FILTER (fault IS NULL AND is_correct) AS correct,
       {safe_divide('correct', 'total')} AS accuracy
FROM pairs GROUP BY file_name
"""
