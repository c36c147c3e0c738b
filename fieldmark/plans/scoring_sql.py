"""DuckDB reference queries for the jobs in ``scoring``."""

from fieldmark.plans.shared_sql import (
    RESULTS,
    fill_missing,
    line_pairs_cte,
    try_double,
    safe_divide,
    int_in_range,
    wide_line_ctes,
)

_ACCURACY = f"{safe_divide('correct', 'total')} AS accuracy"
_MILLIONTHS = "(2000000 * correct + total) // nullif(2 * total, 0)"
_REPORT = f"""
    printf('Accuracy= %d.%06d', {_MILLIONTHS} // 1000000, {_MILLIONTHS} % 1000000) AS report"""
_COUNTS = "count(truth) AS total, count(*) FILTER (value = truth) AS correct"

SCORES_BY_POSITION = f"""
WITH {RESULTS}, {line_pairs_cte('place')},
judged AS (
    SELECT file_name, coalesce(arg_min(fault, place), 'ok') AS status,
           min(place) FILTER (fault IS NOT NULL) AS fault_line_no,
           CASE WHEN count(fault) = 0 THEN count(place) END AS total,
           CASE WHEN count(fault) = 0 THEN count(*) FILTER (is_correct) END AS correct
    FROM files LEFT JOIN pairs USING (file_name) GROUP BY file_name)
SELECT *, {_ACCURACY}, {_REPORT} FROM judged
"""

_PROBLEM_IDS = """
problem_ids AS (
    SELECT file_name, sampling_event_id, coalesce(entries, 0) AS result_entries,
           coalesce(truth_entries, 0) AS truth_entries
    FROM said FULL JOIN (SELECT * FROM files JOIN seen ON true) USING (file_name, sampling_event_id)
    WHERE entries IS DISTINCT FROM 1 OR truth_entries IS DISTINCT FROM 1)"""

SCORES_BY_ID = f"""
WITH {RESULTS}, {_PROBLEM_IDS},
counted AS (
    SELECT file_name, {_COUNTS} FROM files LEFT JOIN matched USING (file_name) GROUP BY file_name)
SELECT file_name,
       (SELECT count(*) FROM body b
        WHERE side = 'result' AND b.file_name = c.file_name AND len(f) <> 2) AS malformed_lines,
       (SELECT count(*) FROM problem_ids p WHERE p.file_name = c.file_name) AS skipped_ids,
       total, correct, {_ACCURACY}, {_REPORT}
FROM counted c
"""

MATCHED_IDS = f"WITH {RESULTS} SELECT * FROM matched"

MATCHED_ACCURACY = f"""
WITH {RESULTS} SELECT file_name, {_COUNTS}, {_ACCURACY} FROM matched GROUP BY file_name
"""

MALFORMED_LINES = f"""
WITH {RESULTS}
SELECT side, file_name, line_no, len(f)::INT AS field_count, line FROM body WHERE len(f) <> 2
"""

MISMATCHED_IDS = f"""
WITH {RESULTS}, {_PROBLEM_IDS}
SELECT *, CASE WHEN result_entries = 0 THEN 'missing' WHEN truth_entries = 0 THEN 'unknown'
               ELSE 'repeated' END AS problem
FROM problem_ids
"""

CONFUSION = f"""
WITH {RESULTS},
outcomes AS (
    SELECT file_name,
           count(*) FILTER (value = '1' AND truth = '1') AS true_pos,
           count(*) FILTER (value = '1' AND truth = '0') AS false_pos,
           count(*) FILTER (value = '0' AND truth = '1') AS false_neg,
           count(*) FILTER (value = '0' AND truth = '0') AS true_neg,
           count(truth) - true_pos - false_pos - false_neg - true_neg AS unreadable,
           {safe_divide('true_pos', 'true_pos + false_pos')} AS precision,
           {safe_divide('true_pos', 'true_pos + false_neg')} AS recall,
           {safe_divide('2 * true_pos', '2 * true_pos + false_pos + false_neg')} AS f1
    FROM files LEFT JOIN matched USING (file_name) GROUP BY file_name)
SELECT *, CASE WHEN f1 IS NOT NULL THEN rank() OVER (ORDER BY f1 DESC NULLS LAST) END::INT AS place
FROM outcomes
"""

VOTED_RESULTS = f"""
WITH {RESULTS},
ballots AS (
    SELECT sampling_event_id,
           CASE WHEN entries = 1 THEN CASE value WHEN '1' THEN 1 WHEN '0' THEN 0 END END AS vote
    FROM said)
SELECT sampling_event_id, count(vote) AS votes, coalesce(avg(vote), 0) AS mean_vote,
       (mean_vote >= 0.5)::INT AS prediction
FROM ballots GROUP BY sampling_event_id
"""

FILE_COMPARISONS = f"""
WITH {RESULTS}
SELECT a.file_name AS file_a, b.file_name AS file_b, count(*) AS shared,
       count(*) FILTER (a.value = b.value) AS same_value,
       count(*) FILTER (a.value = a.truth AND b.value <> b.truth) AS only_a,
       count(*) FILTER (a.value <> a.truth AND b.value = b.truth) AS only_b,
       {safe_divide('(only_a - only_b) ** 2', 'only_a + only_b')} AS mcnemar
FROM matched a
JOIN matched b ON a.sampling_event_id = b.sampling_event_id AND a.file_name < b.file_name
GROUP BY file_a, file_b
"""

STATE_MONTH_ACCURACY = f"""
WITH {RESULTS}, {wide_line_ctes('unlabeled')},
events AS (
    SELECT sampling_event_id, f[10] AS state, f[6] AS month_text FROM unlabeled_records
    QUALIFY row_number() OVER (PARTITION BY sampling_event_id ORDER BY file_name, line_no) = 1)
SELECT file_name, {fill_missing('state', '?')} AS state_province,
       coalesce({int_in_range(try_double('month_text'), 1, 12)}, 0) AS obs_month, {_COUNTS}, {_ACCURACY}
FROM matched LEFT JOIN events USING (sampling_event_id)
GROUP BY file_name, state_province, obs_month
"""
