"""DuckDB reference queries for the ``preparation`` jobs."""

from fieldmark.layout import CLIMATE_FEATURES, EVENT_COLUMNS
from fieldmark.plans.shared_sql import (
    CHECKLISTS,
    DICTIONARY,
    FEATURE_COLUMNS,
    FOLD,
    IS_CURRENT,
    LABELED,
    SUBSET,
    count,
    is_missing,
    try_double,
    trimmed,
    int_in_range,
)

LABELED_EXAMPLES = f"""
WITH {LABELED}
SELECT file_name, line_no, sampling_event_id, label, {FEATURE_COLUMNS} FROM line_examples
"""

BROKEN_LINES = f"""
WITH {LABELED},
faults AS (
    SELECT *, CASE WHEN len(f) < 27 THEN 'short' WHEN label IS NULL THEN 'bad_target'
                   WHEN junk IS NOT NULL THEN 'bad_feature' END AS reason,
           CASE reason WHEN 'bad_target' THEN 26 WHEN 'bad_feature' THEN
               [2, 3, 5, 6, 12, 13, 14, 16, 955, 960, 962, 963, 964, 965, 966, 967][junk]
           END AS field_no
    FROM labeled_parsed WHERE len(f) < 27 OR f[27] NOT IN ('?', 'X'))
SELECT file_name, line_no, reason, field_no, f[field_no + 1] AS raw_value
FROM faults WHERE reason IS NOT NULL
UNION ALL SELECT file_name, line_no, 'blank', NULL, NULL FROM labeled_split WHERE is_blank
"""

FILE_AUDIT = f"""
WITH {LABELED},
of_records AS (
    SELECT file_name, line_no, f[27] AS tally, len(f) AS width,
           CASE WHEN junk IS NULL THEN label END AS label,
           count(*) OVER (PARTITION BY sampling_event_id) AS copies
    FROM labeled_parsed)
SELECT file_name, count(*) AS line_count, count(*) FILTER (is_header) AS headers,
       count(*) FILTER (tally IN ('?', 'X')) AS unlabeled,
       count(*) FILTER (label = 1) AS present, count(*) FILTER (label = 0) AS absent,
       line_count - headers - unlabeled - present - absent AS broken,
       count(*) FILTER (width <> 1657) AS off_width, count(*) FILTER (copies > 1) AS repeated_ids
FROM labeled_split LEFT JOIN of_records USING (file_name, line_no) GROUP BY file_name
"""

_CELLS = """
cells AS (
    SELECT field_no, text, count(*) AS n
    FROM (SELECT generate_subscripts(f, 1) - 1 AS field_no, unnest(f) AS text FROM labeled_records)
    GROUP BY ALL)"""

TYPE_FAILURES = f"""
WITH {LABELED}, {DICTIONARY}, {_CELLS}
SELECT field_no, name AS declared_name, sum(n)::BIGINT AS failures,
       count(DISTINCT {trimmed('text')}) AS distinct_values,
       min({trimmed('text')}) AS smallest_value
FROM dictionary JOIN cells USING (field_no)
WHERE NOT {is_missing('text')} AND CASE declared
    WHEN 'string' THEN false
    WHEN 'continuous' THEN {try_double('text')} IS NULL
    ELSE NOT list_contains(allowed, {trimmed('text')}) END
GROUP BY ALL
"""

TYPED_COLUMNS = f"""
WITH {LABELED}, {DICTIONARY}, {_CELLS},
typed AS (
    SELECT field_no, row_number() OVER (PARTITION BY name ORDER BY field_no) AS occurrence,
           CASE occurrence WHEN 1 THEN name ELSE name || '_' || occurrence END AS column_name,
           CASE WHEN declared = 'continuous' THEN 'double'
                WHEN list_count([{int_in_range(try_double('c'))} FOR c IN allowed]) = len(allowed) THEN 'int'
                ELSE 'string' END AS data_type
    FROM dictionary),
valued AS (
    SELECT *, CASE data_type WHEN 'double' THEN {try_double('text')}
                             WHEN 'int' THEN {int_in_range(try_double('text'))} END AS value,
           value IS NOT NULL OR (data_type = 'string' AND NOT {is_missing('text')}) AS is_filled
    FROM typed LEFT JOIN cells USING (field_no))
SELECT field_no, column_name, data_type, (SELECT count(*) FROM labeled_records) AS row_count,
       coalesce(sum(n) FILTER (is_filled), 0)::BIGINT AS filled,
       min(value) AS min_value, max(value) AS max_value, sum(value * n) / filled AS mean_value
FROM valued GROUP BY field_no, column_name, data_type
"""

MISALIGNED_BLOCKS = f"""
WITH {LABELED},
blocks AS (
    SELECT file_name, line_no, sampling_event_id, f[2] AS loc_id,
           unnest(['core', 'extended']) AS block,
           unnest([f[954], f[1017]]) AS block_event, unnest([f[955], f[1018]]) AS block_site
    FROM labeled_records)
SELECT file_name, line_no, block, sampling_event_id,
       CASE WHEN block_site IS NULL THEN 'cut_off'
            WHEN block_event <> sampling_event_id THEN 'event_id'
            WHEN block_site <> loc_id THEN 'loc_id' END AS problem,
       CASE problem WHEN 'event_id' THEN block_event WHEN 'loc_id' THEN block_site END AS found
FROM blocks WHERE problem IS NOT NULL
"""

CATEGORICAL_RANGES = f"""
WITH {CHECKLISTS},
declared(feature, arity, slot) AS (
    VALUES ('obs_month', 13, 2), ('obs_day', 367, 3), ('bcr', 38, 9),
           ('omernik_l3_ecoregion', 121, 10)),
checked AS (
    SELECT feature, arity, v[slot + 1] AS value,
           value = floor(value) AND value >= 0 AND value < arity AS is_valid
    FROM declared LEFT JOIN examples ON true)
SELECT feature, arity, min(value) AS min_value, max(value) AS max_value,
       count(DISTINCT value) FILTER (is_valid) AS codes_used,
       count(*) FILTER (value = 0) AS zero_rows, count(*) FILTER (NOT is_valid) AS invalid_rows
FROM checked GROUP BY ALL
"""

SPLIT_EXAMPLES = f"""
WITH {CHECKLISTS}
SELECT delivery_id, sampling_event_id, label, {SUBSET} AS subset, {FOLD} AS fold FROM examples
"""

SPECIES_REPORTS = f"""
WITH {LABELED}, {DICTIONARY},
tallies AS (
    SELECT file_name, line_no, sampling_event_id, unnest(f[20:953]) AS tally,
           (generate_subscripts(f[20:953], 1) + 18)::INT AS species_no
    FROM labeled_records)
SELECT file_name, line_no, species_no, name AS species_name, sampling_event_id,
       {count('tally')} AS individuals
FROM tallies LEFT JOIN dictionary ON field_no = species_no
WHERE tally = 'X' OR individuals > 0
"""

_WITH_SITES = """checklists c
    LEFT JOIN (SELECT DISTINCT * FROM site_covariates) s ON c.loc_id = s.loc_id"""

SITE_COVARIATES = f"""
WITH joined AS (
    SELECT delivery_id, s.loc_id IS NOT NULL AS site_found,
           coalesce(nullif({try_double('elev_ned')}, -9999), nullif({try_double('elev_gt')}, -9999))
               AS elevation,
           {int_in_range(try_double('obs_year'))} AS year_no,
           CASE WHEN year_no >= 2011 THEN 2011 WHEN year_no >= 2006 THEN 2006
                WHEN year_no >= 2001 THEN 2001 END AS cover_year,
           CASE cover_year WHEN 2001 THEN cover_2001 WHEN 2006 THEN cover_2006
                           WHEN 2011 THEN cover_2011 END AS cover
    FROM {_WITH_SITES})
SELECT delivery_id, site_found, elevation, cover_year,
       CASE WHEN list_max(shares) IS NOT NULL
            THEN list_position(shares, list_max(shares)) - 1 END AS top_class,
       list_max(shares) AS top_percent
FROM (SELECT *, [{try_double('t')} FOR t IN cover] AS shares FROM joined)
"""

ASSEMBLED_LINE_DIGESTS = rf"""
WITH fields AS (
    SELECT delivery_id, map_from_entries(species_counts) AS listed, flatten([
        [{', '.join(f'c.{name}' for name in EVENT_COLUMNS)}],
        [CASE WHEN map_contains(listed, n::INT) THEN listed[n::INT] ELSE '0' END
         FOR n IN range(19, 953)],
        [c.sampling_event_id, c.loc_id, c.pop00_sqmi, housing_density, housing_percent_vacant,
         elev_gt, elev_ned, c.bcr, bailey_ecoregion, c.omernik_l3_ecoregion],
        [{', '.join(CLIMATE_FEATURES)}],
        [cover_2001[n] FOR n IN range(1, 17)],
        [cover_2006[n] FOR n IN range(1, 17)],
        [cover_2011[n] FOR n IN range(1, 17)]]) AS f
    FROM {_WITH_SITES}),
lines AS (
    SELECT delivery_id, array_to_string(
        [coalesce(regexp_replace(t, '[,\r\n]', '_', 'g'), '?') FOR t IN f], ',') AS line
    FROM fields)
SELECT delivery_id, length(line)::INT AS line_chars, md5(line) AS line_md5 FROM lines
"""

GROUP_SPECIES_LISTS = f"""
WITH members AS (
    SELECT group_id, species_counts, count(*) OVER (PARTITION BY group_id) AS members
    FROM (SELECT * FROM checklists QUALIFY {IS_CURRENT}) WHERE NOT {is_missing('group_id')}),
tallies AS (
    SELECT group_id, members, e.species_no, {count('e.tally')} AS n
    FROM (SELECT *, unnest(species_counts) AS e FROM members))
SELECT group_id, species_no, members, count(*) FILTER (n > 0) AS present_on,
       members - present_on - count(*) FILTER (n IS NULL) AS absent_on, max(n) AS individuals
FROM tallies GROUP BY group_id, species_no, members HAVING present_on > 0
"""

CURRENT_CHECKLISTS = f"""
SELECT sampling_event_id, delivery_id, received_at, loc_id, effort_hrs,
       len(species_counts)::INT AS species_listed
FROM checklists QUALIFY {IS_CURRENT}
"""

IMPORTED_CHECKLISTS = f"""
WITH {LABELED},
sound AS (
    SELECT *, f[2] AS loc_id, array_to_string(
        f[2:4] || f[956:963] || [f[1019]] || f[969:1016] || f[1020:1031] || f[1033:1044]
        || f[1046:1057] || f[1059:1070] || f[1072:1075] || repeat(['?'], 5) || f[1076:1078],
        ',') AS site_text
    FROM labeled_records WHERE len(f) = 1657 AND f[954:955] = f[1:2] AND f[1017:1018] = f[1:2]),
settled AS (
    SELECT loc_id, site_text AS stored_text FROM sound WHERE NOT {is_missing('loc_id')}
    GROUP BY loc_id, site_text
    QUALIFY row_number() OVER (PARTITION BY loc_id ORDER BY count(*) DESC, site_text) = 1)
SELECT file_name, line_no, sampling_event_id, loc_id,
       coalesce(array_to_string(
           [n || ':' || f[n + 1] FOR n IN range(19, 953) IF f[n + 1] <> '0'], ','), '') AS tallies,
       md5(stored_text) AS site_md5, site_text <> stored_text AS site_conflict
FROM sound LEFT JOIN settled USING (loc_id)
"""
