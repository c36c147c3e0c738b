"""Shared DuckDB SQL expressions and CTEs. Lists are 1-indexed, so field n is ``f[n + 1]``."""

from fieldmark.layout import FEATURE_FIELDS, FEATURES


def trimmed(expr: str) -> str:
    """Return SQL that strips leading and trailing spaces and control characters."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def is_missing(expr: str) -> str:
    """Return SQL that checks whether a string is null, blank or a sentinel value."""
    return f"coalesce({trimmed(expr)} IN ('', '?', 'X'), true)"


def fill_missing(expr: str, replacement: str) -> str:
    """Return SQL that trims a string and substitutes ``replacement`` for missing values."""
    return f"CASE WHEN {is_missing(expr)} THEN '{replacement}' ELSE {trimmed(expr)} END"


def try_double(expr: str) -> str:
    """Return SQL that parses a string as a finite double, or null if it is invalid."""
    decimal_pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({trimmed(expr)} AS DOUBLE)"
    is_decimal = f"regexp_full_match({trimmed(expr)}, '{decimal_pattern}')"
    return f"(CASE WHEN {is_decimal} AND isfinite({value}) THEN {value} END)"


def int_in_range(expr: str, low: int = -(2**31), high: int = 2**31 - 1) -> str:
    """Return SQL that casts a double to int if it is a whole number in range, or null otherwise."""
    is_valid = f"{expr} = floor({expr}) AND {expr} BETWEEN {low} AND {high}"
    return f"(CASE WHEN {is_valid} THEN try_cast({expr} AS INT) END)"


def count(tally: str) -> str:
    """Return SQL that parses a tally as an int, or null if it is not a valid integer."""
    is_integer = f"regexp_full_match({tally}, '[+-]?[0-9]+')"
    return f"(CASE WHEN {is_integer} THEN try_cast({tally} AS INT) END)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL for a division that yields null when the denominator is zero."""
    return f"(({numerator})::DOUBLE / nullif({denominator}, 0))"


def event_hash(salt: str) -> str:
    """Return SQL that computes a seeded hash of the event id."""
    return f"('0x' || substr(md5('42:{salt}:' || sampling_event_id), 1, 8))::BIGINT"


BUCKET = f"({event_hash('split')} % 100)::INT"
SUBSET = f"CASE WHEN {BUCKET} < 80 THEN 'train' ELSE 'test' END"
FOLD = f"CASE WHEN {BUCKET} < 80 THEN ({event_hash('fold')} % 4)::INT END"
MONTH_OR_ZERO = f"coalesce({int_in_range('v[3]', 1, 12)}, 0)"
FEATURE_COLUMNS = ", ".join(
    f"v[{index}] AS {name}" for index, name in enumerate(FEATURES, 1)
)

# Parse the 16 raw feature ``texts`` into values ``v`` and find the index of the first invalid one.
_PARSED_FEATURES = f"""
    [coalesce({try_double('t')}, 0) FOR t IN texts] AS v,
    list_position([NOT {is_missing('t')} AND {try_double('t')} IS NULL FOR t IN texts], true) AS junk"""

CHECKLISTS = f"""
gathered AS (
    SELECT *, [{', '.join(FEATURES)}] AS texts,
           [e.tally FOR e IN species_counts IF e.species_no = 26] AS target,
           {int_in_range(try_double('obs_year'), 1900, 2100)} AS year_no,
           {int_in_range(try_double('obs_day'), 1, 366)} AS day_no
    FROM checklists),
parsed AS (
    SELECT *, {_PARSED_FEATURES},
           CASE WHEN len(target) = 0 THEN 0 ELSE ({count('target[1]')} > 0)::INT END AS label,
           CASE WHEN day_no <= dayofyear(make_date(year_no, 12, 31))
                THEN make_date(year_no, 1, 1) + (day_no - 1) END AS obs_date
    FROM gathered),
usable AS (SELECT * FROM parsed WHERE junk IS NULL),
examples AS (SELECT * FROM usable WHERE label IS NOT NULL)"""

IS_CURRENT = """row_number() OVER (
    PARTITION BY sampling_event_id ORDER BY received_at DESC, delivery_id DESC) = 1"""


def wide_line_ctes(prefix: str) -> str:
    """Build ``<prefix>_split``, ``<prefix>_records`` and ``<prefix>_parsed`` CTEs over wide lines."""
    raw_features = ", ".join(
        f"f[{position + 1}]" for position in FEATURE_FIELDS.values()
    )
    return f"""
{prefix}_split AS (
    SELECT *, string_split(line, ',') AS f, f[1] AS sampling_event_id,
           coalesce(f[1] = 'SAMPLING_EVENT_ID', false) AS is_header,
           coalesce(regexp_full_match(line, '[\\x00-\\x20]*'), true) AS is_blank
    FROM {prefix}_lines),
{prefix}_records AS (SELECT * FROM {prefix}_split WHERE NOT is_header AND NOT is_blank),
{prefix}_parsed AS (
    SELECT *, {_PARSED_FEATURES}, ({count('f[27]')} > 0)::INT AS label
    FROM (SELECT *, [{raw_features}] AS texts FROM {prefix}_records))"""


LABELED = f"""{wide_line_ctes('labeled')},
line_examples AS (SELECT * FROM labeled_parsed WHERE label IS NOT NULL AND junk IS NULL)"""

DICTIONARY = f"""
dictionary AS (
    SELECT (row_number() OVER (ORDER BY file_no, line_no) - 1)::INT AS field_no,
           {trimmed("split_part(line, ':', 1)")} AS name,
           {trimmed("regexp_extract(line, '(?s):(.*)[.]', 1)")} AS declared,
           [{trimmed('code')} FOR code IN string_split(declared, ',')] AS allowed
    FROM dictionary_lines WHERE {trimmed('line')} <> '')"""


def stored_model_ctes(input_query: str) -> str:
    """Build the ``walk``, ``leaves`` and ``voted`` CTEs that apply the stored models.

    ``input_query`` must return a unique ``id`` and the feature values ``v``.
    """
    return f"""
inputs AS MATERIALIZED ({input_query}),
walk AS (
    SELECT id, node_id AS root_id, node_id, NULL::BIGINT AS parent_id, 0 AS steps
    FROM inputs JOIN model_nodes ON is_root
    UNION ALL
    SELECT walk.id, root_id, child.node_id, node.node_id, steps + 1
    FROM walk
    JOIN inputs ON inputs.id = walk.id
    JOIN model_nodes node ON node.node_id = walk.node_id AND node.feature_slot IS NOT NULL
    JOIN model_nodes child ON child.node_id = CASE
        WHEN CASE WHEN node.categories IS NULL THEN v[node.feature_slot + 1] <= node.threshold
                  ELSE list_contains(node.categories, v[node.feature_slot + 1]) END
        THEN node.left_id ELSE node.right_id END),
leaves AS (
    SELECT * FROM (
        SELECT id, arg_max(node_id, steps) AS node_id, max(steps) AS steps
        FROM walk GROUP BY id, root_id)
    JOIN model_nodes USING (node_id)),
tree_scores AS (
    SELECT id, (max(prediction) FILTER (model_name = 'tree'))::INT AS tree_vote,
           (count(*) FILTER (model_name = 'forest' AND prediction = 1))::INT AS forest_score,
           (2 * forest_score > count(*) FILTER (model_name = 'forest'))::INT AS forest_vote,
           sum(tree_weight * prediction ORDER BY tree_no) FILTER (model_name = 'boosted')
               AS boosted_score,
           (boosted_score > 0)::INT AS boosted_vote
    FROM leaves GROUP BY id),
voted AS (
    SELECT *, (logistic_score > 0)::INT AS logistic_vote,
           tree_vote + forest_vote + boosted_vote + logistic_vote AS votes,
           (votes >= 2)::INT AS prediction
    FROM (SELECT *, {LOGISTIC_SCORE} AS logistic_score FROM inputs) JOIN tree_scores USING (id)),
by_model AS (
    SELECT *, unnest(['tree', 'forest', 'boosted', 'logistic', 'ensemble']) AS model,
           unnest([tree_vote, forest_vote, boosted_vote, logistic_vote, prediction]) AS said
    FROM voted)"""


LOGISTIC_SCORE = """(
    SELECT coalesce(sum(weight * v[feature_slot + 1] ORDER BY feature_slot), 0)
    FROM model_weights WHERE model_name = 'logistic')"""

VOTED_ROWS = (
    f"{CHECKLISTS}, {stored_model_ctes('SELECT delivery_id AS id, * FROM usable')}"
)
VOTED_EXAMPLES = (
    f"{CHECKLISTS}, {stored_model_ctes('SELECT delivery_id AS id, * FROM examples')}"
)

RESULTS = r"""
both_sides AS (
    SELECT 'result' AS side, file_name, line_no, line FROM result_lines
    UNION ALL SELECT 'truth', 'truth', line_no, line FROM observed_lines),
stripped AS (
    SELECT *, regexp_replace(line, '[ \t\n\x0B\f\r]', '', 'g') AS bare,
           CASE WHEN rtrim(bare, ',') <> '' THEN string_split(rtrim(bare, ','), ',')
                ELSE [] END AS f
    FROM both_sides),
body AS (
    SELECT *, row_number() OVER (PARTITION BY side, file_name ORDER BY line_no) AS place
    FROM stripped QUALIFY place > 1),
files AS (SELECT DISTINCT file_name FROM result_lines),
claims AS (
    SELECT side, file_name, f[1] AS sampling_event_id, count(*) AS entries, min(f[2]) AS value
    FROM body WHERE len(f) = 2 GROUP BY ALL),
said AS (SELECT * FROM claims WHERE side = 'result'),
seen AS (
    SELECT sampling_event_id, entries AS truth_entries, value AS truth
    FROM claims WHERE side = 'truth'),
matched AS (
    SELECT file_name, sampling_event_id, value, truth
    FROM said JOIN seen USING (sampling_event_id) WHERE entries = 1 AND truth_entries = 1)"""


def line_pairs_cte(join_key: str) -> str:
    """Build the ``pairs`` CTE, joining result and ground truth lines on ``line_no`` or ``place``."""
    return f"""
pairs AS (
    SELECT r.file_name, r.place, r.f[2] = t.f[2] AS is_correct,
           CASE WHEN len(r.f) <> 2 OR len(t.f) <> 2 THEN 'field_count'
                WHEN r.f[1] <> t.f[1] THEN 'id_mismatch' END AS fault
    FROM body r JOIN body t USING ({join_key}) WHERE r.side = 'result' AND t.side = 'truth')"""
