"""Shared SQL fragments for the DuckDB reference queries that define each plan's expected output.

They favour clarity over speed and compare every pair of rows. They only run in tests, on small tables,
and never in Spark. Uppercase constants are column lists, expressions or CTE definitions.
"""

from __future__ import annotations

from classiflora.spec import FLOWERS


def format_per_measurement(template: str, separator: str = ", ") -> str:
    """Format `template` with each measurement's `{name}` and `{field}`, and join the results."""
    pairs = zip(FLOWERS.features, FLOWERS.request_fields)
    return separator.join(
        template.format(name=name, field=field) for name, field in pairs
    )


def parse_decimal(text: str) -> str:
    """Return SQL that parses `text` as a finite decimal number, yielding null if it is invalid."""
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    value = f"TRY_CAST({text} AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({text}, '{pattern}') AND isfinite({value}) THEN {value} END"


def percent(numerator: str, denominator: str) -> str:
    return (
        f"((20000 * {numerator} + {denominator}) // nullif(2 * {denominator}, 0)) / 100"
    )


def vector_distance(width: int) -> str:
    """Return SQL for the squared Euclidean distance between `q.features` and `e.features`."""
    diffs = (f"(q.features[{i + 1}] - e.features[{i + 1}])" for i in range(width))
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def is_usable_vector(column: str, width: int) -> str:
    return f"len({column}) = {width} AND len(list_filter({column}, lambda x: isfinite(x))) = {width}"


MEASUREMENTS = format_per_measurement("{name}")
DISTANCE = format_per_measurement(
    "(q.{name} - e.{name}) * (q.{name} - e.{name})", " + "
)
SPECIES_CODE = f"list_position({list(FLOWERS.classes)}, species) - 1"
ACCURACY = f"{percent('n_correct', 'n')} AS accuracy"
SCORE = f"count(*) AS n, count(*) FILTER (prediction = label) AS n_correct, {ACCURACY}"


def neighbours(
    queries: str,
    examples: str,
    k: int,
    join_condition: str = "true",
    distance: str = DISTANCE,
) -> str:
    """Return a k-NN query selecting `id`, `neighbour_rank`, `distance`, `neighbour_id` and `neighbour_label`."""
    return f"""
        SELECT id, generate_subscripts(found, 1)::INTEGER AS neighbour_rank, unnest(found, recursive := true)
        FROM (
            SELECT q.id,
                   min({{'distance': {distance}, 'neighbour_id': e.id, 'neighbour_label': e.label}}, {k}) AS found
            FROM {queries} q JOIN {examples} e ON {join_condition} GROUP BY q.id
        )"""


def nearest(
    queries: str, examples: str, join_condition: str = "true", distance: str = DISTANCE
) -> str:
    """Return SQL that adds the nearest example's `neighbour_id`, `distance` and `prediction` to every query row."""
    return f"""
        SELECT asked.*, neighbour_id, distance, neighbour_label AS prediction
        FROM {queries} asked LEFT JOIN ({neighbours(queries, examples, 1, join_condition, distance)}) USING (id)"""


def majority_vote(table: str, label_col: str, keys: str = "id") -> str:
    """Return SQL for the most frequent label per `keys` as `prediction`, with its `votes`. Ties go to the lowest."""
    return f"""
        SELECT {keys}, {label_col} AS prediction, count(*) AS votes FROM {table} GROUP BY {keys}, {label_col}
        QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY count(*) DESC, {label_col}) = 1"""


def margins(table: str) -> str:
    """Return SQL selecting `id`, the `class_pairs` columns and the stored model's `margin`."""
    return f"""
        SELECT id, class_pairs.*, intercept + total AS margin
        FROM class_pairs JOIN (
            SELECT q.id, pair_id, sum(weight * exp(-gamma * ({DISTANCE}))) AS total
            FROM {table} q, support_vectors e JOIN class_pairs USING (pair_id) GROUP BY ALL
        ) USING (pair_id)"""


def votes(table: str) -> str:
    """Return SQL selecting `id` and the stored model's one-vs-one `vote`."""
    pair_votes = f"(SELECT id, CASE WHEN margin > 0 THEN class_a ELSE class_b END AS winner FROM ({margins(table)}))"
    return f"SELECT id, prediction AS vote FROM ({majority_vote(pair_votes, 'winner')})"


def probabilities(table: str) -> str:
    """Return SQL selecting `id`, `p0`, `p1` and `p2`, solving three-class pairwise coupling with Cramer's rule."""
    return f"""
        WITH pairwise AS (
            SELECT id, list(1 / (1 + exp(sigmoid_a * margin + sigmoid_b)) ORDER BY class_a, class_b) AS r
            FROM ({margins(table)}) GROUP BY id
        ),
        quadratic AS (
            SELECT id, (1 - r[1]) ** 2 + (1 - r[2]) ** 2 AS q00, r[1] ** 2 + (1 - r[3]) ** 2 AS q11,
                   r[2] ** 2 + r[3] ** 2 AS q22,
                   r[1] * (r[1] - 1) AS q01, r[2] * (r[2] - 1) AS q02, r[3] * (r[3] - 1) AS q12,
                   q00 - 2 * q02 + q22 AS a, q01 - q02 - q12 + q22 AS b, q11 - 2 * q12 + q22 AS c
            FROM pairwise
        )
        SELECT id, ((q22 - q02) * c - (q22 - q12) * b) / (a * c - b * b) AS p0,
               ((q22 - q12) * a - (q22 - q02) * b) / (a * c - b * b) AS p1, 1 - p0 - p1 AS p2
        FROM quadratic"""


# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so reject those outside string literals.
STRICT_OBJECT = r"""
    CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{')
          AND NOT regexp_matches(regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[]}]')
    THEN body END"""


def members(table: str, key: str) -> str:
    """Return SQL that explodes JSON objects into `key`, `member`, `type` and `text`, keeping the last duplicate."""
    return f"""
        SELECT {key}, entry.key AS member, entry.type, entry.value ->> '$' AS text
        FROM (SELECT DISTINCT {key}, {STRICT_OBJECT} AS object FROM {table}), json_each(object) entry
        QUALIFY row_number() OVER (PARTITION BY {key}, entry.key ORDER BY entry.id DESC) = 1"""


EXAMPLES = f"""
measured AS (
    SELECT specimen_id AS id, site_id, measured_at, received_at, {MEASUREMENTS}, {SPECIES_CODE} AS label
    FROM specimens WHERE {format_per_measurement("isfinite({name})", " AND ")}
),
examples AS (FROM measured WHERE label IS NOT NULL),
training_side AS (FROM examples WHERE id % 5 <> 0),
held_out AS (FROM examples WHERE id % 5 = 0)"""

REQUESTS = f"""
request_fields AS (
    SELECT request_id, {format_per_measurement("any_value(text) FILTER (member = '{field}') AS {name}_text")}
    FROM ({members("predict_requests", "request_id")}) GROUP BY request_id
),
decoded_requests AS (
    SELECT request_id AS id, site_id, sent_at, logged_at, {format_per_measurement(parse_decimal("{name}_text") + " AS {name}")},
           CASE WHEN {STRICT_OBJECT} IS NULL THEN 'bad_json'
                WHEN {format_per_measurement("{name}_text IS NULL", " OR ")} THEN 'missing_field'
                WHEN {format_per_measurement("{name} IS NULL", " OR ")} THEN 'bad_number'
                ELSE 'ok' END AS status
    FROM (SELECT DISTINCT * FROM predict_requests) LEFT JOIN request_fields USING (request_id)
),
requests AS (FROM decoded_requests WHERE status = 'ok')"""

SCANS = f"""
cultivars AS (FROM label_sets WHERE label_set = 'cultivar'),
scans AS (
    SELECT scan_id AS id, features::DOUBLE[] AS features, list_position(class_names, cultivar) - 1 AS label
    FROM scan_vectors, cultivars WHERE {is_usable_vector("features", 24)}
),
scan_examples AS (FROM scans WHERE label IS NOT NULL)"""

_FIELDS = """
    list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda x: nullif(CASE WHEN x LIKE '"%"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
    )"""

CSV_RECORDS = f"""
csv_fields AS (SELECT *, {_FIELDS} AS fields FROM csv_lines),
csv_records AS (
    SELECT dataset_id, file_kind, line_no, {format_per_measurement("fields[list_position(header, '{name}')] AS {name}")},
           fields[list_position(header, 'species')] AS species
    FROM csv_fields
    LEFT JOIN (SELECT dataset_id, file_kind, fields AS header FROM csv_fields WHERE line_no = 1)
        USING (dataset_id, file_kind)
    WHERE line_no > 1 AND line <> ''
)"""

CSV_EXAMPLES = f"""{CSV_RECORDS},
csv_typed AS (
    SELECT dataset_id, file_kind, line_no, {format_per_measurement(parse_decimal("r.{name}") + " AS {name}")},
           {SPECIES_CODE} AS label, {format_per_measurement("coalesce(trim(r.{name}, ' '), '') = ''", " OR ")} AS has_gap
    FROM csv_records r
),
csv_checked AS (
    SELECT *, CASE WHEN has_gap THEN 'missing'
                   WHEN {format_per_measurement("{name} IS NULL", " OR ")} THEN 'bad_number'
                   WHEN label IS NULL THEN 'unknown_label'
                   ELSE 'ok' END AS verdict
    FROM csv_typed
),
csv_examples AS (FROM csv_checked WHERE verdict = 'ok')"""
