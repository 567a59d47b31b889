"""DuckDB reference queries for the plans in `evaluation`."""

from classiflora.plans.inputs_sql import (
    ACCURACY,
    CSV_EXAMPLES,
    EXAMPLES,
    MEASUREMENTS,
    SCANS,
    SCORE,
    format_per_measurement,
    majority_vote,
    nearest,
    neighbours,
    percent,
    vector_distance,
    votes,
)
from classiflora.plans.preparation_sql import TRAIN_TEST_SPLIT

KNN_TRAINING_ACCURACY = f"""
WITH {EXAMPLES},
ballots AS (FROM ({neighbours("examples", "examples", 5)}) JOIN unnest([1, 5]) sizes(k) ON neighbour_rank <= k)
SELECT k, {SCORE} FROM examples JOIN ({majority_vote("ballots", "neighbour_label", "id, k")}) USING (id) GROUP BY k
"""

KNN_HOLDOUT_ACCURACY = f"""
WITH {EXAMPLES}
SELECT (SELECT count(*) FROM training_side) AS n_train, {SCORE} FROM ({nearest("held_out", "training_side")})
"""

HOLDOUT_ACCURACY = f"""
WITH {EXAMPLES},
sided AS (SELECT examples.*, side FROM examples JOIN ({TRAIN_TEST_SPLIT}) ON id = specimen_id),
train_rows AS (FROM sided WHERE side = 'train'),
test_rows AS (FROM sided WHERE side = 'test')
SELECT (SELECT count(*) FROM train_rows) AS n_train, {SCORE} FROM ({nearest("test_rows", "train_rows")})
"""

FIT_PER_GROUP = f"""
WITH {CSV_EXAMPLES},
scored AS (
    SELECT dataset_id, label, min(label) OVER (PARTITION BY dataset_id, {MEASUREMENTS}) AS prediction
    FROM csv_examples WHERE file_kind = 'train'
)
SELECT dataset_id, {SCORE} FROM scored GROUP BY dataset_id
"""

KNN_FIT_PER_SITE = f"""
WITH {EXAMPLES}, scored AS ({nearest("held_out", "training_side", "q.site_id = e.site_id")})
SELECT x.site_id, count(*) - count(scored.id) AS n_train, count(scored.id) AS n,
       count(*) FILTER (prediction = x.label) AS n_correct, {ACCURACY}
FROM examples x LEFT JOIN scored ON x.id = scored.id WHERE x.site_id IS NOT NULL GROUP BY x.site_id
"""

KNN_CONFUSION_MATRIX = f"""
WITH {EXAMPLES},
cells AS (
    SELECT label, prediction, count(id) AS n
    FROM (FROM unnest([0, 1, 2]) a(label), unnest([0, 1, 2]) b(prediction))
    LEFT JOIN ({nearest("held_out", "training_side")}) USING (label, prediction) GROUP BY ALL
)
SELECT *, {percent("n", "sum(n) OVER (PARTITION BY label)")} AS share FROM cells
"""

SCAN_CLASS_REPORT = f"""
WITH {SCANS},
held_out AS (FROM scan_examples WHERE id % 5 = 0),
classes AS (SELECT unnest(range(len(class_names)))::INTEGER AS class_code FROM cultivars)
SELECT class_code, count(*) FILTER (label = class_code) AS n_actual,
       count(*) FILTER (prediction = class_code) AS n_predicted,
       count(*) FILTER (label = class_code AND prediction = class_code) AS n_correct,
       n_correct / nullif(n_predicted, 0) AS class_precision, n_correct / nullif(n_actual, 0) AS class_recall,
       2 * n_correct / nullif(n_actual + n_predicted, 0) AS f1
FROM classes LEFT JOIN ({nearest("held_out", "scan_examples", "e.id % 5 <> 0", vector_distance(24))}) ON true
GROUP BY class_code
"""

KNN_CROSS_VALIDATE_K = f"""
WITH {EXAMPLES},
ballots AS (
    FROM ({neighbours("examples", "examples", 15, "(q.id - e.id) % 5 <> 0")})
    JOIN unnest([1, 3, 5, 9, 15]) sizes(k) ON neighbour_rank <= k
),
scores AS (
    SELECT k, {SCORE} FROM examples JOIN ({majority_vote("ballots", "neighbour_label", "id, k")}) USING (id) GROUP BY k
)
SELECT *, row_number() OVER (ORDER BY n_correct DESC, k) = 1 AS best FROM scores
"""

KNN_LEAVE_ONE_OUT = f"""
WITH {EXAMPLES}
SELECT id AS specimen_id, label, neighbour_id, distance, prediction, prediction = label AS correct
FROM ({nearest("examples", "examples", "q.id <> e.id")})
"""

KNN_LEAVE_SITE_OUT = f"""
WITH {EXAMPLES}
SELECT site_id, {SCORE} FROM ({nearest("examples", "examples", "q.site_id <> e.site_id")})
WHERE site_id IS NOT NULL GROUP BY site_id
"""

_CURVE_POINTS = " UNION ALL ".join(
    f"""SELECT {pct} AS pct, (SELECT count(*) FROM ranked WHERE 100 * earlier < {pct} * total) AS n_train, {SCORE}
        FROM ({nearest("held_out", "ranked", f"100 * e.earlier < {pct} * e.total")})"""
    for pct in (1, 10, 25, 50, 100)
)

KNN_LEARNING_CURVE = f"""
WITH {EXAMPLES},
ranked AS (
    SELECT *, row_number() OVER (ORDER BY received_at, id) - 1 AS earlier, count(*) OVER () AS total
    FROM training_side
)
{_CURVE_POINTS}
"""


def _score_without(dropped: str) -> str:
    term = f"CASE WHEN '{{name}}' = '{dropped}' THEN 0 ELSE (q.{{name}} - e.{{name}}) * (q.{{name}} - e.{{name}}) END"
    scored_sql = nearest(
        "held_out", "training_side", distance=format_per_measurement(term, " + ")
    )
    return f"SELECT '{dropped}' AS dropped, {SCORE} FROM ({scored_sql})"


KNN_FEATURE_ABLATION = f"""
WITH {EXAMPLES}
{" UNION ALL ".join(map(_score_without, ["none", *MEASUREMENTS.split(", ")]))}
"""

KNN_SVC_COMPARISON = f"""
WITH {EXAMPLES}
SELECT label, count(*) AS n,
       count(*) FILTER (prediction = label AND vote = label) AS n_both,
       count(*) FILTER (prediction = label AND vote <> label) AS n_only_knn,
       count(*) FILTER (prediction <> label AND vote = label) AS n_only_svc,
       count(*) FILTER (prediction <> label AND vote <> label) AS n_neither
FROM ({nearest("held_out", "training_side")}) JOIN ({votes("held_out")}) USING (id) GROUP BY label
"""

TRAIN_REQUEST_REPLAY = f"""
WITH {EXAMPLES},
scored AS (
    SELECT train_id, label, arg_min(label, id) OVER (PARTITION BY train_id, {MEASUREMENTS}) AS prediction
    FROM train_requests t LEFT JOIN examples e ON t.site_id = e.site_id AND e.received_at <= t.logged_at
)
SELECT train_id, count(label) AS n, count(*) FILTER (prediction = label) AS n_correct, {ACCURACY}
FROM scored GROUP BY train_id
"""
