"""DuckDB reference queries for the `neighbours` plans."""

from classiflora.plans.inputs_sql import (
    EXAMPLES,
    MEASUREMENTS,
    REQUESTS,
    SCANS,
    is_usable_vector,
    majority_vote,
    nearest,
    neighbours,
    vector_distance,
)

KNN_JOIN = f"""
WITH {EXAMPLES}, {REQUESTS}
SELECT id AS request_id, neighbour_rank, neighbour_id AS specimen_id, neighbour_label AS label, distance
FROM ({neighbours("requests", "examples", 5)})
"""

KNN_JOIN_EMBEDDINGS = f"""
WITH usable AS (
    SELECT vec_id AS id, embedding::DOUBLE[] AS features, 0 AS label
    FROM embeddings WHERE {is_usable_vector("embedding", 64)}
)
SELECT id AS vec_id, neighbour_rank, neighbour_id, distance
FROM ({neighbours("usable", "usable", 5, "q.id <> e.id", vector_distance(64))})
"""

PREDICT_JOB = f"""
WITH {EXAMPLES}, {REQUESTS}
SELECT id AS request_id, CASE WHEN d.status = 'ok' THEN 'ok' ELSE 'invalid' END AS status, prediction,
       100 * (prediction = 0)::DOUBLE AS value, '[{{"name":"Iris-Setosa","value":' || value || '}}]' AS reply
FROM decoded_requests d LEFT JOIN ({nearest("requests", "examples")}) USING (id)
"""

KNN_CLASS_PROBABILITIES = f"""
WITH {EXAMPLES}, {REQUESTS},
classes AS (
    SELECT (generate_subscripts(display_names, 1) - 1)::INTEGER AS class_code, unnest(display_names) AS name
    FROM label_sets WHERE label_set = 'species'
),
shares AS (
    SELECT id AS request_id, class_code, name, 20 * (count(*) FILTER (neighbour_label = class_code))::DOUBLE AS value
    FROM ({neighbours("requests", "examples", 5)}), classes GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY value DESC, class_code) = 1 AS predicted FROM shares
"""

KNN_PREDICT_SCANS = f"""
WITH {SCANS},
unlabelled AS (FROM scans WHERE label IS NULL),
found AS ({neighbours("unlabelled", "scan_examples", 5, distance=vector_distance(24))})
SELECT id AS scan_id, prediction, display_names[prediction + 1] AS display_name, votes / 5 AS probability
FROM ({majority_vote("found", "neighbour_label")}), cultivars
"""

KNN_PREDICT_PER_SITE = f"""
WITH {EXAMPLES}, {REQUESTS}
SELECT id AS request_id,
       CASE WHEN d.status <> 'ok' THEN 'invalid' WHEN prediction IS NULL THEN 'no_model' ELSE 'ok' END AS status,
       neighbour_id AS specimen_id, prediction
FROM decoded_requests d LEFT JOIN ({nearest("requests", "examples", "q.site_id = e.site_id")}) USING (id)
"""

PREDICT_REQUEST_REPLAY = f"""
WITH {EXAMPLES}, {REQUESTS},
trained AS (
    SELECT r.*, train_id, t.logged_at AS trained_at
    FROM requests r LEFT JOIN train_requests t ON r.site_id = t.site_id AND t.logged_at <= r.logged_at
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY t.logged_at DESC, train_id DESC) = 1
)
SELECT id AS request_id, train_id, neighbour_id AS specimen_id, prediction
FROM ({nearest("trained", "examples", "q.site_id = e.site_id AND e.received_at <= q.trained_at")})
"""

RETRAIN_IMPACT = f"""
WITH {EXAMPLES}, {REQUESTS}
SELECT earlier.prediction AS old_prediction, later.prediction AS new_prediction, count(*) AS n
FROM ({nearest("requests", "examples", "e.received_at < '2017-11-16'")}) earlier
JOIN ({nearest("requests", "examples")}) later USING (id)
GROUP BY ALL
"""

REQUEST_NOVELTY_TOP = f"""
WITH {EXAMPLES}, {REQUESTS}
SELECT id AS request_id, (row_number() OVER (ORDER BY distance DESC, id))::INTEGER AS novelty_rank,
       neighbour_id AS specimen_id, distance
FROM ({nearest("requests", "examples")}) QUALIFY novelty_rank <= 100
"""

KNN_MODEL_COMPACT = f"""
WITH {EXAMPLES},
led AS (SELECT *, arg_min(label, id) OVER (PARTITION BY {MEASUREMENTS}) AS leader FROM examples)
SELECT min(id) AS specimen_id, {MEASUREMENTS}, leader AS label, count(*) AS n_examples,
       count(*) FILTER (led.label <> leader) AS n_conflicting
FROM led GROUP BY {MEASUREMENTS}, leader
"""
