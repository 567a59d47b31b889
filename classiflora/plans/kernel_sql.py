"""DuckDB reference queries for the `kernel` plans that use the stored model."""

from classiflora.plans.inputs_sql import (
    DISTANCE,
    EXAMPLES,
    REQUESTS,
    margins,
    probabilities,
    votes,
)

RBF_KERNEL = f"""
WITH {EXAMPLES}
SELECT id AS specimen_id, vector_id, exp(-gamma * ({DISTANCE})) AS similarity
FROM measured q, support_vectors e JOIN class_pairs USING (pair_id) WHERE similarity >= 0.9
"""

SVC_PREDICT = f"""
WITH {EXAMPLES},
listed AS (SELECT id, list(margin ORDER BY class_a, class_b) AS m FROM ({margins("measured")}) GROUP BY id)
SELECT id AS specimen_id, m[1] AS margin_01, m[2] AS margin_02, m[3] AS margin_12, vote AS prediction
FROM listed JOIN ({votes("measured")}) USING (id)
"""

SVC_PREDICT_PROBA = f"""
WITH {EXAMPLES}
SELECT id AS specimen_id, p0, p1, p2, list_position([p0, p1, p2], greatest(p0, p1, p2)) - 1 AS likeliest
FROM ({probabilities("measured")})
"""

SVC_PREDICT_JOB = f"""
WITH {REQUESTS}
SELECT id AS request_id, CASE WHEN d.status = 'ok' THEN 'ok' ELSE 'invalid' END AS status,
       round(100 * p0, 2) AS value0, round(100 * p1, 2) AS value1, round(100 * p2, 2) AS value2,
       '[{{"name":"Iris-Setosa","value":' || value0 || '}},{{"name":"Iris-Versicolour","value":' || value1
           || '}},{{"name":"Iris-Virginica","value":' || value2 || '}}]' AS reply
FROM decoded_requests d LEFT JOIN ({probabilities("requests")}) USING (id)
"""

SVC_RELIABILITY = f"""
WITH {EXAMPLES},
claims AS (
    SELECT label, unnest([0, 1, 2]) AS class_code, unnest([p0, p1, p2]) AS p
    FROM examples JOIN ({probabilities("examples")}) USING (id)
)
SELECT class_code, least(greatest(floor(10 * p), 0), 9)::INTEGER AS bin, count(*) AS n,
       count(*) FILTER (label = class_code) AS n_actual, avg(p) AS mean_probability,
       avg((p - (label = class_code)::DOUBLE) ** 2) AS brier
FROM claims GROUP BY ALL
"""
