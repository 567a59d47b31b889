"""DuckDB reference queries for the `profiles` plans."""

from classiflora.plans.inputs_sql import (
    EXAMPLES,
    MEASUREMENTS,
    REQUESTS,
    SCANS,
    SPECIES_CODE,
    percent,
)

DATASET_PROFILE = f"""
WITH finite AS (
    SELECT feature, CASE WHEN isfinite(raw) THEN raw END AS value, {SPECIES_CODE} AS label
    FROM specimens UNPIVOT INCLUDE NULLS (raw FOR feature IN ({MEASUREMENTS}))
)
SELECT feature, count(*) AS n_rows, count(*) - count(value) AS n_missing, min(value) AS min_value,
       max(value) AS max_value, avg(value) AS mean, stddev_samp(value) AS sd,
       nullif(corr(value, label), 'NaN'::DOUBLE) AS class_corr
FROM finite GROUP BY feature
"""

CLASS_DISTRIBUTION = f"""
WITH labelled AS (
    SELECT 'species' AS label_set, species AS name FROM specimens
    UNION ALL
    SELECT 'cultivar', cultivar FROM scan_vectors
),
counts AS (
    SELECT label_set, coalesce(list_position(class_names, name), 0) AS position, count(*) AS found
    FROM labelled JOIN label_sets USING (label_set) GROUP BY ALL
),
classes AS (
    SELECT *, unnest(range(len(class_names) + 1)) AS position FROM label_sets
    WHERE label_set IN ('species', 'cultivar')
)
SELECT label_set, (position - 1)::INTEGER AS class_code, class_names[position] AS class_name,
       display_names[position] AS display_name, coalesce(found, 0) AS n,
       {percent("n", "sum(found) OVER (PARTITION BY label_set)")} AS share
FROM classes LEFT JOIN counts USING (label_set, position)
"""

SCAN_CLASS_PROFILE = f"""
WITH {SCANS}
SELECT label, feature_no, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
       avg(value) AS mean, stddev_samp(value) AS sd
FROM (
    SELECT label, (generate_subscripts(features, 1) - 1)::INTEGER AS feature_no, unnest(features) AS value
    FROM scan_examples
)
GROUP BY ALL
"""

REQUEST_DRIFT_PROFILE = f"""
WITH {EXAMPLES}, {REQUESTS},
usual AS (
    SELECT feature, avg(value) AS usual_mean, stddev_samp(value) AS usual_sd
    FROM examples UNPIVOT (value FOR feature IN ({MEASUREMENTS})) GROUP BY feature
),
daily AS (
    SELECT sent_at::DATE AS sent_date, feature, count(*) AS n, min(value) AS min_value,
           max(value) AS max_value, avg(value) AS mean
    FROM requests UNPIVOT (value FOR feature IN ({MEASUREMENTS})) WHERE sent_at IS NOT NULL GROUP BY ALL
)
SELECT daily.*, (mean - usual_mean) / nullif(usual_sd, 0) AS shift FROM daily LEFT JOIN usual USING (feature)
"""

LATEST_MODEL = """
WITH saves AS (SELECT DISTINCT * FROM model_saves),
names AS (
    SELECT model_name, count(*) AS n_saves, count(committed_at) AS n_complete,
           max(save_id) FILTER (committed_at IS NOT NULL) AS save_id
    FROM saves GROUP BY model_name
)
SELECT names.*, penalty, reported_score FROM names LEFT JOIN saves USING (save_id)
"""
