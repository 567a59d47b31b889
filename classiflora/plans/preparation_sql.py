"""DuckDB reference queries for the `preparation` plans."""

from classiflora.plans.inputs_sql import (
    CSV_EXAMPLES,
    MEASUREMENTS,
    REQUESTS,
    SPECIES_CODE,
    STRICT_OBJECT,
    parse_decimal,
    format_per_measurement,
    is_usable_vector,
    members,
)

LABELED_TABLE = f"""
SELECT specimen_id,
       CASE WHEN {format_per_measurement("isfinite({name})", " AND ")} THEN [{MEASUREMENTS}] END AS features,
       {SPECIES_CODE} AS label,
       CASE WHEN {format_per_measurement("{name} IS NULL", " OR ")} THEN 'missing_value'
            WHEN features IS NULL THEN 'not_finite'
            WHEN label IS NULL THEN 'unknown_label'
            ELSE 'ok' END AS status
FROM specimens
"""

SCAN_LABEL_ENCODE = f"""
SELECT scan_id, list_position(class_names, cultivar) - 1 AS label, display_names[label + 1] AS display_name,
       CASE WHEN len(features) IS DISTINCT FROM 24 THEN 'wrong_dimension'
            WHEN NOT ({is_usable_vector("features", 24)}) THEN 'not_finite'
            WHEN cultivar IS NULL THEN 'unlabelled'
            WHEN label IS NULL THEN 'unknown_label'
            ELSE 'ok' END AS status
FROM scan_vectors JOIN label_sets ON label_set = 'cultivar'
"""

REQUEST_DECODE = f"""
WITH {REQUESTS}
SELECT id AS request_id, status, {format_per_measurement("CASE WHEN status = 'ok' THEN {name} END AS {name}")}
FROM decoded_requests
"""

TRAIN_REQUEST_DECODE = f"""
SELECT train_id,
       CASE WHEN {STRICT_OBJECT} IS NULL THEN 'bad_json'
            WHEN text IS NULL THEN 'default'
            WHEN {parse_decimal("text")} > 0 THEN 'ok'
            ELSE 'bad_value' END AS status,
       CASE status WHEN 'default' THEN 1.0 WHEN 'ok' THEN {parse_decimal("text")} END AS penalty
FROM train_requests
LEFT JOIN (FROM ({members("train_requests", "train_id")}) WHERE member = 'C') USING (train_id)
"""

REQUEST_FLAT_MAP = f"""
SELECT request_id, member,
       CASE WHEN type = 'VARCHAR' THEN 'string'
            WHEN type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(type)
            ELSE 'number' END AS kind,
       CASE WHEN kind = 'string' THEN text END AS string_value
FROM predict_requests JOIN ({members("predict_requests", "request_id")}) USING (request_id)
"""

TRAIN_TEST_SPLIT = """
SELECT specimen_id,
       CASE WHEN ('0x' || md5('1:' || specimen_id)[1:8])::BIGINT / 2 ** 32 < 0.2 THEN 'test' ELSE 'train' END AS side
FROM specimens
"""

CSV_VALIDATION_REPORT = f"""
WITH {CSV_EXAMPLES}
SELECT dataset_id, file_kind, count(verdict) AS n_records,
       count(*) FILTER (verdict = 'missing') AS n_missing,
       count(*) FILTER (verdict = 'bad_number') AS n_bad_number,
       count(*) FILTER (verdict = 'unknown_label') AS n_unknown_label,
       count(*) FILTER (verdict = 'ok') AS n_ok
FROM (SELECT DISTINCT dataset_id, file_kind FROM csv_lines) LEFT JOIN csv_checked USING (dataset_id, file_kind)
GROUP BY ALL
"""

CSV_LABELED_TABLE = f"""
WITH {CSV_EXAMPLES}
SELECT row_number() OVER (ORDER BY dataset_id, {MEASUREMENTS}, label) - 1 AS id, dataset_id, {MEASUREMENTS}, label
FROM csv_examples WHERE file_kind = 'full'
"""

SPLIT_FILES_AUDIT = f"""
WITH {CSV_EXAMPLES},
copies AS (
    SELECT dataset_id, count(*) FILTER (file_kind = 'full') AS f,
           count(*) FILTER (file_kind = 'train') AS a, count(*) FILTER (file_kind = 'test') AS b
    FROM csv_examples GROUP BY dataset_id, {MEASUREMENTS}, label
    UNION ALL
    SELECT DISTINCT dataset_id, 0, 0, 0 FROM csv_lines
)
SELECT dataset_id, sum(f)::BIGINT AS n_full, sum(a)::BIGINT AS n_train, sum(b)::BIGINT AS n_test,
       sum(greatest(f - a - b, 0))::BIGINT AS n_lost, sum(greatest(a + b - f, 0))::BIGINT AS n_extra,
       sum(CASE WHEN a > 0 THEN b ELSE 0 END)::BIGINT AS n_shared
FROM copies GROUP BY dataset_id
"""
