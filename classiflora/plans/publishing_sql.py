"""DuckDB reference queries for the `publishing` plans."""

from classiflora.plans.inputs_sql import (
    CSV_EXAMPLES,
    EXAMPLES,
    MEASUREMENTS,
    REQUESTS,
    nearest,
)

TAG_JOB = "SELECT *, 'test' AS tag FROM predict_requests"

FILE_SINK_FORMATS = (
    "SELECT unnest(['json', 'csv', 'parquet']) AS file_format, * FROM specimens"
)

TABLE_OVERWRITE_JOB = f"""
WITH {EXAMPLES}
SELECT specimen_id, site_id, {MEASUREMENTS}, species, 'clean' AS tag
FROM specimens WHERE specimen_id IN (SELECT id FROM examples)
"""

DAILY_SCHEDULE_REPLAY = """
WITH final_runs AS (
    FROM refresh_runs WHERE succeeded
    QUALIFY row_number() OVER (PARTITION BY run_date ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT run_date, request_id, run_id, tag_value AS tag
FROM final_runs JOIN predict_requests ON sent_at::DATE = run_date AND logged_at <= started_at
"""

DAILY_SCORED_PUBLISH = f"""
WITH {CSV_EXAMPLES}, {REQUESTS},
model AS (SELECT *, label AS id FROM csv_examples WHERE file_kind = 'train')
SELECT id AS request_id, logged_at::DATE AS run_date, prediction, 'test' AS tag
FROM ({nearest("requests", "model")})
"""
