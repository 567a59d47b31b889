"""Build a copy of the sample tables with synthetic edge-case rows appended."""

from __future__ import annotations

from pathlib import Path

import duckdb

from classiflora.sources.tables import SCHEMAS

# Add negative IDs, skew (a third of the rows share one point or key), and nulls in optional columns.
_EDGE_CASE_ROWS_SQL = {
    "specimens": """
        SELECT -specimen_id, if(specimen_id % 7 = 0, NULL, 1), NULL, date_trunc('day', received_at),
               5.0, 3.5, 2.5, 1.2, species, ''
        FROM original WHERE hash(specimen_id) % 2 = 0""",
    "predict_requests": """
        SELECT -request_id, if(request_id % 7 = 0, NULL, 1), if(request_id % 5 = 0, NULL, sent_at), logged_at,
               '{"sepalLength":5,"sepalWidth":"3.5","petalLength":2.5,"petalWidth":1.2}'
                   || if(request_id % 11 = 0, ' trailing', '')
        FROM original, range(2) WHERE hash(request_id) % 4 = 0""",
    "train_requests": "SELECT -train_id, if(train_id % 3 = 0, NULL, site_id), logged_at, NULL FROM original",
    "model_saves": "FROM original",
    "scan_vectors": "SELECT -scan_id, list_transform(range(24), lambda x: 0.5::FLOAT), cultivar FROM original",
    "csv_lines": """
        VALUES (-1, 'full', 1, 'sepal_length'), (-2, 'train', 7, '5,3.5,2.5,1.2,Iris-setosa'),
               (-3, 'test', 1, 'species,sepal_length,sepal_width,petal_length,petal_width,species'),
               (-3, 'test', 2, '  '), (-3, 'test', 3, 'Iris-setosa,-0,1.,.5,1e-3,rose')""",
}


def write_edge_case_tables(source: Path, dest: Path) -> str:
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE OR REPLACE TABLE original AS FROM '{source}/{name}.parquet'"
        )
        if name in _EDGE_CASE_ROWS_SQL:
            connection.execute(f"INSERT INTO original {_EDGE_CASE_ROWS_SQL[name]}")
        connection.execute(f"COPY original TO '{dest}/{name}.parquet'")
    return str(dest)
