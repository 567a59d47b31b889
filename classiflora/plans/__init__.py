"""Predefined queries over a directory of field-site tables.

Every public function takes `(spark, data_dir)` and returns a DataFrame. Plans that write
output use a new scratch directory. The `*_sql` modules define equivalent queries in plain
DuckDB SQL, which the tests use as a reference.
"""
