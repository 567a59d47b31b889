"""Operators that prepare a text corpus for training language models.

They take a DataFrame of documents with `doc_id` and `text` columns. Extra columns do not affect them:
operators that return documents pass these through and overwrite only their documented output columns.
Nothing else in the library depends on this subpackage.
"""
