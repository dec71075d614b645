"""Operators for preparing text corpora for language-model training.

Each module holds one operator: a function from DataFrames to a DataFrame.
``queries`` binds them to table folders; ``common`` holds shared helpers.
"""
