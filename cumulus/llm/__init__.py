"""Operators that turn raw web documents into language-model training data.

Each module holds one operator with a general interface over DataFrames, and
the query that applies it to a folder of Parquet tables. Nothing else in the
package imports this subpackage.
"""
