"""Generic DataFrame operators; each takes column names as arguments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, flag_col: str) -> DataFrame:
    """Rows whose boolean ``flag_col`` is true, evaluating the row's columns once.

    A plain ``where`` on a column derived from an expensive expression (JSON
    or CSV parsing) is pushed below the projection that computes it, and the
    optimizer then substitutes the expression into every reference of the
    predicate, re-running the parse many times per row. Exploding a
    one-element array that is NULL for rejected rows filters the same rows
    while the parse stays in a single projection below the generator.
    """
    cols = [c for c in df.columns if c != flag_col]
    packed = F.when(F.col(flag_col), F.array(F.struct(*[F.col(c) for c in cols])))
    return df.select(F.explode(packed).alias("__kept")).select("__kept.*")
