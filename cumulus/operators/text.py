"""Text normalisation of entity names.

Spark has no Unicode normalisation or full case folding built in, so this
is a vectorised pandas UDF (Arrow batches); callers apply it to distinct
names rather than to every row.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def fold_name(s: str | None) -> str | None:
    """Unicode NFC, trimmed of surrounding white space, then fully case-folded."""
    if s is None:
        return None
    return unicodedata.normalize("NFC", s).strip().casefold()


@F.pandas_udf(T.StringType())
def normal_key(names: pd.Series) -> pd.Series:
    """The folded form of each name (see ``fold_name``)."""
    return names.map(fold_name)
