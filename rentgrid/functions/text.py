"""Unicode name normalization.

Spark has no built-in NFC normalization, so this one helper is an
Arrow-batched pandas UDF. It is only ever applied to the neighborhood
lookups, which hold one row per neighborhood spelling.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _fold(name):
    if name is None:
        return None
    return unicodedata.normalize("NFC", name).strip().lower()


@F.pandas_udf(T.StringType())
def folded_name(names: pd.Series) -> pd.Series:
    """NFC-normalized, outer white space removed, lower-cased; NULL stays NULL."""
    return names.map(_fold, na_action="ignore")
