"""Name keys: Unicode decomposition, which Spark has no built-in function for."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def _name_key(s: str | None) -> str:
    if not isinstance(s, str):
        return ""
    decomposed = unicodedata.normalize("NFKD", s)
    kept = "".join(ch for ch in decomposed if not unicodedata.combining(ch))
    return kept.strip()


@pandas_udf(StringType())
def _name_key_udf(names: pd.Series) -> pd.Series:
    return names.map(_name_key).astype(object)


def normalize_name(c) -> Column:
    """NFKD, combining marks removed, outer white space stripped; case kept; null gives ''.

    Arrow-batched; only the name column crosses to Python.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(_name_key_udf(c), F.lit(""))
