"""Canonical place-name keys.

Spark has no Unicode normalisation function, so NFC and full case folding run
in a small vectorised pandas UDF; everything around it stays in the JVM.
"""

import re
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACE_RUN = re.compile(r"\s+")


def canonical_name(name: str | None) -> str | None:
    """NFC form, outer white space trimmed, inner runs made one space, case-folded."""
    if name is None:
        return None
    text = unicodedata.normalize("NFC", name).strip()
    text = _SPACE_RUN.sub(" ", text).casefold()
    # Folding can decompose a few characters; recompose so the key is a fixed point.
    return unicodedata.normalize("NFC", text)


def _canonical_names(names: pd.Series) -> pd.Series:
    # Names repeat from row to row, so each is made canonical once a batch.
    keys = {name: canonical_name(name) for name in names.dropna().unique()}
    return names.map(keys)


def name_key(name: Column) -> Column:
    return F.pandas_udf(_canonical_names, T.StringType())(name)
