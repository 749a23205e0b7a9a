"""Light text normalization for spotting near-miss category values."""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SPACES = re.compile(" +")


def normalize_text(value: str | None) -> str | None:
    """Trim, collapse runs of spaces, lower-case and strip accents.

    Accents are removed by canonical decomposition (NFD) and dropping the
    combining marks, so composed and decomposed spellings meet.
    """
    if value is None:
        return None
    return without_accents(_SPACES.sub(" ", value.strip(" ")).lower())


def without_accents(text: str) -> str:
    decomposed = unicodedata.normalize("NFD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


@F.pandas_udf(T.StringType())
def normalize_text_udf(values: pd.Series) -> pd.Series:
    """Vectorized `normalize_text` over an Arrow batch."""
    return values.map(normalize_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def name_key_udf(names: pd.Series) -> pd.Series:
    """What spellings of a name share: no case, accents or odd spacing; null if nothing is left."""
    return names.map(lambda name: without_accents(" ".join(name.split()).lower()) or None, na_action="ignore")
