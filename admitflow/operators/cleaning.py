"""Cleaning records: tidy text, one spelling per category, no repeats."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Mapping, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from admitflow.functions.text import without_accents
from admitflow.workspace import written

# Characters with the Unicode property White_Space.
_WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


def tidy_text(value: str) -> str | None:
    """Composed characters, no outer white space, single inner spaces; null if nothing is left."""
    return _WHITE_SPACE.sub(" ", unicodedata.normalize("NFC", value)).strip(" ") or None


def spelling_key(value: str) -> str:
    """What the spellings of a category share: no case and no accents."""
    return without_accents(value.lower())


@F.pandas_udf(T.StringType())
def tidy_text_udf(values: pd.Series) -> pd.Series:
    return values.map(tidy_text, na_action="ignore")


@F.pandas_udf(T.StringType())
def spelling_key_udf(values: pd.Series) -> pd.Series:
    return values.map(spelling_key, na_action="ignore")


def usual_spellings(df: DataFrame, listed: Mapping[str, Sequence[str]]) -> DataFrame:
    """For each category column in `listed`, every value with the spelling to use.

    That is the listed value with the same key, else the spelling on most rows (ties: the
    first in code-point order). Returns `category`, `value` and `spelling`; each distinct
    value is looked at once.
    """
    values = F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("value")) for c in listed])
    counts = df.select(F.inline(values)).filter("value IS NOT NULL").groupBy("category", "value").count()
    keyed = written(counts.withColumn("key", spelling_key_udf("value")), "spellings")
    first = F.min(F.struct((-F.col("count")).alias("less"), "value"))["value"]
    known = F.create_map(*[F.lit(x) for c, names in listed.items() for n in names for x in (f"{c}:{spelling_key(n)}", n)])
    chosen = keyed.groupBy("category", "key").agg(first.alias("usual"))
    spelling = F.coalesce(F.element_at(known, F.concat_ws(":", "category", "key")), "usual")
    return keyed.join(chosen, ["category", "key"]).select("category", "value", spelling.alias("spelling"))


def clean_records(
    df: DataFrame, text: Sequence[str], listed: Mapping[str, Sequence[str]], required: Sequence[str]
) -> tuple[DataFrame, DataFrame, int]:
    """Cleaned records without repeats, those set aside, and how many repeats went.

    Text columns are tidied, and each category column of `listed` gets one spelling per
    key, by the votes of all rows. Rows without a required value are set aside. Of rows
    equal in all columns (null equals null) one stays. Cleaning a result again changes
    nothing.
    """
    tidy = written(df.withColumns({c: tidy_text_udf(c) for c in text}), "tidy-records")
    spellings = written(usual_spellings(tidy, listed), "usual-spellings")
    clean = tidy
    for column in listed:
        own = spellings.filter(F.col("category") == column).select(F.col("value").alias(column), F.col("spelling").alias("_spelling"))
        clean = clean.join(own, column, "left").withColumn(column, F.col("_spelling")).drop("_spelling")
    clean = clean.select(*df.columns)
    whole = F.lit(True)
    for column in required:
        whole = whole & F.col(column).isNotNull()
    kept = written(clean.filter(whole).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies")), "clean-records")
    repeats = kept.agg(F.sum(F.col("_copies") - 1)).first()[0] or 0
    return kept.select(*df.columns), clean.filter(~whole), repeats
