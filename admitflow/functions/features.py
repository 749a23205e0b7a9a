"""Column expressions for the silver and gold feature layers.

All features are plain built-in expressions, so a whole layer compiles into
one fused projection inside whole-stage code generation: no shuffle, no UDF.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from admitflow.presets import DEFAULT_SPEC, FeatureSpec


def grade_scale(grade: Column, center: float = 5.0, scale: float = 5.0) -> Column:
    """(grade - center) / scale as a double; no clamping, null and NaN pass through."""
    return (grade.cast("double") - F.lit(center)) / F.lit(scale)


def exact_flag(value: Column, listed: str) -> Column:
    """1 when `value` equals `listed` byte for byte, otherwise 0 (also for null)."""
    return value.eqNullSafe(F.lit(listed)).cast("int")


def credit_ratio(credits: Column, full_year: float = 60.0) -> Column:
    """Credits as a share of a full year; values above 1 (overload) are kept."""
    return credits.cast("double") / F.lit(full_year)


def silver_columns(spec: FeatureSpec = DEFAULT_SPEC) -> dict[str, Column]:
    """The seven derived silver columns, in silver order."""
    cols: dict[str, Column] = {
        "nota_normalizada": grade_scale(
            F.col(spec.grade_column), spec.grade_center, spec.grade_scale
        )
    }
    for out, raw, value in spec.indicators:
        cols[out] = exact_flag(F.col(raw), value)
    cols["creditos_ratio"] = credit_ratio(F.col(spec.credits_column), spec.full_year_credits)
    return cols


def silver_features(bronze: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Every bronze row and column, then the seven derived features.

    No row is dropped, trimmed, filled or de-duplicated; unknown columns pass
    through unchanged.
    """
    return bronze.withColumns(silver_columns(spec))


def gold_features(silver: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Id, programme, label and the nine model features in model order."""
    return silver.select(*spec.gold_ids, *spec.features)


def bronze_to_gold(bronze: DataFrame, spec: FeatureSpec = DEFAULT_SPEC) -> DataFrame:
    """Gold rows straight from bronze; Catalyst prunes the unused raw columns."""
    return gold_features(silver_features(bronze, spec), spec)


def numeric_feature(name: str) -> Column:
    """A model feature as a double; booleans become 1.0 and 0.0."""
    return F.col(name).cast("double")


def is_present(value: Column) -> Column:
    """True when a numeric value is neither null nor NaN."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    """True when a numeric value is non-null, not NaN and not infinite."""
    return is_present(value) & (F.abs(value) != F.lit(float("inf")))
