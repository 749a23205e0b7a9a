"""Data quality checks on the raw layer: schema, rules, duplicates, near misses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from admitflow.functions.text import name_key_udf, normalize_text, normalize_text_udf
from admitflow.presets import BRONZE_COLUMNS, DEFAULT_NORMALIZATION, KEY, NAME, TextNormalization


def schema_check(
    df: DataFrame, expected: Sequence[tuple[str, str]] = BRONZE_COLUMNS
) -> DataFrame:
    """Compare columns and types with an expected schema.

    One row per expected column, then one per unexpected column. bad_values
    counts non-null values that the expected type cannot hold without loss
    (a value that does not survive a round trip through the expected type);
    it is 0 when the types already match. All counts come from one pass.
    """
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    expected_types = dict(expected)
    rows, aggs = [], [F.count(F.lit(1)).alias("_rows")]
    for name, kind in expected:
        have = actual.get(name)
        bad = F.lit(0).cast("bigint")
        if have is not None and have != kind:
            c = F.col(f"`{name}`")
            there = c.try_cast(kind)
            back = there.try_cast(have)
            # Of a text only the value counts, not its spelling: 7.50 is a double.
            changed = F.lit(False) if have == "string" else ~back.eqNullSafe(c)
            lossy = c.isNotNull() & (there.isNull() | changed)
            aggs.append(F.count_if(lossy).alias(f"_bad{len(rows)}"))
            bad = F.col(f"_bad{len(rows)}")
        elif have is None:
            bad = F.lit(None).cast("bigint")
        rows.append((name, kind, have, bad))
    for name, have in actual.items():
        if name not in expected_types:
            rows.append((name, None, have, F.lit(None).cast("bigint")))
    return df.agg(*aggs).select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("column"),
                        F.lit(exp).cast("string").alias("expected"),
                        F.lit(have).cast("string").alias("actual"),
                        F.lit(exp is not None and exp == have).alias("matches"),
                        bad.alias("bad_values"),
                    )
                    for name, exp, have, bad in rows
                ]
            )
        )
    )


def quality_rules(df: DataFrame, key: str = KEY) -> DataFrame:
    """Failures per documented rule; nulls pass every rule but the key rule.

    The uniqueness rule counts every row whose key occurs more than once; it
    is computed with a partial-aggregating group-by on the key, so a hot key
    (such as a placeholder id) is pre-counted inside each task.
    """
    checks = {
        "dni_not_null": F.col(key).isNull(),
        "nota_acceso_range": F.col("nota_acceso").isNotNull()
        & (
            F.isnan("nota_acceso")
            | (F.col("nota_acceso") < 0)
            | (F.col("nota_acceso") > 10)
        ),
        "edad_range": F.col("edad").isNotNull() & ((F.col("edad") < 16) | (F.col("edad") > 80)),
        "label_binary": F.col("exito_academico").isNotNull()
        & ~F.col("exito_academico").isin(0, 1),
        "creditos_non_negative": F.col("creditos_primera_matricula").isNotNull()
        & (F.col("creditos_primera_matricula") < 0),
    }
    per_row = df.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(cond).alias(name) for name, cond in checks.items()],
    )
    duplicated = (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias("dni_unique"))
    )
    order = ["dni_not_null", "dni_unique", *[k for k in checks if k != "dni_not_null"]]
    both = per_row.withColumn("dni_unique", duplicated.scalar())
    return both.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(name).alias("rule"),
                        F.col(name).cast("bigint").alias("failed"),
                        F.col("total").alias("total"),
                    )
                    for name in order
                ]
            )
        )
    )


def duplicate_keys(df: DataFrame, key: str = KEY, name: str = NAME) -> DataFrame:
    """Keys on two or more rows, with row count, distinct versions and names.

    Versions are counted by first grouping on all columns (nulls equal), and
    names by first grouping on (key, name); both second stages are plain
    partial-aggregating counts, so a key holding a large share of the rows
    never gathers its rows in one task.
    """
    versions = (
        df.filter(F.col(key).isNotNull())
        .groupBy(*df.columns)
        .agg(F.count(F.lit(1)).alias("_copies"))
        .groupBy(key)
        .agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("versions"))
        .filter(F.col("rows") >= 2)
    )
    names = (
        df.filter(F.col(key).isNotNull() & F.col(name).isNotNull())
        .select(key, name)
        .distinct()
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("names"))
    )
    return versions.join(names, key, "left").select(
        key, "rows", "versions", F.coalesce(F.col("names"), F.lit(0)).alias("names")
    )


def unencoded_values(
    df: DataFrame, listed: TextNormalization = DEFAULT_NORMALIZATION
) -> DataFrame:
    """Raw values that miss a listed value byte for byte but match it after
    light normalization, with their row counts.

    Values are first counted per distinct raw value (a partial aggregate), so
    the normalizer only sees each distinct value once.
    """
    parts = []
    for column, values in listed.listed:
        targets = {normalize_text(v): v for v in values}
        lookup = F.create_map(*[F.lit(x) for kv in targets.items() for x in kv])
        counted = (
            df.filter(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("raw_value"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .filter(~F.col("raw_value").isin(*values))
        )
        parts.append(
            counted.select(
                F.lit(column).alias("column"),
                "raw_value",
                F.element_at(lookup, normalize_text_udf(F.col("raw_value"))).alias("matches"),
                "rows",
            ).filter(F.col("matches").isNotNull())
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def unknown_id_matches(
    df: DataFrame,
    shown: Sequence[str],
    key: str = KEY,
    name: str = NAME,
    placeholder: int = 99999999,
) -> DataFrame:
    """Rows without a real id, with the known id whose records carry the same name.

    `candidates` counts the distinct known ids of that name; `matched_dni` is set
    when there is exactly one. Every row without an id comes back once, also those
    without a name, which match nothing.
    """
    keyed = df.select(*shown, name_key_udf(name).alias("_name"))
    is_known = F.col(key).isNotNull() & (F.col(key) != placeholder)
    known = keyed.filter(is_known & F.col("_name").isNotNull()).select("_name", key).distinct()
    by_name = known.groupBy("_name").agg(F.count(key).alias("candidates"), F.min(key).alias("_only"))
    # Rows without a name are spread by their values, so they don't meet in one task.
    nameless = F.concat(F.lit("\n"), F.xxhash64(*shown).cast("string"))
    unknown = keyed.filter(~is_known).withColumn("_name", F.coalesce("_name", nameless))
    return unknown.join(by_name, "_name", "left").select(
        *shown,
        F.coalesce("candidates", F.lit(0)).alias("candidates"),
        F.when(F.col("candidates") == 1, F.col("_only")).alias("matched_dni"),
    )
