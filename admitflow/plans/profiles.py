"""Profiling, quality and summary jobs over the raw applicant table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from admitflow.functions.features import silver_features
from admitflow.operators import profiling, quality, summaries
from admitflow.operators.layout import spread
from admitflow.plans.layers import applicants, gold_rows
from admitflow.presets import BRONZE_COLUMNS, FEATURES, LABEL, PROGRAMME

NUMERIC_FEATURES = ("nota_normalizada", "edad", "creditos_ratio")

# Reference SQL: number of raw rows.
ROW_COUNT_SQL = "SELECT CAST(count(*) AS BIGINT) AS rows FROM applicants"


def _num(name: str, kind: str) -> str:
    if kind == "string":
        return "NULL::DOUBLE"
    if kind == "boolean":
        return f"CAST(CAST({name} AS INTEGER) AS DOUBLE)"
    return f"CAST({name} AS DOUBLE)"


def _describe_sql() -> str:
    parts = []
    for i, (name, kind) in enumerate(BRONZE_COLUMNS):
        x = _num(name, kind)
        if kind == "string":
            parts.append(
                f"SELECT {i + 1} AS position, '{name}' AS column, CAST(count({name}) AS BIGINT) AS non_null, "
                f"NULL::DOUBLE AS mean, NULL::DOUBLE AS stddev, NULL::DOUBLE AS min_num, NULL::DOUBLE AS max_num, "
                f"min({name}) AS min_text, max({name}) AS max_text FROM applicants"
            )
        else:
            parts.append(
                f"SELECT {i + 1} AS position, '{name}' AS column, CAST(count({name}) AS BIGINT) AS non_null, "
                f"avg({x}) AS mean, stddev_samp({x}) AS stddev, min({x}) AS min_num, max({x}) AS max_num, "
                f"NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text FROM applicants"
            )
    return "\nUNION ALL\n".join(parts)


# Reference SQL: per-column non-null count, mean, stddev, extremes.
COLUMN_SUMMARY_SQL = _describe_sql()


def _profile_sql(title: str) -> str:
    parts = []
    for i, (name, kind) in enumerate(BRONZE_COLUMNS):
        x = _num(name, kind)
        mean = f"avg({x})" if kind != "string" else "NULL::DOUBLE"
        sd = f"stddev_samp({x})" if kind != "string" else "NULL::DOUBLE"
        parts.append(
            f"SELECT '{title}' AS title, {i + 1} AS position, '{name}' AS column, '{kind}' AS type, "
            f"CAST(count(*) AS BIGINT) AS rows, CAST(count(*) - count({name}) AS BIGINT) AS nulls, "
            f"{mean} AS mean, {sd} AS stddev, CAST(count(DISTINCT {name}) AS BIGINT) AS distinct_values "
            f"FROM applicants"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL: one-pass profile of the raw table titled 'bronze'.
BRONZE_PROFILE_SQL = _profile_sql("bronze")

_FEATURE_VALUES_SQL = """
  SELECT 'nota_normalizada' AS feature, 1 AS o, (nota_acceso - 5) / 5.0::DOUBLE AS value FROM applicants
  UNION ALL SELECT 'edad', 2, CAST(edad AS DOUBLE) FROM applicants
  UNION ALL SELECT 'creditos_ratio', 3, CAST(creditos_primera_matricula AS DOUBLE) / 60 FROM applicants
"""

# Reference SQL: summaries and exact (smallest value reaching the share) quartiles.
FEATURE_QUARTILES_SQL = f"""
WITH v AS ({_FEATURE_VALUES_SQL}),
c AS (SELECT feature, value, count(*) AS n FROM v WHERE value IS NOT NULL GROUP BY feature, value),
r AS (SELECT feature, value,
             sum(n) OVER (PARTITION BY feature ORDER BY value ROWS UNBOUNDED PRECEDING) AS cum,
             sum(n) OVER (PARTITION BY feature) AS tot FROM c),
q AS (SELECT feature,
             min(value) FILTER (WHERE cum >= 0.25 * tot) AS q25,
             min(value) FILTER (WHERE cum >= 0.50 * tot) AS q50,
             min(value) FILTER (WHERE cum >= 0.75 * tot) AS q75 FROM r GROUP BY feature),
s AS (SELECT feature, o, count(value) AS cnt, avg(value) AS mean, stddev_samp(value) AS stddev,
             min(value) AS mn, max(value) AS mx FROM v GROUP BY feature, o)
SELECT s.feature, CAST(cnt AS BIGINT) AS count, mean, stddev, mn AS min, q25, q50, q75, mx AS max
FROM s LEFT JOIN q ON s.feature = q.feature ORDER BY o
"""


def _null_sql() -> str:
    parts = []
    for name, kind in BRONZE_COLUMNS:
        missing = f"{name} IS NULL" + (f" OR isnan({name})" if kind == "double" else "")
        parts.append(
            f"SELECT '{name}' AS column, CAST(count(*) AS BIGINT) AS rows, "
            f"CAST(count(*) FILTER (WHERE {missing}) AS BIGINT) AS nulls, "
            f"CASE WHEN count(*) = 0 THEN NULL ELSE "
            f"CAST(count(*) FILTER (WHERE {missing}) AS DOUBLE) / count(*) END AS null_share FROM applicants"
        )
    return "\nUNION ALL\n".join(parts)


# Reference SQL: missing values per column (NaN grades count as missing).
MISSING_VALUES_SQL = _null_sql()

# Reference SQL: failures per documented quality rule.
QUALITY_RULE_FAILURES_SQL = """
WITH t AS (SELECT count(*) AS total FROM applicants),
d AS (SELECT coalesce(sum(n), 0) AS dup FROM (SELECT dni, count(*) AS n FROM applicants
      WHERE dni IS NOT NULL GROUP BY dni HAVING count(*) > 1))
SELECT rule, CAST(failed AS BIGINT) AS failed, CAST(total AS BIGINT) AS total FROM (
  SELECT 1 AS o, 'dni_not_null' AS rule, (SELECT count(*) FROM applicants WHERE dni IS NULL) AS failed
  UNION ALL SELECT 2, 'dni_unique', (SELECT dup FROM d)
  UNION ALL SELECT 3, 'nota_acceso_range', (SELECT count(*) FROM applicants
      WHERE nota_acceso IS NOT NULL AND (isnan(nota_acceso) OR nota_acceso < 0 OR nota_acceso > 10))
  UNION ALL SELECT 4, 'edad_range', (SELECT count(*) FROM applicants WHERE edad < 16 OR edad > 80)
  UNION ALL SELECT 5, 'label_binary', (SELECT count(*) FROM applicants
      WHERE exito_academico IS NOT NULL AND exito_academico NOT IN (0, 1))
  UNION ALL SELECT 6, 'creditos_non_negative', (SELECT count(*) FROM applicants
      WHERE creditos_primera_matricula < 0)
) CROSS JOIN t ORDER BY o
"""

# Reference SQL: ids on several rows, with versions and distinct names.
REPEATED_IDS_SQL = """
WITH v AS (SELECT dni, count(*) AS copies FROM (SELECT DISTINCT * FROM applicants WHERE dni IS NOT NULL)
           GROUP BY dni),
r AS (SELECT dni, count(*) AS rows, count(DISTINCT nombre) AS names FROM applicants
      WHERE dni IS NOT NULL GROUP BY dni HAVING count(*) >= 2)
SELECT r.dni, CAST(r.rows AS BIGINT) AS rows, CAST(v.copies AS BIGINT) AS versions,
       CAST(r.names AS BIGINT) AS names
FROM r JOIN v ON r.dni = v.dni
"""

# Reference SQL: one-hot sums per raw track value.
TRACK_ENCODING_SQL = """
SELECT rama_bachillerato, CAST(count(*) AS BIGINT) AS rows,
  CAST(sum(CASE WHEN rama_bachillerato = 'Ciencias' THEN 1 ELSE 0 END) AS BIGINT) AS ciencias,
  CAST(sum(CASE WHEN rama_bachillerato = 'Ciencias Sociales' THEN 1 ELSE 0 END) AS BIGINT) AS sociales,
  CAST(sum(CASE WHEN rama_bachillerato = 'Ingeniería' THEN 1 ELSE 0 END) AS BIGINT) AS ingenieria
FROM applicants GROUP BY rama_bachillerato
"""

# Reference SQL: rows per label value.
ROWS_PER_LABEL_SQL = (
    "SELECT exito_academico, CAST(count(*) AS BIGINT) AS rows FROM applicants GROUP BY exito_academico"
)

# Reference SQL: distinct programmes.
PROGRAMME_LIST_SQL = "SELECT DISTINCT programa_elegido FROM applicants"

_RATES = """CAST(count(*) AS BIGINT) AS rows, CAST(count(exito_academico) AS BIGINT) AS labelled,
  CAST(count(*) FILTER (WHERE exito_academico = 1) AS BIGINT) AS successes,
  CASE WHEN count(exito_academico) = 0 THEN NULL ELSE
    CAST(count(*) FILTER (WHERE exito_academico = 1) AS DOUBLE) / count(exito_academico) END AS success_rate"""

# Reference SQL: outcome counts and success rate per programme.
PROGRAMME_OUTCOMES_SQL = f"SELECT programa_elegido, {_RATES} FROM applicants GROUP BY programa_elegido"

# Reference SQL: outcome counts, success rate and mean grade per entry year.
YEAR_OUTCOMES_SQL = (
    f"SELECT ano_ingreso, {_RATES}, avg(nota_acceso) AS mean_grade FROM applicants GROUP BY ano_ingreso"
)

# Reference SQL: ten most chosen programmes.
TOP_PROGRAMMES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, programa_elegido) AS INTEGER) AS rank,
       programa_elegido, CAST(n AS BIGINT) AS rows,
       CAST(n AS DOUBLE) / (SELECT count(*) FROM applicants) AS share
FROM (SELECT programa_elegido, count(*) AS n FROM applicants WHERE programa_elegido IS NOT NULL
      GROUP BY programa_elegido)
ORDER BY n DESC, programa_elegido LIMIT 10
"""

_ORDER = ", ".join(f"{name} ASC NULLS LAST" for name, _ in BRONZE_COLUMNS)

# Reference SQL: first 20 rows by id, then all columns.
FIRST_PAGE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {_ORDER}) AS INTEGER) AS pos, *
FROM applicants ORDER BY {_ORDER} LIMIT 20
"""


# Reference SQL: raw values that match a listed value only after trimming,
# collapsing spaces, lower-casing and stripping accents.
NEAR_MISS_VALUES_SQL = """
WITH listed AS (SELECT * FROM (VALUES ('rama_bachillerato', 'Ciencias'),
   ('rama_bachillerato', 'Ciencias Sociales'), ('rama_bachillerato', 'Ingeniería'),
   ('provincia', 'Murcia'), ('modalidad', 'Online')) v(col, val)),
raw AS (
  SELECT 'rama_bachillerato' AS col, rama_bachillerato AS raw_value FROM applicants
  UNION ALL SELECT 'provincia', provincia FROM applicants
  UNION ALL SELECT 'modalidad', modalidad FROM applicants),
norm AS (SELECT col, raw_value, count(*) AS n,
   strip_accents(lower(regexp_replace(trim(raw_value, ' '), ' +', ' ', 'g'))) AS key
   FROM raw WHERE raw_value IS NOT NULL GROUP BY col, raw_value)
SELECT n.col AS column, n.raw_value, l.val AS matches, CAST(n.n AS BIGINT) AS rows
FROM norm n JOIN listed l ON n.col = l.col
  AND n.key = strip_accents(lower(regexp_replace(trim(l.val, ' '), ' +', ' ', 'g')))
WHERE n.raw_value NOT IN (SELECT val FROM listed WHERE col = n.col)
"""


def _correlation_sql() -> str:
    names = list(FEATURES) + [LABEL]
    expr = {
        "nota_normalizada": "(nota_acceso - 5) / 5.0::DOUBLE",
        "edad": "CAST(edad AS DOUBLE)",
        "creditos_ratio": "CAST(creditos_primera_matricula AS DOUBLE) / 60",
        "rama_ciencias": "CASE WHEN rama_bachillerato = 'Ciencias' THEN 1.0 ELSE 0.0 END",
        "rama_sociales": "CASE WHEN rama_bachillerato = 'Ciencias Sociales' THEN 1.0 ELSE 0.0 END",
        "rama_ingenieria": "CASE WHEN rama_bachillerato = 'Ingeniería' THEN 1.0 ELSE 0.0 END",
        "es_murcia": "CASE WHEN provincia = 'Murcia' THEN 1.0 ELSE 0.0 END",
        "es_extranjero": "CAST(CAST(es_extranjero AS INTEGER) AS DOUBLE)",
        "es_online": "CASE WHEN modalidad = 'Online' THEN 1.0 ELSE 0.0 END",
        LABEL: "CAST(exito_academico AS DOUBLE)",
    }
    cols = ", ".join(f"{expr[n]} AS {n}" for n in names)
    parts = []
    k = 0
    for i, a in enumerate(names):
        for b in names[i + 1 :]:
            ok = f"{a} IS NOT NULL AND NOT isnan({a}) AND {b} IS NOT NULL AND NOT isnan({b})"
            parts.append(
                f"SELECT {k} AS o, '{a}' AS a, '{b}' AS b, CAST(count(*) FILTER (WHERE {ok}) AS BIGINT) AS pairs, "
                f"CASE WHEN count(*) FILTER (WHERE {ok}) >= 2 "
                f"AND stddev_samp({a}) FILTER (WHERE {ok}) * stddev_samp({b}) FILTER (WHERE {ok}) > 0 "
                f"THEN covar_samp({a}, {b}) FILTER (WHERE {ok}) / "
                f"(stddev_samp({a}) FILTER (WHERE {ok}) * stddev_samp({b}) FILTER (WHERE {ok})) END AS pearson "
                f"FROM g"
            )
            k += 1
    body = "\nUNION ALL\n".join(parts)
    return f"WITH g AS (SELECT {cols} FROM applicants)\nSELECT a, b, pairs, pearson FROM ({body}) ORDER BY o"


# Reference SQL: pairwise Pearson correlation of the features and the label.
FEATURE_CORRELATION_SQL = _correlation_sql()


def row_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.row_count(applicants(spark, data_dir))


def describe_columns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe_columns(applicants(spark, data_dir))


def table_profile_job(spark: SparkSession, data_dir: str, title: str = "bronze") -> DataFrame:
    return profiling.table_profile(spread(applicants(spark, data_dir)), title)


def feature_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_features(applicants(spark, data_dir))
    return profiling.feature_distribution(silver, NUMERIC_FEATURES)


def approx_feature_quartiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    silver = silver_features(applicants(spark, data_dir))
    return profiling.approx_quartiles(silver, NUMERIC_FEATURES)


def approx_distinct_dni_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct(applicants(spark, data_dir), "dni")


def null_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_check(applicants(spark, data_dir))


def schema_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.schema_check(applicants(spark, data_dir))


def quality_rules_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quality_rules(applicants(spark, data_dir))


def duplicate_dni_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_keys(applicants(spark, data_dir))


def unknown_id_matches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applicant records without a real id, beside the known applicant of the same name."""
    shown = ["dni", "nombre", "edad", "provincia", "programa_elegido", "ano_ingreso"]
    return quality.unknown_id_matches(applicants(spark, data_dir), shown)


def unencoded_values_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.unencoded_values(applicants(spark, data_dir))


def feature_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.correlations(spread(gold_rows(spark, data_dir)), [*FEATURES, LABEL])


def encoding_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.encoding_check(silver_features(applicants(spark, data_dir)))


def class_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.class_balance(applicants(spark, data_dir))


def programme_success_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.programme_success_rate(applicants(spark, data_dir))


def cohort_success_by_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.cohort_success_by_year(applicants(spark, data_dir))


def top_programmes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.top_values(applicants(spark, data_dir), PROGRAMME, 10)


def preview_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.preview_rows(applicants(spark, data_dir), 20)


def missing_handled(spark: SparkSession, data_dir: str, mode: str = "keep") -> DataFrame:
    """The raw table with rows missing a key or grade kept, dropped or filled."""
    return profiling.handle_missing(
        applicants(spark, data_dir), ["dni", "nota_acceso"], mode=mode
    )


