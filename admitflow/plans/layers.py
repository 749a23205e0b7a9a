"""Jobs over the raw applicant table: feature columns and the three layers.

Each job takes a session and the folder holding the source tables and
returns a DataFrame; jobs that store layers write them under the shared
folder named by `spark.checkpoint.dir`.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.functions.features import (
    credit_ratio,
    exact_flag,
    gold_features,
    grade_scale,
    silver_features,
)
from admitflow.operators.cleaning import clean_records, spelling_key
from admitflow.operators.summaries import layer_counts
from admitflow.presets import (
    BRONZE_COLUMNS,
    BRONZE_TABLE,
    DEFAULT_NORMALIZATION,
    DEFAULT_SPEC,
    GOLD_TABLE,
    GRADE,
    KEY,
    MODALITY,
    PROGRAMME,
    PROVINCE,
    SILVER_TABLE,
    TRACK,
)
from admitflow.sources.tables import change_layer_format, layer_path, read_table, save_layer, save_partitioned, scan_layer
from admitflow.workspace import job_folder

log = logging.getLogger(__name__)


def applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw applicant records, read as the bronze layer."""
    return read_table(spark, data_dir, "applicants")


def layer_location(spark: SparkSession, data_dir: str) -> str:
    return job_folder(spark, data_dir, "warehouse")


# Reference SQL: the derived feature expressions over the raw table.
FEATURE_EXPRESSIONS_SQL = """
  (nota_acceso - 5) / 5.0::DOUBLE AS nota_normalizada,
  CAST(coalesce(rama_bachillerato = 'Ciencias', false) AS INTEGER) AS rama_ciencias,
  CAST(coalesce(rama_bachillerato = 'Ciencias Sociales', false) AS INTEGER) AS rama_sociales,
  CAST(coalesce(rama_bachillerato = 'Ingeniería', false) AS INTEGER) AS rama_ingenieria,
  CAST(coalesce(provincia = 'Murcia', false) AS INTEGER) AS es_murcia,
  CAST(coalesce(modalidad = 'Online', false) AS INTEGER) AS es_online,
  CAST(creditos_primera_matricula AS DOUBLE) / 60 AS creditos_ratio
"""

# Reference SQL: the silver layer (bronze columns plus seven features).
SILVER_ROWS_SQL = f"SELECT *, {FEATURE_EXPRESSIONS_SQL} FROM applicants"

# Reference SQL: the gold layer (id, programme, label, nine features).
GOLD_ROWS_SQL = f"""
SELECT dni, programa_elegido, exito_academico, nota_normalizada, edad, creditos_ratio,
       rama_ciencias, rama_sociales, rama_ingenieria, es_murcia, es_extranjero, es_online
FROM ({SILVER_ROWS_SQL}) AS silver
"""

# Reference SQL: each single-feature projection.
GRADE_SCALE_SQL = "SELECT dni, nota_acceso, (nota_acceso - 5) / 5.0::DOUBLE AS nota_normalizada FROM applicants"
TRACK_FLAGS_SQL = """
SELECT dni, rama_bachillerato,
  CAST(coalesce(rama_bachillerato = 'Ciencias', false) AS INTEGER) AS rama_ciencias,
  CAST(coalesce(rama_bachillerato = 'Ciencias Sociales', false) AS INTEGER) AS rama_sociales,
  CAST(coalesce(rama_bachillerato = 'Ingeniería', false) AS INTEGER) AS rama_ingenieria
FROM applicants
"""
REGION_FLAG_SQL = "SELECT dni, provincia, CAST(coalesce(provincia = 'Murcia', false) AS INTEGER) AS es_murcia FROM applicants"
MODALITY_FLAG_SQL = "SELECT dni, modalidad, CAST(coalesce(modalidad = 'Online', false) AS INTEGER) AS es_online FROM applicants"
CREDIT_RATIO_SQL = "SELECT dni, creditos_primera_matricula, CAST(creditos_primera_matricula AS DOUBLE) / 60 AS creditos_ratio FROM applicants"
RAW_ROWS_SQL = "SELECT * FROM applicants"
LAYER_ROW_COUNTS_SQL = """
SELECT layer, CAST(n AS BIGINT) AS rows FROM (
  SELECT 'bronze' AS layer, count(*) AS n, 1 AS o FROM applicants
  UNION ALL SELECT 'silver', count(*), 2 FROM applicants
  UNION ALL SELECT 'gold', count(*), 3 FROM applicants) ORDER BY o
"""


def grade_scale_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Access grade normalized as (grade - 5) / 5, unclamped."""
    spec = DEFAULT_SPEC
    return applicants(spark, data_dir).select(
        "dni",
        "nota_acceso",
        grade_scale(F.col("nota_acceso"), spec.grade_center, spec.grade_scale).alias(
            "nota_normalizada"
        ),
    )


def track_one_hot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """School track as three exact-match 0/1 columns."""
    tracks = [t for t in DEFAULT_SPEC.indicators if t[1] == "rama_bachillerato"]
    return applicants(spark, data_dir).select(
        "dni",
        "rama_bachillerato",
        *[exact_flag(F.col(raw), value).alias(out) for out, raw, value in tracks],
    )


def region_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the province is exactly 'Murcia'."""
    return applicants(spark, data_dir).select(
        "dni", "provincia", exact_flag(F.col("provincia"), "Murcia").alias("es_murcia")
    )


def modality_flag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """1 when the study mode is exactly 'Online'."""
    return applicants(spark, data_dir).select(
        "dni", "modalidad", exact_flag(F.col("modalidad"), "Online").alias("es_online")
    )


def credit_ratio_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-year credits over a full 60-credit year, overload kept."""
    return applicants(spark, data_dir).select(
        "dni",
        "creditos_primera_matricula",
        credit_ratio(F.col("creditos_primera_matricula"), DEFAULT_SPEC.full_year_credits).alias(
            "creditos_ratio"
        ),
    )


def silver_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store silver.admissions_clean; returns the stored table."""
    location = layer_location(spark, data_dir)
    silver = silver_features(applicants(spark, data_dir))
    save_layer(spark, silver, SILVER_TABLE, location)
    return scan_layer(spark, SILVER_TABLE, location)


def gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold rows computed from the raw table without storing anything."""
    return gold_features(silver_features(applicants(spark, data_dir)))


def gold_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store gold.ml_features; returns the stored table."""
    location = layer_location(spark, data_dir)
    save_layer(spark, gold_rows(spark, data_dir), GOLD_TABLE, location)
    return scan_layer(spark, GOLD_TABLE, location)


def layer_save_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw table as bronze.admissions_raw and read it back."""
    location = layer_location(spark, data_dir)
    save_layer(spark, applicants(spark, data_dir), BRONZE_TABLE, location)
    return scan_layer(spark, BRONZE_TABLE, location)


def layer_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read bronze.admissions_raw by name, storing it first if absent."""
    location = layer_location(spark, data_dir)
    if layer_path(spark, BRONZE_TABLE, location) is None:
        save_layer(spark, applicants(spark, data_dir), BRONZE_TABLE, location)
    return scan_layer(spark, BRONZE_TABLE, location)


def partitioned_save_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store gold partitioned by programme, one folder per value, and read it back."""
    location = job_folder(spark, data_dir, "partitioned")
    return save_partitioned(
        spark, gold_rows(spark, data_dir), "gold.ml_features_by_programme", location, PROGRAMME
    )


def layer_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each stored layer after a run of the chain."""
    bronze = layer_save_job(spark, data_dir)
    location = layer_location(spark, data_dir)
    save_layer(spark, silver_features(bronze), SILVER_TABLE, location)
    silver = scan_layer(spark, SILVER_TABLE, location)
    save_layer(spark, gold_features(silver), GOLD_TABLE, location)
    gold = scan_layer(spark, GOLD_TABLE, location)
    return layer_counts([("bronze", bronze), ("silver", silver), ("gold", gold)])


# Category columns and the values that features look for.
CATEGORIES = {column: () for column in (TRACK, PROVINCE, MODALITY, PROGRAMME)} | dict(DEFAULT_NORMALIZATION.listed)
CLEANED_TABLE = "silver.admissions_tidied"
SET_ASIDE_TABLE = "silver.admissions_without_id_or_grade"


def clean_silver_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver layer from cleaned records, so that each flag finds all its rows.

    Text is tidied, each category has one spelling, and exact repeats go. Records without
    an id or a grade are stored in a table of their own.
    """
    location = layer_location(spark, data_dir)
    text = [name for name, kind in BRONZE_COLUMNS if kind == "string"]
    clean, aside, repeats = clean_records(applicants(spark, data_dir), text, CATEGORIES, (KEY, GRADE))
    log.warning("repeated records removed: %d", repeats)
    save_layer(spark, aside, SET_ASIDE_TABLE, location)
    save_layer(spark, silver_features(clean), CLEANED_TABLE, location)
    return scan_layer(spark, CLEANED_TABLE, location)


def layer_format_change_job(spark: SparkSession, data_dir: str, fmt: str = "orc") -> DataFrame:
    """Store the three layers, move them to another format, and read silver by its name."""
    location = job_folder(spark, data_dir, "reformatted")
    bronze = applicants(spark, data_dir)
    silver = silver_features(bronze)
    tables = {BRONZE_TABLE: bronze, SILVER_TABLE: silver, GOLD_TABLE: gold_features(silver)}
    for table, rows in tables.items():
        save_layer(spark, rows, table, location)
    change_layer_format(spark, list(tables), location, fmt)
    return scan_layer(spark, SILVER_TABLE, location)


# Reference SQL: silver features of cleaned applicants. White space is Unicode's.
_TEXT = ("nombre", TRACK, PROVINCE, MODALITY, PROGRAMME)
_SPACE = "[\\t-\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+"


def _cleaned_silver_sql() -> str:
    tidy = ", ".join(f"nullif(trim(regexp_replace(nfc_normalize({c}), '{_SPACE}', ' ', 'g'), ' '), '') AS {c}" for c in _TEXT)
    votes, joins, chosen = [], [], []
    for column, listed in CATEGORIES.items():
        names = " ".join(f"WHEN '{strip}' THEN '{name}'" for name in listed for strip in [spelling_key(name)])
        key = f"strip_accents(lower({column}))"
        usual = f"CASE {key} {names} ELSE arg_min({column}, (-n, {column})) END" if names else f"arg_min({column}, (-n, {column}))"
        votes.append(f"{column}_votes AS (SELECT {key} AS k, {usual} AS v FROM (SELECT {column}, count(*) AS n FROM tidy GROUP BY 1) GROUP BY 1)")
        joins.append(f"LEFT JOIN {column}_votes ON {column}_votes.k = strip_accents(lower(tidy.{column}))")
        chosen.append(f"{column}_votes.v AS {column}")
    return f"""
WITH tidy AS (SELECT * REPLACE ({tidy}) FROM applicants), {", ".join(votes)},
clean AS (SELECT DISTINCT tidy.* REPLACE ({", ".join(chosen)}) FROM tidy {" ".join(joins)}
  WHERE dni IS NOT NULL AND nota_acceso IS NOT NULL)
SELECT *, {FEATURE_EXPRESSIONS_SQL} FROM clean
"""


CLEANED_SILVER_SQL = _cleaned_silver_sql()
