"""The admissions data set's names and constants, kept in one place.

Every operator takes these as parameters; the values here are the defaults
that reproduce the admissions feature pipeline and its scoring service.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Raw (bronze) layer: the 12 columns of the applicant CSV, in file order.
BRONZE_COLUMNS: tuple[tuple[str, str], ...] = (
    ("dni", "bigint"),
    ("nombre", "string"),
    ("edad", "int"),
    ("nota_acceso", "double"),
    ("rama_bachillerato", "string"),
    ("provincia", "string"),
    ("es_extranjero", "boolean"),
    ("modalidad", "string"),
    ("programa_elegido", "string"),
    ("ano_ingreso", "int"),
    ("creditos_primera_matricula", "int"),
    ("exito_academico", "int"),
)
BRONZE_DDL = ", ".join(f"{name} {kind}" for name, kind in BRONZE_COLUMNS)

KEY = "dni"
NAME = "nombre"
LABEL = "exito_academico"
PROGRAMME = "programa_elegido"
ENTRY_YEAR = "ano_ingreso"
GRADE = "nota_acceso"
TRACK = "rama_bachillerato"
PROVINCE = "provincia"
MODALITY = "modalidad"
CREDITS = "creditos_primera_matricula"
AGE = "edad"
INTERNATIONAL = "es_extranjero"

# Model input: the nine features in the order the forest was trained on.
FEATURES: tuple[str, ...] = (
    "nota_normalizada",
    "edad",
    "creditos_ratio",
    "rama_ciencias",
    "rama_sociales",
    "rama_ingenieria",
    "es_murcia",
    "es_extranjero",
    "es_online",
)

# Layer tables of the batch chain.
BRONZE_TABLE = "bronze.admissions_raw"
SILVER_TABLE = "silver.admissions_clean"
GOLD_TABLE = "gold.ml_features"

MODEL_VERSION = "2.0.0"
FEATURE_VERSION = "2.0.0"


@dataclass(frozen=True)
class FeatureSpec:
    """How the silver features are derived from raw columns.

    Grades are scaled as (grade - center) / scale without clamping, credits as
    credits / full_year, and the indicator columns compare the raw text exactly
    (case, spacing and Unicode form all matter).
    """

    grade_column: str = GRADE
    grade_center: float = 5.0
    grade_scale: float = 5.0
    credits_column: str = CREDITS
    full_year_credits: float = 60.0
    # (output column, raw column, value that sets the flag), in silver order.
    indicators: tuple[tuple[str, str, str], ...] = (
        ("rama_ciencias", TRACK, "Ciencias"),
        ("rama_sociales", TRACK, "Ciencias Sociales"),
        ("rama_ingenieria", TRACK, "Ingeniería"),
        ("es_murcia", PROVINCE, "Murcia"),
        ("es_online", MODALITY, "Online"),
    )
    gold_ids: tuple[str, ...] = (KEY, PROGRAMME, LABEL)
    features: tuple[str, ...] = FEATURES


@dataclass(frozen=True)
class ScoringContract:
    """Per-field input contract of the scoring service; bounds are inclusive.

    Every feature is required and must be finite. Fields listed in `whole`
    must hold whole numbers; flags must be 0 or 1.
    """

    ranges: tuple[tuple[str, float | None, float | None], ...] = (
        ("nota_normalizada", 0.0, 1.0),
        ("edad", 16.0, 80.0),
        ("creditos_ratio", 0.0, None),
    )
    whole: tuple[str, ...] = ("edad",)
    flags: tuple[str, ...] = (
        "rama_ciencias",
        "rama_sociales",
        "rama_ingenieria",
        "es_murcia",
        "es_extranjero",
        "es_online",
    )
    features: tuple[str, ...] = FEATURES


@dataclass(frozen=True)
class DecisionPolicy:
    """Turns a success probability into a label and a confidence band.

    The label is `positive` at p >= threshold. The band is high when p is at
    or beyond either `high` bound, medium at or beyond a `medium` bound, low
    otherwise. All comparisons use the unrounded probability.
    """

    threshold: float = 0.5
    positive: str = "admitido"
    negative: str = "rechazado"
    high: tuple[float, float] = (0.2, 0.8)
    medium: tuple[float, float] = (0.35, 0.65)
    digits: int = 3
    model_version: str = MODEL_VERSION


@dataclass(frozen=True)
class ForestParams:
    """Random forest and split settings of the admissions model.

    The trees depend on `partitions`, the number of parts that training rows are
    dealt to; raise it with the size of the data. Of tables with more than `most_draws`
    training rows, each tree draws about that many bundles of like rows.
    """

    num_trees: int = 100
    max_depth: int = 5
    seed: int = 42
    impurity: str = "gini"
    feature_subset: str = "sqrt"
    bootstrap: bool = True
    test_fraction: float = 0.2
    split_seed: int = 42
    partitions: int = 64
    most_draws: int = 1_000_000
    features: tuple[str, ...] = FEATURES
    label: str = LABEL


@dataclass(frozen=True)
class TextNormalization:
    """Listed raw values per encoded column, for near-miss detection."""

    listed: tuple[tuple[str, tuple[str, ...]], ...] = (
        (TRACK, ("Ciencias", "Ciencias Sociales", "Ingeniería")),
        (PROVINCE, ("Murcia",)),
        (MODALITY, ("Online",)),
    )


DEFAULT_SPEC = FeatureSpec()
DEFAULT_CONTRACT = ScoringContract()
DEFAULT_POLICY = DecisionPolicy()
DEFAULT_FOREST = ForestParams()
DEFAULT_NORMALIZATION = TextNormalization()
