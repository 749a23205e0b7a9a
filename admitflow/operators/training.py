"""Training the admissions forest with Spark MLlib.

The table is never collected: rows are assembled into vectors on executors,
split by a hash of their values, and the forest is grown by MLlib's
distributed tree learner. Fits are repeatable: the training rows are laid
out by a hash of their values and sorted inside each partition before the
fit, so the same rows give the same trees however the input was split.
Beyond `most_draws` rows, equal rows are drawn in bundles, so a fit's cost
stops growing with the table while every row keeps its weight.
"""

from __future__ import annotations

import logging
import math
from itertools import pairwise

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import Bucketizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from admitflow.functions.features import is_present
from admitflow.presets import DEFAULT_FOREST, ForestParams

log = logging.getLogger(__name__)

VECTOR = "_features"
WEIGHT = "_weight"
#: Into how many bins a fit cuts each feature, by MLlib's default.
BINS = 32
#: Models whose bins form at most so many cells score each cell once; the scores are broadcast.
MOST_CELLS = 2**22


def complete_features(features: tuple[str, ...]) -> Column:
    """True when all features are non-null and not NaN."""
    cond = F.lit(True)
    for name in features:
        cond = cond & is_present(F.col(name).cast("double"))
    return cond


def assemble_features(
    gold: DataFrame, params: ForestParams = DEFAULT_FOREST, key: str = "dni"
) -> tuple[DataFrame, DataFrame]:
    """(complete rows as key, label, features array<double>; incomplete rows).

    Booleans become 1.0 / 0.0. Incomplete rows are set aside, not dropped
    silently: callers count or store them.
    """
    ok = complete_features(params.features)
    complete = gold.filter(ok).select(
        key,
        params.label,
        F.array(*[F.col(c).cast("double") for c in params.features]).alias("features"),
    )
    return complete, gold.filter(~ok)


def numeric_features(df: DataFrame, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """Model features cast to double in place, so gold and requests share one input."""
    return df.withColumns({c: F.col(c).cast("double") for c in params.features})


def training_rows(gold: DataFrame, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """Gold rows with a label and all features present; repeats are kept."""
    return gold.filter(F.col(params.label).isNotNull() & complete_features(params.features))


def split_side(columns: list[str], params: ForestParams = DEFAULT_FOREST) -> Column:
    """'test' or 'train' from a seeded hash of the row's values.

    A row's side depends only on its values and the seed, so identical rows
    share a side and reruns or repartitioning never move a row.
    """
    h = F.xxhash64(F.lit(params.split_seed), *[F.col(f"`{c}`") for c in columns])
    cut = int(round(params.test_fraction * 10000))
    return F.when(F.pmod(h, F.lit(10000)) < F.lit(cut), F.lit("test")).otherwise(F.lit("train"))


def with_split(rows: DataFrame, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    return rows.withColumn("split", split_side(rows.columns, params))


def forest_pipeline(params: ForestParams = DEFAULT_FOREST) -> Pipeline:
    """Assembler (fixing the feature order) followed by the forest."""
    assembler = VectorAssembler(inputCols=list(params.features), outputCol=VECTOR)
    forest = RandomForestClassifier(
        featuresCol=VECTOR,
        labelCol="_label",
        numTrees=params.num_trees,
        maxDepth=params.max_depth,
        seed=params.seed,
        impurity=params.impurity,
        featureSubsetStrategy=params.feature_subset,
        bootstrap=params.bootstrap,
        maxBins=BINS,
        # Else every level of the trees sends all rows down from the root again.
        cacheNodeIds=True,
    )
    return Pipeline(stages=[assembler, forest])


SOURCE_POSITION = ("_source_file", "_source_row")


def with_source_position(df: DataFrame) -> DataFrame:
    """Add each row's file and row index, read from the Parquet scan.

    A row's position is fixed for a given input however Spark splits the
    files and whichever folder holds them, so it can tell identical copies
    apart without breaking repeatability.
    """
    return df.select(
        "*",
        F.col("_metadata.file_name").alias(SOURCE_POSITION[0]),
        F.col("_metadata.row_index").alias(SOURCE_POSITION[1]),
    )


def training_layout(
    train: DataFrame, params: ForestParams = DEFAULT_FOREST, partitions: int | None = None
) -> DataFrame:
    """Training rows as doubles, hash-partitioned and sorted for a repeatable fit.

    The hash covers the row's values and, when present, its source position
    (`with_source_position`): the layout, and with it MLlib's per-partition
    sampling, is the same on every run, while many identical copies of one
    row still spread over all partitions.
    """
    n = partitions or params.partitions
    cols = [*params.features, params.label]
    position = [c for c in SOURCE_POSITION if c in train.columns]
    rows = numeric_features(train.select(*cols, *position), params).withColumn(
        "_label", F.col(params.label).cast("double")
    )
    layout = [*cols, *position]
    return rows.repartition(n, F.xxhash64(*[F.col(c) for c in layout])).sortWithinPartitions(
        *layout
    )


def feature_bins(counted: DataFrame, params: ForestParams = DEFAULT_FOREST) -> Bucketizer:
    """Bins of each feature: one per value where these are few, else of about equal row counts.

    `counted` has distinct rows and how many `_rows` each stands for. Values are told
    apart to four decimals here.
    """
    centres = [(i + 0.5) / BINS for i in range(BINS)]
    values = [F.round(F.col(c), 4) for c in params.features]
    found = counted.agg(
        F.array(*[F.slice(F.array_sort(F.collect_set(v)), 1, BINS + 1) for v in values]).alias("values"),
        F.array(*[F.percentile(v, centres, F.col("_rows")) for v in values]).alias("centres"),
    ).first()
    points = [few if len(few) <= BINS else sorted(set(many)) for few, many in zip(found["values"], found["centres"], strict=True)]
    return Bucketizer(
        inputCols=list(params.features),
        outputCols=[f"_bin_{c}" for c in params.features],
        splitsArray=[[-math.inf, *([(a + b) / 2 for a, b in pairwise(p)] or p), math.inf] for p in points],
    )


def bin_number(value: Column, splits: list[float]) -> Column:
    """The number of the bin that holds a value, as `Bucketizer` counts them; null without a value.

    Plain comparisons cost a fraction of the calls that the transformer makes for each value.
    """

    def search(low: int, high: int) -> Column:
        if high - low == 1:
            return F.lit(float(low))
        middle = (low + high) // 2
        return F.when(value < splits[middle], search(low, middle)).otherwise(search(middle, high))

    return F.when(is_present(value), search(0, len(splits) - 1))


def with_bins(rows: DataFrame, bins: Bucketizer) -> DataFrame:
    """`rows` with the bin of each feature, in the output columns of `bins`."""
    columns = zip(bins.getInputCols(), bins.getOutputCols(), bins.getSplitsArray(), strict=True)
    return rows.withColumns({out: bin_number(F.col(name), splits) for name, out, splits in columns})


def bundled_rows(counted: DataFrame, bins: Bucketizer, bundle: int, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """Bundles of at most `bundle` rows with equal bins and label, with their number of rows as weight.

    The features are replaced by the numbers of their bins. A tree never tells apart
    rows that share all bins, so only the bootstrap sees the bundles: it draws them whole.
    """
    binned = with_bins(counted, bins).select(
        *[F.col(f"_bin_{c}").alias(c) for c in params.features], F.col(params.label).cast("double").alias("_label"), "_rows"
    )
    alike = binned.groupBy(*params.features, "_label").agg(F.sum("_rows").alias("_rows"))
    bundles = F.ceil(F.col("_rows") / bundle)
    return alike.select(
        *params.features,
        "_label",
        (F.col("_rows") / bundles).alias(WEIGHT),
        F.explode(F.sequence(F.lit(1).cast("long"), bundles)).alias("_bundle"),
    )


def fit_bundled(counted: DataFrame, rows: int, params: ForestParams, partitions: int) -> PipelineModel:
    """The forest of a large table, fitted on about `most_draws` weighted bundles of all its rows."""
    bins = feature_bins(counted, params)
    bundles = bundled_rows(counted, bins, math.ceil(rows / params.most_draws), params)
    layout = [*params.features, "_label", "_bundle"]
    laid_out = bundles.repartition(partitions, F.xxhash64(*layout)).sortWithinPartitions(*layout)
    laid_out = laid_out.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        assembler, forest = forest_pipeline(params).getStages()
        fitted = Pipeline(stages=[assembler, forest.setWeightCol(WEIGHT)]).fit(laid_out)
    finally:
        laid_out.unpersist()
    binned = VectorAssembler(inputCols=bins.getOutputCols(), outputCol=VECTOR)
    return PipelineModel(stages=[bins, binned, forest_of(fitted)])


def row_counts(rows: DataFrame, params: ForestParams = DEFAULT_FOREST, beside: tuple[str, ...] = ()) -> DataFrame:
    """The distinct features and labels, told apart by the columns `beside` too, and how many `_rows` have them."""
    columns = [*params.features, params.label, *beside]
    return numeric_features(rows.select(*columns), params).groupBy(*columns).agg(F.count(F.lit(1)).alias("_rows"))


def fit_forest(
    train: DataFrame,
    params: ForestParams = DEFAULT_FOREST,
    partitions: int | None = None,
    counted: DataFrame | None = None,
) -> PipelineModel:
    """Fit the forest on `train`, persisting the laid-out rows during the fit.

    Callers that have stored the `row_counts` of `train` can give them as `counted`.
    """
    counted = (row_counts(train, params) if counted is None else counted).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows = counted.agg(F.sum("_rows")).first()[0] or 0
        if rows > params.most_draws:
            return fit_bundled(counted, rows, params, partitions or params.partitions)
    finally:
        counted.unpersist()
    laid_out = training_layout(train, params, partitions).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return forest_pipeline(params).fit(laid_out)
    finally:
        laid_out.unpersist()


def forest_of(model: PipelineModel):
    return model.stages[-1]


def tree_summary(model: PipelineModel) -> DataFrame:
    """(tree, depth, nodes) per tree of the fitted forest (model metadata)."""
    rows = [(i, t.depth, t.numNodes) for i, t in enumerate(forest_of(model).trees)]
    return SparkSession.getActiveSession().createDataFrame(
        rows, "tree int, depth int, nodes int"
    )


def importances(model: PipelineModel, params: ForestParams = DEFAULT_FOREST) -> DataFrame:
    """(feature, importance, rank): mean impurity decrease normalized to sum to
    one; rank 1 is the highest, ties broken by model order."""
    values = forest_of(model).featureImportances.toArray().tolist()
    order = sorted(range(len(values)), key=lambda i: (-values[i], i))
    rank = {i: r + 1 for r, i in enumerate(order)}
    rows = [(params.features[i], float(values[i]), rank[i]) for i in range(len(values))]
    return (
        SparkSession.getActiveSession()
        .createDataFrame(rows, "feature string, importance double, rank int")
        .orderBy("rank")
    )


def forest_scores(model: PipelineModel, rows: DataFrame, inputs: list[str], out: str) -> DataFrame:
    """`rows` with the forest's probability of class 1, from the columns that hold its features."""
    forest = forest_of(model).copy().setProbabilityCol("_prob").setRawPredictionCol("_raw").setPredictionCol("_pred")
    scored = PipelineModel(stages=[VectorAssembler(inputCols=inputs, outputCol=VECTOR), forest]).transform(rows)
    return scored.withColumn(out, F.coalesce(F.get(vector_to_array(F.col("_prob")), 1), F.lit(0.0)))


def cell_scores(model: PipelineModel, rows: DataFrame, bins: Bucketizer, partitions: int) -> DataFrame:
    """`rows` with `_score`, the forest's probability of class 1, computed once for each cell.

    Rows of one cell share the bins of all features, so every tree sends them to the same
    leaf. However large a table is, it has no more cells than its bins can form.
    """
    binned, names = with_bins(rows, bins), bins.getOutputCols()
    cell = F.lit(0).cast("long")
    for name, splits in zip(names, bins.getSplitsArray(), strict=True):
        cell = cell * (len(splits) - 1) + F.col(name).cast("long")
    cells = binned.select(*names).distinct().repartition(partitions)
    scores = forest_scores(model, cells, names, "_score").select(cell.alias("_cell"), "_score")
    return binned.withColumn("_cell", cell).join(F.broadcast(scores), "_cell", "left")


def class1_probability(
    model: PipelineModel,
    df: DataFrame,
    out: str = "probability",
    params: ForestParams = DEFAULT_FOREST,
) -> DataFrame:
    """`df` with `out` = the forest's probability of class 1 (0 when the forest
    only knows class 0). Feature columns are read as doubles; the input's own
    columns are returned unchanged."""
    cols = df.columns
    inputs = [f"_in_{i}" for i in range(len(params.features))]
    scored = df.select(*cols, *[F.col(c).cast("double").alias(i) for c, i in zip(params.features, inputs, strict=True)])
    bins = next((stage.copy().setInputCols(inputs) for stage in model.stages if isinstance(stage, Bucketizer)), None)
    if bins is None:
        scored = forest_scores(model, scored, inputs, "_score")
    elif math.prod(len(splits) - 1 for splits in bins.getSplitsArray()) <= MOST_CELLS:
        scored = cell_scores(model, scored, bins, params.partitions)
    else:
        scored = forest_scores(model, with_bins(scored, bins), bins.getOutputCols(), "_score")
    return scored.select(*cols, F.col("_score").alias(out))
