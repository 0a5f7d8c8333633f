"""Energy-per-trip model: boosted regression trees on four profile features.

Training rows are every stored profile (no hold-out): avg_speed_kmh,
rapid_accel_per_trip, harsh_brake_per_trip and avg_out_temp with NULL as 0, and
the label energy per trip with NULL as 0.  The model is an MLlib Pipeline of a
VectorAssembler and a GBTRegressor with squared loss, so fitting and scoring are
distributed and the saved model can be loaded by any later job or stream.

Learning rate: MLlib fits each tree to the negative gradient of squared error,
which is twice the residual, so a step size of s corrects 2s of the residual.
The learning rate given here is the fraction of the residual each tree corrects
(the usual boosting convention), and MLlib's step size is set to half of it.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from drivescope.operators.stored import training_set
from drivescope.schemas import ENERGY_FEATURES

TREES = 100
LEARNING_RATE = 0.1
MAX_DEPTH = 5
SEED = 42
# Rows per partition for fitting: every tree level is a small job over all rows.
# A partition of fewer than the first number isn't worth a task; beyond one
# partition per core, partitions grow up to the second number.
LEAST_ROWS, MOST_ROWS = 20_000, 200_000


def energy_pipeline(
    trees: int = TREES,
    learning_rate: float = LEARNING_RATE,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    max_bins: int = 32,
) -> Pipeline:
    assembler = VectorAssembler(inputCols=ENERGY_FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTRegressor(
        featuresCol="features",
        labelCol="label",
        predictionCol="predicted_energy",
        lossType="squared",
        maxIter=trees,
        stepSize=learning_rate / 2.0,
        maxDepth=max_depth,
        maxBins=max_bins,
        seed=seed,
        subsamplingRate=1.0,
        featureSubsetStrategy="all",
        # Walking down a shallow tree again is cheaper than storing each row's node at every level.
        cacheNodeIds=False,
        maxMemoryInMB=512,
    )
    return Pipeline(stages=[assembler, gbt])


def fit_partitions(rows: int, cores: int) -> int:
    return max(1, -(-rows // MOST_ROWS), min(cores, -(-rows // LEAST_ROWS)))


def train_energy_model(profiles: DataFrame, **params) -> PipelineModel:
    """Fit the model on every profile row."""
    rows = training_set(profiles)
    rows = rows.repartition(fit_partitions(rows.count(), profiles.sparkSession.sparkContext.defaultParallelism)).cache()
    try:
        return energy_pipeline(**params).fit(rows)
    finally:
        rows.unpersist()


def save_model(model: PipelineModel, path: str) -> None:
    """Save the model, replacing whatever the location held."""
    model.write().overwrite().save(path)


def load_model(path: str, spark: SparkSession | None = None) -> PipelineModel:
    reader = PipelineModel.read()
    return (reader.session(spark) if spark else reader).load(path)


def score(model: PipelineModel, rows: DataFrame, fill: bool = False) -> DataFrame:
    """Add predicted_energy to rows holding the four features.

    With ``fill`` NULL features become 0, as in training; otherwise NULL inputs
    score as whatever the trees do with a missing value (their result is open).
    """
    feats = rows
    if fill:
        feats = rows.withColumns({c: F.coalesce(F.col(c), F.lit(0.0)) for c in ENERGY_FEATURES})
    tmp = {c: F.col(c).cast("double") for c in ENERGY_FEATURES}
    out = model.transform(feats.withColumns(tmp))
    return out.drop("features")


def predict_energy(model: PipelineModel, scenarios: DataFrame) -> DataFrame:
    return score(model, scenarios).select("scenario_id", "predicted_energy")


def training_fit(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """label, prediction and residual for every training row."""
    scored = score(model, training_set(profiles))
    return scored.select(
        "vehicle_id",
        "label",
        "predicted_energy",
        (F.col("label") - F.col("predicted_energy")).alias("residual"),
    )


def fit_report(model: PipelineModel, profiles: DataFrame) -> DataFrame:
    """rows_used, the RMSE of predicting the label mean, and the training RMSE."""
    fit = training_fit(model, profiles)
    return fit.agg(
        F.count(F.lit(1)).alias("rows_used"),
        F.sqrt(F.var_pop("label")).alias("baseline_rmse"),
        F.sqrt(F.avg(F.col("residual") * F.col("residual"))).alias("training_rmse"),
    )


def held_out_predictions(profiles: DataFrame, folds: int = 5, **params) -> DataFrame:
    """Every profile scored by one model per fold, each trained only on the rows outside its fold.

    Columns: vehicle_id, label, fold (of the vehicle), model (the fold that was left out) and
    predicted_energy; rows with equal fold and model are held out.  A vehicle's fold is its number
    modulo ``folds``, 0 without one.  A fold whose model has no training rows gets NULL.  Models
    are fitted side by side, as each one is many small jobs that leave most of a cluster idle.
    """
    fold = F.coalesce(F.pmod("vehicle_id", F.lit(folds)), F.lit(0)).cast("int")
    present = sorted(r[0] for r in profiles.select(fold.alias("fold")).distinct().collect())
    rows = training_set(profiles).withColumn("fold", fold)
    results = profiles.sparkSession.createDataFrame([], "vehicle_id bigint, label double, fold int, model int, predicted_energy double")
    if not present:
        return results
    if len(present) == 1:
        return rows.select("vehicle_id", "label", "fold", F.col("fold").alias("model"), F.lit(None).cast("double").alias("predicted_energy"))
    fit = inheritable_thread_target(profiles.sparkSession)(lambda left_out: train_energy_model(profiles.where(fold != left_out), **params))
    with ThreadPoolExecutor(len(present)) as pool:
        for left_out, model in zip(present, pool.map(fit, present)):
            scored = score(model, rows).withColumn("model", F.lit(left_out))
            results = results.union(scored.select(results.columns))
    return results


def fold_errors(predictions: DataFrame) -> DataFrame:
    """One row per fold: the error on the rows that its model saw and on those it didn't, beside
    the error of always predicting the mean label of the training rows."""
    inside = F.col("fold") == F.col("model")
    squared = F.pow(F.col("label") - F.col("predicted_energy"), 2)
    sums = {}
    for name, own in (("train", ~inside), ("test", inside)):
        label = F.when(own, F.col("label"))
        sums |= {
            f"{name}_rows": F.count(label),
            f"{name}_rmse": F.sqrt(F.avg(F.when(own, squared))),
            f"{name}_mean": F.avg(label),
            f"{name}_variance": F.var_pop(label),
        }
    offset = F.pow(F.col("test_mean") - F.col("train_mean"), 2)
    return predictions.groupBy(F.col("model").alias("fold")).agg(*[v.alias(k) for k, v in sums.items()]).select(
        "fold",
        "train_rows",
        "test_rows",
        "train_rmse",
        "test_rmse",
        F.sqrt("train_variance").alias("train_baseline_rmse"),
        F.sqrt(F.col("test_variance") + offset).alias("test_baseline_rmse"),
    )


def leaf_sum_range(model: PipelineModel) -> tuple[float, float]:
    """Smallest and largest score the ensemble can produce (sums of extreme leaves)."""
    gbt = model.stages[-1]
    lo = hi = 0.0
    for tree, weight in zip(gbt.trees, gbt.treeWeights):
        leaves = _leaf_values(tree._call_java("rootNode"))
        vals = [weight * v for v in leaves]
        lo += min(vals)
        hi += max(vals)
    return lo, hi


def _leaf_values(node) -> list[float]:
    if node.getClass().getSimpleName() == "LeafNode":
        return [node.prediction()]
    return _leaf_values(node.leftChild()) + _leaf_values(node.rightChild())


_FITTED: dict[tuple, PipelineModel] = {}


def fitted_model(profiles: DataFrame, **params) -> PipelineModel:
    """train_energy_model, remembered for the life of the process.

    Several jobs of one application score with the model of the same profiles;
    the fit (one Spark job per tree level) is the slow part, so the fitted model
    is kept by the content of the training rows and the parameters, so new rows at
    an old path give a new model.
    """
    row = F.xxhash64(*[F.col(c) for c in sorted(profiles.columns)])
    content = profiles.agg(F.count(F.lit(1)), F.sum(row.cast("decimal(20,0)")), F.bit_xor(row)).first()
    key = (tuple(content), tuple(sorted(params.items())))
    if key not in _FITTED:
        _FITTED[key] = train_energy_model(profiles, **params)
    return _FITTED[key]
