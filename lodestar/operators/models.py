"""Model fitting, tuning and evaluation with ``pyspark.ml``.

Folds and splits come from hashed keys, so they do not depend on partitioning.
Training sets are persisted while a grid is tuned and released afterwards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, Model
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.tuning import CrossValidator, CrossValidatorModel
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path


def assemble(df: DataFrame, columns: Sequence[Column], names: Sequence[str], label: Column | None = None,
             keep: Sequence[str] = ()) -> DataFrame:
    """Project named feature columns and assemble them into ``features``."""
    cols = [c.alias(n) for c, n in zip(columns, names)]
    extra = [label.alias("label")] if label is not None else []
    wide = df.select(*keep, *cols, *extra)
    return VectorAssembler(inputCols=list(names), outputCol="features", handleInvalid="keep").transform(wide)


class FeaturePreparation(Estimator):
    """Numeric columns, those in ``logged`` on a log scale, and 0/1 indicators
    of ``categories``, as the vector ``features``.

    Levels are learned from the fitted rows and the first of each category is
    dropped; a level unseen there sets no indicator. A missing number becomes the
    mean of the fitted rows. ``logged`` is a parameter,
    so it can be tuned together with the model that follows in a pipeline.
    """

    logged = Param(Params._dummy(), "logged", "numeric columns taken as natural logarithms",
                   TypeConverters.toListString)

    def __init__(self, numeric: Sequence[str], categories: Sequence[str], logged: Sequence[str] = ()):
        super().__init__()
        self.numeric, self.categories = list(numeric), list(categories)
        self._set(logged=list(logged))

    def _fit(self, df: DataFrame) -> PreparedFeatures:
        seen = df.agg(*[F.sort_array(F.collect_set(c)).alias(c) for c in self.categories],
                      *[F.avg(c).alias(f"mean of {c}") for c in self.numeric]).first()
        return PreparedFeatures(self.numeric, self.getOrDefault(self.logged),
                                [(c, level) for c in self.categories for level in seen[c][1:]],
                                [float(seen[f"mean of {c}"] or 0) for c in self.numeric])


class PreparedFeatures(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted :class:`FeaturePreparation`; ``names`` follow the vector.

    All it has learned is kept in parameters, so it is saved and loaded with the
    pipeline that holds it.
    """

    numeric = Param(Params._dummy(), "numeric", "numeric columns", TypeConverters.toListString)
    means = Param(Params._dummy(), "means", "what stands for a missing number", TypeConverters.toListFloat)
    logged = Param(Params._dummy(), "logged", "numeric columns taken as natural logarithms", TypeConverters.toListString)
    categories = Param(Params._dummy(), "categories", "column of each indicator", TypeConverters.toListString)
    levels = Param(Params._dummy(), "levels", "level of each indicator", TypeConverters.toListString)

    def __init__(self, numeric: Sequence[str] = (), logged: Sequence[str] = (), indicators: Sequence[tuple[str, str]] = (),
                 means: Sequence[float] = ()):
        super().__init__()
        self._set(numeric=list(numeric), logged=list(logged), means=list(means),
                  categories=[c for c, _ in indicators], levels=[level for _, level in indicators])

    @property
    def indicators(self) -> list[tuple[str, str]]:
        return list(zip(self.getOrDefault(self.categories), self.getOrDefault(self.levels)))

    @property
    def names(self) -> list[str]:
        return [*self.getOrDefault(self.numeric), *[f"{c}={level}" for c, level in self.indicators]]

    def _transform(self, df: DataFrame) -> DataFrame:
        logged = self.getOrDefault(self.logged)
        filled = [(c, F.coalesce(F.col(c).cast("double"), F.lit(m))) for c, m in zip(self.getOrDefault(self.numeric), self.getOrDefault(self.means))]
        numbers = [F.ln(value) if c in logged else value for c, value in filled]
        flags = [F.when(F.col(c) == level, 1.0).otherwise(0.0) for c, level in self.indicators]
        return df.withColumn("features", array_to_vector(F.array(*numbers, *flags)))


def cross_validate(estimator: Estimator, grid: list, evaluator: Evaluator, train: DataFrame,
                   fold_col: str = "fold", folds: int = 5, parallelism: int = 8) -> CrossValidatorModel:
    """Score every setting by k-fold CV on ``train`` and refit the best.

    Returns the fitted CrossValidatorModel; ``avgMetrics`` follows ``grid``. Trees
    and forests that differ only in depth or number of trees are grown once a fold.
    """
    cached = train.is_cached  # the caller's cache stays
    train = train.persist()
    try:
        rows = _gathered(train, _statistics(estimator, grid))
        if estimator.hasParam("maxDepth") and evaluator.hasParam("predictionCol") and evaluator.getOrDefault("metricName") != "logLoss":
            return _cross_validate_trees(estimator, grid, evaluator, rows, fold_col, folds, parallelism)
        return CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, foldCol=fold_col,
                              numFolds=folds, parallelism=parallelism).fit(rows)
    finally:
        if not cached:
            train.unpersist()


def _statistics(estimator: Estimator, grid: list) -> int:
    """Bins of all nodes in the lowest level of a tree, for each feature."""
    if not estimator.hasParam("maxDepth"):
        return 0
    return max(2 ** e.getOrDefault("maxDepth") * e.getOrDefault("maxBins") for e in map(estimator.copy, grid))


def _gathered(rows: DataFrame, least: int = 0) -> DataFrame:
    """``rows`` in no more partitions than their number calls for.

    Every partition sends statistics of all tree nodes in each step of a fit, and
    several fits run at once, so partitions with fewer rows than such statistics
    (``least``) cost more than they help.
    """
    count, cores = rows.count(), rows.sparkSession.sparkContext.defaultParallelism
    return rows.coalesce(max(1, min(cores, math.ceil(count / max(50_000, least))), math.ceil(count / 2_000_000)))


def _cross_validate_trees(estimator: Estimator, grid: list, evaluator: Evaluator, train: DataFrame,
                          fold_col: str, folds: int, parallelism: int) -> CrossValidatorModel:
    """A tree grown to depth 9 holds the one of depth 5 in its upper levels, and 40
    trees hold 20, so only the largest of such settings is fitted in each fold."""
    spark = train.sparkSession
    seen = {row[0] for row in train.select(fold_col).distinct().collect()}
    if seen != set(range(folds)):
        raise ValueError(f"every fold from 0 to {folds - 1} needs rows, and no others may occur; found {seen}")
    sized = [p for p in ("maxDepth", "numTrees") if estimator.hasParam(p)]
    sizes = [tuple(estimator.copy(setting).getOrDefault(p) for p in sized) for setting in grid]
    families: dict[frozenset, list[int]] = {}
    for i, setting in enumerate(grid):
        families.setdefault(frozenset((p.name, v) for p, v in setting.items() if p.name not in sized), []).append(i)
    scores = np.zeros((folds, len(grid)))

    def score(task: tuple[int, list[int]]) -> None:
        fold, members = task
        largest = {estimator.getParam(p): max(sizes[i][k] for i in members) for k, p in enumerate(sized)}
        model = estimator.copy({**grid[members[0]], **largest}).fit(train.where(F.col(fold_col) != fold))
        answers = smaller_predictions(model, train.where(F.col(fold_col) == fold), [sizes[i] for i in members]).persist()
        for k, i in enumerate(members):
            scores[fold, i] = evaluator.evaluate(answers.withColumn(evaluator.getOrDefault("predictionCol"), F.col("predictions")[k]))
        answers.unpersist()

    with ThreadPool(parallelism) as pool:
        pool.map(inheritable_thread_target(spark)(score), [(fold, members) for fold in range(folds) for members in families.values()], 1)
    means = scores.mean(axis=0)
    best = int(means.argmax() if evaluator.isLargerBetter() else means.argmin())
    return CrossValidatorModel(estimator.fit(train, grid[best]), means.tolist())


def smaller_predictions(model: Model, rows: DataFrame, sizes: Sequence[tuple[int, ...]]) -> DataFrame:
    """``rows`` with ``predictions``: for each (depth, number of trees) of ``sizes``,
    what ``model`` predicts when cut to that depth and to its first trees.

    The number of trees is left out for a single tree.
    """
    depths = sorted({size[0] for size in sizes})
    starts, votes = _leaf_votes(model, depths)
    classes = model.hasParam("probabilityCol")

    @F.pandas_udf("array<double>")
    def predicted(leaves):
        at = np.stack(leaves.to_numpy()).astype(np.int64) + starts if len(leaves) else np.empty((0, len(starts)), np.int64)
        found = []
        for depth, *trees in sizes:
            total = votes[depths.index(depth)][at[:, :trees[0] if trees else 1]].sum(axis=1)
            found.append(total.argmax(axis=1) if classes else total[:, 0] / (trees[0] if trees else 1))
        return leaves.__class__(list(np.stack(found, axis=1).astype(float)))

    leaf = "_leaf"
    one = not hasattr(model, "trees")
    placed = model.copy({model.leafCol: leaf}).transform(rows)
    return placed.select(*rows.columns, predicted(F.array(leaf) if one else vector_to_array(leaf)).alias("predictions"))


def _leaf_votes(model: Model, depths: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
    """Where each tree's leaves start, and every leaf's vote for each of ``depths``.

    A vote holds the share of each class, or the mean label. It is that of the node
    above the leaf where a tree of that depth ends.
    """
    spark = SparkSession.active()
    path = scratch_path(spark, "trees")
    model.save(path)
    table = spark.read.parquet(f"{path}/data")
    table = table.select("treeID", "nodeData.*") if "treeID" in table.columns else table.withColumn("treeID", F.lit(0))
    nodes = table.select("treeID", "id", "leftChild", "rightChild", "prediction", "impurityStats").toPandas().sort_values(["treeID", "id"])
    tree, own = nodes["treeID"].to_numpy(), np.arange(len(nodes))
    root = np.searchsorted(tree, tree)
    left, right = nodes["leftChild"].to_numpy() + root, nodes["rightChild"].to_numpy() + root
    leaf, answer = nodes["leftChild"].to_numpy() < 0, nodes["prediction"].to_numpy()
    levels = [np.unique(root)]
    while len(inner := levels[-1][~leaf[levels[-1]]]):
        levels.append(np.concatenate([left[inner], right[inner]]))
    if model.hasParam("probabilityCol"):
        value = np.stack(nodes["impurityStats"].to_numpy())
        value = value / np.maximum(value.sum(axis=1, keepdims=True), 1e-300)
    else:
        value = answer[:, None]
    votes = []
    for depth in depths:
        ends, end = leaf.copy(), own.copy()
        for level, at in reversed(list(enumerate(levels))):  # like a fit, joins leaves that agree
            a, b = left[at], right[at]
            ends[at] |= (level >= depth) | (~leaf[at] & ends[a] & ends[b] & (answer[a] == answer[b]))
        for at in levels:
            inner = at[~leaf[at]]
            for child in (left[inner], right[inner]):
                end[child] = np.where(ends[end[inner]], end[inner], child)
        votes.append(value[end[leaf]])
    return np.searchsorted(tree[leaf], np.unique(tree)), np.stack(votes)


def regression_metrics(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """n, MSE, RMSE and R^2 = 1 - SSE/SST in one aggregate; R^2 is NULL for a constant label."""
    err = F.col(label) - F.col(prediction)
    agg = pred.agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                   F.sum(err * err).alias("_sse"), F.var_pop(label).alias("_vp"))
    return agg.select("n", "mse", F.sqrt("mse").alias("rmse"),
                      (1 - F.try_divide(F.col("_sse"), F.col("_vp") * F.col("n"))).alias("r2"))


def classification_metrics(pred: DataFrame, label: str = "label") -> DataFrame:
    """Accuracy and log loss (from the positive-class probability)."""
    p1 = vector_to_array("probability")[1]
    p = F.least(F.greatest(F.when(F.col(label) == 1, p1).otherwise(1 - p1), F.lit(1e-15)), F.lit(1.0))
    return pred.agg(F.avg((F.col("prediction") == F.col(label)).cast("double")).alias("accuracy"),
                    F.avg(-F.ln(p)).alias("log_loss"))


def confusion_matrix(pred: DataFrame, classes: Sequence[int] = (0, 1), label: str = "label") -> DataFrame:
    """Actual by predicted counts, every class pair present."""
    counts = pred.groupBy(F.col(label).cast("int").alias("actual"),
                          F.col("prediction").cast("int").alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    spark = pred.sparkSession
    pairs = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    return pairs.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("count", F.lit(0).cast("long")).alias("count"))


def fold_scores(estimator: Estimator, grid: list, evaluator: Evaluator, data: DataFrame,
                fold_col: str = "fold", folds: int = 5, parallelism: int = 8) -> DataFrame:
    """setting (its place in ``grid``), fold, train_score and test_score: how each
    setting does on the rows it learned from and on those of the fold left out.

    A large gap between the two shows a model that learns its rows by heart.
    """
    cv = CrossValidator(estimator=estimator, estimatorParamMaps=grid, evaluator=evaluator, foldCol=fold_col,
                        numFolds=folds, parallelism=parallelism, collectSubModels=True)
    cached = data.is_cached
    data = data.persist()
    try:
        models = cv.fit(data).subModels
        score = lambda model, rows: float(evaluator.evaluate(model.transform(rows)))
        rows = [(setting, fold, score(model, data.where(F.col(fold_col) != fold)), score(model, data.where(F.col(fold_col) == fold)))
                for fold, settings in enumerate(models) for setting, model in enumerate(settings)]
    finally:
        if not cached:
            data.unpersist()
    return data.sparkSession.createDataFrame(rows, "setting int, fold int, train_score double, test_score double")
