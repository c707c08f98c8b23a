"""Model selection on gem listings: log-price regression and an
expensive/not classifier, tuned by hashed cross-validation folds."""

from __future__ import annotations

import math
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressor, LinearRegression, RandomForestRegressor
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import models as md
from ..operators import resample as rs
from ..session import scratch_path
from .gems import (CLARITY_LEVELS, COLOR_LEVELS, CUT_LEVELS, NUMERIC, indicator_columns, listings,
                   with_expensive)

SEED = 42
FOLDS = 5


def _complete(spark: SparkSession, root: str) -> DataFrame:
    """Listings usable for regression: known cut, clarity and depth."""
    return listings(spark, root).filter(F.col("cut").isNotNull() & F.col("clarity").isNotNull()
                                        & F.col("depth").isNotNull())


def _dummies(drop_first: bool = True):
    cols, names = [], []
    for name, levels in (("cut", CUT_LEVELS), ("color", COLOR_LEVELS), ("clarity", CLARITY_LEVELS)):
        lv = levels[1:] if drop_first else levels
        cols += indicator_columns(name, name, lv)
        names += [f"{name}={x}" for x in lv]
    return cols, names


def feature_set(kind: str):
    """Columns and names of a feature set: numeric, dummies, full or
    interactions (numeric plus pairwise products, no squares)."""
    num_cols = [F.col(c).cast("double") for c in NUMERIC]
    dum_cols, dum_names = _dummies(True)
    if kind == "numeric":
        return num_cols, list(NUMERIC)
    if kind == "dummies":
        return dum_cols, dum_names
    if kind == "full":
        return num_cols + dum_cols, list(NUMERIC) + dum_names
    if kind == "interactions":
        cols, names = list(num_cols), list(NUMERIC)
        for i, a in enumerate(NUMERIC):
            for b in NUMERIC[i + 1:]:
                cols.append(F.col(a).cast("double") * F.col(b).cast("double"))
                names.append(f"{a}*{b}")
        return cols, names
    raise ValueError(kind)


def _regression_frame(spark: SparkSession, root: str, kind: str = "full") -> DataFrame:
    cols, names = feature_set(kind)
    df = rs.hash_folds(_complete(spark, root), "listing_id", FOLDS, SEED)
    return md.assemble(df, cols, names, F.ln(F.col("price").cast("double")), keep=["listing_id", "fold", "price"])


def gem_log_price_ols(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients of log price on measures and indicators."""
    cols, names = feature_set("full")
    data = _regression_frame(spark, root, "full")
    model = LinearRegression(regParam=0.0, solver="normal", fitIntercept=True).fit(data)
    rows = [("intercept", float(model.intercept))] + [(n, float(c)) for n, c in zip(names, model.coefficients)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def gem_feature_set_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Cross-validated RMSE and R^2 of least squares for four feature sets,
    all on the same folds."""
    rows = []
    for kind in ("full", "numeric", "dummies", "interactions"):
        data = _regression_frame(spark, root, kind).persist()
        mses, r2s = [], []
        for k in range(FOLDS):
            train, test = data.filter(F.col("fold") != k), data.filter(F.col("fold") == k)
            model = LinearRegression(regParam=0.0, solver="normal").fit(train)
            m = md.regression_metrics(model.transform(test)).first()
            mses.append(m["mse"])
            r2s.append(m["r2"])
        data.unpersist()
        rows.append((kind, math.sqrt(sum(mses) / FOLDS), sum(r2s) / FOLDS))
    return spark.createDataFrame(rows, "feature_set string, cv_rmse double, cv_r2 double")


def gem_lasso_cv(spark: SparkSession, root: str, n_alphas: int = 10) -> DataFrame:
    """Lasso on unscaled features: pick the penalty by 5-fold CV over a log
    grid below the smallest penalty that zeroes every coefficient."""
    cols, names = feature_set("full")
    data = _regression_frame(spark, root, "full").persist()
    frame = md.vector_to_array("features")
    wide = data.select(frame.alias("_f"), "label")
    top = wide.agg(*[F.abs(F.covar_pop(F.col("_f")[i], F.col("label"))).alias(f"c{i}") for i in range(len(names))]).first()
    alpha_max = max(top)
    alphas = [alpha_max * 10 ** (-3 * i / (n_alphas - 1)) for i in range(n_alphas)]
    # The normal-equation solver makes one pass for the Gram matrix and runs
    # the L1 iterations on that small matrix, so each fit costs one scan.
    lasso = LinearRegression(elasticNetParam=1.0, standardization=False, solver="normal", maxIter=200,
                             tol=1e-8)
    grid = ParamGridBuilder().addGrid(lasso.regParam, alphas).build()
    evaluator = RegressionEvaluator(metricName="mse")
    cv = md.cross_validate(lasso, grid, evaluator, data)
    rows = []
    for alpha, mse in zip(alphas, cv.avgMetrics):
        full = lasso.copy({lasso.regParam: alpha}).fit(data)
        nonzero = int(sum(1 for c in full.coefficients if abs(c) > 0))
        rows.append((alpha, math.sqrt(mse), nonzero))
    data.unpersist()
    best = min(range(len(rows)), key=lambda i: rows[i][1])
    return spark.createDataFrame([(a, r, n, i == best) for i, (a, r, n) in enumerate(rows)],
                                 "alpha double, cv_rmse double, nonzero int, chosen boolean")


def _classifier_frame(spark: SparkSession, root: str, drop_first: bool = False) -> DataFrame:
    """Expensive label with numeric NULLs set to -1 and indicators of all levels,
    or of all but the first, which keeps them linearly independent."""
    g = with_expensive(listings(spark, root))
    num = [F.coalesce(F.col(c).cast("double"), F.lit(-1.0)) for c in NUMERIC]
    dum, dum_names = _dummies(drop_first)
    g = rs.hash_folds(rs.hash_split(g, "listing_id", 0.2, SEED), "listing_id", FOLDS, SEED)
    return md.assemble(g, num + dum, list(NUMERIC) + dum_names, F.col("expensive").cast("double"),
                       keep=["split", "fold"]).select("split", "fold", "label", "features")


def gem_tree_grid_search(spark: SparkSession, root: str) -> DataFrame:
    """Decision-tree classifier tuned over depth and minimum leaf size."""
    data = _classifier_frame(spark, root)
    tree = DecisionTreeClassifier(impurity="gini", seed=SEED)
    depths, leaves = [3, 5, 7, 9], [1, 5, 10]
    grid = ParamGridBuilder().addGrid(tree.maxDepth, depths).addGrid(tree.minInstancesPerNode, leaves).build()
    cv = md.cross_validate(tree, grid, MulticlassClassificationEvaluator(metricName="accuracy"), data)
    settings = [(pm[tree.maxDepth], pm[tree.minInstancesPerNode], acc) for pm, acc in zip(grid, cv.avgMetrics)]
    best = max(settings, key=lambda s: (s[2], -s[0], s[1]))
    return spark.createDataFrame([(int(d), int(m), float(a), bool((d, m) == best[:2])) for d, m, a in settings],
                                 "max_depth int, min_leaf int, cv_accuracy double, best boolean")


def _candidates():
    logistic = LogisticRegression(regParam=0.0, maxIter=200, tol=1e-6)
    tree = DecisionTreeClassifier(impurity="gini", seed=SEED)
    forest = RandomForestClassifier(featureSubsetStrategy="sqrt", seed=SEED)
    return [
        ("logistic", logistic, ParamGridBuilder().build()),
        ("tree", tree, ParamGridBuilder().addGrid(tree.maxDepth, [5, 9])
         .addGrid(tree.minInstancesPerNode, [1, 10]).build()),
        ("forest", forest, ParamGridBuilder().addGrid(forest.numTrees, [20, 40])
         .addGrid(forest.maxDepth, [6, 10]).addGrid(forest.minInstancesPerNode, [1, 5]).build()),
    ]


def _tuned(spark: SparkSession, root: str, families=None):
    data = _classifier_frame(spark, root, drop_first=True).persist()
    train, test = data.filter(F.col("split") == "train").persist(), data.filter(F.col("split") == "test")
    evaluator = MulticlassClassificationEvaluator(metricName="accuracy")
    chosen = [c for c in _candidates() if not families or c[0] in families]

    def tune(candidate):
        name, est, grid = candidate
        cv = md.cross_validate(est, grid, evaluator, train)
        return name, max(cv.avgMetrics), cv.bestModel

    # The many short steps of logistic regression leave cores to the forests.
    with ThreadPool(len(chosen)) as pool:
        out = pool.map(inheritable_thread_target(spark)(tune), chosen, 1)
    train.unpersist()
    return out, test, data


def gem_classifier_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Logistic regression, a tree and a forest tuned on training rows only,
    then ranked once by held-out accuracy."""
    tuned, test, data = _tuned(spark, root)
    rows = []
    for name, cv_acc, model in tuned:
        m = md.classification_metrics(model.transform(test)).first()
        rows.append((name, float(cv_acc), float(m["accuracy"]), float(m["log_loss"])))
    data.unpersist()
    order = sorted(range(len(rows)), key=lambda i: -rows[i][2])
    rank = {i: r + 1 for r, i in enumerate(order)}
    return spark.createDataFrame([(*r, rank[i]) for i, r in enumerate(rows)],
                                 "family string, cv_accuracy double, test_accuracy double, "
                                 "test_log_loss double, rank int")


def gem_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Actual by predicted counts of the tuned forest on held-out listings."""
    tuned, test, data = _tuned(spark, root, {"forest"})
    pred = tuned[0][2].transform(test).select("label", "prediction").persist()
    out = md.confusion_matrix(pred)
    rows = out.collect()
    pred.unpersist()
    data.unpersist()
    return spark.createDataFrame(rows, "actual int, predicted int, count long")


def _indexed(spark: SparkSession, root: str) -> DataFrame:
    """Numeric measures plus category level indices (ascending text order)."""
    g = _complete(spark, root)
    idx = []
    for name, levels in (("cut", CUT_LEVELS), ("color", COLOR_LEVELS), ("clarity", CLARITY_LEVELS)):
        expr = F.lit(None).cast("double")
        for i, lv in reversed(list(enumerate(levels))):
            expr = F.when(F.col(name) == lv, float(i)).otherwise(expr)
        idx.append(expr)
    names = list(NUMERIC) + ["cut", "color", "clarity"]
    return md.assemble(g, [F.col(c).cast("double") for c in NUMERIC] + idx, names,
                       F.ln(F.col("price").cast("double")))


def gem_forest_importance(spark: SparkSession, root: str, trees: int = 100, depth: int = 8) -> DataFrame:
    """Random-forest regressor of log price; importance per input feature."""
    data = _indexed(spark, root).persist()
    forest = RandomForestRegressor(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird",
                                   seed=SEED, maxBins=64)
    model = forest.fit(data)
    names = list(NUMERIC) + ["cut", "color", "clarity"]
    imp = model.featureImportances.toArray()
    data.unpersist()
    return spark.createDataFrame([(n, float(v)) for n, v in zip(names, imp)], "feature string, importance double")


def gem_tree_leaf_summary(spark: SparkSession, root: str) -> DataFrame:
    """Depth-3 regression tree of log price: rows and mean label per leaf."""
    data = _indexed(spark, root)
    tree = DecisionTreeRegressor(maxDepth=3, minInstancesPerNode=10, leafCol="leaf", seed=SEED)
    model = tree.fit(data)
    return model.transform(data).groupBy(F.col("leaf").cast("int").alias("leaf")).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("label").alias("mean_label"))


def gem_regression_holdout(spark: SparkSession, root: str) -> DataFrame:
    """Least squares on training listings; held-out metrics on the log scale
    and, after exponentiating, in price units."""
    data = rs.hash_split(_regression_frame(spark, root, "full"), "listing_id", 0.2, SEED)
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    model = LinearRegression(regParam=0.0, solver="normal").fit(train)
    pred = model.transform(test)
    log_m = md.regression_metrics(pred).select(F.lit("log").alias("scale"), "*")
    price = pred.select(F.col("price").cast("double").alias("label"), F.exp("prediction").alias("prediction"))
    price_m = md.regression_metrics(price).select(F.lit("price").alias("scale"), "*")
    return log_m.unionByName(price_m)


def _split_listings(rows: DataFrame, label) -> DataFrame:
    """Listings with a label, a train or test mark and a fold for tuning."""
    split = rs.hash_folds(rs.hash_split(rows, "listing_id", 0.2, SEED), "listing_id", FOLDS, SEED)
    return split.withColumn("label", label)


def gem_price_joint_tuning(spark: SparkSession, root: str) -> DataFrame:
    """Carat scale and intercept of a log-price model tuned as one pipeline on
    training listings; the chosen pipeline is scored once on held-out ones."""
    rows = listings(spark, root).filter(F.col("clarity").isNotNull() & F.col("depth").isNotNull()
                                        & (F.col("carat") > 0) & (F.col("price") > 0))
    data = _split_listings(rows, F.ln(F.col("price").cast("double")))
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    prepare = md.FeaturePreparation(["carat", "depth", "table_pct"], ["cut", "color", "clarity"])
    linear = LinearRegression(regParam=0.0, solver="normal")
    grid = (ParamGridBuilder().addGrid(prepare.logged, [[], ["carat"]])
            .addGrid(linear.fitIntercept, [True, False]).build())
    cv = md.cross_validate(Pipeline(stages=[prepare, linear]), grid, RegressionEvaluator(metricName="mse"), train)
    best = min(range(len(grid)), key=lambda i: cv.avgMetrics[i])
    held_out = md.regression_metrics(cv.bestModel.transform(test)).first()["rmse"]
    return spark.createDataFrame(
        [("log" if setting[prepare.logged] else "plain", setting[linear.fitIntercept], math.sqrt(mse), i == best,
          held_out if i == best else None) for i, (setting, mse) in enumerate(zip(grid, cv.avgMetrics))],
        "carat_scale string, intercept boolean, cv_rmse double, chosen boolean, test_rmse double")


def gem_price_model_ranking(spark: SparkSession, root: str, trees: int = 20, depth: int = 10) -> DataFrame:
    """Linear, single-tree, bagged and random-forest models of price tuned on
    training listings, then ranked once by held-out error."""
    measured = F.col("depth").isNotNull() & (F.col("x") != 0) & (F.col("y") != 0) & (F.col("z") != 0)
    data = _split_listings(listings(spark, root).filter(measured), F.col("price").cast("double"))
    prepare = md.FeaturePreparation(NUMERIC, ["cut", "color"])
    data = prepare.fit(data.filter(F.col("split") == "train")).transform(data).select(
        "split", "fold", "label", "features").persist()
    train, test = data.filter(F.col("split") == "train"), data.filter(F.col("split") == "test")
    # Prices rise steeply among the few largest stones; 256 bins let trees split those.
    tree = DecisionTreeRegressor(maxBins=256, seed=SEED)
    bagged = RandomForestRegressor(numTrees=trees, maxDepth=depth, maxBins=256, featureSubsetStrategy="all",
                                   seed=SEED)
    forest = RandomForestRegressor(numTrees=trees, maxDepth=depth, maxBins=256, seed=SEED)
    families = [
        ("linear", LinearRegression(regParam=0.0, solver="normal"), ParamGridBuilder()),
        ("tree", tree, ParamGridBuilder().addGrid(tree.maxDepth, [6, depth])
         .addGrid(tree.minInstancesPerNode, [1, 10])),
        ("bagged", bagged, ParamGridBuilder()),
        ("forest", forest, ParamGridBuilder().addGrid(forest.featureSubsetStrategy, ["onethird", "0.6"])),
    ]
    rows = []
    for family, model, grid in families:
        cv = md.cross_validate(model, grid.build(), RegressionEvaluator(metricName="mse"), train)
        rows.append((family, math.sqrt(min(cv.avgMetrics)),
                     md.regression_metrics(cv.bestModel.transform(test)).first()["rmse"]))
    data.unpersist()
    rows.sort(key=lambda row: row[2])
    return spark.createDataFrame([(*row, i + 1) for i, row in enumerate(rows)],
                                 "family string, cv_rmse double, test_rmse double, rank int")


def gem_expensive_scoring(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Class and probability of every listing from a saved classifier.

    Preparation and model are learned from four fifths of the listings, saved
    together at ``path`` and loaded again, as a scoring job on another day would.
    """
    out = path or scratch_path(spark, "expensive-gems")
    rows = rs.hash_split(with_expensive(listings(spark, root)), "listing_id", 0.2, SEED)
    steps = [md.FeaturePreparation(NUMERIC, ["cut", "color", "clarity"]), LogisticRegression(labelCol="expensive")]
    Pipeline(stages=steps).fit(rows.filter(F.col("split") == "train")).save(out)
    return score_listings(rows, out).select("listing_id", (F.col("split") == "test").alias("held_out"), "expensive", "predicted", "probability")


def score_listings(rows: DataFrame, path: str) -> DataFrame:
    """``rows`` with the probability that each is expensive, and the class it makes likelier."""
    p = vector_to_array("probability")[1]
    return PipelineModel.load(path).transform(rows).withColumn("probability", p).withColumn("predicted", (F.col("probability") > 0.5).cast("int"))


def gem_tree_fold_scores(spark: SparkSession, root: str, depths: tuple[int, ...] = (2, 5, 10)) -> DataFrame:
    """Error of trees of log price on their own rows and on the fold left out, for
    each depth and fold; deep trees fall apart from shallow ones here."""
    tree = DecisionTreeRegressor(seed=SEED)
    grid = ParamGridBuilder().addGrid(tree.maxDepth, list(depths)).build()
    scores = md.fold_scores(tree, grid, RegressionEvaluator(metricName="rmse"), _regression_frame(spark, root), folds=FOLDS)
    depth = F.element_at(F.array(*map(F.lit, depths)), F.col("setting") + 1)
    return scores.select(depth.alias("depth"), "fold", F.col("train_score").alias("train_rmse"), F.col("test_score").alias("test_rmse"))
