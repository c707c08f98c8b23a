"""Model jobs: closed forms and the checks each job promises."""

import numpy as np
import pytest

from lodestar.plans import gem_models as gm
from lodestar.plans import gems


def test_ols_matches_least_squares(spark, sf001):
    coefs = {r.term: r.coefficient for r in gm.gem_log_price_ols(spark, sf001).collect()}
    from pyspark.ml.functions import vector_to_array
    data = gm._regression_frame(spark, sf001, "full").select(
        vector_to_array("features").alias("f"), "label").toPandas()
    x = np.column_stack([np.ones(len(data)), np.vstack(data.f.values)])
    beta, *_ = np.linalg.lstsq(x, data.label.values, rcond=None)
    names = ["intercept"] + gm.feature_set("full")[1]
    for name, b in zip(names, beta):
        assert coefs[name] == pytest.approx(b, rel=1e-6, abs=1e-8)
    resid = data.label.values - x @ np.array([coefs[n] for n in names])
    assert abs(resid.sum()) < 1e-6


def test_feature_sets(spark, sf001):
    rows = {r.feature_set: r for r in gm.gem_feature_set_comparison(spark, sf001).collect()}
    assert set(rows) == {"full", "numeric", "dummies", "interactions"}
    assert rows["full"].cv_rmse < rows["dummies"].cv_rmse
    assert all(r.cv_r2 <= 1 for r in rows.values())


def test_lasso_cv(spark, sf001):
    rows = sorted(gm.gem_lasso_cv(spark, sf001).collect(), key=lambda r: r.alpha)
    assert sum(r.chosen for r in rows) == 1
    nz = [r.nonzero for r in rows]
    assert nz == sorted(nz, reverse=True)
    assert rows[-1].nonzero == 0


def test_holdout(spark, sf001):
    rows = {r.scale: r for r in gm.gem_regression_holdout(spark, sf001).collect()}
    assert rows["log"].r2 >= 0.9
    for r in rows.values():
        assert r.rmse ** 2 == pytest.approx(r.mse)


def test_tree_leaves(spark, sf001):
    rows = gm.gem_tree_leaf_summary(spark, sf001).collect()
    data = gm._indexed(spark, sf001).select("label").toPandas()
    assert len(rows) <= 8 and all(r.rows >= 10 for r in rows)
    assert sum(r.rows for r in rows) == len(data)
    weighted = sum(r.rows * r.mean_label for r in rows) / len(data)
    assert weighted == pytest.approx(data.label.mean(), abs=1e-9)


def test_forest_importance(spark, sf001):
    rows = {r.feature: r.importance for r in gm.gem_forest_importance(spark, sf001, trees=30).collect()}
    assert sum(rows.values()) == pytest.approx(1.0, abs=1e-6)
    assert all(v >= 0 for v in rows.values())
    assert rows["carat"] + rows["x"] + rows["y"] + rows["z"] >= 0.5


def test_tree_grid(spark, sf001):
    rows = gm.gem_tree_grid_search(spark, sf001).collect()
    assert len(rows) == 12 and sum(r.best for r in rows) == 1
    best = [r for r in rows if r.best][0]
    assert best.cv_accuracy == max(r.cv_accuracy for r in rows) and best.cv_accuracy >= 0.9


def test_feature_table_width(spark, sf001):
    row = gems.gem_feature_table(spark, sf001).first()
    assert len(row.features) == 26


def test_constant_label_has_no_r_squared(spark):
    from lodestar.operators.models import regression_metrics
    row = regression_metrics(spark.createDataFrame([(2.0, 1.0), (2.0, 2.0)], "label double, prediction double")).first()
    assert (row.n, row.mse, row.r2) == (2, 0.5, None)


def test_tuned_classifiers_on_held_out_rows(spark, sf0001):
    rows = gm.gem_classifier_comparison(spark, sf0001).collect()
    assert {r.family for r in rows} == {"logistic", "tree", "forest"} and sorted(r["rank"] for r in rows) == [1, 2, 3]
    assert all(r.test_accuracy > 0.75 for r in rows)
    by_rank = sorted(rows, key=lambda r: r["rank"])
    assert [r.test_accuracy for r in by_rank] == sorted((r.test_accuracy for r in rows), reverse=True)


def test_preparation_and_model_tuned_together(spark, sf001):
    rows = {(r.carat_scale, r.intercept): r for r in gm.gem_price_joint_tuning(spark, sf001).collect()}
    assert len(rows) == 4 and [k for k, r in rows.items() if r.chosen] == [("log", True)]
    assert rows["log", True].cv_rmse == min(r.cv_rmse for r in rows.values())
    assert rows["log", True].test_rmse <= 0.2
    assert all(r.test_rmse is None for k, r in rows.items() if k != ("log", True))


def test_preparation_learns_levels_from_fitted_rows(spark):
    from pyspark.ml.functions import vector_to_array
    from lodestar.operators.models import FeaturePreparation
    fitted = spark.createDataFrame([(1.0, "b"), (2.0, "a"), (3.0, None), (4.0, "c")], "n double, k string")
    model = FeaturePreparation(["n"], ["k"], logged=["n"]).fit(fitted)
    other = spark.createDataFrame([(1.0, "c"), (1.0, "a"), (1.0, "unseen"), (1.0, None)], "n double, k string")
    got = [r.f for r in model.transform(other).select(vector_to_array("features").alias("f")).collect()]
    assert model.names == ["n", "k=b", "k=c"]
    assert got == [[0.0, 0.0, 1.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0], [0.0, 0.0, 0.0]]


def test_price_models_ranked_on_held_out_listings(spark, sf001):
    rows = {r.family: r for r in gm.gem_price_model_ranking(spark, sf001).collect()}
    assert set(rows) == {"linear", "tree", "bagged", "forest"}
    assert rows["bagged"].cv_rmse <= 1.2 * rows["tree"].cv_rmse
    errors = [r.test_rmse for r in sorted(rows.values(), key=lambda r: r["rank"])]
    assert errors == sorted(errors)
    test = gems.gem_train_test_split(spark, sf001).filter("split = 'test'")
    spread = gems.listings(spark, sf001).join(test, "listing_id").agg({"price": "stddev"}).first()[0]
    assert max(errors) <= 0.75 * spread


def test_pain_odds_solve_the_likelihood_equations(spark, sf001):
    from lodestar.plans import trial
    odds = {r.term: r.odds_ratio for r in trial.trial_pain_odds(spark, sf001).collect()}
    data = trial._coded(spark, sf001, "treatment", "sex", "pain", "age", "duration").dropna(subset=["pain", "sex", "age", "duration"]).toPandas()
    y = (data.pain == "Yes").to_numpy(float)
    columns = {"age": data.age, "duration": data.duration}
    for name in ("treatment", "sex"):
        columns |= {f"{name}={v}": data[name] == v for v in sorted(data[name].dropna().unique())[1:]}
    assert set(odds) == set(columns)
    x = np.column_stack([np.ones(len(data)), *[np.asarray(c, float) for c in columns.values()]])
    beta = np.zeros(x.shape[1])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x, x.T @ (y - p))
    for name, b in zip(columns, beta[1:]):
        assert odds[name] == pytest.approx(np.exp(b), rel=1e-5)


def test_scores_of_a_saved_classifier(spark, sf001):
    rows = gm.gem_expensive_scoring(spark, sf001).collect()
    held = [r for r in rows if r.held_out]
    assert len(rows) == len({r.listing_id for r in rows}) and 0.15 < len(held) / len(rows) < 0.25
    assert all(r.predicted == (r.probability > 0.5) for r in rows)
    assert sum(r.predicted == r.expensive for r in held) >= 0.9 * len(held)
    assert abs(sum(r.probability - r.expensive for r in held)) <= 0.05 * len(held)


def test_a_loaded_pipeline_scores_alike(spark, tmp_path):
    """With a missing number, a missing level and one that training never saw."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.classification import LogisticRegression
    from lodestar.operators.models import FeaturePreparation
    rows = [(float(i % 7), "ab"[i % 2], i % 2) for i in range(40)]
    fitted = Pipeline(stages=[FeaturePreparation(["n"], ["k"]), LogisticRegression(regParam=0.1)]).fit(spark.createDataFrame(rows, "n double, k string, label int"))
    fitted.save(str(tmp_path / "model"))
    new = spark.createDataFrame([(None, "a"), (3.0, "b"), (3.0, None), (3.0, "new")], "n double, k string")
    score = lambda model: [r.probability for r in model.transform(new).collect()]
    assert score(PipelineModel.load(str(tmp_path / "model"))) == score(fitted)


def test_fold_scores_show_overfitting(spark, sf001):
    rows = gm.gem_tree_fold_scores(spark, sf001, (2, 12)).collect()
    assert {(r.depth, r.fold) for r in rows} == {(d, f) for d in (2, 12) for f in range(5)}
    mean = lambda depth, score: sum(getattr(r, score) for r in rows if r.depth == depth) / 5
    assert mean(12, "train_rmse") < mean(2, "train_rmse")
    assert mean(12, "test_rmse") / mean(12, "train_rmse") > mean(2, "test_rmse") / mean(2, "train_rmse")


def test_confusion_matrix_with_known_counts(spark):
    from lodestar.operators.models import confusion_matrix
    pred = spark.createDataFrame([(0, 0.0)] * 4 + [(0, 1.0)] * 3 + [(1, 1.0)] * 2, "label int, prediction double")
    assert {tuple(r) for r in confusion_matrix(pred).collect()} == {(0, 0, 4), (0, 1, 3), (1, 0, 0), (1, 1, 2)}


def _noisy_rows(spark):
    """Made-up points whose label follows two of three features, with noise."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql import functions as F
    x = [(F.xxhash64("id", F.lit(k)) % 1000 / 1000).alias(f"x{k}") for k in range(4)]
    rows = spark.range(0, 1500, 1, 1).select("id", *x)
    label = F.when(F.col("x0") + F.col("x1") * F.col("x1") + F.col("x3") / 2 > 0.3, 1.0).otherwise(0.0)
    return rows.select((F.col("id") % 5).cast("int").alias("fold"), label.alias("label"), array_to_vector(F.array("x0", "x1", "x2")).alias("features"))


@pytest.mark.parametrize("kind", ["tree class", "tree value", "forest class", "forest value"])
def test_tuned_trees_score_like_separate_fits(spark, kind):
    """With fewer fits: one a fold for all depths."""
    from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
    from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
    from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
    from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
    from lodestar.operators.models import cross_validate
    fits = []
    base = {"tree class": DecisionTreeClassifier, "tree value": DecisionTreeRegressor,
            "forest class": RandomForestClassifier, "forest value": RandomForestRegressor}[kind]

    class Counted(base):
        def _fit(self, rows):
            fits.append(self.getMaxDepth())
            return super()._fit(rows)

    model = Counted(seed=3, **({"numTrees": 7} if "forest" in kind else {}))
    grid = ParamGridBuilder().addGrid(model.maxDepth, [1, 3, 6]).addGrid(model.minInstancesPerNode, [1, 8]).build()
    judge = MulticlassClassificationEvaluator(metricName="accuracy") if "class" in kind else RegressionEvaluator(metricName="mse")
    rows = _noisy_rows(spark).persist()
    tuned = cross_validate(model, grid, judge, rows)
    assert sorted(fits)[:-1].count(6) >= 9 and len(fits) == 11
    separate = CrossValidator(estimator=model, estimatorParamMaps=grid, evaluator=judge, foldCol="fold", numFolds=5, parallelism=8).fit(rows)
    rows.unpersist()
    assert tuned.avgMetrics == pytest.approx(separate.avgMetrics, rel=1e-9)
    assert tuned.bestModel.toDebugString.split("\n", 1)[1] == separate.bestModel.toDebugString.split("\n", 1)[1]


def test_the_first_trees_of_a_forest_are_a_smaller_forest(spark):
    from pyspark.ml.regression import RandomForestRegressor
    from lodestar.operators.models import smaller_predictions
    rows = _noisy_rows(spark)
    forest = RandomForestRegressor(numTrees=5, maxDepth=4, seed=3).fit(rows)
    got = smaller_predictions(forest, rows.limit(40), [(4, 2), (4, 5)]).collect()
    for r in got:
        each = [tree.predict(r.features) for tree in forest.trees]
        assert r.predictions == pytest.approx([sum(each[:2]) / 2, sum(each) / 5])
