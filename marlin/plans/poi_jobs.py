"""Person-of-interest classifier jobs: splits, models, validation, tuning and the whole job.

All jobs start from the 21-feature matrix of the cleaned personnel records,
written once to the shared folder so that repeated fits read a small Parquet
copy instead of re-running the record preparation.
"""

from __future__ import annotations

import json
from itertools import product

from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marlin.operators import comparison as CM
from marlin.operators import evaluate as EV
from marlin.operators import models as MD
from marlin.operators import tuning as TU
from marlin.operators.splits import holding_out, random_split, stratified_splits
from marlin.plans.people_jobs import FEATURES, clean_dataset, feature_matrix
from marlin.session import run_dir, write_table

# Tuned presets: features kept, variance share kept by PCA, regularisation.
PRESET_K = 17
PRESET_VARIANCE = 0.5
CHOSEN_C = 1e-8
KERNEL_C, KERNEL_GAMMA = 1000.0, 1e-4


def poi_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature matrix, materialised in this run's folder."""
    return write_table(feature_matrix(clean_dataset(spark, data_dir)), run_dir(spark, "poi_matrix"))


def logistic_fitter(C: float = CHOSEN_C, k: int = len(FEATURES), pca=None, whiten: bool = False, class_weight="balanced"):
    """Min-max scaling, k-best selection, optional PCA, then L2 logistic regression.

    ``class_weight`` is "balanced" or the weight of a person of interest against any other.
    """

    def make_clf(sel):
        if class_weight == "balanced":
            return MD.fit_logistic(MD.balanced_weight(sel), C)[()]
        weight = F.when(F.col("label") > 0.5, float(class_weight)).otherwise(1.0)
        return MD.fit_logistic(sel.withColumn("weight", weight), C)[()]

    return lambda train: MD.fit_chain(train, FEATURES, make_clf, k, pca, whiten)


def linear_svc_fitter(C: float = 1.0, k: int = PRESET_K, pca=PRESET_VARIANCE, whiten: bool = True):
    return lambda train: MD.fit_chain(train, FEATURES, lambda s: MD.fit_linear_svc(MD.balanced_weight(s), C), k, pca, whiten)


def rbf_svc_fitter(C: float = 1.0, gamma: float | None = None, k: int = PRESET_K, pca=PRESET_VARIANCE,
                   whiten: bool = True, seed: int = 0):
    return lambda train: MD.fit_chain(
        train, FEATURES, lambda s: MD.fit_rbf_svc(MD.balanced_weight(s), C, gamma, seed=seed), k, pca, whiten
    )


def forest_fitter(seed: int = 0, k: int = len(FEATURES)):
    return lambda train: MD.fit_chain(train, FEATURES, lambda s: MD.fit_random_forest(s, seed=seed), k, None)


def kmeans_fitter(seed: int = 0, k: int = len(FEATURES)):
    return lambda train: MD.fit_chain(train, FEATURES, lambda s: MD.fit_kmeans(s, seed=seed), k, None)


def _holdout_predictions(spark, data_dir, fitter, seed: int = 42, test_fraction: float = 0.3) -> DataFrame:
    data = random_split(poi_matrix(spark, data_dir), "person_id", test_fraction, seed)
    model = fitter(data.where(F.col("split") == "train").drop("split"))
    return model.transform(data).select("person_id", "split", "label", "prediction")


def poi_random_split(spark: SparkSession, data_dir: str, test_fraction: float = 0.3, seed: int = 42) -> DataFrame:
    m = feature_matrix(clean_dataset(spark, data_dir))
    return random_split(m, "person_id", test_fraction, seed).select("person_id", "split")


def poi_stratified_splits(spark: SparkSession, data_dir: str, n_splits: int = 1000, test_fraction: float = 0.1,
                          seed: int = 42) -> DataFrame:
    m = feature_matrix(clean_dataset(spark, data_dir))
    return stratified_splits(m, "person_id", "label", n_splits, test_fraction, seed).select("split_id", "person_id")


def poi_logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced L2 logistic regression with C = 1e-8 on scaled features; predictions for every person."""
    return _holdout_predictions(spark, data_dir, logistic_fitter(CHOSEN_C))


def poi_linear_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout_predictions(spark, data_dir, linear_svc_fitter())


def poi_rbf_svc(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout_predictions(spark, data_dir, rbf_svc_fitter())


def poi_random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout_predictions(spark, data_dir, forest_fitter())


def poi_kmeans(spark: SparkSession, data_dir: str) -> DataFrame:
    return _holdout_predictions(spark, data_dir, kmeans_fitter())


def poi_model_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaling, 17-best selection, PCA to half the variance and logistic regression (C = 1e-3)."""
    return _holdout_predictions(spark, data_dir, logistic_fitter(1e-3, PRESET_K, PRESET_VARIANCE))


def model_candidates(k: int = len(FEATURES)) -> dict:
    """The four compared models, each on the ``k`` features with the highest F score of its training rows."""
    return {
        "logistic_regression": logistic_fitter(CHOSEN_C, k),
        "rbf_svc": rbf_svc_fitter(C=KERNEL_C, gamma=KERNEL_GAMMA, pca=None, whiten=False, k=k),
        "random_forest": forest_fitter(k=k),
        "kmeans": kmeans_fitter(k=k),
    }


def compared_counts(data: DataFrame, n_iter: int, k: int, seed: int) -> DataFrame:
    """Confusion counts of the four models on each of ``n_iter`` random 70/30 splits; every stage is refitted on each."""
    tests = holding_out("person_id", 0.3, seed, n_iter)
    return CM.compare_models(data, FEATURES, "person_id", tests, n_iter, k, CHOSEN_C, (KERNEL_C, KERNEL_GAMMA), seed)


def poi_evaluate_holdout(spark: SparkSession, data_dir: str, n_iter: int = 100, seed: int = 42) -> DataFrame:
    """Mean precision, recall and F1 of four classifiers over ``n_iter`` random splits."""
    return EV.mean_of_splits(compared_counts(poi_matrix(spark, data_dir), n_iter, len(FEATURES), seed))


def poi_evaluate_pooled(spark: SparkSession, data_dir: str, n_splits: int = 1000, seed: int = 42) -> DataFrame:
    """The chosen logistic chain refitted on each stratified split, all splits in one batched fit."""
    return EV.pooled_logistic(
        poi_matrix(spark, data_dir), FEATURES, "person_id", CHOSEN_C, len(FEATURES), n_splits, 0.1, seed
    )


def poi_evaluate_fitted(spark: SparkSession, data_dir: str, n_splits: int = 1000, seed: int = 42) -> DataFrame:
    data = poi_matrix(spark, data_dir)
    model = logistic_fitter(CHOSEN_C)(data)
    return EV.evaluate_fitted(model, data, "person_id", n_splits, 0.3, seed)


GRID = {
    "C": [1e-8, 1e-7, 1e-5, 1e-3, 1e-2, 0.1, 1.0, 10.0],
    "k": [7, 9, 10, 12, 17, len(FEATURES)],
    "class_weight": ["balanced", 8, 10, 12],
}


def _grid(spark, data_dir, n_splits: int, seed: int):
    data = poi_matrix(spark, data_dir)
    held_out = stratified_splits(data, "person_id", "label", 1, 0.2, seed).select("person_id")
    train = data.join(held_out, "person_id", "left_anti")
    table, best = EV.grid_search_logistic(
        train, FEATURES, GRID, "person_id", n_splits, 0.1, seed
    )
    return table, best, train


def poi_grid_search(spark: SparkSession, data_dir: str, n_splits: int = 10, seed: int = 42) -> DataFrame:
    """Score table of the grid; the best point (by F1) is refitted on the training rows and saved as ``bundle``."""
    table, best, train = _grid(spark, data_dir, n_splits, seed)
    model, path = logistic_fitter(**best)(train), run_dir(spark, "poi_grid_search")
    save_bundle(model, train, FEATURES, path)
    return table.withColumn("refit_n_features", F.when(F.col("best"), F.lit(len(model.selected)))).withColumn(
        "bundle", F.when(F.col("best"), F.lit(path))
    )


def poi_tune_per_metric(spark: SparkSession, data_dir: str, n_splits: int = 10, seed: int = 42) -> DataFrame:
    """Best grid point for each of precision, recall and F1, from one search."""
    table, _, _ = _grid(spark, data_dir, n_splits, seed)
    from pyspark.sql import Window

    long = table.select(
        "point", "params", F.stack(F.lit(3), *[x for m in EV.METRICS for x in (F.lit(m), F.col(m))]).alias("metric", "score")
    )
    # the window runs over the grid's score table
    w = Window.partitionBy("metric").orderBy(F.desc("score"), F.asc("point"))
    return long.withColumn("r", F.row_number().over(w)).where("r = 1").select("metric", "point", "params", "score")


def save_bundle(model, dataset: DataFrame, features, path: str) -> None:
    """Write the fitted model, its dataset and feature list together under path."""
    spark = dataset.sparkSession
    spark.createDataFrame([(EV.chain_to_json(model),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/model")
    if isinstance(model.classifier, MD.MLlibModel):
        model.classifier.model.write().overwrite().save(f"{path}/mllib")
    spark.createDataFrame([(json.dumps(list(features)),)], "value string").coalesce(1).write.mode("overwrite").text(f"{path}/features")
    dataset.write.mode("overwrite").parquet(f"{path}/dataset")


def load_bundle(spark: SparkSession, path: str):
    text = spark.read.text(f"{path}/model").first()["value"]
    kind = json.loads(text).get("mllib", {}).get("kind")
    readers = {"kmeans": KMeansModel, "forest": RandomForestClassificationModel}
    model = EV.chain_from_json(text, readers[kind].load(f"{path}/mllib") if kind else None)
    features = json.loads(spark.read.text(f"{path}/features").first()["value"])
    return model, spark.read.parquet(f"{path}/dataset"), features


def poi_model_bundle(spark: SparkSession, data_dir: str, n_splits: int = 1000) -> DataFrame:
    """Fit, save model + dataset + feature list, reload them and re-test the reloaded model."""
    data = poi_matrix(spark, data_dir)
    path = run_dir(spark, "poi_model_bundle")
    save_bundle(logistic_fitter(CHOSEN_C)(data), data, FEATURES, path)
    model, dataset, features = load_bundle(spark, path)
    scores = EV.evaluate_fitted(model, dataset, "person_id", n_splits)
    return scores.select(F.lit(path).alias("bundle"), F.lit(len(features)).alias("n_features"), "*")


def poi_identifier(spark: SparkSession, data_dir: str, n_iter: int = 100, n_splits: int = 1000, k: int = 10,
                   seed: int = 42) -> DataFrame:
    """Prepare records, compare four models on the ``k`` best features, save the best by F1, reload and re-test it.

    The saved model is tested without refitting on ``n_splits`` stratified samples, whichever model it is. It has learned
    from these rows too, so the comparison, not the re-test, tells how it does on new persons.
    """
    data, candidates = poi_matrix(spark, data_dir), model_candidates(k)
    comparison = EV.mean_of_splits(compared_counts(data, n_iter, k, seed))
    rows = {r["model"]: r for r in comparison.collect()}
    chosen = max(sorted(rows), key=lambda m: rows[m]["f1"])
    path = run_dir(spark, "poi_identifier")
    save_bundle(candidates[chosen](data), data, FEATURES, path)
    model, dataset, _ = load_bundle(spark, path)
    retest = EV.evaluate_fitted(model, dataset, "person_id", n_splits, 0.1, seed).first()
    out = [
        (m, float(r["precision"]), float(r["recall"]), float(r["f1"]), m == chosen,
         *((float(retest["precision"] or 0.0), float(retest["recall"] or 0.0), float(retest["f1"] or 0.0)) if m == chosen else (None, None, None)))
        for m, r in sorted(rows.items())
    ]
    return spark.createDataFrame(
        out,
        "model string, precision double, recall double, f1 double, chosen boolean, "
        "retest_precision double, retest_recall double, retest_f1 double",
    )


#: The full grids of the three tuned chains: features kept, inverse penalty strength, class weight and components.
TUNING = {
    "logistic_regression": ((7, 9, 12, 17, 21), "1e-7 1e-5 0.01 0.1 1 10", "8 10 12", "1 2 3"),
    "linear_svc": ((9, 12, 15, 17, 20), "1e-15 1e-5 0.01 0.1 1 10 100", "8 10 12 15 20", "1 2 3 4 5 0.25 0.5 0.75 0.9"),
    "rbf_svc": ((9, 15, 17, 21), "1e-5 0.01 0.1 1 10 100", "1 4 8 10 12 15 auto", "1 2 3 4 5 0.25 0.4 0.5 0.6 0.75 0.9 mle"),
}


def poi_tune_models(spark: SparkSession, data_dir: str, n_splits: int = 10, seed: int = 42) -> DataFrame:
    """Score every setting of three classifier chains, refit and save the best of each, and test it on held-out persons.

    The chains are saved in a new folder for ``poi_tune_models`` under the shared folder, one sub-folder per model.
    """
    data = poi_matrix(spark, data_dir)
    folder = run_dir(spark, "poi_tune_models")
    held_out = write_table(stratified_splits(data, "person_id", "label", 1, 0.2, seed), f"{folder}/held_out")
    train = write_table(data.join(held_out, "person_id", "left_anti"), f"{folder}/train")
    names = ("model", "k", "c", "w", "p", "whiten")
    settings = [
        dict(zip(names, (model, *point)))
        for model, (k, *lists) in TUNING.items()
        for point in product(k, *(v.split() for v in lists), (False, True))
    ]
    tests = stratified_splits(train, "person_id", "label", n_splits, 0.2, seed + 1)
    f1 = TU.fit_chains(train, FEATURES, "person_id", tests, n_splits, settings)[0].mean(axis=1).tolist()
    best = [max((i for i, s in enumerate(settings) if s["model"] == model), key=lambda i: (f1[i], -i)) for model in TUNING]
    scores, chains = TU.fit_chains(data, FEATURES, "person_id", held_out, 1, [settings[i] for i in best])
    ends = {}
    for i, score, chain in zip(best, scores[:, 0].tolist(), chains):
        save_bundle(chain, train, FEATURES, f"{folder}/{settings[i]['model']}")
        ends[i] = (True, score)
    rows = [(*s.values(), f1[i], *ends.get(i, (False, None))) for i, s in enumerate(settings)]
    return spark.createDataFrame(
        rows, "model string, k int, c string, w string, p string, whiten boolean, f1 double, best boolean, holdout_f1 double"
    )
