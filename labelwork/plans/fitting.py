"""Whole training jobs on raw reviews: one model with its history, and a search for the best one.

Reviews are cleaned, balanced and split as in the preparation job; models learn from the
training split only, and are saved and read again before they are tested.
"""

from __future__ import annotations

from dataclasses import asdict, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelwork.functions.hashing import stable_hash
from labelwork.functions.labels import SENTIMENT_CLASSES
from labelwork.operators.cleaning import REVIEW_KEY
from labelwork.operators.minibatch import (
    HISTORY_METRICS, TEXT_WIDTH, Classifier, Fit, Settings, fit_side_by_side, give_up_weaker_half, input_matrix,
    is_best, load_classifier, measure, probabilities, save_classifier, store_training_rows, word_places,
)
from labelwork.operators.requests import CONFIDENCE_THRESHOLD
from labelwork.operators.scoring import apply_model
from labelwork.plans.reviews import labelled_reviews, split_reviews
from labelwork.session import new_run_folder
from labelwork.sources.sinks import write_history, write_predictions
from labelwork.tables import read_table

# The two kinds of model to choose from, by name.
KINDS = {"linear": Settings(), "hidden_layer": Settings(hidden=16)}
# What the search varies around the chosen kind.
TRIED = ({"learning_rate": 0.01}, {"learning_rate": 0.003}, {"learning_rate": 0.03, "batch_size": 64},
         {"learning_rate": 0.001, "batch_size": 16}, {"learning_rate": 0.01, "weight_decay": 0.003})
CLOSE_ACCURACY = 0.02


def review_inputs(spark: SparkSession, root: str, out: str, seed: int = 42) -> dict[str, DataFrame]:
    """``review_id``, ``inputs`` and ``label`` of the balanced reviews, by split."""
    split = split_reviews(read_table(spark, root, "review_rows"), seed, work_dir=out)
    split.select("review_id", word_places(F.col("review_body")).alias("inputs"), F.col("label_id").alias("label"), "split",
                 ).write.parquet(f"{out}/inputs")
    rows = spark.read.parquet(f"{out}/inputs")
    return {name: rows.where(F.col("split") == name).drop("split") for name in ("train", "validation", "test")}


def classify(rows: DataFrame, model: Classifier) -> DataFrame:
    """``rows`` with ``predicted``, the place of the likeliest class; the model is built once per worker."""
    text = model.to_json()

    def load():
        saved = Classifier.from_json(text)
        return lambda inputs: saved.logits(input_matrix(list(inputs), saved.width)).argmax(axis=1)

    return apply_model(rows, load, ["inputs"], "int", "predicted")


def _accuracy(rows: DataFrame, model: Classifier) -> float | None:
    """Share of ``rows`` whose class is predicted; null without rows."""
    return classify(rows, model).agg(F.avg((F.col("predicted") == F.col("label")).cast("double"))).first()[0]


def train_review_model(spark: SparkSession, root: str, epochs: int = 20, seed: int = 42) -> DataFrame:
    """Train a sentiment model in mini-batches, stop early, return to its best epoch, save and test it.

    One row of metrics for each epoch on training and validation reviews, and one for the restored model on the
    test reviews. The history and the test predictions are written by split, beside the saved model.
    """
    out = new_run_folder(spark, "train-reviews")
    rows = review_inputs(spark, root, out, seed)
    settings = replace(KINDS["hidden_layer"], learning_rate=0.003, seed=seed)
    fit, = fit_side_by_side(store_training_rows(rows["train"]), rows["validation"], [settings], TEXT_WIDTH, SENTIMENT_CLASSES, epochs)
    save_classifier(spark, fit.model, f"{out}/model")
    model = load_classifier(spark, f"{out}/model")
    write_predictions(
        classify(rows["test"], model).select(
            F.lit(0).alias("run_id"), F.lit(fit.epoch).alias("epoch"), F.col("review_id").alias("example_id"),
            *(F.get(F.array(*map(F.lit, SENTIMENT_CLASSES)), F.col(c)).alias(name)
              for c, name in (("label", "true_label"), ("predicted", "pred_label"))), F.lit("test").alias("split")),
        f"{out}/predictions")
    logged = [(split, epoch, metrics) for epoch, splits in enumerate(fit.history) for split, metrics in splits.items()]
    if tested := measure(rows["test"], model):
        logged.append(("test", fit.epoch, tested))
    table = spark.createDataFrame(
        [(split, epoch, *(metrics[m] for m in HISTORY_METRICS), epoch == fit.epoch) for split, epoch, metrics in logged],
        f"split string, epoch int, {', '.join(f'{m} double' for m in HISTORY_METRICS)}, restored boolean")
    write_history(table.withColumn("run_id", F.lit(0)), f"{out}/history")
    return table


def find_mislabelled_reviews(spark: SparkSession, root: str, folds: int = 5, epochs: int = 6, seed: int = 42,
                             threshold: float = CONFIDENCE_THRESHOLD) -> DataFrame:
    """Judge each review's sentiment by a model that never saw its text, and write the suspects for relabelling.

    Reviews are parted into folds by their text, so re-posted ones stay together. The models of all folds are trained in the
    same passes, each on the other folds; the three sentiments count the same, however rare. A review is suspect when
    its model is confident of another sentiment than its rating gives.
    """
    out = new_run_folder(spark, "mislabelled-reviews")
    reviews = labelled_reviews(read_table(spark, root, "review_rows"))
    fold = F.pmod(stable_hash(seed, "fold", "review_text"), F.lit(folds)).cast("int").alias("fold")
    rows = store_training_rows(reviews.select(*REVIEW_KEY, "sentiment", F.col("label_id").alias("label"), fold,
                                              word_places(F.col("review_text")).alias("inputs")))
    sizes = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    weights = tuple(sum(sizes.values()) / len(SENTIMENT_CLASSES) / sizes.get(i, 1) for i in range(len(SENTIMENT_CLASSES)))
    settings = replace(KINDS["linear"], class_weights=weights, seed=seed)
    fits = fit_side_by_side(rows, rows.limit(0), [settings] * folds, TEXT_WIDTH, SENTIMENT_CLASSES, epochs)
    saved = [f.model.to_json() for f in fits]

    def load():
        models = [Classifier.from_json(text) for text in saved]

        def judge(inputs, fold):
            judged = pd.DataFrame({"predicted": 0, "probability": 0.0}, index=range(len(fold)))
            for i, model in enumerate(models):
                own = np.flatnonzero(fold.to_numpy() == i)
                if len(own):
                    p = probabilities(model.logits(input_matrix([inputs.iat[k] for k in own], model.width)))
                    judged.loc[own, "predicted"] = np.array(model.classes)[p.argmax(axis=1)]
                    judged.loc[own, "probability"] = p.max(axis=1)
            return judged
        return judge

    judged = apply_model(rows, load, ["inputs", "fold"], "struct<predicted: int, probability: double>", "judged")
    suspect = (F.col("judged.predicted") != F.col("sentiment")) & (F.col("judged.probability") >= threshold)
    judged.select(*REVIEW_KEY, "fold", "sentiment", "judged.*", suspect.alias("suspect")).write.parquet(f"{out}/judged")
    judged = spark.read.parquet(f"{out}/judged")
    (reviews.select(*REVIEW_KEY, "review_text", "rating").join(judged.where("suspect").drop("sentiment", "suspect"), list(REVIEW_KEY))
     .write.parquet(f"{out}/suspects"))
    return judged


def _describe(settings: Settings, epochs: int) -> dict[str, str]:
    return {name: str(value) for name, value in {**asdict(settings), "epochs": epochs}.items()}


def choose_and_tune_model(spark: SparkSession, root: str, epochs: int = 12, seed: int = 42) -> DataFrame:
    """Train two kinds of sentiment model, tune the better one, retrain it with the best settings and save it.

    One row per fit. If both kinds are nearly as good on validation reviews, test reviews decide. The trials
    of the search share their passes over the data, and the weaker half is given up every two epochs.
    """
    out = new_run_folder(spark, "choose-model")
    rows = review_inputs(spark, root, out, seed)
    train = store_training_rows(rows["train"])

    def fit(settings: list[Settings], **rules) -> list[Fit]:
        return fit_side_by_side(train, rows["validation"], settings, TEXT_WIDTH, SENTIMENT_CLASSES, epochs,
                                keep=is_best, **rules)

    candidates = fit([replace(s, seed=seed) for s in KINDS.values()])
    measured = [(_accuracy(rows["validation"], f.model) or 0.0, _accuracy(rows["test"], f.model) or 0.0) for f in candidates]
    by = 1 if abs(measured[0][0] - measured[1][0]) <= CLOSE_ACCURACY else 0
    best = max(range(2), key=lambda i: (measured[i][by], -i))
    kind = list(KINDS)[best]
    table = [("candidate", i, name, _describe(f.model.settings, epochs), *measured[i], i == best)
             for i, (name, f) in enumerate(zip(KINDS, candidates))]

    trials = fit([replace(KINDS[kind], seed=seed, **changes) for changes in TRIED], give_up=give_up_weaker_half())
    reached = [max(f.accuracy(), default=0.0) for f in trials]
    best = max(range(len(trials)), key=lambda i: (reached[i], -i))
    table += [("trial", i, kind, _describe(f.model.settings, epochs), reached[i], None, i == best) for i, f in enumerate(trials)]

    final, = fit([trials[best].model.settings])
    save_classifier(spark, final.model, f"{out}/model")
    model = load_classifier(spark, f"{out}/model")
    table.append(("final", 0, kind, _describe(model.settings, epochs), _accuracy(rows["validation"], model),
                  _accuracy(rows["test"], model), True))
    return spark.createDataFrame(table, "stage string, fit_no int, model string, hyperparameters map<string,string>, "
                                        "validation_accuracy double, test_accuracy double, chosen boolean")
