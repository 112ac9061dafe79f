"""Churn classifiers, their scores and their test quality.

Preparation follows one fixed order: clean -> label codes -> population
scaling -> stratified 80/20 split -> synthetic minority rows added to the
training rows only, so no synthetic row leaks into the test set.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.functions.columns import FEATURES
from retainly.functions.distributed import global_row_number, running_totals
from retainly.operators.balance import smote
from retainly.operators.clean import coerce_numeric, impute_median
from retainly.operators.features import (
    ID_COLUMNS, apply_scaler, label_codes, model_features, scaler_stats, stratified_split,
)
from retainly.operators.trees import Boosted, Forest, TreeModel
from retainly.session import stored

LOGISTIC = "Logistic Regression"
FOREST = "Random Forest"
BOOSTED = "Gradient Boosting"


@dataclass
class Prepared:
    """Everything the models need: coded and scaled rows split in two, plus
    the fitted encoding and scaling so new rows can be transformed alike."""
    train: DataFrame       # balanced training rows (ids null on synthetic rows)
    test: DataFrame        # scaled test rows
    codes: DataFrame       # (column_name, value, code)
    stats: DataFrame       # one row of feature means and deviations
    features: tuple[str, ...] = FEATURES


def learn_features(clean: DataFrame, features: Sequence[str] = FEATURES
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Label codes, scaling statistics and the coded, scaled rows of the clean table.

    Codes and coded rows are stored: the codes are joined to every text column, and the
    statistics and the scaled rows both need the coded ones.
    """
    codes = stored(label_codes(clean), "label-codes")
    coded = stored(model_features(clean, codes, [*ID_COLUMNS, F.col("Churn").cast("int").alias("churn")],
                                  features), "coded")
    stats = stored(scaler_stats(coded, features), "scaler")
    return codes, stats, apply_scaler(coded, stats, features)


def prepare(clean: DataFrame, seed: int = 42, k: int = 5, balance: bool = True,
            balance_before_split: bool = False, features: Sequence[str] = FEATURES) -> Prepared:
    """Code, scale, split and balance the clean table.

    ``balance_before_split=True`` balances the whole table and then splits,
    so synthetic rows can land in the test set; the default balances the
    training rows only. ``features`` may name further numeric columns.
    """
    codes, stats, scaled = learn_features(clean, features)
    features = tuple(features)
    if balance and balance_before_split:
        balanced = smote(scaled, features, "churn", k=k, seed=seed)
        # Synthetic rows have no id; give them one from their position so the
        # seeded split can order them.
        synthetic = global_row_number(balanced.where(F.col("synthetic")),
                                      [F.col(c) for c in features], "_n")
        synthetic = synthetic.withColumn("customerID", F.concat(F.lit("SYNTH-"), F.col("_n")))
        rows = balanced.where(~F.col("synthetic")).unionByName(synthetic.drop("_n"))
        split = stratified_split(rows, seed=seed)
        return Prepared(split.where(F.col("split") == "train").drop("split"),
                        split.where(F.col("split") == "test").drop("split", "synthetic"),
                        codes, stats, features)
    split = stored(stratified_split(scaled, seed=seed), "split")
    train = split.where(F.col("split") == "train").drop("split")
    test = split.where(F.col("split") == "test").drop("split")
    if balance:
        train = smote(train, features, "churn", k=k, seed=seed)
    else:
        train = train.withColumn("synthetic", F.lit(False))
    return Prepared(train, test, codes, stats, features)


def unseen_features(rows: DataFrame, medians: DataFrame, codes: DataFrame, stats: DataFrame,
                    keep: Sequence[str | Column], features: Sequence[str] = FEATURES) -> DataFrame:
    """``keep`` and the scaled features of raw rows that took no part in training.

    Missing and non-numeric numbers get the training medians, text gets its
    training code (one code for all text never seen), and the training means
    and deviations scale both.
    """
    filled = impute_median(coerce_numeric(rows), medians=medians)
    return apply_scaler(model_features(filled, codes, keep, features), stats, features)


def _assembled(rows: DataFrame, features: Sequence[str]) -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(rows)


def logistic(train_rows: int, inverse_reg: float = 1.0, max_iter: int = 1000):
    """L2 logistic regression equal in objective to an inverse-regularisation
    strength C: Spark's regParam = 1 / (C * n) on unstandardised features."""
    return LogisticRegression(featuresCol="features", labelCol="churn",
                              maxIter=max_iter, regParam=1.0 / (inverse_reg * max(train_rows, 1)),
                              elasticNetParam=0.0, standardization=False)


def fit(estimator, train: DataFrame, features: Sequence[str] = FEATURES):
    if isinstance(estimator, (Boosted, Forest)):
        return estimator.fit(train, features)
    return estimator.fit(_assembled(train, features))


def probability(model, rows: DataFrame, keep: Sequence[str | Column],
                features: Sequence[str] = FEATURES, name: str = "probability") -> DataFrame:
    """``keep`` and the predicted churn probability of each row."""
    if isinstance(model, TreeModel):
        return rows.select(*keep, model.probability(features).alias(name))
    scored = model.transform(_assembled(rows, features))
    return scored.select(*keep, vector_to_array("probability")[1].alias(name))


def score(model, rows: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """(customerID, extracted_at, label, score, prediction) with score = P(churn)."""
    label = F.col("churn").cast("int").alias("label")
    return probability(model, rows, [*ID_COLUMNS, label], features, "score").withColumn(
        "prediction", (F.col("score") >= 0.5).cast("int"))


def estimator(which: str, train_rows: int, **params):
    if which == LOGISTIC:
        return logistic(train_rows, **params)
    if which == FOREST:
        return Forest(**params)
    if which == BOOSTED:
        return Boosted(**params)
    raise ValueError(f"unknown model {which!r}")


def save_model(model, path: str) -> None:
    """Write ``model`` to the new folder ``path``."""
    if isinstance(model, TreeModel):
        model.save(path)
    else:
        model.write().save(path)


def load_model(spark: SparkSession, which: str, path: str):
    if which == LOGISTIC:
        return LogisticRegressionModel.load(path)
    return TreeModel.load(spark, path, log_odds=which == BOOSTED)


def train_and_score(prepared: Prepared, which: str, **params) -> tuple[object, DataFrame]:
    train = prepared.train
    rows = train.count() if which == LOGISTIC else 0
    model = fit(estimator(which, rows, **params), train)
    return model, score(model, prepared.test)


def roc_auc(scored: DataFrame, label: str = "label", score_col: str = "score") -> DataFrame:
    """One row: P(random positive outscores random negative), ties counting half.

    Built on a histogram of scores with positive and negative counts; the
    negatives below each score come from a distributed running total, so
    continuous scores with as many distinct values as rows never meet in
    one task. Null with a single class.
    """
    hist = scored.groupBy(score_col).agg(
        F.count_if(F.col(label) == 1).alias("_pos"), F.count_if(F.col(label) != 1).alias("_neg"))
    cum = running_totals(hist, [F.col(score_col)], "_neg", "_neg_below")
    pairs = cum.agg(
        F.sum(F.col("_pos") * (F.col("_neg_below") + 0.5 * F.col("_neg"))).alias("_wins"),
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"))
    return pairs.select(F.when((F.col("_p") > 0) & (F.col("_n") > 0),
                               F.col("_wins") / (F.col("_p").cast("double") * F.col("_n")))
                        .alias("roc_auc"))


def evaluate(scored: DataFrame, label: str = "label", prediction: str = "prediction",
             score_col: str = "score") -> DataFrame:
    """Accuracy, precision, recall, F1 and ROC AUC as percentages (1 dp, half even)."""
    y, yhat = F.col(label) == 1, F.col(prediction) == 1
    conf = scored.agg(F.count_if(y & yhat).alias("tp"), F.count_if(~y & yhat).alias("fp"),
                      F.count_if(y & ~yhat).alias("fn"), F.count_if(~y & ~yhat).alias("tn"))
    tp, fp, fn, tn = (F.col(c).cast("double") for c in ("tp", "fp", "fn", "tn"))
    precision = F.when(tp + fp > 0, tp / (tp + fp)).otherwise(0.0)
    recall = F.when(tp + fn > 0, tp / (tp + fn)).otherwise(0.0)
    m = conf.select(F.try_divide(tp + tn, tp + tn + fp + fn).alias("accuracy"),
                    precision.alias("precision"), recall.alias("recall"))
    m = m.withColumn("f1", F.when(F.col("precision") + F.col("recall") > 0,
                                  2 * F.col("precision") * F.col("recall")
                                  / (F.col("precision") + F.col("recall"))).otherwise(0.0))
    both = m.crossJoin(roc_auc(scored, label, score_col))
    return both.select(*[F.bround(F.col(c) * 100, 1).alias(c)
                         for c in ("accuracy", "precision", "recall", "f1", "roc_auc")])


def recall(scored: DataFrame) -> float | None:
    """Share of churned rows that are predicted to churn; None without such rows."""
    churned = F.col("label") == 1
    return scored.agg(F.try_divide(F.count_if(churned & (F.col("prediction") == 1)), F.count_if(churned))).first()[0]


def fit_correction(scored: DataFrame) -> IsotonicRegressionModel:
    """The non-decreasing function of ``score`` that is closest to the labels.

    Balanced training classes make churn look more frequent than it is. Rows with equal
    scores are averaged first, so only distinct scores are fitted.
    """
    per_score = scored.groupBy("score").agg(F.avg("label").alias("label"),
                                            F.count(F.lit(1)).cast("double").alias("weight"))
    return IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight",
                              predictionCol="calibrated").fit(per_score)


def compare_models(results: dict[str, DataFrame]) -> DataFrame:
    """One row per model from ``evaluate`` frames keyed by model name."""
    frames = [ev.select(F.lit(name).alias("model"), "*") for name, ev in results.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def best_by_metric(comparison: DataFrame) -> DataFrame:
    """The model with the highest value of each metric; models that tie each get a row."""
    metrics = [c for c in comparison.columns if c != "model"]
    values = comparison.unpivot("model", metrics, "metric", "value").where("value is not null")
    best = values.groupBy("metric").agg(F.max("value").alias("value"))
    return values.join(best, ["metric", "value"]).select("metric", "model", "value")


def heuristic_scored(raw: DataFrame) -> DataFrame:
    """Raw rows scored by the report-rule risk score (score = risk / 100)."""
    from retainly.functions.columns import churn_flag, risk_score
    s = risk_score(0)
    return raw.select(churn_flag().alias("label"), (s / 100.0).alias("score"),
                      (s >= 50).cast("int").alias("prediction"))




# Check SQL (DuckDB dialect): the heuristic risk score judged as a classifier.
EVALUATE_MODEL_SQL = """
WITH s AS (SELECT coalesce(Churn = 'Yes', false)::INT AS label,
       (CASE WHEN Contract = 'Month-to-month' THEN 50 WHEN Contract = 'One year' THEN 20
             WHEN Contract = 'Two year' THEN 5 ELSE 0 END
        + CASE WHEN tenure < 6 THEN 30 ELSE 0 END + CASE WHEN MonthlyCharges > 85 THEN 10 ELSE 0 END
        + CASE WHEN InternetService = 'Fiber optic' THEN 10 ELSE 0 END) AS risk FROM subscribers),
p AS (SELECT label, risk / 100.0 AS score, (risk >= 50)::INT AS pred FROM s),
c AS (SELECT count(*) FILTER (WHERE label = 1 AND pred = 1) AS tp,
             count(*) FILTER (WHERE label = 0 AND pred = 1) AS fp,
             count(*) FILTER (WHERE label = 1 AND pred = 0) AS fn,
             count(*) FILTER (WHERE label = 0 AND pred = 0) AS tn FROM p),
r AS (SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0
               AS avg_rank FROM p),
a AS (SELECT sum(avg_rank) FILTER (WHERE label = 1) AS rs, count(*) FILTER (WHERE label = 1) AS n1,
             count(*) FILTER (WHERE label = 0) AS n0 FROM r),
m AS (SELECT (tp + tn) / (tp + tn + fp + fn)::DOUBLE AS acc,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp)::DOUBLE ELSE 0 END AS prec,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn)::DOUBLE ELSE 0 END AS rec,
             CASE WHEN n1 > 0 AND n0 > 0 THEN (rs - n1 * (n1 + 1) / 2.0) / (n1 * n0) END AS auc
      FROM c, a)
SELECT round_even(acc * 100, 1)::DOUBLE AS accuracy, round_even(prec * 100, 1)::DOUBLE AS precision,
       round_even(rec * 100, 1)::DOUBLE AS recall,
       round_even(CASE WHEN prec + rec > 0 THEN 2 * prec * rec / (prec + rec) ELSE 0 END * 100, 1)
         ::DOUBLE AS f1,
       round_even(auc * 100, 1)::DOUBLE AS roc_auc FROM m"""
