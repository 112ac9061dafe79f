"""Model jobs: feature preparation, training, scoring, evaluation and attribution.

Prepared training and test rows are written once to the shared work folder
and read back, which cuts the lineage (the neighbour search behind the
synthetic rows is not recomputed by every pass of a model fit) and lets a
lost executor's work be re-read instead of re-derived.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retainly.functions.columns import FEATURES, NUMERIC_ATTRIBUTES, churned, probability_label
from retainly.functions.distributed import exact_medians
from retainly.operators import activity, attribution, features, lift, models, profiles, risk
from retainly.operators.clean import (
    binary_target, clean_customers, coerce_numeric, dedup, impute_median,
)
from retainly.session import (
    find_attempt, input_digest, job_dir, log_attempt, new_attempt, stable_run_id, stored,
)
from retainly.sources import read_events, read_profiles, read_subscribers

SEED = 42


def _clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """The clean table, stored: label codes, scaling statistics and the
    split each read it, so the de-duplication and median fill run once."""
    return materialize(clean_customers(read_subscribers(spark, source_dir)),
                       job_dir(spark, "clean"))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at a new ``path`` and return the table read back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _run_id(spark: SparkSession, source_dir: str, seed: int) -> str:
    """Names what depends on the subscriber files as they are now."""
    files = input_digest(spark, f"{source_dir.rstrip('/')}/subscribers.parquet")
    return stable_run_id(source_dir, files, str(seed))


def prepared(spark: SparkSession, source_dir: str, seed: int = SEED) -> models.Prepared:
    """Prepared rows for ``source_dir``, computed once per work folder
    and state of the input files.

    Each preparation writes a fresh attempt folder and is recorded in a small
    log only when all four tables are complete; later jobs reuse it.
    """
    base = job_dir(spark, "prepared", _run_id(spark, source_dir, seed))
    found = find_attempt(spark, f"{base}/_log", "prepared")
    if found is not None:
        return models.Prepared(*(spark.read.parquet(f"{found}/{t}")
                                 for t in ("train", "test", "codes", "scaler")))
    attempt = new_attempt(base)
    p = models.prepare(_clean(spark, source_dir), seed=seed)
    codes = materialize(p.codes, f"{attempt}/codes")
    stats = materialize(p.stats, f"{attempt}/scaler")
    test = materialize(p.test, f"{attempt}/test")
    train = materialize(p.train, f"{attempt}/train")
    log_attempt(spark, f"{base}/_log", "prepared", attempt)
    return models.Prepared(train, test, codes, stats)


def trained(spark: SparkSession, source_dir: str, which: str, seed: int = SEED):
    """The fitted model ``which`` for ``source_dir``: loaded when this work
    folder already holds it, else trained on the prepared rows and saved."""
    p = prepared(spark, source_dir, seed)
    base = job_dir(spark, "fitted-models", _run_id(spark, source_dir, seed))
    found = find_attempt(spark, f"{base}/_log", which)
    if found is not None:
        return p, models.load_model(spark, which, found)
    rows = p.train.count() if which == models.LOGISTIC else 0
    model = models.fit(models.estimator(which, rows), p.train)
    path = new_attempt(f"{base}/{which.lower().replace(' ', '_')}")
    models.save_model(model, path)
    log_attempt(spark, f"{base}/_log", which, path)
    return p, model


def scored_test(spark, source_dir, which):
    p, model = trained(spark, source_dir, which)
    return models.score(model, p.test)


def encode_labels(spark, source_dir):
    return features.encode_labels(_clean(spark, source_dir))


def standard_scale(spark, source_dir):
    return features.standard_scale(features.encode_labels(_clean(spark, source_dir)))


def split_stratified(spark, source_dir):
    return features.split_stratified(_clean(spark, source_dir), seed=SEED)


def smote_balance(spark, source_dir):
    """Training rows after balancing: ids (null on synthetic rows), 19 scaled
    features, churn and a ``synthetic`` flag."""
    return prepared(spark, source_dir).train


def prepare_training_data(spark, source_dir):
    """Balanced training rows and test rows with a ``split`` column."""
    p = prepared(spark, source_dir)
    return (p.train.withColumn("split", F.lit("train"))
            .unionByName(p.test.withColumn("synthetic", F.lit(False))
                         .withColumn("split", F.lit("test"))))


def train_lr(spark, source_dir):
    return scored_test(spark, source_dir, models.LOGISTIC)


def train_rf(spark, source_dir):
    return scored_test(spark, source_dir, models.FOREST)


def train_gbt(spark, source_dir):
    return scored_test(spark, source_dir, models.BOOSTED)


def evaluate_model(spark, source_dir):
    """Quality of the heuristic risk score as a churn classifier on raw rows."""
    return models.evaluate(models.heuristic_scored(read_subscribers(spark, source_dir)))


def _boosted(spark, source_dir):
    p, model = trained(spark, source_dir, models.BOOSTED)
    return p, model, models.score(model, p.test)


def attribution_values(spark, source_dir):
    p, model, _ = _boosted(spark, source_dir)
    values, _base = attribution.explain(spark, model, p.test, FEATURES)
    return values


def attribution_global(spark, source_dir):
    return attribution.global_importance(attribution_values(spark, source_dir))


def attribution_local(spark, source_dir, customer_id: str | None = None, extracted_at=None):
    """Explain one test row; by default the test row the boosted model scores highest."""
    p, model, scored = _boosted(spark, source_dir)
    if customer_id is None:
        top = scored.orderBy(F.desc("score"), "customerID", "extracted_at").first()
        customer_id, extracted_at = top["customerID"], top["extracted_at"]
    row = p.test.where((F.col("customerID") == customer_id)
                       & (F.col("extracted_at") == F.lit(extracted_at)))
    values, _ = attribution.explain(spark, model, row, FEATURES)
    return attribution.local_explanation(values, customer_id, extracted_at)


def train_churn_models(spark, source_dir, output_dir: str | None = None):
    """Train the three models, write the comparison, the boosted model with its
    encoding, scaling and feature list, and the boosted model's attributions."""
    out = output_dir or job_dir(spark, "train_churn_models")
    comparison = materialize(model_comparison(spark, source_dir), f"{out}/model_comparison")
    p, boosted_model = trained(spark, source_dir, models.BOOSTED)
    models.save_model(boosted_model, f"{out}/model/boosted")
    p.codes.write.parquet(f"{out}/model/label_codes")
    p.stats.write.parquet(f"{out}/model/scaler")
    spark.createDataFrame([(i, f) for i, f in enumerate(FEATURES)], "position int, feature string") \
        .write.parquet(f"{out}/model/features")
    values, base = attribution.explain(spark, boosted_model, p.test, FEATURES)
    values.withColumn("base_value", F.lit(float(base))).write.parquet(f"{out}/attributions")
    return comparison


def attribution_totals(spark, source_dir):
    """Base value, summed attributions and score of every test row of the boosted model.

    The base value and the attributions add up to the log-odds of the score. They are stored
    side by side, and the totals are taken from the stored table.
    """
    p, model, scored = _boosted(spark, source_dir)
    values, base = attribution.explain(spark, model, p.test, FEATURES)
    kept = materialize(values.withColumn("base_value", F.lit(float(base))),
                       job_dir(spark, "attribution_totals"))
    return attribution.totals(kept, scored, features.ID_COLUMNS)


def best_model_by_metric(spark, source_dir):
    return models.best_by_metric(model_comparison(spark, source_dir))


def model_comparison(spark, source_dir):
    """Test quality of the three models, one row per model.

    Scores and figures are stored, so each model scores the test rows once and is then let go.
    """
    results = {}
    for name in (models.LOGISTIC, models.FOREST, models.BOOSTED):
        scored = stored(scored_test(spark, source_dir, name), "scored")
        results[name] = stored(models.evaluate(scored), "model-quality")
    return models.compare_models(results)


def feature_importance(spark, source_dir):
    """Mean absolute attribution per feature of the boosted model on test rows."""
    return attribution.global_importance(attribution_values(spark, source_dir))


def score_customers_batch(spark, source_dir):
    """Score each customer's latest clean record with the saved boosted model.

    The record goes through the same cleaning, label codes and scaling as the
    training rows (the fitted codes and scaler are reused), so the model sees
    features exactly as in training. Output: customerID, extracted_at,
    churn_probability, prediction (probability >= 0.5), risk_label (HIGH over
    0.4, MEDIUM over 0.2, else LOW) and the recorded churn label.
    """
    from retainly.operators.activity import latest_subscriber
    p, model = trained(spark, source_dir, models.BOOSTED)
    latest = latest_subscriber(_clean(spark, source_dir))
    coded = features.model_features(latest, p.codes, [*features.ID_COLUMNS, F.col("Churn").alias("churn")])
    scaled = features.apply_scaler(coded, p.stats)
    scored = models.score(model, scaled)
    return scored.select(
        "customerID", "extracted_at", F.col("score").alias("churn_probability"), "prediction",
        F.when(F.col("score") > 0.4, "HIGH").when(F.col("score") > 0.2, "MEDIUM")
        .otherwise("LOW").alias("risk_label"), F.col("label").alias("churned"))


def predict_profiles(spark, source_dir, output_dir: str | None = None, model=None):
    """Score and explain what-if profiles with the boosted model, prepared as in its training.

    Written beside the returned predictions: the twelve strongest features of each request with
    their direction, and the retention actions for requests with a HIGH probability.
    """
    out = output_dir or job_dir(spark, "predict_profiles")
    if model is None:
        p, model = trained(spark, source_dir, models.BOOSTED)
    else:
        p = prepared(spark, source_dir)
    medians = exact_medians(dedup(coerce_numeric(read_subscribers(spark, source_dir))), NUMERIC_ATTRIBUTES)
    requests = read_profiles(spark, source_dir)
    predictions, values = profiles.predict(requests, model, medians, p.codes, p.stats)
    predictions = materialize(predictions, f"{out}/predictions")
    profiles.strongest(values).write.parquet(f"{out}/strongest_features")
    asked = requests.select(profiles.KEY, "requested_at").distinct()
    risk.actions(asked.join(predictions.select(profiles.KEY, "probability"), profiles.KEY)).write.parquet(
        f"{out}/retention_actions")
    return predictions


def train_with_activity(spark, source_dir, output_dir: str | None = None, **settings):
    """Test quality of the boosted model on the profile alone and with account activity.

    The activity counts of every customer record are written. ``settings`` go to both models.
    """
    out = output_dir or job_dir(spark, "train_with_activity")
    clean = _clean(spark, source_dir)
    counts = materialize(activity.activity_at_extract(read_events(spark, source_dir), clean),
                         f"{out}/activity_counts")
    more = (*FEATURES, *activity.ACTIVITY_FEATURES)
    active = models.prepare(clean.join(counts, list(features.ID_COLUMNS)), seed=SEED, features=more)
    found = []
    for name, names in (("profile", FEATURES), ("profile_activity", more)):
        if names is FEATURES and not settings:
            p, model = trained(spark, source_dir, models.BOOSTED)
        else:
            p = prepared(spark, source_dir) if names is FEATURES else active
            model = models.fit(models.Boosted(**settings), stored(p.train, "training-rows"), names)
        scored = stored(models.score(model, p.test, names), "scored")
        found.append(models.evaluate(scored).select(
            F.lit(name).alias("feature_set"), F.lit(len(names)).alias("features"),
            F.lit(scored.count()).cast("long").alias("test_rows"), "*"))
    return found[0].unionByName(found[1])


def _learnt_from(past):
    """Medians, label codes and scaling of ``past`` alone, and its balanced training rows."""
    medians = stored(exact_medians(past, NUMERIC_ATTRIBUTES), "medians")
    codes, stats, scaled = models.learn_features(binary_target(impute_median(past, medians=medians)))
    train = stored(models.smote(stored(scaled, "past-rows"), FEATURES, seed=SEED), "training-rows")
    return medians, codes, stats, train


def _unseen(rows, medians, codes, stats):
    return models.unseen_features(binary_target(rows), medians, codes, stats,
                                  [*features.ID_COLUMNS, F.col("Churn").alias("churn")])


def backtest_lift(spark, source_dir, **settings):
    """Churners in each tenth by predicted risk of later extracts, scored by a boosted model that
    knows earlier extracts only. ``settings`` go to the model."""
    rows = stored(dedup(coerce_numeric(read_subscribers(spark, source_dir))), "distinct-rows")
    known = F.unix_micros("extracted_at") <= F.lit(lift.time_cut(rows))
    past, later = rows.where(known), rows.where(~known)
    if later.isEmpty():
        return lift.lift_by_decile(later.select(*features.ID_COLUMNS, F.lit(0).alias("label"),
                                                F.lit(0.0).alias("score")))
    *learnt, train = _learnt_from(past)
    model = models.fit(models.Boosted(**settings), train)
    return lift.lift_by_decile(stored(models.score(model, _unseen(later, *learnt)), "scored"))


def calibrate_churn_model(spark, source_dir, output_dir: str | None = None, **settings):
    """Test rows with the boosted model's probability and the one corrected to observed churn.

    Three fifths of the clean rows train the model, one fifth fits the correction and one is
    returned. Model and correction are saved side by side. ``settings`` go to the model.
    """
    out = output_dir or job_dir(spark, "calibrate_churn_model")
    _, _, scaled = models.learn_features(_clean(spark, source_dir))
    dealt = stored(features.deal(scaled, 5, seed=SEED), "fifths")
    # Every other fifth, so that the three together hold each class evenly to within one row.
    train = dealt.where(F.col("part").isin(0, 2, 4)).drop("part")
    model = models.fit(models.Boosted(**settings),
                       stored(models.smote(train, FEATURES, seed=SEED), "training-rows"))
    models.save_model(model, f"{out}/model")
    correction = models.fit_correction(models.score(model, dealt.where("part = 1")))
    correction.write().save(f"{out}/correction")
    corrected = correction.transform(models.score(model, dealt.where("part = 3")))
    return corrected.select(*features.ID_COLUMNS, "label", "score", "calibrated",
                            probability_label("calibrated").alias("risk_label"))


# Tree depth and learning rate.
TUNING_GRID = ((3, 0.05), (3, 0.1), (6, 0.05), (6, 0.1))


def tune_churn_model(spark, source_dir, output_dir: str | None = None, grid=TUNING_GRID, folds: int = 3,
                     **settings):
    """Recall and ROC AUC of the boosted model for each (depth, learning rate) of ``grid``.

    Every fold is scored by models, and through a preparation, that know the other folds only. The
    settings are fitted at the same time, since each fit is a single task. The best one, by recall,
    is trained on all rows and saved with its preparation. ``settings`` go to all models.
    """
    out = output_dir or job_dir(spark, "tune_churn_model")
    distinct = dedup(coerce_numeric(read_subscribers(spark, source_dir)))
    rows = stored(features.deal(distinct.withColumn("_left", churned()), folds, "_left", SEED).drop("_left"), "folds")
    found = {setting: [] for setting in grid}

    def judge(setting, train, test):
        depth, step = setting
        scored = stored(models.score(models.fit(models.Boosted(depth=depth, step=step, **settings), train), test),
                        "scored")
        found[setting].append((models.recall(scored), models.roc_auc(scored).first()[0]))

    for fold in range(folds):
        *learnt, train = _learnt_from(rows.where(F.col("part") != fold).drop("part"))
        test = stored(_unseen(rows.where(F.col("part") == fold).drop("part"), *learnt), "unseen-rows")
        with ThreadPoolExecutor(len(grid)) as pool:
            list(pool.map(inheritable_thread_target(spark)(lambda setting: judge(setting, train, test)), grid))

    def mean(values):
        known = [100.0 * v for v in values if v is not None]
        return sum(known) / len(known) if known else None

    means = {setting: tuple(map(mean, zip(*found[setting]))) for setting in grid}
    best = min(grid, key=lambda s: (-(means[s][0] or 0.0), -(means[s][1] or 0.0), s))
    medians, codes, stats, train = _learnt_from(rows.drop("part"))
    models.save_model(models.fit(models.Boosted(depth=best[0], step=best[1], **settings), train), f"{out}/model")
    for name, table in (("medians", medians), ("label_codes", codes), ("scaler", stats)):
        table.write.parquet(f"{out}/{name}")
    return spark.createDataFrame([(*s, *means[s], s == best) for s in grid],
                                 "max_depth int, learning_rate double, recall double, roc_auc double, is_best boolean")
