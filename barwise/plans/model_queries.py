"""Model research jobs: out-of-fold scores, metrics, calibration, policy
selection, bundle export and whole-table scoring, permutation importance."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barwise.functions import columns as col
from barwise.operators import fold_models, ml
from barwise.operators import research as rs
from barwise.operators import validation as val
from barwise.session import read_table, scratch_path


MODELS = ("logreg", "gbt")


def model_frame(trades: DataFrame) -> tuple[DataFrame, list[str], list[str]]:
    """Trades with the label ``y`` (good trade, R >= 0.5), numeric features as
    doubles and categorical ones as text, per the roles step."""
    roles = rs.feature_roles(trades).select("column_name", "role").collect()
    numeric, categorical = (sorted(r[0] for r in roles if r[1] == role) for role in ("numeric", "categorical"))
    tg = rs.trade_targets(trades).select("trade_id", F.col("y_good_05").cast("double").alias(ml.LABEL))
    t = trades.join(tg, "trade_id").where(F.col(ml.LABEL).isNotNull() & F.col("entry_ts").isNotNull())
    t = t.select("trade_id", "entry_ts", "regime_up", "pnl_R", ml.LABEL,
                 *[rs.as_double(trades, c).alias(c) for c in numeric],
                 *[F.col(c).cast("string").alias(c) for c in categorical])
    return t, numeric, categorical


def train_models(trades: DataFrame, root: str) -> tuple[DataFrame, fold_models.WinModels]:
    """Out-of-fold scores written to ``root/oof`` and both models refitted on all
    rows to ``root/final``; every eligible trade is checked to have a score."""
    spark = trades.sparkSession
    data, numeric, categorical = model_frame(trades)
    folds = val.purged_kfold(trades)
    scores, models = fold_models.fold_scores(data, folds, numeric, categorical, ml.LABEL)
    scores.write.parquet(os.path.join(root, "oof"))
    stored = spark.read.parquet(os.path.join(root, "oof"))
    eligible = data.join(folds.where(F.col("role") == "test").select("trade_id").distinct(), "trade_id", "left_semi")
    unscored = eligible.join(stored, "trade_id", "left_anti").count()
    if unscored:
        raise RuntimeError(f"{unscored} eligible trades got no out-of-fold score")
    fold_models.save_models(spark, models.last(), os.path.join(root, "final"))
    return stored, models.last()


def oof_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Win probabilities of every trade by two models that never saw it."""
    return train_models(read_table(spark, base_dir, "trades"), scratch_path(spark, "oof-models"))[0]


def model_scores(trades: DataFrame, scores: DataFrame) -> DataFrame:
    """Out-of-fold scores with one row for each trade and ``model``, its score ``p``, and what the metrics need."""
    facts = trades.select("trade_id", "entry_ts", "pnl_R", "regime_up").join(rs.trade_targets(trades).select("trade_id", "y_win"), "trade_id")
    each = F.explode(F.create_map(*(x for m in MODELS for x in (F.lit(m), F.col(f"p_{m}"))))).alias("model", "p")
    return scores.select("trade_id", "fold", F.col("y").cast("double"), each).join(facts, "trade_id")


def research_model_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Train both models on purged folds and measure them per fold, and over all folds (``fold`` null), in each scope."""
    trades = read_table(spark, base_dir, "trades")
    rows = model_scores(trades, train_models(trades, scratch_path(spark, "research-models"))[0])
    whole = val.classifier_metrics(rows, 1, ("model",)).withColumn("fold", F.lit(None).cast("int"))
    return val.classifier_metrics(rows, 1, ("model", "fold")).unionByName(whole)


def compare_models(trades: DataFrame, root: str) -> tuple[DataFrame, dict]:
    """Metrics of both models by fold and scope, and the one to deploy.

    Chosen is the model whose best calibration has the lowest log loss on the
    latest trades.  The second result holds its name ``model``, its
    ``calibrator``, the refitted ``models`` and its out-of-fold ``scores``.
    """
    spark = trades.sparkSession
    scores, models = train_models(trades, root)
    path = os.path.join(root, "scores")
    model_scores(trades, scores).write.parquet(path)
    rows = spark.read.parquet(path)
    found = {}
    for model in MODELS:
        own = rows.where(F.col("model") == model)
        table, calibrator = ml.calibration_choice(own)
        loss = table.where("chosen").first()["holdout_log_loss"]
        found[model] = (loss, calibrator, own)
    best = min(MODELS, key=lambda m: float("inf") if found[m][0] is None else found[m][0])
    names = {"none": "none", "platt": "sigmoid", "isotonic": "isotonic"}
    choice = spark.createDataFrame([(m, names[c["method"]], loss, m == best) for m, (loss, c, _) in found.items()],
                                   "model string, calibration string, holdout_log_loss double, chosen boolean")
    metrics = val.classifier_metrics(rows, 1, ("model", "fold")).where((F.col("scope") == "all") | (F.col("n") >= 200))
    metrics = metrics.withColumn("ap", F.when(F.col("auc").isNotNull(), F.col("ap")))
    table = metrics.join(F.broadcast(choice), "model").select(
        "model", "fold", "scope", "n", "pos_rate", "auc", "ap", "log_loss", "brier", "top_decile_R", "calibration", "holdout_log_loss", "chosen")
    return table, {"model": best, "calibrator": found[best][1], "models": models, "scores": found[best][2]}


def write_bundle(trades: DataFrame, root: str) -> tuple[DataFrame, dict[str, str]]:
    """Compare the models and store the metrics and, below ``root/bundle``, all that scoring needs."""
    table, best = compare_models(trades, root)
    path = os.path.join(root, "metrics")
    table.write.parquet(path)
    calibrated = ml.calibrate(best["scores"], best["calibrator"]).withColumn("p", F.col("p_cal"))
    parts = ml.save_bundle(os.path.join(root, "bundle"), best["models"], best["model"], best["calibrator"],
                           val.threshold_table(calibrated, min_trades=1), "y_good_05")
    return trades.sparkSession.read.parquet(path), parts


def model_comparison_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which model to deploy: metrics by fold and scope; the chosen one is stored with its calibrator."""
    return write_bundle(read_table(spark, base_dir, "trades"), scratch_path(spark, "model-comparison"))[0]


def calibration_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    trades = read_table(spark, base_dir, "trades")
    tg = rs.trade_targets(trades)
    rows = val.scored_rows(trades, tg).join(trades.select("trade_id", "entry_ts"), "trade_id")
    return rows.withColumnRenamed("y", ml.LABEL)


def probability_calibration(spark: SparkSession, base_dir: str) -> DataFrame:
    """None, Platt or isotonic chosen on the last 30% of trades by log loss, then refit."""
    table, _ = ml.calibration_choice(calibration_rows(spark, base_dir))
    return table


def calibration_ev_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step 05: calibrate the score, then reliability, threshold and sizing
    tables of the calibrated score, each written; returns the threshold table."""
    rows = calibration_rows(spark, base_dir)
    table, calib = ml.calibration_choice(rows)
    cal = ml.calibrate(rows, calib).withColumn("p", F.col("p_cal"))
    root = scratch_path(spark, "calibration-ev")
    table.write.mode("overwrite").parquet(f"{root}/choice")
    val.reliability_bins(cal).write.mode("overwrite").parquet(f"{root}/reliability")
    val.sizing_curve(cal).write.mode("overwrite").parquet(f"{root}/sizing")
    val.threshold_table(cal, min_trades=1).write.mode("overwrite").parquet(f"{root}/thresholds")
    return spark.read.parquet(f"{root}/thresholds")


def select_policy(spark: SparkSession, base_dir: str, top: int = 5, min_trades: int = 20) -> DataFrame:
    """Model with the lowest holdout log loss; its best and top five thresholds
    by mean R per scope; the risk-on scope preferred when it has any."""
    _, best = compare_models(read_table(spark, base_dir, "trades"), scratch_path(spark, "policy-models"))
    cal = ml.calibrate(best["scores"], best["calibrator"]).withColumn("p", F.col("p_cal"))
    parts = []
    for scope, sub in (("all", cal), ("risk_on", cal.where(F.coalesce(F.col("regime_up"), F.lit(False))))):
        t = val.threshold_table(sub, min_trades=min_trades).withColumn("scope", F.lit(scope))
        parts.append(t)
    allt = parts[0].unionByName(parts[1])
    w = Window.partitionBy("scope").orderBy(F.col("mean_R").desc_nulls_last(), "threshold")
    ranked = allt.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
    has_risk_on = ranked.where(F.col("scope") == "risk_on").count() > 0
    preferred = "risk_on" if has_risk_on else "all"
    return ranked.select(F.lit(best["model"]).alias("model"), "scope", "rank", "threshold", "n", "precision", "mean_R",
                         ((F.col("scope") == preferred) & (F.col("rank") == 1)).alias("chosen"))


def deployment_export_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Step 07: the chosen model, its calibrator, feature manifest and thresholds in one new folder; returns what it holds."""
    parts = write_bundle(read_table(spark, base_dir, "trades"), scratch_path(spark, "deployment"))[1]
    return spark.createDataFrame(sorted(parts.items()), "artifact string, path string")


def score_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every signal with the exported bundle (features derived from the signal columns)."""
    root = scratch_path(spark, "deployment")
    write_bundle(read_table(spark, base_dir, "trades"), root)
    signals = col.derived_features(read_table(spark, base_dir, "signals"))
    return ml.score_with_bundle(signals, ml.load_bundle(spark, os.path.join(root, "bundle")), ["ts", "symbol", "variant_id"])


def permutation_importance(spark: SparkSession, base_dir: str, repeats: int = 8, seed: int = 11) -> DataFrame:
    """Drop in average precision when one feature is shuffled within a fold's
    test rows, for the logistic model; fold-size-weighted mean and median over
    folds, and whether the feature would be pruned (median <= 0).

    The model adds up what each feature contributes to a row, so a shuffled
    feature only changes its own part, and a copy of a row is its score."""
    trades = read_table(spark, base_dir, "trades")
    data, numeric, categorical = model_frame(trades)
    root = scratch_path(spark, "permutation")
    data.write.parquet(os.path.join(root, "rows"))
    val.purged_kfold(trades).write.parquet(os.path.join(root, "folds"))
    data, folds = (spark.read.parquet(os.path.join(root, name)) for name in ("rows", "folds"))
    feats = numeric + categorical
    fold_ids = sorted(r[0] for r in folds.select("fold").distinct().collect())

    def one(fold_id: int):
        f = folds.where(F.col("fold") == fold_id)
        train = data.join(f.where(F.col("role") == "train").select("trade_id"), "trade_id", "left_semi")
        test = data.join(f.where(F.col("role") == "test").select("trade_id"), "trade_id", "left_semi")
        stats = train.agg(F.avg(ml.LABEL).alias("r"), F.count(F.lit(1)).alias("n")).first()
        if stats["n"] == 0 or stats["r"] in (0.0, 1.0):
            return None
        tr = ml.class_weights(ml.fill_modes(train, train, categorical))
        te = ml.fill_modes(train, test, categorical)
        pipe = ml.logreg(numeric, categorical)
        pipe.getStages()[-1].setRegParam(1.0 / stats["n"])
        n_test = test.count()
        scored = ml.shuffled_scores(te, pipe.fit(tr), numeric, categorical, n_test, repeats, seed)
        # Scores go to the task of their copy once, for the counts and for their running sums.
        ap = average_precision(scored.repartition("copy"), ["copy"])
        ap = ap.withColumn("_ap0", F.max(F.when(F.col("copy") == 0, F.col("ap"))).over(Window.partitionBy()))  # a row for each copy
        feature = F.element_at(F.array(*map(F.lit, feats)), F.floor((F.col("copy") - 1) / repeats).cast("int") + 1)
        drops = ap.where(F.col("copy") > 0).groupBy(feature.alias("_feat")).agg(
            F.avg(F.col("_ap0") - F.col("ap")).alias("drop"))
        return drops.withColumn("fold", F.lit(fold_id)).withColumn("n_test", F.lit(n_test))

    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=len(fold_ids) or 1) as ex:
        results = [r for r in ex.map(one, fold_ids) if r is not None]
    allr = results[0]
    for r in results[1:]:
        allr = allr.unionByName(r)
    out = allr.groupBy(F.col("_feat").alias("feature")).agg(
        (F.sum(F.col("drop") * F.col("n_test")) / F.sum("n_test")).alias("mean_drop"),
        F.percentile("drop", 0.5).alias("median_drop"), F.count(F.lit(1)).alias("n_folds"))
    return out.withColumn("prune", F.col("median_drop") <= 0)


def average_precision(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Average precision per group: sum over distinct scores (descending) of
    the recall gained times the precision at that score, ties grouped."""
    g = scored.groupBy(*keys, "p").agg(F.sum("y").alias("_tp"), F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(F.col("p").desc()).rowsBetween(Window.unboundedPreceding, 0)
    g = g.withColumn("_ctp", F.sum("_tp").over(w)).withColumn("_cn", F.sum("_n").over(w))
    return g.groupBy(*keys).agg((F.sum(F.col("_tp") * F.col("_ctp") / F.col("_cn")) / F.sum("_tp")).alias("ap"))


def prune_features(spark: SparkSession, base_dir: str, k: int = 8) -> DataFrame:
    """Join two importance rankings (permutation drop and absolute logistic
    coefficients of standardised features) and list the k least important."""
    perm = permutation_importance(spark, base_dir)
    trades = read_table(spark, base_dir, "trades")
    data, numeric, categorical = model_frame(trades)
    pipe = ml.logreg(numeric, [])
    n = data.count()
    pipe.getStages()[-1].setRegParam(1.0 / max(n, 1))
    model = pipe.fit(ml.class_weights(data))
    coefs = [abs(float(x)) for x in model.stages[-1].coefficients.toArray()]
    coef = spark.createDataFrame(list(zip(numeric, coefs)), "feature string, abs_coef double")
    ra = perm.select("feature", F.rank().over(Window.orderBy("mean_drop")).alias("rank_perm"))
    rb = coef.select("feature", F.rank().over(Window.orderBy("abs_coef")).alias("rank_coef"))
    j = ra.join(rb, "feature", "full_outer")
    j = j.withColumn("min_rank", F.least("rank_perm", "rank_coef")).withColumn(
        "avg_rank", (F.coalesce("rank_perm", "rank_coef") + F.coalesce("rank_coef", "rank_perm")) / 2)
    return j.orderBy("min_rank", "avg_rank", "feature").limit(k)
