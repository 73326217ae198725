"""Model validation: purged time splits, preprocessing fits, classifier and
calibration metrics, threshold and sizing tables."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barwise.operators.performance import contiguous_block


def time_index(trades: DataFrame, ts: str = "entry_ts", tie: str = "trade_id") -> DataFrame:
    """0-based position of each row in ``(ts, tie)`` order, and the row count.

    Built from per-day counts and offsets (a small table numbered once) plus a
    numbering within each day, so no global window runs over the rows.
    """
    t = trades.where(F.col(ts).isNotNull()).withColumn("_d", F.to_date(ts))
    per_day = t.groupBy("_d").agg(F.count(F.lit(1)).alias("_c"))
    wd = Window.orderBy("_d").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.withColumn("_off", F.coalesce(F.sum("_c").over(wd), F.lit(0)))
    total = per_day.agg(F.sum("_c").alias("_n"))
    offsets = offsets.crossJoin(total).select("_d", "_off", "_n")
    within = Window.partitionBy("_d").orderBy(ts, tie)
    t = t.join(F.broadcast(offsets), "_d").withColumn("_idx", F.col("_off") + F.row_number().over(within) - 1)
    return t.drop("_d", "_off")


def purged_kfold(trades: DataFrame, n_splits: int = 6, embargo_days: float = 1.0) -> DataFrame:
    idx = time_index(trades.select("trade_id", "entry_ts"))
    idx = idx.withColumn("_fold", contiguous_block(F.col("_idx"), F.col("_n"), n_splits))
    bounds = idx.groupBy("_fold").agg(F.min("entry_ts").alias("_lo"), F.max("entry_ts").alias("_hi"))
    folds = F.broadcast(bounds.withColumnRenamed("_fold", "fold"))
    j = idx.crossJoin(folds)
    emb = F.expr(f"INTERVAL {int(embargo_days * 86400)} SECONDS")
    role = (F.when(F.col("_fold") == F.col("fold"), "test")
            .when((F.col("entry_ts") < F.col("_lo")) | (F.col("entry_ts") > F.col("_hi") + emb), "train"))
    return j.select(F.col("fold").cast("int"), "trade_id", role.alias("role")).where(F.col("role").isNotNull())


def cpcv_splits(trades: DataFrame, n_blocks: int = 12, n_test: int = 3, max_splits: int = 30,
                min_train: int = 100, min_test: int = 50) -> DataFrame:
    spark = trades.sparkSession
    idx = time_index(trades.select("trade_id", "entry_ts"))
    idx = idx.withColumn("_blk", contiguous_block(F.col("_idx"), F.col("_n"), n_blocks))
    rows = []
    for split, combo in enumerate(itertools.islice(itertools.combinations(range(n_blocks), n_test), max_splits)):
        test = set(combo)
        for b in range(n_blocks):
            if b in test:
                rows.append((split, b, "test"))
            elif (b - 1) not in test and (b + 1) not in test:
                rows.append((split, b, "train"))
    plan = spark.createDataFrame(rows, "split int, _blk int, role string")
    j = idx.join(F.broadcast(plan), "_blk")
    sizes = j.groupBy("split").agg(F.count_if(F.col("role") == "train").alias("_tr"),
                                   F.count_if(F.col("role") == "test").alias("_te"))
    ok = sizes.where((F.col("_tr") >= min_train) & (F.col("_te") >= min_test)).select("split")
    return j.join(F.broadcast(ok), "split").select("split", "trade_id", "role")


def preprocess_fit(trades: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Median fill and population scale for numeric features; mode fill and
    category list for categorical ones, fitted on the given rows."""
    from barwise.operators.research import unpivot_values

    spark = trades.sparkSession
    parts = []
    if numeric:
        long = unpivot_values(trades, [], numeric)
        med = long.groupBy("feature").agg(F.percentile("value", 0.5).alias("_med"))
        filled = long.join(F.broadcast(med), "feature").withColumn(
            "_f", F.coalesce(F.col("value"), F.coalesce(F.col("_med"), F.lit(0.0))))
        sc = filled.groupBy("feature").agg(F.first("_med").alias("_med"), F.stddev_pop("_f").alias("_sd"))
        spine = spark.createDataFrame([(f,) for f in numeric], "feature string")
        parts.append(spine.join(sc, "feature", "left").select(
            "feature", F.lit("numeric").alias("kind"), F.coalesce("_med", F.lit(0.0)).alias("fill_num"),
            F.when(F.coalesce(F.col("_sd"), F.lit(0.0)) == 0, F.lit(1.0)).otherwise(F.col("_sd")).alias("scale"),
            F.lit(None).cast("string").alias("fill_cat"), F.lit(None).cast("array<string>").alias("categories")))
    if categorical:
        long = unpivot_values(trades, [], categorical, kind="string").where(F.col("value").isNotNull())
        cnt = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_c"))
        w = Window.partitionBy("feature").orderBy(F.col("_c").desc(), "value")
        mode = cnt.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("feature", F.col("value").alias("fill_cat"))
        cats = cnt.groupBy("feature").agg(F.sort_array(F.collect_list("value")).alias("categories"))
        spine = spark.createDataFrame([(f,) for f in categorical], "feature string")
        parts.append(spine.join(mode, "feature", "left").join(cats, "feature", "left").select(
            "feature", F.lit("categorical").alias("kind"), F.lit(None).cast("double").alias("fill_num"),
            F.lit(None).cast("double").alias("scale"), "fill_cat",
            F.coalesce("categories", F.array().cast("array<string>")).alias("categories")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def scored_rows(trades: DataFrame, targets: DataFrame, score: str = "markov_prob_up_4h",
                label: str = "y_good_05") -> DataFrame:
    t = trades.join(targets.select("trade_id", label, "y_win"), "trade_id", "left")
    return t.select("trade_id", F.col(score).alias("p"), F.col(label).cast("double").alias("y"), "y_win", "pnl_R",
                    "regime_up").where(F.col("p").isNotNull() & F.col("y").isNotNull())


def classifier_metrics(rows: DataFrame, min_rows: int = 200, by: tuple[str, ...] = ()) -> DataFrame:
    """AUC (ties half), average precision, log loss, Brier, accuracy, precision,
    recall and top-decile R per scope, and per value of the columns ``by``, from
    counts per distinct score."""
    keys = [*by, "scope"]
    scoped = rows.select("*", F.lit("all").alias("scope")).unionByName(
        rows.where(F.coalesce(F.col("regime_up"), F.lit(False))).select("*", F.lit("risk_on").alias("scope")))
    eps = 1e-15
    pc = F.least(F.greatest(F.col("p"), F.lit(eps)), F.lit(1 - eps))
    base = scoped.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg("y").alias("pos_rate"),
        F.avg(-(F.col("y") * F.log(pc) + (1 - F.col("y")) * F.log(1 - pc))).alias("log_loss"),
        F.avg((F.col("p") - F.col("y")) ** 2).alias("brier"),
        F.avg(((F.col("p") >= 0.5).cast("double") == F.col("y")).cast("double")).alias("accuracy"),
        F.avg(F.when(F.col("p") >= 0.5, F.col("y"))).alias("precision"),
        F.sum(F.when(F.col("p") >= 0.5, F.col("y"))).alias("_tp"), F.sum("y").alias("_pos"),
        F.percentile("p", 0.9).alias("_q90"),
    ).where(F.col("n") >= min_rows)
    per_p = scoped.groupBy(*keys, "p").agg(F.sum("y").alias("_np"), F.sum(1 - F.col("y")).alias("_nn"))
    wdesc = Window.partitionBy(*keys).orderBy(F.col("p").desc()).rowsBetween(Window.unboundedPreceding, 0)
    wasc = Window.partitionBy(*keys).orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    per_p = per_p.withColumn("_ctp", F.sum("_np").over(wdesc)).withColumn(
        "_call", F.sum(F.col("_np") + F.col("_nn")).over(wdesc)).withColumn(
        "_negbelow", F.coalesce(F.sum("_nn").over(wasc), F.lit(0.0)))
    curve = per_p.groupBy(*keys).agg(
        F.sum(F.col("_np") * (F.col("_ctp") / F.col("_call"))).alias("_apn"),
        F.sum(F.col("_np") * (F.col("_negbelow") + 0.5 * F.col("_nn"))).alias("_aucn"),
        F.sum("_np").alias("_P"), F.sum("_nn").alias("_N"))
    top = scoped.join(base.select(*keys, "_q90"), keys).where(F.col("p") >= F.col("_q90")).groupBy(*keys).agg(
        F.avg("pnl_R").alias("top_decile_R"))
    r = base.join(curve, keys).join(top, keys, "left")
    return r.select(
        *keys, F.col("n").cast("long"), "pos_rate",
        F.when((F.col("_P") > 0) & (F.col("_N") > 0), F.col("_aucn") / (F.col("_P") * F.col("_N"))).alias("auc"),
        F.when(F.col("_P") > 0, F.col("_apn") / F.col("_P")).alias("ap"),
        "log_loss", "brier", "accuracy", "precision",
        F.when(F.col("_pos") > 0, F.col("_tp") / F.col("_pos")).alias("recall"), "top_decile_R")


def reliability_bins(rows: DataFrame, n_bins: int = 20) -> DataFrame:
    spark = rows.sparkSession
    b = F.least(F.floor(F.col("p") * n_bins), F.lit(n_bins - 1)).cast("int")
    g = rows.withColumn("bin", b).groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_p"),
                                                     F.avg("y").alias("frac_pos"))
    spine = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    j = spine.join(g, "bin", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    total = rows.agg(F.count(F.lit(1)).alias("_N"))
    ece = j.crossJoin(total).agg(F.sum(F.when(F.col("n") > 0, F.col("n") / F.col("_N") * F.abs(F.col("frac_pos") - F.col("mean_p")))).alias("ece"))
    return j.crossJoin(ece).select("bin", (F.col("bin") / n_bins).alias("lo"), ((F.col("bin") + 1) / n_bins).alias("hi"),
                                   "n", "mean_p", "frac_pos", "ece")


def threshold_table(rows: DataFrame, steps: int = 50, min_trades: int = 200) -> DataFrame:
    """Rows taken at each threshold ``k/steps`` (score at or above it).

    Each row is counted at the highest threshold it reaches; a running sum
    from the top threshold down (51 rows) gives every threshold's totals.
    """
    spark = rows.sparkSession
    k = F.floor(F.col("p") * steps)
    k = F.when(F.col("p") >= (k + 1) / steps, k + 1).when(F.col("p") < k / steps, k - 1).otherwise(k)
    per = rows.withColumn("_k", F.least(k, F.lit(steps)).cast("int")).where(F.col("_k") >= 0).groupBy("_k").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("y").alias("_sy"), F.count("y_win").alias("_nw"),
        F.sum("y_win").alias("_sw"), F.count("pnl_R").alias("_nr"), F.sum("pnl_R").alias("_sr"))
    spine = spark.range(steps + 1).select(F.col("id").cast("int").alias("_k"))
    j = spine.join(per, "_k", "left").na.fill(0)
    w = Window.orderBy(F.col("_k").desc()).rowsBetween(Window.unboundedPreceding, 0)
    c = j.select("_k", *[F.sum(x).over(w).alias(x) for x in ["_n", "_sy", "_nw", "_sw", "_nr", "_sr"]])
    total = rows.agg(F.count(F.lit(1)).alias("_total"))
    c = c.crossJoin(total).where(F.col("_n") >= min_trades)
    c = c.select((F.col("_k") / steps).alias("threshold"), F.col("_n").cast("long").alias("n"),
                 (F.col("_n") / F.col("_total")).alias("take_rate"), (F.col("_sy") / F.col("_n")).alias("precision"),
                 F.when(F.col("_nw") > 0, F.col("_sw") / F.col("_nw")).alias("win_rate"),
                 F.when(F.col("_nr") > 0, F.col("_sr") / F.col("_nr")).alias("mean_R"),
                 F.when(F.col("_nr") > 0, F.col("_sr")).alias("total_R"))
    c = c.withColumn("rank_mean_R", F.dense_rank().over(Window.orderBy(F.col("mean_R").desc_nulls_last())).cast("int"))
    c = c.withColumn("rank_precision", F.dense_rank().over(Window.orderBy(F.col("precision").desc())).cast("int"))
    best = F.row_number().over(Window.orderBy(F.col("precision").desc(), "threshold")) == 1
    return c.withColumn("best_precision", best)


def sizing_curve(rows: DataFrame, n_bins: int = 8, min_bin_n: int = 25, min_mult: float = 0.01,
                 max_mult: float = 1.0) -> DataFrame:
    spark = rows.sparkSession
    r = rows.where(F.col("pnl_R").isNotNull())
    b = F.least(F.greatest(F.floor(F.col("p") * n_bins), F.lit(0)), F.lit(n_bins - 1)).cast("int")
    g = r.withColumn("bin", b).groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("p").alias("mean_score"),
                                                  F.avg("pnl_R").alias("mean_pnl_R"))
    spine = spark.range(n_bins).select(F.col("id").cast("int").alias("bin"))
    j = spine.join(g, "bin", "left").withColumn("n", F.coalesce("n", F.lit(0)).cast("long"))
    p95 = j.where((F.col("n") >= min_bin_n) & (F.col("mean_pnl_R") > 0)).agg(
        F.percentile("mean_pnl_R", 0.95).alias("_p95"))
    j = j.crossJoin(p95)
    raw = (F.when(F.col("mean_pnl_R").isNull() | (F.col("mean_pnl_R") <= 0) | F.col("_p95").isNull() | (F.col("_p95") <= 0),
                  F.lit(min_mult))
           .otherwise(F.lit(min_mult) + F.lit(max_mult - min_mult)
                      * F.least(F.greatest(F.col("mean_pnl_R") / F.col("_p95"), F.lit(0.0)), F.lit(1.0))))
    own = F.when(F.col("n") >= min_bin_n, raw)
    w = Window.orderBy("bin").rowsBetween(Window.unboundedPreceding, 0)
    j = j.withColumn("_own", own).withColumn("multiplier", F.coalesce(F.last("_own", ignorenulls=True).over(w), F.lit(min_mult)))
    return j.select("bin", (F.col("bin") / n_bins).alias("lo"), ((F.col("bin") + 1) / n_bins).alias("hi"), "n",
                    "mean_score", "mean_pnl_R", "multiplier")
