"""Research steps over the trade table: labels, data quality, feature roles,
univariate screens, exit diagnostics and segment statistics.

Wide per-column statistics are computed from a long (unpivoted) form or from
small pre-aggregates, so each step is one or two passes over the trades.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)

EXCLUDED = [
    "trade_id", "variant_id", "symbol", "side", "entry_ts", "exit_ts", "entry", "exit", "qty", "fees", "sl", "tp",
    "exit_reason", "pnl", "pnl_R", "WIN", "EXIT_FINAL", "mae_over_atr", "mfe_over_atr",
]

LABELS = ["y_win", "y_good_05", "y_good_10", "y_time", "y_tp", "y_sl"]


def is_numeric(dt: T.DataType) -> bool:
    return isinstance(dt, NUMERIC_TYPES) or isinstance(dt, T.BooleanType)


def as_double(df: DataFrame, c: str) -> Column:
    return F.col(c).cast("int").cast("double") if isinstance(df.schema[c].dataType, T.BooleanType) else F.col(c).cast("double")


def unpivot_values(df: DataFrame, ids: list[str], cols: list[str], value: Column | None = None,
                   name: str = "feature", kind: str = "double") -> DataFrame:
    """Long form ``ids..., <name>, value`` over ``cols`` (values cast to ``kind``)."""
    entries = [F.struct(F.lit(c).alias("n"), (as_double(df, c) if kind == "double" else F.col(c).cast(kind)).alias("v"))
               for c in cols]
    arr = F.array(*entries) if entries else F.array().cast(f"array<struct<n:string,v:{kind}>>")
    return df.select(*ids, F.explode(arr).alias("_kv")).select(
        *ids, F.col("_kv.n").alias(name), F.col("_kv.v").alias("value"))


# ---------------------------------------------------------------- labels

def trade_targets(trades: DataFrame) -> DataFrame:
    """Win, good-R and exit-class labels per trade."""
    r = F.lower(F.coalesce(F.col("exit_reason"), F.lit("")))

    def has(*words: str) -> Column:
        cond = F.lit(False)
        for w in words:
            cond = cond | r.contains(w)
        return cond.cast("int")

    ef = F.col("EXIT_FINAL")
    y_time = F.when(ef.isNotNull(), (ef == 2).cast("int")).otherwise(has("time", "timeout", "max_hold", "maxhold"))
    y_tp = F.when(ef.isNotNull(), (ef == 1).cast("int")).otherwise(has("tp", "take", "profit", "trail"))
    y_sl = F.when(ef.isNotNull(), (ef == 0).cast("int")).otherwise(has("sl", "stop", "liq"))
    t = trades.select(
        "trade_id",
        F.when(F.col("WIN").isNull(), F.lit(None)).when(F.col("WIN") == 1, 1).otherwise(0).cast("int").alias("y_win"),
        (F.col("pnl_R") >= 0.5).cast("int").alias("y_good_05"),
        (F.col("pnl_R") >= 1.0).cast("int").alias("y_good_10"),
        y_time.alias("y_time"), y_tp.alias("y_tp"), y_sl.alias("y_sl"),
    )
    cls = F.when(F.col("y_time") == 1, 2).when(F.col("y_tp") == 1, 1).when(F.col("y_sl") == 1, 0).otherwise(-1)
    return t.withColumn("y_exit_class", cls.cast("int"))


def label_rates(targets: DataFrame) -> DataFrame:
    return targets.select(*[F.avg(c).alias(f"{c}_rate") for c in LABELS])


# ---------------------------------------------------------------- data quality

def missingness(trades: DataFrame) -> DataFrame:
    """Null counts per column overall, by symbol, by month and by both.

    One aggregate per (symbol, month) holds every column's null count; the
    four levels are rolled up from it and unpivoted, so the trades are read once.
    """
    cols = [c for c in trades.columns if c != "trade_id"]
    t = trades.withColumn("_month", F.date_format("entry_ts", "yyyy-MM"))
    base = t.groupBy("symbol", "_month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{i}") for i, c in enumerate(cols)],
    )
    sums = [F.sum("n_rows").alias("n_rows")] + [F.sum(f"_n_{i}").alias(f"_n_{i}") for i in range(len(cols))]
    levels = [
        base.groupBy().agg(*sums).select(F.lit("all").alias("level"), F.lit(None).cast("string").alias("symbol"),
                                         F.lit(None).cast("string").alias("month"), "*"),
        base.groupBy("symbol").agg(*sums).select(F.lit("symbol").alias("level"), "symbol",
                                                 F.lit(None).cast("string").alias("month"), *["n_rows"] + [f"_n_{i}" for i in range(len(cols))]),
        base.groupBy("_month").agg(*sums).select(F.lit("month").alias("level"), F.lit(None).cast("string").alias("symbol"),
                                                 F.col("_month").alias("month"), *["n_rows"] + [f"_n_{i}" for i in range(len(cols))]),
        base.select(F.lit("symbol_month").alias("level"), "symbol", F.col("_month").alias("month"), "n_rows",
                    *[f"_n_{i}" for i in range(len(cols))]),
    ]
    allv = levels[0]
    for x in levels[1:]:
        allv = allv.unionByName(x)
    allv = allv.where(F.col("n_rows") > 0)
    entries = [F.struct(F.lit(c).alias("c"), F.col(f"_n_{i}").cast("long").alias("n")) for i, c in enumerate(cols)]
    long = allv.select("level", "symbol", "month", F.col("n_rows").cast("long").alias("n_rows"),
                       F.explode(F.array(*entries)).alias("_e"))
    return long.select("level", "symbol", "month", F.col("_e.c").alias("column_name"), "n_rows",
                       F.col("_e.n").alias("n_null"), (F.col("_e.n") / F.col("n_rows")).alias("null_rate"))


def sanity_rules() -> list[tuple[str, Column]]:
    """The basic consistency checks, in report order."""
    return [
        ("null_time", F.col("entry_ts").isNull() | F.col("exit_ts").isNull()),
        ("entry_not_before_exit", F.col("entry_ts").isNotNull() & F.col("exit_ts").isNotNull() & (F.col("entry_ts") >= F.col("exit_ts"))),
        ("non_positive_price", F.col("entry").isNull() | (F.col("entry") <= 0) | F.col("exit").isNull() | (F.col("exit") <= 0)),
        ("non_positive_qty", F.col("qty").isNull() | (F.col("qty") <= 0)),
        ("null_pnl", F.col("pnl").isNull()),
        ("null_pnl_R", F.col("pnl_R").isNull()),
        ("bad_exit_code", F.col("EXIT_FINAL").isNotNull() & ~F.col("EXIT_FINAL").isin(0, 1, 2)),
        ("win_mismatch", F.col("WIN").isNotNull() & F.col("pnl").isNotNull()
         & (F.col("WIN") != F.when(F.col("pnl") > 0, 1).otherwise(0))),
        ("exit_mismatch", F.col("EXIT_FINAL").isNotNull() & F.lower(F.col("exit_reason")).contains("time")
         & (F.col("EXIT_FINAL") != 2)),
    ]


def sanity_checks(trades: DataFrame) -> DataFrame:
    """One pass of conditional counts; every check appears, also with zero failures."""
    agg = trades.agg(F.count(F.lit(1)).alias("n_rows"),
                     *[F.count_if(F.coalesce(c, F.lit(False))).alias(n) for n, c in sanity_rules()])
    entries = [F.struct(F.lit(n).alias("check"), F.col(n).cast("long").alias("n_bad")) for n, _ in sanity_rules()]
    return agg.select(F.explode(F.array(*entries)).alias("_e"), "n_rows").select(
        "_e.check", "_e.n_bad", F.col("n_rows").cast("long").alias("n_rows"))


def presence_flags(trades: DataFrame) -> DataFrame:
    flags = {
        "has_oi": F.col("oi_z_7d").isNotNull() | F.col("oi_pct_1h").isNotNull(),
        "has_funding": F.col("funding_rate").isNotNull() | F.col("funding_z_7d").isNotNull(),
        "has_btc": F.col("btc_trend_slope").isNotNull() | F.col("btc_vol_regime_level").isNotNull(),
        "has_eth": F.col("eth_macd_hist_4h").isNotNull(),
    }
    n = sum((c.cast("int") for c in flags.values()), F.lit(0))
    return trades.select("trade_id", *[c.alias(k) for k, c in flags.items()], n.cast("int").alias("n_groups"))


# ---------------------------------------------------------------- feature roles

def feature_roles(trades: DataFrame, max_null=0.95, min_numeric_distinct=5, max_cat=60) -> DataFrame:
    cols = [c for c in trades.columns if c not in EXCLUDED]
    n = F.count(F.lit(1))
    agg = trades.agg(n.alias("_n"),
                     *[F.count_if(F.col(c).isNull()).alias(f"_z{i}") for i, c in enumerate(cols)],
                     *[F.count_distinct(F.col(c)).alias(f"_d{i}") for i, c in enumerate(cols)])
    entries = [F.struct(F.lit(c).alias("column_name"), F.lit(is_numeric(trades.schema[c].dataType)).alias("num"),
                        F.col(f"_z{i}").alias("nz"), F.col(f"_d{i}").alias("nd")) for i, c in enumerate(cols)]
    long = agg.select("_n", F.explode(F.array(*entries)).alias("_e")).select("_n", "_e.*")
    rate = F.col("nz") / F.col("_n")
    role = (F.when(rate > max_null, "dropped")
            .when(F.col("num") & (F.col("nd") == 1), "dropped")
            .when(F.col("num") & (F.col("nd") < min_numeric_distinct), "dropped")
            .when(F.col("num"), "numeric")
            .when((F.col("nd") >= 2) & (F.col("nd") <= max_cat), "categorical")
            .otherwise("dropped"))
    reason = (F.when(rate > max_null, "mostly_null")
              .when(F.col("num") & (F.col("nd") == 1), "constant")
              .when(F.col("num") & (F.col("nd") < min_numeric_distinct), "few_values")
              .when(F.col("num"), F.lit(None))
              .when((F.col("nd") >= 2) & (F.col("nd") <= max_cat), F.lit(None))
              .otherwise("cardinality"))
    return long.select("column_name", role.alias("role"), reason.cast("string").alias("reason"),
                       rate.alias("null_rate"), F.col("nd").cast("long").alias("n_distinct"))


def numeric_features(trades: DataFrame) -> list[str]:
    """Names of the columns the roles step keeps as numeric (a small collected list)."""
    roles = feature_roles(trades)
    return sorted(r[0] for r in roles.where(F.col("role") == "numeric").select("column_name").collect())


def categorical_features(trades: DataFrame) -> list[str]:
    roles = feature_roles(trades)
    return sorted(r[0] for r in roles.where(F.col("role") == "categorical").select("column_name").collect())


# ---------------------------------------------------------------- profile

def feature_profile(trades: DataFrame, min_corr_rows: int = 30, top_k: int = 5) -> DataFrame:
    cols = [c for c in trades.columns if c != "trade_id"]
    num = [c for c in cols if is_numeric(trades.schema[c].dataType)]
    cat = [c for c in cols if c not in num]
    y = F.when(F.col("pnl_R").isNull(), F.lit(None)).when(F.col("pnl_R") >= 0.5, 1.0).otherwise(0.0)
    t = trades.withColumn("_y", y)
    nl = unpivot_values(t, ["_y"], num, name="column_name")
    both = F.col("value").isNotNull() & F.col("_y").isNotNull()
    nagg = nl.groupBy("column_name").agg(
        F.count_if(F.col("value").isNull()).alias("n_null"),
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"),
        F.count_if(both).alias("_nb"),
        F.avg(F.when(both, F.col("value"))).alias("_mx"), F.avg(F.when(both, F.col("_y"))).alias("_my"),
        F.avg(F.when(both, F.col("value") * F.col("_y"))).alias("_mxy"),
        F.avg(F.when(both, F.col("value") * F.col("value"))).alias("_mxx"),
        F.avg(F.when(both, F.col("_y") * F.col("_y"))).alias("_myy"),
        F.min(F.when(both, F.col("value"))).alias("_xlo"), F.max(F.when(both, F.col("value"))).alias("_xhi"),
        F.min(F.when(both, F.col("_y"))).alias("_ylo"), F.max(F.when(both, F.col("_y"))).alias("_yhi"),
    )
    cov = F.col("_mxy") - F.col("_mx") * F.col("_my")
    vx = F.col("_mxx") - F.col("_mx") * F.col("_mx")
    vy = F.col("_myy") - F.col("_my") * F.col("_my")
    corr = F.when((F.col("_nb") >= min_corr_rows) & (F.col("_xlo") != F.col("_xhi")) & (F.col("_ylo") != F.col("_yhi")),
                  F.try_divide(cov, F.sqrt(vx * vy)))
    numeric_rows = nagg.select(
        "column_name", F.lit("numeric").alias("kind"), F.col("n_null").cast("long"), "mean", "std", "min", "max",
        corr.alias("corr_target"), F.lit(None).cast("long").alias("n_distinct"),
        F.lit(None).cast("array<struct<value:string,n:bigint,pos_rate:double>>").alias("top_values"),
    )
    cl = unpivot_values(t, ["_y"], cat, name="column_name", kind="string")
    counts = cl.where(F.col("value").isNotNull()).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_y").alias("pos_rate"))
    w = Window.partitionBy("column_name").orderBy(F.col("n").desc(), F.col("value"))
    top = counts.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= top_k).groupBy("column_name").agg(
        F.sort_array(F.collect_list(F.struct("_r", "value", "n", "pos_rate"))).alias("_t"),
        F.count(F.lit(1)).alias("_k"))
    ndist = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    cnull = cl.groupBy("column_name").agg(F.count_if(F.col("value").isNull()).alias("n_null"))
    cat_rows = cnull.join(ndist, "column_name", "left").join(top, "column_name", "left").select(
        "column_name", F.lit("categorical").alias("kind"), F.col("n_null").cast("long"),
        *[F.lit(None).cast("double").alias(c) for c in ["mean", "std", "min", "max", "corr_target"]],
        F.coalesce(F.col("n_distinct"), F.lit(0)).cast("long").alias("n_distinct"),
        F.coalesce(F.transform("_t", lambda e: F.struct(e["value"].alias("value"), e["n"].cast("long").alias("n"),
                                                        e["pos_rate"].alias("pos_rate"))),
                   F.array().cast("array<struct<value:string,n:bigint,pos_rate:double>>")).alias("top_values"),
    )
    return numeric_rows.unionByName(cat_rows)


# ---------------------------------------------------------------- univariate screens

def decile_cutpoints(trades: DataFrame, features: list[str], min_values=2000, min_distinct=20,
                     approx_accuracy: int | None = None) -> DataFrame:
    """Deciles per feature (exact linear, or a bounded-error summary when
    ``approx_accuracy`` is given), or the reason the feature is skipped."""
    long = unpivot_values(trades, [], features).where(F.col("value").isNotNull())
    qs = [round(0.1 * k, 1) for k in range(1, 10)]
    if approx_accuracy:
        cuts = F.percentile_approx("value", qs, approx_accuracy)
    else:
        cuts = F.percentile("value", F.array(*[F.lit(q) for q in qs]))
    # Counted apart: next to a distinct count, Spark keeps a quantile summary for each single value.
    distinct = long.distinct().groupBy("feature").agg(F.count(F.lit(1)).alias("_nd"))
    agg = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n_values"), cuts.alias("_cuts")).join(distinct, "feature")
    spine = trades.sparkSession.createDataFrame([(f,) for f in features], "feature string")
    a = spine.join(agg, "feature", "left").withColumn("n_values", F.coalesce("n_values", F.lit(0)).cast("long"))
    few = F.col("n_values") < min_values
    fewd = F.col("_nd") < min_distinct
    degen = F.array_min("_cuts") == F.array_max("_cuts")
    status = F.when(few | fewd | degen, "skipped").otherwise("ok")
    reason = F.when(few, "too_few_values").when(fewd, "too_few_distinct").when(degen, "degenerate")
    return a.select("feature", status.alias("status"), reason.alias("reason"), "n_values",
                    F.when(few | fewd, F.lit(None)).otherwise(F.col("_cuts").cast("array<double>")).alias("cuts"))


def bin_of(value: Column, cuts: Column) -> Column:
    """Number of cutpoints strictly below the value (equal to the first cut gives 0)."""
    return F.when(value.isNotNull(), F.size(F.filter(cuts, lambda c: c < value)))


def binned_long(trades: DataFrame, targets: DataFrame, cuts: DataFrame, extra: list[str]) -> DataFrame:
    """Trades in long form ``feature, value, bin`` with labels, for the features with cuts."""
    ok = cuts.where(F.col("status") == "ok").select("feature", "cuts")
    feats = [r[0] for r in ok.select("feature").collect()]
    t = trades.join(targets, "trade_id", "left")
    long = unpivot_values(t, ["trade_id", "pnl_R", *LABELS, *extra], feats)
    return long.join(F.broadcast(ok), "feature").withColumn("bin", bin_of(F.col("value"), F.col("cuts"))).where(
        F.col("bin").isNotNull())


def decile_screen(trades: DataFrame, targets: DataFrame, cuts: DataFrame) -> DataFrame:
    long = binned_long(trades, targets, cuts, ["trend_regime_1d"])
    sliced = long.select("*", F.lit("ALL").alias("slice"), F.lit("ALL").alias("state")).unionByName(
        long.where(F.col("trend_regime_1d").isNotNull()).select(
            "*", F.lit("trend_regime_1d").alias("slice"), F.col("trend_regime_1d").cast("string").alias("state")))
    return sliced.groupBy("feature", "slice", "state", "bin").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("pnl_R").alias("mean_pnl_R"),
        F.avg(F.when(~F.coalesce(F.col("y_time") == 1, F.lit(False)), F.col("pnl_R"))).alias("mean_pnl_R_not_time"),
        F.count("pnl_R").alias("c"),
        *[F.avg(F.col(lbl).cast("double")).alias(n) for lbl, n in zip(
            LABELS, ["win_rate", "good05_rate", "good10_rate", "time_rate", "tp_rate", "sl_rate"])],
    ).withColumn("bin", F.col("bin").cast("int"))


def effect_ranking(screen: DataFrame, min_n: int = 200) -> DataFrame:
    g = ["feature", "slice", "state"]
    ok = screen.where(F.col("c") >= min_n)
    ends = ok.groupBy(*g).agg(
        F.max(F.when(F.col("bin") == 9, F.col("mean_pnl_R"))).alias("_m9"),
        F.max(F.when(F.col("bin") == 0, F.col("mean_pnl_R"))).alias("_m0"),
        F.max(F.when(F.col("bin") == 9, F.col("time_rate"))).alias("_t9"),
        F.max(F.when(F.col("bin") == 0, F.col("time_rate"))).alias("_t0"),
        F.max(F.when(F.col("bin") == 9, F.col("mean_pnl_R_not_time"))).alias("_n9"),
        F.max(F.when(F.col("bin") == 0, F.col("mean_pnl_R_not_time"))).alias("_n0"),
        F.count_if(F.col("bin") == 9).alias("_has9"), F.count_if(F.col("bin") == 0).alias("_has0"),
    ).where((F.col("_has9") > 0) & (F.col("_has0") > 0))
    wg = Window.partitionBy(*g)
    ranks = ok.select(
        *g, "bin", "mean_pnl_R",
        (F.rank().over(wg.orderBy("bin")) + (F.count(F.lit(1)).over(Window.partitionBy(*g, "bin")) - 1) / 2.0).alias("_rb"),
        (F.rank().over(wg.orderBy("mean_pnl_R")) + (F.count(F.lit(1)).over(Window.partitionBy(*g, "mean_pnl_R")) - 1) / 2.0).alias("_rm"),
    )
    sp = ranks.groupBy(*g).agg(F.count(F.lit(1)).alias("_k"), F.avg("_rb").alias("_ab"), F.avg("_rm").alias("_am"),
                               F.avg(F.col("_rb") * F.col("_rm")).alias("_abm"), F.avg(F.col("_rb") ** 2).alias("_abb"),
                               F.avg(F.col("_rm") ** 2).alias("_amm"))
    cov = F.col("_abm") - F.col("_ab") * F.col("_am")
    den = F.sqrt((F.col("_abb") - F.col("_ab") ** 2) * (F.col("_amm") - F.col("_am") ** 2))
    sp = sp.select(*g, F.when(F.col("_k") >= 3, F.try_divide(cov, den)).alias("spearman"))
    r = ends.join(sp, g, "left")
    delta = F.col("_m9") - F.col("_m0")
    dt = F.col("_t9") - F.col("_t0")
    return r.select(*g, delta.alias("delta"), dt.alias("delta_time"), (F.col("_n9") - F.col("_n0")).alias("delta_not_time"),
                    "spearman", F.abs(delta).alias("score_abs"),
                    (delta - 0.5 * F.coalesce(dt, F.lit(0.0))).alias("score_pnl_minus_time"))


def monthly_stability(trades: DataFrame, targets: DataFrame, cuts: DataFrame) -> DataFrame:
    long = binned_long(trades, targets, cuts, ["entry_ts", "regime_up"])
    long = long.withColumn("_month", F.date_format("entry_ts", "yyyy-MM"))
    scoped = long.select("*", F.lit("all").alias("scope")).unionByName(
        long.where(F.coalesce(F.col("regime_up"), F.lit(False))).select("*", F.lit("risk_on").alias("scope")))
    m = scoped.where(F.col("bin").isin(0, 9) & F.col("pnl_R").isNotNull()).groupBy("feature", "scope", "_month").agg(
        F.avg(F.when(F.col("bin") == 9, F.col("pnl_R"))).alias("_m9"),
        F.avg(F.when(F.col("bin") == 0, F.col("pnl_R"))).alias("_m0"))
    m = m.where(F.col("_m9").isNotNull() & F.col("_m0").isNotNull()).withColumn("_d", F.col("_m9") - F.col("_m0"))
    return m.groupBy("feature", "scope").agg(
        F.count(F.lit(1)).alias("n_months"), F.avg("_d").alias("mean_delta"), F.stddev_samp("_d").alias("std_delta"),
        F.avg((F.col("_d") > 0).cast("double")).alias("pos_share"))


def top_features(ranking: DataFrame, k: int = 30) -> DataFrame:
    w = Window.partitionBy("feature").orderBy(F.col("score_abs").desc(), "slice", "state")
    best = ranking.where(F.col("score_abs").isNotNull()).withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
    ordered = best.select("feature", F.col("score_abs").alias("best_score"), F.col("slice").alias("best_slice"),
                          F.col("state").alias("best_state"))
    r = ordered.withColumn("rank", F.row_number().over(Window.orderBy(F.col("best_score").desc(), "feature")))
    return r.where(F.col("rank") <= k).select(F.col("rank").cast("int"), "feature", "best_score", "best_slice", "best_state")


# ---------------------------------------------------------------- exits and segments

def exit_class(reason: Column) -> Column:
    r = F.lower(F.trim(reason))
    return (F.when(r.isin("sl", "immediate_sl"), "SL").when(r == "tp_final", "TP").when(r == "time", "TIME")
            .otherwise("OTHER"))


def exit_diagnostics(trades: DataFrame) -> DataFrame:
    t = trades.withColumn("exit_class", exit_class(F.col("exit_reason"))).withColumn(
        "_hours", (F.unix_micros("exit_ts") - F.unix_micros("entry_ts")) / F.lit(3600e6))
    near_t_in = F.col("mfe_over_atr").isNotNull() & F.col("tp").isNotNull() & F.col("entry").isNotNull() & F.col("atr_at_entry").isNotNull()
    near_s_in = F.col("mae_over_atr").isNotNull() & F.col("sl").isNotNull() & F.col("entry").isNotNull() & F.col("atr_at_entry").isNotNull()
    near_t = F.col("mfe_over_atr") >= 0.5 * F.abs(F.col("tp") - F.col("entry")) / F.col("atr_at_entry")
    near_s = F.col("mae_over_atr") >= 0.5 * F.abs(F.col("entry") - F.col("sl")) / F.col("atr_at_entry")
    total = trades.agg(F.count(F.lit(1)).alias("_N"))
    g = t.groupBy("exit_class").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("_hours", 0.5).alias("q50_hours"), F.percentile("mae_over_atr", 0.5).alias("q50_mae"),
        F.percentile("mfe_over_atr", 0.5).alias("q50_mfe"), F.percentile("pnl_R", 0.5).alias("q50_R"),
        F.avg(F.when(near_t_in, near_t.cast("double"))).alias("near_target_rate"),
        F.avg(F.when(near_s_in, near_s.cast("double"))).alias("near_stop_rate"),
    )
    return g.crossJoin(total).select("exit_class", "n", (F.col("n") / F.col("_N")).alias("share"), "q50_hours", "q50_mae",
                                     "q50_mfe", "q50_R", "near_target_rate", "near_stop_rate")


def score_bins(trades: DataFrame, score: str = "markov_prob_up_4h", n_bins: int = 10) -> DataFrame:
    """Exit mix and returns by quantile bin of the score; equal edges are merged, and equal scores make one bin."""
    t = trades.where(F.col(score).isNotNull())
    qs = [k / n_bins for k in range(n_bins + 1)]
    edges = t.agg(F.array_distinct(F.percentile(score, F.array(*[F.lit(q) for q in qs]))).alias("_e"))
    j = t.crossJoin(edges)
    inner = F.slice("_e", 2, F.greatest(F.size("_e") - 1, F.lit(1)))
    b = F.least(F.size(F.filter(inner, lambda e: e < F.col(score))), F.greatest(F.size("_e") - 2, F.lit(0)))
    j = j.withColumn("bin", b.cast("int")).withColumn("_cls", exit_class(F.col("exit_reason")))
    return j.groupBy("bin").agg(
        F.first(F.element_at("_e", F.col("bin") + 1)).alias("lo"), F.first(F.coalesce(F.try_element_at("_e", F.col("bin") + 2), F.element_at("_e", -1))).alias("hi"),
        F.count(F.lit(1)).alias("n"), F.avg("pnl_R").alias("mean_pnl_R"),
        F.avg((F.col("_cls") == "TP").cast("double")).alias("tp_rate"),
        F.avg((F.col("_cls") == "SL").cast("double")).alias("sl_rate"),
        F.avg((F.col("_cls") == "TIME").cast("double")).alias("time_rate"),
    )


def segment_split(trades: DataFrame) -> DataFrame:
    risk = trades.where(F.col("regime_up").isNotNull()).select(
        F.lit("risk").alias("split"), F.when(F.col("regime_up"), "risk_on").otherwise("risk_off").alias("segment"),
        "pnl_R", "exit_reason")
    rs = F.col("rs_pct")
    bucket = (F.when(rs.isNull(), "NA").when(rs <= 30, "<=30").when(rs <= 50, "30-50").when(rs <= 70, "50-70")
              .otherwise(">70"))
    rsb = trades.select(F.lit("rs_bucket").alias("split"), bucket.alias("segment"), "pnl_R", "exit_reason")
    u = risk.unionByName(rsb)
    return u.groupBy("split", "segment").agg(
        F.count(F.lit(1)).alias("n"), F.avg("pnl_R").alias("mean_R"),
        F.avg(F.when(F.col("pnl_R").isNotNull(), (F.col("pnl_R") > 0).cast("double"))).alias("win_rate"),
        F.avg(F.coalesce(F.lower(F.col("exit_reason")) == "time", F.lit(False)).cast("double")).alias("time_rate"),
    )


def regime_counts(trades: DataFrame, cols=("trend_regime_1d", "vol_regime_1d", "regime_code_1d", "crowd_side", "regime_up")) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("state")) for c in cols]
    long = trades.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    total = trades.agg(F.count(F.lit(1)).alias("_N"))
    g = long.groupBy("column_name", "state").agg(F.count(F.lit(1)).alias("n"))
    return g.crossJoin(total).select("column_name", "state", "n", (F.col("n") / F.col("_N")).alias("share"))


REGIME_QUANTILES = [
    ("funding_abs", 0.20), ("oi_z_7d", 0.33), ("oi_z_7d", 0.66), ("days_since_prev_break", 0.33),
    ("days_since_prev_break", 0.66), ("consolidation_range_atr", 0.33), ("consolidation_range_atr", 0.66),
    ("vol_mult", 0.33), ("vol_mult", 0.66), ("btc_vol_regime_level", 0.66),
]


def regime_cutpoints(trades: DataFrame, approx_accuracy: int | None = None) -> DataFrame:
    t = trades.withColumn("funding_abs", F.abs("funding_rate"))
    feats = sorted({f for f, _ in REGIME_QUANTILES})
    long = unpivot_values(t, [], feats).where(F.col("value").isNotNull())
    qsets = {}
    for f, q in REGIME_QUANTILES:
        qsets.setdefault(f, []).append(q)
    allq = sorted({q for _, q in REGIME_QUANTILES})
    if approx_accuracy:
        pq = F.percentile_approx("value", allq, approx_accuracy)
    else:
        pq = F.percentile("value", F.array(*[F.lit(q) for q in allq]))
    agg = long.groupBy("feature").agg(F.count(F.lit(1)).alias("n"), pq.alias("_q"))
    spec = trades.sparkSession.createDataFrame([(f, q, allq.index(q)) for f, q in REGIME_QUANTILES],
                                               "feature string, q double, _i int")
    r = spec.join(agg, "feature", "left")
    v = F.element_at("_q", F.col("_i") + 1)
    v = F.when(F.col("feature") == "funding_abs", F.greatest(v, F.lit(1e-8))).otherwise(v)
    return r.select("feature", "q", v.alias("value"), F.coalesce("n", F.lit(0)).cast("long").alias("n"))
