"""Funding payments of perpetual futures, charged to the trades that were open when they fell due."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwise.sources.lake import clean_bars

#: Time between two settlements, in microseconds; they fall on 00:00, 08:00 and 16:00 UTC.
PERIOD = 8 * 3600 * 1_000_000


def trade_funding_costs(trades: DataFrame, candles: DataFrame) -> DataFrame:
    """Each trade's settlements, those with a known rate, their cost and the PnL after it.

    A trade pays at every settlement from its entry until before its exit.  At a
    positive rate longs pay and shorts receive.  Only settlement bars are read,
    and they are joined by symbol and time, so busy symbols spread over tasks.
    """
    def first_due(ts: str) -> F.Column:
        return F.ceil(F.unix_micros(ts) / F.lit(PERIOD))

    is_open = F.col("exit_ts") > F.col("entry_ts")
    n_due = F.when(is_open, first_due("exit_ts") - first_due("entry_ts")).otherwise(0)
    side = F.lower(F.regexp_replace("side", r"^\s+|\s+$", ""))
    due = trades.select(
        "trade_id", "symbol", "pnl", n_due.alias("n_due"), first_due("entry_ts").alias("_from"),
        (F.when(side == "long", 1).when(side == "short", -1) * F.col("qty")).alias("_held"))
    due = due.select("*", F.explode_outer(F.when(F.col("n_due") > 0, F.sequence("_from", F.col("_from") + F.col("n_due") - 1))).alias("_at"))
    settled = clean_bars(candles.where(F.unix_micros("ts") % PERIOD == 0), ["open", "funding_rate"]).where("funding_rate is not null")
    settled = settled.select("symbol", F.expr(f"unix_micros(ts) div {PERIOD}").alias("_at"), (F.col("open") * F.col("funding_rate")).alias("_rate"))
    cost = F.coalesce(F.sum(F.col("_held") * F.col("_rate")), F.lit(0.0))
    return due.join(settled, ["symbol", "_at"], "left").groupBy("trade_id").agg(
        F.any_value("n_due").cast("long").alias("n_due"), F.count("_rate").alias("n_priced"), cost.alias("funding_cost"),
        (F.any_value("pnl") - cost).alias("pnl_net"))
