"""Outcome labelling of signals against later bars, and trade-level rules.

Each signal is labelled independently: an R-multiple does not depend on
account state, so labelling is a join of signals to the bars after them
rather than a serial simulation.

Signals meet the bars of their symbol and block of days in one task, where the
first bar that reaches a level is found from the highest values of ever longer
stretches.  So no pair of a signal and a bar becomes a row, and no task holds
a whole symbol.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.session import scratch_path

KEY = ["variant_id", "symbol", "ts"]


def side_sign(side: Column | str = "side") -> Column:
    s = F.col(side) if isinstance(side, str) else side
    norm = F.lower(F.trim(s))
    return F.when(norm == "long", F.lit(1)).when(norm == "short", F.lit(-1))


def exit_grid(spark, sl_atr=(2.0,), tp_atr=(8.0,), time_exit_h=(72.0,)) -> DataFrame:
    """Exit variants as rows: every combination of stop, target and deadline (hours or None)."""
    rows = [(float(a), float(b), None if c is None else float(c))
            for a in sl_atr for b in tp_atr for c in time_exit_h]
    return spark.createDataFrame(rows, "sl_atr double, tp_atr double, time_exit_h double")


def labellable_signals(signals: DataFrame) -> DataFrame:
    """One row per ``(variant_id, symbol, ts)`` with ``atr_1h > 0``; repeated keys
    keep the row with the smallest ``(entry, atr_1h)``."""
    best = F.min(F.struct("entry", "atr_1h", "side"))
    return (
        signals.where(F.col("atr_1h") > 0)
        .groupBy(*KEY)
        .agg(best.alias("_b"))
        .select(*KEY, "_b.side", "_b.entry", "_b.atr_1h")
    )


#: Days of bars that are searched together, microseconds of a bar, and the time that stands for none.
DAYS, BAR, NEVER = 16, 300_000_000, (1 << 63) - 1
#: How a trade ends, by code from 1.
REASONS = ("sl", "tp_final", "time", "immediate_sl", "end_of_data")
STOP, TARGET, TIME, IMMEDIATE, END = range(1, 6)


def _block(ts: str, seconds: int = 0) -> Column:
    """Number of the block of days that holds the time, moved by so many seconds."""
    return F.floor((F.unix_seconds(ts) + seconds) / (DAYS * 86_400))


class Highest:
    """Highest values of stretches of a series, from those of 1, 2, 4, ... values; missing values do not count."""

    def __init__(self, values: np.ndarray):
        self.top = [values]
        while 1 << len(self.top) <= len(values):
            last, by = self.top[-1], 1 << (len(self.top) - 1)
            self.top.append(np.fmax(last[:-by], last[by:]))

    def first(self, start: np.ndarray, level: np.ndarray) -> np.ndarray:
        """First place from ``start`` on with a value of ``level`` or more; the length of the series if there is none."""
        at = start.copy()
        for k in reversed(range(len(self.top))):
            fits = np.flatnonzero(at + (1 << k) <= len(self.top[0]))
            at[fits[~(self.top[k][at[fits]] >= level[fits])]] += 1 << k
        return at

    def between(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Highest value from ``start`` to before ``end``; NaN for an empty stretch."""
        out = np.full(len(start), np.nan)
        level = np.frexp(np.maximum(end - start, 0))[1] - 1
        for k in np.unique(level[level >= 0]).tolist():
            own = level == k
            out[own] = np.fmax(self.top[k][start[own]], self.top[k][end[own] - (1 << k)])
        return out


def _with_bars(trades: DataFrame, bars: DataFrame, keys: list[str], fields: str, find: Callable[[dict, dict], dict]) -> DataFrame:
    """``trades`` with the columns that ``find`` gives for those of a key and the bars of that key, in order of time.

    ``find`` gets and returns arrays by name.  ``fields`` is the DDL of the
    columns that it returns, which replace those of the same name.
    """
    added = T.StructType.fromDDL(fields)
    kept = [f for f in trades.schema.fields if f.name not in added.names]
    numbers = [f.name for f in trades.schema.fields if isinstance(f.dataType, (T.NumericType, T.BooleanType))]
    series = [c for c in bars.columns if c != "symbol"]

    def run(left, right):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_type

        own = {n: right[n].to_numpy() for n in series}
        order = np.argsort(own["_t"])
        found = find({n: left[n].to_numpy() for n in numbers}, {n: v[order] for n, v in own.items()})
        columns = [left[f.name] for f in kept] + [pa.array(found[f.name], from_pandas=True).cast(to_arrow_type(f.dataType)) for f in added.fields]
        return pa.table(columns, names=[f.name for f in kept] + added.names)

    return trades.groupBy(*keys).cogroup(bars.groupBy(*keys)).applyInArrow(run, T.StructType([*kept, *added.fields]))


def _reached(trades: dict, bars: dict, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the first bars from ``start`` on that reach the stop and the target."""
    up, down, short = Highest(bars["high"]), Highest(-bars["low"]), trades["_s"] < 0
    stop = np.where(short, up.first(start, trades["sl"]), down.first(start, -trades["sl"]))
    return stop, np.where(short, down.first(start, -trades["tp"]), up.first(start, trades["tp"]))


def _first_exit(trades: dict, bars: dict) -> dict:
    """How, when and at which price each trade ends within these bars; an open one stands at the last of them."""
    t, n, since = bars["_t"], len(bars["_t"]), trades["_from"]
    start = np.searchsorted(t, since)
    stop, target = _reached(trades, bars, start)
    due = np.searchsorted(t + BAR, trades["_due"])
    at = np.minimum(np.minimum(stop, target), np.maximum(due, start))
    code = np.select([at == n, at == stop, at == target], [END, STOP, TARGET], TIME)
    t, high, low, close = (np.append(v, last) for v, last in ((t, NEVER), (bars["high"], np.nan), (bars["low"], np.nan), (bars["close"], np.nan)))
    at = np.where((at == n) & (start < n), n - 1, at)
    price = np.select([code == STOP, code == TARGET], [trades["sl"], trades["tp"]], close[at])
    entry = np.searchsorted(t[:n], since - BAR)
    hit = (t[entry] == since - BAR) & np.where(trades["_s"] < 0, high[entry] >= trades["sl"], low[entry] <= trades["sl"])
    return {"_code": np.where(hit, IMMEDIATE, code), "_at": np.where(hit, since - BAR, t[at]), "_px": np.where(hit, trades["sl"], price), "_block": trades["_block"]}


def _next_block(trades: dict, blocks: dict) -> dict:
    """The next block in which each open trade ends; ``NEVER``, and the last bar there is, if it stays open."""
    n = len(blocks["_t"])
    start = np.searchsorted(blocks["_block"], trades["_block"], side="right")
    at = np.where(trades["_due"] < NEVER, start, np.minimum(*_reached(trades, blocks, start)))
    block, t, close = (np.append(blocks[k], last) for k, last in (("_block", NEVER), ("_t", NEVER), ("close", np.nan)))
    more = start < n
    return {"_code": trades["_code"], "_block": block[at], "_at": np.where(more, t[n - 1], trades["_at"]), "_px": np.where(more, close[n - 1], trades["_px"])}


def first_touch(signals: DataFrame, bars: DataFrame, exits: DataFrame) -> DataFrame:
    """Label every signal under every exit variant.

    ``signals``: ``variant_id, symbol, ts, side, entry, atr_1h`` (one row per key).
    ``bars``: clean bars ``symbol, ts, high, low, close``.
    ``exits``: ``sl_atr, tp_atr, time_exit_h`` (hours; null means no deadline).
    Signals that carry ``sl`` and ``tp`` columns use those levels instead of
    the ATR multiples.

    The entry bar (closing at the signal time) reaching the stop gives
    ``immediate_sl``.  Otherwise bars from the signal time on are scanned:
    stop, then target, then the deadline (bar close at or after it, exit at its
    close); no exit before the data ends gives ``end_of_data``; no later bar
    gives no row.

    Most trades end within the block of days of their signal, which is searched
    together with the longest deadline after it.  The others go on to the next
    block whose range reaches one of their levels.
    """
    spark = signals.sparkSession
    after = int(max([r[0] for r in exits.select("time_exit_h").collect() if r[0] is not None], default=72.0) * 3600)
    given = "sl" in signals.columns and "tp" in signals.columns
    s = side_sign("side")
    sl = F.col("sl") if given else F.col("entry") - s * F.col("sl_atr") * F.col("atr_1h")
    tp = F.col("tp") if given else F.col("entry") + s * F.col("tp_atr") * F.col("atr_1h")
    due = F.unix_micros("ts") + F.round(F.col("time_exit_h") * 3_600_000_000).cast("long")
    trades = signals.dropna(subset=KEY).crossJoin(F.broadcast(exits)).select(
        *KEY, "side", "entry", "atr_1h", sl.alias("sl"), tp.alias("tp"), "sl_atr", "tp_atr", "time_exit_h", s.cast("double").alias("_s"),
        F.unix_micros("ts").alias("_from"), F.coalesce(due, F.lit(NEVER)).alias("_due"), _block("ts").alias("_block"))
    fields = "_code int, _at bigint, _px double, _block bigint"
    path = scratch_path(spark, "first-touch")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    bars = stored(bars.select("symbol", "ts", F.unix_micros("ts").alias("_t"), "high", "low", "close"), "bars")
    near = bars.withColumn("_block", F.explode(F.sequence(_block("ts", -after), _block("ts", BAR // 1_000_000))))
    found = stored(_with_bars(trades, near.drop("ts"), ["symbol", "_block"], fields, _first_exit), "near")

    later = bars.withColumn("_block", _block("ts", -after)).drop("ts")
    blocks = later.groupBy("symbol", "_block").agg(
        F.max("high").alias("high"), F.min("low").alias("low"), F.max("_t").alias("_t"), F.max_by("close", "_t").alias("close"))
    # The few blocks of a symbol are copied, so that its open trades need not be in one task.
    still = found.where(F.col("_code") == END).withColumn("_part", F.pmod(F.hash(*KEY), F.lit(16)))
    blocks = blocks.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(15))))
    moved = stored(_with_bars(still, blocks, ["symbol", "_part"], fields, _next_block).drop("_part"), "later")
    going = moved.where(F.col("_block") < NEVER)
    later = later.join(going.select("symbol", "_block").distinct(), ["symbol", "_block"], "left_semi")
    res = found.where(F.col("_code") != END).unionByName(moved.where((F.col("_block") == NEVER) & (F.col("_at") < NEVER)))
    res = res.unionByName(_with_bars(going, later, ["symbol", "_block"], fields, _first_exit))
    return res.select(*KEY, "side", "entry", "atr_1h", "sl", "tp", "sl_atr", "tp_atr", "time_exit_h",
                      F.element_at(F.array(*map(F.lit, REASONS)), F.col("_code")).alias("exit_reason"),
                      F.timestamp_micros(F.col("_at") + BAR).alias("exit_ts"), F.col("_px").alias("exit"))


def first_touch_labels(signals: DataFrame, bars: DataFrame, sl_atr=2.0, tp_atr=8.0, time_exit_h=72.0) -> DataFrame:
    spark = signals.sparkSession
    exits = exit_grid(spark, (sl_atr,), (tp_atr,), (time_exit_h,))
    return first_touch(labellable_signals(signals), bars, exits)


def excursions(outcomes: DataFrame, bars: DataFrame) -> DataFrame:
    """Worst and best move from the signal through the exit bar, in ATRs, floored at 0."""
    o = outcomes.select(*KEY, "side", "entry", "atr_1h", "exit_ts", "exit_reason",
                        side_sign("side").alias("_s"))

    def extremes(trades: dict, bars: dict) -> dict:
        start, end = np.searchsorted(bars["_t"], trades["_from"]), np.searchsorted(bars["_t"] + BAR, trades["_to"], side="right")
        return {"_hi": Highest(bars["high"]).between(start, end), "_lo": -Highest(-bars["low"]).between(start, end)}

    parts = o.dropna(subset=[*KEY, "exit_ts"]).where(F.col("exit_ts") > F.col("ts")).select(
        *KEY, F.unix_micros("ts").alias("_from"), F.unix_micros("exit_ts").alias("_to"),
        F.explode(F.sequence(_block("ts"), _block("exit_ts"))).alias("_block"))
    series = bars.select("symbol", F.unix_micros("ts").alias("_t"), "high", "low", _block("ts").alias("_block"))
    ext = _with_bars(parts, series, ["symbol", "_block"], "_hi double, _lo double", extremes).groupBy(*KEY).agg(
        F.max("_hi").alias("_hi"), F.min("_lo").alias("_lo"))
    r = o.join(ext, KEY, "left")
    mae = F.when(F.col("_s") < 0, F.col("_hi") - F.col("entry")).otherwise(F.col("entry") - F.col("_lo"))
    mfe = F.when(F.col("_s") < 0, F.col("entry") - F.col("_lo")).otherwise(F.col("_hi") - F.col("entry"))
    imm = F.col("exit_reason") == "immediate_sl"
    return r.select(
        *KEY,
        F.when(imm, F.lit(0.0)).otherwise(F.greatest(mae / F.col("atr_1h"), F.lit(0.0))).alias("mae_over_atr"),
        F.when(imm, F.lit(0.0)).otherwise(F.greatest(mfe / F.col("atr_1h"), F.lit(0.0))).alias("mfe_over_atr"),
    )


def position_qty(entry: Column, sl: Column, equity=2000.0, risk_cash=100.0, cap_pct=0.25,
                 max_leverage=10.0) -> Column:
    """Fixed cash risk to the stop, capped by ``equity * cap_pct * max_leverage`` notional."""
    risk = F.abs(entry - sl)
    raw = F.lit(risk_cash) / risk
    cap = F.lit(equity * cap_pct * max_leverage)
    capped = F.when(raw * entry > cap, cap / entry).otherwise(raw)
    return F.when(sl.isNull(), F.lit(None).cast("double")).when(risk == 0, F.lit(0.0)).otherwise(capped)


def trade_pnl(outcomes: DataFrame, fee_rate=0.00055, slippage=0.0, **sizing) -> DataFrame:
    """Quantity, fees, PnL and R-multiple of each labelled outcome."""
    s = side_sign("side")
    qty = position_qty(F.col("entry"), F.col("sl"), **sizing)
    o = outcomes.withColumn("qty", qty)
    imm = F.col("exit_reason") == "immediate_sl"
    fees = F.when(imm, F.lit(2 * fee_rate) * F.col("entry") * F.col("qty")).otherwise(
        F.lit(fee_rate) * (F.col("entry") + F.col("exit")) * F.col("qty")
    )
    o = o.withColumn("fees", fees)
    o = o.withColumn("pnl", s * (F.col("exit") - F.col("entry")) * F.col("qty") - F.col("fees"))
    r = F.when(F.col("qty") != 0, F.col("pnl") / (F.abs(F.col("entry") - F.col("sl")) * F.col("qty")))
    return o.withColumn("pnl_R", r)


def non_overlapping(outcomes: DataFrame, keys=("variant_id", "symbol"), dedup_h=2.0, cooldown_min=240.0) -> DataFrame:
    """One position at a time per key: dedup window, in-position and post-exit cooldown.

    A greedy recurrence over each key's outcomes (sparse events, not bars),
    run as one pandas pass per key.
    """
    import pandas as pd

    cols = [*keys, "ts", "exit_ts"]
    src = outcomes.select(*cols)
    schema = T.StructType([src.schema[c] for c in cols] + [
        T.StructField("status", T.StringType()), T.StructField("lock_until", T.TimestampType())])
    dedup = int(dedup_h * 3600e6)
    cool = int(cooldown_min * 60e6)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("ts", kind="mergesort").reset_index(drop=True)
        t = pd.DatetimeIndex(pdf["ts"]).asi8 // 1000
        x = pd.DatetimeIndex(pdf["exit_ts"]).asi8 // 1000
        status, lock = [], []
        last_t = last_x = None
        for ti, xi in zip(t, x):
            if last_t is None:
                st = "kept"
            elif ti < last_t + dedup:
                st = "dedup_entry"
            elif ti < last_x:
                st = "in_position"
            elif ti < last_x + cool:
                st = "cooldown"
            else:
                st = "kept"
            if st == "kept":
                last_t, last_x = ti, xi
            status.append(st)
            lock.append(last_x + cool)
        pdf["status"] = status
        pdf["lock_until"] = pd.to_datetime(np.array(lock, dtype="int64"), unit="us")
        return pdf

    return src.groupBy(*keys).applyInPandas(run, schema)


def daily_cap(kept: DataFrame, n: int = 100) -> DataFrame:
    """First ``n`` entries per variant and UTC day, ranked by ``(ts, symbol)``."""
    w = Window.partitionBy("variant_id", F.to_date("ts")).orderBy("ts", "symbol")
    return kept.withColumn("day_rank", F.row_number().over(w)).where(F.col("day_rank") <= n)


def open_exposure(trades: DataFrame, equity: float = 2000.0) -> DataFrame:
    """Open count, gross notional and open risk of the variant at each entry.

    A running sum over +/- events per variant (entries add, exits subtract;
    an exit at the same instant is applied first), not a self-join.
    """
    # Exact decimal sums: adding and removing the same amounts leaves no
    # rounding residue, so a limit that is exactly reached is not breached.
    dec = "decimal(38,12)"
    t = trades.where(F.col("entry_ts").isNotNull() & (F.col("entry_ts") < F.col("exit_ts"))).select(
        "trade_id", "variant_id", "entry_ts", "exit_ts",
        F.coalesce(F.col("qty") * F.col("entry"), F.lit(0.0)).cast(dec).alias("_g"),
        F.coalesce(F.col("qty") * F.abs(F.col("entry") - F.col("sl")), F.lit(0.0)).cast(dec).alias("_r"),
    )
    ev = t.select("variant_id", F.col("entry_ts").alias("_t"), F.lit(1).alias("_k"), "trade_id",
                  F.lit(1).alias("_dn"), F.col("_g").alias("_dg"), F.col("_r").alias("_dr")).unionByName(
        t.select("variant_id", F.col("exit_ts").alias("_t"), F.lit(0).alias("_k"), F.lit(None).cast("long").alias("trade_id"),
                 F.lit(-1).alias("_dn"), (-F.col("_g")).alias("_dg"), (-F.col("_r")).alias("_dr"))
    )
    # All entries at one instant are open together: include every event up to
    # and including that instant (exits first, then entries).
    w = Window.partitionBy("variant_id").orderBy("_t").rangeBetween(Window.unboundedPreceding, 0)
    run = ev.select("trade_id", F.sum("_dn").over(w).alias("open_count"),
                    F.sum("_dg").over(w).alias("gross_notional"), F.sum("_dr").over(w).alias("open_risk"))
    out = run.where(F.col("trade_id").isNotNull())
    out = out.withColumn("gross_notional", F.col("gross_notional").cast("double")).withColumn(
        "open_risk", F.col("open_risk").cast("double"))
    return out.select(
        "trade_id", F.col("open_count").cast("long").alias("open_count"), "gross_notional", "open_risk",
        (F.col("gross_notional") > 3 * equity).alias("gross_breach"),
        (F.col("open_risk") > 0.10 * equity).alias("risk_breach"),
    )
