"""Exponentially weighted means as a blocked, distributed scan.

``y0 = first value; y = (1-a)*y + a*x``.  A null ``x`` leaves ``y`` as it is;
the first value after ``g`` nulls gives ``(d*y + a*x)/(d + a)`` with
``d = (1-a)**(g+1)`` (pandas ``adjust=False``, ``ignore_na=False``).

The recurrence has no SQL window form, and one task per series would hold a
whole symbol's history.  Instead each series is cut into time blocks whose
row count is bounded by the bar grid:

1. per ``(key, block)`` a pandas pass summarises the block as an affine map
   of the incoming state (leading nulls, first value, end coefficients);
2. per key, a fold over the block summaries (one row per block) gives every
   block its incoming state;
3. per ``(key, block)`` a second pandas pass computes the values from that state.

Every task sees at most one block, so memory is bounded however long a
series is and however many rows one symbol holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_BLOCK_SECONDS = 30 * 86400


@dataclass(frozen=True)
class Ewm:
    """One smoothed column: ``out = EWM(src)`` with weight ``alpha``.

    ``count_col``, when set, receives the running number of non-null ``src``
    values seen so far (inclusive), for warm-up masks.
    """

    out: str
    src: str
    alpha: float
    count_col: str | None = None


def span_alpha(span: float) -> float:
    return 2.0 / (span + 1.0)


def halflife_alpha(halflife: float) -> float:
    return 1.0 - 0.5 ** (1.0 / halflife)


def _from_scratch(x: np.ndarray, a: float) -> np.ndarray:
    s = pd.Series(x, dtype="float64")
    return s.ewm(alpha=a, adjust=False, ignore_na=False).mean().to_numpy()


def _summary(x: np.ndarray, a: float) -> tuple:
    """Affine summary of one block: (n, lead, x_first, trail, p_end, q_end, n_valid)."""
    n = len(x)
    valid = ~np.isnan(x)
    n_valid = int(valid.sum())
    if n_valid == 0:
        return n, n, None, n, None, None, 0
    idx = np.flatnonzero(valid)
    f, last = int(idx[0]), int(idx[-1])
    tail = x[f:].copy()
    tail[0] = 0.0
    q = _from_scratch(tail, a)[-1]
    tail[0] = 1.0
    p = _from_scratch(tail, a)[-1] - q
    return n, f, float(x[f]), n - 1 - last, float(p), float(q), n_valid


def _apply(x: np.ndarray, a: float, y_in, g_in) -> np.ndarray:
    """Values of one block given the incoming state (``y_in`` None: none yet)."""
    if y_in is None or (isinstance(y_in, float) and np.isnan(y_in)):
        return _from_scratch(x, a)
    out = np.full(len(x), float(y_in))
    valid = np.flatnonzero(~np.isnan(x))
    if len(valid) == 0:
        return out
    f = int(valid[0])
    d = (1.0 - a) ** (int(g_in) + f + 1)
    y_f = (d * float(y_in) + a * x[f]) / (d + a)
    tail = x[f:].copy()
    tail[0] = y_f
    out[f:] = _from_scratch(tail, a)
    return out


def ewm(
    df: DataFrame,
    keys: list[str],
    order: str,
    specs: list[Ewm],
    block_seconds: int = DEFAULT_BLOCK_SECONDS,
) -> DataFrame:
    """Add the ``specs`` columns to ``df``; rows keep all their columns.

    ``order`` must be a timestamp column unique per key (bars are unique per
    ``(symbol, ts)`` once cleaned); blocks are ``block_seconds`` long.
    """
    srcs = sorted({s.src for s in specs})
    blk = F.floor(F.unix_seconds(F.col(order)) / F.lit(block_seconds)).cast("long")
    base = df.withColumn("_blk", blk)

    # Pass 1: per-block affine summaries.
    key_fields = [base.schema[k] for k in keys]
    sum_fields = list(key_fields) + [T.StructField("_blk", T.LongType())]
    for i, _ in enumerate(specs):
        sum_fields += [
            T.StructField(f"n{i}", T.LongType()),
            T.StructField(f"lead{i}", T.LongType()),
            T.StructField(f"xf{i}", T.DoubleType()),
            T.StructField(f"trail{i}", T.LongType()),
            T.StructField(f"p{i}", T.DoubleType()),
            T.StructField(f"q{i}", T.DoubleType()),
            T.StructField(f"nv{i}", T.LongType()),
        ]
    sum_schema = T.StructType(sum_fields)

    def summarise(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort")
        row = {k: pdf[k].iloc[0] for k in keys}
        row["_blk"] = int(pdf["_blk"].iloc[0])
        for i, s in enumerate(specs):
            x = pdf[s.src].to_numpy(dtype="float64", na_value=np.nan)
            n, lead, xf, trail, p, q, nv = _summary(x, s.alpha)
            row.update({f"n{i}": n, f"lead{i}": lead, f"xf{i}": xf, f"trail{i}": trail,
                        f"p{i}": p, f"q{i}": q, f"nv{i}": nv})
        return pd.DataFrame([row])

    summaries = (
        base.select(*keys, "_blk", order, *srcs)
        .groupBy(*keys, "_blk")
        .applyInPandas(summarise, sum_schema)
    )

    # Pass 2: fold block summaries per key into incoming states.
    carry_fields = list(key_fields) + [T.StructField("_blk", T.LongType())]
    for i, _ in enumerate(specs):
        carry_fields += [
            T.StructField(f"yin{i}", T.DoubleType()),
            T.StructField(f"gin{i}", T.LongType()),
            T.StructField(f"cin{i}", T.LongType()),
        ]
    carry_schema = T.StructType(carry_fields)

    def fold(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("_blk")
        out = {k: pdf[k].to_numpy() for k in keys}
        out["_blk"] = pdf["_blk"].to_numpy()
        for i, s in enumerate(specs):
            a = s.alpha
            y, g, c = None, 0, 0
            yin, gin, cin = [], [], []
            for n, lead, xf, trail, p, q, nv in zip(
                pdf[f"n{i}"], pdf[f"lead{i}"], pdf[f"xf{i}"], pdf[f"trail{i}"],
                pdf[f"p{i}"], pdf[f"q{i}"], pdf[f"nv{i}"],
            ):
                yin.append(np.nan if y is None else y)
                gin.append(g)
                cin.append(c)
                c += int(nv)
                if lead == n:
                    if y is not None:
                        g += int(n)
                    continue
                if y is None:
                    y_f = float(xf)
                else:
                    d = (1.0 - a) ** (g + int(lead) + 1)
                    y_f = (d * y + a * float(xf)) / (d + a)
                y = float(p) * y_f + float(q)
                g = int(trail)
            out[f"yin{i}"] = np.array(yin, dtype="float64")
            out[f"gin{i}"] = np.array(gin, dtype="int64")
            out[f"cin{i}"] = np.array(cin, dtype="int64")
        return pd.DataFrame(out)

    carries = summaries.groupBy(*keys).applyInPandas(fold, carry_schema)

    # Pass 3: values from the incoming state, one block per task.
    with_carry = base.join(carries, [*keys, "_blk"], "left")
    out_fields = [f for f in with_carry.schema.fields]
    out_fields += [T.StructField(s.out, T.DoubleType()) for s in specs]
    out_fields += [T.StructField(s.count_col, T.LongType()) for s in specs if s.count_col]
    out_schema = T.StructType(out_fields)

    def apply(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(order, kind="mergesort").reset_index(drop=True)
        for i, s in enumerate(specs):
            x = pdf[s.src].to_numpy(dtype="float64", na_value=np.nan)
            y_in = pdf[f"yin{i}"].iloc[0]
            g_in = pdf[f"gin{i}"].iloc[0]
            y_in = None if pd.isna(y_in) else float(y_in)
            g_in = 0 if pd.isna(g_in) else int(g_in)
            pdf[s.out] = _apply(x, s.alpha, y_in, g_in)
            if s.count_col:
                c_in = pdf[f"cin{i}"].iloc[0]
                c_in = 0 if pd.isna(c_in) else int(c_in)
                pdf[s.count_col] = c_in + np.cumsum(~np.isnan(x))
        return pdf

    result = with_carry.groupBy(*keys, "_blk").applyInPandas(apply, out_schema)
    drop = ["_blk"] + [f"{p}{i}" for i in range(len(specs)) for p in ("yin", "gin", "cin")]
    return result.drop(*drop)
