"""Point-in-time (as-of) joins.

Spark has no as-of join.  For keyed series the exact form used here unions
the two sides, tagged, and takes ``last``/``first`` of the right side's
packed values over a window partitioned by the key and ordered by time, so
any gap length is handled and every right-side null stays null.  Right rows
sort before left rows at the same instant, so "at or before" includes ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: list[str],
    left_time: str,
    right_time: str,
    right_cols: list[str],
    direction: str = "backward",
    prefix: str = "",
) -> DataFrame:
    """Attach to each left row the right row of the same key with the latest
    ``right_time <= left_time`` (``backward``) or the earliest
    ``right_time >= left_time`` (``forward``).  Left rows are all kept,
    repeats included; unmatched rows get nulls.
    """
    l_cols = list(left.columns)
    packed = F.struct(*[F.col(c).alias(c) for c in right_cols])
    r_side = right.select(
        *[F.col(k) for k in by],
        F.col(right_time).alias("_asof_t"),
        F.lit(0).alias("_asof_tag"),
        packed.alias("_asof_v"),
    )
    l_packed = F.struct(*[F.col(c).alias(c) for c in l_cols])
    l_side = left.select(
        *[F.col(k) for k in by],
        F.col(left_time).alias("_asof_t"),
        F.lit(1).alias("_asof_tag"),
        F.lit(None).cast(r_side.schema["_asof_v"].dataType).alias("_asof_v"),
        l_packed.alias("_asof_l"),
    )
    r_side = r_side.withColumn("_asof_l", F.lit(None).cast(l_side.schema["_asof_l"].dataType))
    u = r_side.unionByName(l_side)
    if direction == "backward":
        w = Window.partitionBy(*by).orderBy("_asof_t", "_asof_tag").rowsBetween(
            Window.unboundedPreceding, 0
        )
        picked = F.last("_asof_v", ignorenulls=True).over(w)
    elif direction == "forward":
        # Descending time with a running frame: Spark evaluates a frame that
        # grows from the partition start incrementally, but would recompute a
        # frame running to the partition end for every row.
        w = Window.partitionBy(*by).orderBy(F.col("_asof_t").desc(), "_asof_tag").rowsBetween(
            Window.unboundedPreceding, 0
        )
        picked = F.last("_asof_v", ignorenulls=True).over(w)
    else:
        raise ValueError("direction must be 'backward' or 'forward'")
    return (
        u.withColumn("_asof_m", picked)
        .where(F.col("_asof_l").isNotNull())
        .select(
            *[F.col(f"_asof_l.{c}").alias(c) for c in l_cols],
            *[F.col(f"_asof_m.{c}").alias(prefix + c) for c in right_cols],
        )
    )
