"""Timestamp parsing for landed text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_open_time(c: Column) -> Column:
    """Epoch digits or text to a UTC timestamp, null when unparsable.

    Digits only: nanoseconds from 1e17, microseconds from 1e14, milliseconds
    from 1e11, else seconds.  Text: ``dd/MM/yyyy HH:mm`` or
    ``yyyy-MM-dd HH:mm:ss``.  Impossible dates give null.
    """
    t = F.trim(c)
    n = t.try_cast("decimal(38,0)")
    digits = t.rlike(r"^[0-9]+$")
    micros = (F.when(n >= F.lit(10 ** 17), F.floor(n / 1000))
              .when(n >= F.lit(10 ** 14), n)
              .when(n >= F.lit(10 ** 11), n * 1000)
              .otherwise(n * 1_000_000))
    epoch = F.when(digits, F.timestamp_micros(micros.cast("long")))
    text = F.coalesce(
        F.when(t.rlike(r"^\d{2}/\d{2}/\d{4} \d{2}:\d{2}$"), F.try_to_timestamp(t, F.lit("dd/MM/yyyy HH:mm"))),
        F.when(t.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), F.try_to_timestamp(t, F.lit("yyyy-MM-dd HH:mm:ss"))),
    )
    return F.when(digits, epoch).otherwise(text)
