"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barwise.session import checkpoint_root, scratch_path


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and go on from there."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def numbered(df: DataFrame, row: str) -> DataFrame:
    """``df`` as a table in the shared folder, with the number of each row in stored order.

    The numbers are written down because they follow from how Spark splits its
    input, which may change from one scan to the next.
    """
    path = scratch_path(df.sparkSession, "numbered")
    df.withColumn(row, F.monotonically_increasing_id()).write.parquet(path)
    return df.sparkSession.read.parquet(path)


def ascii_lower(text):
    """Column: ``text`` with A-Z in lower case and every other character as it is; null counts as empty.

    Pure ASCII texts take the fast built-in; the others are translated letter by letter.
    """
    text = F.coalesce(text, F.lit(""))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower()))


def map_texts(df: DataFrame, text: str, keep: Sequence[str], fields: str,
              make: Callable[..., Callable[..., Sequence[Sequence]]], also: Sequence[str] = ()) -> DataFrame:
    """Run a Python function over whole texts in Arrow batches, without a shuffle.

    ``keep`` names the columns of ``df`` that go with each row; ``fields`` is
    the DDL of the columns added, which replace kept ones of the same name.
    ``make()`` runs once in each task and returns the function that turns a
    list of texts (null stays None) into a list or Arrow array for each added column.
    The columns named in ``also`` come as further lists.
    """
    added = T.StructType.fromDDL(fields)
    keep = [k for k in dict.fromkeys(keep) if k not in added.names]
    kept = df.select(*(F.col(f"`{k}`") for k in keep), F.col(f"`{text}`").cast("string").alias("__text"),
                     *(F.col(f"`{c}`").alias(f"__{c}") for c in also))
    schema = T.StructType([*kept.schema.fields[:len(keep)], *added.fields])

    def run(batches):
        import pyarrow as pa
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in added.fields]
        work = make()
        for batch in batches:
            made = work(*(c.to_pylist() for c in batch.columns[len(keep):]))
            columns = [*batch.columns[:len(keep)], *(v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(made, types, strict=True))]
            yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return kept.mapInArrow(run, schema)
