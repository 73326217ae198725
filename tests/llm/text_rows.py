"""Small document tables with the odd rows that text operators must take."""

TEXTS = [
    None, "", " ", "\n\t ", "a", "A", "\xe9t\xe9", "\xc9T\xc9", "one two three", "ONE two Three", "one  two three",
    "smile \U0001f600 here", "zero\0byte", "K is the kelvin sign", "word " * 9000, "Word " * 9000, "x" * 20_000, "x" * 20_001,
]


def documents(spark, rows=None):
    """Texts with ids, repeated rows and a null id; the other columns have names that operators use themselves."""
    rows = rows if rows is not None else [*enumerate(TEXTS), (3, TEXTS[3]), (8, TEXTS[8]), (8, TEXTS[8]), (None, "one two three"), (None, None)]
    return spark.createDataFrame([(i, t, k, "r", k * 1.5, "t", "f") for k, (i, t) in enumerate(rows)],
                                 "doc_id bigint, text string, row int, name string, fp double, key string, count string")
