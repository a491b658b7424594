"""Small made-up documents with the odd cases that every operator has to bear."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Invented texts: copies in other capitals, near copies, nulls, empty and very long texts.
PROSE = "The old mill by the river was closed for the winter, and nobody in the village could say when it would open again. "
DOCS = [
    (1, PROSE * 3, "en", "a", 1), (2, (PROSE * 3).upper(), "en", "a", 1), (3, PROSE * 3 + "Really.", "en", "b", 1), (4, None, "en", None, None), (5, "", None, "b", 0),
    (6, "  \t\n ", "en", "b", 5), (7, "one", "en", "a", 3), (8, "ONE", "en", "c", 3), (9, "é É ß 漢字 😀", "xx", "c", 9), (10, "É é ß 漢字 😀", "xx", "c", 9),
    (11, PROSE * 3, "en", "a", 1), (11, PROSE * 3, "en", "a", 1), (12, "x" * 200_000, "en", "a", 200_000), (None, "no id", "en", "a", 5), (None, "no id", "en", "b", 5), (13, "word " * 30_000, "en", "a", 150_000),
]


def documents(spark, rows=DOCS, extra=True):
    """The rows, with columns whose names operators use too."""
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    return df.selectExpr("*", "1 AS id", "'s' AS shard", "2 AS copy", "'d' AS digest", "3 AS simhash", "4 AS root", "5 AS n_tokens", "6 AS count", "7 AS size", "8 AS quality") if extra else df


def empty(spark):
    return documents(spark, [])
