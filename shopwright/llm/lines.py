"""Removal of repeated passages of three lines or more, across a whole corpus.

Every three consecutive lines with text form a window. Of a window that occurs more
than once anywhere, later occurrences lose their lines. Where they overlap the first one,
as in five equal lines, it loses the lines that it shares with them.
Windows overlap, so a passage of any length goes as a whole, while a single common
line stays where its neighbours differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.session import shared_dir

WINDOW = 3


def _windows(docs: DataFrame) -> DataFrame:
    """Rows of (row, id, at, lines, window): `lines` are the places of the window's lines in the document."""
    texts = F.transform(F.split("text", "\n"), lambda line, k: F.struct(k.alias("k"), F.trim(line).alias("line")))
    filled = F.transform(F.filter(texts, lambda x: x["line"] != ""),
                         lambda x: F.struct(x["k"].alias("k"), F.xxhash64(x["line"]).alias("hash")))

    def window(at: Column) -> Column:
        part = F.slice("filled", at, WINDOW)
        return F.struct(at.alias("at"), part["k"].alias("lines"), F.xxhash64(part["hash"]).alias("window"))

    return (
        docs.select("row", "id", filled.alias("filled"))
        .where(F.size("filled") >= WINDOW)
        .select("row", "id", F.explode(F.transform(F.sequence(F.lit(1), F.size("filled") - (WINDOW - 1)), window)).alias("w"))
        .select("row", "id", "w.*")
    )


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents with all their columns, the text cleaned, and `n_lines` and `n_removed`.

    Columns of these two names in the documents give way to them. The first occurrence is the one with the smallest id, then the earliest in its
    document. Lines are compared without surrounding spaces; lines without text
    are in no window and stay. Rows that agree in id and text lose the same lines.
    A null text stays null and has 0 lines; a document that loses every line keeps an
    empty text.
    """
    shared_dir(docs.sparkSession)
    rows = docs.select(F.struct(*docs.drop("n_lines", "n_removed").columns).alias("document"), docs[id_column].alias("id"), docs[text_column].alias("text"),
                       F.xxhash64(docs[id_column], docs[text_column]).alias("row"))
    windows = _windows(rows)
    place = F.struct("id", "row", "at")
    # Stored, so that the join below deals out both sides anew and can split a very common window.
    firsts = windows.groupBy("window").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n").checkpoint()
    removed = (
        windows.join(firsts, "window")
        .where(~place.eqNullSafe(F.col("first")))
        .select("row", F.explode("lines").alias("line"))
        .groupBy("row")
        .agg(F.collect_set("line").alias("removed"))
    )
    lines = F.split("text", "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "removed")
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda k: F.get(lines, k)), "\n"))
    return (
        rows.join(removed, "row", "left")
        .select(F.col("document").withField(text_column, text).alias("document"),
                F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)).alias("n_lines"),
                F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))
        .select("document.*", "n_lines", "n_removed")
    )
