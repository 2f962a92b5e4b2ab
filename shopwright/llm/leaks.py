"""Benchmark questions in a corpus, also with other numbers, names or units.

Numbers, names and units are slots of a template: "Tom walks 5 km" and "Ann walks
12 miles" have the same one. Windows of template words are hashed and joined to
those of the benchmark, which shows where in a document a question may lie; there the
two are compared word by word. A match counts when its slots are filled consistently:
equal values of the question must have become equal values in the document.
Different ones may have become equal, as small numbers often do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.llm.text import small
from shopwright.session import shared_dir

WINDOW = 8
#: A window with fewer equal words than this says nothing: "Tom 5 km" fits any name and distance.
LEAST_EQUAL = 4
#: Words after a number that measure it.
UNITS = ("km", "m", "cm", "mm", "kg", "g", "mg", "l", "ml", "h", "min", "s", "miles", "mile", "feet", "foot", "inches", "inch",
         "pounds", "pound", "meters", "metres", "hours", "hour", "minutes", "seconds", "days", "weeks", "months", "years",
         "dollars", "euros", "cents", "percent")
#: A capitalised word that may be a name, or just begin a sentence, is an OPENING.
NUMBER, NAME, UNIT, OPENING = MARKS = "\x01\x02\x03\x04"


def template(text: Column) -> Column:
    """The text's words in lower case; numbers, names and units come after the mark of their slot."""
    out = F.regexp_replace(text, r"\p{N}+(?:[.,]\p{N}+)*", f" {NUMBER}$0 ")
    out = F.regexp_replace(out, rf"(?i)({NUMBER}[\p{{N}}.,]+ +)({'|'.join(UNITS)})(?!\p{{L}})", f"$1{UNIT}$2")
    out = F.regexp_replace(out, r"\p{Lu}(?<=[\p{Ll},;:] .)\p{L}*", f"{NAME}$0")
    out = F.regexp_replace(out, rf"(?<![\p{{L}}\p{{M}}{MARKS}])\p{{Lu}}(?!\p{{Lu}})\p{{L}}*", f"{OPENING}$0")
    # A point or comma before a digit is part of a number.
    return F.array_remove(F.split(F.lower(out), rf"(?:[^\p{{L}}\p{{M}}\p{{N}}{MARKS}.,]|[.,](?!\p{{N}}))+"), "")


def _slot(word: Column) -> Column:
    """The mark of the word's slot, the same for all names; empty for other words."""
    mark = F.substring(word, 1, 1)
    return F.when(mark == OPENING, NAME).when(mark.isin(*MARKS), mark).otherwise("")


def _value(words: Column) -> Column:
    return F.translate(words, MARKS, "")


def _codes(words: str) -> Column:
    """A number per word: negative and the same for all words of one slot."""
    mark = lambda word: F.substring(word, 1, 1)
    return F.transform(words, lambda w: F.when(mark(w) > OPENING, F.xxhash64(w).bitwiseAND(F.lit(2**63 - 1))).when(
        mark(w) == NUMBER, -1).when(mark(w) == UNIT, -3).otherwise(-2))


def _key(codes: Column, at: Column) -> Column:
    """The hash of a window's template, or of its very words if nearly all of them are slots."""
    slots = F.element_at(F.sort_array(codes), WINDOW - LEAST_EQUAL + 1) < 0
    return F.when(slots, F.xxhash64(_value(F.concat_ws(" ", F.slice("words", at, WINDOW))))).otherwise(F.xxhash64(codes))


def _places(words: str) -> Column:
    return F.when(F.size(words) >= WINDOW, F.sequence(F.lit(1), F.size(words) - (WINDOW - 1)))


def _questions(items: DataFrame) -> DataFrame:
    """Every window of the questions, also with one word capitalised that was not, or the other way round."""
    turned = F.transform("words", lambda w: F.when(_slot(w) == NAME, F.xxhash64(_value(w)).bitwiseAND(F.lit(2**63 - 1))).when(
        _slot(w) == "", -2).when(_slot(w) == NUMBER, -1).otherwise(-3))
    items = items.select("item", "words", _codes("words").alias("codes"), turned.alias("turned"))

    def keys(at: Column) -> Column:
        part = lambda name, skip, length: F.slice(name, at + skip, length)
        variants = [F.concat(part("codes", 0, k), part("turned", k, 1), part("codes", k + 1, WINDOW - 1 - k)) for k in range(WINDOW)]
        return F.struct(at.alias("at"), F.array(*(_key(codes, at) for codes in [part("codes", 0, WINDOW), *variants])).alias("windows"))

    found = items.select("item", F.explode(F.transform(_places("words"), keys)).alias("w"))
    return found.select("item", "w.at", F.explode("w.windows").alias("window")).distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, id_column: str = "doc_id",
               text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Columns: the two ids, `row` (a hash of the document's id and text), `n_words`,
    the template words of the longest run that they share, and `changed`, whether a slot
    has another value in every such run. Separate runs do not add up. Runs under `least_words` words do not count; it must be at least 8.
    Where nearly all words are slots, only equal values count. Null or short texts and items match
    nothing. Rows that agree in id and text give one row per item.
    """
    if least_words < WINDOW:
        raise ValueError(f"least_words must be at least {WINDOW}")
    shared_dir(docs.sparkSession)
    items = benchmark.select(benchmark[item_column].alias("item"), template(benchmark[item_text_column]).alias("words")).distinct().checkpoint()
    known = _questions(items).groupBy("window").agg(F.collect_set(F.struct("item", "at")).alias("asked")).checkpoint()

    rows = docs.select(docs[id_column].alias("id"), docs[text_column].alias("text"),
                       F.xxhash64(docs[id_column], docs[text_column]).alias("row"))
    coded = rows.select("row", template(F.col("text")).alias("words")).select("row", "words", _codes("words").alias("codes"))
    windows = F.transform(_places("words"), lambda at: _key(F.slice("codes", at, WINDOW), at))
    looked_up = coded.select("row", F.posexplode(windows).alias("at", "window"))
    candidates = looked_up.join(small(known, 200_000), "window").select("row", "at", F.explode("asked").alias("asked")).select(
        "row", "asked.item", (F.col("at") + 1 - F.col("asked.at")).alias("shift")).distinct().checkpoint()

    suspects = rows.join(small(candidates.select("row").distinct()), "row", "left_semi").dropDuplicates(["row"])
    seen = suspects.select("row", "id", template(F.col("text")).alias("seen")).join(small(candidates), "row")

    def pair(asked: Column, k: Column) -> Column:
        other = F.get("seen", k + F.col("shift"))
        same = F.coalesce(_value(asked) == _value(other), F.lit(False))
        fits = same | F.coalesce((_slot(asked) != "") & (_slot(asked) == _slot(other)), F.lit(False))
        return F.struct(F.substring(asked, 1, 1).alias("mark"), _slot(asked).alias("slot"), _value(asked).alias("asked"),
                        _value(other).alias("seen"), same.alias("same"), fits.alias("fits"))

    def matches(at: Column) -> Column:
        part = F.slice("pairs", at, WINDOW)
        return F.forall(part, lambda p: p["fits"]) & (F.size(F.filter(part, lambda p: p["same"])) >= LEAST_EQUAL)

    # Stored, as a filter above would otherwise compute the pairs anew for every window.
    pairs = seen.join(small(items, 200_000), "item").select("row", "id", "item", F.transform("words", pair).alias("pairs")).checkpoint()
    runs = pairs.withColumn("starts", F.filter(_places("pairs"), matches)).where(F.size("starts") > 0)
    # Windows that overlap or touch form one run; a wider gap begins the next.
    firsts = F.filter("starts", lambda at, k: F.coalesce(at - F.get("starts", k - 1) > WINDOW, F.lit(True)))
    lasts = F.filter("starts", lambda at, k: F.coalesce(F.get("starts", k + 1) - at > WINDOW, F.lit(True)))
    runs = runs.select("row", "id", "item", "pairs", F.explode(F.arrays_zip(firsts.alias("first"), lasts.alias("last"))).alias("r"))
    runs = runs.select("row", "id", "item", F.slice("pairs", F.col("r.first"), F.col("r.last") - F.col("r.first") + WINDOW).alias("run"))
    runs = runs.select("row", "id", "item", F.size("run").alias("n_words"), F.filter("run", lambda p: p["slot"] != "").alias("slots")).checkpoint()
    # The first word of a sentence counts as a name only if it is one elsewhere in the question.
    names = F.transform(F.filter("slots", lambda p: p["mark"] == NAME), lambda p: p["asked"])
    bound = F.filter("slots", lambda p: (p["mark"] != OPENING) | F.array_contains(names, p["asked"]))
    filled = F.array_distinct(F.transform(bound, lambda p: F.struct(p["slot"].alias("slot"), p["asked"].alias("asked"), p["seen"].alias("seen"))))
    consistent = F.size(F.array_distinct(F.transform(filled, lambda p: F.struct(p["slot"], p["asked"])))) == F.size(filled)
    return (
        runs.where((F.col("n_words") >= least_words) & consistent)
        .groupBy("row", "id", "item")
        .agg(F.max("n_words").alias("n_words"), F.min(F.exists("slots", lambda p: p["asked"] != p["seen"])).alias("changed"))
        .select(F.col("id").alias(id_column), F.col("item").alias(item_column), "row", F.col("n_words").cast("long").alias("n_words"), "changed")
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, least_words: int = 13, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents, with all their columns, that hold no benchmark item."""
    leaks = find_leaks(docs, benchmark, least_words, id_column, text_column).select("row").distinct().checkpoint()
    key = F.xxhash64(docs[id_column], docs[text_column])
    leaks = small(leaks)
    return docs.join(leaks, key == leaks["row"], "left_anti")
