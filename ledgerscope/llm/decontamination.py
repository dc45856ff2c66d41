"""Finding benchmark questions in documents, also with other numbers and names.

Texts are reduced to words without case and punctuation. Numbers and units become
typed placeholders, one for each word. Windows of words are joined by hash, once
with names as they are and once with a placeholder for every capitalised word: the
first finds copies in any case, the second copies with other names. A document
holds a question if it has most of the question's windows in either form and fills
its placeholders consistently: wherever the question repeats a value, the document
repeats one as well. Questions shorter than a window leave too little beside their
placeholders, so they are found word for word.

All steps are DataFrame functions.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerscope.sources.tables import materialize

WINDOW = 5
LEAST_SHARE = 0.8

# Shorter texts are in many documents by chance; they are found only as whole documents.
LEAST_WORDS = 3

NUMBER, NAME, UNIT = "<number>", "<name>", "<unit>"

UNITS = ("mm cm m km in ft yd mi mg g kg lb oz ml l s sec min h hr hrs day days week weeks month months "
         "year years hour hours minute minutes second seconds meter meters metre metres kilometer kilometers "
         "mile miles inch inches foot feet gram grams kilogram kilograms pound pounds liter liters litre litres "
         "dollar dollars euro euros cent cents percent degrees")

# Numbers in words, also joined ones as in twenty-five. "One" is left out, as it is mostly no number.
TENS = "twenty thirty forty fifty sixty seventy eighty ninety"
DIGITS = "two three four five six seven eight nine"
OTHER_NUMBERS = ("ten eleven twelve thirteen fourteen fifteen sixteen seventeen eighteen nineteen dozen hundred "
                 "thousand million billion")

# Words that are capitalised for beginning a sentence, not for being names.
SENTENCE_WORDS = ("A After All An And Are As At Because Before But By Can Did Do Does During Each Every Find For From "
                  "Give Given Had Has Have He Her His How If In Is It Its Let Many My No Not Now Of On One Or Our She "
                  "So Some Such That The Their Then There These They This Those To Was We Were What When Where Which "
                  "While Who Whose Why Will With You Your")

# Neither letters, digits nor white space; such characters are left out, so that
# the signs below can only stand where they were put.
_PUNCTUATION = r"[^\p{L}\p{M}\p{N}\s\p{Z}]+"
_NAME_SIGN = "^"
_NAME_START = rf"(?<!\S)(?=\p{{Lu}}\p{{Ll}})(?!(?:{'|'.join(SENTENCE_WORDS.split())})(?!\S))"
_ANY_UNIT, _ANY_TENS, _ANY_DIGIT, _OTHER_NUMBER = (
    f"(?:{'|'.join(words.split())})" for words in (UNITS, TENS, DIGITS, OTHER_NUMBERS))
_NUMBER_WORD = (rf"(?<!\S)(?:\p{{N}}+|\^?(?:{_ANY_TENS}(?:one|{_ANY_DIGIT})?|{_ANY_DIGIT}|{_OTHER_NUMBER}))(?!\S)")
_UNIT_WORD = rf"(?<={NUMBER} )\^?{_ANY_UNIT}(?!\S)"
_NUMBER_WITH_UNIT = rf"(?<!\S)(\p{{N}}++)((?i){_ANY_UNIT})(?!\S)"


def _templates(text: Column) -> tuple[Column, Column, Column]:
    """The words of a text in lower case; with placeholders for numbers and units; and for names too."""
    text = F.trim(F.regexp_replace(F.regexp_replace(text, _PUNCTUATION, ""), r"[\s\p{Z}]+", " "))
    text = F.regexp_replace(text, _NUMBER_WITH_UNIT, "$1 $2")
    signed = F.lower(F.regexp_replace(text, _NAME_START, _NAME_SIGN))
    for pattern, placeholder in ((_NUMBER_WORD, NUMBER), (_UNIT_WORD, UNIT)):
        signed = F.regexp_replace(signed, pattern, placeholder)
    return tuple(F.split(form, " ") for form in (
        F.lower(text), F.translate(signed, _NAME_SIGN, ""), F.regexp_replace(signed, r"\^\S+", NAME)))


def _hash(words: str, window: int) -> Column:
    """The hash of ``window`` words from ``place`` on, or of those that there are."""
    return F.xxhash64(*[F.get(words, F.col("place") + i) for i in range(window)])


def template_windows(texts: DataFrame, id_column: str, text_column: str, window: int = WINDOW) -> DataFrame:
    """``(id, place, window, bare, hash, values, templates)``: each window of words.

    A window with names has two rows, one with the hash of its words and one with
    that of its template; ``window`` is the former in both. ``values`` are its
    words and ``templates`` what stands for them. Placeholders alone say nothing, so
    ``bare`` windows, those of numbers and units only, are hashed with their values,
    and templates of names and numbers only are left out. A shorter text is one window; a
    null text or one without words has none.
    """
    values, plain, named = _templates(F.coalesce(text_column, F.lit("")))
    words = texts.select(F.col(id_column).alias("id"), values.alias("values"), plain.alias("plain"),
                         named.alias("named")).where("values[0] <> ''")
    places = words.select("*", F.explode(
        F.sequence(F.lit(0), F.greatest(F.size("values") - window, F.lit(0)))).alias("place"))

    def only_placeholders(form):
        # No word begins with this sign, as punctuation is left out.
        return reduce(and_, [F.coalesce(F.get(form, F.col("place") + i).startswith("<"), F.lit(True))
                             for i in range(window)])

    hashed = places.select("*", only_placeholders("plain").alias("bare"))
    hashed = hashed.select("*", F.when(F.col("bare"), _hash("values", window)).otherwise(_hash("plain", window))
                           .alias("window"))
    hashed = hashed.select("*", F.when(only_placeholders("named"), F.col("window")).otherwise(_hash("named", window))
                           .alias("other"))
    hashed = hashed.select("id", "place", "window", "bare", "values", "named", F.explode(
        F.when(F.col("window") == F.col("other"), F.array("window")).otherwise(F.array("window", "other"))).alias("hash"))
    return hashed.select("id", "place", "window", "bare", "hash", *[
        F.slice(form, F.col("place") + 1, window).alias(name) for form, name in (("values", "values"), ("named", "templates"))])


def short_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str, text_column: str, item_column: str,
                item_text_column: str, window: int) -> DataFrame | None:
    """``(id, item)`` for each document with an item of fewer than ``window`` words, or None if there are no such items."""
    def words(table, key, text):
        return table.select(F.col(key).alias("id"), _templates(F.coalesce(text, F.lit("")))[0].alias("values"))

    items = words(benchmark, item_column, item_text_column).withColumn("n", F.size("values"))
    items = items.where(F.col("n").between(LEAST_WORDS, window - 1))
    lengths = [n for n, in items.select("n").distinct().collect()]  # fewer than ``window`` numbers
    if not lengths:
        return None
    places = words(docs, id_column, text_column).select("*", F.explode(
        F.sequence(F.lit(0), F.size("values") - 1)).alias("place"))
    found = places.select("id", F.explode(F.array(*[
        F.struct(F.lit(n).alias("n"), F.when(F.col("place") + n <= F.size("values"), _hash("values", n)).alias("hash"))
        for n in lengths])).alias("short")).select("id", "short.*")
    hashes = items.withColumn("place", F.lit(0)).select(F.col("id").alias("item"), "n", _hash("values", window).alias("hash"))
    return found.join(hashes, ["n", "hash"]).select("id", "item").distinct()


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               item_column: str = "item_id", item_text_column: str = "text", window: int = WINDOW,
               least_share: float = LEAST_SHARE) -> DataFrame:
    """``(id, item, windows, share, slots)`` for each benchmark item a document holds.

    ``windows`` counts the item's distinct windows found in the document,
    ``share`` is their part of all the item's windows, and ``slots`` counts the
    distinct values that its placeholders had to agree on, in the alignment with
    most of them. Items without words are never found.
    """
    items = template_windows(benchmark, item_column, item_text_column, window)
    # Bare windows change with the values, so they count only for items that have no others.
    items = items.withColumn("least", F.min("bare").over(Window.partitionBy("id"))).where("bare = least")
    has_slot = F.arrays_overlap("templates", F.array(*map(F.lit, (NUMBER, NAME, UNIT))))
    # Stored, so that the join is planned by the real size of the benchmark.
    items = materialize(items.select(
        F.col("id").alias("item"), F.col("place").alias("item_place"), "window", "hash",
        F.when(has_slot, F.arrays_zip("templates", F.col("values").alias("value"))).alias("slots")), "benchmark-windows")
    totals = items.groupBy("item").agg(F.count_distinct("window").alias("item_windows"))
    found = materialize(
        template_windows(docs, id_column, text_column, window).drop("window", "bare").join(items, "hash")
        .select("id", "item", "window", (F.col("place") - F.col("item_place")).alias("shift"), "slots",
                F.when(F.col("slots").isNotNull(), F.col("values")).alias("values")),
        "template-matches")
    # Values are compared where document and item run in step. Other places may
    # hold a window of the item by chance, so each alignment is judged alone.
    alignments = (found.where("slots is not null")
                  .select("id", "item", "shift", F.explode(F.arrays_zip("slots", "values")).alias("pair"))
                  .where(F.col("pair.slots.templates").isin(NUMBER, NAME, UNIT))
                  .groupBy("id", "item", "shift", F.col("pair.slots.value").alias("value"))
                  .agg(F.min("pair.values").alias("least"), F.max("pair.values").alias("most"))
                  .groupBy("id", "item", "shift").agg(F.count("value").alias("agreed"),
                                                      F.bool_and(F.col("least") == F.col("most")).alias("consistent")))
    leaks = (found.join(alignments, ["id", "item", "shift"], "left").where(F.coalesce("consistent", F.lit(True)))
             .groupBy("id", "item").agg(F.count_distinct("window").alias("windows"),
                                        F.coalesce(F.max("agreed"), F.lit(0)).alias("slots"))
             .join(totals, "item").withColumn("share", F.col("windows") / F.col("item_windows"))
             .where(F.col("share") >= least_share).select("id", "item", "windows", "share", "slots"))
    short = short_leaks(docs, benchmark, id_column, text_column, item_column, item_text_column, window)
    if short is not None:
        short = short.select("id", "item", F.lit(1).alias("windows"), F.lit(1.0).alias("share"), F.lit(0).alias("slots"))
        leaks = leaks.union(short).groupBy("id", "item").agg(*[F.max(x).alias(x) for x in ("windows", "share", "slots")])
    return leaks.select(F.col("id").alias(id_column), F.col("item").alias(item_column), "windows", "share", "slots")


def drop_leaks(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id",
               text_column: str = "text") -> DataFrame:
    """The documents that hold no benchmark item, with all their columns."""
    leaks = find_leaks(docs, benchmark, id_column, text_column).select(id_column).distinct()
    return docs.join(leaks, id_column, "left_anti").select(docs.columns)
