"""Find benchmark questions in documents, also when their numbers and names were changed.

Text is canonicalised to a template: numbers, names and units become typed placeholders.
Documents and benchmark items that share enough windows of template words are matched.  A match
counts only if the values behind the placeholders are consistent: a value of the item always
stands for one value in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW = 5
#: Share of an item's windows that a document must have.
CONTAINMENT = 0.8
#: Tables of more rows than this are joined by shuffling instead of being broadcast.
BROADCAST_ROWS = 1_000_000

_UNITS = ("mm|cm|km|m|mg|g|kg|ml|cl|l|s|sec|seconds?|min|minutes?|h|hours?|days?|weeks?|months?"
          "|years?|miles?|feet|foot|inch(?:es)?|pounds?|dollars?|euros?|cents?|percent")
#: Stand in for a number, a unit and a name.  The letters occur in no lower-case text.
_NUMBER, _UNIT, _NAME = "D", "U", "N"
_SPLIT = r"[^\p{L}\p{N}]+"


def template_words(text: Column) -> Column:
    """The words of a text in lower case, with placeholders for numbers, units and names.

    A name is a capitalised word within a sentence.  The words stand at the same places as
    those of ``plain_words``.
    """
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=\d)(?=\p{L})", " ")
    named = F.regexp_replace(spaced, r"(?<=[\p{Ll}\d],? )\p{Lu}\p{Ll}+", "\u0001")
    units = F.regexp_replace(named, rf"(?<=\d )(?:{_UNITS})\b", "\u0002")
    numbers = F.regexp_replace(F.lower(units), r"\d+", _NUMBER)
    marked = F.translate(numbers, "\u0001\u0002", _NAME + _UNIT)
    return F.array_remove(F.split(marked, _SPLIT), "")


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, split as ``template_words`` splits them."""
    spaced = F.regexp_replace(F.coalesce(text, F.lit("")), r"(?<=\d)(?=\p{L})", " ")
    return F.array_remove(F.split(F.lower(spaced), _SPLIT), "")


def _window_hashes(words: str) -> Column:
    """A hash for each window of ``WINDOW`` words of an array column; none for shorter arrays."""
    def one(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *(F.get(F.col(words), i + k) for k in range(1, WINDOW)))
    whole = F.slice(F.transform(words, one), 1, F.greatest(F.size(words) - WINDOW + 1, F.lit(0)))
    return whole


def _is_slot(word: Column) -> Column:
    return word.isin(_NUMBER, _UNIT, _NAME)


def item_windows(items: DataFrame) -> DataFrame:
    """The windows of each item that hold at least two words of their own, not placeholders."""
    words = (items.select("item_id", "text").where("text is not null").dropDuplicates()
             .select("item_id", template_words(F.col("text")).alias("words"),
                     plain_words(F.col("text")).alias("plain")))
    slots = F.filter(F.transform("words", lambda w, i: F.struct(
        i.alias("at"), F.when(_is_slot(w), F.get(F.col("plain"), i)).alias("value"))),
        lambda s: s["value"].isNotNull())
    at = (words.withColumn("slots", slots)
          .select("item_id", "words", "slots", F.posexplode(_window_hashes("words")).alias("q", "h")))
    own = F.size(F.filter(F.slice("words", F.col("q") + 1, WINDOW), lambda w: ~_is_slot(w)))
    return at.where(own >= 2).select("item_id", "q", "h", "slots")


def _maybe_broadcast(df: DataFrame) -> DataFrame:
    """A checkpointed table, marked for broadcast if it has few enough rows."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Which documents contain which benchmark items: doc_id, item_id, containment, first_word.

    ``docs`` has doc_id and text, ``items`` item_id and text.  ``containment`` is the share of
    the item's windows found in the document, ``first_word`` the place of its first word there.
    Null and empty texts match nothing; neither do items of fewer than five words, or without
    a window of two words of their own.  Repeated rows count once.
    """
    windows = item_windows(items).checkpoint()
    sizes = windows.groupBy("item_id").agg(F.count_distinct("q").alias("of"),
                                           F.first("slots").alias("slots"))
    found = (docs.select("doc_id", template_words(F.col("text")).alias("words"))
             .select("doc_id", F.posexplode(_window_hashes("words")).alias("p", "h"))
             .join(_maybe_broadcast(windows.select("item_id", "q", "h")), "h"))
    runs = (found.groupBy("doc_id", "item_id", (F.col("p") - F.col("q")).alias("shift"))
            .agg(F.collect_set("q").alias("qs")))
    matched = (runs.groupBy("doc_id", "item_id")
               .agg(F.size(F.array_distinct(F.flatten(F.collect_list("qs")))).alias("n"),
                    F.max_by(F.struct("shift", "qs"), F.struct(F.size("qs"), -F.col("shift")))
                    .alias("run"))
               .join(F.broadcast(sizes) if windows.count() <= BROADCAST_ROWS else sizes, "item_id")
               .where(F.col("n") >= containment * F.col("of"))
               .select("doc_id", "item_id", (F.col("n") / F.col("of")).alias("containment"),
                       "run.shift", "run.qs", "slots").checkpoint())
    return (_consistent(matched, docs)
            .select("doc_id", "item_id", "containment",
                    F.greatest("shift", F.lit(0)).cast("long").alias("first_word")))


def _consistent(matched: DataFrame, docs: DataFrame) -> DataFrame:
    """Drop matches in which one value of the item stands for several in the document."""
    covered = F.filter("slots", lambda s: F.exists("qs", lambda q: s["at"].between(q, q + WINDOW - 1)))
    matched = matched.withColumn("slots", covered)
    several = matched.where(F.size("slots") > F.size(F.array_distinct(F.transform("slots", lambda s: s["value"]))))
    ids = _maybe_broadcast(several.select("doc_id").distinct().checkpoint())
    texts = (docs.join(ids, "doc_id").select("doc_id", plain_words(F.col("text")).alias("plain")))
    values = F.array_distinct(F.transform("slots", lambda s: F.struct(
        s["value"].alias("item"), F.get(F.col("plain"), s["at"] + F.col("shift")).alias("doc"))))
    clash = (several.join(texts, "doc_id")
             .where(F.size(values) > F.size(F.array_distinct(F.transform(values, lambda v: v["item"]))))
             .select("doc_id", "item_id").distinct())
    return matched.join(clash, ["doc_id", "item_id"], "left_anti")
