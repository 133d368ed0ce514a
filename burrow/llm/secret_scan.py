"""Find secrets in text, with a random forest that removes the false positives.

Any long run of key-like characters is a candidate.  A forest trained on labelled findings
then judges it by its length, its character transitions, the dictionary words in it, whether it
is part of a path, and the words beside it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The shortest run of key-like characters that is looked at.
MIN_LENGTH = 16
#: The shortest one right after an equals sign or colon.
MIN_ASSIGNED = 8
#: The forest is fitted on at most about this many labelled findings, drawn by a hash.
TRAINING_ROWS = 20_000
#: Frequent words and word parts; keys made by chance hardly contain any.
DICTIONARY = (
    "the", "and", "ing", "tion", "ment", "that", "with", "this", "from", "have", "ence", "able",
    "ous", "ness", "pour", "dans", "que", "eau", "elle", "ter", "sch", "und", "der", "die", "ein",
    "lich", "keit", "para", "por", "con", "los", "las", "ado", "mente", "example", "test", "name",
)

_RUN = "[A-Za-z0-9+/_-]"
#: A run, further long runs joined to it by dots, and the equals signs that pad it.
_KEY = (rf"(?:(?<=[=:][\"']?)[A-Za-z0-9+_-]{_RUN}{{{MIN_ASSIGNED - 1},}}|{_RUN}{{{MIN_LENGTH},}})"
        rf"(?:\.{_RUN}{{{MIN_LENGTH},}})*(?:={{1,2}}(?!=|[\"']?{_RUN}))?")
#: What belongs to a candidate in a longer word, up to a separator.
_PART = r"[^?&;,=:\"'<>(){}\[\]]*"
_NUMBERS = ("length", "digits", "capitals", "runs", "vowel_pairs", "dictionary", "is_path")


def _beside(word: Column) -> Column:
    """A neighbouring word without case, digits and quotes, so that it can be recognised."""
    plain = F.regexp_replace(F.lower(F.coalesce(word, F.lit(""))), r"[\d\"'.,;()]+", "")
    return F.substring(plain, 1, 24)


def candidates(docs: DataFrame) -> DataFrame:
    """All candidates (doc_id, at, word, before2, before, after, candidate); ``at`` counts words.

    A blank-separated word can hold several, as in minified JSON, lists and addresses.  Each has
    its own row: ``word`` is the part of the word around it, and the name and sign in front of it
    are its neighbours, as if blanks stood between them.
    """
    words = docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), r"\s+").alias("w"))
    w = F.col("w")
    places = F.filter(F.sequence(F.lit(0), F.size(w) - 1), lambda i: (
        (F.length(F.get(w, i)) >= MIN_LENGTH) | F.get(w, i).rlike("[=:]")) & F.get(w, i).rlike(_KEY))
    found = F.transform(places, lambda i: F.struct(
        i.cast("long").alias("at"), F.get(w, i).alias("word"), F.get(w, i - 2).alias("before2"),
        F.get(w, i - 1).alias("before"), F.get(w, i + 1).alias("after")))
    cut = (words.select("doc_id", F.inline(found))
           .select("doc_id", "at", "before2", "before", "after", F.split("word", _KEY).alias("between"),
                   F.regexp_extract_all("word", F.lit(_KEY), F.lit(0)).alias("keys")))
    each = F.transform("keys", lambda key, k: F.struct(
        k.alias("k"), key.alias("candidate"), F.get("between", k).alias("gap"),
        F.substring(F.concat(F.coalesce(F.get("keys", k - 1), F.lit("")), F.get("between", k)), -64, 64)
        .alias("front"), F.substring(F.get("between", k + 1), 1, 64).alias("back")))
    parts = cut.select("doc_id", "at", "before2", "before", "after", F.inline(each))
    sign = F.regexp_extract("front", r"([=:])[\"'\\]*$", 1)
    name = F.regexp_extract("front", r"([A-Za-z0-9_.-]+)[\"'\\]*[=:][\"'\\]*$", 1)
    gap = F.when((sign == "") & (F.col("k") > 0), F.col("gap")).otherwise(sign)
    near = F.filter(F.array("before2", "before", name, gap), lambda x: x != "")
    word = F.concat(F.regexp_extract(F.substring("gap", -64, 64), _PART + "$", 0), "candidate",
                    F.regexp_extract("back", "^" + _PART, 0))
    return (parts.withColumn("near", near)
            .select("doc_id", "at", word.alias("word"), F.get("near", F.size("near") - 2).alias("before2"),
                    F.get("near", F.size("near") - 1).alias("before"), "after", "candidate"))


def _with_features(found: DataFrame) -> DataFrame:
    c = F.coalesce("candidate", F.lit(""))
    size = F.greatest(F.length(c), F.lit(1))
    low = F.lower(c)
    left = lambda pattern, text: F.length(F.regexp_replace(text, pattern, ""))
    return found.select(
        "*", F.length(c).cast("double").alias("length"),
        (1 - left("[0-9]", c) / size).alias("digits"), (1 - left("[A-Z]", c) / size).alias("capitals"),
        (F.length(F.regexp_replace(c, "[a-z]+|[A-Z]+|[0-9]+|[^A-Za-z0-9]+", "#")) / size).alias("runs"),
        (1 - left("[aeiou][b-df-hj-np-tv-z]", low) / size).alias("vowel_pairs"),
        (1 - left("|".join(DICTIONARY), low) / size).alias("dictionary"),
        F.coalesce(F.col("word").rlike(r"/[^/]+/|://|\.[a-z]{2,4}\W*$|@"), F.lit(False))
        .cast("double").alias("is_path"),
        _beside(F.col("before2")).alias("near_before2"), _beside(F.col("before")).alias("near_before"),
        _beside(F.col("after")).alias("near_after"))


def train(labelled: DataFrame, trees: int = 30, seed: int = 7) -> PipelineModel:
    """Fit the forest on labelled findings: the columns of ``candidates`` and is_secret.

    Rows without a label are left out.  Both classes count alike, however rare one is.
    """
    known = labelled.where("is_secret is not null")
    counts = {r[0]: r[1] for r in known.groupBy("is_secret").count().collect()}
    if len(counts) < 2:
        raise ValueError("labelled findings need both secrets and false positives")
    draw = F.pmod(F.xxhash64("candidate", "before", "after"), F.lit(1 << 20)) / (1 << 20)
    share = reduce(lambda e, kv: e.when(F.col("is_secret") == kv[0], TRAINING_ROWS / 2 / kv[1]),
                   counts.items(), F)
    weight = reduce(lambda e, kv: e.when(F.col("is_secret") == kv[0], F.greatest(
        F.lit(1.0), F.lit(kv[1] * 2 / TRAINING_ROWS)) / kv[1]), counts.items(), F)
    rows = (_with_features(known.where(draw < share)).withColumn("weight", weight * sum(counts.values()))
            .withColumn("label", F.col("is_secret").cast("double")))
    return Pipeline(stages=[
        FeatureHasher(inputCols=["near_before2", "near_before", "near_after"], outputCol="near",
                      numFeatures=128),
        VectorAssembler(inputCols=[*_NUMBERS, "near"], outputCol="features"),
        RandomForestClassifier(numTrees=trees, maxDepth=8, seed=seed, weightCol="weight",
                               featureSubsetStrategy="0.3"),
    ]).fit(rows)


def find_secrets(docs: DataFrame, labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """Secrets in ``docs`` (doc_id, text): doc_id, word_at, secret, score.

    ``labelled`` trains the forest, see ``train``.  ``word_at`` counts the words of the text
    from 0.  A secret that occurs twice gives two rows.  Null and empty texts have none.
    """
    return judge(candidates(docs), labelled, threshold)


def judge(found: DataFrame, labelled: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The secrets among the candidates ``found``; an empty table gives no rows."""
    judged = train(labelled).transform(_with_features(found))
    return (judged.withColumn("score", vector_to_array("probability")[1])
            .where(F.col("score") >= threshold)
            .select("doc_id", F.col("at").alias("word_at"), F.col("candidate").alias("secret"), "score"))
