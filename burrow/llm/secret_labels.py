"""Labels for possible secrets, by rule, so that the forest of ``secret_scan`` can be trained.

Keys of a known form, and values with letters and digits that are assigned to a name such as
token, password or api_key, are secrets.  Ordinary words, paths, commits and checksums are false
positives.  Candidates that no rule decides have no label and train nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Forms that only keys have: cloud, code host, chat and payment keys, and signed web tokens.
KNOWN_FORMS = (r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[A-Za-z0-9]{36,}|github_pat_\w{22,}|glpat-[\w-]{20,}"
               r"|xox[abprs]-[\w-]{10,}|AIza[\w-]{35}|[sr]k[-_](?:live|test|proj|ant)[-_][\w-]{16,}"
               r"|eyJ[\w-]+\.[\w-]+\.[\w-]+)$")
SECRET_NAME = (r"(?:token|secret|passw(?:or)?d|passphrase|pwd|credentials?|(?:api|access|private|secret|auth)[_-]?key"
               r"|authorization)")
HARMLESS_NAME = r"(?i)^\W*(?:commit|revision|sha-?\d*|md5|checksum|digest|etag|uuid)\W*$"

#: Keys made as examples.
MADE_UP_KEYS = 200
# made-up surroundings: (second word before, word before, opening, ending, is it a secret)
SURROUNDINGS = (
    (None, "commit", "", "", False), (None, "sha1", "", ",", False), (None, "checksum", "", ".", False),
    (None, "in", "/static/", "/app.js", False), (None, "revision", "", "", False),
    ("api_key", ":", "", "", True), ("password", "=", "", "", True), ("secret", "=", "", "", True),
    ("authorization:", "bearer", "", "", True),
)


def label(found: DataFrame) -> DataFrame:
    """Candidates with is_secret: true, false, or null where no rule decides."""
    c, before, before2 = F.col("candidate"), F.coalesce("before", F.lit("")), F.coalesce("before2", F.lit(""))
    named = ((before.rlike(r"^\W*[=:]\W*$") & before2.rlike(rf"(?i){SECRET_NAME}\W*$"))
             | before.rlike(rf"(?i){SECRET_NAME}[\"']*[=:]\W*$") | before.rlike(r"(?i)^\W*bearer$"))
    name = F.when(before.rlike(r"^\W*[=:]\W*$"), before2).otherwise(before)
    ordinary = c.rlike("^(?:[A-Za-z]?[a-z]+|[A-Z]+)(?:[_/-](?:[A-Za-z]?[a-z]+|[A-Z]+))*$")
    path = F.col("word").rlike(r"/[^/]+/.*\.[a-z]{2,4}\W*$")
    return found.withColumn("is_secret", (
        F.when(c.rlike(KNOWN_FORMS), True).when(named & c.rlike("[0-9]") & c.rlike("[A-Za-z]"), True)
        .when(~named & (ordinary | path | name.rlike(HARMLESS_NAME)), False)))


def _set_in_surroundings(keys: DataFrame) -> DataFrame:
    """Every candidate of ``keys`` in each of the surroundings, with that one's label."""
    around = F.array(*(F.struct(*(F.lit(v).cast(t).alias(n) for v, t, n in zip(
        row, ("string",) * 4 + ("boolean",), ("b2", "b", "o", "e", "s")))) for row in SURROUNDINGS))
    return (keys.withColumn("x", F.explode(around))
            .select("doc_id", "at", F.concat("x.o", "candidate", "x.e").alias("word"),
                    F.coalesce("x.b2", "after").alias("before2"), F.col("x.b").alias("before"), "after",
                    "candidate", F.col("x.s").alias("is_secret")))


def made_up_keys(spark: SparkSession) -> DataFrame:
    """Keys made by hashing numbers, in hexadecimal and in base 64, each beside a word made likewise."""
    digest = F.sha2(F.col("id").cast("string"), 256)
    key = F.when(F.col("id") % 2 == 0, F.substring(digest, 1, 40)).otherwise(
        F.translate(F.substring(F.base64(F.unhex(digest)), 1, 40), "+/=", "abc"))
    return spark.range(MADE_UP_KEYS).select(
        F.lit(None).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("at"),
        # a word of its own, or its absence would tell the labels apart
        F.translate(F.substring(digest, -5, 5), "0123456789", "ghijklmnop").alias("after"), key.alias("candidate"))


def labelled_findings(found: DataFrame) -> DataFrame:
    """Findings to train on: the candidates in ``found`` that a rule decides, and made examples.

    Made-up keys in surroundings of both kinds are always there, so that both labels exist
    whatever the documents hold, even when they hold no candidate at all.  The documents'
    own secrets are set, reversed, in the same surroundings.
    """
    marked = label(found)
    own = marked.where("is_secret").withColumn("candidate", F.reverse("candidate"))
    made = made_up_keys(found.sparkSession).withColumn("doc_id", F.col("doc_id").cast(found.schema["doc_id"].dataType))
    return marked.unionByName(_set_in_surroundings(own)).unionByName(_set_in_surroundings(made))
