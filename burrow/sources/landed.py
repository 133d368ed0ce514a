"""Landed bronze objects: each body is one JSON array of source records.

Bodies are parsed once into VARIANT arrays and exploded with their 0-based positions.  A
body that is not a complete JSON array (cut off, or another JSON value) yields one
``malformed`` row with a null position instead of failing the job.  A repeated key in an
object keeps its last value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burrow.functions import jsonv
from burrow.session import ensure_conf


#: Spark parses no larger JSON value; a larger body must not pass for a malformed one.
MAX_BODY_BYTES = 128 << 20


def spread(landed: DataFrame) -> DataFrame:
    """Spread landed bodies over the cluster's cores before the CPU-heavy parse.

    A small table of large bodies read from a few files arrives as a few scan partitions
    (one Parquet row group each), which would parse every record in a handful of tasks.
    When the bodies come from fewer files than the default parallelism, they are
    redistributed by file path; a bronze dataset of many files already yields enough scan
    partitions and is left alone.  The decision lists source files only -- it runs nothing.
    """
    target = landed.sparkSession.sparkContext.defaultParallelism
    if landed.isStreaming or len(landed.inputFiles()) >= target:
        return landed
    return landed.repartition(target, "file_path")


def parse_bodies(landed: DataFrame) -> DataFrame:
    """``(file_path, body)`` to ``(file_path, elements)``; ``elements`` is null when malformed."""
    ensure_conf(landed.sparkSession)
    landed = spread(landed)
    extra = [c for c in landed.columns if c not in ("file_path", "body", "landed_at")]
    # inside another array, text after the first value shows as further elements
    outer = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "body", F.lit(',"end"]'))),
                              "$", "array<variant>")
    whole = F.when(F.size("outer") == 2, F.try_variant_get(F.get("outer", F.lit(0)), "$", "array<variant>"))
    too_large = F.raise_error(F.concat(F.lit("landed body too large to parse: "), "file_path"))
    return (landed.select(*extra, "file_path", F.octet_length("body").alias("body_bytes"), outer.alias("outer"))
            .select(*extra, "file_path",
                    F.when(F.col("outer").isNull() & (F.col("body_bytes") >= MAX_BODY_BYTES),
                           too_large.cast("array<variant>")).otherwise(whole).alias("elements")))


def scan_elements(landed: DataFrame, keep_malformed: bool = True) -> DataFrame:
    """One row per array element: ``file_path, pos, element, element_type``.

    Malformed bodies give one row with ``pos`` null and ``element_type`` 'malformed' when
    ``keep_malformed``; an empty array gives no rows.  Each body is parsed once: a malformed
    body is exploded as a one-element placeholder array in the same pass.
    """
    parsed = parse_bodies(landed)
    extra = [c for c in parsed.columns if c not in ("file_path", "elements")]
    bad = F.col("elements").isNull()
    placeholder = F.array(F.lit(None).cast("variant"))
    exploded = parsed.select(
        *extra, "file_path", bad.alias("__malformed"),
        F.posexplode(F.when(bad, placeholder).otherwise(F.col("elements"))).alias("pos", "element"))
    out = exploded.select(
        *extra, "file_path",
        F.when(~F.col("__malformed"), F.col("pos").cast("int")).alias("pos"),
        F.when(F.col("__malformed"), F.lit(None).cast("variant")).otherwise(F.col("element")).alias("element"),
        F.when(F.col("__malformed"), F.lit("malformed")).otherwise(jsonv.kind(F.col("element"))).alias("element_type"),
    )
    if not keep_malformed:
        out = out.where(F.col("element_type") != "malformed")
    return out


def record_id(element) -> F.Column:
    """``:id``, else ``socrata_id`` when ``:id`` is absent, when that value is a string."""
    v = F.coalesce(jsonv.field(element, ":id"), jsonv.field(element, "socrata_id"))
    return jsonv.as_string(v)


def scan_json_batches(landed: DataFrame) -> DataFrame:
    """Elements of every landed body with file, position, JSON kind and unstripped record id."""
    el = scan_elements(landed)
    return el.select(
        "file_path", "pos", "element_type",
        F.when(F.col("element_type") == "object", record_id(F.col("element"))).alias("record_id"),
    )


def field_inventory(landed: DataFrame) -> DataFrame:
    """Every top-level key of landed objects by JSON kind, with the number of objects."""
    el = scan_elements(landed, keep_malformed=False).where(F.col("element_type") == "object")
    kv = el.select(F.explode(F.try_variant_get("element", "$", "map<string,variant>")).alias("field", "value"))
    return (kv.groupBy("field", jsonv.kind(F.col("value")).alias("json_type"))
            .agg(F.count(F.lit(1)).alias("records")))
