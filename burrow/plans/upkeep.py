"""Upkeep of the landed files and the cleaned table: source edits, lost records, compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burrow.functions import jsonv
from burrow.functions.jsontext import element_texts
from burrow.functions.numbers import clean_coordinate_text
from burrow.functions.text import clean_zip_text, strip_ws
from burrow.functions.times import parse_iso_text
from burrow.operators.joins import rows_without_keys
from burrow.operators.merge import merge_newer_wins
from burrow.operators.validate import (COORD_FIELDS, DATE_FIELDS, TEXT_FIELDS, parse_time, reject_reason,
                                       repairable)
from burrow.plans.silver import (LOG, SILVER, annotated_elements, merge_by_month, rejects, seeded_store,
                                 write_quarantine)
from burrow.schemas import INSPECTIONS, SILVER_FIELDS
from burrow.session import small_batches, work_dir
from burrow.sources.landed import record_id, spread
from burrow.sources.tables import read_table


def feed_versions(feed: DataFrame) -> DataFrame:
    """Feed rows as cleaned record versions, with the names of date fields that can't be read."""
    cleaned = {n: strip_ws(F.col(n)) for n in TEXT_FIELDS if n != "zip_code"}
    cleaned |= {"zip_code": clean_zip_text(F.col("zip_code"))}
    cleaned |= {n: clean_coordinate_text(F.col(n)) for n in COORD_FIELDS}
    cleaned |= {n: parse_iso_text(F.col(n)) for n in DATE_FIELDS}
    unread = [F.when(F.col(n).isNotNull() & cleaned[n].isNull(), F.lit(n)) for n in sorted(DATE_FIELDS)]
    return feed.select(
        F.col("src_id").alias("socrata_id"), F.col("src_created_at").alias("created_at"),
        F.col("src_updated_at").alias("updated_at"), *[c.alias(n) for n, c in cleaned.items()],
        F.array_compact(F.array(*unread)).alias("error_fields"),
        F.to_json(F.struct(*feed.columns), {"ignoreNullFields": "false"}).alias("raw"))


def sync_source_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the source's edits to rows that are already stored.

    The extract follows creation times, so it never sees an old row that was edited.  Here every
    row that the feed serves is compared by its update time; the cursor isn't used or moved.
    Edits with an unreadable date are quarantined.  Rows not stored yet are left to the extract.
    """
    store = seeded_store(spark, data_dir, "source-edits")
    stored = store.read(SILVER, INSPECTIONS)
    versions = feed_versions(read_table(spark, data_dir, "feed_rows"))
    # the merge breaks ties by arrival; a feed row has no file, only its id
    incoming = versions.where(F.size("error_fields") == 0).withColumns(
        {"file_path": F.col("socrata_id"), "pos": F.lit(0)})
    refused = (versions.where(F.size("error_fields") > 0).join(stored.select("socrata_id"), "socrata_id", "left_semi")
               .select("socrata_id", "error_fields", reject_reason(F.col("error_fields")).alias("_error"), "raw"))
    refused.write.json(f"{store.root}/quarantine")
    # the load log stays as it is and is named again, since the table is complete with it
    store.commit({SILVER: merge_by_month(store, incoming, known_only=True), LOG: store.path(LOG)})
    return store.read(SILVER, INSPECTIONS)


def lost_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record ids that landed but never passed validation, with what is wrong, for repair.

    The rejected records themselves are written as they came, one folder per source file.
    """
    root = work_dir(spark, "lost-inspections")
    landed = read_table(spark, data_dir, "landed_files").select("file_path", "body")
    judged = annotated_elements(landed)
    write_quarantine(rejects(judged, landed), root)
    refused = judged.where(~F.col("accepted") & F.col("socrata_id").isNotNull())
    per_id = refused.groupBy("socrata_id").agg(
        F.count(F.lit(1)).alias("rejected"), F.count_distinct("file_path").alias("files"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("error_fields")))).alias("error_fields"),
        F.max_by(reject_reason(F.col("error_fields")), F.struct("file_path", "pos")).alias("last_reason"))
    lost = rows_without_keys(per_id, judged.where("accepted").select("socrata_id"), "socrata_id")
    lost = rows_without_keys(lost, read_table(spark, data_dir, SILVER).select("socrata_id"), "socrata_id")
    return lost.withColumnRenamed("socrata_id", "record_id")


def repaired_records(judged: DataFrame, stored: DataFrame) -> DataFrame:
    """One repaired record for each id that is neither stored nor accepted in any landed file.

    ``judged`` comes from ``annotated_elements(..., repair=True)``.  Of several records of one id,
    the merge's rule chooses.  Columns: the cleaned fields, ``repaired`` (the cleared or mended
    fields), ``from_file`` and ``from_pos``.
    """
    refused = judged.where(~F.col("accepted") & repairable(F.col("error_fields")))
    lost = rows_without_keys(refused, judged.where("accepted").select("socrata_id"), "socrata_id")
    lost = rows_without_keys(lost, stored.select("socrata_id"), "socrata_id")
    fields = [*SILVER_FIELDS, "repaired"]
    versions = lost.withColumnRenamed("error_fields", "repaired").select("file_path", "pos", *fields)
    return merge_newer_wins(None, versions, fields).select(*fields, "from_file", "from_pos")


def repair_lost_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the inspections that validation lost, with only their failing fields cleared.

    Rows that are stored stay as they are.  All rejected records but the repairable ones of saved
    inspections are quarantined with their reason.  A second run finds nothing left to repair.
    """
    store = seeded_store(spark, data_dir, "repair-lost")
    landed = read_table(spark, data_dir, "landed_files").select("file_path", "body")
    judged = annotated_elements(landed, repair=True)
    repaired = repaired_records(judged, store.read(SILVER, INSPECTIONS)).checkpoint()
    saved = judged.where(repairable(F.col("error_fields"))).join(repaired, "socrata_id", "left_semi")
    open_rejects = judged.where(~F.col("accepted")).join(saved.select("file_path", "pos"), ["file_path", "pos"], "left_anti")
    write_quarantine(rejects(open_rejects, landed), f"{store.root}/quarantine")
    arriving = repaired.withColumnsRenamed({"from_file": "file_path", "from_pos": "pos"})
    store.commit({SILVER: merge_by_month(store, arriving), LOG: store.path(LOG)})
    return repaired


def compact_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """All landed records as one table, partitioned by the day each was created on.

    Landed files lie under the day of their last record, so a job that needs one day has to read
    its neighbours too.  Records keep their exact text.  A day with very many records is written
    by several tasks.
    """
    path = f"{work_dir(spark, 'compact-bronze')}/records"
    landed = spread(read_table(spark, data_dir, "landed_files").select("file_path", "body"))
    records = (landed.select("file_path", F.posexplode(element_texts(F.col("body"))).alias("pos", "record"))
               .where(F.col("record").startswith("{"))
               .withColumn("element", F.try_parse_json("record")))
    created = F.coalesce(jsonv.field(F.col("element"), ":created_at"), jsonv.field(F.col("element"), "created_at"))
    with small_batches(spark):
        (records.select("file_path", "pos", F.to_date(parse_time(created)).alias("created_on"),
                        record_id(F.col("element")).alias("record_id"), "record")
         .hint("rebalance", "created_on").write.partitionBy("created_on").parquet(path))
    return (spark.read.schema("file_path string, pos int, record_id string, record string, created_on date")
            .parquet(path).select("file_path", "pos", "created_on", "record_id", "record"))
