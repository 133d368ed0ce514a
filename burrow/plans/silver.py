"""Cleaning-load jobs: landed files to the current-state (silver) table.

A load reads the waiting files (landed, not in the load log), validates and cleans their
elements once (the annotated elements are checkpointed, since merge, quarantine and metrics
all read them), merges accepted records newer-wins, quarantines rejects and malformed
bodies per source file, rewrites the months of the table that changed, and publishes it
together with the extended load log.
Re-running a load finds no waiting files and changes nothing; re-applying records that were
already merged is a no-op under the newer-wins rule.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from burrow.functions.jsontext import WHOLE_BODY, element_texts
from burrow.operators import gold
from burrow.operators.joins import new_objects, rows_with_keys
from burrow.operators.merge import greatest_id, merge_arrivals, merge_into_table, merge_newer_wins
from burrow.operators.validate import (CLEAN_COLUMNS, annotate, clean, clean_expressions, reject_reason,
                                       repairable, repaired_expressions)
from burrow.schemas import INSPECTIONS, PROCESSED_FILES, REJECTS, SILVER_FIELDS
from burrow.session import checkpoint_root, small_batches, work_dir
from burrow.sources import months
from burrow.sources.landed import scan_elements
from burrow.sources.store import TableStore
from burrow.sources.tables import read_table, table_path
from burrow.functions.times import ntz_literal

SILVER, LOG = "inspections", "processed_files"
CELLS, OPEN_MONTHS = "outcome_cells", "open_months"


def waiting_files(landed: DataFrame, log: DataFrame | None) -> DataFrame:
    """Landed files whose path is not in the load log (exact match; repeats ignored).

    Paths are compared first; bodies are fetched only for the waiting paths.
    """
    if log is None:
        return landed
    return new_objects(landed, log)


def annotated_elements(landed: DataFrame, repair: bool = False) -> DataFrame:
    """Every element and malformed body of ``landed``, judged and cleaned, checkpointed once.

    Columns: any extra columns of ``landed``, ``file_path, pos, element_type, error_fields,
    accepted`` and the thirteen cleaned fields (null unless accepted, but for the id).  With
    ``repair``, rejected records that can be repaired have their repaired fields too.  The
    VARIANT values themselves are not checkpointed.
    """
    extra = [c for c in landed.columns if c not in ("file_path", "body", "landed_at")]
    ann = annotate(scan_elements(landed, keep_malformed=True))
    cleaned = repaired_expressions() if repair else clean_expressions()
    usable = F.col("accepted") | repairable(F.col("error_fields")) if repair else F.col("accepted")
    # malformed bodies go the same way as records, so that no body is parsed twice
    errors = F.when(F.col("pos").isNull(), F.array(F.lit("file"))).otherwise(F.col("error_fields"))
    return ann.select(
        *extra, "file_path", "pos", "element_type", errors.alias("error_fields"), "accepted",
        *[(cleaned[n] if n == "socrata_id" else F.when(usable, cleaned[n])).alias(n)
          for n in CLEAN_COLUMNS]).checkpoint(eager=True)


def accepted_records(annotated: DataFrame, keep: list[str] = ()) -> DataFrame:
    """The cleaned accepted records of :func:`annotated_elements`."""
    return annotated.where("accepted").select(*keep, "file_path", "pos", *CLEAN_COLUMNS)


def rejects(annotated: DataFrame, landed: DataFrame) -> DataFrame:
    """Quarantine rows: rejected elements and malformed bodies, as written, with the reason.

    Only bodies with a reject are read again.
    """
    refused = (annotated.where(~F.col("accepted")).groupBy("file_path")
               .agg(F.collect_list(F.struct(F.coalesce("pos", F.lit(WHOLE_BODY)).alias("at"), "error_fields"))
                    .alias("refused")))
    bodies = rows_with_keys(landed.select("file_path", "body"), refused, "file_path")
    texts = (bodies.join(refused, "file_path")
             .select("file_path", "refused", element_texts(F.col("body"), F.col("refused.at")).alias("raw"))
             .select("file_path", F.explode(F.arrays_zip("refused", "raw")).alias("r")))
    whole = F.col("r.refused.at") == WHOLE_BODY
    return texts.select(
        F.col("file_path").alias("source_file"), F.when(~whole, F.col("r.refused.at")).alias("pos"),
        F.when(whole, "MalformedFile").otherwise("ValidationError").alias("_error_type"),
        F.col("r.refused.error_fields").alias("error_fields"),
        reject_reason(F.col("r.refused.error_fields")).alias("_error"), F.col("r.raw").alias("raw"))


def file_metrics(annotated: DataFrame, files: DataFrame) -> DataFrame:
    """Accepted and rejected element counts per file, and whether it was malformed."""
    per = annotated.groupBy("file_path").agg(
        F.count_if(F.col("accepted")).alias("accepted"),
        F.count_if(~F.col("accepted") & F.col("pos").isNotNull()).alias("rejected"),
        F.max(F.col("pos").isNull()).alias("malformed"))
    return files.select("file_path").join(per, "file_path", "left").select(
        "file_path", F.coalesce("accepted", F.lit(0)).cast("long").alias("accepted"),
        F.coalesce("rejected", F.lit(0)).cast("long").alias("rejected"),
        F.coalesce("malformed", F.lit(False)).alias("malformed"))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """The records that :func:`write_quarantine` set aside, with the file each came from."""
    return spark.read.schema(REJECTS).json(root)


def write_quarantine(rej: DataFrame, root: str) -> None:
    """Rejects as JSON, one folder per source file; files without rejects get nothing.

    Opening a folder takes far longer than filling it.  The number of tasks is given, so that Spark
    doesn't join small partitions and leave all folders to one task.
    """
    tasks = 4 * rej.sparkSession.sparkContext.defaultParallelism
    with small_batches(rej.sparkSession):
        (rej.repartition(tasks, "source_file").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .option("ignoreNullFields", "false").partitionBy("source_file").json(root))


def seeded_store(spark: SparkSession, data_dir: str, label: str) -> TableStore:
    """A fresh store whose first versions are the stored cleaned table and load log."""
    store = TableStore(spark, work_dir(spark, label))
    store.commit({SILVER: table_path(data_dir, SILVER), LOG: table_path(data_dir, LOG)})
    return store


def merge_by_month(store: TableStore, incoming: DataFrame, arrival_cols: tuple[str, ...] = ("file_path", "pos"),
                   keep_cells: bool = False, known_only: bool = False) -> str:
    """Merge ``incoming`` newer-wins into the stored table, month by month; returns the table's path.

    With ``known_only``, records that aren't stored yet are left out.  The caller publishes the path.
    """
    spark = store.spark
    path = f"{store.root}/{SILVER}/by_month"
    by_month = store.path(SILVER) == path
    table = months.read(spark, path) if by_month else months.with_month(store.read(SILVER, INSPECTIONS))
    places, rows = months.find(table, incoming)
    arrived = merge_arrivals(rows, incoming, greatest_id(table), arrival_cols=list(arrival_cols))
    if known_only:
        arrived = arrived.where("change is null or change = 'update'")
    arrived = months.with_month(arrived).checkpoint()
    left = months.outdated(places, arrived).checkpoint()
    if keep_cells:
        # kept until the cells are published, so that a run after a stop still knows them
        changed = arrived.where("change is not null").select(months.MONTH).union(left.select(months.MONTH))
        open_months = store.read(OPEN_MONTHS)
        changed = changed if open_months is None else changed.union(open_months)
        store.publish({OPEN_MONTHS: changed.distinct()})
    if by_month:
        months.apply(spark, path, arrived, left)
    else:
        others = table.join(arrived.select("socrata_id"), "socrata_id", "left_anti")
        months.write(others.unionByName(arrived.select(*others.columns)), path, whole=True)
    return path


def run_load(store: TableStore, landed: DataFrame, run_id: int, run_ts: dt.datetime,
             publish_log: bool = True, arrival_cols: tuple[str, ...] = ("file_path", "pos"),
             keep_cells: bool = False) -> DataFrame:
    """One cleaning load of the waiting files of ``landed`` into ``store``; returns the table.

    The first load writes the stored table anew by month; later ones rewrite only the months in
    which a record changed.  The load log is published last, so files whose load stopped on the
    way wait for the next run, which finds their records merged already.

    ``landed`` holds ``file_path, body`` and any extra arrival columns named first in
    ``arrival_cols``.  With ``publish_log=False`` the merged table is published but the files
    are not logged, the state a stop between the two steps leaves behind.  ``keep_cells`` keeps
    the outcome cells of :func:`seed_cells` current: those of the changed months are counted again.
    """
    spark = store.spark
    log = store.read(LOG, PROCESSED_FILES)
    waiting = waiting_files(landed, log)
    if waiting.limit(1).count() == 0:
        # nothing waiting: a re-run or a re-delivered micro-batch changes nothing
        return store.read(SILVER, INSPECTIONS)
    extra_cols = [c for c in arrival_cols if c not in ("file_path", "pos")]
    annotated = annotated_elements(waiting.select("file_path", "body", *extra_cols))
    cleaned = accepted_records(annotated, keep=extra_cols)
    write_quarantine(rejects(annotated, waiting), f"{store.root}/quarantine/run={run_id}")

    path = merge_by_month(store, cleaned, arrival_cols, keep_cells=keep_cells)
    tables = {"load_metrics": file_metrics(annotated, waiting)}
    if keep_cells:
        recount = months.months_in(store.read(OPEN_MONTHS))
        kept = store.read(CELLS).where(~F.col(months.MONTH).isin(recount))
        tables[CELLS] = kept.unionByName(
            gold.outcome_cells(months.within(months.read(spark, path), recount), months.MONTH))
        tables[OPEN_MONTHS] = store.read(OPEN_MONTHS).limit(0)
    if publish_log:
        new_log = waiting.select("file_path", ntz_literal(run_ts).alias("processed_at"),
                                 F.lit(run_id).cast("long").alias("run_id"))
        tables[LOG] = log.unionByName(new_log) if log is not None else new_log
    store.publish(tables, {SILVER: path})
    return store.read(SILVER, INSPECTIONS)


def seed_cells(store: TableStore) -> None:
    """Count the outcome cells of the stored table, by month of creation, for loads to keep current."""
    store.publish({CELLS: gold.outcome_cells(months.with_month(store.read(SILVER, INSPECTIONS)), months.MONTH)})


def loaded_table(store: TableStore) -> DataFrame:
    """The cleaned table, provided that the load which wrote it last came to its end.

    A load that ends publishes the table together with its log.  A table published alone was left
    by a load that stopped, and no summary may be built from it.
    """
    if LOG not in store.published_with(SILVER):
        raise RuntimeError(f"no finished cleaning load in {store.root}")
    return store.read(SILVER, INSPECTIONS)


def load_bronze_to_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily cleaning load of the waiting landed files into the cleaned table."""
    store = seeded_store(spark, data_dir, "silver-load")
    landed = read_table(spark, data_dir, "landed_files")
    return run_load(store, landed, run_id=1, run_ts=dt.datetime(2027, 1, 10))


def silver_restart_after_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """A load stopped after publishing the merge of the first half of the waiting files but
    before logging them, then re-run in full: same table as one clean load."""
    store = seeded_store(spark, data_dir, "silver-restart")
    landed = read_table(spark, data_dir, "landed_files")
    waiting = waiting_files(landed, store.read(LOG, PROCESSED_FILES)).select("file_path")
    n = waiting.count()
    first_half = waiting.orderBy("file_path").limit(n // 2)
    run_load(store, landed.join(first_half, "file_path", "left_semi"), run_id=1,
             run_ts=dt.datetime(2027, 1, 10), publish_log=False)
    out = run_load(store, landed, run_id=2, run_ts=dt.datetime(2027, 1, 10, 0, 5))
    return out.select(*CLEAN_COLUMNS)


def _all_cleaned(spark: SparkSession, data_dir: str) -> DataFrame:
    landed = read_table(spark, data_dir, "landed_files").select("file_path", "body")
    return clean(annotate(scan_elements(landed, keep_malformed=False)).where("accepted"))


def upsert_if_newer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every accepted landed record merged newer-wins onto the cleaned table, with the
    winning arrival (null when the stored row stays)."""
    merged = merge_newer_wins(read_table(spark, data_dir, SILVER), _all_cleaned(spark, data_dir))
    return merged.select("socrata_id", "updated_at", "result", "borough", "zip_code", "from_file", "from_pos")


def surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids after a load: stored keys keep theirs, new keys numbered by first arrival."""
    stored = read_table(spark, data_dir, SILVER)
    landed = waiting_files(read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, LOG))
    cleaned = clean(annotate(scan_elements(landed.select("file_path", "body"), keep_malformed=False)).where("accepted"))
    merged = merge_into_table(stored, cleaned)
    return merged.select("socrata_id", "id", (F.col("change") == "insert").alias("is_new")).withColumn(
        "is_new", F.coalesce("is_new", F.lit(False)))


def silver_change_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys the next load inserts or replaces, with old and new values."""
    stored = read_table(spark, data_dir, SILVER)
    landed = waiting_files(read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, LOG))
    cleaned = clean(annotate(scan_elements(landed.select("file_path", "body"), keep_malformed=False)).where("accepted"))
    merged = merge_newer_wins(stored, cleaned).where(F.col("change").isNotNull())
    return merged.select(
        "socrata_id", "change",
        F.col("old.updated_at").alias("old_updated_at"), F.col("updated_at").alias("new_updated_at"),
        F.col("old.result").alias("old_result"), F.col("result").alias("new_result"),
        F.col("old.borough").alias("old_borough"), F.col("borough").alias("new_borough"),
        F.col("old.zip_code").alias("old_zip_code"), F.col("zip_code").alias("new_zip_code"))


def rebuild_silver_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill: the cleaned table rebuilt from every landed file, from an empty start.

    Written as a new table version (the stored table is not touched), with rejects
    quarantined per source file.
    """
    store = TableStore(spark, work_dir(spark, "silver-rebuild"))
    landed = read_table(spark, data_dir, "landed_files").select("file_path", "body")
    annotated = annotated_elements(landed)
    merged = merge_into_table(None, accepted_records(annotated))
    write_quarantine(rejects(annotated, landed), f"{store.root}/quarantine/run=1")
    store.publish({SILVER: merged.select(*INSPECTIONS.fieldNames())})
    return store.read(SILVER, INSPECTIONS).select(*CLEAN_COLUMNS)


def duplicate_version_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys arriving in two or more versions (stored row plus landed records)."""
    cleaned = _all_cleaned(spark, data_dir).select("socrata_id", "updated_at", F.lit(False).alias("is_stored"))
    stored = (read_table(spark, data_dir, SILVER).select("socrata_id", "updated_at")
              .join(cleaned.select("socrata_id").distinct(), "socrata_id", "left_semi")
              .withColumn("is_stored", F.lit(True)))
    v = cleaned.unionByName(stored)
    per_ts = v.groupBy("socrata_id", "updated_at").agg(F.count(F.lit(1)).alias("c"),
                                                       F.max("is_stored").alias("s"))
    per_key = per_ts.groupBy("socrata_id").agg(
        F.sum("c").alias("versions"),
        F.sum(F.when(F.col("updated_at").isNull(), F.col("c")).otherwise(0)).alias("null_updated"),
        F.max("updated_at").alias("max_updated_at"),
        F.max_by("c", F.col("updated_at")).alias("c_at_max"),
        F.max("s").alias("stored"))
    return per_key.where(F.col("versions") >= 2).select(
        "socrata_id", F.col("versions").cast("long"), F.col("null_updated").cast("long"), "max_updated_at",
        (F.col("max_updated_at").isNotNull() & (F.col("c_at_max") >= 2)).alias("tied_at_max"), "stored")


def frozen_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows frozen by a null update time that newer landed versions fail to replace."""
    frozen = read_table(spark, data_dir, SILVER).where(F.col("updated_at").isNull()).select("socrata_id")
    tries = _all_cleaned(spark, data_dir).where(F.col("updated_at").isNotNull()).select("socrata_id", "updated_at")
    return (frozen.join(tries, "socrata_id")
            .groupBy("socrata_id").agg(F.count(F.lit(1)).alias("attempts"),
                                       F.max("updated_at").alias("latest_attempt")))


def apply_files_in_arrival_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """The load as the original loader ran it: files one at a time in path order, records
    in position order, each applied to the table as it stands.

    Keys are independent, so each key's arrivals are walked in order by a window that knows the
    first version and the newest one so far.  That tells which arrivals were applied; the last
    of them is the key's row.  Stored rows that nothing arrives for pass through unchanged.
    """
    checkpoint_root(spark)
    stored = read_table(spark, data_dir, SILVER).select(*SILVER_FIELDS)
    landed = waiting_files(read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, LOG))
    arrivals = clean(annotate(scan_elements(landed.select("file_path", "body"), keep_malformed=False))
                     .where("accepted")).checkpoint()
    keys = arrivals.select("socrata_id").distinct()
    # the stored row arrived before all files: a null path is first in order
    versions = stored.join(keys, "socrata_id", "left_semi").unionByName(arrivals, allowMissingColumns=True)
    arrival = Window.partitionBy("socrata_id").orderBy(F.asc_nulls_first("file_path"), "pos")
    before = arrival.rowsBetween(Window.unboundedPreceding, -1)
    newer = F.first("updated_at").over(before).isNotNull() & (F.col("updated_at") > F.max("updated_at").over(before))
    place = F.row_number().over(arrival)
    applied = versions.withColumns({"place": place, "newer": newer}).where("place = 1 or newer")
    folded = applied.groupBy("socrata_id").agg(F.max_by(F.struct(*SILVER_FIELDS), "place").alias("row"))
    return stored.join(keys, "socrata_id", "left_anti").unionByName(folded.select("row.*"))


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict for every landed element, naming each failing field."""
    from burrow.operators.validate import validate_records as v
    return v(read_table(spark, data_dir, "landed_files"))


def clean_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted landed records as the thirteen typed, cleaned silver fields."""
    landed = read_table(spark, data_dir, "landed_files").select("file_path", "body")
    return clean(annotate(scan_elements(landed, keep_malformed=False)).where("accepted"))


def quarantine_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected elements and malformed bodies with the reason, written per source file."""
    landed = read_table(spark, data_dir, "landed_files").select("file_path", "body")
    root = work_dir(spark, "quarantine")
    rej = rejects(annotated_elements(landed), landed)
    write_quarantine(rej, root)
    return read_quarantine(spark, root).select("source_file", "pos", F.col("_error_type").alias("error_type"),
                                               "error_fields")


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per waiting file: accepted and rejected counts, and whether it is unreadable."""
    landed = waiting_files(read_table(spark, data_dir, "landed_files"), read_table(spark, data_dir, LOG))
    landed = landed.select("file_path", "body")
    return file_metrics(annotated_elements(landed), landed)
