"""Gold jobs: the three summaries, their upserts, full rebuild, checks and change reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from burrow.operators import gold, quality
from burrow.operators.upsert import upsert, upsert_report
from burrow.plans import silver
from burrow.schemas import BOROUGH_SUMMARY, HOTSPOTS, MONTHLY_TRENDS, conform
from burrow.session import checkpoint_root, work_dir
from burrow.sources.store import TableStore
from burrow.sources.tables import read_table

RUN_TS = dt.datetime(2027, 1, 10)
BOROUGH_TABLE, MONTHLY_TABLE, HOTSPOT_TABLE = (
    "borough_rodent_summary", "monthly_inspection_trends", "zipcode_hotspots")
MONTHLY_KEYS = ["inspection_year", "inspection_month", "borough"]


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inspections")


def _write_and_read(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    store = TableStore(spark, work_dir(spark, name))
    store.publish({name: df})
    return store.read(name)


def gold_borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: per borough totals, class counts, rates and latest date, written as the
    borough summary table."""
    return _write_and_read(spark, BOROUGH_TABLE, gold.borough_summary(_silver(spark, data_dir)))


def gold_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trends, newest month first, written as the monthly trend table."""
    t = _write_and_read(spark, MONTHLY_TABLE, gold.monthly_trends(_silver(spark, data_dir), ordered=False))
    return t.orderBy(F.desc_nulls_first("year"), F.desc_nulls_first("month"), F.asc("borough"))


def gold_zipcode_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotspots per zip code and borough, written as the hotspot table."""
    return _write_and_read(spark, HOTSPOT_TABLE, gold.zipcode_hotspots(_silver(spark, data_dir)))


def monthly_for_storage(trends: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split monthly trends into rows to store (renamed keys) and dateless groups set aside."""
    checkpoint_root(trends.sparkSession)
    renamed = trends.checkpoint().withColumnRenamed("year", "inspection_year").withColumnRenamed("month", "inspection_month")
    dateless = F.col("inspection_year").isNull() | F.col("inspection_month").isNull()
    return renamed.where(~dateless), renamed.where(dateless)


def upsert_borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borough summary upserted onto the stored one; vanished boroughs are kept."""
    new = gold.borough_summary(_silver(spark, data_dir))
    out = upsert(read_table(spark, data_dir, "gold_borough_prior"), new, ["borough"], RUN_TS)
    return _write_and_read(spark, BOROUGH_TABLE, out.drop("__status"))


def upsert_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly trends upserted on (year, month, borough); dateless groups quarantined."""
    new, aside = monthly_for_storage(gold.monthly_trends(_silver(spark, data_dir), ordered=False))
    store = TableStore(spark, work_dir(spark, MONTHLY_TABLE))
    out = upsert(read_table(spark, data_dir, "gold_monthly_prior"), new, MONTHLY_KEYS, RUN_TS).drop("__status")
    store.publish({MONTHLY_TABLE: out, f"{MONTHLY_TABLE}_set_aside": aside})
    return store.read(MONTHLY_TABLE)


def upsert_zipcode_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotspots upserted on (zip code, borough); vanished pairs are kept."""
    new = gold.zipcode_hotspots(_silver(spark, data_dir))
    out = upsert(read_table(spark, data_dir, "gold_hotspots_prior"), new, ["zip_code", "borough"], RUN_TS)
    return _write_and_read(spark, HOTSPOT_TABLE, out.drop("__status"))


def refresh_gold_upsert(spark: SparkSession, priors: dict[str, DataFrame],
                        store: TableStore, run_ts: dt.datetime) -> DataFrame:
    """Upsert all three summaries from the store's cleaned table and publish them in one commit.

    Refuses to run when the last cleaning load didn't finish.  Returns the per-table report
    (inserted, updated, kept, rows_after, set_aside).
    """
    boroughs, trends, hotspots = gold.all_summaries(silver.loaded_table(store))
    monthly, aside = monthly_for_storage(trends)
    b = upsert(priors[BOROUGH_TABLE], boroughs, ["borough"], run_ts)
    m = upsert(priors[MONTHLY_TABLE], monthly, MONTHLY_KEYS, run_ts)
    h = upsert(priors[HOTSPOT_TABLE], hotspots, ["zip_code", "borough"], run_ts)
    staged = store.publish({BOROUGH_TABLE: b, MONTHLY_TABLE: m, HOTSPOT_TABLE: h,
                            f"{MONTHLY_TABLE}_set_aside": aside})
    read = lambda n: spark.read.parquet(staged[n])
    n_aside = spark.read.parquet(staged[f"{MONTHLY_TABLE}_set_aside"]).count()
    return (upsert_report(BOROUGH_TABLE, read(BOROUGH_TABLE))
            .unionByName(upsert_report(MONTHLY_TABLE, read(MONTHLY_TABLE), n_aside))
            .unionByName(upsert_report(HOTSPOT_TABLE, read(HOTSPOT_TABLE))))


def gold_upsert_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold run: three upserts from one snapshot, published together, with a report."""
    priors = {BOROUGH_TABLE: read_table(spark, data_dir, "gold_borough_prior"),
              MONTHLY_TABLE: read_table(spark, data_dir, "gold_monthly_prior"),
              HOTSPOT_TABLE: read_table(spark, data_dir, "gold_hotspots_prior")}
    return refresh_gold_upsert(spark, priors, silver.seeded_store(spark, data_dir, "gold-upsert"), RUN_TS)


def rebuild_gold(table: DataFrame, store: TableStore) -> dict[str, str]:
    """Full rebuild of the three summaries (vanished groups disappear), one commit."""
    boroughs, trends, hotspots = gold.all_summaries(table)
    return store.publish({BOROUGH_TABLE: conform(boroughs, BOROUGH_SUMMARY),
                          MONTHLY_TABLE: conform(trends, MONTHLY_TRENDS),
                          HOTSPOT_TABLE: conform(hotspots, HOTSPOTS)})


def check_gold(spark: SparkSession, staged: dict[str, str]) -> DataFrame:
    """The 33 shape checks over the stored summary tables."""
    r = lambda n: spark.read.parquet(staged[n])
    return quality.gold_checks(r(BOROUGH_TABLE), r(MONTHLY_TABLE), r(HOTSPOT_TABLE),
                               (BOROUGH_TABLE, MONTHLY_TABLE, HOTSPOT_TABLE), ("year", "month"))


def gold_full_rebuild_and_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the three summaries in full, then report the 33 checks (no roll back)."""
    store = TableStore(spark, work_dir(spark, "gold-rebuild"))
    return check_gold(spark, rebuild_gold(_silver(spark, data_dir), store))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 33 checks on the stored summary tables."""
    return quality.gold_checks(
        read_table(spark, data_dir, "gold_borough_prior"), read_table(spark, data_dir, "gold_monthly_prior"),
        read_table(spark, data_dir, "gold_hotspots_prior"),
        ("gold_borough_prior", "gold_monthly_prior", "gold_hotspots_prior"),
        ("inspection_year", "inspection_month"))


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly-trend groups that would break the stored table's key rules.

    The candidate is written as the monthly trend table only when there are none; any
    violation refuses the write and the violating groups are returned.
    """
    cand = gold.monthly_trends(_silver(spark, data_dir), ordered=False)
    violations = quality.key_violations(cand, ["year", "month", "borough"]).select(
        "year", "month", "borough", "violation", "total_inspections")
    if violations.limit(1).count() == 0:
        _write_and_read(spark, MONTHLY_TABLE, cand)
    return violations


def gold_change_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """New, vanished, changed and unchanged hotspot pairs, with old and new scores."""
    old = read_table(spark, data_dir, "gold_hotspots_prior").select(
        "zip_code", "borough", F.struct("total_inspections", "failed", "treated").alias("o"),
        F.col("infestation_score").alias("old_score"), F.lit(True).alias("in_old"))
    new = gold.zipcode_hotspots(_silver(spark, data_dir)).select(
        "zip_code", "borough", F.struct("total_inspections", "failed", "treated").alias("n"),
        F.col("infestation_score").alias("new_score"), F.lit(True).alias("in_new"))
    j = old.join(new, ["zip_code", "borough"], "full_outer")
    status = (F.when(F.col("in_old").isNull(), "new").when(F.col("in_new").isNull(), "vanished")
              .when(F.col("o") == F.col("n"), "same").otherwise("changed"))
    return j.select("zip_code", "borough", status.alias("status"), "old_score", "new_score")


def gold_incremental_borough_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The borough summary kept current by a load, without counting the whole table again.

    The stored outcome cells are those a previous run leaves.  The load counts only the months
    in which a record changed and publishes their cells with the table.
    """
    store = silver.seeded_store(spark, data_dir, "gold-incremental")
    silver.seed_cells(store)
    silver.run_load(store, read_table(spark, data_dir, "landed_files"), run_id=1, run_ts=RUN_TS, keep_cells=True)
    return gold.summaries_of(store.read(silver.CELLS))[0]
