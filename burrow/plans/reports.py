"""Read-only reports over the cleaned table and the landed files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from burrow.functions.outcomes import BOROUGHS, percent_rate
from burrow.operators import gold
from burrow.operators.landed_schema import fields_by_day, schema_changes
from burrow.operators.validate import annotate
from burrow.schemas import INSPECTIONS
from burrow.session import checkpoint_root
from burrow.sources import landed as L
from burrow.sources.tables import read_table

QUANTILES = [0.5, 0.9, 0.99]


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inspections")


def classify_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each inspection's outcome class from its exact result label."""
    return gold.classify_results(_silver(spark, data_dir))


def class_counts_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome-class counts per neighbourhood code (nta), one pass."""
    return gold.class_counts_by(_silver(spark, data_dir), "nta")


def borough_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-null borough values outside the five accepted names, with row counts."""
    s = _silver(spark, data_dir)
    return (s.where(F.col("borough").isNotNull() & ~F.col("borough").isin(*BOROUGHS))
            .groupBy("borough").agg(F.count(F.lit(1)).alias("rows")))


def zip_borough_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zip codes seen under two or more boroughs.

    Pre-aggregated to (zip, borough) counts first, so a hot zip code is combined map-side;
    the distinct-borough list per zip code is bounded by the number of boroughs.
    """
    s = _silver(spark, data_dir).where(F.col("zip_code").isNotNull() & F.col("borough").isNotNull())
    pairs = s.groupBy("zip_code", "borough").agg(F.count(F.lit(1)).alias("n"))
    per_zip = pairs.groupBy("zip_code").agg(F.array_sort(F.collect_list("borough")).alias("boroughs"),
                                            F.sum("n").alias("rows"))
    return per_zip.where(F.size("boroughs") >= 2).select("zip_code", "boroughs", F.col("rows").cast("long"))


def approx_distinct_zips_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an approximate distinct zip-code count (HyperLogLog++, 1% error) per borough."""
    s = _silver(spark, data_dir).where(F.col("borough").isNotNull())
    return s.groupBy("borough").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("zip_code", 0.01).cast("double").alias("approx_zip_codes"))


def hotspot_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles (0.5, 0.9, 0.99) of the infestation score across hotspots."""
    hs = gold.zipcode_hotspots(_silver(spark, data_dir))
    q = hs.agg(F.percentile_approx(F.col("infestation_score").cast("double"), QUANTILES, 10000).alias("s"))
    return q.select(F.posexplode("s").alias("i", "score")).select(
        F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("i") + 1).alias("q"),
        F.col("score").cast("double"))


def silver_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count of every column of the cleaned table, in one pass."""
    s = _silver(spark, data_dir)
    cols = INSPECTIONS.fieldNames()
    agg = s.agg(F.count(F.lit(1)).alias("__total"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    return agg.unpivot(["__total"], cols, "column_name", "nulls").select(
        "column_name", F.col("nulls").cast("long"), F.col("__total").alias("total_rows"))


def read_silver_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned table under its declared fourteen-column schema."""
    return _silver(spark, data_dir).select(*INSPECTIONS.fieldNames())


def process_files_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files not yet in the load log (exact path match)."""
    lf = read_table(spark, data_dir, "landed_files").select("file_path", "landed_at")
    done = read_table(spark, data_dir, "processed_files").select("file_path")
    return lf.join(done, "file_path", "left_anti")


def scan_json_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every landed body's elements with file, position, JSON kind and record id."""
    return L.scan_json_batches(read_table(spark, data_dir, "landed_files"))


def landed_field_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level keys of landed records by JSON kind, with counts."""
    return L.field_inventory(read_table(spark, data_dir, "landed_files"))


def landed_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields of landed records that appeared, vanished or changed type since the landing day before."""
    checkpoint_root(spark)
    return schema_changes(fields_by_day(read_table(spark, data_dir, "landed_files")).checkpoint())


def bronze_partition_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, records, malformed files and off-day records per bronze date partition."""
    lf = read_table(spark, data_dir, "landed_files").select("file_path", "body")
    part = lambda k: F.regexp_extract(F.col("file_path"), rf"(?:^|/){k}=([^/]*)", 1)
    files = lf.select("file_path", part("year").alias("year"), part("month").alias("month"),
                      part("day").alias("day"))
    el = L.scan_elements(lf, keep_malformed=True)
    created = L.jsonv.as_string(L.jsonv.field(F.col("element"), ":created_at"))
    per_file = el.groupBy("file_path").agg(
        F.count_if(F.col("element_type") == "object").alias("objects"),
        F.max(F.col("element_type") == "malformed").alias("malformed"),
    )
    # off-day needs the partition date, so count it per element after joining the file's date
    el_dates = el.where(F.col("element_type") == "object").select(
        "file_path", F.substring(created, 1, 10).alias("cday"))
    off = (el_dates.join(files, "file_path")
           .where(F.col("cday").isNotNull() & (F.col("cday") != F.concat_ws("-", "year", "month", "day")))
           .groupBy("file_path").agg(F.count(F.lit(1)).alias("off_day")))
    j = files.join(per_file.select("file_path", "objects", "malformed"), "file_path", "left").join(off, "file_path", "left")
    return j.groupBy("year", "month", "day").agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("objects"), F.lit(0)).cast("long").alias("objects"),
        F.count_if(F.coalesce(F.col("malformed"), F.lit(False))).alias("malformed_files"),
        F.coalesce(F.sum("off_day"), F.lit(0)).cast("long").alias("off_day"))


def reject_reasons_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per failing field: rejected records listing it and distinct files among them."""
    judged = annotate(L.scan_elements(read_table(spark, data_dir, "landed_files").select("file_path", "body")))
    fields = F.when(F.col("element_type") == "malformed", F.array(F.lit("file"))).otherwise(F.col("error_fields"))
    return (judged.select("file_path", F.explode(fields).alias("field"))
            .groupBy("field").agg(F.count(F.lit(1)).alias("rejected"),
                                  F.count_distinct("file_path").alias("files")))


def approval_delay_by_borough(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from inspection to approval per borough: rows with both dates, mean, median and
    90th percentile, and rows approved before the inspection date.

    The quantiles are approximate (a bounded sketch per group, rank error at most 1/10,000
    of the group), since one borough may hold a third of all rows.
    """
    s = _silver(spark, data_dir).where(F.col("borough").isNotNull() & F.col("inspection_date").isNotNull()
                                       & F.col("approved_date").isNotNull())
    secs = F.timestamp_diff("SECOND", F.col("inspection_date"), F.col("approved_date"))
    d = s.select("borough", (secs / F.lit(86400.0)).alias("days"))
    return d.groupBy("borough").agg(
        F.count(F.lit(1)).alias("approved_rows"),
        F.avg("days").alias("mean_days"),
        F.percentile_approx("days", 0.5, 10000).alias("median_days"),
        F.percentile_approx("days", 0.9, 10000).alias("p90_days"),
        F.count_if(F.col("days") < 0).alias("approved_before_inspection"))


def borough_month_yoy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail rate of each dated (borough, year, month) against the same month a year before.

    The window runs per (borough, calendar month) over the monthly trend rows -- at most one
    row per year -- so it never gathers fact rows.
    """
    m = (gold.monthly_trends(_silver(spark, data_dir), ordered=False)
         .where(F.col("year").isNotNull())
         .select("borough", "year", "month", "total_inspections",
                 (F.col("failed") * 100.0 / F.col("total_inspections")).alias("fail_pct")))
    w = Window.partitionBy("borough", "month").orderBy("year")
    prev_year, prev_pct = F.lag("year").over(w), F.lag("fail_pct").over(w)
    return m.select(
        "borough", "year", "month", "total_inspections", "fail_pct",
        F.when(prev_year == F.col("year") - 1, prev_pct).alias("fail_pct_year_before"),
        F.when(prev_year == F.col("year") - 1, F.col("fail_pct") - prev_pct).alias("change_pct_points"))


def quarantine_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected records per landing day and failing field, with their share of the day's records.

    A source that changes a field shows as a jump on one day.  Bodies are parsed once and
    reduced to counts per day and set of failing fields; all else works on those counts.
    """
    landed = read_table(spark, data_dir, "landed_files").select(
        "file_path", "body", F.to_date("landed_at").alias("landed_on"))
    judged = annotate(L.scan_elements(landed)).select(
        "landed_on", F.when(F.col("element_type") == "malformed", F.array(F.lit("file")))
        .otherwise(F.col("error_fields")).alias("fields"))
    sets = judged.groupBy("landed_on", "fields").agg(F.count(F.lit(1)).alias("n"))
    return (sets.withColumn("landed", F.sum("n").over(Window.partitionBy("landed_on")))
            .select("landed_on", "landed", "n", F.explode("fields").alias("field"))
            .groupBy("landed_on", "field")
            .agg(F.sum("n").alias("rejected"), F.first("landed").alias("landed"))
            .select("landed_on", "field", "rejected", "landed",
                    percent_rate(F.col("rejected"), F.col("landed")).alias("rejected_pct")))


def _ranked(rows: DataFrame, value: Column, name: str) -> DataFrame:
    """Add 1 plus the number of rows with a greater ``value``.

    Equal values are counted before they are put in order, so the one ordered task reads a row
    per distinct value, not per row.
    """
    rows = rows.withColumn("__value", value)
    counts = rows.groupBy("__value").agg(F.count(F.lit(1)).alias("n"))
    above = Window.orderBy(F.desc("__value")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("__value", (F.coalesce(F.sum("n").over(above), F.lit(0)) + 1).alias(name))
    return rows.join(ranks, "__value").drop("__value")


def hotspot_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each zip-borough pair moved in the ranking by infestation score since the last
    refresh; ``moved`` is positive for a pair that climbed towards the top."""
    checkpoint_root(spark)
    pair = ["zip_code", "borough"]
    old = (read_table(spark, data_dir, "gold_hotspots_prior").groupBy(*pair)
           .agg(F.max_by("infestation_score", "id").alias("old_score")).where("old_score is not null"))
    new = (gold.zipcode_hotspots(_silver(spark, data_dir))
           .select(*pair, F.col("infestation_score").alias("new_score")).where("new_score is not null")
           .checkpoint())
    both = (_ranked(old, F.col("old_score"), "old_rank").join(_ranked(new, F.col("new_score"), "new_rank"), pair)
            .withColumn("moved", F.col("old_rank") - F.col("new_rank")).checkpoint())
    return _ranked(both, F.abs("moved"), "move_rank").select(
        *pair, "old_rank", "new_rank", "old_score", "new_score", "moved", "move_rank")


HOTSPOT_RANK_CHANGES_SQL = """
WITH old AS (
  SELECT zip_code, borough, infestation_score AS old_score,
         rank() OVER (ORDER BY infestation_score DESC) AS old_rank
  FROM (SELECT * FROM gold_hotspots_prior
        QUALIFY row_number() OVER (PARTITION BY zip_code, borough ORDER BY id DESC) = 1)
  WHERE infestation_score IS NOT NULL),
new AS (
  SELECT *, rank() OVER (ORDER BY new_score DESC) AS new_rank
  FROM (SELECT zip_code, borough,
               round(100 * sum(CASE WHEN result IN ('Failed for Rat Act', 'Failed for Other R') THEN 2
                                    WHEN result IN ('Bait applied', 'Stoppage done', 'Cleanup done') THEN 1
                                    ELSE 0 END) / count(*), 2)::DECIMAL(5, 2) AS new_score
        FROM inspections WHERE zip_code IS NOT NULL AND borough IS NOT NULL GROUP BY ALL))
SELECT zip_code, borough, old_rank, new_rank, old_score, new_score, old_rank - new_rank AS moved,
       rank() OVER (ORDER BY abs(old_rank - new_rank) DESC) AS move_rank
FROM old JOIN new USING (zip_code, borough)
"""
