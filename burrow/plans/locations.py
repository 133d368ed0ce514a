"""Reports on places: repeated visits to a lot, and how long a lot keeps failing.

All inspections of a lot on one day are one visit.  Rows are reduced to visits before anything
is put in order, so a lot with very many inspections costs one row a day at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from burrow.functions.outcomes import is_class
from burrow.operators.nearest import nearest, usable
from burrow.session import work_dir
from burrow.sources.tables import read_table

LOT = ["boro_code", "block", "lot"]
REPEAT_DAYS = 30
#: A sketch has two to this power of counters.
SKETCH_BITS = 14


def visits(inspections: DataFrame, lots: DataFrame) -> DataFrame:
    """One row per lot and day: whether any inspection failed, and whether any passed.

    Inspections without a date, or whose lot isn't fully known, are left out.
    """
    known = lots.select("socrata_id", *LOT).dropna()
    dated = inspections.where("inspection_date is not null").select(
        "socrata_id", F.to_date("inspection_date").alias("day"),
        is_class(F.col("result"), "failed").alias("failed"),
        is_class(F.col("result"), "passed").alias("passed"))
    return (dated.join(known, "socrata_id").groupBy(*LOT, "day")
            .agg(F.max("failed").alias("failed"), F.max("passed").alias("passed")))


def repeat_visits(visited: DataFrame, within_days: int = REPEAT_DAYS) -> DataFrame:
    """Visits whose lot was visited at most ``within_days`` days before."""
    previous = F.lag("day").over(Window.partitionBy(*LOT).orderBy("day"))
    return (visited.withColumn("previous_on", previous)
            .withColumn("days_since", F.date_diff("day", "previous_on"))
            .where(F.col("days_since") <= within_days)
            .select(*LOT, F.col("day").alias("visited_on"), "previous_on", "days_since", "failed"))


def failing_episodes(visited: DataFrame) -> DataFrame:
    """Spans from a lot's first failed visit to its next passed one (null while it still fails).

    A visit with a failed and a passed inspection counts as failed.
    """
    passed = F.col("passed") & ~F.col("failed")
    before = Window.partitionBy(*LOT).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    # visits since the last passed one, up to the next passed one, share a number
    span = F.coalesce(F.count_if(passed).over(before), F.lit(0))
    return (visited.withColumn("span", span).groupBy(*LOT, "span")
            .agg(F.min(F.when(F.col("failed"), F.col("day"))).alias("started_on"),
                 F.max(F.when(passed, F.col("day"))).alias("ended_on"),
                 F.count_if("failed").alias("failed_visits"))
            .where("failed_visits > 0")
            .select(*LOT, "started_on", "ended_on", "failed_visits",
                    F.date_diff("ended_on", "started_on").alias("days_open")))


def treatment_lengths(inspections: DataFrame, lots: DataFrame) -> DataFrame:
    """How long each treatment of a lot lasted: treatment, days, and whether the lot then failed.

    A treatment lasts until the lot's next failed day.  Without one it counts up to the lot's last
    inspection, and without any later inspection it isn't listed.  The same treatment on the same
    day counts once.
    """
    known = lots.select("socrata_id", *LOT).dropna()
    days = (inspections.where("inspection_date is not null")
            .select("socrata_id", F.to_date("inspection_date").alias("day"), "result").join(known, "socrata_id")
            .groupBy(*LOT, "day").agg(
                F.max(is_class(F.col("result"), "failed")).alias("failed"),
                F.collect_set(F.when(is_class(F.col("result"), "treated"), F.col("result"))).alias("treatments")))
    # latest day first, so that each day looks back on those after it
    later = Window.partitionBy(*LOT).orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    failed_on = F.min(F.when(F.col("failed"), F.col("day"))).over(later)
    return (days.withColumns({"failed_on": failed_on, "last_on": F.max("day").over(later)})
            .where("last_on is not null")
            .select(F.explode("treatments").alias("treatment"),
                    F.date_diff(F.coalesce("failed_on", "last_on"), "day").alias("days"),
                    F.col("failed_on").isNotNull().alias("failed")))


def survival(lengths: DataFrame) -> DataFrame:
    """The share of treatments still good after so many days, by the product-limit estimate.

    Lengths are counted before they are put in order, so a window holds a row per length at most.
    """
    counts = lengths.groupBy("treatment", "days").agg(
        F.count("*").alias("ended"), F.count_if("failed").alias("failed"))
    by_kind = Window.partitionBy("treatment")
    at_risk = F.sum("ended").over(by_kind.orderBy(F.desc("days")))
    surviving = F.product(1 - F.col("failed") / F.col("at_risk")).over(by_kind.orderBy("days"))
    return (counts.withColumn("at_risk", at_risk).where("failed > 0")
            .select("treatment", "days", "at_risk", "failed", surviving.alias("surviving")))


def treatment_durability(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each kind of treatment, the share of treated lots that hasn't failed again after so many days."""
    return survival(treatment_lengths(read_table(spark, data_dir, "inspections"),
                                      read_table(spark, data_dir, "inspection_lots")))


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return visits(read_table(spark, data_dir, "inspections"), read_table(spark, data_dir, "inspection_lots"))


def inspection_repeat_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lots inspected again within 30 days, and whether the later visit failed."""
    return repeat_visits(_visits(spark, data_dir))


def infestation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long failing lots stay failing."""
    return failing_episodes(_visits(spark, data_dir))


INSPECTION_REPEAT_VISITS_SQL = """
WITH visit AS (
  SELECT boro_code, block, lot, inspection_date::DATE AS day,
         coalesce(bool_or(result IN ('Failed for Rat Act', 'Failed for Other R')), false) AS failed
  FROM inspections JOIN inspection_lots USING (socrata_id)
  WHERE boro_code IS NOT NULL AND block IS NOT NULL AND lot IS NOT NULL AND inspection_date IS NOT NULL
  GROUP BY ALL)
SELECT v.boro_code, v.block, v.lot, v.day AS visited_on, max(p.day) AS previous_on,
       v.day - max(p.day) AS days_since, v.failed
FROM visit v JOIN visit p ON v.boro_code = p.boro_code AND v.block = p.block AND v.lot = p.lot
  AND v.day - p.day BETWEEN 1 AND 30
GROUP BY v.boro_code, v.block, v.lot, v.day, v.failed
"""


def daily_lots(inspections: DataFrame, lots: DataFrame) -> DataFrame:
    """Per borough and day: the number of inspections, and a sketch of the lots inspected.

    Sketches of different days can be united, so the lots of any period are counted from this
    small table.  The estimate is off by less than 1 % as a rule.
    """
    known = lots.select("socrata_id", *LOT).dropna()
    return (inspections.where("inspection_date is not null")
            .select("socrata_id", F.to_date("inspection_date").alias("day")).join(known, "socrata_id")
            .groupBy("boro_code", "day").agg(F.count("*").alias("inspections"), F.hll_sketch_agg(
                F.xxhash64("block", "lot"), SKETCH_BITS).alias("lots")))


def lots_in_period(daily: DataFrame, *keys: str) -> DataFrame:
    """Inspections and different lots per borough (and ``keys``) over the days in ``daily``."""
    return daily.groupBy("boro_code", *keys).agg(
        F.sum("inspections").alias("inspections"),
        F.hll_sketch_estimate(F.hll_union_agg("lots")).cast("double").alias("lots"))


def lots_by_month(daily: DataFrame, months: int = 12) -> DataFrame:
    """Inspections and different lots of each borough in the ``months`` up to each month."""
    last = daily.agg(F.trunc(F.max("day"), "month")).first()[0]
    own = F.trunc("day", "month")
    served = F.sequence(own, F.least(F.add_months(own, months - 1), F.lit(last).cast("date")), F.expr("interval 1 month"))
    return lots_in_period(daily.withColumn("month", F.explode(served)), "month").select(
        "boro_code", "month", "inspections", "lots")


def lots_inspected_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many different lots each borough had inspected in the twelve months up to each month."""
    path = f"{work_dir(spark, 'daily-lots')}/daily"
    daily_lots(read_table(spark, data_dir, "inspections"), read_table(spark, data_dir, "inspection_lots")).write.parquet(path)
    return lots_by_month(spark.read.parquet(path))


def recovered_zip_codes(inspections: DataFrame) -> DataFrame:
    """Rows without a zip code, with that of the nearest inspection that has one, and its distance."""
    zip_code = F.col("zip_code")
    rows = inspections.select("id", "zip_code", "latitude", "longitude")
    lacking = rows.where(zip_code.isNull() | zip_code.isin("", "00000")).drop("zip_code")
    placed = usable(F.col("latitude"), F.col("longitude"))
    donors = rows.where(zip_code.rlike(r"^[0-9]{5}\z") & (zip_code != "00000") & placed)
    found = nearest(lacking.where(placed), donors, "zip_code")
    return lacking.join(found, ["latitude", "longitude"], "left").select("id", "zip_code", "distance_m")


def recover_zip_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inspections without a zip code get the nearest one, so that hotspots can count them."""
    return recovered_zip_codes(read_table(spark, data_dir, "inspections"))
