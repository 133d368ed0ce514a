"""The history of each inspection: every version the source delivered, not only the newest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from burrow.operators.gold import OUTCOME_COLUMNS, outcome_counts, with_rates
from burrow.operators.validate import annotate, clean
from burrow.plans.silver import SILVER
from burrow.schemas import SILVER_FIELDS
from burrow.session import work_dir
from burrow.sources.landed import scan_elements
from burrow.sources.store import TableStore
from burrow.sources.tables import read_table

HISTORY = "inspection_history"


def version_history(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Versions of each key in the order of their update times, with the time each was valid.

    ``stored`` has id and the cleaned fields, ``arrivals`` the cleaned fields, file_path and pos.
    Rows of a key with equal update times are one version, and the first to arrive gives its
    fields; stored rows arrived before all files.  A missing update time comes first.
    """
    rows = stored.select("id", *SILVER_FIELDS).unionByName(
        arrivals.select(*SILVER_FIELDS, "file_path", "pos"), allowMissingColumns=True)
    # nulls are least, so stored rows, which have no file, come first
    arrival = F.struct("file_path", "pos", "id")
    versions = (rows.groupBy("socrata_id", "updated_at").agg(F.min_by(F.struct(*SILVER_FIELDS), arrival).alias("row"))
                .select("row.*"))
    in_time = Window.partitionBy("socrata_id").orderBy(F.asc_nulls_first("updated_at"))
    following = F.lead("updated_at").over(in_time)
    return versions.select(
        "socrata_id", F.row_number().over(in_time).alias("version_no"), *SILVER_FIELDS[1:],
        following.alias("valid_to"), following.isNull().alias("is_current"))


def inspection_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each inspection, stored or landed, written as a table of its own.

    The history follows the source's update times.  So versions that arrived late, or that the
    cleaned table refused, still have their place.
    """
    landed = read_table(spark, data_dir, "landed_files").select("file_path", "body")
    arrivals = clean(annotate(scan_elements(landed, keep_malformed=False)).where("accepted"))
    store = TableStore(spark, work_dir(spark, HISTORY))
    store.publish({HISTORY: version_history(read_table(spark, data_dir, SILVER), arrivals)})
    return store.read(HISTORY)


def summary_as_of(history: DataFrame) -> DataFrame:
    """The borough summary at the end of each month, over the versions that were valid then.

    Versions are first counted by borough and the months they came and went in.  However many
    versions there are, only these few counts are repeated for the months in between.
    """
    month = lambda t: F.year(t) * 12 + F.month(t) - 1
    low, high = history.agg(F.min(month("updated_at")), F.max(month("updated_at"))).first()
    if low is None:
        low, high = 0, -1  # no version has a time, so there are no months
    # an inspection is known from its creation on; later versions begin with their update
    begins = F.when(F.col("version_no") == 1, F.least("created_at", "updated_at")).otherwise(F.col("updated_at"))
    spans = history.where("borough is not null").withColumns({
        "came": F.greatest(F.coalesce(month(begins), F.lit(low)), F.lit(low)),
        "went": F.least(F.coalesce(month("valid_to"), F.lit(high + 1)), F.lit(high + 1))}).where("came < went")
    counts = spans.groupBy("borough", "came", "went").agg(
        *outcome_counts(), F.max("inspection_date").alias("last_inspection_date"))
    classes = [c for c in counts.columns if c not in ("borough", "came", "went", "last_inspection_date")]
    at_end = counts.withColumn("month", F.explode(F.sequence("came", F.col("went") - 1))).groupBy("month", "borough").agg(
        *[F.sum(c).alias(c) for c in classes], F.max("last_inspection_date").alias("last_inspection_date"))
    month_end = F.last_day(F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)))
    return with_rates(at_end).select(month_end.alias("month_end"), "borough", *OUTCOME_COLUMNS, "last_inspection_date")


def borough_summary_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the borough summary showed at each month's end, to explain figures published earlier."""
    return summary_as_of(inspection_version_history(spark, data_dir))
