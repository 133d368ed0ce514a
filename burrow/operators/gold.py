"""Gold aggregates: borough summary, monthly trends and zip-code hotspots.

Each is one hash aggregation with conditional counts (partial aggregation on the map side,
one exchange on the grouping keys), followed by exact rates.  Group counts are bounded by
the key domains (boroughs, months, zip codes), not by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burrow.functions.outcomes import class_count, infestation_score, percent_rate

_CLASSES = ("passed", "failed", "treated", "monitoring")
_RATE_NAMES = {"passed": "pass_rate", "failed": "fail_rate", "treated": "treated_rate",
               "monitoring": "monitoring_rate"}


def outcome_counts(result: Column | None = None) -> list[Column]:
    """Aggregates: total rows and the four class counts."""
    result = F.col("result") if result is None else result
    return [F.count(F.lit(1)).alias("total_inspections")] + [
        class_count(result, name).alias(name) for name in _CLASSES
    ]


def with_rates(counts: DataFrame, classes=_CLASSES) -> DataFrame:
    """Add ``<class>_rate`` columns to a frame of class counts."""
    return counts.withColumns({
        _RATE_NAMES[c]: percent_rate(F.col(c), F.col("total_inspections")) for c in classes
    })


OUTCOME_COLUMNS = ["total_inspections", "passed", "pass_rate", "failed", "fail_rate", "treated",
                   "treated_rate", "monitoring", "monitoring_rate"]


def borough_summary(silver: DataFrame) -> DataFrame:
    """Per non-null borough: totals, class counts and rates, and the latest inspection date."""
    return _borough_rows(silver, outcome_counts())


def _borough_rows(rows: DataFrame, counts: list[Column]) -> DataFrame:
    agg = (rows.where(F.col("borough").isNotNull())
           .groupBy("borough")
           .agg(*counts, F.max("inspection_date").alias("last_inspection_date")))
    return with_rates(agg).select("borough", *OUTCOME_COLUMNS, "last_inspection_date")


def monthly_trends(silver: DataFrame, ordered: bool = True) -> DataFrame:
    """Per calendar year, month and borough; a null date forms one group per borough.

    Ordered newest month first (nulls first), then borough by code point.
    """
    out = _monthly_rows(silver, outcome_counts())
    if ordered:
        out = out.orderBy(F.desc_nulls_first("year"), F.desc_nulls_first("month"),
                          F.asc("borough"))
    return out


def _monthly_rows(rows: DataFrame, counts: list[Column]) -> DataFrame:
    d = F.col("inspection_date")
    agg = (rows.where(F.col("borough").isNotNull())
           .groupBy(F.year(d).alias("year"), F.month(d).alias("month"), F.col("borough"))
           .agg(*counts))
    return with_rates(agg).select("year", "month", "borough", *OUTCOME_COLUMNS)


def zipcode_hotspots(silver: DataFrame) -> DataFrame:
    """Per (zip code, borough), both non-null: failed and treated counts, rates and score."""
    return _hotspot_rows(silver, outcome_counts())


def _hotspot_rows(rows: DataFrame, counts: list[Column]) -> DataFrame:
    agg = (rows.where(F.col("zip_code").isNotNull() & F.col("borough").isNotNull())
           .groupBy("zip_code", "borough").agg(*counts))
    return agg.select(
        "zip_code", "borough", "total_inspections", "failed",
        percent_rate(F.col("failed"), F.col("total_inspections")).alias("fail_rate"),
        "treated",
        percent_rate(F.col("treated"), F.col("total_inspections")).alias("treated_rate"),
        infestation_score(F.col("treated"), F.col("failed"), F.col("total_inspections"))
        .alias("infestation_score"),
    )


def outcome_cells(silver: DataFrame, *keys: str) -> DataFrame:
    """Outcome counts per borough, zip code and month of inspection (and ``keys``), with the latest date.

    Every summary can be added up from these cells, also from cells counted at different times.
    """
    d = F.col("inspection_date")
    return (silver.where(F.col("borough").isNotNull())
            .groupBy(*keys, "borough", "zip_code", F.trunc(d, "month").alias("month"))
            .agg(*outcome_counts(), F.max(d).alias("inspection_date")))


def all_summaries(silver: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Borough summary, monthly trends (unordered) and hotspots from one scan of ``silver``."""
    return summaries_of(outcome_cells(silver).checkpoint())


def summaries_of(cells: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Borough summary, monthly trends (unordered) and hotspots added up from outcome cells."""
    sums = [F.sum(c).alias(c) for c in ("total_inspections", *_CLASSES)]
    return _borough_rows(cells, sums), _monthly_rows(cells, sums), _hotspot_rows(cells, sums)


def class_counts_by(silver: DataFrame, *keys: str) -> DataFrame:
    """Total and class counts in one pass under any grouping key (null keys form a group)."""
    agg = silver.groupBy(*keys).agg(*outcome_counts())
    return agg.select(*keys, F.col("total_inspections").alias("total"), *_CLASSES)


def classify_results(silver: DataFrame) -> DataFrame:
    from burrow.functions.outcomes import result_class
    return silver.select("socrata_id", result_class(F.col("result")).alias("result_class"))
