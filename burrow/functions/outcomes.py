"""Outcome classes of inspection results and exact percentage rates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Result labels of each outcome class, matched exactly and case-sensitively.  The two
# failure labels really are cut short in the source.
PASSED_LABELS = ["Passed"]
FAILED_LABELS = ["Failed for Rat Act", "Failed for Other R"]
TREATED_LABELS = ["Bait applied", "Stoppage done", "Cleanup done"]
MONITORING_LABELS = ["Monitoring visit", "Rat Activity"]

OUTCOME_CLASSES = {
    "passed": PASSED_LABELS,
    "failed": FAILED_LABELS,
    "treated": TREATED_LABELS,
    "monitoring": MONITORING_LABELS,
}

# The five accepted borough names.
BOROUGHS = ["Bronx", "Brooklyn", "Manhattan", "Queens", "Staten Island"]

# Weights of the infestation score: treated counts once, failed twice.
SCORE_WEIGHTS = {"treated": 1, "failed": 2}


def is_class(result: Column, name: str) -> Column:
    """True when ``result`` carries one of the labels of class ``name`` (null-safe false)."""
    return F.coalesce(result.isin(*OUTCOME_CLASSES[name]), F.lit(False))


def result_class(result: Column) -> Column:
    """The outcome class of a result label, null for other labels and null."""
    expr = None
    for name, labels in OUTCOME_CLASSES.items():
        expr = (F.when if expr is None else expr.when)(result.isin(*labels), F.lit(name))
    return expr


def class_count(result: Column, name: str) -> Column:
    """Aggregate: rows of class ``name``; 0 (never null) for a group without any."""
    return F.count_if(is_class(result, name))


def percent_rate(n: Column, total: Column) -> Column:
    """``n * 100 / total`` rounded to 2 places, halves away from zero, computed exactly.

    Integer arithmetic: round_half_up(10000 n / d) = floor((20000 n + d) / (2 d)); the
    quotient is then scaled by 1/100 as a decimal.  Null when total is 0 or null.
    """
    n = n.cast("long")
    d = total.cast("long")
    a = n * F.lit(20000) + d
    b = d * F.lit(2)
    # exact floor division: a - (a mod b) is a multiple of b
    hundredths = (a - F.pmod(a, b)).cast("decimal(38,0)") / b.cast("decimal(38,0)")
    return F.when(d > 0, (hundredths.cast("decimal(20,0)") / F.lit(100)).cast("decimal(5,2)"))


def infestation_score(treated: Column, failed: Column, total: Column) -> Column:
    """``(treated + 2 failed) * 100 / total`` to 2 places; ranges from 0 to 200."""
    weighted = treated * F.lit(SCORE_WEIGHTS["treated"]) + failed * F.lit(SCORE_WEIGHTS["failed"])
    return percent_rate(weighted, total)
