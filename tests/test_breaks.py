"""Breaks in fail rates against every possible cut, and planted ones."""

import itertools
import math
import random

import numpy as np

from burrow.operators.breaks import segment_starts
from burrow.plans import models
from burrow.sources.tables import read_table


def best_cut(total, failed):
    def cost(a, b):
        n, k = sum(total[a:b]), sum(failed[a:b])
        return -sum(x * math.log(x / n) for x in (k, n - k) if x)

    size, cuts = len(total), []
    for count in range(size):
        for inner in itertools.combinations(range(1, size), count):
            edges = [0, *inner, size]
            cuts.append((sum(cost(a, b) for a, b in zip(edges, edges[1:])) + count * math.log(sum(total)), count, edges[:-1]))
    least = min(c[0] for c in cuts)
    return min((count, starts) for value, count, starts in cuts if value <= least + 1e-6)[1]


def test_short_series_equal_the_best_of_all_cuts():
    r = random.Random(4)
    for _ in range(200):
        size = r.randint(1, 9)
        total = [r.choice([1, 2, 5, 40]) for _ in range(size)]
        failed = [r.choice([0, n, r.randint(0, n)]) for n in total]
        assert segment_starts(np.array(total), np.array(failed)) == best_cut(total, failed), (total, failed)


def test_planted_breaks_are_found():
    rng = np.random.default_rng(2)
    rate = np.repeat([0.1, 0.5, 0.2], [40, 30, 50])
    starts = segment_starts(np.full(120, 200), rng.binomial(200, rate))
    assert len(starts) == 3 and abs(starts[1] - 40) <= 1 and abs(starts[2] - 70) <= 1


def test_segments_cover_every_dated_inspection(spark, small_dir):
    rows = models.fail_rate_breaks(spark, small_dir).collect()
    known = read_table(spark, small_dir, "inspections").select("zip_code", "borough", "inspection_date").dropna()
    assert sum(r.total_inspections for r in rows) == known.count()
    last = {}
    for r in sorted(rows, key=lambda r: (r.zip_code, r.borough, r.segment_no)):
        before = last.get((r.zip_code, r.borough))
        assert r.segment_no == (before[0] + 1 if before else 1) and (not before or r.first_month > before[1])
        last[r.zip_code, r.borough] = r.segment_no, r.last_month
