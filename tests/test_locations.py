"""Visits, repeats and failing episodes against plain loops; ranking moves against SQL."""

from collections import Counter, defaultdict

from burrow.plans import locations, reports
from burrow.sources.tables import read_table
from tests import brute
from tests.compare import assert_same, duck

FAILED = {"Failed for Rat Act", "Failed for Other R"}


def visits_by_lot(spark, data_dir):
    lots = {r.socrata_id: (r.boro_code, r.block, r.lot)
            for r in read_table(spark, data_dir, "inspection_lots").collect()}
    out = defaultdict(lambda: defaultdict(set))
    for r in read_table(spark, data_dir, "inspections").select("socrata_id", "inspection_date", "result").collect():
        lot = lots.get(r.socrata_id)
        if lot and None not in lot and r.inspection_date:
            out[lot][r.inspection_date.date()].add(r.result)
    return out


def test_repeat_visits(spark, data_dir):
    assert_same(locations.inspection_repeat_visits(spark, data_dir), duck(data_dir),
                locations.INSPECTION_REPEAT_VISITS_SQL)


def test_episodes(spark, data_dir):
    expected = set()
    for lot, days in visits_by_lot(spark, data_dir).items():
        start, failures = None, 0
        for day in sorted(days):
            if days[day] & FAILED:
                start, failures = start or day, failures + 1
            elif "Passed" in days[day] and start:
                expected.add((*lot, start, day, failures, (day - start).days))
                start, failures = None, 0
        if start:
            expected.add((*lot, start, None, failures, None))
    got = [tuple(r) for r in locations.infestation_episodes(spark, data_dir).collect()]
    assert len(got) == len(expected) > 0 and set(got) == expected


def test_rank_changes(spark, data_dir):
    assert_same(reports.hotspot_rank_changes(spark, data_dir), duck(data_dir), reports.HOTSPOT_RANK_CHANGES_SQL)


def test_quarantine_trend(spark, data_dir):
    landed, rejected = defaultdict(int), defaultdict(int)
    for f in read_table(spark, data_dir, "landed_files").collect():
        day, elements = f.landed_at.date(), brute.elements(f.body)
        for fields in [["file"]] if elements is None else [brute.check_element(e)[0] for e in elements]:
            landed[day] += 1
            for field in fields:
                rejected[day, field] += 1
    rows = reports.quarantine_trend(spark, data_dir).collect()
    assert {(r.landed_on, r.field): (r.rejected, r.landed) for r in rows} == {
        k: (n, landed[k[0]]) for k, n in rejected.items()}
    assert all(abs(float(r.rejected_pct) - 100 * r.rejected / r.landed) <= 0.005001 for r in rows)


def test_lots_by_period_are_near_the_exact_number(spark, data_dir):
    lots = {r.socrata_id: r for r in read_table(spark, data_dir, "inspection_lots").dropna(subset=locations.LOT).collect()}
    rows = [(lots[r.socrata_id], r.inspection_date.year * 12 + r.inspection_date.month - 1)
            for r in read_table(spark, data_dir, "inspections").collect() if r.inspection_date and r.socrata_id in lots]
    last, n, exact = max(m for _, m in rows), Counter(), defaultdict(set)
    for lot, month in rows:
        for served in range(month, min(month + 11, last) + 1):
            n[lot.boro_code, served] += 1
            exact[lot.boro_code, served].add((lot.block, lot.lot))
    got = {(r.boro_code, r.month.year * 12 + r.month.month - 1): r
           for r in locations.lots_inspected_by_period(spark, data_dir).collect()}
    assert {k: r.inspections for k, r in got.items()} == n
    assert all(abs(r.lots - len(exact[k])) <= 0.05 * len(exact[k]) for k, r in got.items())


def test_treatment_durability(spark, data_dir):
    lengths = defaultdict(list)
    for days in visits_by_lot(spark, data_dir).values():
        for day, results in days.items():
            later = sorted(d for d in days if d > day)
            failed = [d for d in later if days[d] & FAILED]
            for kind in results & {"Bait applied", "Stoppage done", "Cleanup done"}:
                if later:
                    lengths[kind].append((((failed or later[-1:])[0] - day).days, bool(failed)))
    expected = {}
    for kind, ends in lengths.items():
        surviving = 1.0
        for days in sorted({n for n, failed in ends if failed}):
            at_risk, failed = sum(n >= days for n, _ in ends), sum(e == (days, True) for e in ends)
            surviving *= 1 - failed / at_risk
            expected[kind, days] = (at_risk, failed, surviving)
    rows = locations.treatment_durability(spark, data_dir).collect()
    got = {(r.treatment, r.days): (r.at_risk, r.failed, r.surviving) for r in rows}
    assert len(rows) == len(got) > 0 and got.keys() == expected.keys()
    assert all(got[k][:2] == v[:2] and abs(got[k][2] - v[2]) < 1e-9 for k, v in expected.items())
