"""The version history against a plain loop over stored rows and landed records."""

import datetime as dt
from collections import defaultdict

from burrow.plans import history, silver
from burrow.schemas import SILVER_FIELDS
from burrow.sources.tables import read_table
from tests.compare import norm


def test_version_history(spark, data_dir):
    versions = defaultdict(dict)
    stored = sorted(read_table(spark, data_dir, "inspections").collect(), key=lambda r: r.id)
    landed = silver._all_cleaned(spark, data_dir).collect()
    for row in stored + sorted(landed, key=lambda r: (r.file_path, r.pos)):
        versions[row.socrata_id].setdefault(row.updated_at, tuple(norm(row[c]) for c in SILVER_FIELDS))
    expected = {}
    for key, by_time in versions.items():
        times = sorted(by_time, key=lambda t: (t is not None, t))
        for i, time in enumerate(times):
            following = times[i + 1] if i + 1 < len(times) else None
            expected[key, i + 1] = (by_time[time], following, following is None)
    rows = history.inspection_version_history(spark, data_dir).collect()
    assert len(rows) == len(expected) and any(r.version_no > 1 for r in rows)
    assert {(r.socrata_id, r.version_no): (tuple(norm(r[c]) for c in SILVER_FIELDS), r.valid_to, r.is_current)
            for r in rows} == expected


def test_summary_as_of_equals_counting_each_month(spark, small_dir):
    versions = history.inspection_version_history(spark, small_dir).collect()
    times = [v.updated_at for v in versions if v.updated_at]
    month, last, expected = min(times).replace(day=1, hour=0, minute=0, second=0, microsecond=0), max(times), {}
    while month <= last:
        following = (month + dt.timedelta(days=32)).replace(day=1)
        for v in versions:
            known = [t for t in (v.created_at, v.updated_at) if t]
            begins = (min(known) if known else dt.datetime.min) if v.version_no == 1 else v.updated_at
            if v.borough is not None and begins < following and (v.valid_to is None or v.valid_to >= following):
                expected.setdefault(((following - dt.timedelta(days=1)).date(), v.borough), []).append(v)
        month = following
    got = {(r.month_end, r.borough): r for r in history.borough_summary_as_of(spark, small_dir).collect()}
    assert got.keys() == expected.keys() and len(got) > 12
    for key, rows in expected.items():
        dates = [v.inspection_date for v in rows if v.inspection_date]
        passed = sum(v.result == "Passed" for v in rows)
        assert (got[key].total_inspections, got[key].passed, got[key].last_inspection_date) == (
            len(rows), passed, max(dates, default=None)), key
