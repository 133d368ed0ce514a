"""Reports over landed files and the cleaned table against plain-Python computations."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from burrow.plans import extract, reports, silver
from burrow.sources.tables import read_table
from tests import brute


def loads_last_wins(body):
    try:
        return json.loads(body)
    except ValueError:
        return None


def kind(v):
    if v is None:
        return "null"
    if isinstance(v, bool):
        return "boolean"
    if isinstance(v, (int, float)):
        return "number"
    if isinstance(v, str):
        return "string"
    return "object" if isinstance(v, dict) else "array"


@pytest.fixture(scope="module")
def landed_py(spark, data_dir):
    rows = read_table(spark, data_dir, "landed_files").select("file_path", "body").collect()
    return [(r.file_path, r.body, loads_last_wins(r.body)) for r in rows]


def test_scan_and_field_inventory(spark, data_dir, landed_py):
    scan = Counter((r.file_path, r.pos, r.element_type, r.record_id)
                   for r in reports.scan_json_batches(spark, data_dir).collect())
    inv = {(r.field, r.json_type): r.records for r in reports.landed_field_inventory(spark, data_dir).collect()}
    want_scan, want_inv = Counter(), Counter()
    for fp, _, arr in landed_py:
        if not isinstance(arr, list):
            want_scan[(fp, None, "malformed", None)] += 1
            continue
        for pos, el in enumerate(arr):
            rid = None
            if isinstance(el, dict):
                v = el[":id"] if ":id" in el else el.get("socrata_id")
                rid = v if isinstance(v, str) else None
                for k, v in el.items():
                    want_inv[(k, kind(v))] += 1
            want_scan[(fp, pos, kind(el), rid)] += 1
    assert scan == want_scan
    assert inv == dict(want_inv)


def test_partition_inventory(spark, data_dir, landed_py):
    got = {(r.year, r.month, r.day): (r.files, r.objects, r.malformed_files, r.off_day)
           for r in reports.bronze_partition_inventory(spark, data_dir).collect()}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for fp, _, arr in landed_py:
        parts = dict(seg.split("=", 1) for seg in fp.split("/") if "=" in seg)
        key = (parts.get("year", ""), parts.get("month", ""), parts.get("day", ""))
        w = want[key]
        w[0] += 1
        if not isinstance(arr, list):
            w[2] += 1
            continue
        for el in arr:
            if isinstance(el, dict):
                w[1] += 1
                c = el.get(":created_at")
                if isinstance(c, str) and c[:10] != "-".join(key):
                    w[3] += 1
    assert got == {k: tuple(v) for k, v in want.items()}


def _py_cleaned(landed_py):
    out = []
    for fp, _, arr in sorted(landed_py):
        if not isinstance(arr, list):
            continue
        for pos, el in enumerate(arr):
            errs, rec = brute.check_element(el)
            if rec is not None:
                out.append((fp, pos, rec))
    return out


def test_reject_reasons(spark, data_dir, landed_py):
    got = {r.field: (r.rejected, r.files) for r in reports.reject_reasons_summary(spark, data_dir).collect()}
    rej, files = Counter(), defaultdict(set)
    for fp, _, arr in landed_py:
        if not isinstance(arr, list):
            rej["file"] += 1
            files["file"].add(fp)
            continue
        for el in arr:
            for f in brute.check_element(el)[0]:
                rej[f] += 1
                files[f].add(fp)
    assert got == {f: (n, len(files[f])) for f, n in rej.items()}


def test_version_reports_and_merge(spark, data_dir, landed_py):
    stored = {r.socrata_id: r for r in read_table(spark, data_dir, "inspections").collect()}
    cleaned = _py_cleaned(landed_py)
    versions = defaultdict(list)
    for sid, r in stored.items():
        versions[sid].append(r.updated_at)
    touched = {rec["socrata_id"] for _, _, rec in cleaned}
    for _, _, rec in cleaned:
        versions[rec["socrata_id"]].append(rec["updated_at"])
    want_dup = {}
    for sid, vs in versions.items():
        if len(vs) < 2 or (sid not in touched):
            continue
        nn = [v for v in vs if v is not None]
        m = max(nn) if nn else None
        want_dup[sid] = (len(vs), len(vs) - len(nn), m, m is not None and nn.count(m) >= 2, sid in stored)
    got_dup = {r.socrata_id: (r.versions, r.null_updated, r.max_updated_at, r.tied_at_max, r.stored)
               for r in silver.duplicate_version_report(spark, data_dir).collect()}
    assert got_dup == want_dup

    tries = defaultdict(list)
    for _, _, rec in cleaned:
        if rec["updated_at"] is not None:
            tries[rec["socrata_id"]].append(rec["updated_at"])
    want_frozen = {sid: (len(tries[sid]), max(tries[sid])) for sid, r in stored.items()
                   if r.updated_at is None and tries.get(sid)}
    got_frozen = {r.socrata_id: (r.attempts, r.latest_attempt) for r in silver.frozen_rows_report(spark, data_dir).collect()}
    assert got_frozen == want_frozen

    arrivals = [(sid, r.updated_at, (r.result, None, None)) for sid, r in stored.items()]
    arrivals += [(rec["socrata_id"], rec["updated_at"], (rec["result"], fp, pos)) for fp, pos, rec in cleaned]
    want = {k: (v[0], v[1]) for k, v in brute.fold(arrivals).items()}
    got = {r.socrata_id: (r.updated_at, (r.result, r.from_file, r.from_pos))
           for r in silver.upsert_if_newer(spark, data_dir).collect()}
    assert got == want


def test_late_rows(spark, data_dir, landed_py):
    landed_ids = set()
    for _, _, arr in landed_py:
        if isinstance(arr, list):
            for el in arr:
                if isinstance(el, dict):
                    v = el[":id"] if ":id" in el else el.get("socrata_id")
                    if isinstance(v, str):
                        landed_ids.add(v)
    silver_ids = {r.socrata_id for r in read_table(spark, data_dir, "inspections").select("socrata_id").collect()}
    cur = read_table(spark, data_dir, "ingest_cursor").where("pipeline = 'inspection_feed'").collect()
    top = max(cur, key=lambda r: (r.updated_at, r.last_created_at, r.last_id is not None, r.last_id or ""))
    t, i = top.last_created_at, top.last_id
    want = set()
    for r in read_table(spark, data_dir, "feed_rows").collect():
        after = r.src_created_at > t or (i is not None and r.src_created_at == t and r.src_id > i)
        if not after and r.src_created_at >= t - dt.timedelta(days=3) and r.src_id not in landed_ids | silver_ids:
            want.add(r.src_id)
    assert {r.src_id for r in extract.late_rows_report(spark, data_dir).collect()} == want


def test_approval_delay(spark, data_dir):
    rows = read_table(spark, data_dir, "inspections").collect()
    by = defaultdict(list)
    for r in rows:
        if r.borough is not None and r.inspection_date is not None and r.approved_date is not None:
            by[r.borough].append((r.approved_date - r.inspection_date).total_seconds() / 86400.0)
    got = {r.borough: r for r in reports.approval_delay_by_borough(spark, data_dir).collect()}
    assert set(got) == set(by)
    for b, days in by.items():
        days.sort()
        g = got[b]
        assert g.approved_rows == len(days)
        assert abs(g.mean_days - sum(days) / len(days)) < 1e-9
        assert g.approved_before_inspection == sum(1 for x in days if x < 0)
        for q, v in ((0.5, g.median_days), (0.9, g.p90_days)):
            # the value's rank lies within the sketch's error of the exact rank
            lo, hi = days.index(v) + 1, len(days) - days[::-1].index(v)
            target = max(1, -(-int(q * len(days) * 1e9) // int(1e9)))
            slack = max(1, len(days) // 10000)
            assert lo - slack <= target <= hi + slack, (b, q)
