"""Alerts for newly failed inspections, against a plain fold over the arriving records."""

from pyspark.sql import functions as F

from burrow.operators.validate import clean_records
from burrow.session import work_dir
from burrow.sources.tables import read_table
from burrow.streaming import alerts, jobs

FAILED = {"Failed for Rat Act", "Failed for Other R"}


def plain_alerts(stored, arrivals):
    current = {r.socrata_id: r for r in stored}
    failed = {k for k, r in current.items() if r.result in FAILED}
    for r in sorted(arrivals, key=lambda r: (r.file_path, r.pos)):
        old = current.get(r.socrata_id)
        if old and not (old.updated_at and r.updated_at and r.updated_at > old.updated_at):
            continue
        current[r.socrata_id] = r
        if r.result in FAILED and r.socrata_id not in failed:
            failed.add(r.socrata_id)
            yield r.socrata_id, r.file_path, r.pos, r.result, r.inspection_date, r.borough, r.zip_code, r.updated_at


def test_alerts_survive_restarts(spark, small_dir):
    landed, stored = read_table(spark, small_dir, "landed_files"), read_table(spark, small_dir, "inspections")
    expected = set(plain_alerts(stored.collect(), clean_records(landed.select("file_path", "body")).collect()))
    root = work_dir(spark, "test-alerts")
    paths = sorted(r[0] for r in landed.select("file_path").collect())
    for part in (paths[:30], paths[30:31], paths[31:], []):
        landed.where(landed.file_path.isin(part)).write.mode("append").parquet(f"{root}/inbox")
        alerts.run_failure_alerts(jobs.landed_object_stream(spark, f"{root}/inbox"), stored, f"{root}/out", f"{root}/state")
    rows = spark.read.schema(alerts.ALERTS).parquet(f"{root}/out").collect()
    assert len(rows) == len(expected) > 0 and {tuple(r) for r in rows} == expected


def test_state_is_kept_only_for_arriving_inspections(spark, small_dir):
    stored, root = read_table(spark, small_dir, "inspections"), work_dir(spark, "test-alert-state")
    # a made-up record
    body = '[{":id": "new", ":created_at": "2026-01-01", ":updated_at": "2026-01-02", "result": "Failed for Rat Act"}]'
    landed = read_table(spark, small_dir, "landed_files").limit(1).withColumns(
        {"file_path": F.lit("a.json"), "body": F.lit(body)})
    landed.write.parquet(f"{root}/inbox")
    query = alerts.run_failure_alerts(
        jobs.landed_object_stream(spark, f"{root}/inbox"), stored, f"{root}/out", f"{root}/state")
    assert sum(p.stateOperators[0].numRowsUpdated for p in query.recentProgress) == 1 < stored.count()
    assert [r.socrata_id for r in spark.read.schema(alerts.ALERTS).parquet(f"{root}/out").collect()] == ["new"]
