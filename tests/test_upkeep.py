"""Source edits, lost records and compacted landed files against plain loops."""

import json
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from burrow.functions.jsontext import element_texts
from burrow.plans import silver, upkeep
from burrow.schemas import SILVER_FIELDS
from burrow.session import small_batches, work_dir
from burrow.sources.tables import read_table
from tests import brute
from tests.compare import norm, rows_of_spark


def landed_elements(spark, data_dir):
    for f in read_table(spark, data_dir, "landed_files").orderBy("file_path").collect():
        for pos, element in enumerate(brute.elements(f.body) or []):
            yield f.file_path, pos, element


def record_id(element):
    value = element[":id"] if ":id" in element else element.get("socrata_id")
    return value if isinstance(value, str) else None


def test_element_texts_are_exact(spark):
    # made-up bodies: odd white space, long numbers, repeated keys, brackets inside text
    good = '[ {"b":1.50, "a":12345678901234567890123456789012345678901234} ,5,"x]", [1 , 2],{"a":1,"a":2}\n]'
    bodies = [good, "[]", "[1,]", "[1] 2", '{"a":1}', "", "[NaN]", None, "[" + "9" * 5000 + "]"]
    rows = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body string")
    got = [r[0] for r in rows.orderBy("i").select(element_texts(F.col("body"))).collect()]
    assert got == [['{"b":1.50, "a":12345678901234567890123456789012345678901234}', "5", '"x]"', "[1 , 2]",
                    '{"a":1,"a":2}'], [], None, None, None, None, None, None, ["9" * 5000]]


def test_large_texts_reach_python_in_small_batches(spark):
    rows_in_batch = F.pandas_udf(lambda texts: texts.map(lambda _: len(texts)), "long")
    texts = spark.range(40, numPartitions=1).select(F.repeat(F.lit("x"), F.lit(1_000_000)).alias("text"))
    with small_batches(spark):
        assert max(r[0] for r in texts.select(rows_in_batch("text")).collect()) <= 5


def test_rejects_keep_their_text(spark):
    # made-up records: the first lacks its times, the second body is cut off
    first, cut = '{"z":1.50,  ":id":"a"}', '[{"a":'
    landed = spark.createDataFrame([("f", f"[{first}]"), ("g", cut), ("h", "[]")], "file_path string, body string")
    root = work_dir(spark, "test-rejects")
    silver.write_quarantine(silver.rejects(silver.annotated_elements(landed), landed), root)
    rows = silver.read_quarantine(spark, root).orderBy("source_file").collect()
    assert [(r.source_file, r.pos, r.raw) for r in rows] == [("f", 0, first), ("g", None, cut)]
    assert [r._error_type for r in rows] == ["ValidationError", "MalformedFile"]
    assert rows[0]._error == "created_at: missing or not a valid time; updated_at: missing or not a valid time"


def test_rejects_are_written_by_several_tasks(spark):
    landed = spark.createDataFrame([(f"f{i}", "cut off") for i in range(40)], "file_path string, body string")
    root = work_dir(spark, "test-reject-tasks")
    silver.write_quarantine(silver.rejects(silver.annotated_elements(landed), landed), root)
    files = [r[0].rsplit("/", 1)[1] for r in silver.read_quarantine(spark, root).select("_metadata.file_path").collect()]
    assert len(files) == 40 and len({name.split("-")[1] for name in files}) > 1


def test_each_body_is_parsed_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(bodies):
        for batch in bodies:
            read.add(batch.num_rows)
            yield batch

    # made-up bodies, half of them cut off
    landed = spark.createDataFrame([(f"f{i}", "[{}]" if i % 2 else "[{") for i in range(10)], "file_path string, body string")
    judged = silver.annotated_elements(landed.mapInArrow(count, landed.schema))
    assert read.value == 10
    assert sorted((r.pos, *r.error_fields) for r in judged.where("pos is null").collect()) == [(None, "file")] * 5
    assert judged.where("not accepted").count() == 10


def test_files_in_arrival_order_equal_the_load(spark, data_dir):
    load = silver.load_bronze_to_silver(spark, data_dir).select(*SILVER_FIELDS)
    fold = silver.apply_files_in_arrival_order(spark, data_dir)
    assert "Python" not in fold._jdf.queryExecution().toString()
    assert rows_of_spark(fold.select(*SILVER_FIELDS)) == rows_of_spark(load)


def test_source_edits(spark, data_dir):
    feed = {r.src_id: r for r in read_table(spark, data_dir, "feed_rows").collect()}
    expected, edits = Counter(), 0
    for row in read_table(spark, data_dir, "inspections").collect():
        new, out = feed.get(row.socrata_id), row.asDict()
        if new and row.updated_at and new.src_updated_at and new.src_updated_at > row.updated_at:
            record = {k: v for k, v in new.asDict().items() if not k.startswith("src_")}
            errors, cleaned = brute.check_element(record | {":id": new.src_id, ":created_at": None, ":updated_at": None})
            if not errors:
                edits += 1
                out |= cleaned | {"socrata_id": row.socrata_id, "created_at": new.src_created_at,
                                  "updated_at": new.src_updated_at}
        expected[tuple(norm(v) for v in out.values())] += 1
    assert edits and rows_of_spark(upkeep.sync_source_edits(spark, data_dir)) == expected


def test_lost_inspections(spark, data_dir):
    known = {r[0] for r in read_table(spark, data_dir, "inspections").select("socrata_id").collect()}
    lost = defaultdict(list)
    for path, pos, element in landed_elements(spark, data_dir):
        errors, cleaned = brute.check_element(element)
        if cleaned:
            known.add(cleaned["socrata_id"])
        elif isinstance(element, dict) and record_id(element) is not None:
            lost[record_id(element).strip(brute.WS)].append((path, errors))
    expected = {(k, len(v), len({p for p, _ in v}), tuple(sorted({e for _, es in v for e in es})))
                for k, v in lost.items() if k not in known}
    rows = upkeep.lost_inspections(spark, data_dir).collect()
    assert {(r.record_id, r.rejected, r.files, tuple(r.error_fields)) for r in rows} == expected
    assert all(r.last_reason for r in rows)


def test_compact_bronze(spark, data_dir):
    expected = {}
    for path, pos, element in landed_elements(spark, data_dir):
        if isinstance(element, dict):
            created = element.get(":created_at") if ":created_at" in element else element.get("created_at")
            time = brute.parse_time(created)[1]
            expected[path, pos] = (time and time.date(), record_id(element), element)
    rows = upkeep.compact_bronze(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {(r.file_path, r.pos): (r.created_on, r.record_id, json.loads(r.record)) for r in rows} == expected


def test_repair_lost_inspections(spark, data_dir):
    known = {r[0] for r in read_table(spark, data_dir, "inspections").select("socrata_id").collect()}
    arrivals = []
    for path, pos, element in landed_elements(spark, data_dir):
        errors, cleaned = brute.check_element(element)
        if cleaned:
            known.add(cleaned["socrata_id"])
        elif not set(errors) & {"element", "socrata_id", "created_at", "updated_at"}:
            mended = brute.check_element({k: v for k, v in element.items() if k not in errors})[1]
            number = element.get("zip_code")
            if type(number) is int and 1 <= number <= 99999:
                mended["zip_code"] = f"{number:05d}"
            arrivals.append((mended["socrata_id"], mended["updated_at"], (mended, tuple(errors), path, pos)))
    chosen = brute.fold(a for a in arrivals if a[0] not in known)
    rows = upkeep.repair_lost_inspections(spark, data_dir).collect()
    assert len(rows) == len(chosen) > 0
    for r in rows:
        mended, errors, path, pos = chosen[r.socrata_id][1]
        assert (tuple(r.repaired), r.from_file, r.from_pos) == (errors, path, pos)
        assert {n: norm(r[n]) for n in SILVER_FIELDS} == {n: norm(mended[n]) for n in SILVER_FIELDS}


def test_a_second_repair_finds_nothing(spark):
    # made-up record: its result is a number
    body = '[{":id":"a",":created_at":"2026-01-02",":updated_at":"2026-01-02","zip_code":451,"result":7}]'
    judged = silver.annotated_elements(
        spark.createDataFrame([("f", body)], "file_path string, body string"), repair=True)
    stored = spark.createDataFrame([("b",)], "socrata_id string")
    saved = upkeep.repaired_records(judged, stored)
    assert [(r.zip_code, r.result, r.repaired) for r in saved.collect()] == [("00451", None, ["result", "zip_code"])]
    assert upkeep.repaired_records(judged, stored.union(saved.select("socrata_id"))).count() == 0
