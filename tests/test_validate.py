"""Validation and cleaning of landed records."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from burrow.functions import jsonv
from burrow.operators import validate
from burrow.sources import landed as L
from burrow.sources.tables import read_table
from tests import brute

# An invented source record; each case below changes one thing in it.
BASE = {":id": "row-000000001", ":created_at": "2026-02-23T10:00:00.000Z", ":updated_at": "2026-02-24T08:30:00.000Z",
        "inspection_type": "Initial", "borough": "Queens", "zip_code": "11101",
        "inspection_date": "2026-02-20T09:15:00.000", "result": "Passed", "approved_date": "2026-02-21T12:00:00.000",
        "latitude": "40.7447", "longitude": "-73.9485", "nta": "NTA 1", "community_board": "2", "extra": "x"}


def case(**changes):
    rec = dict(BASE)
    for k, v in changes.items():
        k = k.replace("__", ":")
        if v is KeyError:
            rec.pop(k, None)
        else:
            rec[k] = v
    return rec


CASES = [
    ("id missing", case(__id=KeyError), ["socrata_id"], None),
    ("id null", case(__id=None), ["socrata_id"], None),
    ("id number", case(__id=7), ["socrata_id"], None),
    ("plain id", {**case(__id=KeyError), "socrata_id": " row-2 "}, [], {"socrata_id": "row-2"}),
    ("colon id wins", {**case(__id=None), "socrata_id": "row-3"}, ["socrata_id"], None),
    ("empty id", case(__id=""), [], {"socrata_id": ""}),
    ("created missing", case(__created_at=KeyError), ["created_at"], None),
    ("updated missing", case(__updated_at=KeyError), ["updated_at"], None),
    ("updated null", case(__updated_at=None), [], {"updated_at": None}),
    ("borough missing", case(borough=KeyError), [], {"borough": None}),
    ("borough padded", case(borough="\t Queens \n"), [], {"borough": "Queens"}),
    ("borough number", case(borough=3), ["borough"], None),
    ("zip text 0", case(zip_code=" 0 "), [], {"zip_code": None}),
    ("zip number 0", case(zip_code=0), [], {"zip_code": None}),
    ("zip 00000", case(zip_code="00000"), [], {"zip_code": "00000"}),
    ("zip empty", case(zip_code=""), [], {"zip_code": ""}),
    ("zip number", case(zip_code=11101), ["zip_code"], None),
    ("zip float 0", case(zip_code=0.0), ["zip_code"], None),
    ("lat n/a", case(latitude="n/a"), [], {"latitude": None, "longitude": -73.9485}),
    ("lat tiny", case(latitude="1e-11"), [], {"latitude": None}),
    ("lat true", case(latitude=True), [], {"latitude": 1.0}),
    ("lat 999", case(latitude="999"), [], {"latitude": 999.0}),
    ("bare date", case(inspection_date="2026-02-20"), [], {"inspection_date": dt.datetime(2026, 2, 20)}),
    ("offset", case(inspection_date="2026-02-20T10:00:00+02:00"), [], {"inspection_date": dt.datetime(2026, 2, 20, 8)}),
    ("epoch", case(inspection_date=1700000000), [], {"inspection_date": dt.datetime(2023, 11, 14, 22, 13, 20)}),
    ("junk date", case(inspection_date="not-a-date"), ["inspection_date"], None),
    ("empty date", case(inspection_date=""), ["inspection_date"], None),
    ("impossible date", case(inspection_date="2026-02-30"), ["inspection_date"], None),
    ("two failures", case(inspection_date="x", zip_code=5), ["inspection_date", "zip_code"], None),
]


@pytest.fixture(scope="module")
def case_results(spark):
    bodies = [(f"raw/case_{i:02d}.json", json.dumps([c[1]])) for i, c in enumerate(CASES)]
    bodies += [("raw/stray.json", '[5, null, "x", {"a": 1}]'), ("raw/empty.json", "[]"),
               ("raw/cut.json", '[{":id": "row-9"'), ("raw/object.json", '{":id": "row-9"}'),
               ("raw/dup.json", '[{":id": "a", ":id": "b", ":created_at": null, ":updated_at": null}]')]
    df = spark.createDataFrame(bodies, "file_path string, body string")
    verdicts = {(r.file_path, r.pos): r for r in validate.validate_records(df).collect()}
    cleaned = {(r.file_path, r.pos): r.asDict() for r in validate.clean_records(df).collect()}
    scanned = {(r.file_path, r.pos): r for r in L.scan_json_batches(df).collect()}
    return verdicts, cleaned, scanned


@pytest.mark.parametrize("i", range(len(CASES)))
def test_validation_cases(case_results, i):
    verdicts, cleaned, _ = case_results
    name, _, errors, expect = CASES[i]
    key = (f"raw/case_{i:02d}.json", 0)
    assert list(verdicts[key].error_fields) == errors, name
    assert verdicts[key].accepted == (not errors)
    if expect is not None:
        for k, v in expect.items():
            assert cleaned[key][k] == v, (name, k)
    else:
        assert key not in cleaned


def test_non_objects_empty_and_malformed(case_results):
    verdicts, _, scanned = case_results
    assert [list(verdicts[("raw/stray.json", p)].error_fields) for p in range(3)] == [["element"]] * 3
    assert list(verdicts[("raw/stray.json", 3)].error_fields) == ["created_at", "socrata_id", "updated_at"]
    assert not any(fp == "raw/empty.json" for fp, _ in scanned)
    assert scanned[("raw/cut.json", None)].element_type == "malformed"
    assert scanned[("raw/object.json", None)].element_type == "malformed"
    # a repeated key keeps its last value
    assert scanned[("raw/dup.json", 0)].record_id == "b"


def test_matches_plain_python_rules_on_landed_files(spark, data_dir):
    lf = read_table(spark, data_dir, "landed_files").select("file_path", "body")
    verdicts = {(r.file_path, r.pos): list(r.error_fields) for r in validate.validate_records(lf).collect()}
    cleaned = {(r.file_path, r.pos): r.asDict() for r in validate.clean_records(lf).collect()}
    expected_v, expected_c = {}, {}
    for r in lf.collect():
        arr = brute.elements(r.body)
        if arr is None:
            continue
        for pos, el in enumerate(arr):
            errs, out = brute.check_element(el)
            expected_v[(r.file_path, pos)] = errs
            if out is not None:
                expected_c[(r.file_path, pos)] = out
    assert verdicts == expected_v
    assert set(cleaned) == set(expected_c)
    for k, exp in expected_c.items():
        got = cleaned[k]
        for f, v in exp.items():
            g = got[f]
            if isinstance(v, float) and v != v:
                assert g != g, (k, f)
            else:
                assert g == v, (k, f, g, v)


def test_fields_are_found_as_single_lookups_find_them(spark):
    texts = ['{"a": 1, "b": null, ":c": {"d": []}, "a": "last"}', "{}", "[1]", "null", '"a"', "7", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(F.try_parse_json("t").alias("v"))
    v, keys = F.col("v"), ["a", "b", ":c", "absent"]
    found = rows.select(jsonv.kind(v), *[F.to_json(jsonv.fields(v, keys)[k]) for k in keys]).collect()
    single = rows.select(*[F.to_json(jsonv.field(v, k)) for k in keys]).collect()
    assert [tuple(r)[1:] for r in found] == [tuple(r) for r in single]
    assert [r[0] for r in found] == ["object", "object", "array", "null", "string", "number", None]


def test_a_record_is_searched_once_for_all_fields(spark, capsys):
    landed = spark.createDataFrame([("f", '[{":id": "a"}]')], "file_path string, body string")
    validate.annotate(L.scan_elements(landed)).explain()
    assert "$['" not in capsys.readouterr().out
