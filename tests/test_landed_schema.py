"""Changes of the landed records' fields, from day to day."""

import datetime as dt
from collections import defaultdict

from burrow.operators.landed_schema import fields_by_day, schema_changes
from burrow.plans import reports
from burrow.sources.tables import read_table
from tests import brute

KINDS = {dict: "object", list: "array", str: "string", bool: "boolean", int: "number", float: "number"}


def paths(value, path=()):
    if value is not None:
        yield "/".join(path), KINDS[type(value)]
        inside = value.items() if isinstance(value, dict) else [("[]", v) for v in value] if isinstance(value, list) else []
        for key, v in inside:
            yield from paths(v, (*path, key))


def test_schema_changes_equal_a_plain_walk(spark, data_dir):
    days = defaultdict(lambda: defaultdict(lambda: (set(), set())))
    for f in read_table(spark, data_dir, "landed_files").collect():
        for pos, element in enumerate(brute.elements(f.body) or []):
            if isinstance(element, dict):
                day = days[f.landed_at.date()]
                for key, v in element.items():
                    for path, kind in paths(v, (key,)):
                        day[path][0].add(kind)
                        day[path][1].add((f.file_path, pos))
    expected, order = {}, sorted(days)
    for before, day in zip(order, order[1:]):
        for field in {*days[before], *days[day]}:
            old = sorted(days[before][field][0]) if field in days[before] else []
            new, records = days[day][field] if field in days[day] else ((), ())
            if old != sorted(new):
                change = "retyped" if old and new else "appeared" if new else "vanished"
                expected[day, field] = (change, old, sorted(new), len(records))
    rows = reports.landed_schema_changes(spark, data_dir).collect()
    assert len(rows) == len(expected) > 0
    assert {(r.landed_on, r.field): (r.change, r.old_types, r.new_types, r.records) for r in rows} == expected


def test_nested_and_odd_fields(spark):
    # made-up bodies: repeated keys, half a surrogate pair, very long numbers, a day without records
    bodies = ['[{"a":1,"a":{"b":[1,"x",null]}},{"a":null,"\\ud800":true},3]', "[4]", "[NaN]", None, "[{}",
              '[{"a":{"b":[' + "9" * 5000 + ']}}]']
    days = [1, 2, 2, 2, 2, 3]
    landed = spark.createDataFrame([(f"f{i}", dt.datetime(2026, 1, d), b) for i, (d, b) in enumerate(zip(days, bodies))],
                                   "file_path string, landed_at timestamp_ntz, body string")
    rows = schema_changes(fields_by_day(landed)).collect()
    assert {(r.landed_on.day, r.field, r.change, tuple(r.old_types), tuple(r.new_types), r.records) for r in rows} == {
        (3, "?", "vanished", ("boolean",), (), 0), (3, "a/b/[]", "retyped", ("number", "string"), ("number",), 1)}
    assert schema_changes(fields_by_day(landed.limit(0))).count() == 0
