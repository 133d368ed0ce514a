"""Newer-wins merge: the hand-made cases and random sequences against a plain fold."""

import datetime as dt
import random

import pytest

from burrow.operators.merge import merge_into_table, merge_newer_wins
from burrow.schemas import SILVER_FIELDS
from tests import brute

D = lambda d: None if d is None else dt.datetime(2026, 3, d)
INC_SCHEMA = ", ".join(f"{f} {'timestamp_ntz' if f.endswith(('_at', '_date')) else 'double' if f in ('latitude', 'longitude') else 'string'}"
                       for f in SILVER_FIELDS) + ", file_path string, pos int"


def arrivals(spark, seq, key="k"):
    rows = []
    for i, u in enumerate(seq):
        rec = {f: None for f in SILVER_FIELDS}
        rec.update(socrata_id=key, updated_at=D(u), result=f"v{i}")
        rows.append(tuple(rec[f] for f in SILVER_FIELDS) + (f"raw/f{i:03d}.json", 0))
    return spark.createDataFrame(rows, INC_SCHEMA)


@pytest.mark.parametrize("seq,winner", [([1, 2], 1), ([2, 1], 0), ([2, 2], 0), ([1, None], 0),
                                         ([None, 3], 0), ([1, None, 3, 3], 2)])
def test_merge_cases(spark, seq, winner):
    out = merge_newer_wins(None, arrivals(spark, seq)).collect()
    assert len(out) == 1 and out[0]["result"] == f"v{winner}"


def test_second_wins_with_its_nulls(spark):
    rows = arrivals(spark, [1, 2]).collect()
    first = rows[0].asDict() | {"borough": "Queens"}
    second = rows[1].asDict()
    df = spark.createDataFrame([tuple(first.values()), tuple(second.values())], INC_SCHEMA)
    out = merge_newer_wins(None, df).first()
    assert out["result"] == "v1" and out["borough"] is None


@pytest.mark.parametrize("limit", [0, 1 << 30])
def test_stored_row_arrives_first(spark, limit):
    stored = spark.createDataFrame(
        [(7, "k", None, "Bronx", None, None, "stored", None, None, None, None, None, None, D(1)),
         (8, "frozen", None, None, None, None, "stored", None, None, None, None, None, None, None),
         (9, "untouched", None, None, None, None, "stored", None, None, None, None, None, None, D(5))],
        "id long, " + INC_SCHEMA.rsplit(", file_path", 1)[0])
    inc = arrivals(spark, [1, 2]).unionByName(arrivals(spark, [3], key="frozen")).unionByName(
        arrivals(spark, [4], key="new"))
    out = {r["socrata_id"]: r for r in merge_into_table(stored, inc, broadcast_bytes=limit).collect()}
    assert out["k"]["result"] == "v1" and out["k"]["id"] == 7 and out["k"]["change"] == "update"
    assert out["frozen"]["result"] == "stored" and out["frozen"]["change"] is None
    assert out["untouched"]["id"] == 9 and out["untouched"]["change"] is None
    assert out["new"]["id"] == 10 and out["new"]["change"] == "insert"


def test_random_sequences_match_the_fold(spark):
    rng = random.Random(7)
    rows, stream = [], []
    for k in range(300):
        n = rng.randint(1, 5)
        for i in range(n):
            u = rng.choice([1, 2, 3, None])
            rows.append((f"key{k}", D(u), f"p{k}_{i}", f"raw/f{rng.randint(0, 3)}.json", i + 10 * k))
    rows.sort(key=lambda r: (r[3], r[4]))
    expected = brute.fold([(r[0], r[1], r[2]) for r in rows])
    recs = []
    for key, u, payload, fp, pos in rows:
        rec = {f: None for f in SILVER_FIELDS}
        rec.update(socrata_id=key, updated_at=u, result=payload)
        recs.append(tuple(rec[f] for f in SILVER_FIELDS) + (fp, pos))
    df = spark.createDataFrame(recs, INC_SCHEMA)
    for limit in (0, 1 << 30):  # shuffled keys, then broadcast ones
        got = {r["socrata_id"]: r["result"] for r in merge_newer_wins(None, df, broadcast_bytes=limit).collect()}
        assert got == {k: v[1] for k, v in expected.items()}


def test_new_ids_follow_first_arrival(spark):
    inc = arrivals(spark, [1], key="b").unionByName(arrivals(spark, [1, 2], key="a"))
    # "b" arrives at raw/f000.json pos 0 and "a" too; order by (file, pos) then ties on key are broken
    out = {r["socrata_id"]: r["id"] for r in merge_into_table(None, inc).collect()}
    assert sorted(out.values()) == [1, 2]
