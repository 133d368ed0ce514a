"""The manifest against a plain tree over all rows in memory.  All rows are made up for the test."""

import hashlib

import pytest
from pyspark.sql import functions as F

from burrow.llm import merkle_manifest as manifest

SCHEMA = "doc_id long, part string, digest string, received string, root string, pos long"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def plain_proofs(rows):
    parts = {}
    for doc_id, part, digest, received in rows:
        parts.setdefault(part, []).append((doc_id is not None, doc_id or 0, digest, received))
    names = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = {p: climb([r[2] for r in sorted(parts[p])]) for p in names}
    top = climb([trees[p][-1][0] for p in names])
    for at_top, part in enumerate(names):
        for at_leaf, (known, doc_id, digest, received) in enumerate(sorted(parts[part])):
            siblings, folded = [], received
            for levels, at in ((trees[part], at_leaf), (top, at_top)):
                for nodes in levels[:-1]:
                    run = at // 8 * 8
                    before, after = "".join(nodes[run:at]), "".join(nodes[at + 1:run + 8])
                    siblings += [before, after]
                    folded = sha(before + folded + after)
                    at //= 8
            root = top[-1][0]
            yield (doc_id if known else None, digest, trees[part][-1][0], root, sha("".join(siblings)), folded, folded == root)


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 8, None: 9}, {"": 1, None: 1, "é": 513, "z": 64, "en": 1200},
                                   {f"p{i:02}": 1 + i % 3 for i in range(20)}])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rows = [(i * 7 % n if i else None, part, sha(f"{part}{i}"), sha(f"{part}{i}" + "altered" * (i % 5 == 4)))
            for part, n in sizes.items() for i in range(n)]
    rows += rows[:1]  # a repeated row
    table = spark.createDataFrame([(*r, "x", 3) for r in rows], SCHEMA).repartition(3)
    got = [tuple(r) for r in manifest.prove_rows(table).collect()]
    order = lambda r: tuple(str(x) for x in r)
    assert sorted(got, key=order) == sorted(plain_proofs(rows), key=order)
    assert sum(r[-1] for r in got) == sum(r[2] == r[3] for r in rows)


def test_no_rows_need_no_proof(spark):
    assert manifest.prove_rows(spark.createDataFrame([], SCHEMA)).collect() == []


def test_row_digest_tells_nulls_and_field_borders_apart(spark):
    rows = [("a", "bc"), ("ab", "c"), (None, "-"), ("-", None), ("", ""), ("é", "2:")]
    table = spark.createDataFrame(rows, "x string, y string")
    got = [r[0] for r in table.select(manifest.row_digest(F.col("x"), F.col("y"))).collect()]
    text = lambda v: "-" if v is None else f"{len(v.encode())}:{v}"
    assert got == [sha(text(x) + text(y)) for x, y in rows] and len(set(got)) == len(rows)
