"""Documents whose sets of word shingles overlap almost completely, by an exact similarity join.

All shingles have one order, rare ones first.  If two sets are similar enough, so few shingles of
each are missing from the other that a short prefix of both must share some.  Sharing one rare
shingle makes a candidate.  Frequent shingles are dealt into groups, and two of one group must be
shared; the prefix is longer for that, such that no similar pair is lost (Wang et al., "Local
Similarity Search for Unstructured Text", 2016).  Candidates are then verified on the whole sets.

Links are only needed between groups that aren't linked yet.  So each bucket of candidates is first
compared with its most central member, and only what stays apart is compared with each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from burrow.llm import text_arrays as ta
from burrow.llm.components import connected_components
from burrow.operators.joins import rows_with_keys
from burrow.session import checkpoint_root

SHINGLE_WORDS = 3
#: Two sets are linked if their shared shingles are at least this percentage of all theirs.
PERCENT = 90
#: How often shingles occur is kept in this many hashed counters, whatever the corpus size.
COUNTERS = 1 << 20
#: Shingles in more texts than this, apart from a counter's chance load, are frequent.
FREQUENT = 200
#: Frequent shingles are dealt into groups of about this many to a set's prefix.
GROUP_SHINGLES = 5
#: Fewest 64-bit words of the sketch that rules out most candidates; larger sets have longer ones.
SKETCH_WORDS = 4

_SEGMENT = 1 << 14
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Slices of a text column: first text, number of texts, and the owner and hash of each shingle.

    A text's shingles are distinct and in the order of their hashes.
    """
    for start, data, offsets in ta.slices(texts):
        data = _LOWER[data]
        a, b, first = ta.words(data, offsets, ta.NON_BLANK_BYTES)
        hashes, first = ta.windows(ta.word_hashes(data, a, b), first, SHINGLE_WORDS)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        order = np.lexsort((hashes, owner))
        owner, hashes = owner[order], hashes[order]
        new = np.ones(len(owner), dtype=bool)
        new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
        yield start, len(offsets) - 1, owner[new], hashes[new]


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counters = np.zeros(COUNTERS, dtype=np.int64)
    for batch in batches:
        for _, _, _, hashes in shingle_sets(batch.column(0)):
            counters += np.bincount((hashes % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
    parts = counters.reshape(-1, _SEGMENT)
    yield pa.RecordBatch.from_arrays([pa.array(range(len(parts)), pa.int32()),
                                      pa.array([x.tobytes() for x in parts], pa.binary())], names=["segment", "counts"])


def _sum_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total[segment] = total.get(segment, 0) + np.frombuffer(counts, np.int64)
    yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int32()),
                                      pa.array([x.tobytes() for x in total.values()], pa.binary())],
                                     names=["segment", "counts"])


def shingle_counts(docs: DataFrame) -> np.ndarray:
    """How many texts have a shingle that falls in each counter."""
    schema = "segment int, counts binary"
    rows = (docs.select("text").mapInArrow(_count_batches, schema).repartition(COUNTERS // _SEGMENT, "segment")
            .mapInArrow(_sum_segments, schema).toArrow())
    counters = np.zeros(COUNTERS, dtype=np.int64)
    for segment, counts in zip(rows["segment"].to_pylist(), rows["counts"].to_pylist()):
        counters[segment * _SEGMENT:(segment + 1) * _SEGMENT] = np.frombuffer(counts, np.int64)
    return counters


def signatures(owner: np.ndarray, hashes: np.ndarray, sizes: np.ndarray, counters: np.ndarray, frequent: float,
               scale: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Owner and value of every signature; sets that are similar and of one ``scale`` share one.

    A set lies between 2**scale and 2**(scale+1) shingles, or up to a ninth below.
    """
    count = counters[(hashes % np.uint64(COUNTERS)).astype(np.int64)]
    often = count > frequent
    groups = np.maximum((1 << scale) * (100 - PERCENT) // (100 * (GROUP_SHINGLES - 1)), 1)
    group = np.where(often, (ta.mix(hashes) % groups[owner].astype(np.uint64)).astype(np.int64), -1)
    order = np.lexsort((hashes, count, often, owner))
    owner, hashes, often, group = owner[order], hashes[order], often[order], group[order]

    # all but the first frequent shingle of a group count: that many must be missing to lose every pair
    place = np.arange(len(owner))
    by_group = np.lexsort((place, group, owner))
    first = np.ones(len(owner), dtype=bool)
    same = (owner[by_group][1:] == owner[by_group][:-1]) & (group[by_group][1:] == group[by_group][:-1])
    first[by_group[1:]] = ~same
    gain = np.cumsum(~often | ~first)
    begins = np.searchsorted(owner, owner)
    before = np.concatenate([[0], gain])
    missing = sizes - -(-PERCENT * sizes // 100)  # as many may be absent from a similar set
    prefix = before[place] - before[begins] <= missing[owner]

    salt = ta.mix(scale.astype(np.uint64) + np.uint64(1))[owner]
    single = prefix & ~often
    owners, values = [owner[single]], [ta.mix(hashes[single] + salt[single])]
    chosen = by_group[(prefix & often)[by_group]]
    for step in range(1, len(chosen)):
        a, b = chosen[:-step], chosen[step:]
        paired = (owner[a] == owner[b]) & (group[a] == group[b])
        if not paired.any():
            break
        a, b = a[paired], b[paired]
        owners.append(owner[a])
        values.append(ta.mix(ta.mix(hashes[a] + salt[a]) + hashes[b]))
    return np.concatenate(owners), np.concatenate(values)


def sketches(owner: np.ndarray, hashes: np.ndarray, scale: np.ndarray) -> pa.Array:
    """Bits that each shingle flips; two sets differ in at least as many shingles as bits.

    There is about a bit to a shingle, so that long sets don't fill their sketch.
    """
    words = np.maximum((1 << scale) // 64, SKETCH_WORDS)
    at = np.concatenate([[0], np.cumsum(words)])
    bit = ((ta.mix(hashes) >> np.uint64(20)) % (words * 64).astype(np.uint64)[owner]).astype(np.int64)
    flips = np.bincount(at[owner] * 64 + bit, minlength=at[-1] * 64) & 1
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(
        np.packbits(flips.astype(np.uint8), bitorder="little").view(np.int64)))


def contents_of(owner: np.ndarray, hashes: np.ndarray, n: int) -> np.ndarray:
    """A number for each set that only equal sets share; 0 for an empty one."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(ta.mix(hashes * np.uint64(2) + np.uint64(1)))])
    at = np.searchsorted(owner, np.arange(n + 1))
    return np.where(at[1:] > at[:-1], total[at[1:]] - total[at[:-1]] | np.uint64(1), np.uint64(0))


def _lists(owner: np.ndarray, values: np.ndarray, n: int) -> pa.Array:
    order = np.argsort(owner, kind="stable")
    at = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))])
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values[order].view(np.int64)))


def _sign_batches(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters, frequent = model.value
        for batch in batches:
            for start, n, owner, hashes in shingle_sets(batch.column("text")):
                sizes = np.bincount(owner, minlength=n)
                content = contents_of(owner, hashes, n)
                # a partner may be larger by a ninth, and then belong to the next scale
                own, larger = (np.frexp(np.maximum(x, 1))[1].astype(np.int64) - 1
                               for x in (sizes, sizes * 100 // PERCENT))
                found = [signatures(owner, hashes, sizes, counters, frequent, own)]
                both = (larger > own)[owner]
                found.append(signatures(owner[both], hashes[both], sizes, counters, frequent, larger))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(start, n), pa.array(sizes, pa.int64()),
                     pa.array(content.view(np.int64), mask=sizes == 0),
                     _lists(*(np.concatenate(x) for x in zip(*found)), n), sketches(owner, hashes, own)],
                    names=["doc_id", "n_shingles", "content", "signatures", "sketch"])
    return run


def _set_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, n, owner, hashes in shingle_sets(batch.column(0)):
            content = contents_of(owner, hashes, n)
            at = np.searchsorted(owner, np.arange(n + 1)) * 8
            values = pa.LargeBinaryArray.from_buffers(pa.large_binary(), n, [
                None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(hashes)]).cast(pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(content.view(np.int64)), values], names=["content", "shingles"])


def _verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for x, y in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            shared = len(np.intersect1d(x, y, assume_unique=True))
            keep.append(100 * shared >= PERCENT * (len(x) + len(y) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def _may_be_similar() -> Column:
    """Whether the sizes and sketches of two sets allow them to be similar."""
    x, y = F.col("size_a"), F.col("size_b")
    words = F.least(F.size("sketch_a"), F.size("sketch_b"))
    flipped = lambda p, q: F.zip_with(p, q, lambda v, w: v.bitwiseXOR(w))
    # a sketch of twice the length folds into one of the shorter length
    short = lambda s: F.when(F.size(s) > words, flipped(F.slice(s, 1, words), F.slice(s, words + 1, words))).otherwise(F.col(s))
    differ = F.aggregate(flipped(short("sketch_a"), short("sketch_b")), F.lit(0), lambda n, w: n + F.bit_count(w))
    return F.when(100 * F.least(x, y) >= PERCENT * F.greatest(x, y), (100 + PERCENT) * differ <= (100 - PERCENT) * (x + y))


def _side(sets: DataFrame, name: str, *columns: str) -> DataFrame:
    return sets.select(*columns, F.col("content").alias(name), F.col("size").alias(f"size_{name}"),
                       F.col("sketch").alias(f"sketch_{name}"))


def _verified(pairs: DataFrame, sets: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets that are similar enough."""
    pairs = pairs.checkpoint()
    needed = pairs.select(F.explode(F.array("a", "b")).alias("content")).distinct()
    owners = sets.join(needed, "content", "left_semi").select("doc_id")
    shingles = (rows_with_keys(docs, owners, "doc_id").select("text").mapInArrow(_set_batches, "content long, shingles binary")
                .dropDuplicates(["content"]).checkpoint())
    of = lambda name: shingles.select(F.col("content").alias(name), F.col("shingles").alias(f"shingles_{name}"))
    return pairs.join(of("b"), "b").join(of("a"), "a").mapInArrow(_verify_batches, "a long, b long").checkpoint()


def _with_centres(shared: DataFrame, sets: DataFrame) -> DataFrame:
    """Each set of a bucket with the most central set of the bucket.

    The original of many edited copies agrees with most of them, so its buckets are the largest.
    """
    scores = shared.groupBy("content").agg(F.sum("n").alias("score"))
    centres = (shared.join(scores, "content").groupBy("signature")
               .agg(F.max(F.struct("score", "content"))["content"].alias("a")))
    pairs = shared.join(centres, "signature").select("a", F.col("content").alias("b")).where("a <> b").distinct()
    return (pairs.join(_side(sets, "a"), "a").join(_side(sets, "b"), "b").where(_may_be_similar()).select("a", "b"))


def _still_apart(shared: DataFrame, sets: DataFrame, links: DataFrame) -> DataFrame:
    """Pairs of one bucket that no chain of links connects yet."""
    placed = (shared.where("n > 2").join(connected_components(links), F.col("content") == F.col("node"), "left")
              .select("signature", "content", F.coalesce("component", "content").alias("class")))
    mixed = (placed.groupBy("signature").agg(F.min("class").alias("x"), F.max("class").alias("y"))
             .where("x <> y").select("signature"))
    open_sets = placed.join(mixed, "signature").join(sets, "content").checkpoint()
    left, right = (_side(open_sets, x, "signature", F.col("class").alias(f"class_{x}")) for x in "ab")
    return (left.join(right, "signature").where("a < b and class_a <> class_b").where(_may_be_similar())
            .select("a", "b").distinct())


def linked_groups(docs: DataFrame) -> DataFrame:
    """Groups of documents that links connect: doc_id, n_shingles, component_id.

    ``docs`` has doc_id and text.  A document is the set of its distinct three-word shingles, in
    lower case (A to Z only); a text with fewer words is one shingle.  Two documents are linked
    if they share at least ``PERCENT`` of all their shingles.  ``component_id`` is the smallest
    doc_id that links lead to.

    A null text, or one without a word, has no shingles and no links.  Every row gives a row, also
    if a doc_id repeats.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select("doc_id", "text")
    counters = shingle_counts(docs)
    load = float(np.median(counters))
    model = spark.sparkContext.broadcast((counters, load + 5 * load ** 0.5 + FREQUENT))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = docs.mapInArrow(_sign_batches(model), f"doc_id {kind}, n_shingles long, content long, "
                                                   "signatures array<long>, sketch array<long>").checkpoint()
    sets = (signed.where("content is not null").groupBy("content")
            .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"),
                 F.first("signatures").alias("signatures"), F.first("sketch").alias("sketch")).checkpoint())
    members = sets.select("content", F.explode(F.array_distinct("signatures")).alias("signature"))
    buckets = members.groupBy("signature").agg(F.count("*").alias("n")).where("n > 1")
    shared = members.join(buckets, "signature").checkpoint()
    sets = sets.drop("signatures")

    links = _verified(_with_centres(shared, sets), sets, docs)
    links = links.unionByName(_verified(_still_apart(shared, sets, links), sets, docs))
    groups = connected_components(links)
    named = (sets.join(groups, F.col("content") == F.col("node"))
             .groupBy("component").agg(F.min("doc_id").alias("component_id")))
    of_set = (sets.join(groups, F.col("content") == F.col("node"), "left").join(named, "component", "left")
              .select("content", F.coalesce("component_id", "doc_id").alias("component_id")))
    return (signed.select("doc_id", "n_shingles", "content").join(of_set, "content", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
