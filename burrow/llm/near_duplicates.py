"""Near-duplicate documents by weighted MinHash over five-word shingles.

Each text is a set of word shingles weighted by count and rarity.  Improved consistent weighted
sampling (Ioffe, 2010) draws samples from it such that two texts share a sample with a chance
equal to their weighted Jaccard similarity.  Texts that share all samples of a band are
candidates; a candidate pair counts only if its exact weighted Jaccard similarity is high enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burrow.llm import text_arrays as ta
from burrow.llm.components import connected_components
from burrow.session import checkpoint_root

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: A pair of similarity 0.8 shares one of 12 bands of 4 samples with a chance of 0.998.
BANDS, BAND_SAMPLES = 12, 4
#: Document frequencies are kept in this many hashed counters, whatever the corpus size.
COUNTERS = 1 << 20
#: How far rarity moves a shingle's weight: the commonest shingle weighs 0.8, a unique one 1.
#: With more, a large group of near copies makes its own text common and falls apart.
RARITY = 0.2

_SEGMENT = 1 << 14
_ID_BITS = 44


def shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text and their counts.

    The upper bits of a shingle hold the number of its text, the lower ``_ID_BITS`` its hash,
    and they are in order.
    """
    starts, ends, first = ta.words(data, offsets, ta.WORD_BYTES)
    hashes, first = ta.windows(ta.word_hashes(data, starts, ends), first, SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(offsets) - 1, dtype=np.uint64), np.diff(first))
    return np.unique(owner << np.uint64(_ID_BITS) | hashes >> np.uint64(64 - _ID_BITS),
                     return_counts=True)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counters, texts = np.zeros(COUNTERS, dtype=np.int64), 0
    for batch in batches:
        for _, data, offsets in ta.slices(batch.column(0), lower=True):
            keys, _ = shingles(data, offsets)
            counters += np.bincount((keys & np.uint64(COUNTERS - 1)).astype(np.int64),
                                    minlength=COUNTERS)
            texts += len(offsets) - 1
    parts = counters.reshape(-1, _SEGMENT).astype(np.int64)
    yield pa.RecordBatch.from_arrays(
        [pa.array([*range(len(parts)), -1], pa.int32()),
         pa.array([*(p.tobytes() for p in parts), np.int64(texts).tobytes()], pa.binary())],
        names=["segment", "counts"])


def _sum_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for segment, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts = np.frombuffer(counts, dtype=np.int64)
            total[segment] = total[segment] + counts if segment in total else counts
    yield pa.RecordBatch.from_arrays(
        [pa.array(list(total), pa.int32()), pa.array([x.tobytes() for x in total.values()],
                                                     pa.binary())], names=["segment", "counts"])


def rarity_weights(docs: DataFrame) -> np.ndarray:
    """A weight for every counter, from how many of all texts have a shingle that falls in it."""
    schema = "segment int, counts binary"
    rows = (docs.select("text").mapInArrow(_count_batches, schema)
            .repartition(COUNTERS // _SEGMENT, "segment").mapInArrow(_sum_segments, schema)
            .toArrow())
    found = dict(zip(rows["segment"].to_pylist(), rows["counts"].to_pylist()))
    n = int(np.frombuffer(found.pop(-1, np.int64(0).tobytes()), np.int64)[0])
    df = np.zeros(COUNTERS)
    for segment, counts in found.items():
        df[segment * _SEGMENT:(segment + 1) * _SEGMENT] = np.frombuffer(counts, np.int64)
    df = np.clip(df - np.median(df), 1, max(n, 1))  # without the chance load of a counter
    rare = 1 - np.log(df) / np.log(n) if n > 1 else np.ones(COUNTERS)
    return (1 - RARITY * (1 - rare)).astype(np.float32)


def weights_of(keys: np.ndarray, counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    return counts.astype(np.float32) * rarity[(keys & np.uint64(COUNTERS - 1)).astype(np.int64)]


def consistent_samples(keys: np.ndarray, weights: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The weighted samples of each text that has shingles, one row per text."""
    ids = keys & np.uint64((1 << _ID_BITS) - 1)
    log_w = np.log(weights)
    low, scale = np.uint64(0xFFFFFFFF), np.float32(2.0 ** -32)
    out = np.zeros((len(first), BANDS * BAND_SAMPLES), dtype=np.uint64)
    for k in range(out.shape[1]):
        h = ta.mix(ids + np.uint64((k + 1) << _ID_BITS))
        g = h * np.uint64(0x9E3779B97F4A7C15)
        g ^= g >> np.uint64(29)
        u1, u2 = ((h >> np.uint64(32)).astype(np.float32) + 0.5) * scale, \
            ((h & low).astype(np.float32) + 0.5) * scale
        u3, u4 = ((g >> np.uint64(40)).astype(np.float32) + 0.5) * np.float32(2.0 ** -24), \
            ((g >> np.uint64(16) & np.uint64(0xFFFFFF)).astype(np.float32) + 0.5) * np.float32(2.0 ** -24)
        shift = (h ^ g) & np.uint64(0xFFFFFF)
        r = -np.log(u1 * u2)
        beta = shift.astype(np.float32) * np.float32(2.0 ** -24)
        t = np.floor(log_w / r + beta)
        a = np.log(-np.log(u3 * u4)) - r * (t - beta + 1)
        bits = a.astype(np.float32).view(np.uint32)
        order = np.where(bits >> 31, ~bits, bits | np.uint32(1 << 31)).astype(np.uint64)
        tag = (ids + t.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B1)) & low
        out[:, k] = np.minimum.reduceat(order << np.uint64(32) | tag, first) & low
    return out


def _sign_batches(rarity):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            content, bands = [], []
            for _, data, offsets in ta.slices(batch.column("text"), lower=True):
                keys, counts = shingles(data, offsets)
                owner = (keys >> np.uint64(_ID_BITS)).astype(np.int64)
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                own = np.zeros(len(offsets) - 1, dtype=np.uint64)
                band = np.zeros((len(offsets) - 1, BANDS), dtype=np.uint64)
                if len(keys):
                    has = owner[first]
                    ids = keys & np.uint64((1 << _ID_BITS) - 1)
                    own[has] = np.add.reduceat(ta.mix(ids * np.uint64(2) + np.uint64(1))
                                               * counts.astype(np.uint64), first) | np.uint64(1)
                    samples = consistent_samples(keys, weights_of(keys, counts, rarity.value), first)
                    for b in range(BANDS):
                        h = np.full(len(first), b + 1, dtype=np.uint64)
                        for s in range(BAND_SAMPLES):
                            h = ta.mix(h + samples[:, b * BAND_SAMPLES + s])
                        band[has, b] = h
                content.append(own)
                bands.append(band)
            own = np.concatenate(content) if content else np.zeros(0, np.uint64)
            flat = np.concatenate(bands).ravel() if bands else np.zeros(0, np.uint64)
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(own) + 1) * BANDS, pa.int32()), pa.array(flat.view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(own.view(np.int64), mask=own == 0), lists],
                names=["doc_id", "content", "bands"])
    return run


def weighted_jaccard(a: pa.Array, b: pa.Array, rarity: np.ndarray) -> np.ndarray:
    """The weighted Jaccard similarity of each pair of texts."""
    sets = []
    for texts in (a, b):
        parts = [(s, *shingles(d, o)) for s, d, o in ta.slices(texts, lower=True)]
        keys = np.concatenate([k + (np.uint64(s) << np.uint64(_ID_BITS)) for s, k, _ in parts])
        sets.append((keys, weights_of(keys, np.concatenate([c for _, _, c in parts]), rarity)))
    (x, wx), (y, wy) = sets
    rows = lambda keys: (keys >> np.uint64(_ID_BITS)).astype(np.int64)
    at = np.minimum(np.searchsorted(y, x), max(len(y) - 1, 0))
    both = y[at] == x if len(y) else np.zeros(len(x), bool)
    shared = np.bincount(rows(x[both]), np.minimum(wx[both], wy[at[both]]), len(a))
    total = np.bincount(rows(x), wx, len(a)) + np.bincount(rows(y), wy, len(a)) - shared
    return np.where(total > 0, shared / np.where(total > 0, total, 1), 0.0)


def _verify_batches(rarity, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = np.cumsum(pa.compute.add(
                pa.compute.binary_length(batch.column("text_a")).fill_null(0),
                pa.compute.binary_length(batch.column("text_b")).fill_null(0)).to_numpy(
                    zero_copy_only=False).astype(np.int64)) // (4 * ta.SLICE_BYTES)
            edges = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(size)]
            for start, end in zip(edges, edges[1:]):
                part = batch.slice(start, end - start)
                if not len(part):
                    continue
                sim = weighted_jaccard(part.column("text_a"), part.column("text_b"), rarity.value)
                yield pa.RecordBatch.from_arrays([part.column("a"), part.column("b")],
                                                 names=["a", "b"]).filter(pa.array(sim >= similarity))
    return run


def _prefix_batches(rarity, similarity: float):
    """Each text's rarest shingles, as many as any text similar to it must share one of."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, data, offsets in ta.slices(batch.column("text"), lower=True):
                keys, counts = shingles(data, offsets)
                if not len(keys):
                    continue
                w = weights_of(keys, counts, rarity.value).astype(np.float64)
                owner = (keys >> np.uint64(_ID_BITS)).astype(np.int64)
                ids = (keys & np.uint64((1 << _ID_BITS) - 1)).astype(np.int64)
                rare = rarity.value[ids & (COUNTERS - 1)]
                order = np.lexsort((ids, -rare, owner))  # any order works if all texts use it
                w, owner, ids = w[order], owner[order], ids[order]
                total = np.bincount(owner, w)
                before = np.concatenate([[0.0], np.cumsum(w)[:-1]])
                before -= before[np.searchsorted(owner, owner)]
                total, rest = total[owner], total[owner] - before
                keep = rest >= (similarity - 1e-6) * total
                yield pa.RecordBatch.from_arrays(
                    [batch.column("rep").take(pa.array(owner[keep] + start)), pa.array(ids[keep]),
                     pa.array(rest[keep]), pa.array(total[keep])],
                    names=["rep", "shingle", "rest", "total"])
    return run


def _similar(pairs: DataFrame, texts: DataFrame, rarity, similarity: float) -> DataFrame:
    """The pairs (a, b) of text representatives whose texts are similar enough."""
    kind = texts.schema["rep"].dataType.simpleString()
    return (pairs.join(texts.select(F.col("rep").alias("b"), F.col("text").alias("text_b")), "b")
            .join(texts.select(F.col("rep").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b")
            .mapInArrow(_verify_batches(rarity, similarity), f"a {kind}, b {kind}").checkpoint())


def _centre_pairs(shared: DataFrame) -> DataFrame:
    """Compare every text of a bucket with the bucket's most central one.

    The original of many edited copies agrees with most of them in every band, so the sum of
    its buckets' sizes is the largest.
    """
    scores = shared.groupBy("rep").agg(F.sum("n").alias("score"))
    centres = (shared.join(scores, "rep").groupBy("bucket")
               .agg(F.max(F.struct("score", "rep")).alias("top"))
               .select("bucket", F.col("top.rep").alias("a")))
    return (shared.join(centres, "bucket").where("a <> rep")
            .select("a", F.col("rep").alias("b")).distinct())


def _remaining_pairs(shared: DataFrame, classes: DataFrame, texts: DataFrame, rarity,
                     similarity: float) -> DataFrame:
    """Pairs that could still join two classes met in one bucket.

    Similar texts share one of their rarest shingles, and from the first one that they share
    on, each has enough weight left for the whole overlap.  Edited copies of one original fail
    this unless they are that similar, so a large group does not turn into all its pairs.
    """
    kind = texts.schema["rep"].dataType.simpleString()
    placed = (shared.join(classes, F.col("rep") == F.col("node"), "left")
              .select("rep", "bucket", F.coalesce("component", "rep").alias("class_id")))
    mixed = (placed.groupBy("bucket").agg(F.min("class_id").alias("x"), F.max("class_id").alias("y"))
             .where("x <> y").select("bucket"))
    open_texts = placed.join(mixed, "bucket").select("rep", "class_id").distinct().checkpoint()
    rare = (texts.join(open_texts.select("rep"), "rep").select("rep", "text")
            .mapInArrow(_prefix_batches(rarity, similarity), f"rep {kind}, shingle long, rest double, total double")
            .join(open_texts, "rep").select("shingle", "rep", "class_id", "rest", "total").checkpoint())
    several = (rare.groupBy("shingle").agg(F.min("class_id").alias("x"), F.max("class_id").alias("y"))
               .where("x <> y").select("shingle"))
    rare = rare.join(several, "shingle")
    side = lambda s: rare.select("shingle", *(F.col(c).alias(f"{c}_{s}") for c in rare.columns[1:]))
    overlap = (similarity / (1 + similarity) - 1e-6) * (F.col("total_a") + F.col("total_b"))
    return (side("a").join(side("b"), "shingle")
            .where("rep_a < rep_b and class_id_a <> class_id_b")
            .where(F.least("rest_a", "rest_b") >= overlap)
            .select(F.col("rep_a").alias("a"), F.col("rep_b").alias("b")).distinct())


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Put every document in a class of near duplicates: doc_id, class_id, copies.

    ``docs`` has doc_id and text.  Two documents are linked if the weighted Jaccard similarity
    of their shingles reaches ``similarity``; classes are what links connect.  ``class_id`` is
    the smallest doc_id of the class, ``copies`` the documents with exactly the same shingles.

    Case and punctuation don't count.  A text of fewer than five words is one shingle.  A null
    text, or one without a word, is a class of its own.  A repeated doc_id gives one row; rows
    without a doc_id are left out.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    rarity = spark.sparkContext.broadcast(rarity_weights(docs))
    kind = docs.schema["doc_id"].dataType.simpleString()
    signed = docs.mapInArrow(_sign_batches(rarity),
                             f"doc_id {kind}, content long, bands array<long>").checkpoint()
    # texts with the same shingles share a content value; the least id stands for them
    contents = (signed.where("content is not null").groupBy("content")
                .agg(F.min("doc_id").alias("rep"), F.count("*").alias("copies"),
                     F.first("bands").alias("bands")).checkpoint())
    members = contents.select("rep", F.explode("bands").alias("bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = members.join(sizes, "bucket").checkpoint()
    texts = (docs.withColumnRenamed("doc_id", "rep").join(shared.select("rep").distinct(), "rep")
             .dropDuplicates(["rep"]).checkpoint())
    links = _similar(_centre_pairs(shared), texts, rarity, similarity)
    more = _remaining_pairs(shared, connected_components(links), texts, rarity, similarity)
    classes = connected_components(links.unionByName(_similar(more, texts, rarity, similarity)))
    of_content = (contents.join(classes, F.col("rep") == F.col("node"), "left")
                  .select("content", "copies", F.coalesce("component", "rep").alias("class_id")))
    return (signed.select("doc_id", "content").join(of_content, "content", "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("class_id", "doc_id")).alias("class_id"),
                                   F.max(F.coalesce("copies", F.lit(1))).alias("copies")))
