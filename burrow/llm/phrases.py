"""Phrase collocations: word sequences that occur far more often than their parts suggest.

Texts are cut by prefix-free parsing.  A chunk ends where the text itself says so, at a pair of
words whose hash is a multiple of ``CHUNK_WORDS``, and overlaps the next chunk by that pair.  So a
passage that many texts share falls into the same chunks everywhere.  Each distinct chunk is kept
once, with its frequency, and phrases are counted inside distinct chunks only.  A phrase belongs
to the chunk in which it starts before the overlap, so overlaps count once.

A phrase can't be frequent unless all its word pairs are.  Pairs are therefore counted first, by
hash, and the frequent ones are marked in a bitmap of fixed size.  A pair that is marked by
chance only costs time, since the phrases themselves are counted by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from burrow.llm import text_arrays as ta
from burrow.session import checkpoint_root, work_dir

MAX_WORDS = 3
MIN_COUNT = 10
#: Mean number of words from the start of one chunk to that of the next.
CHUNK_WORDS = 32
#: Bits of the frequent pairs' bitmap (16 MB), a multiple of the 32,768 that one row of it holds.
BITMAP_BITS = 1 << 27
UNKNOWN = "und"

_STOPS = ta.byte_set(b".,;:!?\n\x0b\x0c\r")
_WORD_BYTES = ~(_STOPS | ta.byte_set(b" \t"))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BLANK, _STOP = ord(" "), ord("\n")
_OVERLAP = MAX_WORDS - 1


def _ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all ranges one after the other, and where each begins."""
    at = np.concatenate([[0], np.cumsum(ends - starts)])
    return data[np.arange(at[-1]) + np.repeat(starts - at[:-1], ends - starts)], at


def _strings(data: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(at) - 1, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data))


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """A hash of each word together with the next one."""
    return ta.mix(hashes[:-1] * np.uint64(3) + ta.mix(hashes[1:]))


def _chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut texts into chunks: words in lower case, apart by a blank, or a line end between pieces."""
    for batch in batches:
        for text, data, offsets in ta.slices(batch.column("text")):
            data = _LOWER[data]
            starts, ends, first = ta.words(data, offsets, _WORD_BYTES)
            if not len(starts):
                continue
            stops = np.cumsum(_STOPS[data])
            owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
            plain, at = _ranges(np.append(data, np.uint8(0)), starts, ends + 1)
            plain[at[1:-1] - 1] = np.where(stops[starts[1:]] > stops[starts[:-1]], _STOP, _BLANK)

            hashes = ta.word_hashes(data, starts, ends)
            begins = np.zeros(len(starts), dtype=bool)
            begins[:-1] = _pairs(hashes) % np.uint64(CHUNK_WORDS) == 0
            last_of_text = first[1:][owner] - 1
            begins &= np.arange(len(starts)) < last_of_text  # the pair lies in one text
            begins[first[:-1][np.diff(first) > 0]] = True
            a = np.flatnonzero(begins)
            follows = np.append(a[1:], len(starts))
            whole = follows > last_of_text[a]  # the last chunk of its text has no overlap
            b = np.where(whole, last_of_text[a], np.minimum(follows + _OVERLAP - 1, last_of_text[a]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("lang").take(pa.array(owner[a] + text)),
                 _strings(*_ranges(plain, at[a], at[b + 1] - 1)).cast(pa.string()),
                 pa.array(np.where(whole, b - a + 1, follows - a), pa.int32())],
                names=["lang", "chunk", "own_words"])


def chunk_dictionary(docs: DataFrame) -> DataFrame:
    """Every distinct chunk of each language (lang, chunk, own_words) with its frequency n.

    ``own_words`` says how many words lie before the overlap with the next chunk.
    """
    lang = F.coalesce("lang", F.lit(UNKNOWN)).alias("lang")
    return (docs.where("text is not null").select(lang, "text")
            .mapInArrow(_chunk_batches, "lang string, chunk string, own_words int")
            .groupBy("lang", "chunk", "own_words").agg(F.count("*").alias("n")))


class _Chunks:
    """Words of a batch of chunks, and the pairs and phrases that start at each."""

    def __init__(self, batch: pa.RecordBatch, first_row: int, data: np.ndarray, offsets: np.ndarray):
        starts, ends, first = ta.words(data, offsets, _WORD_BYTES)
        self.data, self.starts, self.ends = data, starts, ends
        rows = slice(first_row, first_row + len(offsets) - 1)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        own_words = batch.column("own_words").to_numpy()[rows]
        self.owned = np.arange(len(starts)) - first[owner] < own_words[owner]
        self.weight = batch.column("n").to_numpy()[rows][owner]
        lang = batch.column("lang").slice(first_row, len(offsets) - 1).dictionary_encode()
        names = lang.dictionary.to_pylist()
        salt = np.array([hash_of_name(x) for x in names], dtype=np.uint64)[lang.indices.to_numpy()]
        self.lang = lang.take(pa.array(owner))
        piece = np.cumsum(data == _STOP)[starts] if len(data) else starts
        self.together = (owner[1:] == owner[:-1]) & (piece[1:] == piece[:-1])
        self.pairs = ta.mix(_pairs(ta.word_hashes(data, starts, ends)) + salt[owner[:-1]]) if len(starts) else \
            np.zeros(0, np.uint64)


def hash_of_name(name: str) -> int:
    """A 64-bit number for a short name, the same in every process."""
    value = 14695981039346656037
    for byte in name.encode():
        value = (value ^ byte) * 1099511628211 % (1 << 64)
    return value


def _pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in ta.slices(batch.column("chunk")):
            c = _Chunks(batch, row, data, offsets)
            ours = c.together & c.owned[:-1]
            pairs, where = np.unique(c.pairs[ours], return_inverse=True)
            counts = np.zeros(len(pairs), dtype=np.int64)
            np.add.at(counts, where, c.weight[:-1][ours])
            yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(counts)], names=["pair", "n"])


def frequent_pairs(chunks: DataFrame, min_count: int) -> np.ndarray:
    """A bitmap in which the pair hashes with at least ``min_count`` occurrences are marked."""
    frequent = (chunks.mapInArrow(_pair_batches, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
                .where(F.col("n") >= min_count))
    slot = F.pmod("pair", F.lit(BITMAP_BITS)) + 1  # buckets and positions count from 1 and from 0
    rows = (frequent.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).toArrow())
    bitmap = np.zeros(BITMAP_BITS // 8, dtype=np.uint8)
    for bucket, bits in zip(rows["bucket"].to_pylist(), rows["bits"].to_pylist()):
        bitmap[(bucket - 1) * len(bits):bucket * len(bits)] = np.frombuffer(bits, np.uint8)
    return bitmap


def _phrase_batches(bitmap):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in ta.slices(batch.column("chunk")):
                c = _Chunks(batch, row, data, offsets)
                if not len(c.starts):
                    continue
                slot = (c.pairs % np.uint64(BITMAP_BITS)).astype(np.int64)
                pair = c.together & (bitmap.value[slot >> 3] >> (slot & 7).astype(np.uint8) & 1).astype(bool)
                here, tables = c.owned.copy(), []
                for size in range(1, MAX_WORDS + 1):
                    if size > 1:  # the phrase goes on by one word if the pair at its end is frequent
                        here = here[:-1] & pair[size - 2:]
                    at = np.flatnonzero(here)
                    if not len(at):
                        break
                    tables.append(pa.table({
                        "lang": c.lang.take(pa.array(at)).cast(pa.string()),
                        "phrase": _strings(*_ranges(c.data, c.starts[at], c.ends[at + size - 1])).cast(pa.string()),
                        "size": pa.array(np.full(len(at), size, np.int32)), "n": pa.array(c.weight[at], pa.int64())}))
                counted = pa.concat_tables(tables).group_by(["lang", "phrase", "size"]).aggregate([("n", "sum")])
                yield from counted.rename_columns(["lang", "phrase", "size", "n"]).combine_chunks().to_batches()
    return run


def count_phrases(docs: DataFrame, min_count: int) -> DataFrame:
    """Occurrences n of every word, and of every phrase with at least ``min_count`` of them.

    Columns: lang, phrase (its words apart by a blank), size in words, n.  Rarer phrases may be
    present too.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    path = f"{work_dir(spark, 'phrases')}/chunks"
    chunk_dictionary(docs).write.parquet(path)
    chunks = spark.read.parquet(path)
    bitmap = spark.sparkContext.broadcast(frequent_pairs(chunks, min_count))
    return (chunks.mapInArrow(_phrase_batches(bitmap), "lang string, phrase string, size int, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")))


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, top: int = 2000, min_count: int = MIN_COUNT, cover_percent: int = 50) -> DataFrame:
    """The strongest phrases of each language: lang, rank, phrase, a, l, r, n, score.

    ``docs`` has text and lang.  Words are in lower case (A to Z only), and no phrase crosses one of
    ``.,;:!?`` or a line end.  ``a`` counts the phrase (two or three words, at least ``min_count``
    times), ``n`` all words of its language.  A phrase is cut where its parts, found ``l`` and ``r``
    times, explain it best: ``score`` is a million times a*a/(l*r), rounded down, at the cut where it
    is least, the first of equals.  A phrase inside a longer one that makes up ``cover_percent`` of
    its occurrences is left out.

    A null language is ``und``.  Null and empty texts have no words, and repeated rows all count.
    Equal scores are ordered by ``a`` and then by the phrase's bytes.
    """
    counts = count_phrases(docs, min_count).checkpoint()
    totals = counts.where("size = 1").groupBy("lang").agg(F.sum("n").alias("n"))
    frequent = counts.where(F.col("n") >= min_count)
    phrases = (frequent.where("size > 1").withColumnRenamed("n", "a")
               .withColumn("words", F.split("phrase", " ")).checkpoint())

    side = lambda name: frequent.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    exact = lambda name: F.col(name).cast("decimal(18,0)")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .withColumns({"l_part": _part(1, F.col("k")), "r_part": _part(F.col("k") + 1, F.col("size") - F.col("k"))})
            .join(side("l"), ["lang", "l_part"]).join(side("r"), ["lang", "r_part"])
            .withColumn("score", F.expr("1000000 * {a} * {a} div ({l} * {r})".format(
                **{x: f"cast({x} as decimal(18,0))" for x in "alr"}))))
    scored = (cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda length: F.transform(
        F.sequence(F.lit(1), F.col("size") - length + 1), lambda at: _part(at, length))))
    covers = (phrases.where("size > 2").select("lang", F.col("a").alias("longer"), F.explode(inner).alias("phrase"))
              .groupBy("lang", "phrase").agg(F.max("longer").alias("longer")))
    kept = (scored.join(covers, ["lang", "phrase"], "left")
            .where(F.coalesce(100 * F.col("longer") < cover_percent * F.col("a"), F.lit(True))))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
