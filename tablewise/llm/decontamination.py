"""Benchmark items that occur inside documents.

A short test item is a tiny part of a long document, so MinHash signatures of whole documents
cannot find it.  Items are therefore partitioned by size, and documents are searched in
overlapping windows of a size that fits each partition.  Windows and items that agree in a
register are candidates, and each is verified by the exact share of the item's shingles that
the whole document contains.  Items of fewer words than a shingle are looked up as whole runs of words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.words import mix, shingle_hashes, slices, text_bytes, word_hashes
from tablewise.session import workspace

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
# Two words that follow one another are ordinary language and no sign of a leak.
SHORTEST_RUN = 3
# An item fills at least a fifth of some window, so 64 registers miss it once in a million times.
REGISTERS = 64
# Items are sent to the tasks in blocks of about this many bytes of text.
BLOCK_BYTES = 16_000_000

_SEEDS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64))


class SizePartition(NamedTuple):
    """Items of ``size / 2`` to ``size`` shingles: the values of their registers in order, and the item of each."""

    size: int
    values: np.ndarray
    items: np.ndarray


class WordRuns(NamedTuple):
    """Items of exactly ``words`` words: their hashes in order, and the item of each."""

    words: int
    values: np.ndarray
    items: np.ndarray


class ItemIndex(NamedTuple):
    ids: np.ndarray
    shingles: list[np.ndarray]
    every: np.ndarray
    partitions: list[SizePartition]
    runs: list[WordRuns]


def _signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each register's hash function over a set of shingles."""
    return mix(shingles[:, None] ^ _SEEDS).min(0)


def index_items(ids: list[int], texts: list[str | None], shingle_words: int = SHINGLE_WORDS) -> ItemIndex:
    words, first = word_hashes(*text_bytes(pa.array(texts, pa.string())))
    hashes, at = shingle_hashes(words, first, shingle_words)
    sets = [np.unique(hashes[a:b]) for a, b in zip(at, at[1:])]
    size_of = np.array([1 << int(len(s) - 1).bit_length() if len(s) else 0 for s in sets])
    partitions = []
    for size in np.unique(size_of[size_of > 0]):
        own = np.flatnonzero(size_of == size)
        values = np.concatenate([_signature(sets[i]) for i in own])
        order = np.argsort(values)
        partitions.append(SizePartition(int(size), values[order], np.repeat(own, REGISTERS)[order]))
    runs = []
    for length in range(SHORTEST_RUN, shingle_words):
        own = np.flatnonzero(np.diff(first) == length)
        if len(own):
            # A text of this length has one shingle, whatever the shingle size.
            values, start = shingle_hashes(words, first, length)
            order = np.argsort(values[start[own]])
            runs.append(WordRuns(length, values[start[own]][order], own[order]))
    return ItemIndex(np.array(ids), sets, np.unique(np.concatenate([*sets, np.zeros(0, np.uint64)])), partitions, runs)


def _matches(values: np.ndarray, sought: np.ndarray) -> np.ndarray:
    """Numbers of the entries of the sorted ``values`` that equal a sought value."""
    low, high = np.searchsorted(values, sought), np.searchsorted(values, sought, "right")
    hit = high > low
    return np.concatenate([np.arange(a, b) for a, b in zip(low[hit], high[hit])]) if hit.any() else np.zeros(0, np.int64)


def candidates(index: ItemIndex, shingles: np.ndarray, shared: np.ndarray) -> set[int]:
    """Items that agree in a register with a window of the text.

    ``shared`` are the positions of shingles that some item has: a register can only agree
    through one of them, so the other windows need no signature.
    """
    found: set[int] = set()
    for size, values, items in index.partitions:
        step = shared // size
        for start in np.unique(np.concatenate([step, np.maximum(step - 1, 0)])) * size:
            found.update(items[_matches(values, _signature(shingles[start : start + 2 * size]))].tolist())
    return found


def _short_items(index: ItemIndex, words: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
    """(text, item) for every item of fewer words than a shingle that a text holds as a run."""
    found: set[tuple[int, int]] = set()
    for length, values, items in index.runs:
        hashes, at = shingle_hashes(words, first, length)
        for place in np.flatnonzero(np.isin(hashes, values)):
            text = int(np.searchsorted(at, place, "right")) - 1
            found.update((text, int(item)) for item in items[_matches(values, hashes[place : place + 1])])
    return found


def _search(batches: Iterator[pa.RecordBatch], index: Broadcast, shingle_words: int, containment: float) -> Iterator[pa.RecordBatch]:
    items = index.value
    known = np.zeros(1 << 20, bool)
    known[items.every & np.uint64((1 << 20) - 1)] = True
    for whole in batches:
        for batch in slices(whole, "text"):
            words, first_word = word_hashes(*text_bytes(batch["text"]))
            hashes, at = shingle_hashes(words, first_word, shingle_words)
            shared = np.flatnonzero(known[hashes & np.uint64((1 << 20) - 1)])
            shared = shared[np.isin(hashes[shared], items.every)]
            docs, first = np.unique(np.searchsorted(at, shared, "right") - 1, return_index=True)
            rows = [(text, int(items.ids[item]), 1.0) for text, item in sorted(_short_items(items, words, first_word))]
            for doc, own in zip(docs, np.split(shared, first[1:])):
                shingles = hashes[at[doc] : at[doc + 1]]
                for item in sorted(candidates(items, shingles, own - at[doc])):
                    share = float(np.isin(items.shingles[item], shingles).mean())
                    if share >= containment:
                        rows.append((doc, int(items.ids[item]), share))
            doc, item, share = zip(*rows) if rows else ((), (), ())
            ids = batch["doc_id"].take(pa.array(doc, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids, pa.array(item, pa.int64()), pa.array(share, pa.float64())], names=["doc_id", "item_id", "containment"])


def find_leaks(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, item_id, containment) for every item that a document holds as a passage.

    ``docs`` has doc_id and text, ``items`` item_id and text; other columns are ignored.
    ``containment`` is the share of the item's distinct shingles that occur in the document.
    An item of fewer than ``shingle_words`` words matches wherever all its words follow one
    another, and an item of one or two words only a document that consists of just these words;
    null and empty texts match nothing.  Repeated items and documents
    count once, and rows without an id are ignored.  Items of any number are searched for, in
    blocks of bounded size that each read the documents once.
    """
    spark = docs.sparkSession
    rows = docs.where("doc_id is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    items = items.where("item_id is not null and text is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = items.agg(F.sum(F.octet_length("text") + 64)).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    found = []
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toPandas()
        index = spark.sparkContext.broadcast(index_items(own["item_id"].tolist(), own["text"].tolist(), shingle_words))
        search = partial(_search, index=index, shingle_words=shingle_words, containment=containment)
        found.append(rows.mapInArrow(search, "doc_id long, item_id long, containment double"))
    return reduce(DataFrame.union, found).groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document of the corpus."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def without_leaks(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold a benchmark item."""
    path = f"{workspace(docs.sparkSession, 'leaks')}/documents"
    find_leaks(docs, items).select("doc_id").distinct().write.parquet(path)
    return docs.join(docs.sparkSession.read.parquet(path), "doc_id", "left_anti").select(docs.columns)
