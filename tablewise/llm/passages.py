"""Removal of passages that repeat across a corpus, found with compressed FM-indexes.

Every word covered by a run of 20 words that also starts earlier in the corpus goes.  Runs are dealt
to shards by content, so that equal ones meet.  The words of a shard are indexed by their
Burrows-Wheeler transform in a wavelet tree of packed bits.  The shard's documents then stream
through the index: backward search extends the match before every word, all of them at once, and
gives its length (a matching statistic) with the interval of the index that it fills.  Where it
reaches 20 words, the runs in one interval are equal, and all but the earliest are repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.pieces import Pieces, compare_parts, covered, exchange, find_pieces, seen_before
from tablewise.llm.words import slices, text_bytes, word_hashes
from tablewise.session import workspace

PASSAGE_WORDS = 20
ANCHOR_WORDS = 5
# The pieces of an anchor with more different ones than this are compared part by part, spread over all tasks.
CROWDED = 1000
# Neighbouring runs in such a part, which is cut ever smaller.
FAR_RUNS = (4, 1)

_WORD_BYTE = np.ones(256, bool)
_WORD_BYTE[[32, *range(9, 14)]] = False


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    return word_hashes(*text_bytes(texts), _WORD_BYTE, fold=False)


def word_pieces(texts: pa.Array, length: int = PASSAGE_WORDS) -> Pieces:
    """The texts as pieces of runs of ``length`` words."""
    return find_pieces(*_words(texts), length, min(ANCHOR_WORDS, length))


def sorted_suffixes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Where the suffixes of ``symbols`` start, in the order of their first ``length`` symbols."""
    n, bits = len(symbols), int(symbols.max(initial=1)).bit_length()
    size = min(62 // bits, length)
    padded, key = np.concatenate([symbols, np.zeros(size, np.int64)]), np.zeros(n, np.int64)
    for k in range(size):
        key = key << bits | padded[k : n + k]
    while True:
        suffixes = np.argsort(key)
        if size >= length:
            return suffixes
        rank = np.empty(n, np.int64)
        rank[suffixes] = np.cumsum(np.diff(key[suffixes], prepend=key[suffixes[0]]) > 0)
        if rank[suffixes[-1]] == n - 1:
            return suffixes
        key = rank * (n + 1)
        key[:-size] += rank[size:] + 1
        size *= 2


class FMIndex:
    """A text of whole numbers, searched backwards for many patterns at once.

    0 ends each part of the text, the last one too, and is never searched for.  The Burrows-Wheeler
    transform is kept as one row of packed bits per bit of a symbol, with a count before every 64.
    Patterns have up to ``length`` symbols.
    """

    def __init__(self, symbols: np.ndarray, length: int) -> None:
        self.size, highest = len(symbols), int(symbols.max(initial=1))
        last = symbols[sorted_suffixes(symbols, length) - 1]
        self.levels: list[tuple[int, np.ndarray, np.ndarray, int]] = []
        for bit in reversed(range(highest.bit_length())):
            ones = (last >> bit & 1).astype(bool)
            packed = np.zeros(self.size // 64 + 1, np.uint64)
            packed.view(np.uint8)[: (self.size + 7) // 8] = np.packbits(ones, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed[:-1]), dtype=np.int64)])
            self.levels.append((bit, packed, before, self.size - int(np.count_nonzero(ones))))
            last = np.concatenate([last[~ones], last[ones]])
        known = np.arange(highest + 1)
        # From a symbol's place in the last level to that of the suffixes that begin with it.
        begin = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=highest + 1))[:-1]])
        self.shift = begin - self._descend(known, np.zeros(len(known), np.int64))

    def _descend(self, symbol: np.ndarray, place: np.ndarray) -> np.ndarray:
        for bit, packed, before, zeros in self.levels:
            word = place >> 6
            below = (np.uint64(1) << (place & 63).astype(np.uint64)) - np.uint64(1)
            ones = before[word] + np.bitwise_count(packed[word] & below)
            place = np.where(symbol >> bit & 1, zeros + ones, place - ones)
        return place

    def extend(self, symbol: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The intervals of suffixes that begin with ``symbol`` and go on as those from ``low`` to ``high``."""
        found = self._descend(np.concatenate([symbol, symbol]), np.concatenate([low, high]))
        return found[: len(low)] + self.shift[symbol], found[len(low) :] + self.shift[symbol]

    def matching_statistics(self, text: np.ndarray, ends: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """For each end: how many symbols before it, up to ``longest``, the index has at least twice, and where their interval begins."""
        matched, begin = np.zeros(len(ends), np.int64), np.zeros(len(ends), np.int64)
        alive, low, high = np.arange(len(ends)), np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        for k in range(1, longest + 1):
            low, high = self.extend(text[ends[alive] - k], low, high)
            again = high - low > 1
            alive, low, high = alive[again], low[again], high[again]
            matched[alive], begin[alive] = k, low
            if not len(alive):
                break
        return matched, begin


def repeated_runs(ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray, words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans (id, begin, end) of runs of ``length`` words in some pieces that are also earlier in another.

    Each piece has an id, its start in the text and its size; ``words`` has the words of all.
    """
    at = np.concatenate([[0], np.cumsum(sizes)])
    order = np.lexsort((starts, ids))
    ids, starts, sizes = ids[order], starts[order], sizes[order]
    place = np.cumsum(sizes + 1) - sizes - 1
    piece = np.repeat(np.arange(len(ids)), sizes)
    within = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    symbols = np.zeros(len(words) + len(ids), np.int64)
    symbols[place[piece] + within] = np.unique(words, return_inverse=True)[1][at[order][piece] + within] + 1
    chosen = within + length <= sizes[piece]
    piece, within = piece[chosen], within[chosen]
    index = FMIndex(symbols, length)
    matched, interval = index.matching_statistics(symbols, place[piece] + within + length, length)
    found = np.flatnonzero(matched >= length)
    # Pieces are in the order of the corpus, so the first run of an interval is its earliest.
    again = np.ones(len(found), bool)
    again[np.unique(interval[found], return_index=True)[1]] = False
    found = found[again]
    new = np.flatnonzero((np.diff(found, prepend=-2) > 1) | (np.diff(piece[found], prepend=-1) > 0))
    first, last = found[new], found[np.append(new[1:], len(found)) - 1] if len(new) else found
    return ids[piece[first]], starts[piece[first]] + within[first], starts[piece[first]] + within[last] + length


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of the wanted pieces of each text."""
    for whole in batches:
        for batch in slices(whole, "text"):
            words, first = _words(batch["text"])
            wanted = batch["wanted"].flatten()
            text = np.repeat(np.arange(len(batch)), batch["wanted"].value_lengths().to_numpy())
            start, size = wanted.field("start").to_numpy(), wanted.field("size").to_numpy().astype(np.int64)
            at = np.concatenate([[0], np.cumsum(size)])
            taken = np.repeat(first[text] + start - at[:-1], size) + np.arange(at[-1])
            pieces = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(words[taken].view(np.int64)))
            columns = [wanted.field("anchor"), wanted.field("crowded"), batch["id"].take(pa.array(text)), pa.array(start), wanted.field("place"), pieces]
            yield pa.RecordBatch.from_arrays(columns, names=["anchor", "crowded", "id", "start", "place", "words"])


def _search(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Index pieces that arrive sorted by anchor, in shards that hold all pieces of their anchors, and match them."""

    def searched(shard: pa.Table) -> pa.RecordBatch:
        shard = shard.combine_chunks()
        words = shard["words"].combine_chunks()
        found = repeated_runs(shard["id"].to_numpy(), shard["start"].to_numpy(), words.value_lengths().to_numpy().astype(np.int64), words.flatten().to_numpy(), length)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["id", "begin", "end"])

    held = None
    for batch in batches:
        held = pa.concat_tables([held, pa.Table.from_batches([batch])]) if held else pa.Table.from_batches([batch])
        anchors = held["anchor"].to_numpy()
        whole = int(np.searchsorted(anchors, anchors[-1])) if len(anchors) else 0
        if whole:
            yield searched(held.slice(0, whole))
            held = held.slice(whole)
    if held:
        yield searched(held)


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each piece as bytes."""
    for batch in batches:
        pieces = pa.array([words.values.to_numpy().tobytes() for words in batch["words"]], pa.binary())
        yield pa.RecordBatch.from_arrays([batch["id"], batch["start"], batch["place"], pieces], names=["id", "start", "place", "piece"])


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
    for whole in batches:
        for batch in slices(whole, "text"):
            own = word_pieces(batch["text"], length)
            own = own.only(seen_before(own))
            first, rows = np.searchsorted(own.text, np.arange(len(batch) + 1)), []
            for k, (id_, text, spans) in enumerate(zip(batch["id"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist(), batch["spans"])):
                words = kept = (text or b"").split()
                mine = slice(first[k], first[k + 1])
                begins, ends = [own.start[mine]], [own.start[mine] + own.size[mine]]
                if spans.is_valid:
                    begins.append(spans.values.field("begin").to_numpy())
                    ends.append(spans.values.field("end").to_numpy())
                gone = covered(len(words), np.concatenate(begins), np.concatenate(ends))
                if id_ is not None and gone.any():
                    kept = [words[i] for i in np.flatnonzero(~gone).tolist()]
                rest = b" ".join(kept)
                rows.append((id_, len(words), len(words) - len(kept), hashlib.sha256(rest).hexdigest(), rest.decode()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"])


def find_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """(id, begin, end): ranges of words that runs of ``length`` words seen in earlier documents cover; they may overlap."""
    spark, folder = docs.sparkSession, workspace(docs.sparkSession, "passages")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    again, wanted = exchange(rows, partial(word_pieces, length=length), CROWDED)
    cut = written(rows.join(wanted.hint("merge"), "id").mapInArrow(_cut, "anchor long, crowded boolean, id long, start long, place int, words array<long>"), "cut")
    matched = cut.where("not crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(partial(_search, length=length), "id long, begin long, end long")
    pieces = cut.where("crowded").mapInArrow(_packed, "id long, start long, place int, piece binary")
    crowded = compare_parts(pieces, length, min(ANCHOR_WORDS, length), FAR_RUNS, unit=8)
    return written(again.union(matched).union(crowded), "spans")


def remove_passages(docs: DataFrame, length: int = PASSAGE_WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the words that are left once repeated passages are removed.

    Words are what ASCII white space separates, unchanged.  ``n_words`` counts them, ``n_removed``
    those removed, ``kept`` has the others joined by one space and ``kept_sha256`` its digest.  A run
    of ``length`` words counts as seen earlier in a document with a smaller id, or further left in
    the same one, whether it is removed there or not.  A null text has no words.  A row without an
    id stays whole.  Rows that repeat an id are one document: what is repeated in one of them goes
    from the same places of all.  Other columns are ignored.
    """
    spans = find_passages(docs, length).groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    return rows.join(spans.hint("merge"), "id", "left").mapInArrow(partial(_remove, length=length), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept string")


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document belong to passages seen in earlier ones."""
    return remove_passages(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
