"""Removal of long repeated byte strings across a corpus.

Every byte covered by a string of 100 bytes that also starts earlier in the corpus goes.  The
strings are dealt out by content: each belongs to the sub-string of 32 bytes within it that has
the smallest hash (its anchor), and neighbours with the same anchor travel together as one
piece.  Pieces whose anchor occurs once are unique.  Pieces that are equal as a whole need no
further look.  Of the others, neighbouring strings have a core in common, and only those whose
core occurs again go on.  They are compared in small batches: a suffix array gives their
Burrows-Wheeler transform, and breadth-first backward extension finds the places where
neighbouring suffixes have a common prefix of 0, 1, 2 ... bytes, up to the length sought.
What is left begins with a repeated string.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.pieces import Pieces, compare_parts, cores, covered, exchange, find_pieces, seen_before
from tablewise.llm.words import _BYTE_VALUE, slices, text_bytes
from tablewise.session import workspace

REPEAT_BYTES = 100
ANCHOR_BYTES = 32
# Bytes of pieces that are put into one suffix array.
BATCH_BYTES = 30_000
# The pieces of an anchor with more different ones than this are compared part by part, spread over all tasks.
CROWDED = 1000
# Neighbouring strings that are looked up by one core: within a task, and across tasks, where parts are cut ever smaller.
NEAR_STRINGS, FAR_STRINGS = 4, (16, 4, 1)


def byte_pieces(texts: pa.Array, length: int = REPEAT_BYTES) -> Pieces:
    """The texts as pieces of strings of ``length`` bytes."""
    data, at = text_bytes(texts)
    return find_pieces(_BYTE_VALUE[data], at, length, min(ANCHOR_BYTES, length))


def repeats_previous(symbols: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes in order of ``length`` symbols, and whether each shares all of them with the one before.

    Symbols are bytes plus one.  A 0 ends each text, the last one too; for suffixes with a 0 among
    their first ``length`` symbols the second result is undefined.
    """
    n, size = len(symbols), 7
    padded = np.concatenate([symbols, np.zeros(size, np.int64)]).astype(np.int64)
    key = np.zeros(n, np.int64)
    for k in range(size):
        key = key << 9 | padded[k : n + k]
    rank = np.empty(n, np.int64)
    while True:
        suffixes = np.argsort(key)
        ordered = key[suffixes]
        rank[suffixes] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        if size >= length or rank[suffixes[-1]] == n - 1:
            break
        key = rank * (n + 1)
        key[:-size] += rank[size:] + 1
        size *= 2
    head, transform = symbols[suffixes], symbols[suffixes - 1]
    known = np.unique(transform[transform > 0])
    begin = np.searchsorted(head, known)
    # For each place and byte: the suffix that the byte's next occurrence in the transform leads to.
    leads = np.full((n + 1, len(known)), n, np.int32)
    for k, byte in enumerate(known):
        places = np.flatnonzero(transform == byte)
        target = np.append(begin[k] + np.arange(len(places)), n)
        target[0] = n
        leads[:, k] = np.repeat(target, np.diff(np.concatenate([[-1], places, [n]])))
    shared = np.ones(n + 1, bool)
    shared[[0, n]] = False
    edges = np.flatnonzero(head[1:] != head[:-1]) + 1
    for _ in range(length):
        shared[edges] = False
        if not len(edges):
            break
        following = leads[edges].ravel()
        edges = np.unique(following[shared[following]])
    return suffixes, shared[:n]


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the wanted pieces of each text."""
    for whole in batches:
        for batch in slices(whole, "text"):
            rows = []
            for id_, text, wanted in zip(batch["id"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist(), batch["wanted"].to_pylist()):
                rows += [(x["anchor"], x["crowded"], id_, x["start"], x["place"], text[x["start"] : x["start"] + x["size"]]) for x in wanted]
            columns = list(zip(*rows)) or [[]] * 6
            kinds = [pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["anchor", "crowded", "id", "start", "place", "piece"])


def later_strings(ids: np.ndarray, starts: np.ndarray, pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings of ``length`` bytes in the pieces that are also earlier in another: id, begin and end."""
    sizes = np.array([len(x) + 1 for x in pieces])
    at = np.concatenate([[0], np.cumsum(sizes)])
    symbols = np.frombuffer(b"\0".join(pieces) + b"\0", np.uint8).astype(np.int16) + 1
    symbols[at[1:] - 1] = 0
    suffixes, repeated = repeats_previous(symbols, length)
    group = np.cumsum(~repeated)
    piece = np.repeat(np.arange(len(pieces)), sizes)[suffixes]
    whole = suffixes + length < at[piece + 1]
    suffixes, group, piece = suffixes[whole], group[whole], piece[whole]
    place = starts[piece] + suffixes - at[piece]
    order = np.lexsort((place, ids[piece], group))
    later = np.zeros(len(symbols) + 1, np.int8)
    later[suffixes[order[1:][group[order][1:] == group[order][:-1]]]] = 1
    edges = np.diff(later, prepend=0)
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    own = np.searchsorted(at, begin, "right") - 1
    return ids[own], starts[own] + begin - at[own], starts[own] + end - 1 - at[own] + length


def _expand(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Compare pieces that arrive sorted by anchor, in batches that hold all pieces of their anchors."""

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        parts = [[((anchor, begin - place, piece[begin:end]), first, last) for begin, end, first, last in cores(place, len(piece), length, min(ANCHOR_BYTES, length), NEAR_STRINGS)] for anchor, _, _, place, piece in rows]
        seen = Counter(core for part in parts for core, *_ in part)
        again = [[(first, last) for core, first, last in part if seen[core] > 1] for part in parts]
        # Strings start further left the further their part is from the first.
        rows = [(id_, start + part[-1][0], piece[part[-1][0] : part[0][1] + length]) for (_, id_, start, _, piece), part in zip(rows, again) if part]
        if not rows:
            return pa.RecordBatch.from_arrays([pa.array([], pa.int64())] * 3, names=["id", "begin", "end"])
        ids, starts, pieces = zip(*rows)
        found = later_strings(np.array(ids), np.array(starts), list(pieces), length)
        return pa.RecordBatch.from_arrays([pa.array(x) for x in found], names=["id", "begin", "end"])

    rows, held = [], 0
    for batch in batches:
        for row in zip(*(batch[name].to_pylist() for name in ("anchor", "id", "start", "place", "piece"))):
            if held >= BATCH_BYTES and row[0] != rows[-1][0]:
                yield compared(rows)
                rows, held = [], 0
            rows.append(row)
            held += len(row[4])
    if rows:
        yield compared(rows)


def _remove(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    for whole in batches:
        for batch in slices(whole, "text"):
            (data, at), own = text_bytes(batch["text"]), byte_pieces(batch["text"], length)
            own = own.only(seen_before(own))
            first, rows = np.searchsorted(own.text, np.arange(len(batch) + 1)), []
            for k, (id_, spans) in enumerate(zip(batch["id"].to_pylist(), batch["spans"])):
                text, mine = data[at[k] : at[k + 1]], slice(first[k], first[k + 1])
                begins, ends = [own.start[mine]], [own.start[mine] + own.size[mine]]
                if spans.is_valid:
                    begins.append(spans.values.field("begin").to_numpy())
                    ends.append(spans.values.field("end").to_numpy())
                gone = covered(len(text) if id_ is not None else 0, np.concatenate(begins), np.concatenate(ends))
                runs = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum())
                rest = (text[~gone] if runs else text).tobytes()
                rows.append((id_, len(text), len(text) - len(rest), runs, hashlib.sha256(rest).hexdigest(), rest))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def find_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """(id, begin, end): byte ranges of the texts that strings of ``length`` bytes seen in earlier texts cover; they may overlap."""
    spark, folder = docs.sparkSession, workspace(docs.sparkSession, "repeats")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("id"), "text")
    again, wanted = exchange(rows, partial(byte_pieces, length=length), CROWDED)
    cut = written(rows.join(wanted.hint("merge"), "id").mapInArrow(_cut, "anchor long, crowded boolean, id long, start long, place int, piece binary"), "cut")
    compared = cut.where("not crowded").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(partial(_expand, length=length), "id long, begin long, end long")
    crowded = compare_parts(cut.where("crowded").select("id", "start", "place", "piece"), length, min(ANCHOR_BYTES, length), FAR_STRINGS)
    return written(again.union(compared).union(crowded), "spans")


def remove_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): what is left once repeated strings are removed.

    ``n_bytes`` is the size of the text in UTF-8, ``n_removed`` the bytes removed, ``n_spans``
    the runs they form, ``kept`` the remaining bytes and ``kept_sha256`` their digest.  A string
    counts as seen earlier in a document with a smaller id, or further left in the same one,
    whether it is removed there or not.  A null text is an empty one.  A row without an id stays
    whole.  Rows that repeat an id are one document: what is repeated in one of them goes from the
    same places of all.  Other columns are ignored.
    """
    spans = find_repeats(docs, length).groupBy("id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    rows = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    return rows.join(spans.hint("merge"), "id", "left").mapInArrow(
        partial(_remove, length=length), "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is repeated from earlier ones."""
    return remove_repeats(spark.read.parquet(f"{folder}/documents.parquet")).drop("kept")
