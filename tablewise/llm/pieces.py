"""Exchange of the strings of a fixed length in a corpus, dealt out by content.

Strings of symbols (bytes or words) overlap, so sending each on its own would multiply the corpus.
Each string belongs to the short sub-string within it that has the smallest hash, its anchor.
Neighbours with the same anchor travel together as one piece.  Equal strings have equal anchors, so
a string can only occur again in a piece with the same anchor.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewise.llm.words import _power_table, mix, slices
from tablewise.session import workspace


class Pieces(NamedTuple):
    """Pieces of some texts: hashes of anchor and content, the text, the first symbol in it, the size, and the anchor's place in the piece."""

    anchor: np.ndarray
    content: np.ndarray
    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    place: np.ndarray

    def only(self, chosen: np.ndarray) -> Pieces:
        return Pieces(*(column[chosen] for column in self))


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while size * 2 <= width:
        values, size = np.minimum(values[:-size], values[size:]), size * 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def find_pieces(symbols: np.ndarray, at: np.ndarray, length: int, anchor_length: int) -> Pieces:
    """The pieces of texts whose symbols are hashed to 64 bits; text i has symbols ``at[i]`` to ``at[i + 1]``."""
    n = len(symbols)
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    strings = np.flatnonzero(text[: n - length + 1] == text[length - 1 :]) if n >= length else text[:0]
    if not len(strings):
        return Pieces(*(np.zeros(0, t) for t in (np.uint64, np.uint64, np.int64, np.int64, np.int64, np.int64)))
    power, inverse = _power_table(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(symbols * power[:-1], out=total[1:])
    anchors = mix((total[anchor_length:] - total[:-anchor_length]) * inverse[: n - anchor_length + 1])
    order = anchors & np.uint64(0xFFFFFFFF00000000) | np.arange(len(anchors), dtype=np.uint64)
    anchor = (_sliding_least(order, length - anchor_length + 1) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.diff(anchor[strings], prepend=-1) | (np.diff(text[strings], prepend=-1) > 0))
    start, last = strings[first], strings[np.append(first[1:] - 1, len(strings) - 1)]
    content = mix((total[last + length] - total[start]) * inverse[start] + (last - start).astype(np.uint64))
    return Pieces(anchors[anchor[start]], content, text[start], start - at[text[start]], last + length - start, anchor[start] - start)


def seen_before(pieces: Pieces) -> np.ndarray:
    """Whether an equal piece starts earlier in the same text."""
    order = np.lexsort((pieces.content, pieces.text))
    same = (pieces.content[order][1:] == pieces.content[order][:-1]) & (pieces.text[order][1:] == pieces.text[order][:-1])
    again = np.zeros(len(order), bool)
    again[order[1:][same]] = True
    return again


def _anchors(batches: Iterator[pa.RecordBatch], find: Callable[[pa.Array], Pieces]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            pieces = find(batch["text"])
            yield pa.RecordBatch.from_arrays([pa.array(pieces.anchor[~seen_before(pieces)].view(np.int64))], names=["anchor"])


def _pieces(batches: Iterator[pa.RecordBatch], find: Callable[[pa.Array], Pieces]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            pieces = find(batch["text"])
            pieces = pieces.only(~seen_before(pieces))
            columns = [pa.array(pieces.anchor.view(np.int64)), pa.array(pieces.content.view(np.int64)), batch["id"].take(pa.array(pieces.text)), pa.array(pieces.start)]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(pieces.size.astype(np.int32)), pa.array(pieces.place.astype(np.int32))], names=["anchor", "content", "id", "start", "size", "place"])


def exchange(rows: DataFrame, find: Callable[[pa.Array], Pieces], crowded: int) -> tuple[DataFrame, DataFrame]:
    """Which pieces of ``rows`` (id, text) occur again as a whole, and which must be compared.

    The first result has spans (id, begin, end) of pieces that are equal to an earlier one of another
    text.  Repeats within one text are left to the caller, who finds them with ``seen_before``, so
    that a text which repeats itself without end costs no more than another.  The second has, per
    id, the first piece of each content whose anchor also occurs with other contents, as ``wanted``
    (anchor, crowded, start, size, place); ``crowded`` is set where there are more contents than
    the argument says.
    """
    folder = workspace(rows.sparkSession, "pieces")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return rows.sparkSession.read.parquet(f"{folder}/{name}")

    anchors = rows.select("text").mapInArrow(partial(_anchors, find=find), "anchor long")
    repeated = written(anchors.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    pieces = rows.mapInArrow(partial(_pieces, find=find), "anchor long, content long, id long, start long, size int, place int")
    pieces = written(pieces.join(repeated.hint("merge"), "anchor"), "pieces")
    first = written(pieces.groupBy("anchor", "content").agg(F.min(F.struct("id", "start", "size", "place")).alias("first")), "first")
    again = pieces.join(first, ["anchor", "content"]).where((F.col("id") != F.col("first.id")) | (F.col("start") != F.col("first.start")))
    kinds = first.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    wanted = F.struct("anchor", (F.col("kinds") > crowded).alias("crowded"), F.col("first.start").alias("start"), F.col("first.size").alias("size"), F.col("first.place").alias("place"))
    wanted = first.join(kinds, "anchor").groupBy(F.col("first.id").alias("id")).agg(F.collect_list(wanted).alias("wanted"))
    return again.select("id", F.col("start").alias("begin"), (F.col("start") + F.col("size")).alias("end")), wanted


def cores(place: int, size: int, length: int, anchor_length: int, width: int) -> Iterator[tuple[int, int, int, int]]:
    """The strings of a piece, ``width`` neighbours at a time: begin and end of their core, first and last start.

    The core is what the strings have in common.  It lies at a fixed distance from the anchor at
    ``place``, so equal strings of two pieces have equal cores.
    """
    room = length - anchor_length
    for before in range(0, room + 1, width):
        first, last = max(place - min(before + width - 1, room), 0), min(place - before, size - length)
        if first <= last:
            yield place - before, place + anchor_length + max(room - before - width + 1, 0), first, last


def _parts(batches: Iterator[pa.RecordBatch], length: int, anchor_length: int, unit: int, width: int) -> Iterator[pa.RecordBatch]:
    """Pieces cut into parts of up to ``width`` strings, with digests of the part's core and of the whole part."""
    kinds = [pa.binary(), pa.binary(), pa.int64(), pa.int64(), pa.int32(), pa.binary()]
    for batch in batches:
        rows = []
        for id_, start, place, piece in zip(*(batch[name].to_pylist() for name in ("id", "start", "place", "piece"))):
            for begin, end, first, last in cores(place, len(piece) // unit, length, anchor_length, width):
                part, before = piece[first * unit : (last + length) * unit], place - first
                core = hashlib.blake2b(piece[begin * unit : end * unit], digest_size=16, salt=(place - begin).to_bytes(8, "big"))
                content = hashlib.blake2b(part, digest_size=16, salt=before.to_bytes(8, "big"))
                rows.append((core.digest(), content.digest(), id_, start + first, before, part))
        columns = list(zip(*rows)) or [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names=["core", "content", "id", "start", "place", "piece"])


def compare_parts(pieces: DataFrame, length: int, anchor_length: int, widths: tuple[int, ...], unit: int = 1) -> DataFrame:
    """(id, begin, end): strings in ``pieces`` (id, start, place, piece) that are also in an earlier one, for anchors of any number of pieces.

    Symbols have ``unit`` bytes.  The pieces are cut into parts of some neighbouring strings each, ever
    fewer as ``widths`` says, down to 1.  Parts whose core occurs once are unique.  Of parts that are equal as a
    whole, all but the earliest are repeats.  Only the earliest goes on, so strings are looked at one by one
    only where neighbours differ.  Parts are dealt out by content, not by anchor.
    """
    spark, folder = pieces.sparkSession, workspace(pieces.sparkSession, "parts")
    found = pieces.select("id", F.col("start").alias("begin"), F.col("start").alias("end")).where("false")
    if pieces.isEmpty():
        return found

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    for width in widths:
        cut = partial(_parts, length=length, anchor_length=anchor_length, unit=unit, width=width)
        parts = written(pieces.mapInArrow(cut, "core binary, content binary, id long, start long, place int, piece binary"), f"parts_{width}")
        shared = parts.groupBy("core").agg(F.count("*").alias("n")).where("n > 1").select("core")
        first = parts.join(shared, "core").groupBy("content").agg(F.min(F.struct("id", "start", "place", "piece")).alias("first"), F.count("*").alias("n"))
        first = written(first, f"first_{width}")
        size = (F.length("piece") / unit).cast("long")
        parts = parts.select("content", "id", "start", (F.col("start") + size).alias("end"))
        earliest = first.where("n > 1").select("content", F.col("first.id").alias("first_id"), F.col("first.start").alias("first_start"))
        again = parts.join(earliest, "content").where("id != first_id or start != first_start")
        found = found.union(again.select("id", "start", "end"))
        pieces = first.select("first.*")
    return found


def covered(size: int, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Which of ``size`` symbols lie in a span; spans may overlap and reach beyond the end."""
    edges = np.zeros(size + 1, np.int32)
    np.add.at(edges, np.minimum(begins, size), 1)
    np.add.at(edges, np.minimum(ends, size), -1)
    return np.cumsum(edges[:-1], dtype=np.int32) > 0
