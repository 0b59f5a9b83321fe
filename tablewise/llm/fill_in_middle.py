"""Fill-in-the-middle documents on piece tables.

A document is a list of pieces, each a stretch of an immutable buffer.  Cutting a document splits
its piece in three, an arrangement puts them in another order with sentinels between them, and the
inverse order gives the document back.  Text is copied once, when the result is written.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.words import slices

# The sentinels before the prefix, the middle and the suffix.
SENTINELS = (b"<P>", b"<M>", b"<S>")
# The order in which each form writes prefix (0), middle (1) and suffix (2).
ARRANGEMENTS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
SEED = 42
# Of 100 documents, those that are rearranged; and of 100 of these, those that begin with the suffix.
REARRANGED, SUFFIX_FIRST = 50, 80

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True


class Piece(NamedTuple):
    """A stretch of a buffer that never changes."""

    buffer: bytes
    start: int
    end: int

    def view(self) -> memoryview:
        return memoryview(self.buffer)[self.start : self.end]


def token_ends(text: bytes) -> np.ndarray:
    """Where the tokens of a text end: each is a word with the white space before it; white space at the end is one more."""
    space = _SPACE[np.frombuffer(text, np.uint8)]
    ends = np.flatnonzero(~space[:-1] & space[1:]) + 1
    return np.append(ends, len(text)) if text else ends


def cut(piece: Piece, places: list[int]) -> list[Piece]:
    """The piece as several, cut at ascending places of its buffer."""
    edges = [piece.start, *places, piece.end]
    return [Piece(piece.buffer, a, b) for a, b in zip(edges, edges[1:])]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each after its sentinel."""
    return [x for k in ARRANGEMENTS[form] for x in (Piece(SENTINELS[k], 0, len(SENTINELS[k])), parts[k])]


def restore(output: bytes, form: str) -> list[Piece]:
    """The pieces of the document that was written as ``output`` in ``form``."""
    if form == "plain":
        return [Piece(output, 0, len(output))]
    order, at, edges = ARRANGEMENTS[form], 0, []
    for k in order:
        found = output.index(SENTINELS[k], at)
        at = found + len(SENTINELS[k])
        edges.append((found, at))
    ends = [*(found for found, _ in edges[1:]), len(output)]
    parts = {k: Piece(output, start, end) for k, (_, start), end in zip(order, edges, ends)}
    return [parts[k] for k in range(3)]


def digest(pieces: list[Piece]) -> str:
    """The SHA-256 of the pieces one after another."""
    total = hashlib.sha256()
    for piece in pieces:
        total.update(piece.view())
    return total.hexdigest()


def characters(piece: Piece) -> int:
    """The code points of a piece of UTF-8."""
    return int(np.count_nonzero(np.frombuffer(piece.view(), np.uint8) & 0xC0 != 0x80))


def transform(text: bytes, key: str, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> tuple[int, str, list[Piece]]:
    """The number of tokens of a text, the form that ``key`` draws for it, and its pieces in that form."""
    ends, whole = token_ends(text), Piece(text, 0, len(text))
    drawn = hashlib.sha256(key.encode()).digest()
    one, two, form, order = (int.from_bytes(drawn[k : k + 4], "big") for k in range(0, 16, 4))
    if not text or form % 100 >= rearranged or any(sentinel in text for sentinel in SENTINELS):
        return len(ends), "plain", [whole]
    places = np.append(0, ends)[sorted((one % (len(ends) + 1), two % (len(ends) + 1)))].tolist()
    name = "spm" if order % 100 < suffix_first else "psm"
    return len(ends), name, arrange(cut(whole, places), name)


_SCHEMA = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string, output string"


def _rows(batches: Iterator[pa.RecordBatch], seed: int, rearranged: int, suffix_first: int) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()]
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256", "output"]
    for whole in batches:
        for batch in slices(whole, "text"):
            rows = []
            for id_, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary()).to_pylist()):
                n, form, pieces = transform(text or b"", f"{seed}:{'' if id_ is None else id_}", rearranged, suffix_first)
                output, sizes = b"".join(piece.view() for piece in pieces), (None, None)
                if form != "plain":
                    after = {sentinel.buffer: part for sentinel, part in zip(pieces[::2], pieces[1::2])}
                    sizes = characters(after[SENTINELS[0]]), characters(after[SENTINELS[1]])
                rows.append((id_, n, form, *sizes, digest(pieces), digest(restore(output, form)), output.decode()))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names=names)


def fill_in_middle(docs: DataFrame, seed: int = SEED, rearranged: int = REARRANGED, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the document written for training to fill in its middle.

    ``output`` is the new text, ``form`` its order (plain, psm or spm), ``n`` the tokens of the
    document, ``prefix_chars`` and ``middle_chars`` the code points of two of its parts (null if
    plain), ``output_sha256`` the digest of the output and ``restored_sha256`` that of the document
    rebuilt from it.  Cuts fall between tokens, and all draws follow from the seed and the id, so
    rows that repeat an id are cut at the same draws.  A null text is an empty one.  A text that is
    empty or holds a sentinel stays plain.  A null id draws like an empty one; other columns are
    ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(partial(_rows, seed=seed, rearranged=rearranged, suffix_first=suffix_first), _SCHEMA)


def document_forms(spark: SparkSession, folder: str) -> DataFrame:
    """The fill-in-the-middle form of every document, with digests in place of the texts."""
    return fill_in_middle(spark.read.parquet(f"{folder}/documents.parquet")).drop("output")
