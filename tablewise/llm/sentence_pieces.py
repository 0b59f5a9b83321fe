"""SentencePiece encoding and decoding as a shortest path through a transducer.

The model file is compiled into a weighted transducer: the normaliser's character map and marks
for spaces, an arc for every piece, and arcs for characters that no piece covers, which give their
bytes or, in a model without byte pieces, the unknown piece.  Composed with a text it leaves a graph of segmentations, and the encoding is the path of least total weight (sums
along a path, minimum between paths).

In a unigram model an arc weighs the piece's negative log probability.  In a merge (BPE) model
two adjacent pieces weigh nothing if merging their characters in order of priority gives back
just these two, and infinitely much if not.  Exactly one path then has a finite weight, the
one that the merges produce.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial
from itertools import chain

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tablewise.llm.normaliser import SPACE, Normaliser
from tablewise.llm.words import slices

_LETTER = "A-Za-zÀ-ÖØ-öø-ɏ"
# How texts may be cut into parts that are encoded alone, each with the joint that no piece may have.
PARTS = [
    (f"{SPACE}*[{_LETTER}]+|{SPACE}*[^{SPACE}{_LETTER}]+|{SPACE}+", f"[{_LETTER}][^{_LETTER}]|[^{SPACE}{_LETTER}][{SPACE}{_LETTER}]"),
    (f"{SPACE}*[^{SPACE}]+|{SPACE}+", f"[^{SPACE}]{SPACE}"),
    ("(?s).+", "(?!)"),
]
# Words whose encodings a worker remembers at a time.
REMEMBERED_WORDS = 150_000
_NORMAL, _UNKNOWN, _USER_DEFINED, _UNUSED, _BYTE = 1, 2, 4, 5, 6


class PieceTransducer:
    """A compiled SentencePiece model of type unigram or BPE."""

    def __init__(self, model: bytes):
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, trained = proto.normalizer_spec, proto.trainer_spec
        if trained.model_type not in (1, 2):
            raise ValueError("only unigram and BPE models are supported")
        if trained.treat_whitespace_as_suffix or not rules.escape_whitespaces:
            raise ValueError("spaces must be marked, and before the word that follows them")
        if any(p.type in (_USER_DEFINED, _UNUSED) for p in proto.pieces):
            raise ValueError("user-defined and unused pieces are not supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        self.normalise = Normaliser(rules, self.prefix)
        self.merges = trained.model_type == 2
        self.score = {p.piece: p.score for p in proto.pieces if p.type == _NORMAL}
        self.number = {p.piece: i for i, p in enumerate(proto.pieces) if p.type == _NORMAL}
        self.byte = {int(p.piece[3:5], 16): i for i, p in enumerate(proto.pieces) if p.type == _BYTE}
        self.surface = [p.piece.replace(SPACE, " ").encode() if p.type == _NORMAL else b"" for p in proto.pieces]
        for value, i in self.byte.items():
            self.surface[i] = bytes([value])
        self.unknown = next(i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN)
        self.surface[self.unknown] = trained.unk_surface.encode()
        self.byte_fallback = trained.byte_fallback
        self.longest = max(map(len, self.score), default=1)
        # What a character without a piece adds to a path of a unigram model.
        self.unknown_weight = 10 - min(self.score.values(), default=0)
        # The lengths, in descending order, of the pieces that begin the same three characters.
        sizes: dict[str, set[int]] = {}
        for piece in self.score:
            sizes.setdefault(piece[:3], {1, 2}).add(len(piece))
        self.sizes = {start: sorted(found, reverse=True) for start, found in sizes.items()}
        self.words = re.compile(next(parts for parts, joint in PARTS if not any(re.search(joint, piece) for piece in self.score)))
        self.known_words: dict[str, tuple[int, ...]] = {}
        self.older_words: dict[str, tuple[int, ...]] = {}
        # By the numbers of two pieces (0 before the first one): whether the second may follow.
        self.adjacent: dict[int, bool] = {}

    def merged(self, text: str) -> list[str]:
        """Merge the characters of a short text, the best-scored pair first and the leftmost of equals."""
        parts = list(text)
        while True:
            pairs = [(-self.score[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.score]
            if not pairs:
                return parts
            i = min(pairs)[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def may_follow(self, left: str, right: str) -> bool:
        """Whether the arc of ``right`` after ``left`` (or at the start, after "") has a finite weight."""
        return self.merged(left + right) == ([left, right] if left else [right])

    def finite_path(self, word: str) -> list[str]:
        """The only path of finite weight in a merge model, searched depth first with the longest arcs first.

        All paths of finite weight to a place end in the same piece, so a place from which
        the search had to turn back need not be reached again.
        """
        number, sizes, adjacent = self.number, self.sizes, self.adjacent
        path: list[str] = []
        at, left, before, dead, end, limit = 0, "", 0, set(), len(word), self.longest
        while at < end:
            for size in sizes.get(word[at : at + 3], (2, 1)):
                piece = word[at : at + size]
                this = number.get(piece)
                if size > limit or at + size > end or dead and at + size in dead:
                    continue
                if this is None or before is None:
                    finite = (size == 1 or this is not None) and self.may_follow(left, piece)
                else:
                    finite = adjacent.get(before << 32 | this)
                    if finite is None:
                        finite = adjacent[before << 32 | this] = self.may_follow(left, piece)
                if finite:
                    path.append(piece)
                    at, left, before, limit = at + size, piece, this, self.longest
                    break
            else:
                dead.add(at)
                limit = len(path.pop())
                at, left, limit = at - limit, path[-1] if path else "", limit - 1
                before = number.get(left) if left else 0
        return path

    def lightest_path(self, word: str) -> list[str]:
        """The path of least weight in a unigram model; of equal ones, the one with the longest last piece."""
        weight, last = [0.0] + [float("inf")] * len(word), [""] * (len(word) + 1)
        for end in range(1, len(word) + 1):
            for start in range(max(0, end - self.longest), end):
                piece = word[start:end]
                if piece in self.score or end - start == 1:
                    total = weight[start] - self.score.get(piece, -self.unknown_weight)
                    if total < weight[end]:
                        weight[end], last[end] = total, piece
        path, at = [], len(word)
        while at:
            path.append(last[at])
            at -= len(last[at])
        return path[::-1]

    def _encode_word(self, word: str) -> tuple[int, ...]:
        out: list[int] = []
        for piece in self.finite_path(word) if self.merges else self.lightest_path(word):
            if piece in self.number:
                out.append(self.number[piece])
            else:
                out += [self.byte[b] for b in piece.encode()] if self.byte_fallback else [self.unknown]
        return tuple(out)

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The piece numbers of each text.  New words are encoded once, and remembered for the next call."""
        words = [self.words.findall(self.normalise(text)) for text in texts]
        if len(self.known_words) >= REMEMBERED_WORDS:
            self.older_words, self.known_words = self.known_words, {}
        known, older = self.known_words, self.older_words
        for word in set().union(*words) - known.keys():
            known[word] = older.get(word) or self._encode_word(word)
        encoded = [list(chain.from_iterable(map(known.__getitem__, own))) for own in words]
        return encoded if self.byte_fallback else list(map(self._joined_unknowns, encoded))

    def _joined_unknowns(self, pieces: list[int]) -> list[int]:
        """Unknown characters in a row are one unknown piece."""
        return [x for x, before in zip(pieces, [None, *pieces]) if x != self.unknown or before != x]

    def decode(self, pieces: list[int]) -> str:
        surface, trim = self.surface, self.normalise.trim
        start = 0
        while trim and start < len(pieces) and surface[pieces[start]] == b" ":
            start += 1
        text = b"".join([surface[i] for i in pieces[start:]]).decode("utf-8", "replace")
        marked = (self.prefix or trim) and start < len(pieces) and pieces[start] != self.unknown
        return text[1:] if marked and text.startswith(" ") else text


@lru_cache(maxsize=2)
def _transducer(file: str) -> PieceTransducer:
    with open(SparkFiles.get(file), "rb") as model:
        return PieceTransducer(model.read())


def _encode(batches: Iterator[pa.RecordBatch], file: str, with_decoded: bool = False) -> Iterator[pa.RecordBatch]:
    model = _transducer(file)
    for whole in batches:
        for batch in slices(whole, "text", 1_000_000):
            pieces = model.encode([text or "" for text in batch["text"].to_pylist()])
            missing = batch["text"].is_null().to_numpy(zero_copy_only=False)
            columns = {"doc_id": batch["doc_id"], "pieces": pa.array(pieces, pa.list_(pa.int32()), mask=missing)}
            if with_decoded:
                columns["decoded"] = pa.array([model.decode(x) for x in pieces], pa.string(), mask=missing)
            yield pa.RecordBatch.from_pydict(columns)


def _decode(batches: Iterator[pa.Array], file: str) -> Iterator[pa.Array]:
    model = _transducer(file)
    for batch in batches:
        yield pa.array([None if not x.is_valid else model.decode(x.values.to_pylist()) for x in batch], pa.string())


def encode_texts(docs: DataFrame, model_path: str, with_decoded: bool = False) -> DataFrame:
    """(doc_id, pieces) per row of ``docs``: the piece numbers of the whole text.

    ``with_decoded`` adds the text decoded from them.  A null text gives null and an empty one
    no pieces.  Ids may repeat or be null; other columns are ignored.
    """
    docs.sparkSession.sparkContext.addFile(model_path)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encode = partial(_encode, file=os.path.basename(model_path), with_decoded=with_decoded)
    return rows.mapInArrow(encode, "doc_id long, pieces array<int>" + ", decoded string" * with_decoded)


def decode_pieces(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` with a column ``decoded``: the text that its column pieces stands for; null for null."""
    encoded.sparkSession.sparkContext.addFile(model_path)
    file = os.path.basename(model_path)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _decode(batches, file)

    return encoded.withColumn("decoded", decode("pieces"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document, and the text decoded from them."""
    return as_pieces(spark.read.parquet(f"{folder}/documents.parquet"))


def as_pieces(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """``docs`` as rows of doc_id, pieces and the text decoded from them."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_texts(docs, model_path, with_decoded=True)
