"""Language identification by prediction with partial matching (PPM).

Each language has a tree of byte contexts of up to three bytes with the counts of the byte
that followed.  A text is scored by the exact length, in bits, of its code under each
language's frozen counts: a byte unseen in the longest context costs an escape and is coded
in the next shorter one, and at last as one of 256 equally likely bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.words import folded, slices, text_bytes

MAX_CONTEXT = 3
# Expected number of labelled texts per language that the context trees are counted on.
TEXTS_PER_LANGUAGE = 2000
UNDETERMINED = "und"


class ContextTrees(NamedTuple):
    """The languages' trees over shared nodes.

    A node of depth m is a run of m bytes; node 0 stands for any run never seen.
    ``step[m][node, byte]`` is the node one byte longer, ``bits[m][node]`` the code length of
    the node's last byte after the others per language, and ``escape[m][node]`` the cost per
    language of an unseen byte after the node.
    """

    languages: list[str]
    byte_class: np.ndarray
    step: list[np.ndarray]
    bits: list[np.ndarray]
    escape: list[np.ndarray]


def _runs(data: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Every run of ``length`` bytes inside one text, packed into an integer."""
    if len(data) < length:
        return np.zeros(0, np.int64)
    packed = np.zeros(len(data) - length + 1, np.int64)
    for k in range(length):
        packed = packed << 8 | data[k : len(packed) + k]
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    return packed[text[: len(packed)] == text[length - 1 :]]


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            names = np.array(batch["lang"].to_pylist())
            for name in np.unique(names):
                data, at = text_bytes(batch["text"].filter(pa.array(names == name)))
                data = folded(data)
                for length in range(1, MAX_CONTEXT + 2):
                    run, count = np.unique(_runs(data, at, length), return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([name] * len(run), pa.string()), pa.array(np.full(len(run), length, np.int32)), pa.array(run), pa.array(count.astype(np.int64))],
                        names=["lang", "length", "run", "n"],
                    )


def build_trees(counts: pd.DataFrame) -> ContextTrees:
    """Trees from the columns lang, length, run and n."""
    languages = sorted(counts["lang"].unique())
    language = np.searchsorted(languages, counts["lang"])
    runs, tables = [np.zeros(1, np.int64)], [np.zeros((1, len(languages)))]
    for length in range(1, MAX_CONTEXT + 2):
        own = (counts["length"] == length).to_numpy()
        run, node = np.unique(counts["run"].to_numpy()[own], return_inverse=True)
        table = np.zeros((len(run) + 1, len(languages)))
        table[node + 1, language[own]] = counts["n"].to_numpy()[own]
        runs.append(run)
        tables.append(table)
    find = lambda length, run: np.searchsorted(runs[length], run) + 1 if length else np.zeros(len(run), np.int64)
    byte_class = np.zeros(256, np.int64)
    byte_class[runs[1]] = np.arange(1, len(runs[1]) + 1)
    step, bits, escape = [], [np.full((1, len(languages)), 8.0)], []
    for length in range(1, MAX_CONTEXT + 2):
        run, n = runs[length], tables[length][1:]
        context = find(length - 1, run >> 8)
        size = len(tables[length - 1])
        total, kinds = np.zeros((size, len(languages))), np.zeros((size, len(languages)))
        np.add.at(total, context, n)
        np.add.at(kinds, context, n > 0)
        with np.errstate(divide="ignore", invalid="ignore"):
            leave = np.where(total > 0, np.log2((total + kinds) / kinds), 0.0)
            seen = np.log2((total + kinds)[context] / n)
        shorter = bits[-1][find(length - 1, run & ((1 << 8 * (length - 1)) - 1))]
        bits.append(np.vstack([np.zeros(len(languages)), np.where(n > 0, seen, leave[context] + shorter)]))
        escape.append(leave)
        following = np.zeros((size, len(runs[1]) + 1), np.int32)
        following[context, byte_class[run & 255]] = np.arange(1, len(run) + 1)
        step.append(following)
    return ContextTrees(languages, byte_class, step, bits, escape)


def code_lengths(trees: ContextTrees, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The code length in bits of each text (rows) under each language (columns)."""
    symbol = trees.byte_class[data]
    starts = at[:-1][at[:-1] < at[1:]]
    nodes, contexts = [np.zeros(len(data), np.int64)], []
    for m in range(MAX_CONTEXT + 1):
        before = np.zeros(len(data), np.int64)
        before[1:] = nodes[m][:-1]
        before[starts] = 0
        contexts.append(before)
        reached = trees.step[m][before, symbol]
        if m:
            reached[before == 0] = 0
        nodes.append(reached)
    cost = trees.bits[MAX_CONTEXT + 1][nodes[MAX_CONTEXT + 1]]
    left = np.flatnonzero(nodes[MAX_CONTEXT + 1] == 0)
    for m in range(MAX_CONTEXT, -1, -1):
        known = contexts[m][left] if m else np.zeros(len(left), np.int64)
        cost[left] += trees.escape[m][known] * ((known > 0) | (m == 0))[:, None]
        node = nodes[m][left]
        done = (node > 0) | (m == 0)
        cost[left[done]] += trees.bits[m][node[done]]
        left = left[~done]
    out = np.zeros((len(at) - 1, len(trees.languages)))
    if len(starts):
        out[at[:-1] < at[1:]] = np.add.reduceat(cost, starts, axis=0)
    return out


def _predictor(trees: Broadcast):
    """A column function of texts: the best language, its share of the evidence, bits per byte."""

    @F.arrow_udf("guess string, share double, bits_per_byte double")
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = np.array(trees.value.languages)
        for whole in batches:
            parts = []
            for batch in slices(pa.RecordBatch.from_arrays([whole], names=["text"]), "text", 500_000):
                data, at = text_bytes(batch["text"])
                bits = code_lengths(trees.value, folded(data), at)
                best = bits.argmin(1)
                least = bits[np.arange(len(bits)), best]
                share = 1 / np.exp2(np.maximum(least[:, None] - bits, -1000)).sum(1)
                columns = [pa.array(names[best].tolist(), pa.string()), pa.array(share), pa.array(least / np.maximum(np.diff(at), 1))]
                parts.append(pa.StructArray.from_arrays(columns, names=["guess", "share", "bits_per_byte"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("guess", pa.string()), ("share", pa.float64()), ("bits_per_byte", pa.float64())]))

    return predict


def learn_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> ContextTrees | None:
    """Context trees from the labelled rows of ``docs`` (text, lang, doc_id); None without any.

    About ``texts_per_language`` whole texts of each language are used, chosen by a hash of
    the id.  That bounds the trees, which are sent to every task.
    """
    labelled = docs.where("text is not null and lang is not null and doc_id is not null")
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    share = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, texts_per_language / n)])
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    sample = labelled.where(draw < share[F.col("lang")]).select("lang", "text")
    counts = sample.mapInArrow(_count_runs, "lang string, length int, run long, n long").groupBy("lang", "length", "run").agg(F.sum("n").alias("n")).toPandas()
    return build_trees(counts) if len(counts) else None


def identify_languages(docs: DataFrame, trees: ContextTrees | None) -> DataFrame:
    """``docs`` with a struct column ``language``: ``code``, ``score`` (its share of the evidence, 0 to 1) and ``bits_per_byte``.

    Only the column text is looked at, whatever else there is; a column ``language`` is
    replaced.  A text that is null or has no letter, and any text when there are no trees, is
    ``und`` with score 0.  Equal code lengths go to the first language by name.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("code"), F.lit(0.0).alias("score"), F.lit(0.0).alias("bits_per_byte"))
    if trees is None:
        return docs.withColumn("language", nothing)
    predict = _predictor(docs.sparkSession.sparkContext.broadcast(trees))
    found = F.struct(F.col("language.guess").alias("code"), F.col("language.share").alias("score"), F.col("language.bits_per_byte"))
    return docs.withColumn("language", predict("text")).withColumn("language", F.when(F.col("text").rlike(r"\p{L}"), found).otherwise(nothing))


def is_held_out(doc_id: str = "doc_id"):
    """True for the quarter of the documents that languages are never learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the three quarters that are not held out."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    trees = learn_languages(docs.where(~is_held_out()))
    found = identify_languages(docs.select("doc_id", "text"), trees)
    return found.select("doc_id", is_held_out().alias("held_out"), F.col("language.code").alias("lang_pred"), "language.score", "language.bits_per_byte")


def in_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts in which no language can be recognised.

    Those have no letter at all, or fit every learned language so badly that plain bytes
    would be a shorter code.  A null text has no letter.  All columns come back as they were, one
    called ``language`` too.
    """
    found = identify_languages(docs.select(F.struct("*").alias("row"), "text"), learn_languages(docs.where(~is_held_out())))
    return found.where((F.col("language.code") != UNDETERMINED) & (F.col("language.bits_per_byte") <= 8)).select("row.*")
