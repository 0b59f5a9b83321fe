"""Near-duplicate documents by weighted word shingles.

ProbMinHash signatures estimate the probability Jaccard similarity of documents whose
five-word shingles are weighted by how often they occur.  Bands of the signature bring
candidates together, and every candidate link is verified on the whole texts.  The bands come in
waves.  In each, neighbours in a sorted bucket are compared, and documents that are proven to belong
together enter the next wave as one row per bucket, so a large group of near copies costs about one
comparison per document.  A bucket that still holds several groups after that is compared in full,
in blocks, so that its size decides the number of tasks and not the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.llm.groups import connected_groups
from tablewise.llm.words import mix, shingle_hashes, slices, text_bytes, word_hashes
from tablewise.session import cut_lineage, workspace

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 16, 4
# The bands of each wave, and how many rows before it in its bucket a document is compared with.
WAVES = ((0, 1, 1), (1, 3, 1), (3, BANDS, 3))
# Rows of a bucket that are sorted together, and the size of a block of one that is compared in full.
SORTED_ROWS = 1000
BLOCK_ROWS, BLOCK_BYTES = 1000, 2_000_000
# An estimate from 64 registers has a standard deviation of 0.05 at a similarity of 0.8.
ESTIMATE_MARGIN = 0.2


def weighted_shingles(texts: pa.Array, shingle_words: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct shingles of up to 65,536 texts with their counts, as (text number, shingle, count)."""
    hashes, first = shingle_hashes(*word_hashes(*text_bytes(texts)), shingle_words)
    text = np.repeat(np.arange(len(first) - 1, dtype=np.uint64), np.diff(first))
    keys, counts = np.unique(text << np.uint64(48) | hashes >> np.uint64(16), return_counts=True)
    return (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1), counts


def prob_minhash(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """ProbMinHash signatures, one row per text.

    Every shingle is a Poisson process whose rate is its weight; each arrival hits a random
    register, which keeps the shingle that hit it first.  A process ends once its next
    arrival is later than every register of its text.
    """
    first_hit = np.full(n_texts * registers, np.inf)
    winner = np.zeros(n_texts * registers, np.uint64)
    time, turn = np.zeros(len(shingle)), 0
    while len(shingle):
        turn += 1
        draw = mix(shingle * np.uint64(0x9E3779B97F4A7C15) + np.uint64(turn))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 0.5) / 2.0**53) / weight
        latest = first_hit.reshape(n_texts, registers).max(1)
        alive = time < latest[text]
        text, shingle, weight, time, draw = (x[alive] for x in (text, shingle, weight, time, draw))
        register = text * registers + (mix(draw + np.uint64(1)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(first_hit, register, time)
        won = first_hit[register] == time
        winner[register[won]] = shingle[won]
    return winner.reshape(n_texts, registers)


def _signatures(batches: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    registers = BANDS * BAND_ROWS
    for whole in batches:
        for batch in slices(whole, "text"):
            text, shingle, count = weighted_shingles(batch["text"], shingle_words)
            sign = prob_minhash(text, shingle, count, len(batch), registers)
            band = np.zeros((len(batch), BANDS), np.uint64)
            for k in range(BAND_ROWS):
                band = mix(band * np.uint64(31) + sign[:, k::BAND_ROWS])
            band = mix(band + np.arange(BANDS, dtype=np.uint64))
            offsets = lambda n: np.arange(len(batch) + 1, dtype=np.int32) * n
            words = np.bincount(text, minlength=len(batch)) > 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch["id"],
                    batch["content"],
                    pa.array(words),
                    pa.ListArray.from_arrays(offsets(registers), pa.array(mix(sign).astype(np.uint32).view(np.int32).ravel())),
                    pa.ListArray.from_arrays(offsets(BANDS), pa.array(band.view(np.int64).ravel())),
                ],
                names=["id", "content", "has_words", "signature", "bands"],
            )


def _neighbours(batches: Iterator[pa.RecordBatch], neighbours: int) -> Iterator[pa.RecordBatch]:
    """Link each row to the rows just before it that are in the same bucket."""
    bucket, ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        n = len(bucket)
        bucket = np.concatenate([bucket, batch["bucket"].to_numpy()])
        ids = np.concatenate([ids, batch["id"].to_numpy()])
        a, b = [], []
        for back in range(1, neighbours + 1):
            at = np.arange(max(n, back), len(bucket))
            at = at[bucket[at] == bucket[at - back]]
            a.append(ids[at])
            b.append(ids[at - back])
        a, b = np.concatenate(a), np.concatenate(b)
        yield pa.RecordBatch.from_arrays([pa.array(np.maximum(a, b)), pa.array(np.minimum(a, b))], names=["a", "b"])
        bucket, ids = bucket[-neighbours:], ids[-neighbours:]


def probability_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """The exact probability Jaccard similarity of two weighted sets (sorted elements, weights)."""
    both, in_a, in_b = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    if not len(both):
        return 0.0
    wa, wb = a[1][in_a].astype(float), b[1][in_b].astype(float)
    alone_a, alone_b = a[1].sum() - wa.sum(), b[1].sum() - wb.sum()
    ratio, which = np.unique(wb / wa, return_inverse=True)
    sums = np.array([np.maximum(r * wa, wb).sum() + r * alone_a + alone_b for r in ratio])
    return float((wb / sums[which]).sum())


def _verify(batches: Iterator[pa.RecordBatch], shingle_words: int, similarity: float) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text_a"):
            sets = []
            for name in ("text_a", "text_b"):
                text, shingle, count = weighted_shingles(batch[name], shingle_words)
                at = np.searchsorted(text, np.arange(len(batch) + 1))
                sets.append([(shingle[i:j], count[i:j]) for i, j in zip(at, at[1:])])
            true = [probability_jaccard(a, b) >= similarity for a, b in zip(*sets)]
            yield batch.select(["a", "b"]).filter(pa.array(true, pa.bool_()))


def joined_groups(texts: pa.Array, group: np.ndarray, shingle_words: int, similarity: float) -> np.ndarray:
    """The group number of each text after every pair from different groups of ``group`` is compared.

    Each text is held against all others at once by an upper bound of the similarity, which is
    exact if the shingles they share have equal counts; what passes is computed in full.
    """
    text, shingle, count = weighted_shingles(texts, shingle_words)
    group, n = group.copy(), len(group)
    at = np.searchsorted(text, np.arange(n + 1))
    _, place = np.unique(shingle, return_inverse=True)
    total, holders = np.bincount(text, count, n), np.bincount(place)
    waiting, own = np.ones(n, bool), np.zeros(len(holders))
    # The largest group comes last, when nothing is left to compare it with.  Before that, what shares
    # most with the rest is likely to link most of it, and linked texts need no comparison.
    for i in np.lexsort((-np.bincount(text, holders[place], n) / np.diff(at), np.bincount(group)[group])):
        waiting[i] = False
        wanted = waiting & (group != group[i])
        if not wanted.any():
            continue
        mine, chosen = slice(at[i], at[i + 1]), wanted[text]
        own[place[mine]] = count[mine]
        other, theirs, ours = text[chosen], count[chosen], own[place[chosen]]
        own[place[mine]] = 0
        union = total[i] + np.bincount(other, np.maximum(theirs - ours, 0), n)
        equal = np.bincount(other, np.where(theirs == ours, ours, 0), n) / union
        unequal = np.bincount(other, np.where(theirs == ours, 0, np.minimum(ours / total[i], theirs / total[other])), n)
        for j in np.flatnonzero(wanted & (equal + unequal >= similarity - 1e-9)):
            theirs = slice(at[j], at[j + 1])
            if group[j] != group[i] and probability_jaccard((shingle[mine], count[mine]), (shingle[theirs], count[theirs])) >= similarity:
                group[group == group[j]] = group[i]
    return group


def _compare(cell: pa.Table, shingle_words: int, similarity: float) -> pa.Table:
    """Link the groups of a cell that belong together, each to the smallest of them."""
    known, group = np.unique(cell["group"].to_numpy(), return_inverse=True)
    joined = joined_groups(cell["text"].combine_chunks(), group, shingle_words, similarity)
    least = np.arange(len(known))
    np.minimum.at(least, joined, group)
    into = np.arange(len(known))
    into[group] = least[joined]
    moved = into != np.arange(len(known))
    return pa.table({"a": known[moved], "b": known[into[moved]]})


def merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups`` (id, group_id) after ``links`` (a, b) between groups, or between documents that had none."""
    roots = cut_lineage(connected_groups(links))
    moved = roots.select(F.col("id").alias("group_id"), F.col("group_id").alias("into"))
    return groups.join(moved, "group_id", "left").select("id", F.coalesce("into", "group_id").alias("group_id")).union(roots.join(groups.select("id"), "id", "left_anti"))


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", similarity: float = SIMILARITY, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per input row: its id, ``class_id`` (the smallest id among its near copies) and ``kept``.

    Documents belong together when a chain of links joins them; a link is a probability
    Jaccard similarity of at least ``similarity`` on shingles of ``shingle_words`` words.
    Equal texts count as one text from the start, so that thousands of copies cost as much
    as one.

    A null id gives a null class and is kept.  A text without words (null, empty, only
    signs) is alone in its class.  Rows that repeat an id are one document and share a class.
    Other columns are ignored.
    """
    spark, folder = docs.sparkSession, workspace(docs.sparkSession, "near-duplicates")

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    rows = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = written(
        rows.withColumn("content", F.unhex(F.md5("text"))).mapInArrow(
            partial(_signatures, shingle_words=shingle_words), "id long, content binary, has_words boolean, signature array<int>, bands array<long>"
        ),
        "signatures",
    )
    texts = written(
        signed.where("has_words and id is not null").groupBy("content").agg(F.min(F.struct("id", "signature", "bands")).alias("t")).select("content", "t.*"), "texts"
    )
    later = lambda k: F.element_at("bands", (F.col("band") + k) % BANDS + 1)
    entries = texts.select("id", "bands", F.posexplode("bands").alias("band", "bucket")).select("id", "band", "bucket", later(1).alias("next"), later(2).alias("after"))
    shared = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    entries = written(entries.join(shared, "bucket"), "entries")
    # The suspects grow with the corpus, so the texts are shuffled to them at every size.
    held = written(rows.join(entries.select("id").distinct().hint("merge"), "id").dropDuplicates(["id"]), "held")
    sign = lambda x: texts.select(F.col("id").alias(x), F.col("signature").alias(f"signature_{x}"))
    text = lambda x: held.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")).hint("merge")
    equal = F.aggregate(F.zip_with("signature_a", "signature_b", lambda x, y: (x == y).cast("int")), F.lit(0), lambda x, y: x + y)

    groups = spark.createDataFrame([], "id long, group_id long")
    for wave, (first, end, neighbours) in enumerate(WAVES):
        members = entries.where((F.col("band") >= first) & (F.col("band") < end)).join(groups, "id", "left")
        members = members.groupBy("bucket", F.coalesce("group_id", "id").alias("group")).agg(F.min(F.struct("next", "after", "id")).alias("first")).select("bucket", "first.*")
        members = members.join(members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket")
        # All of a bucket goes to one task, or to several if it is large.
        part = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / SORTED_ROWS))
        ordered = members.repartition("bucket", part).sortWithinPartitions("bucket", "next", "after", "id").select("bucket", "id")
        pairs = ordered.mapInArrow(partial(_neighbours, neighbours=neighbours), "a long, b long").distinct()
        likely = written(pairs.join(sign("a"), "a").join(sign("b"), "b").where(equal >= (similarity - ESTIMATE_MARGIN) * BANDS * BAND_ROWS).select("a", "b"), f"likely-{wave}")
        links = likely.join(text("a"), "a").join(text("b"), "b").mapInArrow(partial(_verify, shingle_words=shingle_words, similarity=similarity), "a long, b long")
        own = lambda x: groups.select(F.col("id").alias(x), F.col("group_id").alias(f"group_{x}"))
        links = links.join(own("a"), "a", "left").join(own("b"), "b", "left").select(F.coalesce("group_a", "a").alias("a"), F.coalesce("group_b", "b").alias("b"))
        groups = written(merged(groups, links), f"groups-{wave}")

    # Two rows have been compared by now.
    members = entries.where("n > 2").join(groups, "id", "left").select("bucket", "id", F.coalesce("group_id", "id").alias("group"))
    sizes = members.groupBy("bucket", "group").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("ids"))
    mixed = sizes.groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("ids").alias("ids"), F.max_by("group", F.struct("n", "group")).alias("main"), F.count("*").alias("groups")).where("groups > 1")
    # Of buckets with the same rows one will do.
    mixed = mixed.groupBy("n", "ids").agg(F.min(F.struct("bucket", "main")).alias("b")).select("b.*")
    members = written(members.join(mixed, "bucket").select("bucket", "id", "group", (F.col("group") == F.col("main")).alias("main")), "members")
    crowd = members.join(held.hint("merge"), "id")
    size = lambda main: F.greatest(F.lit(1), F.ceil(F.greatest(F.count_if(main) / BLOCK_ROWS, F.sum(F.when(main, F.octet_length("text"))) / BLOCK_BYTES))).cast("int")
    blocks = crowd.groupBy("bucket").agg(size(F.col("main")).alias("mains"), size(~F.col("main")).alias("others"))
    # The largest group of a bucket and the rest are cut into blocks.  Each block of the rest meets every other one, and no two of the largest group meet.
    cell = lambda kind, x, y: F.struct(F.lit(kind).alias("kind"), x.cast("int").alias("x"), y.cast("int").alias("y"))
    block = F.pmod(F.xxhash64("id"), F.when(F.col("main"), F.col("mains")).otherwise(F.col("others")))
    up_to = lambda n: F.sequence(F.lit(0), F.col(n) - 1)
    rest = F.filter(F.transform(up_to("others"), lambda k: cell("rest", F.least(k, F.col("block")), F.greatest(k, F.col("block")))), lambda c: c["x"] != c["y"])
    met = F.when(F.col("main"), F.transform(up_to("others"), lambda k: cell("main", F.col("block"), k))).otherwise(F.concat(F.transform(up_to("mains"), lambda k: cell("main", k, F.col("block"))), rest))
    cells = members.join(blocks, "bucket").withColumn("block", block).select("id", "group", "bucket", F.explode(met).alias("cell")).select("id", "group", F.xxhash64("bucket", "cell").alias("cell"))
    joined = cells.join(held.hint("merge"), "id").groupBy("cell").applyInArrow(lambda cell: _compare(cell, shingle_words, similarity), "a long, b long")
    groups = merged(groups, joined).withColumnRenamed("id", "text_id")
    classes = written(
        texts.select("content", F.col("id").alias("text_id")).join(groups, "text_id", "left").select("content", F.coalesce("group_id", "text_id").alias("class_id")), "classes"
    )
    own = F.when(F.col("has_words"), F.col("class_id")).otherwise(F.col("id"))
    return (
        signed.select("id", "content", "has_words")
        .join(classes, "content", "left")
        .select(F.col("id").alias(id_column), F.when(F.col("id").isNotNull(), own).alias("class_id"))
        .withColumn("kept", F.coalesce(F.col("class_id") == F.col(id_column), F.lit(True)))
    )


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document of the corpus in ``folder``."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies: the one with the smallest id."""
    gone = near_duplicates(docs).where("not kept").select("doc_id").distinct()
    return docs.join(gone.hint("merge"), "doc_id", "left_anti").select(docs.columns)
