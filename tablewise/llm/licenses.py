"""License notices in documents, by votes on diagonals.

Every pair of neighbouring words of every document is joined to the places where license
templates have the same pair.  A notice shows as many hits with the same offset between
document and template (a diagonal).  Offsets next to each other are merged, as a word more or
less moves the rest of a notice, and the share of the template that they cover decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablewise.llm.words import shingle_hashes, slices, text_bytes, word_hashes

GRAM_WORDS = 2
# Phrases that name a license wherever their words stand together.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
# Opening words of standard notices, and the labels of the licenses they belong to.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license": "gpl-notice",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-4.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files": "mit-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that": "bsd-notice",
    "this source code form is subject to the terms of the mozilla public license v 2 0": "mpl-2.0",
    "this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general public license": "lgpl-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu affero general public license": "agpl-notice",
    "permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license": "gfdl-notice",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc-notice",
    "this software is provided as is without any express or implied warranty in no event will the authors be held liable": "zlib-notice",
    "distributed under the boost software license version 1 0": "bsl-1.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "this program and the accompanying materials are made available under the terms of the eclipse public license": "epl-notice",
    "the contents of this file are subject to the terms of the common development and distribution license": "cddl-notice",
    "this work is licensed under a creative commons attribution sharealike 4 0 international license": "cc-by-sa-4.0",
    "this work is licensed under a creative commons attribution noderivatives 4 0 international license": "cc-by-nd-4.0",
    "this work is licensed under a creative commons attribution noncommercial 4 0 international license": "cc-by-nc-4.0",
    "this work is licensed under a creative commons attribution noncommercial sharealike 4 0 international license": "cc-by-nc-sa-4.0",
    "to the extent possible under law the author has waived all copyright and related or neighboring rights to this work": "cc0-1.0",
}
# The share of a notice's word pairs that must be found, and the largest step between merged offsets.
COVERAGE = 0.7
MAX_SHIFT = 2


def _word_pairs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of neighbouring words, where each text's begin, and each text's number of words."""
    words, first = word_hashes(*text_bytes(texts), fold_latin=False)
    pairs, at = shingle_hashes(words, first, GRAM_WORDS)
    return pairs, at, np.diff(first)


def _scan(batches: Iterator[pa.RecordBatch], with_pairs: bool) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in slices(whole, "text"):
            pairs, at, n_words = _word_pairs(batch["text"])
            columns = [batch["doc_id"], batch["content"], pa.array(n_words)]
            if with_pairs:
                columns.append(pa.ListArray.from_arrays(at.astype(np.int32), pa.array(pairs.view(np.int64))))
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "content", "n_words", "pairs"][: len(columns)])


def _templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word pair of a template: the pair, its place, and the template's label, kind and size."""
    texts = [*phrases, *notices]
    pairs, at, _ = _word_pairs(pa.array(texts, pa.string()))
    labels = [*phrases.values(), *notices.values()]
    rows = [
        (int(pair), place, number, labels[number], number < len(phrases), int(at[number + 1] - at[number]))
        for number in range(len(texts))
        for place, pair in enumerate(pairs[at[number] : at[number + 1]].view(np.int64))
    ]
    return spark.createDataFrame(rows, "pair long, place int, template int, label string, is_phrase boolean, size int")


def find_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): the places of license phrases, and labels.

    ``n_words`` counts the words (runs of digits, letters and non-ASCII characters, A-Z in
    lower case), ``n_base`` all places where the words of a phrase stand consecutively, and
    ``first_word`` and ``last_word`` are the smallest and largest start, counted from 0.
    ``base_labels`` holds the labels of these phrases, ``labels`` also those of notices that
    are found for the most part (of notices that begin at the same place, the most complete);
    both are distinct, sorted and joined by commas.  ``score`` is
    the largest share of a phrase or notice that was found (0 if none was).

    Phrases and notices have two words or more.  Null and empty texts have no words and
    labels.  Ids may repeat or be null; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.unhex(F.md5(F.coalesce("text", F.lit("")))).alias("content"))
    sizes = rows.mapInArrow(partial(_scan, with_pairs=False), "doc_id long, content binary, n_words long")
    pairs = rows.mapInArrow(partial(_scan, with_pairs=True), "doc_id long, content binary, n_words long, pairs array<long>")
    # The templates are the arguments of this function, a few kilobytes, so they are sent to every task.
    hits = pairs.select("doc_id", "content", F.posexplode("pairs").alias("word", "pair")).join(F.broadcast(_templates(docs.sparkSession, phrases, notices)), "pair")
    document = ["doc_id", "content", "template", "label", "is_phrase", "size"]
    diagonals = hits.groupBy(*document, (F.col("word") - F.col("place")).alias("start")).agg(F.collect_set("place").alias("places"))
    by_start = Window.partitionBy(*document).orderBy("start")
    step = F.col("start") - F.lag("start").over(by_start)
    apart = (F.col("is_phrase") | F.coalesce(step > MAX_SHIFT, F.lit(True))).cast("int")
    merged = (
        diagonals.withColumn("apart", apart)
        .withColumn("span", F.sum("apart").over(by_start))
        .groupBy(*document, "span")
        .agg(F.min("start").alias("start"), F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("found"))
        .withColumn("share", F.col("found") / F.col("size"))
    )
    spans = merged.where(F.when(F.col("is_phrase"), F.col("found") == F.col("size")).otherwise(F.col("share") >= COVERAGE))
    # Notices of one family begin alike; where several are found at one place, the most complete one
    # counts.  Merging moves a start by a few words at most.
    in_order = Window.partitionBy("doc_id", "content", "is_phrase").orderBy("start")
    elsewhere = F.coalesce(F.col("start") - F.lag("start").over(in_order) > 2 * MAX_SHIFT, F.lit(True))
    spans = spans.withColumn("elsewhere", elsewhere.cast("int")).withColumn("spot", F.sum("elsewhere").over(in_order))
    most = F.max("share").over(Window.partitionBy("doc_id", "content", "is_phrase", "spot"))
    spans = spans.withColumn("most", most).where(F.col("is_phrase") | (F.col("share") == F.col("most")))
    joined = lambda labels: F.array_join(F.array_sort(labels), ",")
    place = F.when(F.col("is_phrase"), F.col("start")).cast("long")
    found = spans.groupBy(F.col("doc_id").alias("found_id"), F.col("content").alias("found_content")).agg(
        F.count(place).alias("n_base"),
        F.min(place).alias("first_word"),
        F.max(place).alias("last_word"),
        joined(F.collect_set(F.when(F.col("is_phrase"), F.col("label")))).alias("base_labels"),
        joined(F.collect_set("label")).alias("labels"),
        F.max("share").alias("score"),
    )
    same = (F.col("content") == F.col("found_content")) & F.col("doc_id").eqNullSafe(F.col("found_id"))
    return sizes.join(found, same, "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_base", F.lit(0)).alias("n_base"),
        "first_word",
        "last_word",
        *[F.coalesce(name, F.lit("")).alias(name) for name in ("base_labels", "labels")],
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every document."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
