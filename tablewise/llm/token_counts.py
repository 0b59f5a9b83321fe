"""Token counts with a cache of digests.

Counts are stored under the digest of a text and the digest of the tokenizer's file.  A run
joins its documents to the stored counts, encodes each distinct missing text once, and appends
the new counts, so a corpus that changes a little is cheap to count again.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewise.llm.words import slices
from tablewise.session import workspace

CONTEXT_TOKENS = 1024
CACHE_SCHEMA = "tokenizer string, content binary, n_tokens long"
# Words whose counts a worker remembers at a time.
REMEMBERED_WORDS = 500_000


class TokenCounter:
    """Counts the tokens of texts as ``Tokenizer.encode`` without added special tokens gives them.

    A byte-level tokenizer of the common kind never joins characters across a space that
    follows a non-space character, so the words between such places are counted once each and
    remembered.  Other tokenizers encode whole texts.
    """

    def __init__(self, file: str):
        self.tokenizer = Tokenizer.from_file(file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        before, added = self.tokenizer.pre_tokenizer, self.tokenizer.get_added_tokens_decoder().values()
        plain = lambda t: not (t.lstrip or t.rstrip or t.normalized or t.single_word or " " in t.content)
        self.by_word = (
            self.tokenizer.normalizer is None
            and type(before).__name__ == "ByteLevel"
            and before.use_regex
            and not before.add_prefix_space
            and all(map(plain, added))
        )
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        encode = self.tokenizer.encode_batch_fast
        if not self.by_word:
            return [len(x) for x in encode(texts, add_special_tokens=False)]
        known = self.known
        if len(known) >= REMEMBERED_WORDS:
            known.clear()
        # Without a space after white space, every space is a place to cut.
        parts = [x.replace(" ", "\0 ").split("\0") if "\0" not in x and not _SPACE_AFTER_SPACE.search(x) else _CUT.split(x) for x in texts]
        new = list(set().union(*parts) - known.keys())
        known.update(zip(new, map(len, encode(new, add_special_tokens=False))))
        return [sum(map(known.__getitem__, words)) for words in parts]


_SPACE_AFTER_SPACE = re.compile(r"\s ")
_CUT = re.compile(r"(?<=\S)(?= )")


@lru_cache(maxsize=2)
def _counter(file: str) -> TokenCounter:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(SparkFiles.get(file))


def _count(batches: Iterator[pa.RecordBatch], file: str) -> Iterator[pa.RecordBatch]:
    counter = _counter(file)
    for whole in batches:
        for batch in slices(whole, "text"):
            counts = counter.count(batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["tokenizer"], batch["content"], pa.array(counts, pa.int64())], names=["tokenizer", "content", "n_tokens"])


def count_tokens(docs: DataFrame, tokenizer_path: str, cache: str, limit: int = CONTEXT_TOKENS) -> DataFrame:
    """Per row of ``docs``: doc_id, ``n_bytes``, ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    ``cache`` is a folder of stored counts that all executors reach; it is made if it does not
    exist, and new counts are appended to it.  Texts are normalised only in that null is the
    same as empty, which has no tokens; the digest is SHA-256, so different texts never share a
    count.  Ids may repeat or be null; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)
    spark.sparkContext.addFile(tokenizer_path)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content"))
    stored = lambda: spark.read.schema(CACHE_SCHEMA).parquet(cache).where(F.col("tokenizer") == version)

    # One row of each missing text is chosen by its digest and id alone; only those texts are moved.
    first = rows.groupBy("content").agg(F.min("doc_id").alias("doc_id")).join(stored(), "content", "left_anti")
    same = (F.col("r.content") == F.col("f.content")) & F.col("r.doc_id").eqNullSafe(F.col("f.doc_id"))
    missing = rows.alias("r").join(first.hint("merge").alias("f"), same, "left_semi").select(F.lit(version).alias("tokenizer"), "content", "text")
    counted = missing.mapInArrow(partial(_count, file=os.path.basename(tokenizer_path)), CACHE_SCHEMA).dropDuplicates(["content"])
    counted.write.mode("append").parquet(cache)

    sizes = rows.select("doc_id", "content", F.octet_length("text").cast("long").alias("n_bytes"))
    counts = stored().groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return sizes.join(counts, "content").select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The number of tokens of every document, counted into a new cache."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return count_tokens(spark.read.parquet(f"{folder}/documents.parquet"), tokenizer, f"{workspace(spark, 'token-counts')}/cache")
