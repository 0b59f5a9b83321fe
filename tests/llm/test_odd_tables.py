"""Every operator on empty tables, nulls in any column, repeated rows and clashing column names."""

from __future__ import annotations

import os

import numpy as np
import pytest

import corpus_pipeline
from tablewise.llm import decontamination, fill_in_middle, language, licenses, main_text, near_duplicates, near_vectors, passages, pseudonyms, repeats, sentence_pieces, token_counts

TOKENS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Names that the operators use inside.
CLASHING = ", id long, content string, language string, bucket long, host string, label string, anchor long, bands string"
ROWS = [
    (1, "the same text of more than five words", "en", "a", 37),
    (1, "the same text of more than five words", "en", "a", 37),
    (2, "the same text of more than five words", None, None, None),
    (None, "the same text of more than five words", "en", "a", 37),
    (3, None, "en", "a", 0),
    (4, "", "en", "a", 0),
    (5, "12 34 !!", None, "b", 8),
    (6, "ein Satz " * 3000, "de", "b", 27000),
    (None, None, None, None, None),
]


def count_tokens(docs):
    return token_counts.count_tokens(docs, TOKENS, f"{near_duplicates.workspace(docs.sparkSession, 'test')}/cache")


OPERATORS = {
    "pseudonyms": pseudonyms.without_personal_data,
    "pieces": sentence_pieces.as_pieces,
    "repeats": repeats.remove_repeats,
    "tokens": count_tokens,
    "near duplicates": near_duplicates.near_duplicates,
    "languages": lambda docs: language.identify_languages(docs, language.learn_languages(docs)),
    "licenses": licenses.find_licenses,
    "fill in middle": fill_in_middle.fill_in_middle,
    "passages": passages.remove_passages,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_a_result(spark, name):
    for rows in ([], ROWS):
        docs = spark.createDataFrame([r + (7, "x", "y", 1, "h", "l", 2, "z") for r in rows], DOCUMENTS + CLASHING)
        found = [r["doc_id"] for r in OPERATORS[name](docs).select("doc_id").collect()]
        assert sorted(map(str, found)) == sorted(str(r[0]) for r in rows)


def test_defined_results_of_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, DOCUMENTS)
    classes = {(r["doc_id"], r["class_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert classes == {(1, 1, True), (2, 1, False), (None, None, True), (3, 3, True), (4, 4, True), (5, 5, True), (6, 6, True)}
    found = OPERATORS["languages"](docs).where("doc_id > 2").collect()
    assert {r["doc_id"]: r["language"]["code"] for r in found} == {3: "und", 4: "und", 5: "und", 6: "de"}


def test_known_languages_keep_the_columns_of_the_caller(spark):
    docs = spark.createDataFrame([(i, f"some words of a text {i}", "en", "mine") for i in range(9)] + [(9, None, "en", "mine"), (10, "12", "en", "mine")], "doc_id long, text string, lang string, language string")
    found = language.in_known_languages(docs)
    assert found.columns == docs.columns and sorted(found.collect()) == sorted(docs.where("doc_id < 9").collect())


def test_leaks_of_odd_rows(spark):
    docs = spark.createDataFrame(ROWS, DOCUMENTS)
    items = spark.createDataFrame([(1, ROWS[0][1]), (1, ROWS[0][1]), (2, None), (None, ROWS[0][1])], "item_id long, text string")
    assert sorted((r["doc_id"], r["item_id"]) for r in decontamination.find_leaks(docs, items).collect()) == [(1, 1), (2, 1)]
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0
    assert decontamination.find_leaks(docs.limit(0), items).count() == 0


def test_pages_of_odd_rows(spark):
    rows = [(1, None, "<p>one"), (2, "no url", None), (None, "http://a.example/x", ""), (3, "http://a.example/y", "<nav>menu</nav>"), (3, "http://a.example/y", "<nav>menu</nav>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((str(r["page_id"]), r["text"], r["n_chars"]) for r in main_text.extract_main_text(pages).collect())
    assert found == [("1", "one", 3), ("2", "", 0), ("3", "", 0), ("3", "", 0), ("None", "", 0)]
    assert main_text.extract_main_text(pages.limit(0)).count() == 0


def test_vectors_match_brute_force(spark):
    draw = np.random.default_rng(2)
    base = draw.normal(size=(12, 16))
    near = base[draw.integers(0, 12, 150)] + draw.normal(size=(150, 16)) * draw.choice([0, 0.05, 0.12], (150, 1))
    rows = [(i, [float(x) for x in v], int(i % 2)) for i, v in enumerate(near)]
    odd = [None, [], [0.0] * 16, [1.0, None], [float("nan")] * 16, [float("inf")] * 16]
    rows += [(200 + i, v, 0) for i, v in enumerate(odd)] + [(300, rows[0][1], None), (301, rows[0][1][:8], 0)]
    found = {r["vec_id"]: r for r in near_vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    unit = near / np.sqrt((near**2).sum(1, keepdims=True))
    linked = (unit @ unit.T >= 0.98) & (np.arange(150)[:, None] % 2 == np.arange(150) % 2)
    np.fill_diagonal(linked, False)
    group = np.arange(150)
    for _ in range(150):
        group = np.minimum(group, np.where(linked, group, 999).min(1))
    assert sum(found[i]["n_links"] for i in range(150)) >= 0.98 * linked.sum() > 100
    assert all(found[i]["n_links"] <= linked[i].sum() for i in range(150))
    assert np.mean([found[i]["component_id"] == group[i] for i in range(150)]) > 0.98
    assert all((found[i]["n_links"], found[i]["component_id"], found[i]["kept"]) == (0, i, True) for i in [*range(200, 206), 300, 301])


def test_pipeline_keeps_clean_documents(spark, tmp_path):
    # Made-up documents: one clean, a copy, one without letters and one with a benchmark item.
    texts = ["a clean document of more than five words", "a clean document of more than five words", "123 !!", "this one holds the test item in its middle part here"]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], DOCUMENTS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, "holds the test item in its middle part")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert [(r["doc_id"], r["decoded"]) for r in found] == [(0, texts[0])]
