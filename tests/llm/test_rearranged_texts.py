"""Fill-in-the-middle forms, whitened vectors and repeated passages against plain versions of each."""

from __future__ import annotations

import hashlib
import math
import random
import re

import numpy as np
import pytest

from tablewise.llm import fill_in_middle, passages, repeats, whitening

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plain_form(doc_id: int, text: str) -> tuple:
    tokens, drawn = TOKEN.findall(text), sha256(f"42:{doc_id}")
    draws = [int(drawn[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    a, b = sorted(draw % (len(tokens) + 1) for draw in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:a], tokens[a:b], tokens[b:]))
    if draws[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_forms_match_a_plain_version_and_restore_the_text(spark):
    draw = random.Random(1)
    texts = ["".join(draw.choices(["a", "bé", " ", "\t\n", "\x1c", " ", "中", "<P", "P>", "<", "word", "<M>"], k=draw.randint(0, 9))) for _ in range(600)]
    rows = [*enumerate(texts), (700, None), (701, "word " * 50_000), (702, " \n")]
    found = fill_in_middle.fill_in_middle(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}
    for (doc_id, text), r in zip(sorted(rows), sorted(found)):
        assert (r["n"], r["form"], r["prefix_chars"], r["middle_chars"], r["output"]) == plain_form(doc_id, text or "")
        assert (r["output_sha256"], r["restored_sha256"]) == (sha256(r["output"]), sha256(text or ""))


@pytest.mark.parametrize("count_copies", [False, True])
def test_whitened_vectors_match_a_plain_version(spark, count_copies):
    draw = np.random.default_rng(4)
    vectors = [[float(c) for c in v] for v in draw.normal(size=(80, 6)) * [5, 3, 2, 1, 0.5, 0.1]]
    vectors += [vectors[0]] * 200 + [vectors[1][:4]]
    odd = [None, [None, *vectors[0][1:]], [float("nan")] * 6, [float("inf")] * 6]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = {(r["vec_id"], r["component"]): r for r in whitening.whiten(table, count_copies=count_copies).collect()}
    x = [tuple(math.floor(256 * c) for c in v + [0.0] * (6 - len(v))) for v in vectors]
    fit = x if count_copies else sorted(set(x))
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = np.array(fit) - np.array(sums) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    assert len(found) == 4 * len(vectors)
    for k in range(4):
        expected = (np.array(x) - np.array(sums) / n) @ directions[:, -1 - k] / np.sqrt(variances[-1 - k])
        got = np.array([found[i, k + 1]["whitened"] for i in range(len(x))])
        assert min(abs(got - expected).max(), abs(got + expected).max()) < 1e-9
        assert abs(found[0, k + 1]["explained"] - variances[-1 - k] / variances.sum()) < 1e-9
    for i, v in enumerate(x):
        assert (found[i, 1]["n"], found[i, 1]["deviation"]) == (n, sum((n * c - s) ** 2 for c, s in zip(v, sums)))
    assert found[0, 1]["identity_error"] < 1e-9


def test_vectors_without_variance_have_no_components(spark):
    for rows in ([], [(1, None)], [(1, [])], [(1, [0.5, 0.5]), (2, [0.5, 0.5])]):
        assert whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).count() == 0


def test_deviation_beyond_a_long_is_null(spark):
    rows = [(1, [1e30, 0.0]), (2, [-1e30, 1.0]), (3, [0.0, 2.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).where("component = 1").collect()
    assert {r["vec_id"]: r["deviation"] is None for r in found} == {1: True, 2: True, 3: False}


def without_repeats(rows: list[tuple], length: int) -> dict:
    seen, found = set(), {}
    for doc_id, text in sorted(rows):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - length + 1):
            run = tuple(words[k : k + length])
            if run in seen:
                gone[k : k + length] = [True] * length
            seen.add(run)
        found[doc_id] = len(words), sum(gone), b" ".join(w for w, g in zip(words, gone) if not g).decode()
    return found


@pytest.mark.parametrize("crowded", [passages.CROWDED, 2])
def test_passages_match_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(passages, "CROWDED", crowded)
    draw = random.Random(3)
    base, rows = [draw.choices(["a", "b", "c", "A", "é", "\x1c"], k=draw.randint(0, 90)) for _ in range(20)], []
    for i in range(200):
        words = list(draw.choice(base))
        for _ in range(draw.randint(0, 3) if words else 0):
            words[draw.randrange(len(words))] = draw.choice(["x", "y", "a  \n"])
        rows.append((i, draw.choice([" ", "\t", " \r\n"]).join(words + draw.choice(base) * draw.choice([0, 0, 2]))))
    rows += [(300, None), (301, ""), (302, "a b " * 5000), (303, "a b c " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for length in (20, 3):
        found = {r["doc_id"]: (r["n_words"], r["n_removed"], r["kept"]) for r in passages.remove_passages(docs, length).collect()}
        assert found == without_repeats(rows, length)


def test_matches_in_an_index_are_as_long_as_by_counting():
    draw = np.random.default_rng(5)
    text = np.append(draw.integers(1, 4, 300), 0)
    index = passages.FMIndex(text, 8)
    matched, begin = index.matching_statistics(text, np.arange(8, 301), 8)
    runs = lambda size: [tuple(text[k : k + size]) for k in range(301 - size)]
    for end, size in zip(range(8, 301), matched):
        assert size == max(k for k in range(9) if not k or runs(k).count(tuple(text[end - k : end])) > 1)
    full = np.flatnonzero(matched == 8)
    same = {(a, b) for a in full for b in full if begin[a] == begin[b]}
    assert same == {(a, b) for a in full for b in full if tuple(text[a : a + 8]) == tuple(text[b : b + 8])}


@pytest.mark.parametrize(("operator", "word", "most"), [(repeats, "common", 24), (passages, "term", 8)])
def test_a_common_line_is_not_compared_string_by_string(spark, monkeypatch, operator, word, most):
    """A made-up line that stands before different texts is found in few pieces."""
    monkeypatch.setattr(operator, "CROWDED", 2)
    draw, line = random.Random(5), " ".join(f"{word}{k}" for k in range(40))
    rows = [(i, f"{line} " + " ".join(f"w{draw.randrange(10**6)}" for _ in range(30))) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    if operator is repeats:
        spans, removed, size = repeats.find_repeats(docs), repeats.remove_repeats(docs), len(line)
    else:
        spans, removed, size = passages.find_passages(docs), passages.remove_passages(docs), 40
    spans = spans.where("end > begin").groupBy("id").count().collect()
    assert len(spans) == 59 and max(r["count"] for r in spans) <= most
    gone = {r[0]: r[2] for r in removed.collect()}
    assert gone[0] == 0 and all(gone[i] >= size for i in range(1, 60))
