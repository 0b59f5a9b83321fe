"""Answers to logged questions, against DuckDB running each question's SQL text."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from tablewise.operators.answers import read_answer, write_answers


SHAPE = (
    "groups array<string>, columns array<string>, year int, year_column string, compared string, "
    "compared_values array<string>, `order` string, descending boolean"
)


def test_totals_of_empty_years_and_missing_columns(spark, tmp_path):
    rows = spark.sql("SELECT * FROM VALUES ('a', 1, TIMESTAMP'2025-05-01'), ('a', 2, NULL), (NULL, 4, TIMESTAMP'2025-06-01') AS t(kind, size, day)")
    shapes = {
        1: ([], ["size"], None, None, None, None, None, False),
        2: ([], ["size"], 2030, "day", None, None, None, False),
        3: (["kind"], [], 2025, "day", None, None, None, False),
        4: (None, [], None, None, "kind", ["a", "b"], "size", True),
        5: (None, ["colour"], None, None, None, None, None, False),
        6: (["kind"], ["size"], 2030, "day", None, None, None, False),
    }
    labelled = spark.createDataFrame(
        [(i, "", "", "", shape) for i, shape in shapes.items()],
        f"question_id long, text string, intent string, sql string, shape struct<{SHAPE}>",
    )
    folder = str(tmp_path / "answers")
    found = write_answers(labelled, rows, folder)
    assert {r["question_id"]: r["n_rows"] for r in found.collect()} == {1: 1, 2: 1, 3: 2, 4: 2, 5: None, 6: 0}
    answer = lambda i: [tuple(r) for r in read_answer(spark, folder, i).collect()]
    assert answer(1) == [(7 / 3, 7.0)] and answer(2) == [(None, None)]
    assert sorted(answer(3), key=str) == [("a", 1), (None, 1)]
    assert [r[1] for r in answer(4)] == [2, 1] and answer(6) == []
    with pytest.raises(LookupError):
        read_answer(spark, folder, 5)
    assert write_answers(labelled.where(F.lit(False)), rows, str(tmp_path / "none")).count() == 0
