"""Positions of sorted strings."""

from __future__ import annotations

import random

from tablewise.operators.encoding import fit_vocabulary
from tablewise.operators.ordering import sorted_positions


def test_sorted_positions_do_not_depend_on_partitions(spark):
    draw = random.Random(7)
    words = sorted({"".join(draw.choices("abAB é中🙂", k=draw.randint(0, 6))) for _ in range(5000)})
    rows = [("many", w) for w in words] + [("one", "x")] + [("few", w) for w in words[:3]]
    expected = {(g, w): i for g in ("many", "one", "few") for i, w in enumerate(w for h, w in rows if h == g)}
    draw.shuffle(rows)
    df = spark.createDataFrame(rows, "g string, v string")
    # Without merging of small partitions, the ranges are as many as the setting says.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        for parts in (1, 23):
            found = sorted_positions(df.repartition(parts), "g", "v", "at").collect()
            assert {(r["g"], r["v"]): r["at"] for r in found} == expected and len(found) == len(expected)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sorted_positions(df.limit(0), "g", "v", "at").count() == 0


def test_vocabulary_keeps_exact_strings(spark):
    df = spark.createDataFrame([("b",), (" b",), ("B",), ("?",), (None,), ("b",), ("",)], "c string")
    found = {r["value"]: (r["code"], r["n"]) for r in fit_vocabulary(df, ["c"], "n").collect()}
    assert found == {"": (0, 1), " b": (1, 1), "?": (2, 1), "B": (3, 1), "b": (4, 2)}
