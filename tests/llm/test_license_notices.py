"""License notices in running text, also slightly edited ones."""

from __future__ import annotations

from tablewise.llm import licenses

BEFORE, AFTER = "Some words about the project. ", ". More words follow, and they say nothing of terms."


def test_every_notice_gets_its_own_label_only(spark):
    rows, expected = [], {}
    for notice, label in licenses.NOTICES.items():
        words = notice.split()
        edited = [*words[: len(words) // 2], "really", *words[len(words) // 2 :]]
        for text in (notice, notice.upper(), " ".join(edited)):
            expected[len(rows)] = label
            rows.append((len(rows), BEFORE + text + AFTER))
    # Parts of notices that are common speech.
    for text in ("you can redistribute it and or modify it", "permission is granted to copy", "", None):
        expected[len(rows)] = ""
        rows.append((len(rows), text))
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    own = {r["doc_id"]: ",".join(x for x in r["labels"].split(",") if x not in r["base_labels"].split(",")) for r in found}
    assert own == expected


def test_two_notices_in_one_text(spark):
    texts = [n for n, label in licenses.NOTICES.items() if label in ("isc-notice", "lgpl-notice")]
    found = licenses.find_licenses(spark.createDataFrame([(1, AFTER.join(texts))], "doc_id long, text string")).first()
    assert found["labels"] == "isc-notice,lgpl-notice" and found["n_base"] == 0
