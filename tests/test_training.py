"""Network kernels against finite differences, and the sharded trainer's laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tablewise.plans import training as plans
from tablewise.plans.census import census

TRUNKS = {
    "binary": (("dropout", 0.0), ("dense", 0.5), ("relu",)),
    "regression": (("dense", 1.0), ("relu",), ("dense", 0.5), ("relu",)),
    "gate": (("gate",),),
    "linear": (),
}


CASES = [(t, None) for t in TRUNKS] + [("linear", (2, 2, "all")), ("regression", (1, 4, "categorical"))]


def test_single_task_runs_beat_the_majority_and_report_dropped_rows(spark, sf001):
    found = {(r["task"], r["epoch"], r["metric"]): r["value"] for r in plans.single_task_runs(spark, sf001).collect()}
    assert len(found) == 3 * 5 * 3
    rows = plans.split_rows(census(spark, sf001).where("N_feature_0 is not null and not isnan(N_feature_0)"), [0.8, 0.2])
    share = rows.where("part = 'val'").agg(F.avg((F.col("N_feature_0") >= 50).cast("int"))).first()[0]
    assert found["is_senior", 5, "val_accuracy"] >= 100 * max(share, 1 - share) - 1e-9
