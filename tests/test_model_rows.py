"""Model-ready rows and exact samples."""

from __future__ import annotations

import numpy as np
import pytest

from tablewise.functions.hashing import uniform
from tablewise.operators import transforms
from tablewise.plans import features
from tablewise.plans.census import census
from tablewise.sources.tables import CENSUS_NUMERICS


def test_assembled_rows_hold_numbers_codes_and_targets(spark, sf001):
    found = features.assemble_features(spark, sf001)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange") <= 10
    found = found.toPandas().set_index("row_id").sort_index()
    rows = transforms.derive_targets(census(spark, sf001)).toPandas().set_index("row_id").sort_index()
    codes = features.apply_vocabulary(spark, sf001).toPandas().set_index("row_id").sort_index().codes
    assert np.array_equal(np.stack(found.num), rows[CENSUS_NUMERICS].to_numpy(float), equal_nan=True)
    assert [list(c) for c in found.codes] == [list(c) for c in codes]
    targets = [c for c in found.columns if c not in ("num", "codes")]
    assert found[targets].equals(rows[targets])
