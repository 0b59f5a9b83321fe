"""Repeatable randomness from key hashes.

``rand()`` and ``randn()`` depend on how rows are partitioned, so a task retry
or a different file layout would change samples, splits and noise.  Here every
draw is a pure function of ``(seed, purpose, key)``, computed with the
built-in 64-bit xxHash, so it stays inside whole-stage code generation and is
the same on any cluster layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, purpose: str, *keys: Column) -> Column:
    """A draw from U(0, 1), open at both ends, fixed by seed, purpose and keys."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(purpose), *keys)
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def standard_normal(seed: int, purpose: str, *keys: Column) -> Column:
    """A N(0, 1) draw by the Box-Muller transform of two independent uniforms."""
    u1 = uniform(seed, purpose + ":u1", *keys)
    u2 = uniform(seed, purpose + ":u2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)
