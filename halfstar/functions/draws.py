"""Deterministic random values generated by hashing a seed and a row's key.

They do not depend on row order or partitioning, so task retries and reruns produce the same values.
"""

import math
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    expr,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

UNIFORM_BITS = 53

# The probability of a Poisson(1) count above this is below the resolution of the uniform values.
MAX_POISSON_COUNT = 18


def seeded_hash(seed: int, *keys: str) -> Column:
    """Return the MD5 hex digest of ``seed:key:...``. Sorting by it gives a random order reproducible in any SQL engine."""
    return md5(concat_ws(":", lit(str(seed)), *keys))


def seeded_randint(n: int, seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed integer from 0 to ``n - 1``."""
    return pmod(xxhash64(lit(seed), *keys), lit(n))


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a uniformly distributed double in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *keys), 64 - UNIFORM_BITS) / float(
        2**UNIFORM_BITS
    )


def uniform_to_poisson(uniform_col: str) -> Column:
    """Convert a uniform value to a Poisson(1) count, used as a row's weight in a bootstrap resample."""
    cdf = accumulate(
        math.exp(-1) / math.factorial(count) for count in range(MAX_POISSON_COUNT)
    )
    cases = " ".join(
        f"WHEN {uniform_col} < {probability}D THEN {count}"
        for count, probability in enumerate(cdf)
    )
    return expr(f"CASE {cases} ELSE {MAX_POISSON_COUNT} END")
