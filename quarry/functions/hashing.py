"""Hash-based column expressions: portable hashes and seeded random draws.

Every random decision in the library is a pure function of (seed, key) so
that reruns, retries of lost tasks and different partitionings give the same
answer; ``rand()`` is never used.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(2**53)


def md5_u32(col: Column | str) -> Column:
    """First 8 hex digits of the MD5 of the UTF-8 bytes, as an unsigned int.

    Portable: any engine with MD5 gives the same value (0 .. 4294967295).
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.conv(F.substring(F.md5(c), 1, 8), 16, 10).cast("bigint")


def seeded_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the given columns (JVM xxHash64)."""
    return F.xxhash64(F.lit(int(seed)).cast("bigint"), *cols)


def seeded_uniform(seed: int, *cols: Column | str) -> Column:
    """A uniform double in [0, 1) determined by the seed and the key columns."""
    h = seeded_hash(seed, *cols)
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_TWO_POW_53)


def seeded_int(seed: int, n: Column | int, *cols: Column | str) -> Column:
    """A uniform integer in [0, n) determined by the seed and the key columns."""
    h = F.shiftrightunsigned(seeded_hash(seed, *cols), 1)
    return F.pmod(h, F.lit(n) if isinstance(n, int) else n)
