"""Seeded uniform draws that depend only on a row's key, never on partitioning.

``uniform(seed, salt, *keys)`` maps a key to a double in (0, 1) with xxhash64, a
built-in, code-generated expression. The same key, seed and salt always give the
same draw, so sampling and splitting are reproducible whatever the number or order
of partitions, and a lost task recomputes exactly the same rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_53 = float(2**53)


def uniform(seed: int, salt: str, *keys: Column | str) -> Column:
    """A uniform draw in (0, 1) from the 53 high bits of ``xxhash64(seed, salt, keys)``."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(salt), *keys)
    return (F.shiftrightunsigned(h, 11).cast("double") + 0.5) / F.lit(_TWO_53)


def normal(seed: int, salt: str, *keys: Column | str) -> Column:
    """A standard normal draw by Box-Muller from two independent uniforms of the key."""
    u1 = uniform(seed, salt + "#1", *keys)
    u2 = uniform(seed, salt + "#2", *keys)
    return F.sqrt(F.lit(-2.0) * F.ln(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def file_row_key() -> list[Column]:
    """A key for rows of a keyless Parquet table: file name and row position in the file.

    Independent of how files are split into partitions, and distinct for repeated rows.
    """
    return [F.col("_metadata.file_name"), F.col("_metadata.row_index")]
