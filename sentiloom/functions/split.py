"""Repeatable 90/10 train/hold-out split.

A row's bucket is the first 8 hex digits of md5('<seed>:<id>') read as a number,
modulo 100; buckets 90 to 99 are held out.  The bucket depends on the id only,
so it is the same on any partitioning, any row order and any scale, and all
rows sharing an id land on the same side.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SPLIT_SEED = 12345


def holdout_bucket(id_col: str | Column = "id", seed: int = SPLIT_SEED) -> Column:
    c = F.col(id_col) if isinstance(id_col, str) else id_col
    digest = F.md5(F.concat(F.lit(f"{seed}:"), c.cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % 100).cast("int")


def is_holdout(id_col: str | Column = "id", seed: int = SPLIT_SEED, test_share_pct: int = 10) -> Column:
    return holdout_bucket(id_col, seed) >= (100 - test_share_pct)
