"""Finding where the stored user dimension lags behind its source, and mending just that.

Both sides are first reduced to one digest for each block of ids. Only
blocks whose digests differ are compared user by user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.users import reconcile
from eventide.schemas import DIMENSION_COLUMNS

BLOCK_SIZE = 100
_PART_IDS, _PARTS = 1_000_000, 1000


def user_part() -> Column:
    """The stored part of a user: ranges of ids, dealt over a fixed number of parts."""
    return F.pmod(F.floor(F.col("user_id") / _PART_IDS), F.lit(_PARTS)).cast("int")


def _block(size: int) -> Column:
    return F.expr(f"user_id div {int(size)} - if(user_id % {int(size)} < 0, 1, 0)")


def _digests(users: DataFrame, size: int, name: str) -> DataFrame:
    # a hash skips nulls, so it also takes in which values are null
    values = [*DIMENSION_COLUMNS, *[F.col(c).isNull() for c in DIMENSION_COLUMNS]]
    content = F.sum(F.xxhash64(*values).cast("decimal(38,0)"))
    return users.groupBy(_block(size).alias("block")).agg(F.struct(F.count("*"), content).alias(name))


def lagging_users(source: DataFrame, stored: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Source users that ``stored`` lacks (status 'missing') or holds with other values ('changed'), with their block."""
    digests = _digests(source, block_size, "s").join(_digests(stored, block_size, "t"), "block", "left")
    differing = digests.where(~F.col("s").eqNullSafe(F.col("t"))).select("block")
    there, here = (
        users.select(*DIMENSION_COLUMNS, _block(block_size).alias("block")).join(differing, "block", "left_semi") for users in (source, stored)
    )
    status = reconcile(there.drop("block"), here.drop("block")).where(F.col("status") != "extra")
    return there.join(status, "user_id")
