"""A join that spreads hot groups over several tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def salted_group_join(many: DataFrame, few: DataFrame, group: Sequence[str], salts: int | str,
                      salt_of: Column, how: str = "inner") -> DataFrame:
    """Equi-join on `group` where one group may hold a large share of `many`.

    Each row of `many` gets a salt in [0, salts) from `salt_of`; each row of
    `few` (a side with a bounded number of rows per group) is copied once per
    salt. The join runs on (group, salt), so a hot group is spread over
    `salts` tasks instead of one. `salts` may name a column of both sides, so
    that only the rows of large groups are copied; the result is without it.
    """
    n = F.lit(salts) if isinstance(salts, int) else F.col(salts)
    m = many.withColumn("_salt", F.pmod(salt_of, n).cast("int"))
    f = few.withColumn("_salt", F.explode(F.sequence(F.lit(0), (n - 1).cast("int"))))
    if isinstance(salts, str):
        m, f = m.drop(salts), f.drop(salts)
    return m.join(f, [*group, "_salt"], how).drop("_salt")
