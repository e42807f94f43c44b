"""Changelogs between two snapshots of a keyed table.

``snapshot_changelog(before, after, keys)`` emits '+I' for new keys, '-D' for
removed keys and a '-U'/'+U' pair for keys whose values changed, comparing
values null-safely. It is one full outer join on the keys; applying the rows
to ``before`` in ``seq`` order gives ``after``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_changelog(before: DataFrame, after: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    values = [c for c in after.columns if c not in keys]
    b = before.select(*keys, F.struct(*values).alias("_old"))
    a = after.select(*keys, F.struct(*values).alias("_new"))
    b2 = b.select(*[F.col(k).alias(f"_b_{k}") for k in keys], "_old")
    a2 = a.select(*[F.col(k).alias(f"_a_{k}") for k in keys], "_new")
    cond = None
    for k in keys:
        c = F.col(f"_b_{k}").eqNullSafe(F.col(f"_a_{k}"))
        cond = c if cond is None else cond & c
    j = b2.join(a2, cond, "full")
    key_cols = [F.coalesce(F.col(f"_a_{k}"), F.col(f"_b_{k}")).alias(k) for k in keys]
    old_present = F.col("_old").isNotNull()
    new_present = F.col("_new").isNotNull()
    changed = old_present & new_present & ~F.col("_old").eqNullSafe(F.col("_new"))
    rows = F.when(~old_present, F.array(F.struct(F.lit(0).alias("seq"), F.lit("+I").alias("op"),
                                                 F.col("_new").alias("v")))) \
        .when(~new_present, F.array(F.struct(F.lit(0).alias("seq"), F.lit("-D").alias("op"), F.col("_old").alias("v")))) \
        .when(changed, F.array(F.struct(F.lit(0).alias("seq"), F.lit("-U").alias("op"), F.col("_old").alias("v")),
                               F.struct(F.lit(1).alias("seq"), F.lit("+U").alias("op"), F.col("_new").alias("v"))))
    out = j.select(*key_cols, F.explode(rows).alias("r"))
    return out.select(F.col("r.seq").cast("int").alias("seq"), F.col("r.op").alias("op"), *keys,
                      *[F.col(f"r.v.{c}").alias(c) for c in values])
