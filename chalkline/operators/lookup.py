"""Salted joins for skewed keys.

``GUEST`` plays in a fifth of all games, so a plain join on team sends all of those rows to one task. Adaptive
query execution splits a skewed partition only if its compressed size is large, and only in some plans. These
joins assign each row one of a fixed number of salts and match it to lookup rows replicated with the same salt.
The salt is a hash of the row's own columns, so partitioning is deterministic across task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, explode, expr, lit, pmod, sequence

SALTS = 32


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_columns: Sequence[str],
    how: str = "left",
    num_salts: int = SALTS,
    copy_on_demand: bool = False,
) -> DataFrame:
    """Return ``df.join(lookup_df, on, how)``, salting each join key across up to ``num_salts`` tasks.

    ``salt_columns`` should vary among rows with the same key. By default the lookup is replicated for every salt,
    which suits a lookup much smaller than ``df``. With ``copy_on_demand``, each key is replicated only for the
    salts its rows use, at the cost of a second pass over the keys. This suits a large lookup with few hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a {how} join would return the unmatched copies of the lookup"
        )
    salted_df = df.withColumn("_salt", pmod(F.hash(*salt_columns), lit(num_salts)))
    if copy_on_demand:
        replicated_df = lookup_df.join(
            salted_df.select(*on, "_salt").distinct(), list(on)
        )
    else:
        replicated_df = lookup_df.withColumn(
            "_salt", explode(sequence(lit(0), lit(num_salts - 1)))
        )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_columns: Sequence[str],
    *aggregates: Column,
    having: Column | None = None,
) -> DataFrame:
    """Add per-``key`` ``aggregates`` to each row, keeping only the groups that satisfy ``having``, if given.

    A window function would shuffle each group to a single task, so this uses a salted join. The aggregation also
    records each group's salts in a bitmask, so results are replicated for just those salts without an extra pass.
    """
    salted_df = df.withColumn("_salt", pmod(F.hash(*salt_columns), lit(SALTS)))
    agg_df = salted_df.groupBy(key).agg(
        *aggregates, expr("bit_or(shiftleft(1L, _salt))").alias("_salt")
    )
    used_salts = F.filter(
        sequence(lit(0), lit(SALTS - 1)), lambda salt: bit_get("_salt", salt) == 1
    )
    replicated_df = (agg_df if having is None else agg_df.filter(having)).withColumn(
        "_salt", explode(used_salts)
    )
    return salted_df.join(replicated_df, [key, "_salt"]).drop("_salt")
