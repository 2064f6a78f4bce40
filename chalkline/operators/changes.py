"""Change detection between the existing version of a table and an incoming snapshot.

A row is *inserted* if its key is only in the incoming data and *deleted* if it is only in the existing data.
An existing and an incoming row are an *update* if they share a key and differ. Keys may be null or duplicated:
comparison is null-safe, and with duplicate keys every differing pair is an update. A column missing from
one side is treated as null there.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count_if,
    lit,
    md5,
    struct,
    when,
    xxhash64,
)

from chalkline.functions.expressions import NULL_TEXT, row_digest
from chalkline.scratch import new_scratch_path

PLAY_KEY = ["game_id", "play_id"]
PLAYER_WEEK_KEY = ["season", "season_type", "week", "player_id"]

CHANGE_COUNTS = (
    "incoming_rows",
    "existing_rows",
    "inserted",
    "updated",
    "deleted",
    "duplicate_keys",
)

# The columns hashed into a play's published fingerprint.
FINGERPRINT_COLUMNS = (
    "season",
    "season_type",
    "week",
    "posteam",
    "defteam",
    "qtr",
    "down",
    "ydstogo",
    "yardline_100",
    "play_type",
    "play_desc",
    "yards_gained",
    "touchdown",
    "total_home_score",
    "total_away_score",
)


def _union_with_digests(
    incoming: DataFrame,
    existing: DataFrame | None,
    keys: Sequence[str],
    compared: Sequence[str] | None,
) -> DataFrame:
    """Union both sides, adding ``_is_incoming``, ``_key`` and a ``_digest`` of each row's content.

    The key is a struct because struct comparison is field by field and null-safe.
    """
    if not keys or (compared is not None and not compared):
        raise ValueError(
            "change detection needs at least one key column and one compared column"
        )

    df = incoming.withColumn("_is_incoming", lit(True))
    if existing is None:
        return df.withColumns({"_key": struct(*keys), "_digest": lit(0)})

    # A column that is a string on only one side is compared as a string; the union would otherwise try to parse it.
    string_cols = [
        {name for name, dtype in side.dtypes if dtype == "string"}
        for side in (incoming, existing)
    ]
    mismatched_cols = (
        (string_cols[0] ^ string_cols[1])
        & set(incoming.columns)
        & set(existing.columns)
    )
    string_casts = {name: col(f"`{name}`").cast("string") for name in mismatched_cols}
    tagged_existing = existing.withColumns({**string_casts, "_is_incoming": lit(False)})
    df = df.withColumns(string_casts).unionByName(
        tagged_existing, allowMissingColumns=True
    )
    compared = compared or [name for name in df.columns if name != "_is_incoming"]
    return df.withColumns({"_key": struct(*keys), "_digest": row_digest(df, compared)})


def changes_by_key(
    incoming: DataFrame,
    existing: DataFrame | None,
    keys: Sequence[str],
    compared: Sequence[str] | None = None,
) -> DataFrame:
    """Compute the ``CHANGE_COUNTS`` for each ``_key`` on either side.

    Avoids a join and never materializes row pairs: a key's differing pairs are all its pairs minus
    those with equal digests, and both numbers can be derived from row counts.
    """
    incoming_count = col("incoming_rows")
    existing_count = col("existing_rows")
    # With billions of unchanged duplicates, the pair count would overflow a bigint even though no pair differs.
    pair_count = incoming_count.cast("decimal(18,0)") * existing_count.cast(
        "decimal(18,0)"
    )
    is_incoming = col("_is_incoming")
    return (
        _union_with_digests(incoming, existing, keys, compared)
        .groupBy("_key", "_digest")
        .agg(
            count_if(is_incoming).alias("incoming_rows"),
            count_if(~is_incoming).alias("existing_rows"),
        )
        .groupBy("_key")
        .agg(
            F.sum(incoming_count).alias("incoming_rows"),
            F.sum(existing_count).alias("existing_rows"),
            F.sum(pair_count).alias("equal_pairs"),
        )
        .withColumns(
            {
                "inserted": when(existing_count == 0, incoming_count),
                "updated": (pair_count - col("equal_pairs")).cast("bigint"),
                "deleted": when(incoming_count == 0, existing_count),
                "duplicate_keys": (incoming_count > 1).cast("int"),
            }
        )
    )


def count_changes(
    incoming: DataFrame,
    existing: DataFrame | None,
    keys: Sequence[str],
    compared: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row of totals: ``incoming_rows, existing_rows, inserted, updated, deleted, duplicate_keys``.

    ``existing`` is ``None`` on a first load. ``compared`` defaults to all columns. ``duplicate_keys``
    counts the keys that occur more than once in ``incoming``, so a load needs no separate uniqueness check.
    """
    per_key = changes_by_key(incoming, existing, keys, compared)
    return per_key.agg(*(F.sum(name).alias(name) for name in CHANGE_COUNTS)).fillna(0)


def list_changes(
    incoming: DataFrame,
    existing: DataFrame | None,
    keys: Sequence[str],
    shown: Sequence[str],
    compared: Sequence[str] | None = None,
) -> DataFrame:
    """Return one row per change: ``change``, the key columns, and ``shown`` in the structs ``old`` and ``new``."""
    spark = incoming.sparkSession
    combined = _union_with_digests(incoming, existing, keys, compared).select(
        "_key", "_digest", "_is_incoming", struct(*shown).alias("shown")
    )

    # Most of a reload is unchanged, so find the changed keys from the digests alone and process only those.
    change_type = (
        when(bool_and("_is_incoming"), "inserted")
        .when(~bool_or("_is_incoming"), "deleted")
        .when(F.min("_digest") != F.max("_digest"), "updated")
    )
    changed_keys = (
        combined.groupBy("_key")
        .agg(change_type.alias("change"))
        .filter(col("change").isNotNull())
    )
    # Materialize the keys so Spark knows their size and, if they are few, broadcasts them to avoid a shuffle.
    keys_path = new_scratch_path(spark, "touched-keys")
    changed_keys.write.parquet(keys_path)
    changed_rows = combined.join(
        spark.read.schema(changed_keys.schema).parquet(keys_path), "_key"
    ).checkpoint()

    old = changed_rows.filter(~col("_is_incoming")).select(
        "change", "_key", col("_digest").alias("old_digest"), col("shown").alias("old")
    )
    new = changed_rows.filter(col("_is_incoming")).select(
        "change", "_key", col("_digest").alias("new_digest"), col("shown").alias("new")
    )
    # Join existing rows to the *distinct* incoming digests of their key first, so unchanged duplicates are
    # never paired with each other and neither join is larger than its result.
    new_versions = (
        new.filter(col("change") == "updated").select("_key", "new_digest").distinct()
    )
    updated = (
        old.join(new_versions, "_key")
        .filter(col("old_digest") != col("new_digest"))
        .join(new.drop("change"), ["_key", "new_digest"])
    )
    return (
        updated.unionByName(
            new.filter(col("change") == "inserted"), allowMissingColumns=True
        )
        .unionByName(old.filter(col("change") == "deleted"), allowMissingColumns=True)
        .select("change", "_key.*", "old", "new")
    )


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes in the incoming weekly player statistics, both as a reload and as a first load."""
    existing = spark.read.parquet(f"{data_dir}/player_stats.parquet")
    incoming = spark.read.parquet(f"{data_dir}/player_stats_reload.parquet")

    reload = count_changes(incoming, existing, PLAYER_WEEK_KEY)
    first_load = count_changes(incoming, None, PLAYER_WEEK_KEY)
    return (
        reload.select(lit("reload").alias("scenario"), "*")
        .unionByName(first_load.select(lit("first_load").alias("scenario"), "*"))
        .drop("duplicate_keys")
    )


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays that the incoming snapshot inserts, updates or deletes in the seasons it covers."""
    history = spark.read.parquet(f"{data_dir}/pbp.parquet")
    incoming = spark.read.parquet(f"{data_dir}/pbp_reload.parquet").filter(
        col("season").isNotNull()
    )

    # A snapshot covers only a few seasons. Filtering on literals lets predicate pushdown skip the rest.
    seasons = [row.season for row in incoming.select("season").distinct().collect()]
    existing = history.filter(col("season").isin(seasons))
    return list_changes(
        incoming, existing, PLAY_KEY, shown=["play_desc", "epa"]
    ).select(
        "change",
        *PLAY_KEY,
        col("old.play_desc").alias("old_desc"),
        col("new.play_desc").alias("new_desc"),
        col("old.epa").alias("old_epa"),
        col("new.epa").alias("new_epa"),
    )


def inserted_player_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows of the incoming weekly statistics whose key is not in the existing data."""
    existing = spark.read.parquet(f"{data_dir}/player_stats.parquet")
    incoming = spark.read.parquet(f"{data_dir}/player_stats_reload.parquet")

    # Spark splits a skewed join key only if both sides come straight from a shuffle, hence the rebalance.
    old_keys = existing.select(*PLAYER_WEEK_KEY).distinct().hint("rebalance")
    return incoming.join(
        old_keys,
        [incoming[key].eqNullSafe(old_keys[key]) for key in PLAYER_WEEK_KEY],
        "left_anti",
    )


def deleted_player_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows of the existing weekly statistics whose key is not in the incoming data."""
    existing = spark.read.parquet(f"{data_dir}/player_stats.parquet")
    incoming = spark.read.parquet(f"{data_dir}/player_stats_reload.parquet")

    new_keys = incoming.select(*PLAYER_WEEK_KEY).distinct().hint("rebalance")
    return existing.join(
        new_keys,
        [existing[key].eqNullSafe(new_keys[key]) for key in PLAYER_WEEK_KEY],
        "left_anti",
    )


def updated_player_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys updated by the incoming weekly statistics, and the columns that changed.

    A key is updated if it is on both sides with different sets of distinct rows, so a duplicate key that is
    reloaded unchanged is not an update. Each updated key yields one row, with its row count on either side
    and the columns whose values differ between the two sides' distinct rows.
    """
    existing = spark.read.parquet(f"{data_dir}/player_stats.parquet")
    incoming = spark.read.parquet(f"{data_dir}/player_stats_reload.parquet")

    combined = _union_with_digests(incoming, existing, PLAYER_WEEK_KEY, None)
    value_cols = [
        name
        for name in combined.columns
        if name not in PLAYER_WEEK_KEY and not name.startswith("_")
    ]
    existing_count = col("existing_rows")
    incoming_count = col("incoming_rows")
    # 1 for an added row version, -1 for a removed one. The hashes of unchanged values cancel out in the signed sum.
    sign = (incoming_count > 0).cast("int") - (existing_count > 0).cast("int")
    changed_cols = [
        when(
            (F.min(col_hash) != F.max(col_hash))
            & (F.sum(col_hash.cast("decimal(20,0)") * sign) != 0),
            name,
        )
        for name, col_hash in zip(value_cols, map(xxhash64, value_cols), strict=True)
    ]
    is_incoming = col("_is_incoming")
    return (
        combined.groupBy(*PLAYER_WEEK_KEY, *value_cols)
        .agg(
            count_if(~is_incoming).alias("existing_rows"),
            count_if(is_incoming).alias("incoming_rows"),
        )
        .groupBy(*PLAYER_WEEK_KEY)
        .agg(
            bool_or(sign != 0).alias("differs"),
            array_compact(array(*changed_cols)).alias("changed_columns"),
            F.sum(existing_count).alias("existing_rows"),
            F.sum(incoming_count).alias("incoming_rows"),
        )
        .filter((existing_count > 0) & (incoming_count > 0) & col("differs"))
        .select(*PLAYER_WEEK_KEY, existing_count, incoming_count, "changed_columns")
    )


def row_fingerprint(
    spark: SparkSession, data_dir: str, hashed: Sequence[str] = FINGERPRINT_COLUMNS
) -> DataFrame:
    """Return a string key and an MD5 content hash for every play, in a format any SQL engine can reproduce.

    Intended for reconciling plays with a copy in another system. Values are not escaped, so a separator
    inside a string can make two rows collide; ``count_changes`` does not have this limitation.
    """
    plays = spark.read.parquet(f"{data_dir}/pbp.parquet")

    string_cols = {
        name: coalesce(col(name).cast("string"), lit(NULL_TEXT))
        for name in [*PLAY_KEY, *hashed]
    }
    return plays.select(
        concat_ws("|", *(string_cols[name] for name in PLAY_KEY)).alias("row_key"),
        md5(concat_ws("§", *(string_cols[name] for name in hashed))).alias("row_hash"),
    )
