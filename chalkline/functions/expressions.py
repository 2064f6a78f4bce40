"""Column expressions shared by loads and reports: scoring rules, metric aggregations and row hashing."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    map_entries,
    month,
    sort_array,
    struct,
    to_json,
    transform,
    transform_values,
    when,
    xxhash64,
    year,
)
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from chalkline.sources.datasets import has_fields

# Whitespace is defined as in Python's ``str.strip``. Spark's ``trim`` only removes spaces.
NOT_BLANK = r"(?U)[^\s\x1c-\x1f]"
SURROUNDING_WHITESPACE = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# Placeholder for null in string keys, to distinguish it from an empty string.
NULL_TEXT = "<NULL>"

# Scoring rules in priority order: (scoring type, points, play column, value to match).
SCORING_RULES = (
    ("SAFETY", 2, "safety", 1),
    ("TD", 6, "touchdown", 1),
    ("FG", 3, "field_goal_result", "made"),
    ("XP", 1, "extra_point_result", "good"),
    ("2P", 2, "two_point_conv_result", "success"),
)

# Weekly metrics summed by every player report.
YARD_METRICS = ("passing_yards", "rushing_yards", "receiving_yards")
METRICS = (*YARD_METRICS, "fantasy_points_ppr")


def scoring_columns(play_columns: Sequence[str]) -> dict[str, Column]:
    """Build the ``scoring_team``, ``scoring_type`` and ``points`` columns, all null for non-scoring plays.

    The first matching rule applies, so a play scores at most once. Older feeds lack some columns:
    a rule whose column is missing is skipped, and a missing team column is treated as null.
    """
    scoring_type = lit(None).cast("string")
    points = lit(None).cast("int")
    for rule_type, rule_points, column, match_value in reversed(SCORING_RULES):
        if column in play_columns:
            matches = col(column) == match_value
            scoring_type = when(matches, rule_type).otherwise(scoring_type)
            points = when(matches, rule_points).otherwise(points)

    offense, defense, touchdown_team = (
        col(column) if column in play_columns else lit(None).cast("string")
        for column in ("posteam", "defteam", "td_team")
    )
    scoring_team = (
        when(scoring_type == "SAFETY", defense)
        .when(scoring_type == "TD", coalesce(touchdown_team, offense))
        .when(scoring_type.isNotNull(), offense)
    )
    return {
        "scoring_team": scoring_team,
        "scoring_type": scoring_type,
        "points": points,
    }


def is_day_in_season() -> Column:
    """Check whether ``gameday`` falls between August of its ``season`` and the following February."""
    season_month = (year("gameday") - col("season").cast("bigint")) * 12 + month(
        "gameday"
    )
    return season_month.between(8, 14)


def week_recency_sort_key() -> Column:
    """Return an ascending sort key that orders ``season`` and ``week`` newest first, nulls last."""
    return struct(isnull("season"), -col("season"), isnull("week"), -col("week"))


def metric_totals(player_weeks_df: DataFrame, suffix: str = "") -> list[Column]:
    """Return a sum aggregate for each of ``METRICS``, aliased as the metric name plus ``suffix``.

    Nulls count as 0, but a metric missing from the feed stays null. Fantasy points are summed as
    ``decimal(18,2)``, so totals and ties between them do not depend on row order.
    """
    totals = []
    for metric in METRICS:
        if metric in YARD_METRICS:
            total = F.sum(metric)
        else:
            total = F.sum(col(metric).try_cast("decimal(18,2)")).cast("double")
        if has_fields(player_weeks_df, metric):
            total = coalesce(total, lit(0))
        totals.append(total.alias(metric + suffix))
    return totals


def row_digest(df: DataFrame, columns: Sequence[str]) -> Column:
    """Return a 64-bit hash of ``columns``, used to compare rows with the same key without shuffling full rows.

    Digests are only compared within a key, so the probability of missing a changed row is 2^-64
    regardless of table size. ``xxhash64`` skips nulls and would hash ('a', null) and (null, 'a')
    identically, so each value is followed by a delimiter that cannot equal any string or number.
    """
    delimiter = lit(b"\xff\x00\xff")
    return xxhash64(
        *(
            part
            for name in columns
            for part in (_to_hashable_column(df, name), delimiter)
        )
    )


def content_digest(df: DataFrame) -> Column:
    """Return a 64-bit hash of the whole row that stays valid when columns are added, so it can be persisted.

    Each value is prefixed with its column name and nulls are skipped. The hash does not depend on column
    order, and a missing column is equivalent to a null one.
    """
    hash_inputs = []
    for name in sorted(df.columns, key=str.lower):
        value = _to_hashable_column(df, name)
        hash_inputs += [when(value.isNotNull(), name.lower()), value]
    return xxhash64(*hash_inputs)


def aggregate_digest(digest: Column) -> Column:
    """Aggregate row digests into an order-independent checksum: their exact sum, including duplicates."""
    return coalesce(F.sum(digest.cast("decimal(28,0)")), lit(0)).cast("string")


def _to_hashable_column(df: DataFrame, name: str) -> Column:
    value = col(f"`{name}`")
    data_type = df.schema[name].dataType
    if isinstance(data_type, ArrayType | MapType | StructType):
        return to_json(_with_sorted_maps(value, data_type), _LOSSLESS_JSON_OPTIONS)
    return value


# By default, ``to_json`` drops null fields and truncates timestamps to milliseconds.
_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _with_sorted_maps(value: Column, data_type: DataType) -> Column:
    """Recursively replace maps with sorted entry arrays, since map entry order is not significant."""
    if isinstance(data_type, MapType):
        normalized_map = transform_values(
            value, lambda _, item: _with_sorted_maps(item, data_type.valueType)
        )
        return sort_array(map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: _with_sorted_maps(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            _with_sorted_maps(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return value
