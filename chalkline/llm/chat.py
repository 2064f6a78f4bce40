"""Format conversations as training windows that fit a token budget, with a loss mask over assistant responses.

Each turn is rendered as ``<turn><role>user</role>text</turn>`` plus a newline. A conversation that is too
long for one window is split at turn boundaries, using prefix sums of the token counts. Each subsequent
window repeats the system turn and some recent history as context. A response is a training target only in
the window where it first appears, so it contributes to the loss exactly once.

No task has to collect a whole conversation. Prefix sums are computed across buckets of turn numbers and divide
the conversation into segments with a bounded token count. Each segment is split into windows independently.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_min,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_element_at,
    when,
)

from chalkline.llm.expressions import bind
from chalkline.operators.ordered import with_preceding_aggregates

TURN_START = "<turn><role>"
ROLE_END = "</role>"
TURN_END = "</turn>\n"

# Matches a control marker after its "<". Escaping inserts a backslash there, even if it already has some.
CONTROL_MARKER_PATTERN = r"\\*+/?(?:turn|role)>"

# Token overhead per turn: four control markers and the role.
TEMPLATE_TOKENS = 5

TURN_NUMBERS_PER_BUCKET = 1024

# Approximate segment size in windows. A segment's last window may be underfilled; large segments keep that rare.
WINDOWS_PER_SEGMENT = 32


def escape(text: Column) -> Column:
    """Escape anything in ``text`` that could be parsed as a control marker. All other text is unchanged."""
    return regexp_replace(text, f"<(?={CONTROL_MARKER_PATTERN})", r"<\\")


def unescape(text: Column) -> Column:
    """Unescape control markers. This is the exact inverse of ``escape``."""
    return regexp_replace(text, rf"<\\(?={CONTROL_MARKER_PATTERN})", "<")


def estimate_tokens(text: Column) -> Column:
    """Estimate the subword token count: one per punctuation mark or symbol, and one per four characters of a word."""
    return regexp_count(text, lit(r"(?U)\w{1,4}|[^\w\s]"))


def _with_turn_offsets(
    conversations_df: DataFrame, count_tokens: Callable[[Column], Column]
) -> DataFrame:
    """Render each turn into ``written`` and add its ``position`` and its token and character counts and offsets."""
    role = coalesce("role", lit(""))
    text = escape(coalesce("text", lit("")))
    header = concat(lit(TURN_START), escape(role), lit(ROLE_END))
    turns_df = conversations_df.select(
        "conv_id",
        "turn",
        role.alias("role"),
        concat(header, text, lit(TURN_END)).alias("written"),
        length(header).alias("head_chars"),
        (count_tokens(text).cast("bigint") + TEMPLATE_TOKENS).alias("tokens"),
    ).withColumn("chars", length("written"))

    # The text is the final tiebreaker. Extract it from the rendered turn to avoid shuffling it twice.
    turn = col("turn")
    head_chars = col("head_chars")
    original_text = unescape(
        substr("written", head_chars + 1, col("chars") - head_chars - len(TURN_END))
    )
    return with_preceding_aggregates(
        turns_df,
        ["conv_id"],
        [turn.asc_nulls_last(), "role", original_text],
        stretch=struct(turn.isNull(), floor(turn / TURN_NUMBERS_PER_BUCKET)),
        total={
            "position": lit(1),
            "tokens_before": col("tokens"),
            "chars_before": col("chars"),
        },
    )


def _group_into_segments(
    turns_df: DataFrame, segment_tokens: int, history_tokens: int
) -> DataFrame:
    """Group turns into one row per segment: ``conv_id, segment, system, turns, n_earlier``.

    The first ``n_earlier`` entries of ``turns`` come from earlier segments and may be repeated as history.
    """
    fields = [
        "position",
        "tokens_before",
        "tokens",
        "chars_before",
        "chars",
        "head_chars",
        "role",
        "written",
    ]
    turns_df = turns_df.select("conv_id", struct(*fields).alias("entry"))
    entry = col("entry")
    is_system = (entry["position"] == 0) & (entry["role"] == "system")
    primary_segment = floor(entry["tokens_before"] / segment_tokens)
    last_overlap_segment = floor(
        (entry["tokens_before"] + history_tokens) / segment_tokens
    )

    exploded_df = turns_df.select(
        "*", explode(sequence(primary_segment, last_overlap_segment)).alias("segment")
    )
    replicated_system_df = (
        turns_df.groupBy("conv_id")
        .agg(
            F.max(when(is_system, entry)).alias("entry"),
            F.max(primary_segment).alias("last_segment"),
        )
        .filter(entry.isNotNull() & (col("last_segment") > 0))
        .select(
            "conv_id",
            "entry",
            explode(sequence(lit(1), "last_segment")).alias("segment"),
        )
    )
    is_primary = primary_segment == col("segment")
    return (
        exploded_df.unionByName(replicated_system_df)
        .groupBy("conv_id", "segment")
        .agg(
            F.max(when(is_system, entry)).alias("system"),
            sort_array(collect_list(when(~is_system, entry))).alias("turns"),
            count_if(~is_system & ~is_primary).cast("int").alias("n_earlier"),
            bool_or(is_primary).alias("has_turns"),
        )
        .filter(col("has_turns"))
    )


def _compute_window_spans(
    available_tokens: Column, history_turns: int, history_tokens: int
) -> Column:
    """Compute a segment's windows as the indices in ``turns`` where their ``history`` and ``new`` turns start.

    Turns are added to a window greedily while its token count stays within ``available_tokens``.
    """
    turns = col("turns")
    n_earlier = col("n_earlier")

    def sum_tokens(first: Column, last: Column) -> Column:
        return (
            turns[last]["tokens_before"]
            + turns[last]["tokens"]
            - turns[first]["tokens_before"]
        )

    def start_window(new_start: Column) -> Column:
        token_limit = least(
            available_tokens, turns[new_start]["tokens"] + history_tokens
        )
        candidate_starts = sequence(
            greatest(new_start - history_turns, lit(0)), new_start
        )
        valid_starts = F.filter(
            candidate_starts, lambda start: sum_tokens(start, new_start) <= token_limit
        )
        return struct(
            coalesce(array_min(valid_starts), new_start).alias("history"),
            new_start.alias("new"),
        )

    def add_turn(windows: Column, index: Column) -> Column:
        fits_budget = (
            sum_tokens(try_element_at(windows, lit(-1))["history"], index)
            <= available_tokens
        )
        return when(fits_budget, windows).otherwise(
            array_append(windows, start_window(index))
        )

    new_turn_indices = F.filter(
        transform(turns, lambda _, index: index), lambda index: index >= n_earlier
    )
    return aggregate(
        new_turn_indices, array().cast("array<struct<history:int,new:int>>"), add_turn
    )


def format_conversations(
    conversations_df: DataFrame,
    budget: int = 1024,
    history_turns: int = 2,
    history_tokens: int = 384,
    count_tokens: Callable[[Column], Column] = estimate_tokens,
) -> DataFrame:
    """Split conversations (``conv_id, turn, role, text``) into training windows, one row per window.

    - ``conv_id, first_turn``: the window's key. ``first_turn`` is the zero-based position of its first new turn.
    - ``text``: ``n_turns`` rendered turns, of which the first ``n_repeated`` come from earlier windows. These are
      the system turn, if the conversation starts with one, and up to ``history_turns`` turns totaling at most
      ``history_tokens`` tokens, as long as the first new turn still fits.
    - ``loss_spans``: ``start, end`` of each new assistant turn's text, in zero-based code points, end exclusive.
    - ``n_tokens``: measured with ``count_tokens``. Turns are never truncated or dropped: one that does not fit
      alongside the system turn gets its own window, flagged ``over_budget``.

    Turns are ordered by turn number (nulls last), then role and text. Duplicate rows are kept as separate turns.
    A null role or text is treated as empty, and rows with a null ``conv_id`` form one conversation. Other columns
    are ignored, and empty input returns no rows.
    """
    if budget < 1 or history_turns < 0 or history_tokens < 0:
        raise ValueError(
            "the budget must be positive, and the history cannot be negative"
        )
    history_tokens = min(history_tokens, budget)
    turns_df = _with_turn_offsets(conversations_df, count_tokens)
    segments_df = _group_into_segments(
        turns_df, budget * WINDOWS_PER_SEGMENT, history_tokens
    )

    system, turns = col("system"), col("turns")
    n_system_turns = system.isNotNull().cast("int")
    system_tokens, system_chars = (
        coalesce(system[name], lit(0)) for name in ("tokens", "chars")
    )

    def render_window(history_start: Column, new_start: Column, end: Column) -> Column:
        window_turns = F.slice(turns, history_start + 1, end - history_start)
        targets = F.filter(
            F.slice(turns, new_start + 1, end - new_start),
            lambda turn: turn["role"] == "assistant",
        )

        def get_loss_span(turn: Column) -> Column:
            offset = (
                system_chars
                + turn["chars_before"]
                - turns[history_start]["chars_before"]
            )
            start = offset + turn["head_chars"]
            stop = offset + turn["chars"] - len(TURN_END)
            return struct(start.alias("start"), stop.alias("end"))

        is_first_window = (col("segment") == 0) & (new_start == 0)
        return struct(
            when(is_first_window, 0)
            .otherwise(turns[new_start]["position"])
            .alias("first_turn"),
            (n_system_turns + end - history_start).alias("n_turns"),
            when(is_first_window, 0)
            .otherwise(n_system_turns + new_start - history_start)
            .alias("n_repeated"),
            aggregate(
                window_turns, system_tokens, lambda acc, turn: acc + turn["tokens"]
            ).alias("n_tokens"),
            concat_ws("", system["written"], window_turns["written"]).alias("text"),
            transform(targets, get_loss_span).alias("loss_spans"),
        )

    def render_windows(spans: Column) -> Column:
        def render_span(span: Column, index: Column) -> Column:
            end = coalesce(get(spans, index + 1)["new"], size(turns))
            return render_window(span["history"], span["new"], end)

        system_only_spans = array(struct(lit(0).alias("history"), lit(0).alias("new")))
        return transform(
            when(size(spans) > 0, spans).otherwise(system_only_spans), render_span
        )

    spans = _compute_window_spans(budget - system_tokens, history_turns, history_tokens)
    windows_df = segments_df.select("conv_id", inline(bind(spans, render_windows)))
    return windows_df.withColumn("over_budget", col("n_tokens") > budget)


def parse_new_turns(text: Column, n_repeated: Column) -> Column:
    """Parse a window's text into unescaped ``role, text`` structs, skipping the repeated turns."""

    def parse_turn(turn: Column) -> Column:
        role = substr(substring_index(turn, ROLE_END, 1), lit(len(TURN_START) + 1))
        return struct(
            unescape(role).alias("role"),
            unescape(substring_index(turn, ROLE_END, -1)).alias("text"),
        )

    rendered_turns = split(text, TURN_END)
    return transform(
        F.filter(
            rendered_turns, lambda turn, index: (index >= n_repeated) & (turn != "")
        ),
        parse_turn,
    )


def extract_loss_texts(text: Column, loss_spans: Column) -> Column:
    """Extract a window's training targets: the unescaped text of each loss span."""
    return transform(
        loss_spans,
        lambda span: unescape(
            substr(text, span["start"] + 1, span["end"] - span["start"])
        ),
    )


def chat_windows(spark: SparkSession, data_dir: str, budget: int = 1024) -> DataFrame:
    """Format all conversations as training windows of ``budget`` tokens, with loss masks."""
    return format_conversations(
        spark.read.parquet(f"{data_dir}/conversations.parquet"), budget
    )
