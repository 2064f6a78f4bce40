"""Derive runs from logged start and finish events. Written in SQL so that a catalog view and jobs can share it."""

from collections.abc import Sequence

from chalkline.sources.datasets import RUNS

# min(struct(...)) selects the earliest start and the latest finish (smallest age), breaking ties by smallest line.
_RUNS_FROM_EVENTS_TEMPLATE = """
WITH kept AS (
    SELECT {stored_fields}, true AS is_stored FROM {stored}
), deciding AS (
    SELECT run_id,
           min(struct(at, {line} AS line, component, source, params_json)) FILTER (WHERE event = 'start') AS opening,
           min(struct(TIMESTAMP_NTZ '2000-01-01' - at AS age, {line} AS line, at, outcome, retry_count, counts_json,
                      error_class, error_code, error_message)) FILTER (WHERE event = 'finish') AS closing
    FROM {events}
    GROUP BY run_id
), met AS (
    SELECT *, if(is_stored, started_at, opening.at) AS began_at, closing IS NOT NULL AS has_finish
    FROM kept FULL JOIN deciding USING (run_id)
    WHERE is_stored OR opening IS NOT NULL
)
SELECT run_id,
       began_at AS started_at,
       if(is_stored, component, opening.component) AS component,
       if(is_stored, source, opening.source) AS source,
       if(has_finish, closing.outcome, outcome) AS outcome,
       if(has_finish, (closing.at - began_at) DIV INTERVAL '0.001' SECOND, duration_ms) AS duration_ms,
       if(has_finish, closing.counts_json, counts_json) AS counts_json,
       if(has_finish, closing.error_class, error_class) AS error_class,
       if(has_finish, closing.error_message, error_message) AS error_message,
       if(has_finish, closing.at, ended_at) AS ended_at,
       if(is_stored, params_json, opening.params_json) AS params_json,
       coalesce(if(has_finish, closing.retry_count, retry_count), 0) AS retry_count,
       if(has_finish, closing.error_code, error_code) AS error_code,
       is_stored IS NULL OR has_finish AS is_touched
FROM met
"""

# Tiebreaker for events that have no raw text line.
_EVENT_JSON_EXPR = """to_json(struct(
    component, source, params_json, outcome, retry_count, counts_json, error_class, error_code, error_message))"""


def runs_from_events_sql(
    events: str, stored_runs: str | None, stored_columns: Sequence[str], has_lines: bool
) -> str:
    """Build a query that merges the ``events`` relation into ``stored_runs`` (if any), which has ``stored_columns``."""
    select_exprs = [
        f"{next(iter(field.candidates(stored_columns)), f'cast(NULL AS {field.data_type})')} AS {field.name}"
        for field in RUNS.fields
    ]
    return _RUNS_FROM_EVENTS_TEMPLATE.format(
        events=events,
        line="line" if has_lines else _EVENT_JSON_EXPR,
        stored=stored_runs or "(SELECT 1 WHERE false)",
        stored_fields=", ".join(select_exprs),
    )
