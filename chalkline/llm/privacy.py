"""Detect and redact personal data (PII) using only Column expressions, without a shuffle.

A regular expression finds candidate spans, a validator such as a checksum confirms them, and nearby
context words raise or lower their score. Offsets are zero-based code point positions with exclusive ends.
"""

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    array_max,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    forall,
    format_string,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    right,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

from chalkline.llm.expressions import bind, constant_array

# Scores range from 0 to 100. Context extends this far on each side, or up to the next candidate of the same kind.
CONTEXT_CHARS = 40
POSITIVE_CONTEXT_BONUS = 35
NEGATIVE_CONTEXT_PENALTY = 20
MIN_SCORE = 50

# Words which suggest that a number identifies a thing rather than a person.
NEGATIVE_CONTEXT_WORDS = "version|release|build|serial|isbn|sku|order|invoice|tracking"


def _digits(match: Column) -> Column:
    return regexp_extract_all(match, lit("[0-9]"), 0).cast("array<int>")


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: octet.rlike("^0*+(25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})$"),
    )


def _is_phone_number(match: Column) -> Column:
    return size(_digits(match)).between(9, 15)


def _passes_luhn(match: Column) -> Column:
    """Check that the match has 12 to 19 digits and a valid Luhn checksum."""
    terms = transform(
        reverse(_digits(match)),
        lambda digit, idx: when(idx % 2 == 0, digit)
        .when(digit < 5, digit * 2)
        .otherwise(digit * 2 - 9),
    )
    return size(terms).between(12, 19) & (
        aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0
    )


def _passes_mod_97(match: Column) -> Column:
    """Check the length and mod-97 checksum of an IBAN (ISO 13616)."""
    rotated = regexp_replace(replace(match, lit(" ")), "^(.{4})(.*)$", "$2$1")
    values = transform(
        split(rotated, ""), lambda character: conv(character, 36, 10).cast("int")
    )
    remainder = aggregate(
        values,
        lit(0),
        lambda acc, value: (acc * when(value < 10, 10).otherwise(100) + value) % 97,
    )
    return length(rotated).between(15, 34) & (remainder == 1)


def _passes_routing_checksum(match: Column) -> Column:
    """Check an ABA routing number: its digits, with repeating weights 3, 7, 1, must sum to a multiple of 10."""
    terms = transform(
        _digits(match), lambda digit, idx: digit * get(lit([3, 7, 1]), idx % 3)
    )
    return aggregate(terms, lit(0), lambda acc, term: acc + term) % 10 == 0


def _is_issued_social_security_number(match: Column) -> Column:
    return ~match.rlike("^(000|666|9)|-00-|-0000$")


class Recognizer(NamedTuple):
    """Detection rule for one kind of personal data. Only texts matching ``trigger`` are searched for ``pattern``."""

    kind: str
    trigger: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: int
    supporting_words: str


# Possessive quantifiers and lookbehinds keep matching linear and prevent stack overflows in Java's regex
# engine on runs of millions of letters or digits. They do not change what is matched.
# The first five kinds reach MIN_SCORE in any context; the others need a supporting word.
RECOGNIZERS = (
    Recognizer(
        kind="email",
        trigger="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        confirm=isnotnull,
        score=90,
        supporting_words="e-?mail|mailto|contact|write",
    ),
    Recognizer(
        kind="ip",
        trigger="[0-9]",
        pattern=r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        confirm=_is_ip_address,
        score=70,
        supporting_words="ip|ipv4|address|host|client|login",
    ),
    Recognizer(
        kind="card",
        trigger="[0-9]",
        pattern=r"[0-9](?:[ -]?[0-9])++",
        confirm=_passes_luhn,
        score=75,
        supporting_words="card|credit|debit|visa|mastercard|amex|cvv",
    ),
    Recognizer(
        kind="phone",
        trigger="[0-9]",
        pattern=r"\+[0-9][ ().0-9-]+[0-9]",
        confirm=_is_phone_number,
        score=75,
        supporting_words="phone|telephone|tel|mobile|cell|call|fax",
    ),
    Recognizer(
        kind="iban",
        trigger="[0-9]",
        pattern=r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        confirm=_passes_mod_97,
        score=85,
        supporting_words="iban|bank|account|transfer",
    ),
    Recognizer(
        kind="routing",
        trigger="[0-9]",
        pattern=r"\b[0-9]{9}\b",
        confirm=_passes_routing_checksum,
        score=30,
        supporting_words="routing|aba|bank|wire",
    ),
    Recognizer(
        kind="ssn",
        trigger="[0-9]",
        pattern=r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        confirm=_is_issued_social_security_number,
        score=30,
        supporting_words="ssn|social security|taxpayer",
    ),
    Recognizer(
        kind="local_phone",
        trigger="[0-9]",
        pattern=r"(?=[(0-9])(?<![0-9+][ .-]?)(?:\([0-9]{3}\) ?|\b[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        confirm=_is_phone_number,
        score=30,
        supporting_words="phone|telephone|tel|mobile|cell|call|fax",
    ),
)

# Kinds that get their own count column in the report.
BASE_KINDS = ("email", "ip", "card", "phone")


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(n log n); appending one element at a time would take O(n^2)."""

    def scan_step(acc: Column, stride: Column) -> Column:
        combined = transform(
            acc,
            lambda value, idx: when(
                idx >= stride, combine(get(acc, idx - stride), value)
            ).otherwise(value),
        )
        return when(stride < size(acc), combined).otherwise(acc)

    return aggregate(
        constant_array([1 << bit for bit in range(31)]).cast("array<int>"),
        values,
        scan_step,
    )


def _find_validated_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the scored spans for one recognizer. Candidates that fail validation are dropped and not retried.

    Spark returns regex matches without their positions. Splitting on the same pattern gives the gaps
    between matches, which provide both the offsets and the context.
    """

    def locate_spans(segments: Column) -> Column:
        def build_span(end: Column, idx: Column) -> Column:
            match = get(segments["matches"], idx)
            before = right(get(segments["gaps"], idx), lit(CONTEXT_CHARS))
            after = left(get(segments["gaps"], idx + 1), lit(CONTEXT_CHARS))
            context = concat_ws(" ", before, after)
            bonus = when(
                context.rlike(rf"(?i)\b({recognizer.supporting_words})\b"),
                POSITIVE_CONTEXT_BONUS,
            ).otherwise(0)
            penalty = when(
                context.rlike(rf"(?i)\b({NEGATIVE_CONTEXT_WORDS})\b"),
                NEGATIVE_CONTEXT_PENALTY,
            ).otherwise(0)
            span = struct(
                (end - length(match)).alias("start"),
                lit(rank).alias("rank"),
                end.alias("end"),
                lit(recognizer.kind).alias("kind"),
                least(bonus - penalty + recognizer.score, lit(100)).alias("score"),
            )
            return when(recognizer.confirm(match), span)

        lengths = transform(
            segments["matches"],
            lambda match, idx: length(get(segments["gaps"], idx)) + length(match),
        )
        return array_compact(transform(_prefix_scan(lengths, operator.add), build_span))

    def locate_spans_if_matched(matches: Column) -> Column:
        segments = struct(
            matches.alias("matches"), split(text, recognizer.pattern).alias("gaps")
        )
        return when(size(matches) > 0, bind(segments, locate_spans)).otherwise(array())

    return bind(
        regexp_extract_all(text, lit(recognizer.pattern), 0), locate_spans_if_matched
    )


def personal_data_spans(
    text: Column,
    min_score: int = MIN_SCORE,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
) -> Column:
    """Return an array of ``start, rank, end, kind, score`` structs, ordered by start and then recognizer rank.

    Spans of the same kind never overlap; spans of different kinds may. A null or empty text has no spans.
    """
    triggers = list(dict.fromkeys(recognizer.trigger for recognizer in recognizers))

    def run_recognizers(is_triggered: Column) -> Column:
        spans_by_kind = []
        for rank, recognizer in enumerate(recognizers):
            spans = _find_validated_spans(text, recognizer, rank)
            spans_by_kind.append(
                when(is_triggered[triggers.index(recognizer.trigger)], spans).otherwise(
                    array()
                )
            )
        return concat(*spans_by_kind)

    spans = bind(array(*[text.rlike(trigger) for trigger in triggers]), run_recognizers)
    return sort_array(F.filter(spans, lambda span: span["score"] >= min_score))


def find_personal_data(docs: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Add a ``spans`` column with the personal data found anywhere in ``text``; see ``personal_data_spans``.

    Rows are processed independently, so duplicate rows, null IDs and empty inputs pass through. An
    existing ``spans`` column is replaced and all other columns are preserved.
    """
    return docs.withColumn("spans", personal_data_spans(col("text"), min_score))


def redact_personal_data(docs: DataFrame, min_score: int = MIN_SCORE) -> DataFrame:
    """Replace each span of personal data in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged into one placeholder, named after the first. If an ``n_chars`` column
    exists, it is set to the length of the resulting text. Texts without spans, including nulls, and all
    other columns are unchanged. No rows are added or dropped.
    """
    text = col("text")

    def redact(inputs: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # The decoder strips one leading byte order mark, so prepend one to preserve any BOM in the text.
            encoded_slice = substring(
                inputs["code_points"], start * 4 + 1, (end - start) * 4
            )
            return decode(concat(lit(b"\x00\x00\xfe\xff"), encoded_slice), "UTF-32")

        def replace_span(span: Column, idx: Column) -> Column:
            prev_end = coalesce(get(inputs["covered"], idx - 1), lit(0))
            placeholder = format_string("<%s>", upper(span["kind"]))
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), placeholder),
            )

        tail = slice_text(element_at(inputs["covered"], -1), length(text))
        return concat_ws("", transform(inputs["spans"], replace_span), tail)

    def redact_if_needed(spans: Column) -> Column:
        # UTF-32 is fixed-width, so slicing at an offset does not require scanning the preceding text.
        inputs = struct(
            spans.alias("spans"),
            _prefix_scan(spans["end"], greatest).alias("covered"),
            encode(text, "UTF-32").alias("code_points"),
        )
        return when(size(spans) > 0, bind(inputs, redact)).otherwise(text)

    redacted_df = docs.withColumn(
        "text", bind(personal_data_spans(text, min_score), redact_if_needed)
    )
    if "n_chars" in docs.columns:
        redacted_df = redacted_df.withColumn("n_chars", length(text).cast("bigint"))
    return redacted_df


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the counts and positions of emails, IP addresses, cards and phone numbers in each document.

    ``spans`` lists all findings as ``kind:start:end``. ``base_sha256`` is the hash of that list for the four
    counted kinds, so that two audits can be compared without sharing the positions.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    spans_df = find_personal_data(docs)

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
        )
        return array_join(entries, ",")

    return spans_df.select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_KINDS
        ],
        sha2(format_spans(filter_by_kind(*BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
        array_max("spans.score").alias("top_score"),
    )
