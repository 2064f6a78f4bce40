"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic test data."""

import hashlib
import random
import re

from chalkline.llm.privacy import (
    BASE_KINDS,
    find_personal_data,
    personal_data_report,
    redact_personal_data,
)
from tests.llm.corpus import corpus, get_query_plan, load_sample_texts
from tests.tables import collect_sorted, write_tables


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    digits = extract_digits(match)[::-1]
    return (
        12 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_pii_report(doc_id, text):
    spans = sorted(
        (match.start(), priority, match.end(), kind)
        for priority, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    serialized_spans = ",".join(
        f"{kind}:{start}:{end}" for start, _, end, kind in spans
    )
    counts = [sum(span[3] == kind for span in spans) for kind in BASE_KINDS]
    return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()


def collect_pii_spans(spark, texts):
    rows = find_personal_data(corpus(spark, texts)).select("doc_id", "spans").collect()
    return [
        [(span.kind, texts[i][span.start : span.end], span.score) for span in spans]
        for i, spans in sorted(rows)
    ]


def test_report_matches_regex_reference_on_sample_and_random_texts(spark, tmp_path):
    fragments = "a@b.c|_|@|.|.|-| |+|(|)|1|0|255|256|007|1.2.3|4111111111111111|+49 30 1234567|é|😀|\n|x.y|%".split(
        "|"
    )
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(1500)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        "0000000000001.2.3.4",
    ]
    texts += load_sample_texts().values()
    data_dir = write_tables(
        tmp_path,
        documents=[{"doc_id": i, "text": text} for i, text in enumerate(texts)],
    )

    report_df = personal_data_report(spark, data_dir).drop("spans", "top_score")
    assert collect_sorted(report_df) == [
        reference_pii_report(*row) for row in enumerate(texts)
    ]


def test_checksums_validate_matches_and_context_adjusts_scores(spark):
    cases = {
        "DE89 3704 0044 0532 0130 00": [("iban", "DE89 3704 0044 0532 0130 00", 85)],
        "DE88 3704 0044 0532 0130 00": [],
        "4111-1111-1111-1111": [("card", "4111-1111-1111-1111", 75)],
        "Visa 4111-1111-1111-1112": [],
        "4111111111111111 is my CARD": [("card", "4111111111111111", 100)],
        "version 10.0.0.1": [("ip", "10.0.0.1", 50)],
        "routing 111000025, not routing 111000026": [("routing", "111000025", 65)],
        "111000025": [],
        "SSN 123-45-6789, SSN 666-45-6789": [("ssn", "123-45-6789", 65)],
        "SSN" + " far" * 20 + " 123-45-6789": [],
        "call (202) 555-0143": [("local_phone", "(202) 555-0143", 65)],
        "call about order 202-555-0143": [],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 100)],
    }
    assert collect_pii_spans(spark, list(cases)) == list(cases.values())


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "7" * 500_000,
        "a" * 500_000 + "@",
        "x@" + "b." * 200_000 + "c",
        "é j@example.org" * 30_000,
    ]
    assert [len(spans) for spans in collect_pii_spans(spark, texts)] == [
        0,
        0,
        1,
        30_000,
    ]
    assert (
        redact_personal_data(corpus(spark, texts[3:])).first().text
        == "é <EMAIL>" * 30_000
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark, capsys):
    rows = [
        (1, "😀 j@example.org\ufeff or 10.0.0.1."),
        (2, "+4111 1111 1117 and 10.0.0.1@example.org!"),
        (3, None),
        (4, ""),
        (4, ""),
        (None, "plain 4.0"),
    ]
    docs_df = corpus(spark, rows)
    docs_df = docs_df.withColumn("n_chars", docs_df.doc_id)
    redacted_df = redact_personal_data(docs_df)

    assert redacted_df.dtypes == docs_df.dtypes
    assert collect_sorted(redacted_df, "doc_id", "text", "n_chars", "spans") == [
        (None, "plain 4.0", 9, "extra"),
        (1, "😀 <EMAIL>\ufeff or <IP>.", 19, "extra"),
        (2, "<PHONE> and <EMAIL>!", 20, "extra"),
        (3, None, None, "extra"),
        (4, "", 0, "extra"),
        (4, "", 0, "extra"),
    ]
    assert not re.search("Python|Pandas|InArrow", get_query_plan(redacted_df, capsys))


def test_empty_table(spark):
    assert find_personal_data(corpus(spark, [])).collect() == []
