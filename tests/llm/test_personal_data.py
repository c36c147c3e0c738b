"""Tests for PII seeds against reference regexes, and for bootstrapping. All data is synthetic."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql.functions import col, size

from fieldmark.frames import create_local_df
from fieldmark.llm.personal_data import BootstrapConfig, find_personal_data, redact_text
from fieldmark.llm.queries import personal_data_spans
from tests.comparing import get_physical_plan
from tests.llm.corpus import generate_text, read_rows, write_table


def extract_digits(value):
    return [int(char) for char in value if char.isdigit()]


def passes_luhn(value):
    doubled = (
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(value)))
    )
    return (
        13 <= len(extract_digits(value)) <= 19
        and sum(sum(divmod(n, 10)) for n in doubled) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def find_expected_pii_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_seed_spans_match_reference_regexes(spark, small_tables, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"@.+-_( )7aé😀",
        "x@y.z",
        "10.0.0.1",
        "256",
        "4111 1111 1111 1111",
        "+1 555 010 9999",
    ]
    texts = [row["text"] for row in read_rows(small_tables, "documents")]
    texts += ["".join(rng.choices(fragments, k=25)) for _ in range(400)]
    texts += [
        None,
        "",
        "a@b.c_d@e.f",
        "1.2.3.4.5.6.7.8",
        "000000000001.2.3.4 99999999999.1.1.1",
    ]
    rows = [*enumerate(texts), (None, "x@y.z"), (None, "x@y.z"), (0, texts[0])]
    tables_dir = write_table(
        tmp_path, "documents", rows, ("spans", "digest", "kind", "_added_0")
    )

    def build_expected_row(doc_id, text):
        spans = find_expected_pii_spans(text)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_RULES)
        return doc_id, *counts, hashlib.sha256(serialized_spans.encode()).hexdigest()

    result = personal_data_spans(spark, tables_dir)
    assert Counter(row[:6] for row in result.collect()) == Counter(
        build_expected_row(*row) for row in rows
    )
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))


def test_handles_long_character_runs_and_many_spans(spark):
    texts = ["7" * 300_000, "1 " * 200_000, "a" * 300_000 + "@", "a@b" + ".c" * 100_000]
    docs = create_local_df(
        spark, enumerate([*texts, "é 10.0.0.1 " * 30_000]), "id int, text string"
    )
    spans_df = find_personal_data(docs).orderBy("id")
    rows = spans_df.select(
        size("spans"), redact_text(col("text"), col("spans"))
    ).collect()
    assert [row[0] for row in rows] == [0, 0, 0, 1, 30_000]
    assert [row[1] for row in rows] == [*texts[:3], "[EMAIL]", "é [IP] " * 30_000]


def test_bootstrap_discovers_spans_through_context_patterns(spark):
    seed_texts = [
        f"{generate_text(n, 5)}, call me: +1 555 010 20{n}0 or the 10.0.0.{n}"
        for n in range(9)
    ]
    first_hop = [f"Call me 555-010-30{n}0 today" for n in range(5)]
    linking_texts = [f"pager 555-010-30{n}0" for n in range(5)]
    second_hop = ["pager (555) 010 4000 today"]
    negatives = [
        f"the {generate_text(n, 1)} and the {generate_text(-n, 1)}, the 1234567 items"
        for n in range(20)
    ]
    negatives += (
        ["or the end"] * 20 + ["once 10.1.1.1 only"] * 30 + ["once 7654321 only"]
    )
    texts = seed_texts + first_hop + linking_texts + second_hop + negatives
    docs = create_local_df(spark, zip(texts), "text string")

    def get_discovered_spans(iterations):
        rows = find_personal_data(docs, bootstrap=BootstrapConfig(iterations)).collect()
        return {
            (row.text, span.kind, row.text[span.start : span.end])
            for row in rows
            for span in row.spans
            if span.discovered
        }

    first_hop_spans = {
        (text, "phone", re.search(r"555\S+", text)[0])
        for text in first_hop + linking_texts
    }
    assert get_discovered_spans(1) == first_hop_spans
    assert get_discovered_spans(3) == first_hop_spans | {
        (second_hop[0], "phone", "(555) 010 4000")
    }


def test_bootstrap_runs_until_convergence(spark):
    # Synthetic phone numbers. Each context word precedes the numbers of two consecutive hops.
    hops = [[f"+1 555 010 20{n:02}" for n in range(20)]]
    hops += [[f"555-01{hop}-30{n:02}" for n in range(20)] for hop in range(5)]
    context_words = ["call", "pager", "fax", "mobile", "desk"]
    texts = [
        f"{word} {number}"
        for i, word in enumerate(context_words)
        for number in hops[i] + hops[i + 1]
    ]
    spans_df = find_personal_data(create_local_df(spark, zip(texts), "text string"))
    redacted_rows = spans_df.select(redact_text(col("text"), col("spans"))).collect()
    assert {row[0] for row in redacted_rows} == {
        f"{word} [PHONE]" for word in context_words
    }


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        None: None,
        "": "",
        "😀 a@b.cd, 10.0.0.1!": "😀 [EMAIL], [IP]!",
        "x10.0.0.1y10.0.0.2z@b.cd end": "[EMAIL] end",
        "+1 10.20.30.40 end": "[PHONE] end",
    }
    spans_df = find_personal_data(create_local_df(spark, zip(cases), "text string"))
    assert (
        dict(spans_df.select("text", redact_text(col("text"), col("spans"))).collect())
        == cases
    )
