"""Tests for PII detection. All names, addresses, numbers and keys are synthetic."""

import random
import re
from collections import Counter
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from furlong.llm import jobs, pii
from furlong.llm.pii_patterns import find_pattern_spans
from tests.llm import corpus

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def find_matches(text: str) -> list[tuple[str, str]]:
    return [
        (kind, text[start:end])
        for _, kind, start, end in find_pattern_spans(pa.array([text]))
    ]


@pytest.mark.parametrize(
    ("text", "wanted"),
    [
        ("𝒳 a.b@c.example, x@y", [("email", "a.b@c.example")]),
        ("1.2.3.0255 256.1.1.1.1 1.2.3", [("ip", "1.2.3.0255")]),
        ("4111-1111 1111 1111, 4111111111111112", [("card", "4111-1111 1111 1111")]),
        ("4111111111111111 2222", []),
        ("+1 (555) 010-0199. +1234567", [("phone", "+1 (555) 010-0199")]),
        ("+10.20.30.40", [("ip", "10.20.30.40"), ("phone", "+10.20.30.40")]),
    ],
)
def test_pattern_matches_must_pass_validation(text, wanted):
    assert find_matches(text) == wanted


def test_long_character_runs_are_scanned_in_one_pass():
    assert (
        find_matches("a" * 500_000 + " @ 1.2.3." + "9" * 500_000 + " " + "9" * 500_000)
        == []
    )


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(st.sampled_from(["a", "@", ".", "1.", "25", "-", " ", "_", "@b.c"])).map(
        "".join
    )
)
def test_skipping_non_matching_runs_preserves_matches(text):
    emails = re.findall(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", text)
    ip_candidates = re.findall(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", text)
    ips = [ip for ip in ip_candidates if max(map(int, ip.split("."))) <= 255]
    assert [
        value for kind, value in find_matches(text) if kind in ("email", "ip")
    ] == emails + ips


def reference_matches(text: str) -> list[str]:
    """Return the validated matches of the four PII patterns as ``kind:start:end``."""

    def extract_digits(value: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value: str) -> bool:
        luhn_terms = [
            digit * (1 + i % 2)
            for i, digit in enumerate(reversed(extract_digits(value)))
        ]
        return (
            16 <= len(luhn_terms) <= 19
            and sum(extract_digits(str(luhn_terms))) % 10 == 0
        )

    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([ -]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, pattern, is_valid in rules
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_report_matches_reference_implementation(spark, small_batches):
    rng = random.Random(18)
    fragments = [
        "4111",
        "1111",
        "1111 1111",
        "-",
        " ",
        "+",
        "(55)",
        "1.2.",
        "256",
        "é",
        "a@b.c",
        "\n",
    ]
    texts = {doc_id: "".join(rng.choices(fragments, k=150)) for doc_id in range(200)}
    empty_training_df = corpus.table(spark, [], LABELLED_SCHEMA)
    report = jobs.personal_data_report(
        corpus.documents(spark, texts), empty_training_df
    )
    kinds, totals = ("email", "ip", "card", "phone"), Counter()
    for row in report.collect():
        spans = reference_matches(texts.pop(row.doc_id))
        counts = Counter(span.split(":")[0] for span in spans)
        assert [row[f"n_{kind}"] for kind in kinds] == [counts[kind] for kind in kinds]
        assert row.spans == ",".join(spans)
        assert row.base_sha256 == sha256(row.spans.encode()).hexdigest()
        totals += counts
    assert not texts and min(totals[kind] for kind in kinds) > 10


def example(rng: random.Random) -> tuple[str, list[pii.Span]]:
    kind, cue, value = rng.choice(
        [
            ("person", "Dr. ", corpus.generate_text(rng, 2).title()),
            ("badge", "", f"{rng.randint(100, 999)}-{rng.randint(10, 99)}-XK"),
            ("secret", "key=", f"{rng.getrandbits(96):024x}"),
            (None, "", f"{rng.randint(1900, 2030)}-{rng.randint(10, 12)}"),
            (None, "", corpus.generate_text(rng, 2).title()),
        ]
    )
    prefix = f"{corpus.generate_text(rng, rng.randint(0, 6), 'south')} {cue}"
    spans = [(kind, len(prefix), len(prefix + value))] if kind else []
    return (
        f"{prefix}{value}{rng.choice(['', '.', ','])} {corpus.generate_text(rng, 4)}",
        spans,
    )


@pytest.fixture(scope="module")
def tagger(spark) -> pii.Tagger:
    rng = random.Random(19)
    rows = [example(rng) for _ in range(300)]
    rows += [(None, None), ("x", [None, (None, 0, 1), ("odd", None, 1), ("odd", 5, 9)])]
    rows += [("word " * 900 + "Dr. Kar Vik", [("person", 4504, 4511)])]
    return pii.fit_tagger(corpus.table(spark, rows, LABELLED_SCHEMA))


def test_detects_held_out_spans_with_exact_boundaries(spark, small_batches, tagger):
    rng = random.Random(20)
    examples = dict(enumerate(example(rng) for _ in range(200)))
    docs = corpus.documents(
        spark, {doc_id: text for doc_id, (text, _) in examples.items()}
    )
    actual = corpus.collect_by_id(pii.find_personal_data(docs, tagger), "spans")
    assert tagger.kinds == ["badge", "person", "secret"]
    correct = [
        [span[:3] for span in actual[doc_id]] == examples[doc_id][1]
        for doc_id in examples
    ]
    assert sum(correct) >= 196


def test_masks_pattern_and_tagged_spans_and_preserves_clean_text(spark, tagger):
    clean = corpus.generate_text(random.Random(21), 20_000, "south")
    texts = {
        1: f"{clean}\nsee Dr. Holm Skarud at +10.20.30.40 or a@b.example",
        2: clean,
        3: None,
    }
    result_df = pii.mask_personal_data(
        pii.find_personal_data(corpus.documents(spark, texts), tagger)
    )
    masked = f"{clean}\nsee Dr. <person> at <phone> or <email>"
    assert corpus.collect_by_id(result_df, "masked_text") == {
        1: masked,
        2: clean,
        3: "",
    }


@pytest.mark.parametrize("place", [*range(508, 513), 1021, 20_477])
def test_tags_spans_from_context_at_any_position_in_long_line(tagger, place):
    prefix = corpus.generate_text(random.Random(22), place, "south")
    key = "9f3a61c07be24d58a1c6e072"
    texts = [f"{prefix} Dr. Holm Skarud kar vik", f"{prefix} key={key} kar vik"]
    actual = [
        (kind, texts[row][start:end])
        for row, kind, start, end in tagger.tag(pa.array(texts))
    ]
    assert actual == [("person", "Holm Skarud"), ("secret", key)]


def test_tags_span_much_longer_than_training_spans():
    examples = [
        (f"by {'ABC ' * n}now", [("shout", 3, 2 + 4 * n)]) for n in (1, 2, 3)
    ] * 9
    assert pii.Tagger(examples).tag(pa.array([f"by {'ABC ' * 900}now"])) == [
        (0, "shout", 3, 3_602)
    ]


def test_training_does_not_truncate_long_texts(spark):
    rows = [
        ("Vik " + "word " * 900 + "XK-1", [("person", 0, 3), ("badge", 4_504, 4_508)])
    ]
    assert pii.fit_tagger(corpus.table(spark, rows, LABELLED_SCHEMA)).kinds == [
        "badge",
        "person",
    ]


def test_patterns_apply_without_training_labels(spark):
    untrained_tagger = pii.fit_tagger(corpus.table(spark, [], LABELLED_SCHEMA))
    result_df = pii.find_personal_data(
        corpus.documents(spark, {1: "é 10.0.0.1"}), untrained_tagger
    )
    assert corpus.collect_by_id(result_df, "spans") == {1: [("ip", 2, 10, True)]}
