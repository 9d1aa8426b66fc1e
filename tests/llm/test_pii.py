# All addresses, phone numbers and card numbers in this file are synthetic test data.
import hashlib
import random
import re
import time

from stockstrata.llm.identifiers import PII_KINDS, extract_mentions
from stockstrata.llm.pii import BootstrapConfig, find_personal_data, redact
from stockstrata.llm.queries import personal_data
from tests.llm.corpora import (
    collect_by_id,
    make_documents,
    with_edge_cases,
    generate_text,
    read_dataset_rows,
)


def brute_force(text):
    def extract_digits(value):
        return [int(digit) for digit in re.findall("[0-9]", value)]

    def is_valid_card(value):
        luhn_sum = sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(extract_digits(value)))
        )
        return 12 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_pii_spans(spark, texts, *args):
    spans_by_id = collect_by_id(
        find_personal_data(make_documents(spark, enumerate(texts)), *args)
    )
    return [
        [(span.kind, texts[i][span.start : span.end]) for span in spans_by_id[i]]
        for i in range(len(texts))
    ]


def test_validated_identifiers_match_reference_regexes():
    rng = random.Random(1)
    fragments = [
        *"@@...  -+(_é٣",
        "a",
        "b.c",
        "a@b.c",
        "1",
        "0255",
        "256",
        "1.2.3",
        "+1 555",
        "4111",
        "1111 1111",
        "000",
    ]
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randint(1, 14)))
        actual = [
            (mention.kind, mention.start, mention.end)
            for mention in extract_mentions(text)
            if mention.kind
        ]
        assert sorted(actual) == sorted(brute_force(text)), text


def test_extraction_runs_in_linear_time_on_adversarial_input():
    start_time = time.process_time()
    for fragment in (
        "a",
        "1",
        "a@",
        "@a",
        "1.",
        "+1 ",
        "a-",
        "(",
        "a.",
        "1 ",
        "a (at) ",
    ):
        extract_mentions(fragment * 100_000 + "@")
    assert time.process_time() - start_time < 20


def test_matches_brute_force_on_sample_dataset(spark, data_root):
    actual = collect_by_id(personal_data(spark, str(data_root / "sf0.01")))
    for doc_id, text in read_dataset_rows(
        data_root / "sf0.01", "documents", "doc_id", "text"
    ):
        *counts, digest, spans, _ = actual[doc_id]
        expected = [":".join(map(str, span)) for span in brute_force(text)]
        assert counts == [
            sum(span.startswith(kind) for span in expected) for kind in PII_KINDS
        ]
        assert digest == hashlib.sha256(",".join(expected).encode()).hexdigest()
        assert set(expected) <= set(spans.split(","))


def test_bootstrapping_iteratively_discovers_identifiers_and_patterns(spark):
    local_numbers = [f"020 7946 01{i:02}" for i in range(12)]
    texts = [f"Call me on +44 20 7946 00{i:02} today" for i in range(80)]
    texts += [
        f"Call me on {number} tonight, fax line: {number}" for number in local_numbers
    ]
    texts += [f"Invoice dated 2025-01-{day:02} paid" for day in range(1, 29)] + [
        "Invoice dated +44 20 7946 0001"
    ]
    texts += [f"Write to user{i}@example.org now" for i in range(20)]
    texts += [
        "Write to kim (at) example (dot) org now",
        f"Seen elsewhere {local_numbers[0]}.",
        "Fax line: 0113 496 0999",
    ]

    actual = detect_pii_spans(spark, texts)
    assert actual[80] == [("phone", local_numbers[0])] * 2
    assert actual[-3] == [("email", "kim (at) example (dot) org")]
    assert actual[-2:] == [[("phone", local_numbers[0])], [("phone", "0113 496 0999")]]
    assert not any(actual[92:120])
    assert detect_pii_spans(spark, texts, BootstrapConfig(iterations=1))[-2:] == [
        [("phone", local_numbers[0])],
        [],
    ]


def test_learns_new_pii_kind_from_seed_examples(spark):
    docs = make_documents(
        spark,
        [
            *[(i, f"Staff badge E-{7000 + i} left") for i in range(10)],
            (10, "Model X-9000"),
        ],
    )
    examples = [
        *[(f"E-{7000 + i}", "badge") for i in range(7)],
        (None, "badge"),
        ("X-9000", None),
    ]
    actual = collect_by_id(
        find_personal_data(
            docs,
            examples=spark.createDataFrame(examples, "instance string, kind string"),
        )
    )
    assert [[span[:3] for span in actual[doc_id]] for doc_id in range(11)] == [
        [(12, 18, "badge")]
    ] * 10 + [[]]


def test_bootstrapping_skips_identifiers_that_fail_validation(spark, as_at_scale):
    texts = [f"Login from 192.0.2.{i} failed" for i in range(100)] + [
        "Login from 192.0.2.999 failed"
    ]
    assert detect_pii_spans(spark, texts)[-2:] == [[("ip", "192.0.2.99")], []]


def test_detection_and_redaction_handle_edge_cases(spark):
    long_text = generate_text("long", 200_000)
    docs = [
        (1, None),
        (2, ""),
        (3, "😀 192.0.2.1@example.org, 4111-1111-1111-1111."),
        (4, f"{long_text} a@example.org"),
    ]
    docs = with_edge_cases(make_documents(spark, docs))
    pii_df = find_personal_data(docs)
    assert {
        doc_id: [span[:3] for span in spans]
        for doc_id, spans in collect_by_id(pii_df).items()
    } == {
        1: [],
        2: [],
        3: [(2, 23, "email"), (2, 11, "ip"), (25, 44, "card")],
        4: [(len(long_text) + 1, len(long_text) + 14, "email")],
    }
    assert collect_by_id(redact(docs, pii_df)) == {
        1: None,
        2: "",
        3: "😀 [EMAIL], [CARD].",
        4: f"{long_text} [EMAIL]",
    }


def test_empty_table(spark):
    assert find_personal_data(make_documents(spark, [])).collect() == []
