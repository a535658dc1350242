"""Tests for PII detection and redaction. All addresses, numbers, names and keys are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpora import (
    add_edge_cases,
    collect_by_id,
    documents,
    generate_text,
    records,
    read_sample_texts,
)
from tests.support import get_physical_plan
from tillflow.llm import jobs, pii
from tillflow.llm.weak_supervision import fit_classifier, fit_label_model, sigmoid


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) << pos % 2, 10))
            for pos, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def extract_digits(value):
    return re.sub("[^0-9]", "", value)


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def base_spans(text):
    matches = [
        (match.start(), detector_index, kind, match.end())
        for detector_index, (kind, (pattern, is_valid)) in enumerate(
            BASE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(matches)]


def get_spans(row, is_base):
    return [
        (span["kind"], span["start"], span["end"])
        for span in row["spans"]
        if span["base"] == is_base
    ]


def test_base_spans_match_reference_regexes(spark):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "1.2.3.4",
        "256",
        "0001",
        ".",
        "@",
        "+",
        "-",
        " ",
        "\n",
        "é",
        "😀",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+49 (30) 1234-567",
        "7",
        "(",
        "x",
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(600)]
    texts += [
        None,
        "",
        "+411111111117",
        "1.2.3.4@b.cd",
        "1.2.3.4.5.6.7.8",
        "999.1.1.1.1",
    ]
    actual = collect_by_id(pii.find_personal_data(documents(spark, texts)))
    assert [get_spans(actual[i], True) for i in range(len(texts))] == list(
        map(base_spans, texts)
    )


def test_job_returns_span_counts_and_digests_on_sample(spark, medium_dir):
    texts = read_sample_texts(medium_dir)
    actual = collect_by_id(jobs.personal_data(spark, medium_dir))
    assert actual.keys() == texts.keys()
    for doc_id, row in actual.items():
        spans = [
            f"{kind}:{start}:{end}" for kind, start, end in base_spans(texts[doc_id])
        ]
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in BASE_DETECTORS
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span.split(":")[0] in BASE_DETECTORS
        ] == spans
        assert not row["spans"] or re.search("[0-9@]|AKIA", texts[doc_id])


def test_weak_supervision_adds_only_likely_pii_spans(spark):
    cases = {
        "call me on (415) 555-0134 today": [("telephone", "(415) 555-0134")],
        "write to jo [at] mail [dot] org now": [("mailbox", "jo [at] mail [dot] org")],
        "her SSN is 123-45-6789.": [("ssn", "123-45-6789")],
        "pay to DE89 3704 0044 0532 0130 00 soon": [
            ("iban", "DE89 3704 0044 0532 0130 00")
        ],
        "set password=0a1b2c3d4e5f60718 there": [("secret", "0a1b2c3d4e5f60718")],
        "Dear Maria Blorbin, hello": [("name", "Maria Blorbin")],
        "my card: 4111 1111 1111 1112": [],
        "see commit 0a1b2c3d4e5f60718 there": [],
        "the Apache License of 2004 and version 300.1.2.3": [],
        generate_text(1, 200): [],
    }
    actual = collect_by_id(pii.find_personal_data(documents(spark, list(cases))))
    for doc_id, (text, expected) in enumerate(cases.items()):
        assert [
            (kind, text[start:end])
            for kind, start, end in get_spans(actual[doc_id], False)
        ] == expected


def test_expectation_maximisation_recovers_labelling_function_accuracies():
    rng = np.random.default_rng(0)
    accuracy = np.array([0.95, 0.9, 0.8, 0.72, 0.75])
    true_labels = np.where(rng.random(20_000) < 0.3, 1, -1)[:, None]
    votes = np.where(rng.random((20_000, 5)) < accuracy, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    patterns, pattern_ids, counts = np.unique(
        votes, axis=0, return_inverse=True, return_counts=True
    )

    estimated_accuracy, posterior = fit_label_model(
        patterns, np.zeros(len(patterns), int), counts
    )
    assert estimated_accuracy == pytest.approx(accuracy, abs=0.02)
    features = np.hstack([patterns, np.ones((len(patterns), 1))])
    predicted = (
        sigmoid(features @ fit_classifier(features, posterior, counts))[pattern_ids]
        > 0.5
    )
    is_positive = true_labels.ravel() > 0
    assert np.mean(predicted == is_positive) > np.mean(
        (votes.sum(axis=1) > 0) == is_positive
    )


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1 " * 200_000,
        "a" * 400_000 + " @",
        "a@b" + ".c" * 100_000,
        "a@b.cd " * 20_000,
    ]
    actual = collect_by_id(pii.find_personal_data(documents(spark, texts)))
    assert [len(get_spans(actual[i], True)) for i in range(4)] == [0, 0, 1, 20_000]
    assert get_spans(actual[3], True)[-1] == ("email", 139_993, 139_999)


def test_edge_cases_and_redaction(spark):
    docs = documents(spark, ["😀 a@b.cd or +411111111117!", None])
    edge_case_df = add_edge_cases(docs.union(docs))
    pii_df = pii.find_personal_data(edge_case_df)
    assert pii_df.columns == [*edge_case_df.columns, "spans"]
    redacted = records(
        pii_df.select(pii.redact(col("text"), col("spans")).alias("text"))
    )
    assert (
        sorted(str(row["text"]) for row in redacted)
        == ["None"] * 2 + ["😀 [EMAIL] or [PHONE]!"] * 2
    )
    assert pii.find_personal_data(docs.limit(0)).count() == 0
    assert not re.search(
        "Python|Pandas|MapInArrow", get_physical_plan(pii.labelled_candidates(docs))
    )
