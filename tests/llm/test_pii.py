"""Tests for PII detection and masking. All names, numbers, addresses and keys are synthetic."""

import random

import numpy as np
import pytest

from parkcast.llm import jobs, pii
from parkcast.llm.label_model import NO, YES, LabelModel, fit_label_model
from tests.llm import plain
from tests.support import physical_plan

MASKING_CASES = {
    "Ask jo.doe@mail.example.com, or call +1 (202) 555-0143.": "Ask [EMAIL], or call [PHONE].",
    "\ufeff😀 10.0.0.255\ufeff paid 4111 1111 1111 1111": "\ufeff😀 [IP]\ufeff paid [CARD]",
    "+4222222222222 is both": "[PHONE] is both",
    "Yesterday Maria Quillfeather met Dr. Zed Orkney.": "Yesterday [NAME] met Dr. [NAME].",
    "Call (202) 555-0143 about SSN 219-09-9999.": "Call [LOCAL_PHONE] about SSN [SSN].",
    "Born 1980-02-29, lives at 12 Fictional Street.": "Born [BIRTH_DATE], lives at [ADDRESS].",
    "IBAN DE89 3704 0044 0532 0130 00.": "IBAN [IBAN].",
    'token = "0123456789abcdef0123456789abcdef"': 'token = "[SECRET]"',
}
PII_FREE_TEXTS = [
    "The Apache License was printed on 2004-01-01 in New York.",
    "See commit 0123456789abcdef0123456789abcdef and order 4111111111111112.",
    "Part 123-45-6789, build 300.1.2.3, DE00 3704 0044 0532 0130 00.",
    None,
    "",
]


@pytest.fixture(scope="module", params=["beliefs", "corpus"])
def classifier(request, spark, sample_dir):
    docs = jobs.documents(spark, sample_dir)
    return pii.fit_span_classifier(
        docs if request.param == "corpus" else docs.filter("false")
    )


def test_rule_based_spans_match_reference_patterns(spark, sample_dir, tmp_path):
    rng = random.Random(2)
    fragments = [
        *"0123456789" * 2,
        *"....  --++@@()_aé😀\n",
        "4111111111111111",
        "a.b",
        "1.2.3",
        "256",
    ]
    texts = [
        *plain.EDGE_CASE_TEXTS,
        "a@b.c_d@e.f+g@h.i 1.2.3.4.5.6.7.8 0000000000000000000001.2.3.4 999.1.1.1.1",
        "1 " * 20_000 + "a@" + "b." * 20_000,
        "a@b.cc " * 5_000,
        *("".join(rng.choices(fragments, k=80)) for _ in range(500)),
        *plain.read_column(sample_dir, "documents").values(),
    ]
    plain.documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result_df = jobs.personal_data_spans(spark, str(tmp_path))
    assert "Python" not in physical_plan(result_df)
    rows_by_id = plain.collect_by_id(result_df)
    for doc_id, text in enumerate(texts):
        row, expected = rows_by_id[doc_id], plain.certain_spans(text)
        serialized_spans = [
            f"{pii_type}:{start}:{end}" for pii_type, start, end in expected
        ]
        assert row.base_sha256 == plain.sha256(",".join(serialized_spans))
        assert set(serialized_spans) <= set(row.spans.split(","))
        for pii_type in ("email", "ip", "card", "phone"):
            assert row[f"n_{pii_type}"] == sum(span[0] == pii_type for span in expected)


def test_masks_pii_without_false_positives(spark, classifier):
    docs = plain.documents(spark, [*MASKING_CASES, *PII_FREE_TEXTS])
    masked = plain.collect_by_id(pii.mask_personal_data(docs, classifier))
    assert [masked[doc_id].text for doc_id in sorted(masked)] == [
        *MASKING_CASES.values(),
        *PII_FREE_TEXTS,
    ]


def test_label_model_identifies_unreliable_labeler_without_ground_truth():
    rng = np.random.default_rng(3)
    true_labels = rng.random(20_000) < 0.3
    is_correct = rng.random((len(true_labels), 4)) < [0.95, 0.9, 0.85, 0.5]
    votes = np.where(is_correct == true_labels[:, None], YES, NO)
    prior = LabelModel(0.5, np.array([[[0.75, 0.05, 0.2], [0.2, 0.05, 0.75]]] * 4))
    model = fit_label_model(*np.unique(votes, axis=0, return_counts=True), prior)
    assert list(np.argsort(model.reliabilities()[:, YES])) == [3, 2, 1, 0]
    assert model.share == pytest.approx(0.3, abs=0.06)

    def accuracy(label_model: LabelModel) -> float:
        return np.mean((label_model.posterior(votes) > 0.5) == true_labels)

    assert accuracy(model) > max(0.97, accuracy(prior))
