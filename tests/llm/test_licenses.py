import pytest

from parkcast.llm import jobs
from parkcast.llm.license_templates import NOTICES, LicenseTemplate
from parkcast.llm.licenses import scan_licenses
from tests.llm import plain

BASE_COLUMNS = "n_words", "n_base", "first_word", "last_word", "base_labels"


def test_base_license_scan_matches_reference(spark, sample_dir, tmp_path):
    texts = [
        *plain.EDGE_CASE_TEXTS,
        "MIT License",
        "mit_license, MIT\nLICENSE and the Apache-License; GNU general public license",
        "license mit, mit mit license license, general public, public license",
        "submit license, mit licenses, mit\xa0license, MİT license, émit license",
        "mit license " * 5_000,
        *plain.read_column(sample_dir, "documents").values(),
    ]
    plain.documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = plain.collect_by_id(jobs.license_scan(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        row = actual[doc_id]
        assert tuple(row[name] for name in BASE_COLUMNS) == plain.scan_base_licenses(
            text
        )
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert (row.score > 0) == bool(row.labels) and row.score <= 1


def test_notice_matching_tolerates_rewording_but_requires_key_phrases(spark):
    mit_text = NOTICES[0].text
    texts = [
        *(f"Some lead-in.\n * {notice.text.upper()}" for notice in NOTICES),
        mit_text.replace("any person", "any natural or legal person"),
        mit_text.replace("is hereby granted", "is not granted"),
        " ".join(reversed(mit_text.split())),
        "Licensed under CC BY-NC 4.0.",
    ]
    actual = plain.collect_by_id(scan_licenses(plain.documents(spark, texts)))
    for doc_id, notice in enumerate(NOTICES):
        assert (notice.label, notice.text, 3, 1.0) in actual[doc_id].licenses
    labels = [
        [match.label for match in actual[len(NOTICES) + k].licenses] for k in range(4)
    ]
    assert labels == [["mit"], [], [], ["cc-by-nc"]]


def test_rejects_single_word_template(spark):
    with pytest.raises(ValueError, match="two words"):
        scan_licenses(
            plain.documents(spark, []), [LicenseTemplate("own", "Proprietary")]
        )
