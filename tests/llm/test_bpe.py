import base64
import os
import random
import struct
from pathlib import Path

import pytest
import tiktoken
from pyspark.sql.functions import col

from parkcast.llm import bpe, jobs
from tests.llm import plain


@pytest.fixture(scope="module")
def library():
    lines = Path(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE).read_bytes().splitlines()
    ranks = {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }
    return tiktoken.Encoding(
        "own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_round_trip_digests_match_unchunked_reference(
    spark, sample_dir, tmp_path, library
):
    texts = [*plain.EDGE_CASE_TEXTS, "<|endoftext|>"]
    texts += plain.read_column(sample_dir, "documents").values()
    plain.documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    actual = plain.collect_by_id(jobs.token_round_trip(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        digests = plain.sha256(struct.pack(f"<{len(ids)}I", *ids)), plain.sha256(
            text or ""
        )
        assert actual[doc_id][1:] == (len(ids), *digests)


@pytest.mark.parametrize("size", [1, 7])
def test_chunking_does_not_change_tokens(spark, library, size):
    rng = random.Random(9)
    fragments = [*"   \n\n\t\r\x1c\x85\xa0'.1é漢😀", "'s", "'ll", "the", "Word"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(300)]
    token_ids_col = bpe.Tokenizer(spark).encode(col("text"), chunk_characters=size)
    for text, actual in (
        plain.documents(spark, texts).select("text", token_ids_col).collect()
    ):
        assert actual == library.encode_ordinary(text)


def test_round_trip_preserves_long_whitespace_run(spark):
    tokenizer = bpe.Tokenizer(spark)
    text = "a" + " " * 1_100_000 + "b"
    encoded_df = bpe.encode_documents(plain.documents(spark, [text]), tokenizer)
    assert (
        bpe.decode_documents(encoded_df, tokenizer).select("decoded").first()[0]
        == text.encode()
    )


def test_decode_returns_raw_bytes(spark, library):
    partial_char_ids = library.encode_ordinary("😀")[:1]
    rows = [(0, partial_char_ids), (1, []), (2, None)]
    tokens_df = spark.createDataFrame(rows, "doc_id int, token_ids array<int>")
    actual = plain.collect_by_id(bpe.decode_documents(tokens_df, bpe.Tokenizer(spark)))
    assert [actual[k].decoded for k in range(3)] == ["😀".encode()[:3], b"", b""]
