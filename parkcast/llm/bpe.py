"""Byte-level BPE encoding and decoding with tiktoken and a local rank file."""

import base64
import os
import re
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct

from parkcast.errors import InputError
from parkcast.llm.batches import (
    apply_text_udf,
    to_struct_array,
    configure_arrow_batch_size,
)
from parkcast.llm.columns import sanitize_text, with_struct_fields

RANK_FILE = "byte_bpe_50k.tiktoken"
# Pre-tokenization pattern: each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
CHUNK_CHARACTERS = 32_768

# No match or lookahead in `SPLIT_PATTERN` crosses the start of a whitespace run.
_SAFE_BOUNDARY = re.compile(r"(?<=\S)[ \t\r\n]")


class Tokenizer:
    """A BPE tokenizer whose merge ranks are loaded from a file and broadcast to executors.

    `rank_file` is read on the driver. It defaults to `byte_bpe_50k.tiktoken` in the directory set
    by the `TOKENIZER_DIR` environment variable. There are no special tokens.
    """

    def __init__(self, spark: SparkSession, rank_file: str | None = None):
        if rank_file is None and "TOKENIZER_DIR" not in os.environ:
            raise InputError("Give a rank file, or set TOKENIZER_DIR")
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], RANK_FILE))
        lines = (line.split() for line in path.read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self._encodings = spark.sparkContext.broadcast(
            [
                tiktoken.Encoding(
                    path.name, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
                )
                for pattern in (SPLIT_PATTERN, "(?s).+")
            ]
        )
        configure_arrow_batch_size(spark)

    def encode(self, text: Column, chunk_characters: int = CHUNK_CHARACTERS) -> Column:
        """Encode a non-null text column as token IDs."""
        return apply_text_udf(
            lambda texts: self._ids_of(texts, chunk_characters), text, "array<int>"
        )

    def decode(self, token_ids: Column) -> Column:
        """Decode token IDs to bytes, which may contain incomplete UTF-8 sequences."""
        return arrow_udf(lambda id_lists: self._bytes_of(id_lists), "binary")(token_ids)

    def encode_checked(self, text: Column) -> Column:
        """Return a struct of `token_ids` and `round_trip` (whether they decode back to the text).

        This uses one Python worker per task, whereas chaining `encode` and `decode` uses two.
        """

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = self._ids_of(texts, CHUNK_CHARACTERS)
            is_lossless = pc.equal(self._bytes_of(ids), texts.cast(pa.binary()))
            return to_struct_array(token_ids=ids, round_trip=is_lossless)

        return apply_text_udf(
            encode_and_verify, text, "token_ids array<int>, round_trip boolean"
        )

    def _ids_of(self, texts: pa.Array, chunk_size: int) -> pa.Array:
        ids = [
            _encode(text, *self._encodings.value, chunk_size)
            for text in texts.to_pylist()
        ]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids).view(np.int32))

    def _bytes_of(self, id_lists: pa.Array) -> pa.Array:
        sequences = (
            ids.values.to_numpy().tolist() if ids.is_valid else [] for ids in id_lists
        )
        return pa.array(
            map(self._encodings.value[0].decode_bytes, sequences), pa.binary()
        )


def encode_documents(
    docs: DataFrame, tokenizer: Tokenizer, text_col: str = "text"
) -> DataFrame:
    """Add `token_ids`, identical to tiktoken's output for the full text.

    Null and empty texts produce an empty array. See `parkcast.llm` for how duplicate rows, empty
    tables and other columns are handled.
    """
    return with_struct_fields(
        docs, struct(tokenizer.encode(sanitize_text(text_col)).alias("token_ids"))
    )


def decode_documents(
    docs: DataFrame, tokenizer: Tokenizer, ids_col: str = "token_ids"
) -> DataFrame:
    """Add a binary `decoded` column. Null decodes to empty bytes; unknown IDs raise an error."""
    return docs.withColumn("decoded", tokenizer.decode(col(ids_col)))


def iter_text_chunks(text: str, chunk_size: int) -> Iterator[str]:
    """Yield chunks of `chunk_size` characters, extended as needed to preserve tokenization."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + chunk_size):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


def _encode(
    text: str,
    split_encoding: tiktoken.Encoding,
    unsplit_encoding: tiktoken.Encoding,
    chunk_size: int,
) -> np.ndarray:
    encoded_chunks = []
    for chunk in iter_text_chunks(text, chunk_size):
        if len(chunk) <= 2 * chunk_size:
            encoded_chunks.append(
                split_encoding.encode_to_numpy(chunk, disallowed_special=())
            )
        else:
            # Pre-tokenize here: a very long run would overflow tiktoken's regex engine stack.
            matches = regex.finditer(SPLIT_PATTERN, chunk)
            ids = (
                token
                for match in matches
                for token in unsplit_encoding.encode_ordinary(match[0])
            )
            encoded_chunks.append(np.fromiter(ids, np.uint32))
    return np.concatenate(encoded_chunks)
