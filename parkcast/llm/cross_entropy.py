"""Ranks documents by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models share the same vocabulary and smoothing: a target model of the in-domain
documents, and a background model of all documents, with its counts scaled to the target's size.
A document's score is its per-token loss under the first model minus its loss under the second.

Every word and bigram in the corpus is counted, so the vocabulary and the models are too large for a
single node:

1. Texts are encoded in blocks of a few megabytes, each with its own local lexicon.
2. Each block pre-aggregates its word counts and hash-partitions them into shards. This limits skew:
   even the most frequent word costs only one entry per block.
3. Each shard sums the counts and responds to every block with the ids and totals of the words it
   requested. With many blocks, requests are tree-aggregated in pools to bound each task's fan-in.
4. Bigrams of ids are counted the same way, and each block scores its documents with the totals.

Each request from a block to a shard is shuffled as a single row of packed integers.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    xxhash64,
)

from parkcast.llm.batches import iter_chunk_slices, configure_arrow_batch_size
from parkcast.llm.columns import sanitize_text
from parkcast.llm.tables import materialize
from parkcast.llm.words import TokenizedTexts, mix64, not_space, run_starts

# BOUNDARY terminates a text and is the context for the first word of the next one.
BOUNDARY, UNKNOWN, _FIRST_WORD = 0, 1, 2
# Pseudo-counts that smooth bigrams toward unigrams, and unigrams toward corpus frequencies.
PAIR_PRIOR, WORD_PRIOR = 500.0, 1_000.0

_REQUEST_SCHEMA = "shard long, block long, keys binary, counts binary"
_RESPONSE_SCHEMA = "shard long, block long, totals binary"
_TRANSLATED_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, target_rows array<int>, tokens binary, lexicon binary, "
    "last_id long, kinds array<long>"
)
_SCORE_SCHEMA = "doc_id long, in_target boolean, n_tokens long, target_bits double, background_bits double"


def cross_entropy_difference(
    docs: DataFrame,
    targets: DataFrame,
    min_count: int = 2,
    text: str = "text",
    block_bytes: int = 6 << 20,
    shard_tokens: int = 1_000_000,
    pool_size: int = 1_000,
) -> DataFrame:
    """Score every row of `docs` against the documents whose `doc_id` is in `targets`.

    Returns `doc_id`, `in_target`, `n_tokens` (words plus the boundary token), `target_bits` and
    `background_bits` per token, and their `difference` (lower means closer to the target). A
    document's own occurrences of a bigram are excluded from the counts used to predict it.

    Words are split on whitespace. The vocabulary has every word that occurs at least `min_count`
    times, regardless of corpus size; all others map to a single unknown token.
    Block, shard and pool sizes bound per-task memory and never affect the scores.

    A null or empty text has one token. Duplicate rows are each counted and scored, a null id is
    never a target, and other columns are ignored. With no targets, every difference is 0.
    """
    if pool_size < 2:
        raise ValueError("A pool needs room for two blocks")
    configure_arrow_batch_size(docs.sparkSession)
    texts = docs.select(col("doc_id").cast("long"), sanitize_text(text).alias("text"))
    encoded = _encode_blocks(texts, block_bytes)
    n_blocks, n_entries = encoded.agg(F.count("*"), F.sum("n_entries")).first()

    hashed_blocks = _with_target_rows(encoded, targets)
    vocabulary = _Vocabulary(min_count, math.ceil((n_entries or 1) / shard_tokens))
    requests = hashed_blocks.mapInArrow(vocabulary.ask, _REQUEST_SCHEMA)
    word_entries = _lookup_totals(requests, n_blocks, pool_size, vocabulary.entries)
    blocks = materialize(
        _apply_responses(
            word_entries, hashed_blocks, vocabulary.translate, _TRANSLATED_BLOCK_SCHEMA
        )
    )

    model_stats = _compute_model_stats(blocks, shard_tokens)
    requests = blocks.mapInArrow(model_stats.ask, _REQUEST_SCHEMA)
    bigram_totals = _lookup_totals(
        requests, n_blocks, pool_size, lambda aggregate: aggregate.counts
    )
    difference = F.round(col("target_bits") - col("background_bits"), 12)
    return _apply_responses(
        bigram_totals, blocks, model_stats.score, _SCORE_SCHEMA
    ).withColumn("difference", difference)


def _encode_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Materialize texts as rows of `block`, `doc_ids`, packed `tokens` and a word-hash `lexicon`."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], block_bytes):
                words = TokenizedTexts(batch["text"][chunk], not_space)
                hashes = pa.array(words.hashes().view(np.int64)).dictionary_encode()
                tokens = hashes.indices.to_numpy() + _FIRST_WORD
                ids = pa.ListArray.from_arrays(
                    [0, len(words.counts)], batch["doc_id"][chunk]
                )
                yield pa.record_batch(
                    {
                        "doc_ids": ids,
                        "tokens": [
                            _pack(np.insert(tokens, words.firsts[1:], BOUNDARY))
                        ],
                        "lexicon": [_pack(hashes.dictionary.to_numpy())],
                        "n_entries": [len(hashes.dictionary)],
                    }
                )

    schema = "doc_ids array<long>, tokens binary, lexicon binary, n_entries long"
    blocks = texts.mapInArrow(encode, schema)
    return materialize(blocks.withColumn("block", monotonically_increasing_id()))


def _with_target_rows(blocks: DataFrame, targets: DataFrame) -> DataFrame:
    """Add `target_rows`: the row indices of a block's target documents, or null if it has none."""
    target_rows = (
        blocks.select("block", posexplode("doc_ids").alias("row", "doc_id"))
        .join(targets.select("doc_id"), "doc_id", "left_semi")
        .groupBy("block")
        .agg(collect_list("row").alias("target_rows"))
    )
    return blocks.join(materialize(target_rows), "block", "left")


class _Block:
    """A deserialized block. `rows` maps each token to the index of its document."""

    def __init__(self, record: dict):
        self.number = record["block"]
        self.doc_ids = record["doc_ids"]
        [self.tokens], self.lexicon = _unpack(record["tokens"]), _unpack(
            record["lexicon"]
        )
        self.lengths = np.diff(np.flatnonzero(self.tokens == BOUNDARY), prepend=-1)
        self.rows = np.repeat(np.arange(len(self.lengths)), self.lengths)
        self.in_target = np.zeros(len(self.lengths), bool)
        self.in_target[record["target_rows"] or []] = True

    def count(self, token_values: np.ndarray, n_bins: int) -> np.ndarray:
        """Count tokens by value, in the target documents (row 0) and in all documents (row 1)."""
        target_values = token_values[self.in_target[self.rows]]
        return np.stack(
            [
                np.bincount(values, minlength=n_bins)
                for values in (target_values, token_values)
            ]
        )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    return (_Block(record) for batch in batches for record in batch.to_pylist())


@dataclass(frozen=True)
class _Vocabulary:
    """Counts words and assigns ids per shard. A block receives only the entries for its words."""

    min_count: int
    shards: int

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the word lookup requests for each block that contains words."""
        for block in _iter_blocks(batches):
            [hashes] = block.lexicon
            if len(hashes):
                counts = block.count(block.tokens, _FIRST_WORD + len(hashes))[
                    :, _FIRST_WORD:
                ]
                yield _Keys(hashes, self.shards).questions(block.number, counts)

    def entries(self, aggregate: "_Tally") -> np.ndarray:
        """Return the id and both totals for each word in a shard. Frequent words get lower ids."""
        ranks = np.argsort(np.argsort(-aggregate.counts[1], kind="stable"))
        ids = _FIRST_WORD + ranks * self.shards + aggregate.shard
        return np.vstack(
            [
                np.where(aggregate.counts[1] >= self.min_count, ids, UNKNOWN),
                aggregate.counts,
            ]
        )

    def translate(self, block_table: pa.Table, responses: pa.Table) -> pa.Table:
        """Re-encode a block's tokens as indices into a lexicon of `entries` sorted by global id.

        `kinds` holds its boundary, unknown-word and known-word counts, for the target and overall.
        """
        [block] = _iter_blocks(block_table.to_batches())
        [hashes] = block.lexicon
        entries = np.array([[BOUNDARY, UNKNOWN], [0, 0], [0, 0]])
        if len(hashes):
            entries = np.hstack([entries, _Keys(hashes, self.shards).totals(responses)])
        ids, first_indices, inverse = np.unique(
            entries[0], return_index=True, return_inverse=True
        )
        tokens = inverse[block.tokens]
        return pa.table(
            {
                **{
                    name: block_table[name]
                    for name in ("block", "doc_ids", "target_rows")
                },
                "tokens": [_pack(tokens)],
                "lexicon": [_pack(entries[:, first_indices])],
                "last_id": ids[-1:],
                "kinds": [
                    block.count(
                        np.minimum(tokens, _FIRST_WORD), _FIRST_WORD + 1
                    ).ravel()
                ],
            }
        )


@dataclass(frozen=True)
class _ModelStats:
    """The small set of corpus totals sent to every task, and the number of bigram shards."""

    kinds: np.ndarray
    n_ids: int
    shards: int

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the bigram lookup requests for each block."""
        for block in _iter_blocks(batches):
            bigrams, token_bigrams, keys = self._pairs(block)
            yield keys.questions(block.number, block.count(token_bigrams, len(bigrams)))

    def score(self, block_table: pa.Table, responses: pa.Table) -> pa.Table:
        """Compute the mean loss under both models for each document in a block."""
        [block] = _iter_blocks(block_table.to_batches())
        bigrams, token_bigrams, keys = self._pairs(block)
        totals = keys.totals(responses)
        word_counts = np.hstack(
            [self.kinds[:, :_FIRST_WORD], block.lexicon[1:, _FIRST_WORD:]]
        )

        doc_bigrams, doc_counts = np.unique(
            block.rows * len(bigrams) + token_bigrams, return_counts=True
        )
        rows, bigram_indices = np.divmod(doc_bigrams, len(bigrams))
        context, word = np.divmod(bigrams[bigram_indices], word_counts.shape[1])
        sizes = self.kinds.sum(axis=1)
        frequencies = word_counts[1] / sizes[1]

        def compute_cross_entropy(model: int, held_out: np.ndarray) -> np.ndarray:
            scale = sizes[0] / max(sizes[model], 1)
            counts = word_counts[model]
            unigram_probs = (scale * counts + WORD_PRIOR * frequencies) / (
                sizes[0] + WORD_PRIOR
            )
            smoothed_counts = (
                scale * (totals[model, bigram_indices] - held_out)
                + PAIR_PRIOR * unigram_probs[word]
            )
            bigram_probs = smoothed_counts / (
                scale * (counts[context] - held_out) + PAIR_PRIOR
            )
            return (
                np.bincount(rows, -doc_counts * np.log2(bigram_probs)) / block.lengths
            )

        return pa.table(
            {
                "doc_id": pa.array(block.doc_ids, pa.int64()),
                "in_target": block.in_target,
                "n_tokens": block.lengths,
                "target_bits": compute_cross_entropy(
                    0, doc_counts * block.in_target[rows]
                ),
                "background_bits": compute_cross_entropy(1, doc_counts),
            }
        )

    def _pairs(self, block: _Block) -> tuple[np.ndarray, np.ndarray, "_Keys"]:
        """Return a block's distinct bigrams, each token's bigram index, and the global keys."""
        ids = block.lexicon[0]
        local_keys = np.roll(block.tokens, 1) * len(ids) + block.tokens
        bigrams, token_bigrams = np.unique(local_keys, return_inverse=True)
        context, word = np.divmod(bigrams, len(ids))
        return (
            bigrams,
            token_bigrams,
            _Keys(ids[context] * self.n_ids + ids[word], self.shards),
        )


def _compute_model_stats(blocks: DataFrame, shard_tokens: int) -> _ModelStats:
    sums = (F.sum(col("kinds")[i]) for i in range(2 * (_FIRST_WORD + 1)))
    max_id, *kind_counts = (
        value or 0 for value in blocks.agg(F.max("last_id"), *sums).first()
    )
    if max_id >= 1 << 32:
        raise OverflowError("Two word ids no longer fit in the 64 bits of a pair's key")
    kind_counts = np.array(kind_counts, float).reshape(2, -1)
    return _ModelStats(
        kind_counts, max_id + 1, max(1, math.ceil(kind_counts[1].sum() / shard_tokens))
    )


class _Keys:
    """The distinct word or bigram keys of one block, hash-partitioned into shards."""

    def __init__(self, keys: np.ndarray, shards: int):
        self._keys = keys
        self._shards = (mix64(keys.view(np.uint64)) % shards).astype(
            np.min_scalar_type(shards)
        )
        self._order = np.argsort(self._shards, kind="stable")

    def questions(self, block_id: int, counts: np.ndarray) -> pa.RecordBatch:
        """Build one request per shard: delta-encoded keys and their target and overall counts."""
        partitions = np.split(
            self._order, np.flatnonzero(run_starts(self._shards[self._order]))[1:]
        )
        return pa.record_batch(
            {
                "shard": [int(self._shards[indices[0]]) for indices in partitions],
                "block": [block_id] * len(partitions),
                "keys": [
                    _pack(np.diff(self._keys[indices], prepend=0))
                    for indices in partitions
                ],
                "counts": [_pack(counts[:, indices]) for indices in partitions],
            }
        )

    def totals(self, responses: pa.Table) -> np.ndarray:
        """Unpack the shard responses and restore the original key order."""
        totals_by_shard = _unpack_all(responses.sort_by("shard")["totals"])
        totals = np.empty_like(totals_by_shard)
        totals[:, self._order] = totals_by_shard
        return totals


def _lookup_totals(
    requests: DataFrame,
    n_blocks: int,
    pool_size: int,
    totals_fn: Callable[["_Tally"], np.ndarray],
) -> DataFrame:
    """Return the totals for each request's keys, computed by `totals_fn` from corpus-wide counts.

    Groups are limited to roughly `pool_size` rows. With more blocks than that, blocks are hashed
    into pools; each pool sends one merged request and fans the response back out to its blocks.
    """

    def build_responses(group: pa.Table) -> pa.Table:
        aggregate = _Tally(group)
        return aggregate.answer(totals_fn(aggregate))

    if n_blocks <= pool_size:
        return requests.groupBy("shard").applyInArrow(build_responses, _RESPONSE_SCHEMA)
    n_pools = math.ceil(n_blocks / pool_size)
    pool = pmod(xxhash64("block"), lit(n_pools))
    pools = materialize(requests.withColumn("pool", pool)).groupBy("shard", "pool")
    merged = pools.applyInArrow(
        lambda group: _Tally(group).as_one_question(), _REQUEST_SCHEMA
    )
    pool_responses = materialize(
        _lookup_totals(merged, n_pools, pool_size, totals_fn)
    ).groupBy("shard", "block")
    return pools.cogroup(pool_responses).applyInArrow(
        lambda group, response: _Tally(group).answer(_unpack_all(response["totals"])),
        _RESPONSE_SCHEMA,
    )


def _apply_responses(
    responses: DataFrame, blocks: DataFrame, func: Callable, schema: str
) -> DataFrame:
    """Cogroup each block with its lookup responses and apply `func` to them."""
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda block, block_responses: func(block, block_responses), schema
    )


class _Tally:
    """Aggregates requests to one `shard` into distinct `keys` and target and overall `counts`."""

    def __init__(self, requests: pa.Table):
        request_keys = [
            np.cumsum(_unpack(packed)) for packed in requests["keys"].to_pylist()
        ]
        self.shard = requests["shard"][0].as_py()
        self.keys, key_indices = np.unique(
            np.concatenate(request_keys), return_inverse=True
        )
        partial_counts = _unpack_all(requests["counts"])
        self.counts = np.stack(
            [np.bincount(key_indices, weights) for weights in partial_counts]
        )
        self._questions = requests
        self._wanted = np.split(key_indices, np.cumsum([*map(len, request_keys)])[:-1])

    def as_one_question(self) -> pa.Table:
        """Merge the requests into a single request, using the pool id as its block id."""
        return pa.table(
            {
                "shard": [self.shard],
                "block": self._questions["pool"][:1],
                "keys": [_pack(np.diff(self.keys, prepend=0))],
                "counts": [_pack(self.counts)],
            }
        )

    def answer(self, totals: np.ndarray) -> pa.Table:
        """Build one response per request, containing the `totals` for its keys."""
        packed = pa.array(
            [_pack(totals[:, key_indices]) for key_indices in self._wanted]
        )
        return self._questions.select(["shard", "block"]).append_column(
            "totals", packed
        )


def _pack(values: np.ndarray) -> bytes:
    """Split a few rows of integers into byte planes and compress them with Zstandard."""
    rows = np.atleast_2d(values)
    flat = rows.ravel().astype("<i8").view("<u8")
    width = max(1, (int(flat.max(initial=0)).bit_length() + 7) // 8)
    planes = flat.view(np.uint8).reshape(-1, 8)[:, :width].T
    return bytes([width, len(rows)]) + zstandard.compress(planes.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(packed[2:]), np.uint8).reshape(
        *packed[:2], -1
    )
    return sum(
        plane.astype(np.int64) << 8 * byte_index
        for byte_index, plane in enumerate(planes)
    )


def _unpack_all(column: pa.ChunkedArray) -> np.ndarray:
    return np.hstack([_unpack(packed) for packed in column.to_pylist()])
