import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from parkcast.llm import jobs
from parkcast.llm.cross_entropy import PAIR_PRIOR, WORD_PRIOR, cross_entropy_difference
from tests.llm import plain
from tests.support import create_df


def compute_reference_losses(
    texts: list, target_ids: set[int], min_count: int
) -> list[list[float]]:
    """Compute each text's bits per token under count-based target and background bigram models."""
    doc_words = [
        re.findall(r"[^\x20\x09-\x0D]+", plain.ascii_lower(text)) for text in texts
    ]
    counts = Counter(word for words in doc_words for word in words)
    doc_tokens = [
        [word if counts[word] >= min_count else " rare" for word in words]
        for words in doc_words
    ]
    doc_bigrams = [
        Counter(pairwise([" end", *tokens, " end"])) for tokens in doc_tokens
    ]
    models = []
    for train_ids in (target_ids, range(len(texts))):
        bigrams, unigrams = Counter(), Counter()
        for doc_id in train_ids:
            bigrams.update(doc_bigrams[doc_id])
            unigrams.update([*doc_tokens[doc_id], " end"])
        models.append((train_ids, bigrams, unigrams, unigrams.total()))
    target_size, (_, _, corpus_unigrams, corpus_size) = models[0][3], models[1]

    def compute_loss(doc_id, train_ids, bigrams, unigrams, train_size) -> float:
        bits, scale = 0.0, target_size / train_size
        for (context, word), count in doc_bigrams[doc_id].items():
            held_out = count * (doc_id in train_ids)
            p_corpus = corpus_unigrams[word] / corpus_size
            p_word = (scale * unigrams[word] + WORD_PRIOR * p_corpus) / (
                target_size + WORD_PRIOR
            )
            numerator = (
                scale * (bigrams[context, word] - held_out) + PAIR_PRIOR * p_word
            )
            bits -= count * math.log2(
                numerator / (scale * (unigrams[context] - held_out) + PAIR_PRIOR)
            )
        return bits / doc_bigrams[doc_id].total()

    return [
        [compute_loss(doc_id, *model) for model in models]
        for doc_id in range(len(texts))
    ]


@pytest.mark.parametrize("pool_size", [3, 1_000])
def test_losses_match_reference_across_blocks_and_shards(spark, pool_size):
    texts = [
        " ".join(plain.generate_words(seed, 80, 60 if seed % 3 else 900))
        for seed in range(90)
    ]
    texts += plain.EDGE_CASE_TEXTS
    target_ids = {k for k in range(60) if k % 3}
    targets_df = create_df(
        spark, "doc_id bigint", [(k,) for k in [*target_ids, 1, None, 5_000]]
    )
    options = {"block_bytes": 3_000, "shard_tokens": 4_000, "pool_size": pool_size}
    actual = plain.collect_by_id(
        cross_entropy_difference(
            plain.documents(spark, texts), targets_df, 3, **options
        )
    )
    for doc_id, (target, background) in enumerate(
        compute_reference_losses(texts, target_ids, 3)
    ):
        row = actual[doc_id]
        assert row.in_target == (doc_id in target_ids)
        assert (row.target_bits, row.background_bits) == pytest.approx(
            (target, background)
        )
        assert row.difference == pytest.approx(target - background)
    held_out_scores = [(-actual[k].difference, k % 3) for k in range(60, 90)]
    assert plain.roc_auc(*zip(*held_out_scores)) == 1


def test_small_target_vocabulary_is_preserved_in_large_corpus(spark):
    texts = ["ka lo mi", "ka lo mi", "xq zv wj", *["la " * 100_000] * 21]
    docs_df = plain.documents(spark, texts)
    actual = plain.collect_by_id(
        cross_entropy_difference(docs_df, docs_df.filter("doc_id = 0"))
    )
    assert actual[1].difference < 0 < actual[2].difference - actual[1].difference
    for doc_id, losses in enumerate(compute_reference_losses(texts, {0}, 2)):
        assert [
            actual[doc_id].target_bits,
            actual[doc_id].background_bits,
        ] == pytest.approx(losses)


def test_words_do_not_collide_across_shards(spark):
    texts = [" ".join(plain.generate_words(seed, 40, 400)) for seed in range(30)]
    docs_df = plain.documents(spark, texts)
    options = {"block_bytes": 1_000, "shard_tokens": 60, "pool_size": 4}
    actual = plain.collect_by_id(
        cross_entropy_difference(docs_df, docs_df.filter("doc_id < 9"), **options)
    )
    for doc_id, losses in enumerate(compute_reference_losses(texts, set(range(9)), 2)):
        assert [
            actual[doc_id].target_bits,
            actual[doc_id].background_bits,
        ] == pytest.approx(losses)


def test_null_and_blank_texts_are_scored(spark):
    docs_df = plain.documents(spark, [None, "", " "])
    assert [
        row.n_tokens for row in cross_entropy_difference(docs_df, docs_df).collect()
    ] == [1, 1, 1]


def test_difference_is_zero_without_targets(spark):
    docs_df = create_df(
        spark, "doc_id bigint, text string", [(1, "a b"), (1, "a b"), (None, None)]
    )
    rows = cross_entropy_difference(docs_df, docs_df.filter("doc_id IS NULL")).collect()
    assert sorted((row.n_tokens, row.difference) for row in rows) == [
        (1, 0),
        (3, 0),
        (3, 0),
    ]


def test_scores_rank_non_target_documents_by_quality(spark, sample_dir):
    labels = plain.read_column(sample_dir, "labels", "quality")
    rows = (
        jobs.language_model_scores(spark, sample_dir).filter("NOT in_target").collect()
    )
    labeled_scores = [
        (-row.difference, labels[row.doc_id]) for row in rows if row.doc_id in labels
    ]
    assert plain.roc_auc(*zip(*labeled_scores)) > 0.9
