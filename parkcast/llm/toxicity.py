"""Score documents for toxicity using fuzzy matching against a lexicon.

The lexicon combines a few seed terms with words associated with toxic documents in a labelled
sample, in any language. Each word of a text is looked up in a `levenshtein.Trie`. A match is
upweighted if its context addresses someone, and downweighted in quotations or reported speech.
Logistic regression converts the count and density of matches into a probability.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    least,
    lit,
    size,
    struct,
    xxhash64,
)

from parkcast.llm.batches import to_list_array, apply_text_udf
from parkcast.llm.columns import sanitize_text, with_struct_fields
from parkcast.llm.levenshtein import MAX_TERM_LENGTH, Trie
from parkcast.llm.tables import materialize
from parkcast.llm.training import (
    MAX_TRAINING_ROWS,
    collect_examples,
    fit_logistic,
    sample_labelled_documents,
    sigmoid,
)
from parkcast.llm.words import TokenizedTexts, between, distinct, letter_or_digit

# Common English insults.
SEED_TERMS = (
    "asshole",
    "bastard",
    "bitch",
    "cretin",
    "dickhead",
    "dimwit",
    "dumbass",
    "idiot",
    "imbecile",
    "jackass",
    "loser",
    "moron",
    "pathetic",
    "scum",
    "scumbag",
    "stupid",
    "worthless",
)
# Harmless words that look like misspelled seed terms.
HARMLESS_WORDS = (
    "apathetic",
    "batch",
    "birch",
    "botch",
    "boron",
    "butch",
    "closer",
    "ditch",
    "empathetic",
    "hitch",
    "idiom",
    "laser",
    "loner",
    "looser",
    "lose",
    "loses",
    "lover",
    "lower",
    "maroon",
    "mormon",
    "morn",
    "pitch",
    "poser",
    "witch",
    "wordless",
    "worthiness",
)
# Context cues for direct address and for reported speech, in four languages.
SECOND_PERSON_CUES = (
    "you",
    "your",
    "youre",
    "yourself",
    "u",
    "ur",
    "dich",
    "bist",
    "seid",
    "tu",
    "toi",
    "vous",
    "eres",
    "usted",
    "sois",
)
REPORTED_SPEECH_CUES = (
    "said",
    "says",
    "called",
    "calls",
    "calling",
    "wrote",
    "quoted",
    "word",
    "term",
    "insult",
    "slur",
    "means",
    "sagte",
    "nannte",
    "wort",
    "dit",
    "traité",
    "mot",
    "dijo",
    "llamó",
    "palabra",
)
# Digits and symbols commonly substituted for letters.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "$": "s",
    "@": "a",
}
QUOTE_MARKS = '"“”„«»'

CONTEXT_WORDS = 5
ADDRESSED, REPORTED, QUOTED = 1.5, 0.3, 0.25
THRESHOLD = 0.5

# Order: intercept, count and density of high-confidence matches, count and density of all matches.
# Training starts from these values and is regularised toward them.
_PRIOR_COEFFICIENTS = np.array([-4.0, 2.5, 2.5, 0.0, 0.0])
_SEED_CREDIT = 100.0
_TERMS_PER_DOCUMENT = 8
_MIN_WEIGHT = 0.4
_CHUNK_BYTES = 8 << 20


class Lexicon:
    """Toxic terms weighted from 0 to 1, with an allowlist of similarly spelled harmless words."""

    def __init__(self, weights: Mapping[str, float], harmless: Sequence[str] = ()):
        self.terms = sorted(weights, key=lambda term: (-weights[term], term))
        self.trie = Trie(self.terms)
        self.harmless = pa.array(sorted(set(harmless) - set(weights)), pa.string())
        # The last entry of `weights` and `trust` is a sentinel for unmatched words (index -1).
        self.weights = np.array([*(weights[term] for term in self.terms), 0.0])
        nearest_ids = self.trie.nearest(self.harmless)[0] % len(self.weights)
        # The more harmless words resemble a term, the likelier a fuzzy match is a false positive.
        self.trust = 1 / (
            1 + (np.bincount(nearest_ids, minlength=len(self.weights)) / 12) ** 2
        )

    def weigh(self, words: pa.Array) -> np.ndarray:
        """Return the confidence that each word is a lexicon term or a misspelling of one."""
        term_ids, distances = self.trie.nearest(words)
        return (
            self.weights[term_ids]
            * self.trust[term_ids] ** distances
            * ~_is_in(words, self.harmless)
        )

    def features(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text, with columns ordered as in `_PRIOR_COEFFICIENTS`."""
        tokens, vocabulary, token_ids = _read(texts)
        weights = self.weigh(vocabulary)[token_ids]
        matches = np.flatnonzero(weights)
        rows = np.searchsorted(tokens.firsts, matches, side="right") - 1
        context = _context_scores(tokens, vocabulary, token_ids, matches, rows)
        _, first_indices, inverse_indices = np.unique(
            rows * len(vocabulary) + token_ids[matches],
            return_index=True,
            return_inverse=True,
        )
        columns = [np.ones(len(texts))]
        for scores in (context * weights[matches] ** 4, context * weights[matches]):
            max_word_scores = np.zeros(len(first_indices))
            np.maximum.at(max_word_scores, inverse_indices, scores)
            density = (
                100
                * np.bincount(rows, scores, len(texts))
                / np.maximum(tokens.counts, 25)
            )
            weighted_count = np.bincount(
                rows[first_indices], max_word_scores, len(texts)
            )
            columns += [np.log1p(weighted_count), np.log1p(density)]
        return np.column_stack(columns)


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients for its features."""

    lexicon: Lexicon
    coefficients: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        return pa.array(
            sigmoid((self.lexicon.features(texts) * self.coefficients).sum(axis=1))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    max_rows: int = MAX_TRAINING_ROWS,
    max_terms: int = 1_000,
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a toxicity model on at most `max_rows` documents listed in `labels` (doc_id, toxic).

    The model has at most `max_terms` learned terms and `100 * max_terms` learned harmless words.
    With no labels, it falls back to the seed lexicon and default coefficients.
    """
    sample = materialize(
        sample_labelled_documents(docs, labels, "toxic", max_rows, text_col)
    )
    counts = materialize(_word_counts(sample))
    candidates = (
        counts.filter(col("credit") > 1)
        .orderBy(desc("credit"), "word")
        .limit(max_terms)
    )
    terms = sorted({row.word for row in candidates.collect()} | set(seed_terms))
    trie = Trie(terms)
    is_match = apply_text_udf(
        lambda words: pa.array(trie.nearest(words)[0] >= 0), counts.word, "boolean"
    )
    matched = counts.filter(is_match).orderBy(desc("credit"), desc("clean"), "word")
    word_stats = {row.word: row for row in matched.limit(100 * max_terms).collect()}
    class_counts = dict(sample.groupBy("label").count().collect())
    toxic_odds = (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 1)

    def build_lexicon(excluded_toxic: int = 0, excluded_clean: int = 0) -> Lexicon:
        weights = {}
        for term in terms:
            row = word_stats.get(term)
            credit = (
                row.credit * (1 - excluded_toxic / row.toxic)
                if row and row.toxic
                else 0
            )
            credit += _SEED_CREDIT * (term in seed_terms)
            clean_count = max(0, row.clean - excluded_clean) if row else 0
            weights[term] = credit / (credit + 8 * toxic_odds * clean_count + 2)
        harmless = (
            word
            for word, row in word_stats.items()
            if row.clean - excluded_clean > max(0, row.toxic - excluded_toxic)
        )
        filtered_weights = {
            term: weight for term, weight in weights.items() if weight >= _MIN_WEIGHT
        }
        return Lexicon(filtered_weights, [*HARMLESS_WORDS, *harmless])

    # Use leave-one-out counts to avoid target leakage. Otherwise, training documents would appear
    # far more separable than unseen ones.
    toxic = _collect_training_examples(
        sample.filter("label = 1"), build_lexicon(excluded_toxic=1)
    )
    clean = _collect_training_examples(
        sample.filter("label = 0"), build_lexicon(excluded_clean=1)
    )
    features, targets = (np.concatenate(parts) for parts in zip(toxic, clean))
    return ToxicityModel(
        build_lexicon(),
        fit_logistic(features, targets, _PRIOR_COEFFICIENTS, strength=0.5),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text_col: str = "text"
) -> DataFrame:
    """Add a `toxicity` column with scores from 0 to 1.

    Null and empty texts get the same score as any text with no matches. See `parkcast.llm` for
    how duplicate rows, empty tables and other columns are handled.
    """
    score = apply_text_udf(
        model.probabilities, sanitize_text(text_col), "double", _CHUNK_BYTES
    )
    return with_struct_fields(docs, struct(score.alias("toxicity")))


def _word_counts(sample: DataFrame) -> DataFrame:
    """Compute each word's `toxic` and `clean` document frequencies and its term score, `credit`.

    Each toxic document splits a capped amount of credit among its candidate words. The cap stops
    near-duplicates of one toxic document from promoting all its rare words to lexicon terms.
    """
    words = apply_text_udf(_distinct_words, col("text"), "array<string>")
    doc_words = sample.select(
        xxhash64("text").alias("doc"), "label", explode(words).alias("word")
    )
    counts = materialize(
        doc_words.groupBy("word").agg(
            F.sum("label").alias("toxic"), F.sum(1 - col("label")).alias("clean")
        )
    )
    candidates = counts.filter(
        (counts.toxic >= 2)
        & (counts.toxic > counts.clean)
        & (F.length("word") <= MAX_TERM_LENGTH)
    )
    share = least(lit(1.0), _TERMS_PER_DOCUMENT / size("suspects")).cast(
        "decimal(7, 6)"
    )
    word_credits = (
        doc_words.filter("label = 1")
        .join(candidates, "word", "left_semi")
        .groupBy("doc")
        .agg(collect_list("word").alias("suspects"))
        .select(explode("suspects").alias("word"), share.alias("share"))
        .groupBy("word")
        .agg(F.sum("share").cast("double").alias("credit"))
    )
    return counts.join(word_credits, "word", "left").fillna({"credit": 0.0})


def _collect_training_examples(
    sample: DataFrame, lexicon: Lexicon
) -> tuple[np.ndarray, ...]:
    def extract_features(texts: pa.Array) -> pa.Array:
        return pa.array(list(lexicon.features(texts)))

    features = apply_text_udf(
        extract_features, col("text"), "array<double>", _CHUNK_BYTES
    )
    return collect_examples(sample, features, len(_PRIOR_COEFFICIENTS))


def _distinct_words(texts: pa.Array) -> pa.Array:
    tokens, vocabulary, token_ids = _read(texts)
    rows, word_ids = np.divmod(
        distinct(tokens.rows() * len(vocabulary) + token_ids), len(vocabulary)
    )
    return to_list_array(vocabulary.take(word_ids), rows, len(texts))


def _read(texts: pa.Array) -> tuple[TokenizedTexts, pa.Array, np.ndarray]:
    """Return the tokens, their leetspeak-normalised vocabulary and each token's index in it."""
    tokens = TokenizedTexts(texts, _word_byte_mask)
    raw_vocab, token_ids = tokens.encode()
    normalised = pc.utf8_lower(raw_vocab)
    for symbol, letter in LEETSPEAK_MAP.items():
        normalised = pc.replace_substring(normalised, symbol, letter)
    normalised = pc.if_else(
        pc.ascii_is_decimal(raw_vocab), raw_vocab, normalised
    ).dictionary_encode()
    return tokens, normalised.dictionary, normalised.indices.to_numpy()[token_ids]


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of letters, digits and obfuscating symbols, as in `$tupid` or `st*pid`."""
    is_word = letter_or_digit(data)
    # Exclude Latin-1 symbols, general punctuation and emoji by UTF-8 prefix and byte length.
    for prefix, length in ((b"\xc2", 2), (b"\xe2\x80", 3), (b"\xf0\x9f", 4)):
        is_word[_find_character_offsets(data, prefix)[:, None] + np.arange(length)] = (
            False
        )
    offsets = np.flatnonzero(
        (data == ord("$")) | (data == ord("@")) | (data == ord("*"))
    )
    can_start_word = data[offsets] == ord("$")
    is_word[offsets] = between(data[offsets + 1], "a", "z") & (
        is_word[offsets - 1] | can_start_word
    )
    return is_word


def _context_scores(
    tokens: TokenizedTexts,
    vocabulary: pa.Array,
    token_ids: np.ndarray,
    matches: np.ndarray,
    rows: np.ndarray,
) -> np.ndarray:
    """Return a score multiplier for each match based on its context, or 1 if there are no cues."""
    window = matches[:, None] + np.arange(-CONTEXT_WORDS, CONTEXT_WORDS + 1)
    context_ids = token_ids[
        np.clip(window, tokens.firsts[rows, None], tokens.firsts[rows + 1, None] - 1)
    ]
    is_addressed = _is_in(vocabulary, pa.array(SECOND_PERSON_CUES))[context_ids].any(
        axis=1
    )
    is_reported = _is_in(vocabulary, pa.array(REPORTED_SPEECH_CUES))[context_ids].any(
        axis=1
    )
    is_quoted = _within_quotes(tokens.data, tokens.starts[matches])
    discount = np.where(is_quoted, QUOTED, 1.0) * np.where(is_reported, REPORTED, 1.0)
    return np.where(is_addressed & ~is_quoted, ADDRESSED, discount)


def _within_quotes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return whether each byte offset is inside quotes that open and close on the same line."""
    quotes = np.sort(
        np.concatenate(
            [_find_character_offsets(data, mark.encode()) for mark in QUOTE_MARKS]
        )
    )
    newlines = np.append(-1, _find_character_offsets(data, b"\n"))
    line_numbers = np.searchsorted(newlines, offsets)
    quotes_before = np.searchsorted(quotes, offsets)
    has_open_quote = (
        quotes_before - np.searchsorted(quotes, newlines[line_numbers - 1])
    ) % 2 == 1
    return has_open_quote & (
        np.searchsorted(quotes, newlines[line_numbers]) > quotes_before
    )


def _find_character_offsets(data: np.ndarray, prefix: bytes) -> np.ndarray:
    """Return the byte offsets of characters whose UTF-8 encoding is or starts with `prefix`."""
    offsets = np.flatnonzero(data == prefix[0])
    for i, byte in enumerate(prefix[1:], 1):
        offsets = offsets[data[offsets + i] == byte]
    return offsets


def _is_in(words: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.is_in(words, value_set).to_numpy(zero_copy_only=False)
