"""Detects and masks PII using weak supervision, so no labelled spans are required.

1. Patterns extract candidate spans, and regex, gazetteer and context labelers vote on each.
2. A single aggregation counts the vote patterns over the whole corpus.
3. Expectation-maximisation on those counts estimates how reliable each labeler is.
4. The posteriors train a logistic span classifier, which also uses surface features of the span.

Texts are processed only with built-in expressions and are never shuffled. The counts have at most
one row for each kind and combination of seven three-valued features.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    exp,
    flatten,
    inline,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from parkcast.llm.columns import (
    constant,
    let,
    drop_array_nulls,
    prefix_scan,
    sanitize_text,
    with_struct_fields,
)
from parkcast.llm.label_model import ABSTAIN, NO, YES, LabelModel, fit_label_model
from parkcast.llm.pii_kinds import NEGATIVE_CUES, KINDS, PiiKind
from parkcast.llm.spans import merge_spans, replace_spans
from parkcast.llm.training import fit_logistic

CONTEXT_CHARACTERS = 40

# Each labeler's prior probabilities of (no, abstain, yes), given a false and a true candidate.
LABELER_PRIORS = {
    "check": ((0.85, 0.1, 0.05), (0.002, 0.1, 0.898)),
    "shape": ((0.01, 0.89, 0.1), (0.01, 0.39, 0.6)),
    "gazetteer": ((0.3, 0.67, 0.03), (0.02, 0.48, 0.5)),
    "context": ((0.2, 0.78, 0.02), (0.005, 0.595, 0.4)),
    "boundary": ((0.2, 0.79, 0.01), (0.02, 0.97, 0.01)),
}
_NUM_LABELERS = len(LABELER_PRIORS)
_NUM_FEATURES = _NUM_LABELERS + 2


@dataclass(frozen=True)
class SpanClassifier:
    """The label model and additive log-odds `weights[feature, value]` for each PII kind."""

    kinds: Sequence[PiiKind]
    label_models: Sequence[LabelModel]
    weights: Sequence[np.ndarray]


def fit_span_classifier(
    docs: DataFrame, kinds: Sequence[PiiKind] = KINDS, text: str = "text"
) -> SpanClassifier:
    """Fit a classifier to the votes on all candidates, using only the priors if there are none."""
    candidates = docs.select(inline(_find_candidates(sanitize_text(text), kinds)))
    pattern_counts = sorted(candidates.groupBy("kind", "features").count().collect())
    label_models, weights = [], []
    for kind_index, kind in enumerate(kinds):
        kind_rows = [row for row in pattern_counts if row.kind == kind_index]
        features = np.array([row.features for row in kind_rows], int).reshape(
            -1, _NUM_FEATURES
        )
        counts = np.array([row["count"] for row in kind_rows], float)
        label_models.append(
            fit_label_model(
                features[:, :_NUM_LABELERS], counts, _build_prior_model(kind)
            )
        )
        weights.append(_fit_weights(features, counts, label_models[-1]))
    return SpanClassifier(kinds, label_models, weights)


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier, text: str = "text"
) -> DataFrame:
    """Add `spans`: (start, end, kind, certain, probability), sorted by start, then kind index.

    Offsets are in code points and `end` is exclusive. A span is included if it is `certain` or the
    classifier accepts it; spans of different kinds may overlap. Null and empty texts have no spans.
    See `parkcast.llm` for the handling of duplicate rows, empty tables and other columns.
    """
    return with_struct_fields(
        docs, struct(_detect_spans(sanitize_text(text), classifier).alias("spans"))
    )


def mask_personal_data(
    docs: DataFrame, classifier: SpanClassifier, text: str = "text"
) -> DataFrame:
    """Replace each PII span with a placeholder for its kind, such as `[EMAIL]`.

    Overlapping spans are merged. Texts without spans, including null texts, are left unchanged.
    """

    def mask(spans: Column) -> Column:
        placeholders = constant(
            {kind.name: f"[{kind.name.upper()}]" for kind in classifier.kinds},
            "map<string, string>",
        )
        replacements = transform(spans, lambda span: placeholders[span["kind"]])
        return replace_spans(col(text), spans, replacements)

    masked = let(merge_spans(_detect_spans(sanitize_text(text), classifier)), mask)
    return with_struct_fields(docs, struct(masked.alias(text)))


def _detect_spans(text: Column, classifier: SpanClassifier) -> Column:
    weights = constant(
        np.array(classifier.weights).tolist(), "array<array<array<double>>>"
    )
    kind_names = constant([kind.name for kind in classifier.kinds], "array<string>")
    certain_flags = constant(
        [kind.certain for kind in classifier.kinds], "array<boolean>"
    )

    def classify(candidate: Column) -> Column:
        kind = candidate["kind"]
        features = candidate["features"]
        terms = zip_with(weights[kind], features, lambda lookup, value: lookup[value])
        log_odds = aggregate(terms, lit(0.0), lambda acc, term: acc + term)
        return struct(
            candidate["start"].alias("start"),
            candidate["end"].alias("end"),
            kind_names[kind].alias("kind"),
            (certain_flags[kind] & (features[0] == YES)).alias("certain"),
            (1 / (1 + exp(-log_odds))).alias("probability"),
        )

    classified = transform(
        sort_array(_find_candidates(text, classifier.kinds)), classify
    )
    return F.filter(
        classified, lambda span: span["certain"] | (span["probability"] >= 0.5)
    )


def _find_candidates(text: Column, kinds: Sequence[PiiKind]) -> Column:
    """Return candidates as (start, kind, end, features), running each distinct prefilter once."""

    def search(text: Column) -> Column:
        groups = []
        for prefilter in dict.fromkeys(kind.needs for kind in kinds):
            matches = [
                _find_candidates_of_kind(text, i, kind)
                for i, kind in enumerate(kinds)
                if kind.needs == prefilter
            ]
            groups.append(
                when(text.rlike(prefilter), flatten(drop_array_nulls(array(*matches))))
            )
        return flatten(drop_array_nulls(array(*groups)))

    return let(text, search)


def _find_candidates_of_kind(text: Column, kind_index: int, kind: PiiKind) -> Column:
    """Return one kind's candidates, or null if none. Offsets come from match and gap lengths."""

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            before = F.right(gaps[i], lit(CONTEXT_CHARACTERS))
            after = F.left(gaps[i + 1], lit(1))
            return struct(
                (end - length(values[i])).alias("start"),
                lit(kind_index).alias("kind"),
                end.alias("end"),
                let(
                    before,
                    lambda context: _extract_features(kind, context, values[i], after),
                ).alias("features"),
            )

        deltas = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(
            prefix_scan(deltas, lambda left, right: left + right), build_candidate
        )

    def locate_if_matched(values: Column) -> Column:
        candidates = let(
            split(text, kind.pattern), lambda gaps: locate_matches(values, gaps)
        )
        return when(size(values) > 0, candidates)

    return let(regexp_extract_all(text, lit(kind.pattern), 0), locate_if_matched)


def _extract_features(
    kind: PiiKind, before: Column, value: Column, after: Column
) -> Column:
    """Return the votes in `LABELER_PRIORS` order, then the length and character-class buckets."""

    def vote(negative: Column, positive: Column) -> Column:
        return when(negative, NO).when(positive, YES).otherwise(ABSTAIN)

    def matches(pattern: str | None) -> Column:
        return value.rlike(pattern) if pattern else always_false

    def follows_cue(cues: str, max_words_between: int) -> Column:
        gap_pattern = rf"(?:\P{{L}}++\p{{L}}++){{0,{max_words_between}}}"
        return before.rlike(rf"(?iu)(?<!\p{{L}})(?:{cues}){gap_pattern}\P{{L}}*+\z")

    always_false = lit(False)
    has_adjacent_alnum = before.rlike(r"[\p{L}\p{N}]\z") | after.rlike(r"[\p{L}\p{N}]")
    return array(
        when(kind.check(value), YES).otherwise(NO) if kind.check else lit(ABSTAIN),
        vote(always_false, matches(kind.shape)),
        vote(matches(kind.harmless), matches(kind.known)),
        vote(follows_cue(NEGATIVE_CUES, 1), follows_cue(kind.cues, 2)),
        vote(has_adjacent_alnum, always_false),
        when(length(value) < 12, 0).when(length(value) < 24, 1).otherwise(2),
        when(value.contains(" "), 0)
        .when(value.rlike(r"[^\p{L}\p{N}]"), 1)
        .otherwise(2),
    )


def _build_prior_model(kind: PiiKind) -> LabelModel:
    """Build a kind's prior. Labelers with no rule always abstain and must not count as evidence."""
    rules = {
        "check": kind.check,
        "shape": kind.shape,
        "gazetteer": kind.known or kind.harmless,
    }
    abstain_rates = ((0.001, 0.998, 0.001),) * 2
    rates = [
        rates if rules.get(name, True) else abstain_rates
        for name, rates in LABELER_PRIORS.items()
    ]
    return LabelModel(kind.prior, np.array(rates))


def _fit_weights(
    features: np.ndarray, counts: np.ndarray, label_model: LabelModel
) -> np.ndarray:
    """Fit the span classifier to the label model's posteriors.

    Every possible vote pattern is included with a small weight, so the classifier generalises to
    other corpora. Counts are log-scaled so that a frequent pattern doesn't dominate the rare ones.
    """
    vote_patterns = np.array(list(product(range(3), repeat=_NUM_LABELERS)))
    uniform_features = np.full(
        (len(vote_patterns), _NUM_FEATURES - _NUM_LABELERS, 3), 1 / 3
    )
    encoded = np.concatenate(
        [np.eye(3)[features], np.hstack([np.eye(3)[vote_patterns], uniform_features])]
    )
    coefficients = fit_logistic(
        encoded.reshape(len(encoded), -1),
        label_model.posterior(
            np.concatenate([features[:, :_NUM_LABELERS], vote_patterns])
        ),
        prior=np.zeros(3 * _NUM_FEATURES),
        strength=0.01,
        weights=np.concatenate([np.log1p(counts), np.full(len(vote_patterns), 0.1)]),
    )
    return coefficients.reshape(_NUM_FEATURES, 3)
