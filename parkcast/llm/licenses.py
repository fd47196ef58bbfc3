"""Finds licence declarations with a positional index of the templates' rarest words.

1. Count the documents containing each template word in a single pass to compute its IDF.
2. Index each template by its highest-IDF words, along with their offsets in the template.
3. Each indexed word in a document votes for a template and a start position. Requiring two votes
   for the same position amounts to a positional intersection of the posting lists.
4. Verify the key phrases and compute the IDF-weighted coverage at each candidate position.

The index is as small as the templates, so steps 3 and 4 run per row, without a shuffle.
"""

import math
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    concat,
    explode,
    flatten,
    forall,
    get,
    greatest,
    lit,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from parkcast.llm.columns import (
    WORD_PATTERN,
    constant,
    let,
    drop_array_nulls,
    sanitize_text,
    with_struct_fields,
    tokenize_words,
)
from parkcast.llm.license_templates import TEMPLATES, LicenseTemplate

# Number of words by which a notice may extend beyond its template at either end.
NOTICE_SLACK = 6

# Votes are encoded as `template_id * _POSITION_RANGE + _POSITION_OFFSET + start`. The offset is
# needed because a truncated notice can have a negative start.
_POSITION_RANGE = 1 << 32
_POSITION_OFFSET = 1 << 30
_CATALOGUE_SCHEMA = (
    "array<struct<label string, text string, length int, slack int, keys array<string>, "
    "shares array<struct<word string, share double>>>>"
)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.7,
    text: str = "text",
) -> DataFrame:
    """Add `n_words` and `licenses`, an array of (label, template, start, coverage) structs.

    `start` is a zero-based word index. `coverage` is the matched fraction of the template's total
    IDF, always 1 for a name. Every occurrence of a name is listed. Null and empty texts give zero
    words and an empty array; see `parkcast.llm` for duplicate rows, empty tables and other columns.
    """
    template_tokens = [_tokenize(template.text) for template in templates]
    if not template_tokens or min(map(len, template_tokens)) < 2:
        raise ValueError("Templates of at least two words are needed")
    words = tokenize_words(sanitize_text(text))
    idf = inverse_document_frequencies(
        docs, words, {word for tokens in template_tokens for word in tokens}
    )
    postings = _build_postings(template_tokens, idf)
    catalogue = constant(
        [_build_catalogue_entry(template, idf) for template in templates],
        _CATALOGUE_SCHEMA,
    )

    def scan_document(words: Column) -> Column:
        candidates = transform(
            _find_candidate_positions(words, postings),
            lambda vote: _verify_match(words, vote, catalogue),
        )
        matches = F.filter(candidates, lambda match: match["coverage"] >= min_coverage)
        return struct(
            size(words).cast("long").alias("n_words"),
            let(matches, _deduplicate_matches).alias("licenses"),
        )

    return with_struct_fields(docs, let(words, scan_document))


def inverse_document_frequencies(
    docs: DataFrame, words: Column, vocabulary: set[str]
) -> dict[str, float]:
    """Compute the smoothed IDF of each word in a small vocabulary. Values are always positive."""
    present_words = array_intersect(
        words, constant(sorted(vocabulary), "array<string>")
    )
    # Add an empty-string sentinel to every document so the same pass also counts the documents.
    exploded_words = docs.select(explode(array_append(present_words, "")).alias("word"))
    counts = defaultdict(int, exploded_words.groupBy("word").count().collect())
    return {
        word: math.log((counts[""] + 2) / (counts[word] + 1)) for word in vocabulary
    }


def _tokenize(text: str) -> list[str]:
    return re.findall(WORD_PATTERN, text.encode().lower().decode())


def _build_postings(
    template_tokens: Sequence[list[str]], idf: Mapping[str, float]
) -> dict[str, list[int]]:
    """Map the rarest third of each template's words to their encoded votes at position 0."""
    postings = defaultdict(list)
    for template_id, words in enumerate(template_tokens):
        by_rarity = sorted(set(words), key=lambda word: (-idf[word], -len(word), word))
        rarest = by_rarity[: max(2, len(by_rarity) // 3)]
        for offset, word in enumerate(words):
            if word in rarest:
                postings[word].append(
                    template_id * _POSITION_RANGE + _POSITION_OFFSET - offset
                )
    return postings


def _build_catalogue_entry(template: LicenseTemplate, idf: Mapping[str, float]) -> dict:
    words = _tokenize(template.text)
    weights = {word: idf[word] for word in words}
    total = sum(weights.values())
    return {
        "label": template.label,
        "text": template.text,
        "length": len(words),
        "slack": NOTICE_SLACK if template.key_phrases else 0,
        "keys": [
            f" {' '.join(_tokenize(phrase))} "
            for phrase in template.key_phrases or [template.text]
        ],
        "shares": [
            {"word": word, "share": weight / total} for word, weight in weights.items()
        ],
    }


def _find_candidate_positions(
    words: Column, postings: Mapping[str, list[int]]
) -> Column:
    """Return the votes shared by two or more words, sorted by template and position."""
    index = constant(postings, "map<string, array<bigint>>")

    def get_votes(word: Column, position: Column) -> Column:
        return when(
            word.isin(*postings), transform(index[word], lambda vote: vote + position)
        )

    sorted_votes = sort_array(flatten(drop_array_nulls(transform(words, get_votes))))
    return array_distinct(
        let(
            sorted_votes,
            lambda votes: F.filter(votes, lambda vote, i: vote == get(votes, i + 1)),
        )
    )


def _verify_match(words: Column, vote: Column, catalogue: Column) -> Column:
    """Return the match for a vote, or null if a key phrase is missing at that position."""
    template = catalogue[shiftright(vote, 32).cast("int")]
    start = (vote % _POSITION_RANGE - _POSITION_OFFSET).cast("int")
    region_start = greatest(start - template["slack"], lit(0))
    region_length = start + template["length"] + template["slack"] - region_start

    def score_region(region: Column) -> Column:
        region_text = concat(lit(" "), array_join(region, " "), lit(" "))
        matched_words = F.filter(
            template["shares"], lambda entry: array_contains(region, entry["word"])
        )
        coverage = aggregate(
            matched_words, lit(0.0), lambda acc, entry: acc + entry["share"]
        )
        match = struct(
            template["label"].alias("label"),
            template["text"].alias("template"),
            greatest(start, lit(0)).cast("long").alias("start"),
            F.round(coverage, 6).alias("coverage"),
            template["slack"].alias("slack"),
        )
        return when(
            forall(template["keys"], lambda phrase: region_text.contains(phrase)), match
        )

    return let(F.slice(words, region_start + 1, region_length), score_region)


def _deduplicate_matches(matches: Column) -> Column:
    """Keep the first of each run of nearby matches for the same template.

    Words inserted into a notice split its votes across nearby positions, producing duplicates.
    """

    def is_first(match: Column, i: Column) -> Column:
        previous = get(matches, i - 1)
        exceeds_slack = match["start"] - previous["start"] > match["slack"]
        return (i == 0) | (match["template"] != previous["template"]) | exceeds_slack

    return transform(
        F.filter(matches, is_first), lambda match: match.dropFields("slack")
    )
