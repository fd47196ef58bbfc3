"""Parse line scores: one digit per inning, '(12)' for 10+ runs, 'x' for an unplayed half-inning."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    lit,
    regexp_extract_all,
    transform,
    when,
    zeroifnull,
)

_INNING = r"[0-9x]|\([0-9]+\)"


def is_valid_line_score(line_score: Column) -> Column:
    """Check whether the string consists entirely of one or more inning scores."""
    return line_score.rlike(rf"^(?:{_INNING})++\z")


def parse_inning_runs(line_score: Column) -> Column:
    """Return an array of runs per inning (null for 'x'), or null for a malformed line score."""
    innings = regexp_extract_all(line_score, lit(r"(?<=\()[0-9]+|[0-9x]"), 0)
    runs = transform(innings, lambda inning: when(inning != "x", inning.cast("double")))
    return when(is_valid_line_score(line_score), runs)


def line_total(line_score: Column) -> Column:
    """Sum the runs in a well-formed line score."""
    return aggregate(
        parse_inning_runs(line_score),
        lit(0.0),
        lambda acc, runs: acc + zeroifnull(runs),
    )
