"""Ordinary least squares for any number of groups at once.

A single aggregation computes each group's means and covariances. The normal equations are then
solved with column expressions, so no task has to hold all of a group's rows.
"""

from collections.abc import Mapping, Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, covar_pop, sqrt, when

from parkcast.operators.columns import all_not_null

# A feature is collinear if the variance left unexplained by the other features is below this
# fraction of its mean square.
_COLLINEARITY_TOLERANCE = 1e-12


def fit(
    df: DataFrame, keys: Sequence[str], features: Mapping[str, str], label: str
) -> DataFrame:
    """Fit a regression per key, returning `cases`, `intercept`, `rmse` and the coefficients.

    `features` maps each coefficient's name to its column. Rows with a null in any variable are
    skipped, and `cases` counts the rest. If there is no unique solution, all results except
    `cases` are null.
    """
    columns = [*features.values(), label]
    n_features = len(features)
    is_complete = all_not_null(columns)
    values = [when(is_complete, col(name)) for name in columns]
    moments = df.groupBy(*keys).agg(
        count_if(is_complete).alias("cases"),
        *(avg(value).alias(f"mean_{i}") for i, value in enumerate(values)),
        *(
            avg(value * value).alias(f"size_{i}")
            for i, value in enumerate(values[:n_features])
        ),
        *(
            covar_pop(values[i], values[j]).alias(_covariance_column_name(i, j))
            for i, j in _pairs(0, n_features)
        ),
    )

    # Gaussian elimination leaves the label's residual variance in the bottom-right entry. A
    # collinear feature produces a null pivot, which propagates through the remaining steps.
    for step in range(n_features):
        tolerance = _COLLINEARITY_TOLERANCE * (1 + col(f"size_{step}"))
        pivot = when(_cell(step, step) > tolerance, _cell(step, step))
        submatrix = {
            _covariance_column_name(i, j): _cell(i, j)
            - _cell(step, i) * _cell(step, j) / pivot
            for i, j in _pairs(step + 1, n_features)
        }
        moments = moments.withColumns(
            {_covariance_column_name(step, step): pivot, **submatrix}
        )

    coef_names = list(features)
    for step in reversed(range(n_features)):
        explained = sum(
            _cell(step, j) * col(coef_names[j]) for j in range(step + 1, n_features)
        )
        slope = (_cell(step, n_features) - explained) / _cell(step, step)
        moments = moments.withColumn(coef_names[step], slope)

    mean_contribution = sum(
        col(name) * col(f"mean_{i}") for i, name in enumerate(coef_names)
    )
    return moments.select(
        *keys,
        "cases",
        (col(f"mean_{n_features}") - mean_contribution).alias("intercept"),
        *coef_names,
        sqrt(F.abs(_cell(n_features, n_features))).alias("rmse"),
    )


def _pairs(first: int, last: int):
    return combinations_with_replacement(range(first, last + 1), 2)


def _covariance_column_name(i: int, j: int) -> str:
    return f"covariance_{i}_{j}"


def _cell(i: int, j: int) -> Column:
    return col(_covariance_column_name(i, j))
