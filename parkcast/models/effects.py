"""Ridge regression for the additive effects of categorical factors, such as parks and teams.

A label is modelled as its overall mean plus one effect for the row's level of each factor. The
model is a table of `factor`, `level` and `effect`, with the mean stored as a separate factor.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    expr,
    inline,
    lit,
    struct,
    zeroifnull,
)

from parkcast.errors import ConvergenceError
from parkcast.session import checkpoint

MEAN = "mean"
MAX_ITERATIONS = 1000
PAIRS_PER_TASK = 1_000_000


def fit(
    df: DataFrame,
    factors: Sequence[str],
    label: str,
    penalty: float,
    precision: float = 1e-10,
) -> DataFrame:
    """Fit the effects that minimise the squared errors plus `penalty` times the squared effects.

    The solver stops when the squared gradient falls to `precision` times its initial value, and
    raises `ConvergenceError` if it never does. Individual effects need a much tighter tolerance
    than predictions, because correlated factors can compensate for each other.
    """
    terms = array(*(concat(lit(f"{name}="), _factor_level(name)) for name in factors))
    groups = checkpoint(
        df.groupBy(*factors)
        .agg(avg(label).alias("label"), count(label).cast("double").alias("weight"))
        .filter("weight > 0")
        .select(terms.alias("terms"), "label", "weight")
    )
    mean = groups.selectExpr("sum(label * weight) / sum(weight)").first()[0]
    mean_cols = lit(f"{MEAN}=").alias("term"), lit(mean).cast("double").alias("effect")
    model = groups.sparkSession.range(0, 1, 1, 1).select(*mean_cols).dropna()
    if mean is not None:
        centred = groups.withColumn("label", col("label") - mean)
        pairs = _term_pairs(groups).persist()
        try:
            model = model.union(
                _solve_conjugate_gradient(centred, pairs, float(penalty), precision)
            )
        finally:
            pairs.unpersist()
    return model.selectExpr(
        "split(term, '=', 2)[0] AS factor", "split(term, '=', 2)[1] AS level", "effect"
    )


def get_effect(model: DataFrame, factor: str, level: object = "") -> Column:
    """Return a factor level's effect as a scalar subquery, or null if it is not in the model."""
    is_match = (col("factor") == factor) & (col("level") == str(level))
    return model.filter(is_match).agg(F.max("effect")).scalar()


def with_prediction(
    df: DataFrame, model: DataFrame, factors: Sequence[str], name: str
) -> DataFrame:
    """Add column `name` with the overall mean plus the effects of `factors`.

    Input rows must be distinct. Unseen levels contribute zero.
    """
    terms = (
        struct(lit(factor).alias("factor"), _factor_level(factor).alias("level"))
        for factor in factors
    )
    return (
        df.select("*", inline(array(*terms)))
        .join(model, ["factor", "level"], "left")
        .groupBy(*df.columns)
        .agg(F.sum("effect").alias(name))
        .withColumn(name, get_effect(model, MEAN) + zeroifnull(name))
    )


def _solve_conjugate_gradient(
    groups: DataFrame, pairs: DataFrame, penalty: float, precision: float
) -> DataFrame:
    """Solve by preconditioned conjugate gradient, collecting only four sums per iteration.

    The joins use shuffle hash hints. Without them, Spark would broadcast the state, which has one
    row per term, sending it through the driver twice per iteration.
    """
    state = checkpoint(
        _explode_terms(groups)
        .groupBy("term")
        .agg(
            expr("sum(label * weight) AS residual"),
            (F.sum("weight") + penalty).alias("scale"),
        )
        .selectExpr("*", "0D AS effect", "residual / scale AS direction")
    )
    tolerance = None
    for _ in range(MAX_ITERATIONS):
        directions = state.selectExpr("term AS other", "direction")
        matrix_vector_product = (
            pairs.join(directions.hint("shuffle_hash"), "other")
            .groupBy("term")
            .agg(expr("sum(direction * weight) AS pull"))
        )
        observation = Observation()
        state = checkpoint(
            state.join(matrix_vector_product.hint("shuffle_hash"), "term")
            .withColumn("pull", col("pull") + penalty * col("direction"))
            .observe(
                observation,
                expr("sum(residual * residual / scale)").alias("error"),
                expr("sum(direction * pull)").alias("curvature"),
                expr("sum(residual * pull / scale)").alias("overlap"),
                expr("sum(pull * pull / scale)").alias("strength"),
            )
        )
        metrics = observation.get
        tolerance = tolerance or metrics["error"] * precision
        step = metrics["error"] and metrics["error"] / metrics["curvature"]
        new_error = (
            metrics["error"]
            - 2 * step * metrics["overlap"]
            + step**2 * metrics["strength"]
        )
        state = state.withColumns(
            {
                "effect": col("effect") + step * col("direction"),
                "residual": col("residual") - step * col("pull"),
            }
        ).drop("pull")
        if new_error <= tolerance:
            return state.select("term", "effect")
        momentum = new_error / metrics["error"] * col("direction")
        state = state.withColumn("direction", col("residual") / col("scale") + momentum)
    raise ConvergenceError(f"The effects did not settle in {MAX_ITERATIONS} steps")


def _term_pairs(groups: DataFrame) -> DataFrame:
    """Compute the co-occurrence `weight` of each (`term`, `other`) pair, including self-pairs.

    Even a level shared by most rows has just one pair per term, however many groups contain it.
    The pairs are partitioned by the join key `other`, so once cached they are not reshuffled on
    each iteration.
    """
    pairs = checkpoint(
        _explode_terms(groups)
        .select("term", explode("terms").alias("other"), "weight")
        .groupBy("term", "other")
        .agg(F.sum("weight").alias("weight"))
    )
    parallelism = groups.sparkSession.sparkContext.defaultParallelism
    return pairs.repartition(max(parallelism, pairs.count() // PAIRS_PER_TASK), "other")


def _explode_terms(groups: DataFrame) -> DataFrame:
    return groups.withColumn("term", explode("terms"))


def _factor_level(factor: str) -> Column:
    return coalesce(col(factor).cast("string"), lit("unknown"))
