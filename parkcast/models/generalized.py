"""Unpenalised Poisson and logistic regression on a few weather features."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal, Self

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, col, count, exp, lit

from parkcast.session import checkpoint

type Family = Literal["poisson", "binomial"]


@dataclass(frozen=True)
class GeneralizedModel:
    """A fitted GLM. With no training rows, `intercept` is None and predictions are null."""

    family: Family
    intercept: float | None
    slopes: Mapping[str, float]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str], label: str, family: Family
    ) -> Self:
        """Fit by maximum likelihood, skipping rows with a null feature or label.

        Rows with identical features are aggregated into one weighted row. This preserves the
        likelihood, and each solver iteration then scales with the number of distinct weather
        conditions rather than the number of games.
        """
        weighted_df = checkpoint(
            df.dropna(subset=[*features, label])
            .groupBy(*features)
            .agg(
                avg(col(label).cast("double")).alias("label"),
                count("*").alias("weight"),
            )
            .select(
                array_to_vector(array(*features)).alias("features"), "label", "weight"
            )
        )
        if weighted_df.isEmpty():
            return cls(family, None, {})
        model = GeneralizedLinearRegression(family=family, weightCol="weight").fit(
            weighted_df
        )
        slopes = model.coefficients.toArray().tolist()
        return cls(family, model.intercept, dict(zip(features, slopes)))

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a model from the output of `to_table`."""
        params = table.first().asDict()
        return cls(params.pop("family"), params.pop("intercept"), params)

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return a single-row DataFrame with the family, intercept and each feature's slope."""
        coefficients = {"intercept": self.intercept, **self.slopes}
        return spark.range(0, 1, 1, 1).select(
            lit(self.family).alias("family"),
            *(
                lit(value).cast("double").alias(name)
                for name, value in coefficients.items()
            ),
        )

    def prediction(self) -> Column:
        """Return the expected count or probability, computed from the feature columns."""
        terms = (col(name) * slope for name, slope in self.slopes.items())
        linear = sum(terms, lit(self.intercept).cast("double"))
        return exp(linear) if self.family == "poisson" else 1 / (1 + exp(-linear))
