"""Cluster daily temperature and wind across all parks into weather regimes using k-means."""

from collections.abc import Mapping, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    cos,
    count,
    floor,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    struct,
    var_pop,
)

from parkcast.errors import ConvergenceError
from parkcast.operators.weather import CONDITION_COLUMNS, PARK_DAY_KEY
from parkcast.session import checkpoint

FEATURE_COLUMNS = ["temp_f", "east_mph", "north_mph"]
MAX_PASSES = 200
# Grid resolution for the initial fit, in cells per standard deviation.
_CELLS_PER_SPREAD = 12
# Clustering has converged once this fraction of days is nearest to the assigned regime's mean.
_CONVERGENCE_THRESHOLD = 0.98
# Smaller distances are floating-point error from summing equal values.
_DISTANCE_TOLERANCE = 1e-6

type Point = Sequence[float]


def assign(days: DataFrame, num_regimes: int = 8, seed: int = 7) -> DataFrame:
    """Return days that have complete weather data, with their `FEATURE_COLUMNS` and `regime`.

    Regimes are numbered from 1 in order of increasing temperature.
    """
    speed = col("wind_mph")
    angle = radians(pmod("bearing", 360))
    wind = {"east_mph": speed * sin(angle), "north_mph": speed * cos(angle)}
    points = checkpoint(
        days.select(*PARK_DAY_KEY, *CONDITION_COLUMNS).dropna().withColumns(wind)
    )
    stddev = points.agg(sqrt(sum(map(var_pop, FEATURE_COLUMNS)))).first()[0]
    if stddev is None or stddev < _DISTANCE_TOLERANCE:
        return points.withColumn("regime", lit(1))

    # Refine on the full dataset until no cluster is empty and few days would be reassigned.
    # Starting from the grid fit, this normally converges on the first iteration.
    centres = dict(
        enumerate(_fit_on_grid(points, stddev / _CELLS_PER_SPREAD, num_regimes, seed))
    )
    for _ in range(MAX_PASSES):
        cluster_id = _nearest_centre(centres)["label"]
        clusters = summarize_regimes(points.withColumn("regime", cluster_id)).collect()
        means = {
            row.regime: [row[name] for name in FEATURE_COLUMNS] for row in clusters
        }
        if len(means) < num_regimes and (
            outlier := _find_farthest_point(points, means)
        ):
            means[max(means) + 1] = outlier
        elif (
            _fraction_matching(points, cluster_id == _nearest_centre(means)["label"])
            >= _CONVERGENCE_THRESHOLD
        ):
            ids_by_temp = lit(sorted(means, key=means.get))
            return points.withColumn(
                "regime", array_position(ids_by_temp, cluster_id).cast("int")
            )
        centres = means
    raise ConvergenceError(f"The regimes did not settle in {MAX_PASSES} passes")


def summarize_regimes(assignments: DataFrame) -> DataFrame:
    """Return each regime's centroid and day count."""
    means = (avg(name).alias(name) for name in FEATURE_COLUMNS)
    return assignments.groupBy("regime").agg(*means, count("*").alias("days"))


def _fit_on_grid(
    points: DataFrame, cell_size: float, num_regimes: int, seed: int
) -> list[Point]:
    """Fit k-means on points binned into weighted grid cells and return the cluster centres.

    Binning keeps the k-means input from growing with the number of days.
    """
    cells = points.groupBy(
        *(floor(col(name) / cell_size) for name in FEATURE_COLUMNS)
    ).agg(
        array_to_vector(array(*map(avg, FEATURE_COLUMNS))).alias("features"),
        count("*").alias("days"),
    )
    cells = checkpoint(cells.select("features", "days"))
    kmeans = KMeans(
        k=num_regimes, weightCol="days", seed=seed, maxIter=100, tol=cell_size / 8
    )
    return [centre.tolist() for centre in kmeans.fit(cells).clusterCenters()]


def _nearest_centre(centres: Mapping[int, Point]) -> Column:
    """Return a struct with the `squared` distance to the nearest centre and its `label`."""

    def build_candidate(label: int, centre: Point) -> Column:
        squared_dist = sum(
            F.pow(col(name) - value, 2) for name, value in zip(FEATURE_COLUMNS, centre)
        )
        return struct(squared_dist.alias("squared"), lit(label).alias("label"))

    return array_min(array(*(build_candidate(*item) for item in centres.items())))


def _find_farthest_point(
    points: DataFrame, centres: Mapping[int, Point]
) -> Point | None:
    """Return the farthest point to reseed an empty cluster, or None if every point is a centre."""
    squared_dist = _nearest_centre(centres)["squared"]
    candidates = points.filter(squared_dist > _DISTANCE_TOLERANCE**2)
    return (
        candidates.orderBy(squared_dist.desc(), *FEATURE_COLUMNS)
        .select(FEATURE_COLUMNS)
        .first()
    )


def _fraction_matching(df: DataFrame, condition: Column) -> float:
    return df.agg(avg(condition.cast("int"))).first()[0]
