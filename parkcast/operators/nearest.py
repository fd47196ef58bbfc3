"""Exact k-nearest-neighbour weather search, using branch and bound over a hierarchical grid.

Distance is Euclidean, with each measure normalised by its tolerance. Days are bucketed into cells,
each split four ways per axis at the next level. At every level, a forecast query prunes the cells
that cannot contain one of its nearest neighbours. It is therefore compared with only a few
candidate days, even when the forecast is far from all recorded weather.

Queries, cells and days all grow with the input, and Spark severely underestimates their sizes.
Sort-merge joins are forced so that none of them is collected to the driver for a broadcast.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    rint,
    sqrt,
    struct,
    when,
)

from parkcast.functions.wind import bearing_gap
from parkcast.operators.groups import evenly, join_aggregated, top_n_per_key
from parkcast.operators.similarity import is_complete
from parkcast.operators.tolerance import DEFAULT_TOLERANCE, FORECAST_COLUMNS, Tolerance
from parkcast.operators.weather import CONDITION_COLUMNS
from parkcast.session import checkpoint

# Axes are in tenths of a degree, tenths of a mph and degrees of bearing, so distances are exact.
# Each maps to its top-level (cell width, cell count). The outermost cells are unbounded.
_AXES = {"_heat": (200, 6), "_wind": (200, 2), "_turn": (90, 4)}
_BITS_PER_AXIS = 20
_BITS_PER_LEVEL = 2
QUESTIONS_PER_BATCH = 64


def choose_grid_depth(days: int, limit: int) -> int:
    """Return the grid depth that splits `days` rows into leaf cells of a few times `limit` rows."""
    branching_factor = 2 ** (_BITS_PER_LEVEL * len(_AXES))
    return math.ceil(math.log(max(days / limit, 2), branching_factor))


def nearest(
    targets: DataFrame,
    days: DataFrame,
    keys: Sequence[str],
    tie_breakers: Sequence[Column | str],
    limit: int = 10,
    levels: int = 2,
    unit: Tolerance = DEFAULT_TOLERANCE,
) -> DataFrame:
    """Join each complete target to its `limit` nearest neighbours in `days` with the same `keys`.

    Adds `position` and `distance`; `tie_breakers` orders equidistant rows. `levels` affects only
    performance.
    """
    query_key = [*keys, *FORECAST_COLUMNS]
    coordinates = [
        rint(col("temp_f") * 10),
        rint(col("wind_mph") * 10),
        pmod("bearing", 360),
    ]
    # Rows with identical weather tie on distance, so only the first `limit` can ever be selected.
    points = top_n_per_key(
        days.dropna(subset=CONDITION_COLUMNS),
        [*keys, *CONDITION_COLUMNS],
        tie_breakers,
        limit,
    )
    points = points.drop("position").withColumns(dict(zip(_AXES, coordinates)))
    points = checkpoint(points.withColumn("_cell", _leaf_cell_id(levels)))

    # Batch neighbouring queries together, since they share most of their candidate cells.
    partition_key = keys or FORECAST_COLUMNS[:1]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_key).orderBy(*FORECAST_COLUMNS)
    )
    batch_key = [*partition_key, "_batch"]
    batched_query_key = [*query_key, "_batch"]
    queries = targets.filter(is_complete()).select(query_key).distinct()
    queries = queries.withColumns(
        {"_batch": ceil(row_number / QUESTIONS_PER_BATCH), "_bound": lit(math.inf)}
    )

    boxes = _boxes(points, keys, levels - 1)
    candidate_cells = _prune_boxes(
        _join_bounding_boxes(queries, boxes, keys, batch_key),
        batched_query_key,
        limit,
        unit,
    )
    for levels_up in reversed(range(levels - 1)):
        parent_key = [*keys, "_open"]
        points_with_parent = points.withColumn(
            "_open", _ancestor_cell_id(col("_cell"), levels_up + 1)
        )
        if levels_up == 0:
            # Partial aggregation barely shrinks leaf cells, so use one shuffle for boxes and arrays.
            points_with_parent = points_with_parent.repartition(*parent_key)
        child_boxes = _join_bounding_boxes(
            candidate_cells,
            _boxes(points_with_parent, parent_key, levels_up),
            parent_key,
            batch_key,
        )
        candidate_cells = _prune_boxes(child_boxes, batched_query_key, limit, unit)

    squared_distance = _squared_distance(
        _axis_deltas([col(axis) for axis in _AXES]), unit
    )
    candidates = (
        evenly(candidate_cells, ["_open", *keys])
        .join(
            points.withColumnRenamed("_cell", "_open").hint("merge"), [*keys, "_open"]
        )
        .withColumn("_squared", squared_distance)
        .filter("_squared <= _bound")
    )
    neighbours = top_n_per_key(
        candidates, query_key, ["_squared", *tie_breakers], limit
    )
    neighbours = neighbours.withColumn(
        "distance", sqrt("_squared") / math.lcm(*_axis_scales(unit))
    )
    neighbours = neighbours.drop("_batch", "_open", "_bound", "_squared", *_AXES)
    return join_aggregated(targets, neighbours.hint("merge"), query_key)


def _join_bounding_boxes(
    queries: DataFrame,
    boxes: DataFrame,
    parent_key: Sequence[str],
    batch_key: Sequence[str],
) -> DataFrame:
    """Join each query to every bounding box with the same `parent_key`.

    A parent has at most 64 boxes. They are shuffled as one array per batch of queries, and are
    exploded into query-box pairs only in the task that prunes them.
    """
    box_array = collect_list(struct(*boxes.drop(*parent_key).columns)).alias("_boxes")
    boxes_by_parent = boxes.groupBy(*parent_key).agg(box_array)
    group_key = list(dict.fromkeys([*batch_key, *parent_key]))
    query_array = collect_list(struct(*queries.drop(*group_key).columns)).alias(
        "_asked"
    )
    batches = queries.groupBy(*group_key).agg(query_array)
    if parent_key:
        joined = join_aggregated(batches, boxes_by_parent.hint("merge"), parent_key)
    else:
        joined = batches.withColumn("_boxes", boxes_by_parent.scalar())
    joined = evenly(joined, batch_key).select(*batch_key, "_asked", inline("_boxes"))
    return joined.select("*", inline("_asked")).drop("_asked")


def _prune_boxes(
    boxes: DataFrame, query_key: Sequence[str], limit: int, unit: Tolerance
) -> DataFrame:
    """Prune boxes entirely beyond `_bound`, a squared distance guaranteed to cover `limit` days.

    The parent level's bound filters boxes before they are sorted to compute a tighter bound.
    """
    deltas = _axis_deltas([col(f"{axis}_middle") for axis in _AXES])
    axis_ranges = list(zip(deltas, (col(f"{axis}_reach") for axis in _AXES)))
    min_squared_distance = _squared_distance(
        [greatest(delta - half_width, lit(0)) for delta, half_width in axis_ranges],
        unit,
    )
    max_squared_distance = _squared_distance(
        [delta + half_width for delta, half_width in axis_ranges], unit
    )
    query_window = Window.partitionBy(*query_key)
    has_enough_days = F.sum("_days").over(query_window.orderBy("_far")) >= limit
    return (
        boxes.withColumns({"_near": min_squared_distance, "_far": max_squared_distance})
        .filter("_near <= _bound")
        .withColumn("_bound", when(has_enough_days, col("_far")).otherwise(math.inf))
        .withColumn("_bound", F.min("_bound").over(query_window))
        .filter("_near <= _bound")
        .select(*query_key, col("_cell").alias("_open"), "_bound")
    )


def _boxes(points: DataFrame, keys: Sequence[str], levels_up: int) -> DataFrame:
    """Compute the day count and minimum bounding box of each cell `levels_up` above the leaves."""
    extents = []
    for axis in _AXES:
        low, high = F.min(axis), F.max(axis)
        extents += [
            ((low + high) / 2).alias(f"{axis}_middle"),
            ((high - low) / 2).alias(f"{axis}_reach"),
        ]
    cell_id = _ancestor_cell_id(col("_cell"), levels_up).alias("_cell")
    return points.groupBy(*keys, cell_id).agg(F.count("*").alias("_days"), *extents)


def _axis_deltas(point: Sequence[Column]) -> list[Column]:
    temperature, speed, bearing = point
    target_temperature, target_speed, target_bearing = map(col, FORECAST_COLUMNS)
    return [
        F.abs(temperature - target_temperature * 10.0),
        F.abs(speed - target_speed * 10.0),
        bearing_gap(bearing, target_bearing),
    ]


def _axis_scales(unit: Tolerance) -> tuple[int, int, int]:
    return unit.temperature * 10, unit.speed * 10, unit.bearing


def _squared_distance(deltas: Sequence[Column], unit: Tolerance) -> Column:
    """Return squared distance, scaled to integers by the axis scales' LCM so that ties are exact."""
    scales = _axis_scales(unit)
    temperature, speed, bearing = (
        delta * (math.lcm(*scales) / scale) for delta, scale in zip(deltas, scales)
    )
    return temperature * temperature + speed * speed + bearing * bearing


def _leaf_cell_id(levels: int) -> Column:
    """Return the leaf cell id, with the cell's index on each axis bit-packed into one bigint."""
    subdivisions = 2 ** (_BITS_PER_LEVEL * (levels - 1))
    cell_id = lit(0).cast("bigint")
    for axis, (width, count) in _AXES.items():
        index = greatest(col(axis) * subdivisions / width, lit(0))
        cell_id = cell_id * 2**_BITS_PER_AXIS + floor(
            least(index, lit(count * subdivisions - 1))
        )
    return cell_id


def _ancestor_cell_id(cell_id: Column, levels_up: int) -> Column:
    """Return the id of the ancestor `levels_up` levels above, which is its first leaf cell's id."""
    axis_mask = 2**_BITS_PER_AXIS - 2 ** (_BITS_PER_LEVEL * levels_up)
    return cell_id.bitwiseAND(
        sum(
            axis_mask << _BITS_PER_AXIS * axis_index for axis_index in range(len(_AXES))
        )
    )
