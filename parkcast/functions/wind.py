"""Wind directions and speeds. A bearing is where the wind comes from, clockwise from north."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    cos,
    floor,
    get,
    least,
    lit,
    nullifzero,
    pmod,
    radians,
    regexp_extract,
    regexp_extract_all,
    rint,
    size,
    translate,
    try_divide,
)

from parkcast.functions.rounding import whole

# Compass points, clockwise from north.
COMPASS_16 = "N NNE NE ENE E ESE SE SSE S SSW SW WSW W WNW NW NNW".split()
COMPASS_8 = COMPASS_16[::2]

# Field-relative wind label for each of the 16 points, assuming center field is north-northeast.
FIELD_LABELS = (
    "In from Left Center Field",
    "In from Center",
    "In from Right-Center Field",
    "In from Right Field",
    "In from Right Field",
    "Cross from Right Field Corner",
    "Out to Left Field",
    "Out to Left Field",
    "Out to Left Center Field",
    "Out to Dead Center Field",
    "Out to Right Center Field",
    "Out to Right Field",
    "Out to Right Field",
    "Cross from Left Field Corner",
    "In from Left Field",
    "In from Left Field",
)
OUT_TO_CENTER_BEARING = 202.5


def sector(bearing: Column, n_sectors: int) -> Column:
    """Bucket a bearing into one of `n_sectors` equal sectors. Sector 0 is centred on north."""
    width = 360 / n_sectors
    return (floor((pmod(bearing, 360) + width / 2) / width) % n_sectors).cast("int")


def sector_label(bearing: Column, labels: Sequence[str]) -> Column:
    """Return the label of the bearing's sector. Boundaries belong to the next sector clockwise."""
    return get(lit(list(labels)), sector(bearing, len(labels)))


def compass_sector(bearing: Column) -> Column:
    """Return the nearest of the eight compass points."""
    return sector_label(bearing, COMPASS_8)


def field_sector(bearing: Column, labels: Sequence[str] = FIELD_LABELS) -> Column:
    """Return the field-relative wind direction, such as 'Out to Left Field'."""
    return sector_label(bearing, labels)


def field_flow(bearing: Column, labels: Sequence[str] = FIELD_LABELS) -> Column:
    """Classify the wind as 'in', 'out' or 'cross' using the first word of its field label."""
    return sector_label(bearing, [label.split()[0].lower() for label in labels])


def observed_cardinal(bearing: Column) -> Column:
    """Map a station bearing to a compass point: ties to N, E, S or W, and null to 'Variable'."""
    index = pmod(rint(bearing / 45), 8).cast("int")
    return coalesce(get(lit(COMPASS_8), index), lit("Variable"))


def cardinal_degrees(text: Column) -> Column:
    """Convert a compass point such as ' ssw' to integer degrees, or null if unrecognized."""
    compass_point = translate(
        regexp_extract(text, r"(?U)^\s*(\S+)\s*\z", 1), "nesw", "NESW"
    )
    return whole(
        (nullifzero(array_position(lit(COMPASS_16), compass_point)) - 1) * 22.5
    )


def speed_from_text(text: Column) -> Column:
    """Return the rounded mean of all digit sequences: 8 for '5 to 10 mph', null for 'Calm'."""
    numbers = regexp_extract_all(text, lit("[0-9]+"), 0).cast("array<double>")
    total = aggregate(numbers, lit(0.0), lambda acc, x: acc + x)
    return whole(try_divide(total, size(numbers)))


def bearing_gap(first: Column, second: Column) -> Column:
    """Return the shortest angular distance between two bearings in the range 0 to 360."""
    diff = F.abs(first - second)
    return least(diff, 360 - diff)


def wind_component(speed: Column, bearing: Column, axis: float) -> Column:
    """Return the wind component from bearing `axis`, negative if the wind blows towards it."""
    return speed * cos(radians(bearing - axis))
