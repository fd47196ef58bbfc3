"""Unrounded metric/US unit conversions. The order of operations affects how ties later round."""

from pyspark.sql import Column

MILES_PER_KILOMETRE = 0.621371


def fahrenheit(celsius: Column) -> Column:
    """Convert Celsius to Fahrenheit."""
    return celsius * 9 / 5 + 32


def mph(kmh: Column) -> Column:
    """Convert kilometres per hour to miles per hour."""
    return kmh * MILES_PER_KILOMETRE


def celsius_at(degrees_fahrenheit: float) -> float:
    """Convert a Fahrenheit threshold for comparison with a Celsius column."""
    return (degrees_fahrenheit - 32) * 5 / 9


def kmh_at(miles_per_hour: float) -> float:
    """Convert an mph threshold for comparison with a km/h column."""
    return miles_per_hour / MILES_PER_KILOMETRE


def mm_to_inches(millimetres: Column) -> Column:
    """Convert millimetres (used for rainfall) to inches."""
    return millimetres / 25.4


def cm_to_inches(centimetres: Column) -> Column:
    """Convert centimetres (used for snowfall) to inches."""
    return centimetres / 2.54
