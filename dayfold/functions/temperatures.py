"""Temperature predicates. They never return null, so negating one does not silently drop rows."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql.functions import isnan, when

# A reading strictly above this temperature is an alarm.
ALARM_THRESHOLD = 60.5

HOT = "hot"
NORMAL = "normal"


def is_finite(value: Column) -> Column:
    """Check that the value is not null, NaN or infinite. Spark sorts NaN above infinity."""
    return value.isNotNull() & (value > -math.inf) & (value < math.inf)


def is_hot(temperature: Column, threshold: float = ALARM_THRESHOLD) -> Column:
    """Check whether the temperature is strictly above the threshold; true for infinity, false for NaN and null."""
    return temperature.isNotNull() & (temperature > threshold) & ~isnan(temperature)


def classify_temperature(
    temperature: Column, threshold: float = ALARM_THRESHOLD
) -> Column:
    """Classify every reading as either ``hot`` or ``normal``."""
    return when(is_hot(temperature, threshold), HOT).otherwise(NORMAL)
