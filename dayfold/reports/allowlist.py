"""Reports on the allowlist and the current temperatures table."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    max_by,
    translate,
    when,
)

from dayfold.functions.temperatures import ALARM_THRESHOLD, is_hot
from dayfold.operators.allowlist import listed_ids
from dayfold.operators.neighbours import with_nearest_non_null
from dayfold.operators.readings import BAD_TEMPERATURE, NO_ID, filter_valid_readings
from dayfold.operators.skew import lookup_join
from dayfold.storage import checkpoint_reliably


def build_allowlist_history(loads: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history: one row per id and run of consecutive loads, valid until a load omits the id."""
    load_times = checkpoint_reliably(loads.select("loaded_ms").distinct())
    next_load_times = with_nearest_non_null(
        load_times, [], ["loaded_ms"], after={"next_ms": col("loaded_ms")}
    )
    entries = lookup_join(
        loads.select("id", "loaded_ms").dropna(),
        next_load_times,
        ["loaded_ms"],
        "inner",
    ).distinct()

    # After deduplication each id has at most one row per load, which bounds the window partition size.
    id_window = Window.partitionBy("id").orderBy("loaded_ms")
    return (
        entries.withColumn(
            "is_return", lag("next_ms").over(id_window) != col("loaded_ms")
        )
        .withColumn("run", count_if("is_return").over(id_window))
        .groupBy("id", "run")
        .agg(
            F.min("loaded_ms").alias("valid_from_ms"),
            max_by("next_ms", "loaded_ms").alias("valid_to_ms"),
            count("*").alias("n_loads"),
        )
        .drop("run")
    )


def find_blocked_sensors(
    readings: DataFrame, allowlist: DataFrame, threshold: float = ALARM_THRESHOLD
) -> DataFrame:
    """Find sensors not on the allowlist, with their suppressed alarm counts and any match on normalized id."""
    sensor_stats = (
        filter_valid_readings(readings, NO_ID)
        .groupBy("id")
        .agg(
            count("*").alias("n_readings"),
            count_if(is_hot(col("temperature"), threshold)).alias("n_hot"),
            F.max("arrived_ms").alias("last_arrived_ms"),
        )
    )
    allowed_ids = listed_ids(allowlist)
    near_matches = allowed_ids.groupBy(_normalize_id(col("id")).alias("loose_id")).agg(
        F.min("id").alias("near_match")
    )
    return (
        sensor_stats.join(allowed_ids, "id", "left_anti")
        .withColumn("loose_id", _normalize_id(col("id")))
        .join(near_matches, "loose_id", "left")
        .drop("loose_id")
    )


def audit_temperatures(readings: DataFrame, temperatures: DataFrame) -> DataFrame:
    """Label each sensor's stored temperature ``missing``, ``current``, ``stale`` or ``silent`` (no valid readings)."""
    expected = (
        filter_valid_readings(readings, NO_ID, BAD_TEMPERATURE)
        .groupBy(col("id").alias("sensor"))
        .agg(max_by("temperature", "seq").alias("expected_temp"))
    )
    is_consistent = (count("temp") == count("*")) & (F.min("temp") == F.max("temp"))
    stored = (
        temperatures.filter(col("sensor").isNotNull())
        .groupBy("sensor")
        .agg(
            count("*").alias("n_stored"),
            when(is_consistent, F.min("temp")).alias("stored_temp"),
        )
    )
    status = (
        when(col("n_stored").isNull(), "missing")
        .when(col("expected_temp").isNull(), "silent")
        .when(col("stored_temp") == col("expected_temp"), "current")
        .otherwise("stale")
    )
    return expected.join(stored, "sensor", "full").select(
        "sensor",
        "expected_temp",
        coalesce("n_stored", lit(0)).alias("n_stored"),
        status.alias("status"),
    )


def _normalize_id(sensor_id: Column) -> Column:
    """Trim whitespace and lowercase ASCII letters to tolerate common manual entry errors."""
    return translate(btrim(sensor_id, lit(" \t\r\n")), ascii_uppercase, ascii_lowercase)
