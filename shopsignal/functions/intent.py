"""Purchase intent scoring for events.

Weights are summed as integer *points* (60 points per unit of score). Integer sums are exact and
order-independent, so equal scores tie regardless of how the rows are partitioned.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

POINTS_PER_UNIT = 60

# Weight of each known event type. Views get one additional unit per minute of duration.
INTENT_WEIGHTS = {"view": 1, "click": 2, "search": 3, "wishlist": 4, "add_to_cart": 5}
UNKNOWN_TYPE_WEIGHT = 1


def is_event_type(*event_types: str) -> Column:
    """Check whether the row's ``event_type`` exactly matches one of ``event_types``."""
    return col("event_type").isin(*event_types)


def intent_points(
    event_type: Column | None = None, duration_seconds: Column | None = None
) -> Column:
    """Return an event's weight in points, or null for a view without a duration.

    The arguments default to the columns of the same names.
    """
    type_col = col("event_type") if event_type is None else event_type
    seconds = col("duration_seconds") if duration_seconds is None else duration_seconds
    points = when(
        type_col == "view",
        INTENT_WEIGHTS["view"] * POINTS_PER_UNIT + seconds.cast("long"),
    )
    for name, weight in INTENT_WEIGHTS.items():
        if name != "view":
            points = points.when(type_col == name, weight * POINTS_PER_UNIT)
    return points.otherwise(UNKNOWN_TYPE_WEIGHT * POINTS_PER_UNIT)


def points_to_score(points: Column) -> Column:
    """Convert points to score units."""
    return points / POINTS_PER_UNIT


def intent_score(
    event_type: Column | None = None, duration_seconds: Column | None = None
) -> Column:
    """Return an event's weight in score units."""
    return points_to_score(intent_points(event_type, duration_seconds))


def total_intent() -> Column:
    """Aggregate a group's events into an exact total score, or null if all weights are null."""
    return points_to_score(F.sum(intent_points()))
