"""Column roles and fixed domains of the gameplay event log."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

# Categorical event columns (distinct counts, top values, encoders).
CATEGORICAL = ("event_name", "name", "fqid", "room_fqid", "text_fqid")
# Numeric event columns (means, standard deviations, medians).
NUMERIC = (
    "elapsed_time",
    "level",
    "page",
    "room_coor_x",
    "room_coor_y",
    "screen_coor_x",
    "screen_coor_y",
    "hover_duration",
)
# Continuous columns that get bin counts: NUMERIC without level and page.
BINNED = ("elapsed_time", "room_coor_x", "room_coor_y", "screen_coor_x", "screen_coor_y", "hover_duration")
# Player settings, stored as 0/1 integers.
FLAGS = ("fullscreen", "hq", "music")

# The three level groups in play order; questions 1-3 close the first, 4-13 the second, 14-18 the third.
LEVEL_GROUPS = ("0-4", "5-12", "13-22")
QUESTION_CUTS = (3, 13)
QUESTIONS = tuple(range(1, 19))

# Event names that count as hovers.
HOVER_EVENTS = ("object_hover", "map_hover")

EVENT_KEY = ("session_id", "event_index")

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.LongType()),
        T.StructField("event_index", T.LongType()),
        T.StructField("elapsed_time", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("level", T.IntegerType()),
        T.StructField("page", T.DoubleType()),
        T.StructField("room_coor_x", T.DoubleType()),
        T.StructField("room_coor_y", T.DoubleType()),
        T.StructField("screen_coor_x", T.DoubleType()),
        T.StructField("screen_coor_y", T.DoubleType()),
        T.StructField("hover_duration", T.DoubleType()),
        T.StructField("text", T.StringType()),
        T.StructField("fqid", T.StringType()),
        T.StructField("room_fqid", T.StringType()),
        T.StructField("text_fqid", T.StringType()),
        T.StructField("fullscreen", T.IntegerType()),
        T.StructField("hq", T.IntegerType()),
        T.StructField("music", T.IntegerType()),
        T.StructField("level_group", T.StringType()),
    ]
)

RECEIVED_SCHEMA = T.StructType(EVENT_SCHEMA.fields + [T.StructField("received_at", T.TimestampType())])


@dataclass(frozen=True)
class ColumnRoles:
    """Which event columns play which role in a feature recipe."""

    categorical: tuple[str, ...] = CATEGORICAL
    numeric: tuple[str, ...] = NUMERIC
    binned: tuple[str, ...] = BINNED
    session: str = "session_id"
    segment: str = "level_group"
    order: str = "event_index"
    hover: str = "hover_duration"
    segments: tuple[str, ...] = field(default=LEVEL_GROUPS)


DEFAULT_ROLES = ColumnRoles()


def route_question(q: int, cuts: tuple[int, int] = QUESTION_CUTS) -> str:
    """Level group whose features predict question ``q``."""
    if q <= cuts[0]:
        return LEVEL_GROUPS[0]
    if q <= cuts[1]:
        return LEVEL_GROUPS[1]
    return LEVEL_GROUPS[2]
