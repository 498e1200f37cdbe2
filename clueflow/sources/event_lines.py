"""Uploaded CSV event files, one row per physical line, parsed by each file's own header.

Everything is a DataFrame expression: fields are split with one regular expression (quoted fields
may hold commas and doubled quotes), bound to the header's names through a map, validated, cast,
and deduplicated per event key with a partial aggregate. Bad lines go to a quarantine with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clueflow.schema import EVENT_SCHEMA

# One CSV field preceded by its comma (a comma is prepended to the line): a quoted field with
# doubled inner quotes, or an unquoted field without commas or quotes.
FIELD = r',("(?:[^"]++|"")*+"|[^,"]*+)'
WHOLE_LINE = r'^(?:,(?:"(?:[^"]++|"")*+"|[^,"]*+))*+$'
INTEGER = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

INTEGER_COLUMNS = ("session_id", "event_index", "elapsed_time", "level", "fullscreen", "hq", "music")
DECIMAL_COLUMNS = ("page", "room_coor_x", "room_coor_y", "screen_coor_x", "screen_coor_y", "hover_duration")


def _strip(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def split_fields(line: Column) -> Column:
    """The line's fields as an array of strings; quotes removed, doubled quotes made single, and
    empty fields null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), 1)

    def unquote(f):
        quoted = f.startswith('"') & f.endswith('"') & (F.length(f) >= 2)
        inner = F.regexp_replace(F.substring(f, 2, 1 << 30), '"$', "")
        value = F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)
        return F.when(f == "", F.lit(None).cast("string")).otherwise(value)

    return F.transform(raw, unquote)


def parse_event_lines(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(events, quarantine) from raw lines (file_name, line_no, line).

    Each data line is bound to its own file's header, so files with reordered columns parse alike.
    A line is valid when its fields match the header in number and well-formed quoting, keys are
    present and the number columns parse; valid copies of one (session_id, event_index) collapse to
    the one with the greatest (file_name, line_no).
    """
    lines = raw.select("file_name", "line_no", _strip(F.col("line")).alias("line"))
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(F.col("line")), lambda h: F.trim(h)).alias("header")
    )
    data = lines.where(F.col("line_no") > 1)
    # One header row per file; the adaptive planner broadcasts it when small and splits skew otherwise.
    bound = data.join(headers, on="file_name", how="left").withColumn("fields", split_fields(F.col("line")))
    well_quoted = F.concat(F.lit(","), F.col("line")).rlike(WHOLE_LINE)
    same_width = F.size("fields") == F.size("header")
    usable_header = F.forall("header", lambda h: h.isNotNull()) & (
        F.size(F.array_distinct("header")) == F.size("header")
    )
    record = F.when(same_width & usable_header, F.map_from_arrays(F.col("header"), F.col("fields")))
    # A generator boundary evaluates the split and the record once per line; without it the
    # optimizer may inline them into each of the ~40 expressions that read them.
    bound = bound.select(
        F.inline(
            F.array(
                F.struct(
                    "file_name", "line_no", "line", "header", "fields",
                    same_width.alias("same_width"), usable_header.alias("usable_header"),
                    well_quoted.alias("well_quoted"), record.alias("rec"),
                )
            )
        )
    )
    same_width, usable_header, well_quoted = F.col("same_width"), F.col("usable_header"), F.col("well_quoted")

    def field(name: str) -> Column:
        return F.try_element_at(F.col("rec"), F.lit(name))

    checks = [
        (F.trim(F.col("line")) == "", "blank line"),
        (F.col("header").isNull(), "file without header"),
        (~usable_header, "header with empty or repeated names"),
        (~well_quoted, "malformed quoting"),
        (~same_width, "field count differs from header"),
        (field("session_id").isNull() | field("event_index").isNull(), "missing key"),
    ]
    for c in INTEGER_COLUMNS:
        v = field(c)
        checks.append((v.isNotNull() & (~v.rlike(INTEGER) | F.expr(f"try_cast(try_element_at(rec, '{c}') AS {_sql_type(c)})").isNull()), f"bad integer in {c}"))
    for c in DECIMAL_COLUMNS:
        v = field(c)
        checks.append((v.isNotNull() & ~v.rlike(DECIMAL), f"bad number in {c}"))
    reason = F.lit(None).cast("string")
    for cond, why in reversed(checks):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(why)).otherwise(reason)
    checked = bound.withColumn("reason", reason)

    quarantine = checked.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")
    valid = checked.where(F.col("reason").isNull())
    typed = valid.select(
        "file_name",
        "line_no",
        *[F.expr(f"try_cast(try_element_at(rec, '{f.name}') AS {f.dataType.simpleString()})").alias(f.name) for f in EVENT_SCHEMA.fields],
    )
    names = [f.name for f in EVENT_SCHEMA.fields]
    latest = typed.groupBy("session_id", "event_index").agg(
        F.max_by(F.struct(*names), F.struct("file_name", "line_no")).alias("e")
    )
    events = latest.select(*[F.col(f"e.{n}").alias(n) for n in names])
    return events, quarantine


def _sql_type(c: str) -> str:
    return {f.name: f.dataType.simpleString() for f in EVENT_SCHEMA.fields}[c]
