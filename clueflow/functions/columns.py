"""Column expressions shared by the operators; all are built-in Spark functions (JVM side)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_double(c: str | Column) -> Column:
    """The value as a double, with NaN turned into null (Spark orders NaN above every number)."""
    x = col_(c).cast("double")
    return F.when(~F.isnan(x), x)


def present(c: str | Column) -> Column:
    """True where the value is neither null nor NaN."""
    x = col_(c).cast("double")
    return x.isNotNull() & ~F.isnan(x)


def vector_magnitude(x: str | Column, y: str | Column) -> Column:
    """sqrt(x^2 + y^2) in double precision."""
    xd, yd = clean_double(x), clean_double(y)
    return F.sqrt(xd * xd + yd * yd)


def interaction(a: str | Column, b: str | Column) -> Column:
    return clean_double(a) * clean_double(b)


def std_or(c: str | Column, fill: float = -1.0) -> Column:
    """Sample standard deviation of the group, ``fill`` when fewer than two values."""
    return F.coalesce(F.stddev_samp(clean_double(c)), F.lit(fill))


def mean_or(c: str | Column, fill: float = -1.0) -> Column:
    return F.coalesce(F.avg(clean_double(c)), F.lit(fill))


def distinct_count(c: str | Column) -> Column:
    """Exact distinct non-null values of a group.

    ``size(collect_set)`` aggregates partially on the map side and its buffer is bounded by the
    number of distinct values; several ``countDistinct`` calls in one aggregate would instead expand
    every row once per column and add a shuffle.
    """
    return F.size(F.collect_set(col_(c))).cast("long")


def lookup(mapping: Mapping, key: Column, default=None) -> Column:
    """Look a key up in a small fitted mapping, as a literal map expression (no join, no shuffle)."""
    if not mapping:
        return F.lit(default)
    keys = list(mapping.keys())
    m = F.map_from_arrays(F.array(*[F.lit(k) for k in keys]), F.array(*[F.lit(mapping[k]) for k in keys]))
    value = F.element_at(m, key) if default is None else F.coalesce(F.element_at(m, key), F.lit(default))
    return F.when(key.isNotNull(), value) if default is None else value


def label_key_parts(key: str | Column) -> tuple[Column, Column, Column]:
    """Split an answer key ``<session>_q<n>``: (valid, session_id as bigint, q as int).

    Surrounding white space and the case of ``q`` are ignored. The session is parsed from its digits
    with ``try_cast`` straight to bigint, never through a floating type; a number too large for
    bigint, a missing ``_q`` part or a question outside 1-18 makes the key invalid.
    """
    pattern = r"^[\s]*([0-9]+)_[qQ]([0-9]+)[\s]*$"
    matched = col_(key).rlike(pattern)
    session = F.regexp_extract(col_(key), pattern, 1).try_cast("bigint")
    q = F.regexp_extract(col_(key), pattern, 2).try_cast("int")
    valid = F.coalesce(matched & session.isNotNull() & q.between(1, 18), F.lit(False))
    return valid, session, q


def fixed_decimal_text(c: str | Column, scale: int = 4) -> Column:
    """Plain decimal text with exactly ``scale`` digits after the point, rounded half away from zero.

    The cast to decimal rounds half up on the value's shortest decimal form and never prints an
    exponent; -1 becomes ``-1.0000``.
    """
    return col_(c).cast("double").cast(f"decimal(38,{scale})").cast("string")


def units(prob: str | Column, decimals: int = 4) -> Column:
    """A probability with ``decimals`` decimals as an exact integer count of 10^-decimals."""
    return F.round(col_(prob) * F.lit(10**decimals)).cast("long")


def binarize(prob: str | Column, threshold: float, inclusive: bool = False) -> Column:
    """1 where the probability is above the threshold (or equal, when ``inclusive``)."""
    p = col_(prob)
    return (p >= F.lit(threshold) if inclusive else p > F.lit(threshold)).cast("int")


def one_hot(index: str | Column, depth: int = 2) -> Column:
    """Class index to an indicator array of length ``depth``."""
    i = col_(index).cast("int")
    return F.transform(F.sequence(F.lit(0), F.lit(depth - 1)), lambda k: (k == i).cast("int"))


def softmax_positive(logits: str | Column) -> Column:
    """Probability of the last class from a logit array, computed stably (max subtracted first)."""
    arr = col_(logits)
    top = F.array_max(arr)
    exps = F.transform(arr, lambda v: F.exp(v - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, v: acc + v)
    return F.element_at(exps, -1) / total


def struct_array(items: Sequence[Column]) -> Column:
    return F.array(*items)


def session_start_ms(session_id: str | Column = "session_id") -> Column:
    """Epoch milliseconds of a session's start hour, read from the ``yyMMddHH`` prefix of its id.

    Built from calendar fields, so the session time zone does not matter.
    """
    digits = col_(session_id).cast("string")
    day = F.unix_date(
        F.make_date(
            F.lit(2000) + F.substring(digits, 1, 2).cast("int"),
            F.substring(digits, 3, 2).cast("int"),
            F.substring(digits, 5, 2).cast("int"),
        )
    ).cast("long")
    return (day * 24 + F.substring(digits, 7, 2).cast("long")) * 3_600_000
