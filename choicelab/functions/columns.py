"""Column expressions shared by the admissions jobs.

Everything here builds a ``Column`` from built-in Spark functions, so it stays
inside whole-stage code generation. Two rules recur:

* **Missing values propagate** where the admissions statistics demand it: the
  lowest or mean score of a group is NULL if any member lacks a score
  (``nulls="propagate"``). ``nulls="skip"`` gives Spark's usual behaviour.
* **Labels print a missing part as ``NA``** rather than dropping it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NULL_RULES = ("propagate", "skip")

# Program names grouped into the four coarse program groups; anything else is "Others".
PROGRAM_GROUPS = {
    "General Arts": "Arts",
    "Visual Arts": "Arts",
    "Home Economics": "Economics",
    "Business": "Economics",
    "General Science": "Science",
}
OTHER_PROGRAM_GROUP = "Others"
PROGRAM_GROUP_ORDER = ("Arts", "Economics", "Science", "Others")

# Flat-earth distance: miles per degree of latitude and degrees per radian, as used
# by the admissions study (a simplification, not a haversine).
MILES_PER_DEGREE = 69.172
DEGREES_PER_RADIAN = 57.3

# Bounds applied by the bounded-probability rule (no renormalising afterwards).
PROB_FLOOR = 0.000001
PROB_CEILING = 0.999999


def _check_rule(nulls: str) -> None:
    if nulls not in NULL_RULES:
        raise ValueError(f"nulls must be one of {NULL_RULES}, got {nulls!r}")


def all_present(value: Column) -> Column:
    """Aggregate: true when no row of the group has a NULL ``value``."""
    return F.count(value) == F.count(F.lit(1))


def agg_min(value: Column, nulls: str = "propagate") -> Column:
    """Group minimum; NULL under ``propagate`` if any value is missing."""
    _check_rule(nulls)
    if nulls == "skip":
        return F.min(value)
    return F.when(all_present(value), F.min(value))


def agg_mean(value: Column, nulls: str = "propagate") -> Column:
    """Group mean; NULL under ``propagate`` if any value is missing."""
    _check_rule(nulls)
    if nulls == "skip":
        return F.avg(value)
    return F.when(all_present(value), F.avg(value))


def label(parts: Sequence[Column], sep: str) -> Column:
    """Join parts with ``sep``, writing a missing part as ``NA``."""
    return F.concat_ws(sep, *[F.coalesce(p.cast("string"), F.lit("NA")) for p in parts])


def recode(value: Column, mapping: Mapping[str, str], default: str | None) -> Column:
    """Many-to-one recode with a default; a NULL input stays NULL."""
    out = F.when(value.isNull(), F.lit(None).cast("string"))
    for target in dict.fromkeys(mapping.values()):
        sources = [k for k, v in mapping.items() if v == target]
        out = out.when(value.isin(*sources), F.lit(target))
    return out.otherwise(F.lit(default))


def program_group(program: Column) -> Column:
    """Arts, Economics, Science or Others by exact program name; NULL stays NULL."""
    return recode(program, PROGRAM_GROUPS, OTHER_PROGRAM_GROUP)


def school_group(school_code: Column, prefix_len: int = 3) -> Column:
    """The first ``prefix_len`` characters of the code's decimal text."""
    return F.substring(school_code.cast("string"), 1, prefix_len)


def choice_alt(school_code: Column, program: Column, prefix_len: int = 3) -> Column:
    """Collapsed alternative label: school group, a space, program group (NA if missing)."""
    return label([school_group(school_code, prefix_len), program_group(program)], " ")


def clamp(value: Column, lo: float = PROB_FLOOR, hi: float = PROB_CEILING) -> Column:
    """Bound ``value`` to [lo, hi]; a NULL stays NULL."""
    return F.when(value.isNull(), F.lit(None).cast("double")).otherwise(
        F.least(F.greatest(value, F.lit(lo)), F.lit(hi)))


def flat_miles(school_lon: Column, school_lat: Column, home_lon: Column, home_lat: Column) -> Column:
    """Home-to-school miles on the flat-earth approximation (home latitude in the cosine).

    miles = sqrt((69.172*(slon-hlon)*cos(hlat/57.3))^2 + (69.172*(slat-hlat))^2);
    NULL when any coordinate is NULL.
    """
    dx = F.lit(MILES_PER_DEGREE) * (school_lon - home_lon) * F.cos(home_lat / F.lit(DEGREES_PER_RADIAN))
    dy = F.lit(MILES_PER_DEGREE) * (school_lat - home_lat)
    return F.sqrt(dx * dx + dy * dy)


def non_blank(text: Column) -> Column:
    """Text that is neither NULL nor the empty string."""
    return text.isNotNull() & (text != F.lit(""))
