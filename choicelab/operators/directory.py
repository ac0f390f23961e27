"""School directory and district lookups.

The directory has several rows per school code that disagree on spelling,
district and coordinates. The canonical row of a code is the one whose name
has the most characters, the lowest ``row_id`` on a tie; a code with any NULL
name has no canonical row. It is found with one grouped aggregate (``max`` of
a struct ordered by name length, then by ``-row_id``) - partial aggregation
keeps this skew-proof, unlike a window over a hot code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIRECTORY_COLS = ["row_id", "school_name", "school_code", "school_district", "school_lon", "school_lat"]


def _best_row(*payload: str):
    """Struct ordered by (name length, -row_id), carrying ``payload`` columns."""
    return F.struct(F.length("school_name").alias("_len"), (-F.col("row_id")).alias("_neg_id"),
                    *[F.col(c) for c in payload])


def canonical_schools(schools_raw: DataFrame) -> DataFrame:
    """One row per school code: its canonical directory row (all six columns)."""
    payload = [c for c in DIRECTORY_COLS if c != "school_code"]
    best = (schools_raw
            .groupBy("school_code")
            .agg(F.max(_best_row(*payload)).alias("best"),
                 (F.count("school_name") == F.count(F.lit(1))).alias("all_named"))
            .where("all_named"))
    return best.select(F.col("best.row_id").alias("row_id"),
                       F.col("best.school_name").alias("school_name"),
                       "school_code",
                       *[F.col(f"best.{c}").alias(c) for c in DIRECTORY_COLS[3:]])


def directory_conflicts(schools_raw: DataFrame) -> DataFrame:
    """Codes with two or more directory rows and how their rows disagree."""
    return (schools_raw
            .groupBy("school_code")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct("school_name").alias("n_names"),
                 F.count_distinct("school_district").alias("n_districts"),
                 (F.count("school_name") < F.count(F.lit(1))).alias("has_null_name"),
                 F.max(_best_row("school_name")).alias("best"))
            .where(F.col("n_rows") >= 2)
            .select("school_code", "n_rows", "n_names", "n_districts", "has_null_name",
                    F.when(~F.col("has_null_name"), F.col("best.school_name")).alias("canonical_name")))


def district_points(districts: DataFrame) -> DataFrame:
    """One row per district name: its coordinates from the lowest ``row_id`` row."""
    return (districts
            .groupBy("district")
            .agg(F.min(F.struct("row_id", "home_lon", "home_lat")).alias("r"))
            .select("district", F.col("r.home_lon").alias("home_lon"),
                    F.col("r.home_lat").alias("home_lat")))


def school_district_pairs(schools_raw: DataFrame) -> DataFrame:
    """Distinct (school_code, school_district) over all directory rows, district non-NULL."""
    return (schools_raw.where(F.col("school_district").isNotNull())
            .select("school_code", "school_district").distinct())
