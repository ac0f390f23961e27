"""A hand-made admissions market that separates the placement rules.

Eight invented students, six directory rows and two districts. Empty slots are
a NULL school with a blank program. The expected values in the tests were
worked out by hand from the rules each operator documents.
"""

from pyspark.sql import types as T

from choicelab.sources.tables import APPLICANT_SCHEMA

DIRECTORY_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("school_name", T.StringType()),
    T.StructField("school_code", T.LongType()), T.StructField("school_district", T.StringType()),
    T.StructField("school_lon", T.DoubleType()), T.StructField("school_lat", T.DoubleType())])

DISTRICT_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()), T.StructField("district", T.StringType()),
    T.StructField("home_lon", T.DoubleType()), T.StructField("home_lat", T.DoubleType())])

DIRECTORY = [
    (1, "Alpha", 10101, "South", -1.0, 5.0),
    (2, "Alpha Senior", 10101, "North", -1.0, 9.0),
    (3, "ALPHA SENIOR", 10101, "North", -2.0, 9.0),
    (4, "Beta", 10102, "North", 0.0, 9.0),
    (5, "Gamma", 20201, "South", -1.0, 6.0),
    (6, "", 30301, "", None, None),
]

DISTRICTS = [(1, "North", -1.0, 9.0), (2, "South", -1.0, 5.0)]


def _student(sid, score, home, placement, *slots):
    slots = list(slots) + [(None, "")] * (6 - len(slots))
    codes = [c for c, _ in slots]
    programs = [p for _, p in slots]
    return (sid, score, None, None, *codes, *programs, home, placement)


STUDENTS = [
    _student(1, 400, "North", 1, (10101, "General Arts"), (20201, "Business")),
    _student(2, 380, "South", 2, (10101, "Visual Arts"), (10102, "General Arts")),
    _student(3, 380, "South", 2, (10102, ""), (20201, "General Science"), (10101, "General Arts")),
    _student(4, 350, "North", 2, (None, "Business"), (20201, "Business"), (10102, "Technical")),
    _student(5, 300, "East", 99, (20201, "Agriculture"), (40401, "Business")),
    _student(6, None, "", None, (30301, "Technical")),
    _student(7, 320, "North", 1, (20201, "Business")),
    _student(8, None, "South", 1, (10102, "Technical")),
]


def frames(spark, repeat_rows=()):
    """(applicants, school_directory, districts); ``repeat_rows`` re-sends those students."""
    rows = STUDENTS + [s for s in STUDENTS if s[0] in repeat_rows]
    return (spark.createDataFrame(rows, APPLICANT_SCHEMA),
            spark.createDataFrame(DIRECTORY, DIRECTORY_SCHEMA),
            spark.createDataFrame(DISTRICTS, DISTRICT_SCHEMA))
