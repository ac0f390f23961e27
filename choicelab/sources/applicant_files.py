"""Parse raw applicant CSV lines into typed applicant rows, quarantining bad records.

Input is a table of lines ``(file_name, line_no, line)`` as received. Each line
is split with the single-line CSV grammar of ``functions.csv_fields`` (all
built-in regular expressions, evaluated in the JVM):

* empty lines and header lines (first field empty, second field ``score``)
  are skipped;
* a valid record has exactly 18 fields; field 1 is an integer; fields 2-10
  and 18 are each an integer, a bare ``NA`` or bare empty;
* a bare ``NA`` or bare empty field is NULL; a quoted field keeps its exact
  characters (``""`` is the empty text);
* every other non-skipped line goes to the quarantine with its file name and
  line number.

The same student may arrive in several files: identical records collapse and,
when valid records differ, the one with the greatest (file_name, line_no)
wins. That choice is a grouped ``max_by`` - partially aggregated before the
shuffle, so a student sent many times costs no more than one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from choicelab.functions.csv_fields import csv_tokens, is_missing, token_text
from choicelab.sources.tables import APPLICANT_SCHEMA

# Declared layout of one applicant record: 18 fields, mapped by position.
RECORD_SCHEMA = APPLICANT_SCHEMA
N_FIELDS = len(RECORD_SCHEMA.fields)
INTEGER_PATTERN = r"^[+-]?[0-9]+$"

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


@dataclass
class ParsedLines:
    """``records``: every valid record with its origin; ``quarantine``: malformed lines."""

    records: DataFrame
    quarantine: DataFrame


def _is_integral(field: T.StructField) -> bool:
    return isinstance(field.dataType, (T.IntegerType, T.LongType))


def _field_ok(field_: Column, field: T.StructField, required: bool) -> Column:
    """Numeric fields must be an integer that fits the declared type (or NA/empty if allowed)."""
    if not _is_integral(field):
        return F.lit(True)
    number = field_["text"].rlike(INTEGER_PATTERN) & field_["text"].try_cast(field.dataType).isNotNull()
    if required:
        return number & ~field_["missing"]
    return number | field_["missing"]


def _field_value(field_: Column, field: T.StructField) -> Column:
    value = F.when(~field_["missing"], field_["text"])
    if _is_integral(field):
        return value.try_cast(field.dataType)
    return value.cast(field.dataType)


def parse_applicant_lines(lines: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> ParsedLines:
    """Split lines into typed records (with ``file_name``, ``line_no``) and quarantined lines."""
    # Tokenise once per line: each field's text and whether it is a bare NA/empty.
    fields = F.transform(csv_tokens(F.col("line")), lambda tok: F.struct(
        token_text(tok).alias("text"), is_missing(tok).alias("missing")))
    parsed = lines.select("file_name", "line_no", "line", fields.alias("f"))
    first_text = F.get(F.col("f"), 0)["text"]
    second_text = F.get(F.col("f"), 1)["text"]
    is_header = (F.size("f") >= 2) & (first_text == F.lit("")) & (second_text == F.lit("score"))
    kept = parsed.where((F.col("line") != F.lit("")) & ~F.coalesce(is_header, F.lit(False)))

    valid = F.col("f").isNotNull() & (F.size("f") == F.lit(len(schema.fields)))
    for i, field in enumerate(schema.fields):
        valid = valid & F.coalesce(_field_ok(F.get(F.col("f"), i), field, required=(i == 0)),
                                   F.lit(False))
    flagged = kept.withColumn("_valid", F.coalesce(valid, F.lit(False)))

    records = flagged.where("_valid").select(
        "file_name", "line_no",
        *[_field_value(F.get(F.col("f"), i), f).alias(f.name) for i, f in enumerate(schema.fields)])
    quarantine = flagged.where(~F.col("_valid")).select("file_name", "line_no", "line")
    return ParsedLines(records, quarantine)


def latest_per_student(records: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """One row per student_id: the record with the greatest (file_name, line_no)."""
    payload = F.struct(*[F.col(f.name) for f in schema.fields])
    origin = F.struct("file_name", "line_no")
    return (records.groupBy("student_id")
            .agg(F.max_by(payload, origin).alias("r"))
            .select(*[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields]))

