"""Structured Streaming jobs that keep admissions results current as records arrive.

Pattern shared by every job here:

* the source is a folder (or glob) of Parquet files read with
  ``readStream``; ``max_files_per_trigger`` may split a backlog into batches,
  by default one batch takes all that has arrived;
* per-student de-duplication is Spark's streaming ``dropDuplicates`` on
  ``student_id``, so a repeated record arriving in a later batch is counted
  once (its state holds one key per student);
* stateful aggregates run in ``update`` mode and every micro-batch appends the
  changed result rows, tagged with the batch id, to an append-only change log.
  The current result is the latest row per key. A batch replayed after a
  failure appends identical rows with the same batch id, so reading stays
  exact and nothing ever has to be deleted or overwritten;
* the checkpoint lives below the shared folder (``spark.checkpoint.dir``) and
  is the same for every run over the same source, so a stopped job resumes
  where it left off without losing or double-counting records.

``run`` uses ``trigger(availableNow=True)``: it processes what has arrived and
stops, which is how a scheduled incremental job runs. A long-running
deployment would use a processing-time trigger with the same query.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from choicelab.operators import admissions as adm
from choicelab.session import DEFAULT_CONF, read_if_written
from choicelab.sources.applicant_files import latest_per_student, parse_applicant_lines
from choicelab.sources.tables import APPLICANT_SCHEMA, table_path

EPOCH = "_epoch"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming Parquet source over ``path`` (a folder or a glob)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def table_glob(folder: str, name: str) -> str:
    """Glob matching table ``name`` in ``folder``, stored as one file or as a folder of parts."""
    return table_path(folder, name) + "*"


def run_to_change_log(updates: DataFrame, output_dir: str, checkpoint_dir: str,
                      output_mode: str = "update") -> None:
    """Run a streaming query to the end of the available input, appending each batch."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn(EPOCH, F.lit(batch_id).cast("long")).write.mode("append").parquet(output_dir)

    spark = updates.sparkSession
    if spark.conf.get(STATE_STORE, None) is None:
        spark.conf.set(STATE_STORE, DEFAULT_CONF[STATE_STORE])
    query = (updates.writeStream.outputMode(output_mode)
             .foreachBatch(append_batch)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def latest_by_key(spark: SparkSession, output_dir: str, keys: Sequence[str],
                  schema: T.StructType) -> DataFrame:
    """Current result from a change log: the row with the greatest batch id per key.

    Rows of one key and batch are identical (a replayed batch), so any of them
    will do. Keys may be NULL; they compare null-safely through the grouping.
    """
    log = read_if_written(spark, output_dir, T.StructType([*schema.fields, T.StructField(EPOCH, T.LongType())]))
    payload = F.struct(*[F.col(f.name) for f in schema.fields])
    return (log.groupBy(*keys).agg(F.max_by(payload, F.col(EPOCH)).alias("r"))
            .select(*[F.col(f"r.{f.name}").alias(f.name) for f in schema.fields]))


def school_stats_updates(applicants: DataFrame) -> DataFrame:
    """Per-school size, cutoff and quality over a stream of applicant rows."""
    return adm.school_stats(applicants)


def first_choice_updates(applicants: DataFrame) -> DataFrame:
    """Students per first-choice school over a stream of applicant rows."""
    return adm.first_choice_demand(applicants)


SCHOOL_STATS_SCHEMA = T.StructType([
    T.StructField("school_code", T.LongType()), T.StructField("size", T.LongType()),
    T.StructField("cutoff", T.IntegerType()), T.StructField("quality", T.DoubleType())])

FIRST_CHOICE_SCHEMA = T.StructType([
    T.StructField("school_code", T.LongType()), T.StructField("n_first", T.LongType())])


def run_keyed_stream(spark: SparkSession, source: str, state_dir: str,
                     build: Callable[[DataFrame], DataFrame], keys: Sequence[str],
                     schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the arrived applicant files with ``build`` and return the current result."""
    stream = read_stream(spark, source, APPLICANT_SCHEMA, max_files_per_trigger)
    output = f"{state_dir}/changes"
    run_to_change_log(build(stream), output, f"{state_dir}/checkpoint")
    return latest_by_key(spark, output, keys, schema)


# ---------------------------------------------------------------- raw applicant files

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])


def ingest_lines_stream(spark: SparkSession, source: str, state_dir: str,
                        max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Parse a stream of raw applicant lines; return (typed applicants, quarantine).

    Each micro-batch appends its valid records (with their origin) and its
    quarantined lines to two logs. The typed table is the latest valid record
    per student over the whole log, so files may arrive in any order.
    """
    lines = read_stream(spark, source, LINE_SCHEMA, max_files_per_trigger)
    records_dir, quarantine_dir = f"{state_dir}/records", f"{state_dir}/quarantine"

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_applicant_lines(batch)
        tag = F.lit(batch_id).cast("long")
        parsed.records.withColumn(EPOCH, tag).write.mode("append").parquet(records_dir)
        parsed.quarantine.withColumn(EPOCH, tag).write.mode("append").parquet(quarantine_dir)

    query = (lines.writeStream.foreachBatch(append_batch)
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    origin = LINE_SCHEMA.fields[:2]
    records = read_if_written(spark, records_dir, T.StructType([*origin, *APPLICANT_SCHEMA.fields]))
    quarantine = read_if_written(spark, quarantine_dir, LINE_SCHEMA)
    return (latest_per_student(records.drop(EPOCH)),
            quarantine.drop(EPOCH).dropDuplicates(["file_name", "line_no"]))

