"""choicelab: ranked-choice admissions analytics and discrete-choice models on Spark.

The library reshapes ranked preference lists (students listing up to six
school/program choices), cleans the school directory, resolves placements,
computes admission statistics and distances, and fits multinomial and
conditional logit models. Every function takes and returns Spark DataFrames;
the heavy lifting runs as Catalyst-planned DataFrame jobs.

Subpackages:

* ``sources``   - readers and writers (Parquet tables, CSV, raw applicant files)
* ``functions`` - column expressions (recodes, labels, clamps, distance, null rules)
* ``operators`` - DataFrame -> DataFrame building blocks (ranked lists, admissions, models)
* ``plans``     - complete jobs that read a folder of tables and return/write results
* ``streaming`` - Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
