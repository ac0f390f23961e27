import os

import pytest
from pyspark.sql import types as T

from choicelab.sources.applicant_files import latest_per_student, parse_applicant_lines

COEFS = T.StructType([T.StructField("model", T.StringType()), T.StructField("alt", T.StringType()),
                      T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType())])


HEADER = ('"","score","age","male","schoolcode1","schoolcode2","schoolcode3","schoolcode4",'
          '"schoolcode5","schoolcode6","choicepgm1","choicepgm2","choicepgm3","choicepgm4",'
          '"choicepgm5","choicepgm6","jssdistrict","rankplace"')


def test_applicant_lines_are_typed_or_quarantined(spark):
    # Made-up lines in the raw applicant file layout, including malformed records.
    good = '11,300,15,1,1001,1002,NA,NA,NA,NA,"Business","Visual Arts","","","","","North",1'
    quoted = '12,NA,,0,1001,NA,NA,NA,NA,NA,"Say ""hi"", then","",NA,"NA","","","a, b",99'
    lines = [("f1.csv", 1, HEADER), ("f1.csv", 2, good), ("f1.csv", 3, ""),
             ("f1.csv", 4, quoted),
             ("f1.csv", 5, good.replace(",300,", ",30x,")),
             ("f1.csv", 6, good.replace(",1,", ",1.5,", 1)),
             ("f1.csv", 7, good + ',"extra"'),
             ("f1.csv", 8, "13,280,15"),
             ("f1.csv", 9, '14,280,15,1,1001,NA,NA,NA,NA,NA,"open quote,"","","","","","x",1'),
             ("f1.csv", 10, good.replace("1001,1002", "code?,1002")),
             ("f1.csv", 11, HEADER),
             ("f2.csv", 2, good.replace('"North"', '"South"'))]
    df = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    parsed = parse_applicant_lines(df)
    bad = sorted(r["line_no"] for r in parsed.quarantine.collect())
    assert bad == [5, 6, 7, 8, 9, 10]
    typed = {r["student_id"]: r for r in latest_per_student(parsed.records).collect()}
    assert set(typed) == {11, 12}
    assert typed[11]["home_district"] == "South"
    assert typed[11]["school_code_3"] is None and typed[11]["program_3"] == ""
    r = typed[12]
    assert r["score"] is None and r["age"] is None and r["male"] == 0
    assert r["program_1"] == 'Say "hi", then' and r["program_3"] is None and r["program_4"] == "NA"
    assert r["home_district"] == "a, b" and r["placement"] == 99


def test_ingest_matches_a_python_csv_reading(spark, data_root):
    import csv

    folder = os.path.join(data_root, "sf0.001")
    raw = spark.read.parquet(os.path.join(folder, "applicant_files.parquet"))
    parsed = parse_applicant_lines(raw)
    n_lines = raw.count()
    n_skipped = raw.where("line = '' OR line LIKE '\"\",\"score\",%'").count()
    assert parsed.records.count() + parsed.quarantine.count() + n_skipped == n_lines
    text = {(r["file_name"], r["line_no"]): r["line"] for r in raw.collect()}
    for r in parsed.records.collect():
        fields = next(csv.reader([text[(r["file_name"], r["line_no"])]]))
        assert len(fields) == 18 and int(fields[0]) == r["student_id"]
        assert (r["home_district"] or "") == fields[16]
