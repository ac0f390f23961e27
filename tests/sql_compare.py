"""Order-insensitive comparison of a Spark result with the same statement run by DuckDB."""

import math

import duckdb

TABLES = ["applicants", "applicant_files", "school_directory", "districts", "choice_coefs", "program_seats"]


def duck(sf_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.8g}")
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(records):
    return sorted((tuple(_norm(v) for v in r) for r in records),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def compare(spark_df, con, sql):
    res = con.execute(sql)
    duck_cols = [d[0] for d in res.description]
    duck_rows = res.fetchall()
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    got = rows_of([tuple(r) for r in spark_df.collect()])
    want = rows_of(duck_rows)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if g != w]
    assert not bad, bad[:5]
