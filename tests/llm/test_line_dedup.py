import os
import random

from choicelab.llm.line_dedup import MIN_WORDS, drop_repeated_lines, line_windows


def line(tag, n=12):
    return " ".join(f"{tag}{k}" for k in range(n))


PASSAGE = [line("p"), line("q"), line("r"), line("s"), line("t")]


def texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def test_later_runs_go_and_short_ones_stay(documents):
    rows = [(1, "\n".join(["first", *PASSAGE, "end"])), (2, "\n".join(["other", *PASSAGE, "tail"])),
            (3, "\n".join([PASSAGE[0], PASSAGE[1], "short run"])), (4, None), (5, ""), (6, "\n\n"),
            (7, line("long", 60)), (8, "x\n " + line("long", 60)), (9, "\n".join(PASSAGE + PASSAGE))]
    got = texts(drop_repeated_lines(documents(rows)))
    want = dict(rows) | {2: "other\ntail", 8: "x", 9: ""}
    assert got == want


def test_short_earlier_places_do_not_hide_a_longer_passage(documents):
    one, two = line("one", 26), line("two", 26)
    rows = [(1, "\n".join([one, "between", two])), (2, "\n".join(["a", one, two])), (3, "\n".join(["b", one, two, "c"]))]
    assert texts(drop_repeated_lines(documents(rows))) == dict(rows) | {3: "b\nc"}


def test_every_repeated_run_goes_and_nothing_else(documents):
    pick = random.Random(5)
    pool = [line(f"w{k}", n) for k, n in enumerate([0, 1, 3, 9, 14, 22, 39, 41])]
    rows = [(i, "\n".join(pick.choices(pool, k=pick.randrange(1, 9)))) for i in range(60)]
    firsts, want = {}, {}
    for i, text in rows:
        lines = text.split("\n")
        gone = set()
        for a in range(len(lines)):
            for b in range(a + 1, len(lines) + 1):
                run = tuple(lines[a:b])
                if len(" ".join(run).split()) >= MIN_WORDS:
                    doc, end = firsts.setdefault(run, (i, b))
                    if (doc, end) != (i, b):  # the first place keeps its lines
                        gone |= set(range(max(a, end) if doc == i else a, b))
        want[i] = "\n".join(x for k, x in enumerate(lines) if k not in gone)
    assert want != dict(rows)
    assert texts(drop_repeated_lines(documents(rows))) == want


def test_one_complete_copy_stays_where_repeats_overlap(documents):
    same, x, y = line("same"), line("x"), line("y")
    rows = [(1, "\n".join([same] * 8)), (2, "\n".join([x, y] * 5)), (3, "\n".join([same] * 3))]
    assert texts(drop_repeated_lines(documents(rows))) == {
        1: "\n".join([same] * 4), 2: "\n".join([x, y] * 2), 3: rows[2][1]}


def test_every_window_has_a_fingerprint_that_depends_on_its_text_alone():
    pick = random.Random(8)
    pool = [line(f"v{k}", n) for k, n in enumerate([0, 0, 2, 5, 9, 14, 22, 45])]
    by_text = {}
    for _ in range(200):
        lines = pick.choices(pool, k=pick.randrange(1, 12))
        windows, prints = line_windows("\n".join(lines))
        assert bool(windows) == (len(" ".join(lines).split()) >= MIN_WORDS)
        for start, end, _, mark in windows:
            assert mark in prints and by_text.setdefault(tuple(lines[start:end]), mark) == mark


def test_many_blank_and_very_many_short_lines(documents):
    rows = [(1, "\n" * 200_000 + "\n".join(PASSAGE)), (2, "\n".join(["w"] * 100_000))]
    got = texts(drop_repeated_lines(documents(rows)))
    assert got[1] == rows[0][1] and got[2] == "\n".join(["w"] * MIN_WORDS)


def test_repeated_rows_and_clashing_columns(documents):
    rows = [(1, "\n".join(PASSAGE)), (1, "\n".join(PASSAGE)), (None, "\n".join(PASSAGE) + "\nown")]
    df = documents(rows).selectExpr("*", "7 AS n_lines", "8 AS runs", "9 AS lines")
    out = drop_repeated_lines(df)
    assert out.columns == [*documents([]).columns, "runs", "lines", "n_lines", "n_removed"]
    assert sorted(r.n_removed for r in out.collect()) == [0, 5, 5]
    assert drop_repeated_lines(documents([])).count() == 0


def test_stored_documents_keep_the_first_place_of_every_line(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    before, after = texts(docs), texts(drop_repeated_lines(docs))
    seen = set()
    for i in sorted(before):
        old = [x.strip() for x in before[i].split("\n")]
        new = [x.strip() for x in after[i].split("\n")]
        assert set(old) - set(new) <= seen | set(new)  # only lines that stand earlier may go
        seen |= set(old)
    # No run of enough words is left that an earlier document still has.
    firsts = {}
    for i in sorted(after):
        for x in after[i].split("\n"):
            if len(x.split()) >= MIN_WORDS:
                assert firsts.setdefault(x.strip(), i) == i
