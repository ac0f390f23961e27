import os
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from choicelab.llm.packing import LEAST, SIZE, Mixer, _open_rows, encode, pack


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def ids_of(path, texts):
    encoder = Tokenizer.from_file(path)
    return [[*encoder.encode(t or "", add_special_tokens=False).ids, 1] for t in texts]


def check(rows, pieces, vocabulary):
    """Every id lies in exactly one piece and every sequence is filled without gaps."""
    want = dict(zip([r[0] for r in rows], ids_of(vocabulary, [r[1] for r in rows]), strict=True))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == set(want)
    for doc, parts in by_doc.items():
        at = 0
        for p in sorted(parts, key=lambda p: p.start):
            assert p.start == at and p.length > 0 and p.doc_tokens == len(want[doc])
            data = b"".join(i.to_bytes(4, "little") for i in want[doc][at:at + p.length])
            assert p.ids_crc32 == zlib.crc32(data)
            at += p.length
        assert at == len(want[doc])
    for parts in by_sequence.values():
        at = 0
        for p in sorted(parts, key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= SIZE
    return by_sequence


def test_round_trip_of_odd_rows(documents, vocabulary):
    rows = [(1, None), (2, ""), (3, "Hello  world\n\n it's ²³ ½ naïve \x1f\x85 x"), (4, "日本語 and <|endoftext|> here"),
            (5, "word " * 30_000), (6, "a b  c\t\td ")]
    check(rows, pack(documents(rows)).collect(), vocabulary)
    assert pack(documents([])).count() == 0


def test_stored_documents_and_mixture(spark, data_root, vocabulary):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    pieces = pack(docs).collect()
    sequences = check([(r.doc_id, r.text) for r in docs.collect()], pieces, vocabulary)
    tokens = sum(p.length for p in pieces)
    assert len(sequences) <= tokens / SIZE * 1.01 + 1


def test_every_stretch_of_sequences_keeps_the_mixture():
    shares, mixer, given = {"a": 0.6, "b": 0.33, "c": 0.06, "d": 0.01}, Mixer(), []
    for source, share in shares.items():
        for doc in range(200):
            n = int(share * 4000) + doc % 7 + 1
            mixer.add(source, share, ((source, doc), n), 0, bytes(4 * n))
    while all(mixer.waiting[:4] > SIZE):
        given.append(defaultdict(int))
        for _, source, _, ids, _ in mixer.fill():
            given[-1][source] += len(ids) // 4
    assert len(given) > 100 and all(sum(g.values()) == SIZE for g in given)
    for first in range(len(given) - 10):
        for source, share in shares.items():
            tokens = sum(g[source] for g in given[first:first + 10])
            assert abs(tokens - share * 10 * SIZE) <= 2 * LEAST


def test_small_sources_keep_their_share_over_all_partitions(spark, vocabulary):
    # One source has a thousandth of the text; a queue of its own spreads it over the sequences.
    rows = [(i, "rare" if i % 1000 == 5 else "often", "word " * 300) for i in range(20_000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    by_sequence = defaultdict(lambda: defaultdict(int))
    for p in pack(docs).collect():
        by_sequence[p.sequence_id][p.source] += p.length
    # The second round pays back what the tasks owed, so it may give more at once.
    assert max(s["rare"] for i, s in by_sequence.items() if i < 1 << 62) <= 2 * LEAST
    assert sum(s["rare"] for s in by_sequence.values()) == 20 * 302


def test_accounts_of_all_tasks_are_handed_on():
    mixer = Mixer()
    mixer.add("a", 0.5, (1, 3000), 0, bytes(4 * 3000))
    mixer.account("b", 0.5)
    mixer.fill()  # b has nothing to give, so a takes its place and b is owed half a sequence
    rows = _open_rows(mixer, 7)
    credit = {r[1]: r[-1] for r in rows if r[0] is None}
    assert credit == {"a": -SIZE / 2, "b": SIZE / 2}
    assert [(r[0], r[2], r[3]) for r in rows if r[0] is not None] == [(1, SIZE, 3000 - SIZE)]


def test_very_long_white_space_and_repeated_rows(documents, vocabulary):
    rows = [(1, "a" + " " * 2_000_000 + "b"), (2, "x\n" * 3)]
    check(rows, pack(documents(rows)).collect(), vocabulary)
    twice = pack(documents([(5, "one two"), (5, "one two")]).selectExpr("*", "1 AS share", "2 AS start")).collect()
    assert len(twice) == 2 and {p.doc_id for p in twice} == {5}


def test_ids_match_the_tokenizers_library(spark, data_root, vocabulary):
    texts = [r.text or "" for r in
             spark.read.parquet(os.path.join(data_root, "odd", "documents.parquet")).select("text").collect()]
    ranks = vocabulary.replace(".json", ".tiktoken")
    for text, ids in zip(texts, ids_of(vocabulary, texts), strict=True):
        assert encode(ranks, text) == b"".join(i.to_bytes(4, "little") for i in ids[:-1])
