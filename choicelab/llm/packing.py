"""Pack tokenised documents into sequences of fixed length with a controlled mixture.

Every source has a queue and a target share of the tokens. For each sequence,
every queue earns its share as credit and then hands over that many tokens, the
most indebted queue first. What a queue could not deliver, or delivered beyond
its share, stays on its account for the next sequences, so the mixture holds
over any stretch of sequences. Each task packs one random part of the
documents and keeps accounts for the sources it holds, however small they are.
What does not fill a sequence goes on, with all accounts, to a second round over
groups of tasks.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from choicelab.session import fresh_dir, write_table

SIZE = 2048
END_ID = 1
# No queue hands over less than this, unless it has no more: shorter pieces carry little context.
LEAST = 64
# Tokens that a task holds back so that every queue has something to give.
BACKLOG = 500_000
TASKS_PER_GROUP = 64

# How the byte-level vocabulary splits texts before it merges bytes, and its special token.
_PARTS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SPECIAL = "<|endoftext|>"


@lru_cache(maxsize=1)
def encoding(path: str) -> tiktoken.Encoding:
    """Encoder for a file of base64 tokens and their ranks; kept by each Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=_PARTS, mergeable_ranks=ranks,
                             special_tokens={_SPECIAL: len(ranks)})


@lru_cache(maxsize=1)
def _patient_encoder(path: str) -> Tokenizer:
    """The same vocabulary for texts whose white space goes on for too long for the fast encoder."""
    return Tokenizer.from_file(os.path.splitext(path)[0] + ".json")


def encode(path: str, text: str) -> bytes:
    """Token ids of a text as little-endian unsigned 32-bit numbers."""
    try:
        ids = encoding(path).encode_to_numpy(text, allowed_special="all")
    except ValueError:  # a run of very many spaces exhausts its stack
        ids = np.array(_patient_encoder(path).encode(text, add_special_tokens=False).ids)
    return ids.astype("<u4").tobytes()


class Mixer:
    """Queues of tokens and their accounts, one for each source."""

    def __init__(self) -> None:
        self.sources: dict[str, int] = {}
        self.queues: list[deque] = []
        self.shares, self.credit, self.waiting = np.zeros(8), np.zeros(8), np.zeros(8, np.int64)

    def account(self, source: str, share: float, credit: float = 0.0) -> int:
        """Number of the source's account, opened at need; ``credit`` is put on it."""
        at = self.sources.setdefault(source, len(self.sources))
        if at == len(self.queues):
            self.queues.append(deque())
            if at == len(self.shares):
                self.shares, self.credit, self.waiting = (
                    np.concatenate([a, np.zeros_like(a)]) for a in (self.shares, self.credit, self.waiting))
            self.shares[at] = share
        self.credit[at] += credit
        return at

    def add(self, source: str, share: float, doc: tuple, start: int, ids: bytes) -> None:
        """Queue ids that begin at ``start`` of their document."""
        at = self.account(source, share)
        self.queues[at].append((doc, source, start, ids))
        self.waiting[at] += len(ids) // 4

    def total(self) -> int:
        return int(self.waiting.sum())

    def _take(self, queue_at: int, n: int, at: int, out: list) -> None:
        self.credit[queue_at] -= n
        self.waiting[queue_at] -= n
        queue = self.queues[queue_at]
        while n:
            doc, source, start, ids = queue.popleft()
            part = ids[:4 * n]
            if len(part) < len(ids):
                queue.appendleft((doc, source, start + n, ids[4 * n:]))
            length = len(part) // 4
            out.append((doc, source, start, part, at))
            at, n = at + length, n - length

    def fill(self) -> list[tuple]:
        """The next sequence: (document, source, start, ids, offset) of each piece."""
        out: list[tuple] = []
        space = SIZE
        self.credit += self.shares * SIZE
        ready = np.flatnonzero((self.waiting > 0) & (self.credit >= np.minimum(LEAST, self.waiting)))
        for at in ready[np.argsort(-self.credit[ready], kind="stable")]:
            n = min(int(self.credit[at]), int(self.waiting[at]), space)
            if n >= min(LEAST, int(self.waiting[at]), space) and n > 0:
                self._take(at, n, SIZE - space, out)
                space -= n
        while space and self.total():  # some queue was empty: those with the most in store help out
            at = int(self.waiting.argmax())
            n = min(int(self.waiting[at]), space)
            self._take(at, n, SIZE - space, out)
            space -= n
        return out

    def rest(self) -> list[tuple]:
        """All that still waits, as pieces without a place."""
        return [(doc, source, start, ids, -1) for queue in self.queues for doc, source, start, ids in queue]


_PIECES = ("doc_id {id}, source string, start long, length long, ids_crc32 long, doc_tokens long, "
           "sequence_id long, offset long, ids binary, share double, credit double")


def _rows(pieces: list[tuple], sequence: int) -> list[tuple]:
    """Output rows of a packed sequence."""
    return [(doc[0], source, start, len(ids) // 4, zlib.crc32(ids), doc[1], sequence, at, None, None, None)
            for doc, source, start, ids, at in pieces]


def _open_rows(mixer: Mixer, part: int) -> list[tuple]:
    """What a task hands on: pieces with their ids, and the account of every source."""
    accounts = [(None, source, 0, 0, 0, 0, part, -1, b"", float(mixer.shares[at]), float(mixer.credit[at]))
                for source, at in mixer.sources.items()]
    return accounts + [(doc[0], source, start, len(ids) // 4, 0, doc[1], part, at, ids,
                        float(mixer.shares[mixer.sources[source]]), 0.0) for doc, source, start, ids, at in mixer.rest()]


def _frame(rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in _PIECES.split(", ")]
    return pd.DataFrame({n: pd.Series(list(v), dtype=object) for n, v in
                         zip(names, zip(*rows, strict=True) if rows else [()] * len(names), strict=True)})


def _shares(docs: DataFrame) -> DataFrame:
    """Share of the text of every source."""
    sizes = docs.groupBy("source").agg(F.sum(F.char_length("text") + 1).cast("double").alias("n"))
    sizes = write_table(sizes, fresh_dir(docs.sparkSession, "source_shares"))
    total = sizes.agg(F.sum("n")).first()[0] or 1.0
    return sizes.select("source", (F.col("n") / total).alias("share"))


def pack(docs: DataFrame, tokenizer: str | None = None, shares: dict[str, float] | None = None,
         id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Pack all documents into sequences of at most ``SIZE`` tokens.

    ``tokenizer`` is the path of a byte-level vocabulary with ranks, by default
    ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names; the same
    vocabulary must lie beside it as ``.json``. ``shares``
    maps sources to their target share of the tokens; by default each source
    gets what it has of the text. All tokens are packed whatever the shares:
    when a queue runs dry, others take its place.

    A document is its token ids followed by ``END_ID``; a null text has only the
    latter. Returns one row per piece: doc_id, source, start, length, ids_crc32,
    doc_tokens, sequence_id and offset. A null source counts as ''. Sources that
    ``shares`` does not name only fill what the others leave. Repeated rows are
    packed one by one. An empty table gives no pieces. Other columns play no part.
    """
    spark = docs.sparkSession
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(source_col), F.lit("")).alias("source"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    goal = (_shares(rows) if shares is None else
            spark.createDataFrame(list(shares.items()), "source string, share double"))
    rows = rows.join(goal, "source", "left").fillna(0.0, ["share"])

    def first_round(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        mixer, part = Mixer(), TaskContext.get().partitionId()
        end, n, out = END_ID.to_bytes(4, "little"), 0, []
        for batch in batches:
            for doc, source, share, text in zip(batch["doc_id"], batch["source"], batch["share"], batch["text"],
                                                strict=True):
                ids = encode(path, text) + end
                mixer.add(source, share, (doc, len(ids) // 4), 0, ids)
                while mixer.total() > BACKLOG:
                    out += _rows(mixer.fill(), (part << 32) + n)
                    n += 1
                if len(out) > 20_000:
                    yield _frame(out)
                    out = []
        while mixer.total() >= SIZE:
            out += _rows(mixer.fill(), (part << 32) + n)
            n += 1
        yield _frame(out + _open_rows(mixer, part))

    def second_round(key: tuple, tails: pd.DataFrame) -> pd.DataFrame:
        mixer, out, n = Mixer(), [], 0
        for t in tails.sort_values(["sequence_id", "source", "start"]).itertuples():
            mixer.account(t.source, t.share, t.credit)
            if t.ids:
                mixer.add(t.source, t.share, (t.doc_id, t.doc_tokens), t.start, t.ids)
        while mixer.total():
            out += _rows(mixer.fill(), (1 << 62) + (int(key[0]) << 32) + n)
            n += 1
        return _frame(out)

    schema = _PIECES.format(id=rows.schema["doc_id"].dataType.simpleString())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = write_table(rows.repartition(parts).mapInPandas(first_round, schema), fresh_dir(spark, "packing"))
    tails = packed.filter("ids IS NOT NULL").withColumn(
        "part", F.floor(F.col("sequence_id") / TASKS_PER_GROUP))
    rest = tails.groupBy("part").applyInPandas(lambda k, t: second_round(k, t), schema)
    return packed.filter("ids IS NULL").unionAll(rest).drop("ids", "share", "credit")
