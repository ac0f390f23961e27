"""Remove every long byte string that occurs more than once in a corpus.

A byte goes when some string of ``LENGTH`` bytes that covers it also starts
anywhere else, in the same document or another one. Strings never cross
documents, and all are judged on the texts as given.

1. Anchors. Of the shorter strings in a window of ``LENGTH`` bytes, the one with
   the smallest hash is the window's anchor, so equal windows have equal
   anchors. Windows in a row with one anchor form a span.
2. Equal spans. Spans are sorted by anchor and content. Neighbours that are
   equal are repeated as a whole; an anchor that occurs once has no match. Very
   common anchors are dealt over ``PIECES`` pieces, which are put together from
   one span of each content.
3. Suffix arrays. What is left are the edges of matches: spans that share an
   anchor but differ. They are dealt over shards by their anchor. In each shard
   the suffixes are sorted by prefixes that double in length, and only groups
   that are not yet told apart are sorted again (Larsson-Sadakane). Suffixes
   that stay together up to ``LENGTH`` bytes are repeated strings. An anchor
   with too many edges for one shard is split; its shards then hand on one window
   of each content, and equal ones meet by their hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from choicelab.session import fresh_dir, write_table

LENGTH = 200
ANCHOR = 100
SHARD_BYTES = 2_000_000
# An anchor with more than one span in COMMON is dealt over PIECES pieces. Such anchors are looked
# for in a sample of the texts; which of them are found changes the balance, never the result.
COMMON = 1000
PIECES = 64
SAMPLE = 0.02

_BASE = 0x9E3779B97F4A7C15
_PLACE_BITS = np.uint64(20)
_STEP = 1 << 19  # windows handled at once; their places fit into _PLACE_BITS
_POWERS: list[np.ndarray] = []


def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2^64."""
    if not _POWERS:
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(_STEP + 2 * LENGTH, base, np.uint64)
            steps[0] = 1
            _POWERS.append(np.multiply.accumulate(steps))
    return _POWERS[0], _POWERS[1]


def spans_of(data: bytes) -> list[tuple[int, int, int, int, int]]:
    """Spans of a text: (first window, number of windows, place of the anchor, anchor hash, span hash)."""
    out = []
    up, down = _powers()
    for start in range(0, len(data) - LENGTH + 1, _STEP):
        part = data[start:start + _STEP + LENGTH - 1]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((np.frombuffer(part, np.uint8).astype(np.uint64) + np.uint64(1)) * up[:len(part)], out=sums[1:])
        n = len(part) - ANCHOR + 1
        mixed = (sums[ANCHOR:] - sums[:-ANCHOR]) * down[:n]
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(_BASE)
        least = (mixed >> _PLACE_BITS << _PLACE_BITS) | np.arange(n, dtype=np.uint64)
        reach, wide = LENGTH - ANCHOR + 1, 1
        while 2 * wide <= reach:
            least = np.minimum(least[:-wide], least[wide:])
            wide *= 2
        if wide < reach:
            least = np.minimum(least[:len(least) - (reach - wide)], least[reach - wide:])
        place = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        firsts = np.concatenate(([0], np.flatnonzero(place[1:] != place[:-1]) + 1))
        counts = np.diff(np.append(firsts, len(place)))
        for a, k, p in zip(firsts.tolist(), counts.tolist(), place[firsts].tolist(), strict=True):
            out.append((start + a, k, p - a, xxhash.xxh3_64_intdigest(part[p:p + ANCHOR]),
                        xxhash.xxh3_64_intdigest(part[a:a + k - 1 + LENGTH], p - a)))
    return out


def _encoded(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def _find_spans(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for at in range(0, len(batch), 500):
            some = batch.iloc[at:at + 500]
            found = [spans_of(_encoded(t)) for t in some["text"]]
            sizes = [len(f) for f in found]
            table = np.array([s for f in found for s in f], np.uint64).reshape(-1, 5).view(np.int64)
            yield pd.DataFrame({"id": some["id"].repeat(sizes).array, "hash": some["hash"].repeat(sizes).array,
                                "first": table[:, 0], "n": table[:, 1], "place": table[:, 2],
                                "anchor": table[:, 3], "span": table[:, 4]})


def same_prefixes(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """Rank of every suffix by its first ``length`` bytes; equal ranks mean equal prefixes.

    ``length`` lies between 8 and twice the largest power of two up to it.
    """
    n = len(data)
    padded = np.concatenate((data, np.zeros(8, np.uint8))).astype(np.uint64)
    words = np.zeros(n, np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k:n + k]
    order = np.argsort(words, kind="stable")
    ranks = np.zeros(n + length, np.int64)  # what lies past the end sorts first
    _set_ranks(ranks, order, words[order], np.zeros(n, np.int64))
    known = 8
    while known < length:
        step = min(known, length - known)
        sizes = np.bincount(ranks[:n])
        rest = np.flatnonzero(sizes[ranks[:n]] > 1)
        if not len(rest):
            break
        both = ranks[rest].astype(np.uint64) * np.uint64(n + 1) + ranks[rest + step].astype(np.uint64)
        order = np.argsort(both, kind="stable")
        _set_ranks(ranks, rest[order], both[order], ranks[rest[order]])
        known += step
    return ranks[:n]


def _set_ranks(ranks: np.ndarray, order: np.ndarray, keys: np.ndarray, old: np.ndarray) -> None:
    """Number sorted suffixes by the start of their group, within the group they came from."""
    at = np.arange(len(order))
    new_group = np.concatenate(([True], old[1:] != old[:-1]))[:len(order)]
    new_key = np.concatenate(([True], keys[1:] != keys[:-1]))[:len(order)]
    group_start = np.maximum.accumulate(np.where(new_group, at, 0))
    key_start = np.maximum.accumulate(np.where(new_key, at, 0))
    base = np.where(old > 0, old, 1)
    ranks[order] = base + key_start - group_start


def _match_edges(rows: pd.DataFrame) -> pd.DataFrame:
    """Repeated stretches of the spans of one shard (``key`` 0).

    The shard of a split anchor also returns one window of each content under
    its hash; ``alone`` says that the shard has no second one, so that a match
    elsewhere decides.
    """
    rows = rows.reset_index(drop=True)
    joined = b"".join(rows["bytes"])
    begins = np.concatenate(([0], np.cumsum(rows["bytes"].str.len().to_numpy())[:-1])).astype(np.int64)
    counts, known = rows["n"].to_numpy(), rows["known"].to_numpy(bool)
    row = np.repeat(np.arange(len(rows)), counts)
    inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    places, at = begins[row] + inner, rows["first"].to_numpy()[row] + inner
    ranks = same_prefixes(np.frombuffer(joined, np.uint8))[places]

    def found(row: np.ndarray, start: np.ndarray, end: np.ndarray, key, alone) -> pd.DataFrame:
        return pd.DataFrame({"id": rows["id"].array[row], "hash": rows["hash"].array[row], "start": start,
                             "end": end, "key": key, "alone": alone})

    hit = np.flatnonzero((np.bincount(ranks)[ranks] > 1) & ~known[row])
    is_first = np.ones(len(hit), bool)
    is_first[1:] = (np.diff(row[hit]) != 0) | (np.diff(at[hit]) != 1)
    firsts, lasts = hit[is_first], hit[np.roll(is_first, -1)]
    stretches = found(row[firsts], at[firsts], at[lasts] + LENGTH, 0, False)
    if rows["parts"].iloc[0] == 1:
        return stretches
    _, one, sizes = np.unique(ranks, return_index=True, return_counts=True)
    keys = [xxhash.xxh3_64_intdigest(joined[k:k + LENGTH]) | 1 for k in places[one].tolist()]
    windows = found(row[one], at[one], at[one] + LENGTH, np.array(keys, np.uint64).view(np.int64),
                    (sizes == 1) & ~known[row[one]])
    return pd.concat([stretches, windows])


def _span_bytes(text: Column, spans: Column) -> Column:
    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series, found: pd.Series) -> pd.Series:
        out = []
        for text, marks in zip(texts, found, strict=True):
            data = _encoded(text)
            out.append([data[s["first"]:s["first"] + s["n"] - 1 + LENGTH] for s in marks])
        return pd.Series(out)

    return cut(text, spans)


def _compare_spans(texts: DataFrame) -> DataFrame:
    """Spans that share their anchor with others: id, hash, first, n, anchor, known and edge.

    ``known`` spans are repeated as a whole. Of equal spans, one is an ``edge``
    and stands for all where different spans are compared.
    """
    spark = texts.sparkSession
    found = f"id {texts.schema['id'].dataType.simpleString()}, hash long, first int, n int, place int, anchor long, span long"
    sample = write_table(texts.sample(SAMPLE, seed=1).mapInPandas(_find_spans, found).groupBy("anchor").count(),
                         fresh_dir(spark, "suffix_dedup"))
    least = max(1, (sample.agg(F.sum("count")).first()[0] or 0) / COMMON)
    common = [r["anchor"] for r in sample.filter(F.col("count") > least).collect()]  # fewer than COMMON

    piece = F.when(F.col("anchor").isin(common), F.pmod(F.xxhash64("id", "hash", "first"), F.lit(PIECES))).otherwise(-1)
    spans = texts.mapInPandas(_find_spans, found).withColumn("piece", piece)
    order = Window.partitionBy("anchor", "piece").orderBy("place", "span")
    this = F.struct("place", "span")
    before, after = F.col("before"), F.col("after")
    like_before, like_after = before.eqNullSafe(this), after.eqNullSafe(this)
    is_edge = (before.isNotNull() & ~like_before) | (after.isNotNull() & ~like_after)
    is_dealt = F.col("piece") >= 0
    marked = (spans.select("*", F.lag(this).over(order).alias("before"), F.lead(this).over(order).alias("after"))
              .filter(is_dealt | before.isNotNull() | after.isNotNull())
              .select("id", "hash", "first", "n", "anchor", (like_before | like_after).alias("known"),
                      F.when(is_dealt, ~like_before).otherwise(is_edge).alias("edge"),
                      F.when(is_dealt, this).alias("content")))
    marked = write_table(marked, fresh_dir(spark, "suffix_dedup"))

    # The first span of each content in each piece: at most PIECES of them meet here.
    row = F.struct("id", "hash", "first", "n", "known")
    met = (marked.filter("edge AND content IS NOT NULL").groupBy("anchor", "content")
           .agg(F.collect_list(row).alias("rows")).select("anchor", F.size("rows").alias("pieces"), F.posexplode("rows")))
    columns = ["id", "hash", "first", "n", "anchor", "known", "edge"]
    return marked.filter("NOT edge OR content IS NULL").select(columns).unionByName(met.select(
        "col.id", "col.hash", "col.first", "col.n", "anchor", (F.col("col.known") | (F.col("pieces") > 1)).alias("known"),
        (F.col("pos") == 0).alias("edge")))


def repeated_stretches(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """All repeated strings as (id, hash, stretches); ``hash`` is that of the text."""
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col)).alias("hash"), F.col(text_col).alias("text"))
    marked = _compare_spans(texts.filter(F.octet_length("text") >= LENGTH))
    whole = marked.filter("known").select("id", "hash", F.col("first").alias("start"),
                                          (F.col("first") + F.col("n") - 1 + LENGTH).alias("end"))
    wanted = marked.filter("edge").groupBy("id", "hash").agg(
        F.collect_set(F.struct("first", "n", "anchor", "known")).alias("spans"))
    own = texts.withColumnsRenamed({"id": "own_id", "hash": "own_hash"})
    edges = (wanted.join(own, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("hash") == F.col("own_hash")))
             .select("id", "hash", "spans", _span_bytes(F.col("text"), F.col("spans")).alias("bytes"))
             .select("id", "hash", F.explode(F.arrays_zip("spans", "bytes")).alias("s"))
             .select("id", "hash", "s.spans.*", "s.bytes"))
    edges = write_table(edges, fresh_dir(spark, "suffix_dedup"))

    size = F.sum(F.octet_length("bytes"))
    shards = 1 + int((edges.agg(size).first()[0] or 0) // SHARD_BYTES)
    large = write_table(edges.groupBy("anchor").agg(F.ceil(size / SHARD_BYTES).cast("int").alias("parts"))
                        .filter("parts > 1"), fresh_dir(spark, "suffix_dedup"))
    dealt = edges.join(large, "anchor", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    found = write_table(
        dealt.groupBy(F.pmod("anchor", F.lit(shards)).alias("shard"), F.when(F.col("parts") > 1, F.col("anchor")).alias("split"),
                      F.pmod(F.xxhash64("id", "first"), F.col("parts")).alias("part"))
        .applyInPandas(lambda rows: _match_edges(rows),
                       f"id {texts.schema['id'].dataType.simpleString()}, hash long, start int, end int, key long, alone boolean"),
        fresh_dir(spark, "suffix_dedup"))
    # Every shard of an anchor has one window of a content, so these lists are as short as it has shards.
    across = (found.filter("key <> 0").groupBy("key")
              .agg(F.count("*").alias("shards"), F.collect_list(F.when(F.col("alone"), F.struct("id", "hash", "start", "end")))
                   .alias("windows")).filter("shards > 1").select(F.explode("windows").alias("w")).select("w.*"))
    stretches = whole.unionAll(found.filter("key = 0").select("id", "hash", "start", "end")).unionAll(across)
    return stretches.groupBy("id", "hash").agg(F.collect_set(F.struct("start", "end")).alias("stretches"))


def kept_bytes(data: bytes, stretches: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of a text, and the number of stretches removed after joining those that touch."""
    parts, at, n, end = [], 0, 0, -1
    for a, b in sorted(stretches):
        if a > end:
            n += 1
            parts.append(data[at:a])
        end = at = max(end, b)
    return b"".join(parts) + data[at:], n


def remove_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``kept`` (the remaining bytes), ``n_bytes`` and ``n_spans`` removed.

    Null texts are empty, and texts shorter than ``LENGTH`` bytes stay whole.
    Rows that repeat an id are documents of their own, so rows repeated in full
    lose everything that is long enough. Other columns are ignored. An empty
    table gives an empty result.
    """
    found = repeated_stretches(docs, id_col, text_col)

    @F.pandas_udf("kept binary, n_bytes long, n_spans long")
    def remove(texts: pd.Series, marks: pd.Series) -> pd.DataFrame:
        out = []
        for text, spans in zip(texts, marks, strict=True):
            data = _encoded(text)
            kept, n = kept_bytes(data, [(s["start"], s["end"]) for s in spans] if spans is not None else [])
            out.append((kept, len(data), n))
        return pd.DataFrame(out, columns=["kept", "n_bytes", "n_spans"])

    own = docs.select(F.col(id_col).alias("own_id"), F.xxhash64(F.col(text_col)).alias("own_hash"), F.col(text_col).alias("text"))
    joined = own.join(found, F.col("id").eqNullSafe(F.col("own_id")) & (F.col("hash") == F.col("own_hash")), "left")
    return joined.select(F.col("own_id").alias(id_col), remove("text", "stretches").alias("r")).select(id_col, "r.*")


def removal_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How much every document loses, and a digest of what it keeps."""
    left = remove_repeated_strings(docs, id_col, text_col)
    return left.select(id_col, "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
                       "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
