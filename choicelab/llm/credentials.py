"""Find credentials in texts: known formats and strings of high entropy.

Known formats are assignments such as ``password = ...``, access key ids and
long hexadecimal strings. Further secrets are found by their randomness: a
window slides over each candidate string, its Shannon entropy is kept current
from the counts of the character that leaves and the one that enters, and the
highest value decides against the threshold of the string's character class.
Strings that an allow-list pattern matches are suppressed.

Everything is a column expression, so the scan runs inside the JVM without a
shuffle, and only texts that contain a candidate pay for its evaluation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = ("(?i:password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?"
          "([A-Za-z0-9+/_.=-]+)")
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
# A digit sets keys apart from long words.
CANDIDATE = "(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{24,}+"
ALLOWED = "(?i)example|placeholder|changeme|dummy|sample|x{6}|0{8}|12345678|abcdefgh|https?|www"

WINDOW = 20
# Candidates are judged in pieces of 256 characters; every window lies whole in one of them.
PIECE = f"(?s)(?=(.{{{WINDOW},256}})).{{1,{257 - WINDOW}}}"
# Least entropy in bits of some window, by character class.
HEX_BITS, DIGIT_BITS, MIXED_BITS = 3.0, 3.25, 3.7

KINDS = ["assign", "access", "hex", "entropy"]
SPAN_TYPE = "array<struct<start:int,kind:int,end:int>>"


def _matches(text: Column, pattern: str, kind: int, keep=None) -> Column:
    """Spans of the leftmost non-overlapping matches, in code points.

    Cutting the text at the matches leaves the gaps between them; the lengths
    of gaps and matches added up give the positions. ``keep`` may judge
    a match by its first group.
    """
    groups = F.regexp_extract_all(text, F.lit(pattern), F.lit(1 if keep is not None else 0))
    gaps = F.split(text, pattern, -1)
    parts = F.arrays_zip(gaps.alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
                         groups.alias("part"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN_TYPE).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        begin = state["at"] + F.char_length(part["gap"])
        end = begin + F.coalesce(F.char_length(part["match"]), F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end")))
        good = part["match"].isNotNull()
        if keep is not None:
            good = good & keep(part["part"])
        return F.struct(end.alias("at"),
                        F.when(good, F.concat(state["spans"], span)).otherwise(state["spans"])
                        .alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda s: s["spans"])
                  ).otherwise(F.array().cast(SPAN_TYPE))


def _count(window: Column, char: Column) -> Column:
    return (F.char_length(window) - F.char_length(F.replace(window, char, F.lit("")))).cast("double")


def _xlogx(n: Column) -> Column:
    return F.when(n > 1, n * F.log2(n)).otherwise(F.lit(0.0))


def peak_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy, in bits per character, of any ``window`` characters in a row.

    The sum of c * log2(c) over the character counts c is updated per step for
    the two characters that change. Null for strings shorter than the window.
    """
    chars = F.array_distinct(F.split(F.substring(string, 1, window), ""))
    first = F.aggregate(chars, F.lit(0.0), lambda a, c: a + F.when(
        c != "", _xlogx(_count(F.substring(string, 1, window), c))).otherwise(F.lit(0.0)))

    def slide(state: Column, at: Column) -> Column:
        inner = string.substr(at, F.lit(window - 1))  # what the old and new window share
        old, new = string.substr(at - 1, F.lit(1)), string.substr(at + (window - 1), F.lit(1))
        n_old, n_new = _count(inner, old), _count(inner, new)
        total = (state["sum"] - _xlogx(n_old + 1) + _xlogx(n_old)
                 + _xlogx(n_new + 1) - _xlogx(n_new))
        return F.struct(total.alias("sum"), F.least(state["least"], total).alias("least"))

    steps = F.when(F.char_length(string) > window,
                   F.sequence(F.lit(2), F.char_length(string) - (window - 1))
                   ).otherwise(F.array().cast("array<int>"))
    least = F.aggregate(steps, F.struct(first.alias("sum"), first.alias("least")), slide,
                        lambda s: s["least"])
    return F.when(F.char_length(string) >= window, F.log2(F.lit(float(window))) - least / window)


def is_random(string: Column, allowed: str = ALLOWED) -> Column:
    """Whether a candidate string is random enough for its class and not on the allow-list."""
    bits = (F.when(string.rlike("^[0-9]+$"), F.lit(DIGIT_BITS))
            .when(string.rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.lit(HEX_BITS))
            .otherwise(F.lit(MIXED_BITS)))
    return ~string.rlike(allowed) & (peak_entropy(string) >= bits)


def has_random_piece(string: Column, allowed: str = ALLOWED) -> Column:
    """Whether some piece of a candidate string has a digit and is random."""
    return F.exists(F.regexp_extract_all(string, F.lit(PIECE), F.lit(1)),
                    lambda piece: piece.rlike("[0-9]") & is_random(piece, allowed))


def find_secrets(docs: DataFrame, text_col: str = "text", allowed: str = ALLOWED) -> DataFrame:
    """Add the column ``secret_spans`` to ``docs``: start, kind and end of each span.

    ``kind`` is an index into ``KINDS``; positions are code points, the end is
    exclusive; spans are sorted by start, then kind. Null and empty texts give
    an empty array. An unbroken string of any length is one span if some piece
    of it is random; the allow-list suppresses only the pieces it matches. An
    existing column ``secret_spans`` is replaced; all other columns and
    repeated rows stay as they are.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    spans = F.concat(
        _matches(text, ASSIGN, 0, lambda value: F.char_length(value) >= 8),
        _matches(text, ACCESS, 1),
        _matches(text, HEX, 2),
        _matches(text, f"({CANDIDATE})", 3, lambda s: has_random_piece(s, allowed)))
    return docs.withColumn("secret_spans", F.array_sort(spans))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts per known format, a digest of their spans, and all spans, one row per document."""
    found = find_secrets(docs.select(F.col(id_col), F.col(text_col)), text_col)
    spans = F.col("secret_spans")

    def count(kind: int) -> Column:
        return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        F.col(id_col), count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(span_text(F.filter(spans, lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
        span_text(spans).alias("spans"), count(3).alias("n_entropy"))
