"""Finds credentials in texts by their form and by the entropy of sliding windows.

Everything is built from Spark's own string and array functions. Spans are
offsets in code points, the end exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tilewise.llm.quality import let
from tilewise.llm.storage import without
from tilewise.sources.tables import read_table

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{16,}"
HEX = "[0-9a-f]{24,}"
LONG_HEX = "[0-9a-f]{24}"

WINDOW = 20
CANDIDATE = "[A-Za-z0-9+/_=-]{20,}"
HAS_CANDIDATE = "(?=[A-Za-z+/_=-]{0,60}[0-9])" + CANDIDATE
# Least bits per character of a random-looking window, by the characters of the whole candidate.
CLASSES = (("^[0-9a-fA-F]+$", 3.0), ("^([0-9a-z_-]+|[0-9A-Z_-]+)$", 3.5), ("", 3.8))
# Long strings that are no secrets: words, numbers and dates, UUIDs, paths of words, placeholders.
ALLOWED = (r"^[^0-9]+$|^[0-9+/_=-]+$|^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"
           r"|^(?!.*([A-Za-z][0-9]|[0-9][A-Za-z]))[A-Za-z0-9/_=-]*$|(?i:example|sample|dummy|placeholder|xxxx|0123456789|abcdefgh)")
KINDS = ("assign", "access", "hex", "entropy")
RANDOM = KINDS.index("entropy")

CHUNK, BLOCK = 256, 1 << 14  # places handled together by running(), characters by pieces()

SPAN = "struct<start:int,kind:int,end:int>"


def running(values: Column, join, chunk: int = CHUNK) -> Column:
    """What ``join`` makes of all integers before each place, beginning with 0.

    Works in chunks and then over the chunks' results: an aggregate that builds
    up a list copies it at every step, which is cheap only for short lists.
    """
    def pass_over(part: Column) -> Column:
        begin = F.struct(F.lit(0).alias("now"), F.array().cast("array<int>").alias("before"))
        return F.aggregate(part, begin, lambda s, x: F.struct(join(s["now"], x).cast("int").alias("now"), F.concat(s["before"], F.array(s["now"])).alias("before")))

    def chained(parts: Column) -> Column:
        earlier = pass_over(F.transform(parts, lambda p: p["now"]))["before"]
        return F.flatten(F.zip_with(parts, earlier, lambda p, e: F.transform(p["before"], lambda x: join(x, e))))

    chunks = lambda v: F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / chunk)), lambda k: pass_over(F.slice(v, (k * chunk + 1).cast("int"), chunk)))
    return let(values, lambda v: F.when(F.size(v) > 0, let(chunks(v), chained)).otherwise(v))


def located(text: Column, pattern: str, group: int = 0) -> Column:
    """All matches as (start, end, value), ``value`` being a group's content.

    The texts between matches give the offsets: splitting finds the same matches as extracting.
    """
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("hit"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
    parts = F.filter(F.transform(parts, lambda p: F.struct(F.length(p["gap"]).alias("gap"), F.length(p["hit"]).alias("long"), p["value"].alias("value"))), lambda p: p["long"].isNotNull())
    before = lambda found: running(F.transform(found, lambda p: p["gap"] + p["long"]), lambda a, b: a + b)
    return let(parts, lambda found: F.zip_with(found, before(found), lambda p, at: F.struct(
        (at + p["gap"]).alias("start"), (at + p["gap"] + p["long"]).alias("end"), p["value"].alias("value"))))


def spans(text: Column, kind: str, present: str, pattern: str, least: int, group: int = 0) -> Column:
    """Spans of a kind whose group has ``least`` characters or more; ``present`` cheaply rules most texts out."""
    found = F.filter(located(text, pattern, group), lambda m: F.length(m["value"]) >= least)
    found = F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))
    return F.when(text.rlike(present), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def weight(count: Column) -> Column:
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def random_part(value: Column) -> Column:
    """First and last end of the windows whose entropy reaches the class's threshold (nulls without any).

    Entropy is log2(size) - sum(c * log2(c)) / size over character counts c. Moving the
    window by one changes only the counts of the leaving and the entering character.
    """
    threshold = F.lit(CLASSES[-1][1])
    for pattern, bits in reversed(CLASSES[:-1]):
        threshold = F.when(value.rlike(pattern), bits).otherwise(threshold)
    state = "struct<window:string,sum:double,at:int,first:int,last:int>"
    begin = F.struct(F.lit(""), F.lit(0.0), F.lit(0), F.lit(None).cast("int"), F.lit(None).cast("int")).cast(state)

    def times(window: Column, letter: Column) -> Column:
        return F.length(window) - F.length(F.replace(window, letter, F.lit("")))

    def leave(s: Column) -> Column:
        count = times(s["window"], F.substring(s["window"], 1, 1))
        full = F.length(s["window"]) == WINDOW
        return F.struct(F.when(full, F.substring(s["window"], 2, WINDOW)).otherwise(s["window"]).alias("window"),
                        F.when(full, s["sum"] - weight(count) + weight(count - 1)).otherwise(s["sum"]).alias("sum"))

    def enter(s: Column, kept: Column, letter: Column, least: Column) -> Column:
        count = times(kept["window"], letter)
        total = kept["sum"] - weight(count) + weight(count + 1)
        at = s["at"] + 1
        hit = (at >= WINDOW) & (F.log2(F.lit(float(WINDOW))) - total / WINDOW >= least)
        return F.struct(F.concat(kept["window"], letter), total, at, F.when(hit, F.coalesce(s["first"], at)).otherwise(s["first"]),
                        F.when(hit, at).otherwise(s["last"])).cast(state)

    return let(threshold, lambda least: F.aggregate(F.split(value, ""), begin, lambda s, letter: let(leave(s), lambda kept: enter(s, kept, letter, least))))


def entropy_spans(text: Column, allowed: str) -> Column:
    candidates = F.filter(located(text, CANDIDATE), lambda m: ~m["value"].rlike(allowed))
    scored = F.transform(candidates, lambda m: F.struct(m["start"].alias("start"), random_part(m["value"]).alias("part")))
    found = F.transform(F.filter(scored, lambda m: m["part"]["first"].isNotNull()), lambda m: F.struct(
        (m["start"] + m["part"]["first"] - WINDOW).alias("start"), F.lit(KINDS.index("entropy")).alias("kind"), (m["start"] + m["part"]["last"]).alias("end")))
    return F.when(text.rlike(HAS_CANDIDATE), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def with_secrets(docs: DataFrame, text: str = "text", column: str = "secrets", allowed: str = ALLOWED) -> DataFrame:
    """Adds the secrets of each text as an array of (start, kind, end), ordered by start and kind.

    ``kind`` is an index into :data:`KINDS`: assignments to names such as
    ``password``, cloud access keys, long hexadecimal strings, and random-looking
    strings that none of these covers and that don't match ``allowed``. Null and
    empty texts have none; every row is scanned by itself.
    """
    without(docs, column)
    content = F.coalesce(F.col(text), F.lit(""))
    known = F.concat(spans(content, "assign", ASSIGN, ASSIGN, 6, 2), spans(content, "access", "AKIA[A-Z0-9]{16}", ACCESS, 20), spans(content, "hex", LONG_HEX, HEX, 24))
    ends = lambda found: F.transform(found, lambda s: F.when(s["kind"] < RANDOM, s["end"]).otherwise(0))
    # In the order of their starts, a random string is covered if a span before it reaches its end.
    uncovered = lambda found: F.filter(F.zip_with(found, running(ends(found), F.greatest), lambda s, reached: F.when((s["kind"] < RANDOM) | (reached < s["end"]), s)), lambda s: s.isNotNull())
    return docs.withColumn(column, let(F.array_sort(F.concat(known, entropy_spans(content, allowed))), uncovered))


def pieces(text: Column, gaps: Column) -> Column:
    """The parts of a text at ``gaps`` (start, end), in order.

    A substring is counted off from the beginning of its text, so long texts are cut into blocks first.
    """
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.length(text) / BLOCK).cast("int")), lambda k: F.substring(text, k * BLOCK + 1, F.lit(BLOCK)))
    inside = lambda g, k: (F.greatest(g["start"] - k * BLOCK, F.lit(0)), F.least(g["end"] - k * BLOCK, F.lit(BLOCK)))
    cut = lambda b, g, k: F.substring(F.get(b, k), inside(g, k)[0] + 1, inside(g, k)[1] - inside(g, k)[0])
    block = lambda at: F.floor(at / BLOCK).cast("int")
    return let(blocks, lambda b: F.transform(gaps, lambda g: F.array_join(F.transform(F.sequence(block(g["start"]), block(g["end"])), lambda k: cut(b, g, k)), "")))


def redacted(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every secret, or run of overlapping ones, replaced by ``mark``."""
    last = F.array(F.struct(F.length(text).alias("start"), F.lit(0).alias("kind"), F.length(text).alias("end")))
    bounds = lambda s: F.zip_with(s, running(F.transform(s, lambda x: x["end"]), F.greatest), lambda x, reached: F.struct(reached.alias("start"), x["start"].alias("end"), (reached == 0).alias("first")))
    gaps = F.filter(let(F.concat(secrets, last), bounds), lambda g: g["first"] | (g["start"] <= g["end"]))
    return F.when(F.size(secrets) > 0, F.array_join(pieces(text, gaps), mark)).otherwise(text)


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents with their secrets blanked out and all columns as they were."""
    marked = with_secrets(docs, text, "_secrets")
    return marked.withColumn(text, redacted(F.col(text), F.col("_secrets"))).drop("_secrets")


def listed(secrets: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, positions and a digest of the secrets in every document."""
    found = with_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] < RANDOM)
    number = lambda k: F.size(F.filter("secrets", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    counts = [number(k) for k in range(RANDOM)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
