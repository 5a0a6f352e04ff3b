"""Finds credentials in texts and tells live ones from copied examples.

Three kinds of strings always count: assignments to names like ``password``,
access keys, and long hexadecimal strings. Other opaque strings are candidates
if they look drawn at random; links, paths, slugs and UUIDs do not.
The whole corpus decides about them: an example from a manual turns up under
many owners or in many different texts, a live credential only in few of its own.
Copies of one text say nothing about that, so uses are told apart by the words
around the value. Every value is counted by the owners and repositories of its
distinct uses, and candidates that few of them hold are added.

Everything is DataFrame expressions. Texts are read once and never shuffled;
only positions and value hashes move. Values under a hot hash are spread.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linetally.operators.skew import salted_join
from linetally.session import materialize


@dataclass(frozen=True)
class SecretKind:
    """``pattern`` finds matches; those with fewer than ``least`` characters in ``group`` are dropped."""

    name: str
    pattern: str
    group: int = 0
    least: int = 1


#: Kinds that always count, in the order that breaks ties of position.
KINDS = (
    SecretKind("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretKind("access", "AKIA[A-Z0-9]{16,}"),
    SecretKind("hex", "[0-9a-f]{24,}"),
)
#: Opaque strings that count if few owners and repositories hold them.
OPAQUE = SecretKind("opaque", "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}+")
#: Stands for what other spans take when opaque strings are looked for. No text holds this character.
TAKEN = "\uffff"
UNTAKEN = SecretKind("opaque", OPAQUE.pattern.replace("=-]", f"={TAKEN}-]"))
#: Different characters that an opaque string needs, besides a letter and a digit.
OPAQUE_VARIETY = 10
#: Between these an opaque string has parts, as paths and slugs do.
SEPARATORS = "[+/_=-]+"
#: A change between letters and digits, or from a small letter to a capital. Random characters change often, words seldom.
CHANGE = "(?<=[a-z])[A-Z]|(?<=[A-Za-z])[0-9]|(?<=[0-9])[A-Za-z]"
#: Characters that an opaque string needs in parts that look random.
RANDOM_CHARACTERS = 16
#: UUIDs name things and open nothing by themselves.
UUID = "(?i)(?<![0-9a-z])[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}(?![0-9a-z])"
#: Beginnings that services give to their keys.
KEY_PREFIX = "(?<![A-Za-z0-9])(gh[opusr]_|github_pat_|glpat-|xox[abeprs]-|[rs]k_live_|AIza|eyJ)[A-Za-z0-9_-]{16}"
#: A value that more owners, or more repositories, use in different surroundings is a copied example.
MOST_OWNERS = 2
MOST_REPOSITORIES = 20
#: Characters on each side of a value that tell its uses apart, and words compared at a time.
SURROUNDINGS = 500
PHRASE = 3
#: Array items merged one after another.
BLOCK = 128
MASK = "[secret]"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often its lambda functions read it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _merged_before(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """For every place of an array, all values before it merged, 0 for none.

    Growing an array copies it, so this is done in blocks, then over the blocks.
    """

    def scan(items: Column, start: Column) -> Column:
        seen = F.struct(start.alias("at"), F.array().cast("array<int>").alias("out"))
        step = lambda s, item: F.struct(merge(s["at"], item).alias("at"), F.concat(s["out"], F.array(s["at"])).alias("out"))
        return F.aggregate(items, seen, step, lambda s: s["out"])

    def scan_all(blocks: Column) -> Column:
        starts = scan(F.transform(blocks, lambda block: F.aggregate(block, F.lit(0), merge)), F.lit(0))
        return F.flatten(F.zip_with(blocks, starts, scan))

    def cut(items: Column) -> Column:
        first = F.sequence(F.lit(0), F.floor(F.size(items) / BLOCK).cast("int"))
        return F.transform(first, lambda at: F.slice(items, at * BLOCK + 1, BLOCK))

    return _once(_once(values, cut), scan_all)


def _chunks(text: Column) -> Column:
    """The text in pieces of equal length, so that a place in it is reached without reading from the start."""
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{SURROUNDINGS}}}"), F.lit(0))


def _cut(chunks: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, of which the latter may lie behind its end."""
    first = F.floor(start / SURROUNDINGS).cast("int")
    count = F.floor(end / SURROUNDINGS).cast("int") - first + 1
    return F.substring(F.array_join(F.slice(chunks, first + 1, count), ""), start - first * SURROUNDINGS + 1, end - start)


def _replaced(chunks: Column, spans: Column, fill: Callable[[Column, Column], Column]) -> Column:
    """The text with each of the sorted ``spans`` replaced by ``fill``, given the span and where earlier ones end."""
    ends = _merged_before(F.transform(spans, lambda span: span["end"]), lambda at, end: F.greatest(at, end))
    parts = F.zip_with(spans, ends, lambda span, at: F.concat(_cut(chunks, at, F.greatest(at, span["start"])), fill(span, at)))
    last = F.array_max(F.transform(spans, lambda span: span["end"]))
    return F.concat(F.array_join(parts, ""), _cut(chunks, last, last + F.size(chunks) * SURROUNDINGS))


NO_SPANS = "array<struct<start:int,rank:int,end:int,value:bigint>>"


def _spans(text: Column, kind: SecretKind, rank: int, wanted: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """All matches as structs of start, rank, end and value hash, in code points, end exclusive."""
    pattern = F.lit(kind.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(kind.group))
    # The text between the matches gives their positions; after the last stands one more.
    gaps = F.slice(F.split(text, kind.pattern, -1), 1, F.size(matches))
    parts = F.arrays_zip(F.transform(gaps, F.length).alias("gap"), F.transform(matches, F.length).alias("length"), values.alias("value"))
    before = _merged_before(F.transform(parts, lambda part: part["gap"] + part["length"]), lambda at, size: at + size)

    def span(part: Column, at: Column) -> Column:
        start = at + part["gap"]
        place = F.struct(start.alias("start"), F.lit(rank).alias("rank"), (start + part["length"]).alias("end"), F.xxhash64(part["value"]).alias("value"))
        return F.when((F.length(part["value"]) >= kind.least) & wanted(part["value"]), place)

    return F.when(text.rlike(kind.pattern), F.array_compact(F.zip_with(parts, before, span))).otherwise(F.array().cast(NO_SPANS))


def _is_opaque(value: Column) -> Column:
    return ~F.contains(value, F.lit(TAKEN)) & _is_various(value) & _is_random(value)


def _is_various(value: Column) -> Column:
    return value.rlike("[0-9]") & value.rlike("[A-Za-z]") & (F.size(F.array_distinct(F.split(value, ""))) >= OPAQUE_VARIETY)


def _is_random(value: Column) -> Column:
    """Whether enough of ``value`` lies in parts without words, or it begins like a known key."""

    def random_characters(part: Column) -> Column:
        changes, size = F.regexp_count(part, F.lit(CHANGE)), F.length(part)
        # Fewer kinds of characters leave fewer changes to see.
        every = F.when(part.rlike("[a-z]") & part.rlike("[A-Z]"), 4).when(part.rlike("[a-z]"), 5).otherwise(7)
        return F.when((changes >= 2) & (changes * every >= size), size).otherwise(0)

    parts = F.split(F.regexp_replace(value, UUID, "-"), SEPARATORS)
    found = F.aggregate(parts, F.lit(0), lambda total, part: total + random_characters(part))
    return (found >= RANDOM_CHARACTERS) | value.rlike(KEY_PREFIX)


def _use(chunks: Column, span: Column) -> Column:
    """The least hash of the phrases around a span.

    Equal for copies of a text, and nearly always where a few words of a copy
    differ; seldom equal for different texts that share only a short passage.
    """
    before = F.greatest(F.lit(0), span["start"] - SURROUNDINGS)
    around = F.concat_ws(" ", _cut(chunks, before, span["start"]), _cut(chunks, span["end"], span["end"] + SURROUNDINGS))

    def least(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(words) - PHRASE + 1))
        return F.array_min(F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, PHRASE))))

    return _once(F.split(F.trim(F.lower(around)), r"\s+"), least)


def ownership(spans: DataFrame) -> DataFrame:
    """Per value: distinct owners of its uses, and distinct repositories summed over them. A null owner counts as one.

    A use that several rows share counts for one of them.
    """
    uses = spans.groupBy("value", "use").agg(F.min(F.struct("owner", "repository")).alias("first"))
    per_owner = uses.select("value", "first.*").distinct().groupBy("value", "owner").agg(F.count("*").alias("held"))
    return per_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("held").alias("repositories"))


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source", repository: str = "doc_id") -> DataFrame:
    """The key and ``spans`` of every row of ``docs``.

    Spans are sorted structs of ``start``, ``rank`` (place in ``KINDS``; opaque
    strings come after them), ``end``, ``value`` (hash), ``owners``,
    ``repositories`` and ``copied``: whether more than ``MOST_OWNERS`` owners or
    ``MOST_REPOSITORIES`` repositories use the value in different texts. Spans of ``KINDS`` are reported either way, opaque strings only if
    not copied. Null and empty texts have no spans; repeated rows each get a row
    but count once; other columns are ignored; no rows give no rows.
    """
    body = F.coalesce(F.col("_text"), F.lit(""))
    rows = docs.select(
        F.col(key).alias("_key"), F.col(owner).alias("owner"), F.col(repository).alias("repository"), F.col(text).alias("_text")
    )
    base = rows.withColumn("base", F.sort_array(F.concat(*(_spans(body, kind, rank) for rank, kind in enumerate(KINDS)))))
    suspect = (F.size("base") > 0) | body.rlike(OPAQUE.pattern)
    base = base.withColumn("chunks", F.when(suspect, _chunks(body)))
    taken = lambda span, at: F.repeat(F.lit(TAKEN), F.greatest(F.lit(0), span["end"] - F.greatest(at, span["start"])))
    base = base.withColumn("rest", F.when(F.size("base") > 0, _replaced(F.col("chunks"), F.col("base"), taken)).otherwise(body))
    base = base.withColumn("all", F.concat("base", _spans(F.col("rest"), UNTAKEN, len(KINDS), _is_opaque)))
    spans = F.transform("all", lambda span: span.withField("use", _use(F.col("chunks"), span)))
    found = materialize(base.select(F.monotonically_increasing_id().alias("_row"), "_key", "owner", "repository", spans.alias("spans")))
    spans = found.select("_row", "_key", "owner", "repository", F.inline("spans"))
    judged = salted_join(ownership(spans), spans.drop("owner", "repository", "use"), "value")
    judged = judged.withColumn("copied", (F.col("owners") > MOST_OWNERS) | (F.col("repositories") > MOST_REPOSITORIES)).where((F.col("rank") < len(KINDS)) | ~F.col("copied"))
    span = F.struct("start", "rank", "end", "value", "owners", "repositories", "copied")
    listed = judged.groupBy("_row").agg(F.sort_array(F.collect_list(span)).alias("spans"))
    touched = found.where(F.size("spans") > 0).select("_row", "_key").join(listed, "_row", "left")
    nothing = F.array().cast(listed.schema["spans"].dataType)
    clean = found.where(F.size("spans") == 0).select("_key", nothing.alias("spans"))
    return touched.select("_key", F.coalesce("spans", nothing).alias("spans")).unionByName(clean).withColumnRenamed("_key", key)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    names = F.array(*(F.lit(kind.name) for kind in (*KINDS, OPAQUE)))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"])), ",")


def _masked(text: Column, spans: Column) -> Column:
    """``text`` with each span, or the part of it after an earlier span, replaced by one ``MASK``."""
    mask = lambda span, at: F.when(span["start"] >= at, MASK).otherwise("")
    return F.when(F.size(spans) > 0, _once(_chunks(text), lambda chunks: _replaced(chunks, spans, mask))).otherwise(text)


def mask_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text", owner: str = "source") -> DataFrame:
    """``docs`` with every span that ``scan_secrets`` reports replaced by ``MASK``.

    All rows and columns stay. Spans that touch become one mask. Only texts that
    match a pattern are joined to their spans; the others pass through unmoved.
    """
    names = docs.columns
    matches = reduce(or_, (F.col(text).rlike(kind.pattern) for kind in (*KINDS, OPAQUE)))
    rows = docs.select(F.expr("struct(*)").alias("_doc"), F.coalesce(matches, F.lit(False)).alias("_suspect"))
    # Rows equal in key and text have equal spans, so this id also serves null and repeated keys.
    suspects = rows.where("_suspect").withColumn("_id", F.xxhash64(f"_doc.{key}", f"_doc.{text}"))
    scanned = suspects.select(
        "_id", F.col(f"_doc.{key}").alias("_repository"), F.col(f"_doc.{owner}").alias("_owner"), F.col(f"_doc.{text}").alias("_text")
    ).dropDuplicates(["_id"])
    spans = scan_secrets(scanned, "_id", "_text", "_owner", "_repository")
    body = _masked(F.col(f"_doc.{text}"), F.col("spans"))
    masked = suspects.join(spans, "_id").select(F.col("_doc").withField(text, body).alias("_doc"))
    return rows.where("not _suspect").select("_doc").unionByName(masked).select(*(F.col("_doc")[name].alias(name) for name in names))
