"""Quality rules for documents: base measures of each text, and lines that recur across a host.

Lines are normalised and hashed; for every host Spark counts the documents that
hold each line. Lines above the limit are template text (menus, licence lines,
footers) and are removed; a document that loses most of its text is rejected.
Copies of one document also repeat all its lines, so that each group of near copies
counts as one document. Copies share most of the least hashes of their three-word
windows, also after edits; documents that only share a template seldom share two of
them. Lines over many length classes are template text as well. Copies are thus
left to deduplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowform.llm.common import stored, text_key, words

SYMBOLS = "#*$%&|<>"
#: Copies of each frequent line, so that a very common one is looked up in many tasks.
SALTS = 32
#: Least window hashes of a document; copies are told by any two of them.
SKETCH = 4


def _at(values: str, index: Column) -> Column:
    return F.get(F.col(values), index)


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def _repeated_words(frame: DataFrame) -> DataFrame:
    """Replace ``words`` by ``n_repeat_words``, words inside three-word windows that occur twice or more, and ``marks``, one for each two of the least window hashes."""
    window = lambda i: F.struct(F.xxhash64(_at("words", i), _at("words", i + 1), _at("words", i + 2)).alias("hash"), i.alias("at"))
    frame = frame.withColumn(
        "windows", F.when(F.col("n_words") >= 4, F.sort_array(F.transform(F.sequence(F.lit(0), F.col("n_words").cast("int") - 3), window)))
    )
    # Equal windows lie together, so the least hashes are the first ones that differ from the one before.
    new = F.filter("windows", lambda w, i: (i == 0) | (_at("windows", i - 1)["hash"] != w["hash"]))
    least = F.transform(F.slice(new, 1, SKETCH), lambda w: w["hash"])
    frame = frame.withColumn("least", least)
    pairs = [F.xxhash64(_at("least", F.lit(i)), _at("least", F.lit(j))) for j in range(1, SKETCH) for i in range(j)]
    held = F.slice(F.array(*pairs), 1, F.greatest(F.lit(0), F.call_function("div", F.size("least") * (F.size("least") - 1), F.lit(2)).cast("int")))
    frame = frame.withColumn("marks", F.when(F.size("least") > 1, held).otherwise(F.array(F.xxhash64("words")))).drop("least")
    same = lambda w, i: F.coalesce(_at("windows", i)["hash"] == w["hash"], F.lit(False))
    again = F.filter("windows", lambda w, i: F.when(i > 0, same(w, i - 1)).otherwise(False) | same(w, i + 1))
    frame = frame.withColumn("starts", F.sort_array(F.transform(again, lambda w: w["at"])))
    gap = lambda start, i: F.least(F.lit(3), F.coalesce(_at("starts", i + 1) - start, F.lit(3)))
    covered = _sum(F.transform("starts", gap))
    return frame.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("words", "windows", "starts")


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.trim(F.regexp_replace(line, r"[\s0-9]+", " "))))


def _measures(docs: DataFrame, host: str) -> DataFrame:
    """One thin row per document: base measures, and hash and length of each line with a word."""
    text = F.coalesce("text", F.lit(""))
    frame = docs.select(
        text_key(F.col("doc_id"), F.col("text")).alias("key"),
        F.col(host).alias("host"),
        words(F.col("text")).alias("words"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
    )
    frame = frame.select(
        "key", "host", "words", "n_symbols",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("lines", lambda line: F.struct(_line_hash(line).alias("hash"), F.length(line).alias("chars"))).alias("lines"),
    )
    return _repeated_words(frame)


def _salted(frame: DataFrame) -> DataFrame:
    return frame.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def _copy_groups(measured: DataFrame) -> DataFrame:
    """``key`` and ``copies`` (a name for the group) of every document that shares a mark with another.

    Each mark points to the most frequent mark that its documents hold; so edited copies
    without the most frequent mark still find it through those that have it.
    """
    held = measured.select("key", F.explode(F.array_distinct("marks")).alias("mark"), F.pmod(F.xxhash64("key"), F.lit(SALTS)).cast("int").alias("salt"))
    frequent = held.groupBy("mark").agg(F.count("*").alias("n")).where("n > 1")
    shared = stored(held.join(_salted(frequent).hint("merge"), ["mark", "salt"]), "quality-marks")
    own = shared.groupBy("key").agg(F.max(F.struct("n", "mark")).alias("own"))
    named = stored(shared.join(own.hint("merge"), "key").select("key", "mark", "salt", "own"), "quality-marks")
    best = named.groupBy("mark").agg(F.max("own").alias("best"))
    return named.join(_salted(best).hint("merge"), ["mark", "salt"]).groupBy("key").agg(F.max("best")["mark"].alias("copies"))


def _template_lines(measured: DataFrame, least: int, share: float, most: int, lengths: int) -> DataFrame:
    """Host and hash of the lines that more documents hold than the host's limit allows."""
    length_class = F.pmod(F.floor(F.log(F.col("word_chars") + 1.0) / F.log(F.lit(1.1))), F.lit(64)).cast("int")
    lines = measured.select("key", "host", length_class.alias("class"), F.array_distinct("lines.hash").alias("hashes"))
    named = lines.join(_copy_groups(measured).hint("merge"), "key", "left").withColumn("copies", F.coalesce("copies", F.xxhash64("key")))
    held = named.select("host", "copies", "class", F.explode("hashes").alias("hash"))
    alike = held.groupBy("host", "hash", "copies").agg(F.count("*").alias("n"), F.bit_or(F.expr("shiftleft(1L, class)")).alias("classes"))
    counts = alike.groupBy("host", "hash").agg(
        F.sum("n").alias("documents"), F.count("*").alias("different"), F.bit_count(F.bit_or("classes")).alias("lengths"),
    )
    limits = measured.groupBy("host").agg(F.greatest(F.lit(least), F.least(F.count("*") * share, F.lit(most))).alias("limit"))
    over = F.col("c.host").eqNullSafe(F.col("l.host")) & (
        (F.col("different") > F.col("limit")) | (F.col("documents") > F.col("limit")) & (F.col("lengths") >= lengths)
    )
    return (
        counts.where((F.col("different") > least) | (F.col("documents") > least) & (F.col("lengths") >= lengths)).alias("c")
        .join(limits.alias("l"), over).select("c.host", "hash")
    )


def assess_documents(
    docs: DataFrame, host: str = "source", least_documents: int = 10, share: float = 0.001,
    most_documents: int = 500, lengths: int = 8, least_left: float = 0.3,
) -> DataFrame:
    """Base measures and verdict of every document, keyed by ``key`` (its id and a hash of its text).

    A line is template text if more than ``least_documents`` documents and more
    than ``share`` of its host's, or than ``most_documents``, hold it that are no copies of each other, or that fall
    into ``lengths`` length classes or more; ``template_lines`` lists the hashes of those in the document. A document is
    kept if it passes the base rules and at least ``least_left`` of its line
    characters remain. NULL and empty texts have no words and fail; documents
    without a host are counted together. Rows equal in id and text get equal results.
    """
    measured = stored(_measures(docs, host), "quality-measures")
    template = _template_lines(measured, least_documents, share, most_documents, lengths)
    held = measured.select("key", "host", F.posexplode("lines").alias("at", "line")).select(
        "key", "host", "at", "line.*", F.pmod(F.xxhash64("key"), F.lit(SALTS)).cast("int").alias("salt")
    )
    found = (
        held.alias("d")
        .join(_salted(template).hint("merge").alias("t"), (F.col("d.hash") == F.col("t.hash")) & (F.col("d.salt") == F.col("t.salt")) & F.col("d.host").eqNullSafe(F.col("t.host")))
        .groupBy("key").agg(F.collect_set(F.struct("at", "d.hash", "chars")).alias("found"))
        .select("key", F.array_distinct("found.hash").alias("template_lines"), _sum(F.col("found.chars")).alias("removed"))
    )
    n_words = F.col("n_words")
    most_removed = (1 - least_left) * _sum(F.col("lines.chars"))
    return (
        measured.join(found.hint("merge"), "key", "left")
        .withColumn("base_failed", (n_words < 50) | (100 * F.col("n_repeat_words") > 50 * n_words))
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("removed", F.lit(0)) <= most_removed))
        .select("key", F.col("key.id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                "n_repeat_words", "base_failed", "kept", "template_lines")
    )


def clean_documents(docs: DataFrame, host: str = "source", **limits: float) -> DataFrame:
    """The documents kept, with their columns, without template lines. ``n_chars``, if present, follows the text."""
    verdicts = assess_documents(docs, host, **limits).where("kept").select("key", "template_lines").dropDuplicates(["key"])
    joined = docs.select(F.struct("*").alias("doc"), text_key(F.col("doc_id"), F.col("text")).alias("key")).join(verdicts.hint("merge"), "key")
    left = F.array_join(
        F.filter(F.split("doc.text", "\n"), lambda line: ~F.array_contains("template_lines", _line_hash(line))), "\n"
    )
    text = F.when(F.col("template_lines").isNull(), F.col("doc.text")).otherwise(left)
    joined = joined.select("doc", text.alias("left"))
    new = {"text": F.col("left"), "n_chars": F.length("left").cast("long")}
    return joined.select(*(new.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return assess_documents(docs).drop("key", "template_lines")
