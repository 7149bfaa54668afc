"""Find secrets: known formats, and tokens that look like random data.

Long tokens get an encoding (hex, base32 or base64) and a battery of tests for
random symbols: chi-squared uniformity over the alphabet, runs about its
middle, and serial correlation. A token counts as random if no test speaks
against it and if an ordinary token would hardly have its symbols. The latter
chance is a p-value from the letter pairs and the changes of case, digits and
signs in the corpus's own tokens, and the Benjamini-Hochberg rule, applied to all
tokens of about the same length in the whole corpus, keeps the share of false
findings below a level; short tokens, which prove little, so need more evidence.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowform.llm.common import stored, text_key

ASSIGNED = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
TOKEN = r"[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")

HEX_DIGITS = "0123456789abcdef"
BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE64_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
#: Most often that a symbol of an ordinary token is taken to be of the same class as the one before.
MOST_STAY = 0.9
#: Share of the letters of ordinary tokens that follow no pattern.
ODD = 0.2
#: Standard deviations within which a random token's test results lie.
BOUND = 3.3
#: p-values are counted in bins of a tenth of a decimal power; the last holds all smaller ones.
LAST_BIN = 400


def _spans(text: Column, pattern: str, kind: str, keep=lambda match: F.lit(True)) -> Column:
    """Start, kind, end and text of the leftmost non-overlapping matches that ``keep`` accepts."""
    parts = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"),
        F.transform(F.split(text, pattern), F.length).alias("gap"),
    )
    span = lambda at, m: F.struct(at.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), (at + F.length(m)).alias("end"), m.alias("text"))
    none = F.array().cast("array<struct<start:int,kind:int,end:int,text:string>>")
    step = lambda got, part: F.struct(
        (got["at"] + part["gap"] + F.coalesce(F.length(part["match"]), F.lit(0))).alias("at"),
        F.when(part["match"].isNotNull(), F.concat(got["found"], F.array(span(got["at"] + part["gap"], part["match"])))).otherwise(got["found"]).alias("found"),
    )
    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step)["found"]
    return F.when(text.rlike(pattern), F.filter(found, lambda s: keep(s["text"]))).otherwise(none)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _tested(tokens: DataFrame) -> DataFrame:
    """Test each token: ``random`` if no test of its symbols rejects it. ``plain`` is its text in base64 digits.

    Keys made without repeated symbols are more even than chance, and pass.
    """
    is_hex, is_base32 = F.col("text").rlike("^([0-9a-f]+|[0-9A-F]+)$"), F.col("text").rlike("^[A-Z2-7]+$")
    pick = lambda a, b, c: F.when(is_hex, F.lit(a)).when(is_base32, F.lit(b)).otherwise(F.lit(c))
    tokens = tokens.select(
        "*", F.length("text").alias("n"), pick(16, 32, 64).alias("size"), pick(HEX_DIGITS, BASE32_DIGITS, BASE64_DIGITS).alias("digits"),
        F.translate("text", "-_", "+/").alias("plain"), F.when(is_hex, F.lower("text")).otherwise(F.translate("text", "-_", "+/")).alias("coded"),
    )
    tokens = tokens.withColumn("symbols", F.array_remove(F.split("coded", ""), ""))
    held = lambda c: (F.col("n") - F.length(F.replace(F.col("coded"), c, F.lit("")))).cast("double")
    squares = F.transform(F.array_distinct("symbols"), lambda c: held(c) * held(c))
    centred = F.transform("symbols", lambda c: F.position(c, F.col("digits")) - (F.col("size") + 1) / 2)
    tokens = tokens.select("*", (F.col("size") / F.col("n") * _total(squares) - F.col("n")).alias("chi2"), centred.alias("x"))
    pairs = F.zip_with(F.slice("x", F.lit(1), F.col("n") - 1), F.slice("x", F.lit(2), F.col("n") - 1), lambda a, b: a * b)
    tokens = tokens.withColumn("pairs", pairs)
    free, steps = F.col("size") - 1, F.col("n") - 1
    turns = F.size(F.filter("pairs", lambda p: p < 0))
    uneven = (F.col("chi2") - free) / F.sqrt(2 * free)
    runs = (2 * turns - steps) / F.sqrt(steps)
    serial = _total(F.col("pairs")) * 12 / ((F.col("size") * F.col("size") - 1) * F.sqrt(steps))
    return tokens.select(
        "key", "start", "end", "n", "size", "plain",
        ((uneven < BOUND) & (F.abs(runs) < BOUND) & (F.abs(serial) < BOUND)).alias("random"),
        F.least(F.lit(12), F.floor(F.log2(F.col("n") / 20.0) * 2)).cast("int").alias("length_class"),
    )


def _pair_codes(plain: str) -> Column:
    """One number for each two neighbouring symbols of a text in base64 digits."""
    places = F.transform(F.array_remove(F.split(plain, ""), ""), lambda c: F.position(c, F.lit(BASE64_DIGITS)) - 1)
    steps = F.length(plain) - 1
    return F.zip_with(F.slice(places, F.lit(1), steps), F.slice(places, F.lit(2), steps), lambda a, b: a * 64 + b)


def _word_costs(pairs: dict[int, int]) -> list[float]:
    """For each pair of symbols, -log10 of the chance that the second follows the first in ordinary tokens.

    A symbol stays in its class (upper case, lower case, digit, other) or changes
    it; a letter then follows from the letter before, whatever the case of both.
    ``ODD`` of the letters are free, so that a few odd pairs, as in names and
    abbreviations, do not make a token random.
    """
    group = lambda i: 0 if i < 26 else 1 if i < 52 else 2 if i < 62 else 3
    letter = lambda i: i % 26 if i < 52 else 26
    follows = [[1.0] * 26 for _ in range(27)]
    same, total = 100 * MOST_STAY, 100.0
    for pair, n in pairs.items():
        a, b = divmod(pair, 64)
        same, total = same + n * (group(a) == group(b)), total + n
        if b < 52:
            follows[letter(a)][letter(b)] += n
    stay = min(MOST_STAY, same / total)
    sums = [sum(row) for row in follows]

    def cost(a: int, b: int) -> float:
        change = stay if group(a) == group(b) else (1 - stay) / 3
        within = (1 - ODD) * follows[letter(a)][letter(b)] / sums[letter(a)] + ODD / 26 if b < 52 else 1 / 10 if b < 62 else 1 / 2
        return -math.log10(change * within)

    return [cost(a, b) for a in range(64) for b in range(64)]


def _weighed(tokens: DataFrame) -> DataFrame:
    """Add the ``bin`` of each token's p-value: how much likelier its symbols are at random than in an ordinary token.

    An ordinary token reaches a likelihood ratio of x with a chance of 1/x at most,
    for each of the three encodings. Pairs are counted over the different tokens
    that the tests reject, once a token, so that neither secrets nor copies nor
    very long tokens rule the counts.
    """
    ordinary = tokens.where(~F.col("random")).select("plain").distinct()
    counts = ordinary.select(F.explode(F.array_distinct(_pair_codes("plain"))).alias("pair")).groupBy("pair").count()
    costs = _word_costs({r["pair"]: r["count"] for r in counts.collect()})
    table = F.split(F.lit(" ".join(f"{c:.5f}" for c in costs)), " ").cast("array<double>")
    ratio = _total(F.transform(_pair_codes("plain"), lambda pair: F.get(table, pair))) - (F.col("n") - 1) * F.log10("size")
    tenths = F.when(F.col("random"), 10 * (ratio - math.log10(3))).otherwise(0.0)
    return tokens.select(
        "key", "start", "end", "length_class", F.greatest(F.lit(0), F.least(F.lit(LAST_BIN), F.floor(tenths))).cast("int").alias("bin")
    )


def _least_bins(tokens: DataFrame, level: float) -> dict[int, int]:
    """For each length class, the bin from which tokens are findings at this false-discovery level."""
    counts = tokens.groupBy("length_class", "bin").agg(F.count("*").alias("n"))
    own = Window.partitionBy("length_class")
    ranked = counts.select(
        "length_class", "bin", F.sum("n").over(own.orderBy(F.desc("bin"))).alias("rank"), F.sum("n").over(own).alias("all")
    )
    passing = ranked.where(F.pow(F.lit(10.0), -F.col("bin") / 10) <= level * F.col("rank") / F.col("all"))
    return {r["length_class"]: r["bin"] for r in passing.groupBy("length_class").agg(F.min("bin").alias("bin")).collect()}


def find_secrets(docs: DataFrame, level: float = 0.001) -> DataFrame:
    """All spans of every document, in order, keyed by ``key`` (its id and a hash of its text).

    ``spans`` holds start, kind (an index into ``KINDS``) and end, in code
    points, end exclusive. Random tokens are reported where no known format is.
    NULL and empty texts have no spans; rows equal in id and text get equal results.
    """
    text = F.coalesce("text", F.lit(""))
    value = lambda match: F.length(F.regexp_extract(match, ASSIGNED, 2)) >= 6
    known = F.concat(_spans(text, ASSIGNED, "assign", value), _spans(text, ACCESS_KEY, "access"), _spans(text, HEX, "hex"))
    found = stored(
        docs.select(text_key(F.col("doc_id"), F.col("text")).alias("key"), known.alias("known"), _spans(text, TOKEN, "random").alias("tokens"))
        .withColumn("tokens", F.filter("tokens", lambda t: ~F.exists("known", lambda k: (k["start"] < t["end"]) & (t["start"] < k["end"]))))
        .withColumn("known", F.transform("known", lambda s: s.dropFields("text"))),
        "secret-spans",
    )
    tested = stored(_tested(found.select("key", F.explode("tokens").alias("t")).select("key", "t.*")), "secret-tokens")
    tokens = stored(_weighed(tested), "secret-weights")
    least = _least_bins(tokens, level)
    passes = F.lit(False)
    for length_class, first in sorted(least.items()):
        passes = passes | ((F.col("length_class") == length_class) & (F.col("bin") >= first))
    random = F.struct("start", F.lit(KINDS.index("random")).alias("kind"), "end")
    picked = tokens.where(passes).groupBy("key").agg(F.collect_set(random).alias("more"))
    spans = F.sort_array(F.concat("known", F.coalesce("more", F.array().cast("array<struct<start:int,kind:int,end:int>>"))))
    return found.join(picked.hint("merge"), "key", "left").select("key", F.col("key.id").alias("doc_id"), spans.alias("spans"))


def _listed(spans: Column) -> Column:
    name = lambda s: F.element_at(F.array(*map(F.lit, KINDS)), s["kind"] + 1)
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", name(s), s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Number and places of the secrets in every document."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != KINDS.index("random"))
    return found.select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(_listed(base), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"),
    )
