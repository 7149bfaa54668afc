"""Toxicity of texts, judged by their nearest labelled examples.

Words whose presence in the examples goes with a label make up the vocabulary; all
other words share one term, which stands for the rest of the text. Texts become
TF-IDF vectors, with document frequencies over the whole corpus. The examples lie in
an inverted index cut into blocks that know the greatest weight of each term. For a
text, blocks are searched from the most promising on, until no block left can hold a
nearer example: the neighbours are exact. Their labels vote by closeness, and they are
returned as evidence.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowform.llm.common import stored

WORD = re.compile(r"[^\W\d_]+")
#: Longer words are cut to this many letters, so that no term grows without bound.
WORD_LETTERS = 40
#: Examples in a block of the index.
BLOCK = 64
#: Weight of the term for all other words.
OTHER_WORDS = 0.3
#: Weight of one vote from an example at a right angle, and of the share of toxic examples without any vocabulary.
PRIOR = 0.5

FOUND = "score double, neighbours array<struct<doc_id:long,similarity:double,label:double>>"
_FOUND = pa.struct([("score", pa.float64()), ("neighbours", pa.list_(pa.struct([("doc_id", pa.int64()), ("similarity", pa.float64()), ("label", pa.float64())])))])


def _counted(text: str | None) -> Counter:
    return Counter(word[:WORD_LETTERS] for word in WORD.findall((text or "").lower()))


def _distinct_words(text: Column) -> Column:
    return F.arrow_udf(lambda texts: pa.array([list(_counted(t)) for t in texts.to_pylist()], pa.list_(pa.string())), "array<string>")(text)


def _terms(text: Column, vocabulary: dict[str, int]) -> Column:
    """Vocabulary terms of a text with their counts, and the number of its other words as a class of the logarithm.

    Texts that differ in nothing else, and are about equally long, so have equal vectors.
    """
    kind = pa.struct([("terms", pa.list_(pa.int32())), ("counts", pa.list_(pa.int32())), ("others", pa.int32())])

    def count(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts.to_pylist():
            words = _counted(text)
            held = sorted((vocabulary[word], n) for word, n in words.items() if word in vocabulary)
            rows.append({"terms": [t for t, _ in held], "counts": [n for _, n in held], "others": round(2 * math.log2(1 + words.total() - sum(n for _, n in held)))})
        return pa.array(rows, kind)

    return F.arrow_udf(count, "terms array<int>, counts array<int>, others int")(text)


def association(with_toxic: Column, with_clean: Column, toxic: int, clean: int) -> Column:
    """Likelihood ratio (G) of a word's presence and the label; greater is less likely by chance."""
    total, held = toxic + clean, with_toxic + with_clean
    cells = [(with_toxic, held * toxic / total), (with_clean, held * clean / total), (toxic - with_toxic, (total - held) * toxic / total), (clean - with_clean, (total - held) * clean / total)]
    parts = [F.when(seen > 0, 2 * seen * F.log(seen / expected)).otherwise(0.0) for seen, expected in cells]
    return sum(parts[1:], parts[0])


class Index:
    """Inverted index over example vectors in blocks, searched for the exact nearest ones.

    Examples with equal vectors make up one entry with their mean label and least id.
    """

    def __init__(self, vectors: list[dict[int, float]], labels: list[float], ids: list[int]) -> None:
        groups: dict[tuple, list[int]] = defaultdict(list)
        for at, vector in enumerate(vectors):
            groups[tuple(sorted(vector.items()))].append(at)
        # Examples with the same weightiest terms share blocks, so that few blocks look promising.
        entries = sorted(groups.items(), key=lambda e: (sorted(e[0], key=lambda t: (-t[1], t[0])), min(ids[i] for i in e[1])))
        self.labels = np.array([np.mean([labels[i] for i in members]) for _, members in entries])
        self.ids = np.array([min(ids[i] for i in members) for _, members in entries], np.int64)
        self.blocks = -(-len(entries) // BLOCK)
        self.greatest: dict[int, np.ndarray] = defaultdict(lambda: np.zeros(self.blocks))
        lists: dict[tuple[int, int], list[tuple[int, float]]] = defaultdict(list)
        for at, (vector, _) in enumerate(entries):
            for term, weight in vector:
                lists[at // BLOCK, term].append((at % BLOCK, weight))
                self.greatest[term][at // BLOCK] = max(self.greatest[term][at // BLOCK], weight)
        self.postings = {key: (np.array([p for p, _ in found]), np.array([w for _, w in found])) for key, found in lists.items()}
        self.greatest = dict(self.greatest)

    def nearest(self, vector: dict[int, float], k: int) -> list[tuple[float, int]]:
        """Similarity and entry of the ``k`` nearest entries with a term in common; the lesser id first among equals."""
        terms = [(t, w) for t, w in sorted(vector.items()) if t in self.greatest]
        if not terms:
            return []
        bounds = sum(w * self.greatest[t] for t, w in terms)
        best: list[tuple[float, int, int]] = []
        for block in np.argsort(-bounds, kind="stable"):
            if bounds[block] <= 0 or len(best) == k and bounds[block] < -best[-1][0] - 1e-9:
                break
            scores = np.zeros(BLOCK)
            for term, weight in terms:
                if (block, term) in self.postings:
                    places, weights = self.postings[block, term]
                    scores[places] += weight * weights
            scores = scores.round(12)  # equal vectors count as equally near, whatever the order of adding
            found = np.flatnonzero(scores >= (-best[-1][0] if len(best) == k else 1e-12))
            best = sorted(best + [(-scores[i], int(self.ids[block * BLOCK + i]), int(block * BLOCK + i)) for i in found])[:k]
        return [(-score, entry) for score, _, entry in best]


def _vector(terms: Sequence[int], counts: Sequence[int], others: int, idf: dict[int, float]) -> dict[int, float]:
    weights = {t: (1 + math.log(n)) * idf[t] for t, n in zip(terms, counts)}
    if others:
        weights[-1] = OTHER_WORDS * others * math.log(2) / 2
    length = math.sqrt(sum(w * w for w in weights.values()))
    return {t: w / length for t, w in weights.items()} if length else {}


def _voted(found: list[tuple[float, float]], base: float) -> float:
    """Mean label of the neighbours (similarity, label), the closer the weightier, drawn towards ``base`` if none is close."""
    votes = [(1 / (1.02 - similarity), label) for similarity, label in found]
    return (sum(w * label for w, label in votes) + PRIOR * base) / (sum(w for w, _ in votes) + PRIOR)


def score_toxicity(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", most_examples: int = 16_384, neighbours: int = 15, least_association: float = 15.0, least_ratio: float = 4.0, least_documents: int = 3,
) -> DataFrame:
    """``doc_id``, ``score`` (0 to 1) and the nearest labelled examples of every document.

    ``labels`` has ``doc_id`` and a 0/1 column named by ``label``; rows with NULL in either are left
    out, and of several for one document the greatest label counts. At most ``most_examples`` labelled documents, picked by a
    hash of their id, are examples, so that the index fits a task. Nothing but the text of a document counts for its score.
    NULL and empty texts, and texts without a word that tells labels apart, get the share
    of toxic examples among such texts. Repeated rows get a score each. Without
    examples every score is 0.
    """
    spark = docs.sparkSession
    known = labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("double").alias("label"))
    known = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_examples)
    # At most ``most_examples`` narrow rows are broadcast.
    examples = stored(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"]), "toxicity-examples")
    counts = {row["label"] > 0: row["count"] for row in examples.groupBy((F.col("label") > 0).cast("double").alias("label")).count().collect()}
    toxic, clean = counts.get(True, 0), counts.get(False, 0)
    held = examples.select("label", F.explode(_distinct_words(F.col("text"))).alias("word")).groupBy("word").agg(
        F.sum((F.col("label") > 0).cast("long")).alias("toxic"), F.sum((F.col("label") <= 0).cast("long")).alias("clean")
    )
    telling = []
    if toxic and clean:
        # A word must be unlikely to go with a label by chance, and also go with it clearly: in many examples the first is soon true.
        shares = F.col("toxic") / toxic, F.col("clean") / clean
        clear = F.greatest(*shares) >= least_ratio * F.least(*shares)
        telling = held.where(
            (F.col("toxic") + F.col("clean") >= least_documents) & clear & (association(F.col("toxic"), F.col("clean"), toxic, clean) >= least_association)
        ).orderBy("word").collect()
    vocabulary = {row["word"]: i for i, row in enumerate(telling)}

    counted = stored(docs.select("doc_id", _terms(F.col("text"), vocabulary).alias("t")).select("doc_id", "t.*"), "toxicity-terms")
    frequencies = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("n")).collect()
    total = counted.count()
    idf = {row["term"]: math.log((total + 1) / (row["n"] + 1)) + 1 for row in frequencies}
    rows = examples.select("doc_id", "label", _terms(F.col("text"), vocabulary).alias("t")).select("doc_id", "label", "t.*").orderBy("doc_id").collect()
    plain = [row["label"] for row in rows if not row["terms"]] or [row["label"] for row in rows] or [0.0]
    base = float(np.mean(plain))
    index = Index([_vector(r["terms"], r["counts"], r["others"], idf) for r in rows], [r["label"] for r in rows], [r["doc_id"] for r in rows]) if rows else None
    shared = spark.sparkContext.broadcast((index, idf, base))

    def search(terms: pa.Array, counts: pa.Array, others: pa.Array) -> pa.Array:
        index, idf, base = shared.value

        @lru_cache(maxsize=10_000)
        def judged(t: tuple[int, ...], c: tuple[int, ...], o: int) -> dict:
            near = index.nearest(_vector(t, c, o, idf), neighbours) if t else []
            evidence = [{"doc_id": int(index.ids[e]), "similarity": s, "label": float(index.labels[e])} for s, e in near]
            return {"score": _voted([(e["similarity"], e["label"]) for e in evidence], base), "neighbours": evidence}

        rows = zip(terms.to_pylist(), counts.to_pylist(), others.to_pylist())
        return pa.array([judged(tuple(t), tuple(c), o) for t, c, o in rows], _FOUND)

    return counted.select("doc_id", F.arrow_udf(search, FOUND)("terms", "counts", "others").alias("found")).select("doc_id", "found.*")


#: One in this many documents is held out by the hash of its id.
FOLDS = 5


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled documents that are not held out."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % FOLDS
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(fold != 0)
    scored = score_toxicity(spark.read.parquet(f"{tables}/documents.parquet"), labels)
    return scored.select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "neighbours")
