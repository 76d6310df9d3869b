"""Toxicity severity by cumulative-link ordinal regression on sparse word features.

Severity is an ordered grade (0 clean, 1 toxic, 2 severely toxic). One weight
per word is shared by all thresholds between grades:
P(grade <= k) = sigmoid(threshold_k - sum of the weights of the words present).
A document's score is its expected grade.

The model is fitted on a bounded sample of labelled documents; every document
is scored on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.text import WordHashes, slices, windows
from shoplens.session import materialize

# Labelled documents used for fitting.
SAMPLE_ROWS = 20_000
# A feature's document rates among toxic and clean documents must differ by
# this many standard errors.
MIN_Z = 5.0
MIN_DOCUMENTS = 5
# Different toxic words from which on a toxic document counts as severe.
SEVERE_WORDS = 4
REJECT_FROM = 0.5

UPPER = bytes(range(65, 91))
PUNCTUATION = b".,;:!?\"'()[]{}<>|/\\*#$%&=+~^`_-"
NORMAL = bytes.maketrans(UPPER + PUNCTUATION, UPPER.lower() + b" " * len(PUNCTUATION))


def plain_words(text: bytes) -> list[bytes]:
    """Words without case (A to Z) and ASCII punctuation."""
    return text.translate(NORMAL).split()


@dataclass
class SeverityModel:
    """Word weights and the ascending thresholds between grades."""

    weights: dict[bytes, float]
    thresholds: list[float]

    def grade_shares(self, texts: list[bytes]) -> np.ndarray:
        """P(grade > k) for each text (rows) and threshold k (columns)."""
        known = self.weights.keys()
        scores = [sum(self.weights[w] for w in known & set(plain_words(t))) for t in texts]
        return 1 / (1 + np.exp(np.array(self.thresholds)[None, :] - np.array(scores)[:, None]))


def fit_ordinal(rows: list[list[int]], grades: np.ndarray, n_features: int, n_grades: int,
                l2: float = 1e-4, steps: int = 400, rate: float = 0.1
                ) -> tuple[np.ndarray, np.ndarray]:
    """(weights, thresholds) of a cumulative-link model with binary features.

    `rows` holds the features present in each document. Full-batch Adam;
    thresholds are kept ordered through positive gaps.
    """
    index = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    feature = np.array([f for r in rows for f in r], np.int64)
    below = np.array([(grades <= k).mean() for k in range(n_grades - 1)]).clip(1e-4, 1 - 1e-4)
    start = np.log(below / (1 - below))
    gaps = np.log(np.maximum(np.diff(start), 1e-2))
    params = np.concatenate([np.zeros(n_features), start[:1], gaps])
    first, second = np.zeros_like(params), np.zeros_like(params)

    def thresholds(p: np.ndarray) -> np.ndarray:
        tail = p[n_features:]
        return tail[0] + np.concatenate([[0.0], np.cumsum(np.exp(tail[1:]))])

    for step in range(1, steps + 1):
        cuts = np.concatenate([[-np.inf], thresholds(params), [np.inf]])
        score = np.bincount(index, params[feature], len(rows))
        with np.errstate(over="ignore"):
            upper = 1 / (1 + np.exp(score - cuts[grades + 1]))
            lower = 1 / (1 + np.exp(score - cuts[grades]))
        mass = np.maximum(upper - lower, 1e-12)
        d_upper, d_lower = upper * (1 - upper) / mass, lower * (1 - lower) / mass
        d_score = (d_upper - d_lower) / len(rows)
        d_cut = (np.bincount(grades + 1, -d_upper, n_grades + 1)
                 + np.bincount(grades, d_lower, n_grades + 1))[1:-1] / len(rows)
        d_gaps = np.cumsum(d_cut[::-1])[::-1][1:] * np.exp(params[n_features + 1:])
        gradient = np.concatenate([np.bincount(feature, d_score[index], n_features)
                                   + l2 * params[:n_features], [d_cut.sum()], d_gaps])
        first = 0.9 * first + 0.1 * gradient
        second = 0.99 * second + 0.01 * gradient ** 2
        params = params - rate * (first / (1 - 0.9 ** step)) / (
            np.sqrt(second / (1 - 0.99 ** step)) + 1e-8)
    return params[:n_features], thresholds(params)


def _sample_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(toxic, origin, words): distinct words, and the smallest three-word window as origin."""
    hashes = WordHashes()
    for batch in batches:
        for start, texts in slices(batch.column("text")):
            words = [plain_words(t) for t in texts]
            origins = []
            for w in words:
                flat, _ = hashes.flat([w])
                runs = windows(flat, 3)
                origins.append(int((runs if len(runs) else np.append(flat, np.uint64(0))).min()
                                   .view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("toxic").slice(start, len(texts)), pa.array(origins, pa.int64()),
                 pa.array([sorted(set(w)) for w in words], pa.list_(pa.binary()))],
                ["toxic", "origin", "words"])


def labelled_words(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str,
                   sample_rows: int) -> DataFrame:
    """Words of a bounded sample of labelled documents, copies of a text counted once.

    Near copies share their smallest three-word window, so a text copied a
    thousand times cannot turn its own words into features.
    """
    chosen = (labels.select(F.col(id_col), F.col("toxic").cast("int").alias("toxic"))
                    .where(F.col(id_col).isNotNull() & F.col("toxic").isin(0, 1))
                    .groupBy(id_col).agg(F.max("toxic").alias("toxic"))
                    .orderBy(F.xxhash64(id_col), id_col).limit(sample_rows))
    texts = (docs.select(F.col(id_col), F.col(text_col).alias("text"))
                 .join(F.broadcast(chosen), id_col).select("toxic", "text"))
    words = texts.mapInArrow(_sample_words, "toxic int, origin long, words array<binary>")
    return words.groupBy("toxic", "origin").agg(F.min("words").alias("words"))


def fit(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
        sample_rows: int = SAMPLE_ROWS) -> SeverityModel:
    """Fit the severity model on labels (id, toxic 0 or 1).

    Features are all words whose document rate differs clearly between toxic
    and clean documents; the size of the sample bounds their number. A toxic document is severe when it holds at least
    `SEVERE_WORDS` different words that speak for toxicity. Without labels of
    both kinds the model has no words and grades everything clean.
    """
    sample = materialize(labelled_words(docs, labels, id_col, text_col, sample_rows))
    totals = {r["toxic"]: r["n"] for r in
              sample.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = totals.get(1, 0), totals.get(0, 0)
    if not toxic or not clean:
        return SeverityModel({}, [20.0, 21.0])
    share = F.col("n") / (toxic + clean)
    counts = (sample.select("toxic", F.explode("words").alias("word")).groupBy("word")
                    .agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("t"))
                    .where((F.col("n") >= MIN_DOCUMENTS) & (F.col("n") < toxic + clean))
                    .withColumn("z", (F.col("t") / toxic - (F.col("n") - F.col("t")) / clean)
                                / F.sqrt(share * (1 - share) * (1 / toxic + 1 / clean))))
    chosen = materialize(counts.where(F.abs("z") >= MIN_Z).select("word", "z"))
    words = [(bytes(r["word"]), r["z"]) for r in chosen.orderBy("word").collect()]
    if not words:
        return SeverityModel({}, [20.0, 21.0])
    place = {w: i for i, (w, _) in enumerate(words)}
    held = (sample.select("toxic", "origin", F.explode_outer("words").alias("word"))
                  .join(F.broadcast(chosen), "word", "left")
                  .groupBy("toxic", "origin")
                  .agg(F.collect_list(F.when(F.col("z").isNotNull(), F.col("word"))).alias("w")))
    rows = held.orderBy("toxic", "origin").collect()
    present = [[place[bytes(w)] for w in r["w"]] for r in rows]
    speaks = np.array([z > 0 for _, z in words])
    grades = np.array([r["toxic"] + int(r["toxic"] and speaks[p].sum() >= SEVERE_WORDS)
                       for r, p in zip(rows, present)], np.int64)
    weights, thresholds = fit_ordinal(present, grades, len(words), 3)
    return SeverityModel({w: float(x) for (w, _), x in zip(words, weights)},
                         [float(t) for t in thresholds])


def score(docs: DataFrame, model: SeverityModel, text_col: str = "text",
          output: str = "toxicity") -> DataFrame:
    """`docs` with a struct column: severity (expected grade), grade (most likely), rejected.

    NULL and empty texts hold no words and get the score of a clean document.
    A column of `docs` named like `output` is replaced; choose a free name to keep it.
    """
    def severity(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            above = np.concatenate(
                [model.grade_shares(texts) for _, texts in slices(column)]
                or [np.empty((0, len(model.thresholds)))])
            edges = np.hstack([np.ones((len(above), 1)), above, np.zeros((len(above), 1))])
            expected = above.sum(axis=1)
            yield pa.StructArray.from_arrays(
                [pa.array(expected), pa.array((edges[:, :-1] - edges[:, 1:]).argmax(axis=1)
                                              .astype(np.int32)),
                 pa.array(expected >= REJECT_FROM)], ["severity", "grade", "rejected"])

    udf = F.arrow_udf(severity, "severity double, grade int, rejected boolean")
    return docs.withColumn(output, udf(F.col(text_col)))
