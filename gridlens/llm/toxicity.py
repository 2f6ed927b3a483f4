"""Toxicity scores from a recurrent network over overlapping windows of each text.

A bounded sample of labelled documents trains the network.  Its inputs for a word are
evidence values: how much more often toxic than clean training texts hold the word itself, and
each of its leading character spans, which also cover words never seen before.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.llm.gated_network import GatedNetwork
from gridlens.llm.textbatch import HashIndex, SpanHasher, chunks, split_words
from gridlens.sources.tables import read_table

#: Labelled documents of each class that training reads at most.
SAMPLE_PER_CLASS = 2_500
THRESHOLD = 0.3
WINDOW, STRIDE = 128, 64
#: Leading spans, in bytes, that stand for a word's characters.
SPANS = (5, 7, 8, 9, 10)
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2
MIN_TEXTS = 3
MIN_EVIDENCE = 1.0
TRAINING_STEPS = 200
MAX_TRAINING_WINDOWS = 12_000

_SEPARATORS = np.ones(256, bool)
_SEPARATORS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def held_out(doc_id: int | None) -> bool:
    """Whether a document's label is reserved for testing; a null id counts as ''."""
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % HELD_OUT_FOLDS == HELD_OUT_FOLD


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each word and its leading spans (0 where a word is shorter), and text bounds."""
    words = split_words(texts, lower=True, separators=_SEPARATORS)
    hasher = SpanHasher.of_bytes(words.text.data, lower=True)
    out = np.zeros((len(words.start), 1 + len(SPANS)), np.uint64)
    out[:, 0] = words.hashes
    for i, size in enumerate(SPANS, 1):
        long = np.flatnonzero(words.end - words.start >= size)
        out[long, i] = hasher(words.start[long], words.start[long] + size) + np.uint64(2 * i)
    return out, words.first


def _windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of every window; an empty text has one empty window."""
    counts = np.diff(first)
    n = np.maximum(-(-(counts - WINDOW) // STRIDE), 0) + 1
    doc = np.repeat(np.arange(len(counts)), n)
    start = (np.arange(len(doc)) - np.repeat(np.cumsum(n) - n, n)) * STRIDE
    start = np.minimum(start, np.maximum(counts[doc] - WINDOW, 0))
    return first[doc] + start, np.minimum(counts[doc] - start, WINDOW), doc


class ToxicityModel:
    """Evidence tables, the trained network, and weights that join window scores."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, weights: np.ndarray | None = None):
        self._network, self._weights = GatedNetwork(1 + len(SPANS)), np.array([0.0, 1.0, 0.0])
        self._index, self._values = HashIndex(), np.zeros(1, np.float32)
        batches = list(chunks([pa.record_batch({"text": texts})]))
        if not batches:
            return
        sizes = [batch.num_rows for batch in batches]
        marks = np.split(labels.astype(bool), np.cumsum(sizes)[:-1])
        half = [np.arange(n) % 2 == 1 for n in sizes]
        everything = [np.ones(n, bool) for n in sizes]
        # The network learns on evidence from the other half of the texts, as new texts have it.
        tables = []
        for other in (half, [~h for h in half]):
            self._learn_evidence(batches, marks, other)
            tables.append((self._index, self._values))
        evidence, bounds = [], [np.zeros(1, np.int64)]
        for batch, odd in zip(batches, half):
            features, first = _features(batch["text"])
            own = np.repeat(odd, np.diff(first))
            seen = np.zeros(features.shape, np.float32)
            for (self._index, self._values), rows in zip(tables, (~own, own)):
                seen[rows] = self._evidence(features[rows])
            evidence.append(seen)
            bounds.append(first[1:] + bounds[-1][-1])
        seen, first = np.concatenate(evidence), np.concatenate(bounds)
        start, length, owner = _windows(first)
        telling = np.flatnonzero(self._any(seen, start, length))
        if len(telling) > MAX_TRAINING_WINDOWS:
            telling = np.random.default_rng(3).choice(telling, MAX_TRAINING_WINDOWS, replace=False)
        if len(telling):
            self._network.fit(self._sequences(seen, start[telling], length[telling]), length[telling],
                              labels[owner[telling]].astype(np.float32), TRAINING_STEPS)
        self._weights = _fit_logistic(self._joined(seen, first), labels,
                                      np.ones(len(labels)) if weights is None else weights)
        self._learn_evidence(batches, marks, everything)

    def _learn_evidence(self, batches: list[pa.RecordBatch], marks: list[np.ndarray], used: list[np.ndarray]) -> None:
        """Keep the log-odds of features that clearly tell toxic from clean texts."""
        keys: dict[bool, list[np.ndarray]] = {False: [], True: []}
        for batch, toxic, mine in zip(batches, marks, used):
            features, first = _features(batch["text"])
            for i in np.flatnonzero(mine):
                keys[bool(toxic[i])].append(np.unique(features[first[i]:first[i + 1]]))
        counts = {kind: np.unique(np.concatenate([np.zeros(0, np.uint64), *own]), return_counts=True)
                  for kind, own in keys.items()}
        found = np.union1d(counts[False][0], counts[True][0])
        clean, toxic = np.zeros(len(found)), np.zeros(len(found))
        clean[np.searchsorted(found, counts[False][0])] = counts[False][1]
        toxic[np.searchsorted(found, counts[True][0])] = counts[True][1]
        odds = (np.log((toxic + 0.5) / (len(keys[True]) + 1)) - np.log((clean + 0.5) / (len(keys[False]) + 1)))
        kept = (clean + toxic >= MIN_TEXTS) & (np.abs(odds) >= MIN_EVIDENCE) & (found != 0)
        self._index = HashIndex()
        self._index.add(found[kept])
        self._values = np.append(odds[kept], 0).astype(np.float32)

    def _evidence(self, features: np.ndarray) -> np.ndarray:
        return self._values[self._index.find(features.ravel())].reshape(features.shape)

    @staticmethod
    def _any(evidence: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        seen = np.concatenate([[0], np.cumsum(evidence.any(1))])
        return seen[start + length] > seen[start]

    @staticmethod
    def _sequences(evidence: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
        longest = int(length.max(initial=1))
        at = np.arange(longest)[:, None]
        padded = np.concatenate([evidence, np.zeros((1, evidence.shape[1]), np.float32)])
        return padded[np.where(at < length, start + at, len(evidence))]

    def _joined(self, evidence: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Highest and mean window logit of each text, from all of its windows."""
        start, length, owner = _windows(first)
        # Windows without evidence differ in length only, so each length is computed once.
        logits = np.zeros(len(start), np.float32)
        telling = self._any(evidence, start, length)
        blank, inverse = np.unique(length[~telling], return_inverse=True)
        if len(blank):
            silent = np.zeros((int(max(blank.max(), 1)), len(blank), evidence.shape[1]), np.float32)
            logits[~telling] = self._network.logits(silent, blank)[inverse]
        telling = np.flatnonzero(telling)
        telling = telling[np.argsort(length[telling], kind="stable")]
        for at in range(0, len(telling), 2048):
            own = telling[at:at + 2048]
            logits[own] = self._network.logits(self._sequences(evidence, start[own], length[own]), length[own])
        lead = np.searchsorted(owner, np.arange(len(first) - 1))
        n = np.diff(np.append(lead, len(owner)))
        return np.stack([np.maximum.reduceat(logits, lead), np.add.reduceat(logits, lead) / n], 1)

    def score(self, texts: pa.Array) -> np.ndarray:
        """Chance from 0 to 1 that each text is toxic."""
        features, first = _features(texts)
        joined = self._joined(self._evidence(features), first)
        return 1 / (1 + np.exp(-np.clip(joined @ self._weights[:2] + self._weights[2], -30, 30)))


def _fit_logistic(x: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights and intercept of a logistic regression over weighted rows, by Newton steps."""
    x = np.concatenate([x, np.ones((len(x), 1))], 1).astype(np.float64)
    w = np.zeros(3)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (weights * (labels - p)) - 0.1 * w
        w += np.linalg.solve((x * (weights * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3), slope)
    return w


def train_model(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on at most ``sample_per_class`` labelled documents of each class.

    ``labels`` needs doc_id and toxic (0 or 1).  Held-out documents are never used.  Rows
    without an id, a label or a matching document are skipped.  The sample is the same each
    time.  Its documents are weighted so that each class has its share of all labels; a score
    thus means the same chance however many labels there are.  Without any labelled document the model gives every text the same score.
    """
    known = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id")
             .agg(F.max("toxic").cast("int").alias("toxic"))
             .where(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")),
                           F.lit(HELD_OUT_FOLDS)) != HELD_OUT_FOLD))
    totals = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    picked = [known.where(F.col("toxic") == kind).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_per_class)
              for kind in (0, 1)]
    sample = (docs.select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
              .dropDuplicates(["doc_id"]))
    # The sample is bounded, so one task can train; if its executor is lost, another repeats it.

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _train(batches, totals)

    trained = sample.repartition(1).mapInArrow(train, "model binary").first()
    return pickle.loads(trained[0]) if trained else ToxicityModel(pa.array([], pa.string()), np.zeros(0))


def _train(batches: Iterator[pa.RecordBatch], totals: dict[int, int]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "toxic": pa.int32()})
    sample = pa.Table.from_batches([b.select(schema.names).cast(schema) for b in batches], schema).sort_by("doc_id")
    labels = sample["toxic"].to_numpy().astype(np.int64)
    weights = np.array([totals.get(0, 0), totals.get(1, 0)]) / np.maximum(np.bincount(labels, minlength=2), 1)
    weights = weights[labels]
    model = ToxicityModel(sample["text"].combine_chunks(), labels, weights / weights.mean() if len(labels) else weights)
    yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score all windows of every text of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    input row: doc_id, held_out, score (0 to 1) and predicted (1 from ``THRESHOLD`` up).  A null
    text counts as empty, and an empty text gets the score of a window without words.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            scores = shared.value.score(batch["text"])
            ids = batch["doc_id"].cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([held_out(i) for i in ids.to_pylist()], pa.bool_()), pa.array(scores),
                 pa.array((scores >= THRESHOLD).astype(np.int32))],
                ["doc_id", "held_out", "score", "predicted"])

    return docs.select("doc_id", "text").mapInArrow(
        score, "doc_id long, held_out boolean, score double, predicted int")


def keep_civil(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``THRESHOLD``, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            yield batch.filter(pa.array(shared.value.score(batch["text"]) < THRESHOLD))

    return docs.mapInArrow(keep, docs.schema)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores for the ``documents`` table, learned from the ``labels`` table."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity_scores(docs, train_model(docs, read_table(spark, data_dir, "labels")))
