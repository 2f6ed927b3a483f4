"""A class-based bigram language model, learned from a corpus and used to score it.

Every word belongs to a class.  The model gives a word the chance of its class after the class
before it, times the word's share of its class.  Exchange clustering moves every word to the
class that makes the corpus likelier, judged by the classes around it.  The ``EXCHANGE_WORDS``
most frequent words move one after the other on the driver, all others side by side in tasks.

Only the ``LOOKUP_WORDS`` most frequent words and tables of classes reach the driver.  Rarer words
keep their class in a stored table, and as the word before they all count as ``RARE``.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F

from gridlens.llm.tables import stored
from gridlens.llm.textbatch import HashIndex, chunks, distinct_new, split_words
from gridlens.sources.tables import read_table

CLASSES = 64
LOOKUP_WORDS = 1 << 17
EXCHANGE_WORDS = 1 << 13
EXCHANGE_ROUNDS, TASK_ROUNDS = 3, 2
HELD_OUT_FOLDS, HELD_OUT_FOLD = 7, 2

#: The end of a text is a token with a class of its own.
END = np.uint64(0x656E64)
END_CLASS = CLASSES
#: The class of words outside the lookup table, as neighbours of others.
RARE = CLASSES + 1
WIDTH = CLASSES + 2
#: Stands for a neighbour that has no say in a word's class.
NONE = WIDTH

_USES = "word long, before short, after short"
_PARTIALS = ("row long, doc_id long, held_out boolean, word long, before int, n_tokens long, "
             "n_known long, base_score double, score double")


@dataclass
class Lookup:
    """Classes and training counts of the most frequent words."""

    index: HashIndex
    classes: np.ndarray
    counts: np.ndarray

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each word's rank, or -1, and its class."""
        found = self.index.find(hashes)
        known = np.append(self.classes, RARE)
        return found, known[found]


def held_out(ids: pa.Array) -> np.ndarray:
    """Whether crc32 of the id as text leaves remainder 2 by 7; a null id counts as ''."""
    return np.array([zlib.crc32(b"" if i is None else str(i).encode()) % HELD_OUT_FOLDS == HELD_OUT_FOLD
                     for i in ids.to_pylist()], dtype=bool)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and ends, and each text's first token."""
    words = split_words(texts, lower=True)
    hashes = np.insert(words.hashes, words.first[1:], END)
    return hashes, words.first + np.arange(len(words.first))


def _training(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Hashes of the tokens that the model learns from, chunk by chunk."""
    for batch in chunks(batches):
        texts = batch["text"].filter(pa.array(~held_out(batch["doc_id"])))
        if len(texts):
            yield _tokens(texts)[0]


def _before(classes: np.ndarray) -> np.ndarray:
    """The class before each token; a text starts after an end."""
    return np.concatenate([[END_CLASS], classes[:-1]])


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index, counts, keys = HashIndex(1 << 16), np.zeros(0, np.int64), []

    def counted() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(np.concatenate(keys).view(np.int64)), pa.array(counts)], ["word", "n"])

    for hashes in _training(batches):
        new = distinct_new(index, hashes)[1]
        index.add(new)
        keys.append(new)
        seen = np.bincount(index.find(hashes), minlength=index.size)
        seen[:len(counts)] += counts
        counts = seen
        if index.size > 4_000_000:
            yield counted()
            index, counts, keys = HashIndex(1 << 16), np.zeros(0, np.int64), []
    if keys:
        yield counted()


def _ranks(lookup: Lookup) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The training texts as ranks in the lookup table, so that each round needn't split them again."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in _training(batches):
            yield pa.RecordBatch.from_arrays([pa.array([lookup.index.find(hashes).tobytes()])], ["ranks"])

    return encode


def _read_ranks(batches: Iterator[pa.RecordBatch], classes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Ranks and classes of consecutive tokens.  The end has rank 0, a word outside the table -1."""
    known = np.append(classes, RARE)
    for batch in batches:
        for ranks in batch["ranks"]:
            found = np.frombuffer(ranks.as_buffer(), np.int32)
            yield found, known[found]


def _class_contexts(lookup_classes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count the classes left and right of each exchange word, and all class pairs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = np.zeros(WIDTH * WIDTH, np.int64)
        near = np.zeros((2, EXCHANGE_WORDS * WIDTH), np.int64)
        for found, classes in _read_ranks(batches, lookup_classes):
            before = _before(classes)
            pairs += np.bincount(before * WIDTH + classes, minlength=len(pairs))
            exchanged = np.flatnonzero((found >= 0) & (found < EXCHANGE_WORDS))
            word = found[exchanged].astype(np.int64) * WIDTH
            near[0] += np.bincount(word + before[exchanged], minlength=near.shape[1])
            inner = found[exchanged] != 0
            near[1] += np.bincount(word[inner] + classes[exchanged[inner] + 1], minlength=near.shape[1])
        for side, cells in enumerate([near[0], near[1], pairs]):
            full = np.flatnonzero(cells)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(full), side, np.int32)), pa.array(full), pa.array(cells[full])],
                ["side", "cell", "n"])

    return count


def _context_counts(ranks: DataFrame, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    cells = (ranks.mapInArrow(_class_contexts(classes), "side int, cell long, n long")
             .groupBy("side", "cell").agg(F.sum("n").alias("n")).toArrow())
    side, cell, n = (cells[c].to_numpy() for c in ("side", "cell", "n"))
    out = [np.zeros((EXCHANGE_WORDS, WIDTH)), np.zeros((EXCHANGE_WORDS, WIDTH)), np.zeros((WIDTH, WIDTH))]
    for i, table in enumerate(out):
        table.ravel()[cell[side == i]] = n[side == i]
    return out[0], out[1], out[2]


def _steps(pairs: np.ndarray) -> np.ndarray:
    """log10 chance of each class after each class, over the classes that ``pairs`` has columns for."""
    return np.log10((pairs + 0.5) / (pairs.sum(1, keepdims=True) + 0.5 * pairs.shape[1]))


def _frequent_words(lookup_classes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every use of a word that the lookup table holds but the driver doesn't move, by its rank."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, classes in _read_ranks(batches, lookup_classes):
            at = np.flatnonzero(found >= EXCHANGE_WORDS)
            # No word here is an end, so a token follows.
            yield _uses(found[at], _before(classes)[at], classes[at + 1])

    return find


def _rare_words(lookup: Lookup) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Every use of a word outside the lookup table.  Its class has no effect on the next word."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in _training(batches):
            found, classes = lookup.find(hashes)
            at = np.flatnonzero(found < 0)
            yield _uses(hashes[at].view(np.int64), _before(classes)[at], np.full(len(at), NONE))

    return find


def _uses(words: np.ndarray, before: np.ndarray, after: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(words, pa.int64()), pa.array(before, pa.int16()), pa.array(after, pa.int16())], ["word", "before", "after"])


def _best_classes(uses: DataFrame, pairs: np.ndarray) -> DataFrame:
    """The class that fits each word's neighbours best, given how often classes follow each other.

    Returns one row per word with its class and count, and rows without a word that count these
    words' classes after each class ``before``.
    """
    steps = _steps(pairs)
    # A class takes part by how much likelier it makes the word: large classes share their chance.
    left = steps[:, :CLASSES] - np.log10(pairs[:, :CLASSES].sum(0) + 1)
    right = np.vstack([steps[:CLASSES].T, np.zeros(CLASSES)])

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A word's rows may go on in the next batch, so its sums wait until another word comes.
        last, fit, seen = None, np.zeros(CLASSES), np.zeros(WIDTH, np.int64)
        total = np.zeros((WIDTH, CLASSES), np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            words, before, after = (batch[c].to_numpy() for c in ("word", "before", "after"))
            starts = np.flatnonzero(np.concatenate([[True], words[1:] != words[:-1]]))
            fits = np.add.reduceat(left[before] + right[after], starts)
            row = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(words))))
            counts = np.bincount(row * WIDTH + before, minlength=len(starts) * WIDTH).reshape(-1, WIDTH)
            words = words[starts]
            if last is not None and words[0] != last:
                words = np.concatenate([[last], words])
                fits, counts = np.vstack([fit, fits]), np.vstack([seen, counts])
            elif last is not None:
                fits[0] += fit
                counts[0] += seen
            last, fit, seen = words[-1], fits[-1], counts[-1]
            yield chosen(words[:-1], fits[:-1], counts[:-1], total)
        if last is not None:
            yield chosen(np.array([last]), fit[None], seen[None], total)
        before, own = np.nonzero(total)
        yield _class_rows(None, own, before, total[before, own])

    def chosen(words: np.ndarray, fits: np.ndarray, counts: np.ndarray, total: np.ndarray) -> pa.RecordBatch:
        classes = fits.argmax(1)
        row, before = np.nonzero(counts)
        np.add.at(total, (before, classes[row]), counts[row, before])
        return _class_rows(words, classes, None, counts.sum(1))

    return (uses.repartition("word").sortWithinPartitions("word")
            .mapInArrow(choose, "word long, class int, before int, n long"))


def _class_rows(words: np.ndarray | None, classes: np.ndarray, before: np.ndarray | None, n: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.nulls(len(n), pa.int64()) if words is None else pa.array(words, pa.int64()), pa.array(classes, pa.int32()),
         pa.nulls(len(n), pa.int32()) if before is None else pa.array(before, pa.int32()), pa.array(n, pa.int64())],
        ["word", "class", "before", "n"])


def _plogp(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1.0))


def exchange(classes: np.ndarray, left: np.ndarray, right: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """Move each word, the most frequent first, to the class that fits its neighbours best.

    ``left`` and ``right`` count the classes before and after each word, ``pairs`` all
    neighbouring classes.  Returns the new classes; the counts follow each move.
    """
    classes, pairs = classes.copy(), pairs.copy()
    rows, columns = pairs.sum(1), pairs.sum(0)
    for w in np.flatnonzero(left.sum(1)):
        old, before, after = classes[w], left[w], right[w]
        if old == END_CLASS:
            continue
        n_before, n_after = before.sum(), after.sum()
        pairs[old] = np.maximum(pairs[old] - after, 0)
        pairs[:, old] = np.maximum(pairs[:, old] - before, 0)
        rows[old] -= n_after
        columns[old] -= n_before
        near = np.flatnonzero(after)
        gain = (_plogp(pairs[:CLASSES, near] + after[near]) - _plogp(pairs[:CLASSES, near])).sum(1)
        near = np.flatnonzero(before)
        gain += (_plogp(pairs[near, :CLASSES] + before[near, None]) - _plogp(pairs[near, :CLASSES])).sum(0)
        gain -= _plogp(rows[:CLASSES] + n_after) - _plogp(rows[:CLASSES])
        gain -= _plogp(columns[:CLASSES] + n_before) - _plogp(columns[:CLASSES])
        new = int(gain.argmax())
        classes[w] = new
        pairs[new] += after
        pairs[:, new] += before
        rows[new] += n_after
        columns[new] += n_before
    return classes


@dataclass
class ClassModel:
    """What scoring needs: the lookup table, the table of rarer words, and chances of classes."""

    lookup: Lookup
    #: word, class and n of every training word outside the lookup table.
    rare: DataFrame
    #: log10 chance of a single word with n = 0 of each class, the last column's of an unseen word,
    #: after each class.  A word's own chance is n + 1 times that.
    chances: np.ndarray
    total: int
    distinct: int


def learn(docs: DataFrame) -> ClassModel:
    """Cluster the words of the texts not held out and count how their classes follow each other."""
    counts = stored(docs.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # The end always has the first place, so only words can be rare.
    top = counts.orderBy(F.col("word") != int(END), F.desc("n"), "word").limit(LOOKUP_WORDS).toArrow()
    words = top["word"].to_numpy()
    moving = min(EXCHANGE_WORDS, len(words))
    classes = np.full(len(words), RARE)
    classes[:moving] = np.arange(moving) % CLASSES
    classes[:1] = END_CLASS
    lookup = Lookup(HashIndex(), classes, top["n"].to_numpy())
    lookup.index.add(words.view(np.uint64))
    ranks = stored(docs.mapInArrow(_ranks(lookup), "ranks binary"), "ranks")
    for _ in range(EXCHANGE_ROUNDS):
        left, right, pairs = _context_counts(ranks, lookup.classes)
        lookup.classes[:moving] = exchange(lookup.classes[:moving], left[:moving], right[:moving], pairs)
    pairs = _context_counts(ranks, lookup.classes)[2]
    if len(words) > EXCHANGE_WORDS:
        for _ in range(TASK_ROUNDS):
            uses = ranks.mapInArrow(_frequent_words(lookup.classes), _USES)
            best = _best_classes(uses, pairs).where("word is not null").toArrow()
            lookup.classes[best["word"].to_numpy()] = best["class"].to_numpy()
            pairs = _context_counts(ranks, lookup.classes)[2]

    rare = stored(_best_classes(docs.mapInArrow(_rare_words(lookup), _USES), pairs), "classes")
    pairs = pairs[:, :RARE]
    sizes = np.bincount(lookup.classes, minlength=RARE)
    for own, before, n in (rare.groupBy("class", "before")
                           .agg(F.when(F.col("before").isNull(), F.count("*")).otherwise(F.sum("n"))).collect()):
        if before is None:
            sizes[own] += n
        else:
            pairs[before, own] += n
    # Every word counts once more than it occurs.  So does one unseen word in each class but the end's.
    sizes[:CLASSES] += 1
    chances = _steps(pairs) - np.log10(np.maximum(pairs.sum(0) + sizes, 1))
    unseen = np.log10((10 ** chances[:, :CLASSES]).sum(1, keepdims=True))
    return ClassModel(lookup, rare.where("word is not null").select("word", "class", "n"),
                      np.hstack([chances, unseen]), total, distinct)


def score_documents(docs: DataFrame) -> DataFrame:
    """Score every text of ``docs`` with a model learned from the texts not held out.

    ``docs`` needs ``doc_id`` (long) and ``text``; other columns are ignored.  Returns one row
    per input row: doc_id, held_out, n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (log10 probability under single-word counts) and score (under
    the class model).  A null or empty text holds just its end.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    model = learn(docs)
    base_mass = float(np.log10(model.total + model.distinct + 1))
    partials = stored(docs.mapInArrow(_partial_scores(model.lookup, model.chances, base_mass), _PARTIALS), "scores")

    before, own = np.indices(model.chances.shape).reshape(2, -1)
    # One row per pair of classes, whatever the corpus.
    chances = F.broadcast(docs.sparkSession.createDataFrame(pa.table(
        {"before": before.astype(np.int32), "class": own.astype(np.int32), "chance": model.chances.ravel()})))
    n = F.coalesce("n", F.lit(0))
    rare = (partials.where("word is not null").join(model.rare, "word", "left")
            .withColumn("class", F.coalesce("class", F.lit(RARE))).join(chances, ["before", "class"])
            .select("row", F.col("doc_id"), "held_out", "n_tokens", (n > 0).cast("long").alias("n_known"),
                    (F.log10(n + 1) + F.col("base_score")).alias("base_score"),
                    (F.log10(n + 1) + F.col("chance")).alias("score")))
    return (partials.where("word is null").drop("word", "before").unionByName(rare).groupBy("row")
            .agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"),
                 F.sum("n_tokens").alias("n_tokens"), F.sum("n_known").alias("n_known"),
                 F.sum("base_score").alias("base_score"), F.sum("score").alias("score"))
            .select("doc_id", "held_out", "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
                    "base_score", "score"))


def _partial_scores(lookup: Lookup, chances: np.ndarray,
                    base_mass: float) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """One row per text with all that the lookup table knows, and one per rarer word.

    A rarer word's row holds the class before it; a join adds the word's own class and count.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        known = np.append(np.log10(lookup.counts + 1.0), 0.0)
        for batch in chunks(batches):
            hashes, first = _tokens(batch["text"])
            found, classes = lookup.find(hashes)
            hit = found >= 0
            before = _before(classes)
            # Every text starts after an end, also where the lookup table is empty.
            before[first[:-1]] = END_CLASS
            starts = first[:-1]
            n_hit = np.add.reduceat(hit, starts, dtype=np.int64)
            score = np.add.reduceat(np.where(hit, known[found] + chances[before, classes], 0.0), starts)
            base = np.add.reduceat(np.where(hit, known[found] - base_mass, 0.0), starts)
            rows = np.arange(row, row + batch.num_rows)
            row += batch.num_rows
            out = held_out(batch["doc_id"])
            yield _partials(rows, batch["doc_id"], out, None, None, n_hit, n_hit, base, score)
            rare = np.flatnonzero(~hit)
            if len(rare):
                doc = np.searchsorted(first, rare, side="right") - 1
                yield _partials(rows[doc], None, None, hashes[rare].view(np.int64), before[rare],
                                np.ones(len(rare), np.int64), None, np.full(len(rare), -base_mass), None)

    return score


def _partials(rows, doc_id, out, word, before, n_tokens, n_known, base, score) -> pa.RecordBatch:
    def column(values: np.ndarray | pa.Array | None, kind: pa.DataType) -> pa.Array:
        return pa.nulls(len(rows), kind) if values is None else pa.array(values, kind)

    return pa.RecordBatch.from_arrays(
        [column(rows, pa.int64()), column(doc_id, pa.int64()), column(out, pa.bool_()), column(word, pa.int64()),
         column(before, pa.int32()), column(n_tokens, pa.int64()), column(n_known, pa.int64()),
         column(base, pa.float64()), column(score, pa.float64())],
        ["row", "doc_id", "held_out", "word", "before", "n_tokens", "n_known", "base_score", "score"])


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores for the ``documents`` table of a data folder."""
    return score_documents(read_table(spark, data_dir, "documents"))
