"""Scoring documents with a masked language model trained on the corpus itself.

A small network looks at two words on either side of a masked one and predicts it. Summed
over all words of a document, the log-probabilities are its pseudo-log-likelihood. A word's
probability is that of its class, given its neighbours, times its share of the class.
Training runs where the documents are: every partition improves a copy of the network on
its own texts and sends the rows of weights that it changed, which are averaged row by row.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.batches import first_number, id_and_text, slices
from quarry.session import new_run_dir
from quarry.sources.tables import read_table, stored

VOCABULARY = 5000
CLASSES = 128
HIDDEN = 16
AROUND = (-2, -1, 1, 2)
ROUNDS = 2
BATCH = 3072
# Text whose words are counted together before Spark adds up the counts, or numbered together.
COUNTED_BYTES = 8 << 20
# The word number of all places outside a document.
OUTSIDE = 0


def words_in(texts: pa.Array) -> pa.Array:
    """Lower-case words of each text, split at white space; null if there are none."""
    return pc.utf8_split_whitespace(pa.array([(t or "").lower().strip() or None for t in texts.to_pylist()], pa.string()))


class WordNumbers(dict):
    """Numbers of the most frequent words from 1; all others share ``hashed`` further ones."""

    def __init__(self, words: list[str], hashed: int):
        super().__init__(zip(words, range(1, len(words) + 1)))
        self.hashed, self.first_hashed = hashed, len(words) + 1

    def __reduce__(self):
        return WordNumbers, (list(self), self.hashed)

    def __missing__(self, word: str) -> int:
        return self.first_hashed + crc32(word.encode()) % self.hashed


@dataclass
class Vocabulary:
    """Word numbers with their classes and log-shares of those. To the log-share of a hashed
    number, the logarithm of the word's own count must be added."""

    numbers: WordNumbers
    classes: np.ndarray
    log_share: np.ndarray


def build_vocabulary(docs: DataFrame, size: int = VOCABULARY) -> tuple[Vocabulary, DataFrame]:
    """Count the words of all documents and number the ``size`` most frequent. The others
    share hashed numbers and classes, of which a larger corpus has more; their own counts
    are returned as a table of word and n."""
    def count(batches):
        for batch in slices(batches, limit=COUNTED_BYTES):
            counts = words_in(batch.column("text")).flatten().value_counts()
            yield pa.RecordBatch.from_arrays(counts.flatten(), ["word", "n"])

    spark, path = docs.sparkSession, new_run_dir(docs.sparkSession, "word_counts")
    (docs.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
     .write.parquet(path))
    counts = spark.read.parquet(path)
    top = counts.orderBy(F.col("n").desc(), "word").limit(size).collect()
    rest = counts.join(F.broadcast(spark.createDataFrame([(r["word"],) for r in top], "word string")), "word", "left_anti")
    hashed = max(1, math.isqrt(rest.agg(F.sum("n")).first()[0] or 0))
    hashed_classes = math.isqrt(math.isqrt(hashed))
    in_class = dict(rest.groupBy((F.crc32("word") % hashed % hashed_classes).alias("k")).agg(F.sum("n")).collect())
    # Frequent words have classes of their own; rarer ones share one, by the root of the counts.
    n = np.array([r["n"] for r in top], float)
    mass = np.cumsum(np.sqrt(n)) / max(1.0, np.sqrt(n).sum())
    classes = np.minimum((mass * CLASSES).astype(int), CLASSES - 1)
    share = n / np.bincount(classes, n, CLASSES)[classes]
    kind = np.arange(hashed) % hashed_classes
    of_hashed = np.array([1 / in_class.get(k, 1) for k in range(hashed_classes)])[kind]
    return Vocabulary(WordNumbers([r["word"] for r in top], hashed), np.concatenate([[0], classes, CLASSES + kind]),
                      np.log(np.concatenate([[1], share, of_hashed]))), rest


class WindowNetwork:
    """Neighbouring words' vectors, summed and squashed, predict the class in the middle."""

    def __init__(self, known: Vocabulary, weights: np.ndarray | None = None):
        self.words, classes = len(known.classes), int(known.classes.max()) + 1
        # A table of word vectors for each neighbour's position, then the classes' vectors and bias.
        self._shapes = [(len(AROUND), self.words, HIDDEN), (HIDDEN, classes), (1, classes)]
        cuts = np.cumsum([0] + [math.prod(s) for s in self._shapes])
        if weights is None:
            weights = np.append(np.random.default_rng(7).normal(0, 0.1, cuts[2]), np.zeros(classes))
        self.weights = weights.astype(np.float32)
        self.vectors, self.out, self.bias = (self.weights[lo:hi].reshape(s) for lo, hi, s in
                                             zip(cuts, cuts[1:], self._shapes))
        self._squares = [np.full(s, 1e-6, np.float32) for s in self._shapes]
        self._place = np.zeros(self.words, np.int64)

    def _forward(self, text: np.ndarray, at: np.ndarray):
        # Logits have a row for each class and a column for each target.
        near = [text[at + shift] for shift in AROUND]
        hidden = np.tanh(sum(table.take(words, 0) for table, words in zip(self.vectors, near)))
        logits = self.out.T @ hidden.T
        logits += self.bias.T
        logits -= logits.max(0)
        return near, hidden, logits

    def log_probabilities(self, text: np.ndarray, at: np.ndarray, classes: np.ndarray) -> np.ndarray:
        _, _, logits = self._forward(text, at)
        chosen = logits[classes, np.arange(len(at))]
        return chosen - np.log(np.exp(logits, out=logits).sum(0))

    def learn(self, text: np.ndarray, at: np.ndarray, classes: np.ndarray, rate: float = 0.1) -> None:
        near, hidden, logits = self._forward(text, at)
        wrong = np.exp(logits, out=logits)
        wrong *= 1 / (wrong.sum(0) * np.float32(len(at)))
        wrong[classes, np.arange(len(at))] -= np.float32(1 / len(at))
        back = ((self.out @ wrong) * (1 - hidden.T ** 2)).astype(float)
        for table, squares, words in zip(self.vectors, self._squares[0], near):
            # Only the vectors of words that are near a target change.
            rows, place = self._distinct(words)
            slope = np.empty((len(rows), HIDDEN))
            for k, column in enumerate(back):
                slope[:, k] = np.bincount(place, column)
            grown = (squares.take(rows, 0) + slope ** 2).astype(np.float32)
            squares[rows] = grown
            table[rows] = table.take(rows, 0) - rate * slope / np.sqrt(grown)
        for weights, slope, squares in zip((self.out, self.bias), ((wrong @ hidden).T, wrong.sum(1)[None]),
                                           self._squares[1:]):
            squares += slope ** 2
            weights -= rate * slope / np.sqrt(squares)

    def _distinct(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct word numbers in order and each word's place among them, without sorting."""
        found = np.zeros(self.words, bool)
        found[words] = True
        rows = np.flatnonzero(found)
        self._place[rows] = np.arange(len(rows))
        return rows, self._place.take(words)


def _packed(numbers: np.ndarray, ends: np.ndarray) -> pa.Array:
    """32-bit numbers as one binary value for each document."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
        None, pa.py_buffer((4 * ends).astype(np.int32)), pa.py_buffer(numbers.astype(np.int32))])


def _number_words(docs: DataFrame, known: Vocabulary) -> DataFrame:
    """Store each document's word numbers, so that its text is split only once more. ``row`` tells
    repeated rows apart. Documents numbered together have the same ``part``, and the first of them
    lists their words with shared numbers, each once, in ``words``; ``hashed`` has places in that list."""
    shared = docs.sparkSession.sparkContext.broadcast(known)

    def number(batches):
        known, row = shared.value, first_number()
        for batch in slices(batches, limit=COUNTED_BYTES):
            words = words_in(batch.column("text"))
            places, ends = words.flatten().dictionary_encode(), words.offsets.to_numpy()
            # Each distinct word is numbered once.
            distinct = places.dictionary.to_numpy(zero_copy_only=False).tolist()
            numbers = np.fromiter(map(known.numbers.__getitem__, distinct), np.int32, len(distinct))
            shares, places_of = numbers >= known.numbers.first_hashed, places.indices.to_numpy()
            listed = places.dictionary.filter(pa.array(shares))
            hashed = shares[places_of]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(words), row)), pa.array(np.arange(row, row + len(words))),
                 batch.column("doc_id"),
                 _packed(numbers[places_of], ends),
                 _packed((np.cumsum(shares) - 1)[places_of[hashed]], np.append(0, np.cumsum(hashed))[ends]),
                 pa.ListArray.from_arrays(pa.array([0] + [len(listed)] * len(words), pa.int32()), listed)],
                ["part", "row", "doc_id", "numbers", "hashed", "words"])
            row += len(words)

    return stored(docs.mapInArrow(number, "part long, row long, doc_id long, numbers binary, hashed binary, "
                                          "words array<string>"), new_run_dir(docs.sparkSession, "word_numbers"))


def _own_counts(numbered: DataFrame, counts: DataFrame) -> DataFrame:
    """Sum of the logarithms of the own counts of each row's words with shared numbers. A word is
    looked up once for all documents that were numbered together."""
    def add(docs: pa.Table, words: pa.Table) -> pa.Table:
        texts = docs.column("hashed").to_pylist()
        places = np.frombuffer(b"".join(texts), np.int32)
        # Words that occur once have a logarithm of 0 and are not looked up.
        logs = np.zeros(1 + places.max(initial=0))
        logs[words.column("place").to_numpy()] = words.column("log").to_numpy()
        of_text = np.repeat(np.arange(len(texts)), [len(t) // 4 for t in texts])
        own = np.bincount(of_text, logs[places], len(texts)).astype(float)
        return pa.table({"row": docs.column("row"), "own": own})

    words = (numbered.select("part", F.posexplode("words").alias("place", "word")).join(counts.where("n > 1"), "word")
             .select(F.col("part").alias("words_part"), "place", F.log("n").alias("log")))
    return (numbered.select("part", "row", "hashed").groupBy("part").cogroup(words.groupBy("words_part"))
            .applyInArrow(add, "row long, own double"))


def _in_a_row(numbers: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of a batch's stored texts in a row, with room around each, and each text's first word."""
    gap = np.full(2, OUTSIDE, np.int32).tobytes()
    texts = numbers.to_pylist()
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) // 4 + 2
    return np.frombuffer(gap + b"".join([t + gap for t in texts]), np.int32), 2 + np.cumsum(sizes) - sizes


def _as_rows(weights: np.ndarray) -> np.ndarray:
    """All weights in rows of ``HIDDEN``, the last one filled up; a word's vector is one row."""
    return np.append(weights, np.zeros(-len(weights) % HIDDEN, np.float32)).reshape(-1, HIDDEN)


def _train_round(numbered: DataFrame, known: Vocabulary, weights: np.ndarray, turn: int) -> np.ndarray:
    """One pass in which every ``ROUNDS``-th word is a target; all passes together mask each word once."""
    shared = numbered.sparkSession.sparkContext.broadcast((known, weights))
    columns = [f"w{i}" for i in range(HIDDEN)]

    def train(batches):
        known, weights = shared.value
        net, seen = WindowNetwork(known, weights.copy()), 0
        for batch in slices(batches, "numbers"):
            text, _ = _in_a_row(batch.column("numbers"))
            masked = np.flatnonzero(text != OUTSIDE)[turn::ROUNDS]
            for lo in range(0, len(masked), BATCH):
                at = masked[lo:lo + BATCH]
                net.learn(text, at, known.classes[text[at]])
            seen += len(masked)
        after = _as_rows(net.weights)
        changed = np.flatnonzero((after != _as_rows(weights)).any(1))
        for lo in range(0, len(changed), BATCH):
            rows = changed[lo:lo + BATCH]
            values = after[rows].astype(float) * seen
            yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(np.full(len(rows), seen)),
                                              *map(pa.array, np.ascontiguousarray(values.T))], ["row", "n", *columns])

    changed = (numbered.select("numbers")
               .mapInArrow(train, "row long, n long, " + ", ".join(f"{c} double" for c in columns))
               .groupBy("row").agg(*[(F.sum(c) / F.sum("n")).cast("float").alias(c) for c in columns])).toArrow()
    trained = _as_rows(weights)
    trained[changed.column("row").to_numpy()] = np.stack([changed.column(c).to_numpy() for c in columns], 1)
    return trained.ravel()[:len(weights)]


def score_documents(docs: DataFrame, vocabulary: int = VOCABULARY) -> DataFrame:
    """Train on all documents, then score each by how well its words fit their neighbours.

    Returns doc_id, n_words, log_likelihood (the sum over all words) and mean_log_likelihood,
    which compares texts of different length. Null and blank texts have no words, a sum of 0
    and no mean. Repeated rows count each time in training and score alike. ``vocabulary`` is
    the number of words with vectors of their own.
    """
    docs = id_and_text(docs)
    known, counts = build_vocabulary(docs, vocabulary)
    numbered = _number_words(docs, known)
    weights = WindowNetwork(known).weights
    for turn in range(ROUNDS):
        weights = _train_round(numbered, known, weights, turn)
    shared = docs.sparkSession.sparkContext.broadcast((known, weights))

    def score(batches):
        known, weights = shared.value
        net = WindowNetwork(known, weights)
        for batch in slices(batches, "numbers"):
            text, starts = _in_a_row(batch.column("numbers"))
            logs = np.zeros(len(text))
            inside = np.flatnonzero(text != OUTSIDE)
            for lo in range(0, len(inside), BATCH):
                at = inside[lo:lo + BATCH]
                logs[at] = net.log_probabilities(text, at, known.classes[text[at]]) + known.log_share[text[at]]
            words = np.diff(np.append(starts, len(text))) - 2
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("doc_id"), pa.array(words, pa.int64()),
                 pa.array(np.add.reduceat(logs, starts))], ["row", "doc_id", "n_words", "total"])

    scored = numbered.select("row", "doc_id", "numbers").mapInArrow(
        score, "row long, doc_id long, n_words long, total double")
    total = F.col("total") + F.col("own")
    return scored.join(_own_counts(numbered, counts), "row").select(
        "doc_id", "n_words", total.alias("log_likelihood"),
        F.when(F.col("n_words") > 0, total / F.col("n_words")).alias("mean_log_likelihood"))


def document_scores_from_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a model of the whole corpus."""
    return score_documents(read_table(spark, folder, "documents"))
