"""Text probabilities by online logistic context mixing.

A text is coded byte by byte, and a byte bit by bit.  Several predictors guess
each bit, one for each length of context; a predictor counts, in a table that
the hashed context and the bits so far point into, how often the bit was 0 and 1.
Their guesses are combined on the logistic scale by weights.  A gate - how many
predictors know the context, and which bit it is - selects the set of weights.
The result is refined by what past bits with the same gate and guess turned out
to be.  Summed over its bits this gives a text's probability, and so its bits
per byte.

Counts, weights and refinement are learned online: a task predicts the next
piece of its texts from what it has counted, corrects the weights by the error,
then counts the piece.  The tasks' tables are summed, their weights averaged.

All bits of a byte depend on the last six bytes only.  Each distinct run of six
bytes in a piece is therefore worked out once, however often it occurs.

Beside the model stands a plain baseline over word counts.  Their number grows
with the texts, so they are never gathered in one place: each block of texts
sends its distinct words, and gets back the count of each in all texts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabstat.llm.batches import read_table, slices, texts

# Bytes of context of each predictor, and the bits that number the places of its
# table.  A place holds two counts (8 bytes), shared by the contexts that fall on
# it.  All tables take 88 MB while they are learned, and 22 MB as they are used.
ORDERS = {1: 16, 2: 19, 3: 21, 4: 22, 5: 22}
# Places that are sent as one row.
_PART = 1 << 16
_LAST = 0xFF  # ends a text; not a byte of UTF-8
_STEPS = 33  # of the guess, in the refinement
_GATES = 8 * (len(ORDERS) + 1)
# Text bytes that are worked on at once; less in a task's first pieces, so that it
# soon has something to predict from.
_PIECE, _FIRST = 12_000_000, 1_000_000


def _squash(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def runs(batch: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the texts, A-Z as a-z and ends included, the last six
    bytes as one number; and where each text ends."""
    data = [t.encode().lower() + b"\xff" for t in batch]
    ends = np.cumsum([len(d) for d in data])
    flat = np.frombuffer(b"".join(data), np.uint8).astype(np.int64)
    keys = flat.copy()
    for back in range(1, 6):
        keys[back:] |= flat[:-back] << (8 * back)
    # A text starts without a context.
    for start in np.concatenate([[0], ends[:-1]]):
        for at in range(start, min(start + 5, len(keys))):
            keys[at] &= (1 << (8 * (at - start + 1))) - 1
    return keys, ends


def _guesses(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """A predictor's guess on the logistic scale; exactly 0 only where nothing was counted."""
    guess = np.log((ones + 0.2) / (zeros + 0.2))
    guess[(guess == 0) & (ones > 0)] = 1e-3
    return guess


class ContextMixer:
    """Counts, weights and refinement of the model."""

    def __init__(self) -> None:
        # How often the bit was 0 (even entries) and 1 (odd entries) at each place.
        self.counts = [np.zeros(2 << bits, np.float32) for bits in ORDERS.values()]
        self.fixed: list[np.ndarray] = []
        self.weights = np.full((_GATES, len(ORDERS)), 0.4)
        self.refined = np.zeros((_GATES, _STEPS, 2))

    def bits(self, keys: np.ndarray) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        """For each bit of the byte: its number, its value, and each predictor's place for it."""
        byte = keys & 0xFF
        contexts = [((keys >> 8) & ((1 << (8 * order)) - 1)) * 0x2545F4914F6CDD1D + order for order in ORDERS]
        for bit in range(8):
            node = (1 << bit) | (byte >> (8 - bit))
            hashes = [(c + node) * -0x61C8864680B583EB for c in contexts]
            yield bit, (byte >> (7 - bit)) & 1, [2 * (h >> (64 - bits) & ((1 << bits) - 1)) for h, bits in zip(hashes, ORDERS.values())]

    def guess(self, bit: int, places: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The predictors' guesses on the logistic scale, the gate, and the mixed guess."""
        if self.fixed:
            single = np.array([table[place >> 1] for table, place in zip(self.fixed, places)], float)
        else:
            single = np.array([_guesses(table[place], table[place + 1]) for table, place in zip(self.counts, places)], float)
        gate = bit * (len(ORDERS) + 1) + np.count_nonzero(single, axis=0)
        return single, gate, np.clip(np.einsum("on,no->n", single, self.weights[gate]), -12, 12)

    def refine(self, gate: np.ndarray, mixed: np.ndarray) -> np.ndarray:
        """Probability of a one: the mixed guess, and what became of guesses like it."""
        step = np.rint((mixed + 12) * (_STEPS - 1) / 24).astype(int)
        zeros, ones = self.refined[gate, step].T
        guess = _squash(mixed)
        return np.clip((guess + (ones + 50 * guess) / (ones + zeros + 50)) / 2, 1e-6, 1 - 1e-6)

    def learn(self, keys: np.ndarray, times: np.ndarray) -> None:
        """Predict distinct runs that occurred ``times`` often, correct the weights, then count them."""
        known, added = self.counts[0].any(), times.astype(np.float32)
        for bit, value, places in self.bits(keys):
            if known:
                single, gate, mixed = self.guess(bit, places)
                error = (value - _squash(mixed)) * times
                spread = _squash(mixed) * _squash(-mixed) * times
                for g in np.unique(gate):
                    at = gate == g
                    x = single[:, at]
                    curve = (x * spread[at]) @ x.T + np.eye(len(ORDERS)) * (20 + 0.02 * times[at].sum())
                    # Bits that are almost sure have next to no curve; small steps keep them in place.
                    step = np.clip(np.linalg.solve(curve, x @ error[at]), -0.1, 0.1)
                    self.weights[g] = np.clip(self.weights[g] + step, -0.5, 1.5)
                step = np.rint((mixed + 12) * (_STEPS - 1) / 24).astype(int)
                np.add.at(self.refined, (gate, step, value), times)
            for table, place in zip(self.counts, places):
                np.add.at(table, place + value, added)

    def fix(self) -> None:
        """End learning: keep the guesses instead of the counts, in a quarter of the space."""
        self.fixed = [_guesses(table[0::2], table[1::2]).astype(np.float16) for table in self.counts]
        self.counts = []

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """Log10 probability of each run's last byte after the others."""
        total = np.zeros(len(keys))
        for bit, value, places in self.bits(keys):
            _, gate, mixed = self.guess(bit, places)
            one = self.refine(gate, mixed)
            total += np.log10(np.where(value == 1, one, 1 - one))
        return total

    def score(self, batch: list[str]) -> np.ndarray:
        """Log10 probability of each text, its end included."""
        keys, ends = runs(batch)
        at, distinct = pd.factorize(keys)
        sums = np.concatenate([[0.0], np.cumsum(self.log10(distinct)[at])])
        return np.diff(sums[np.concatenate([[0], ends])])


def growing_pieces(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[list[str]]:
    """The texts in pieces, each up to twice as large as the one before it."""
    piece, size, limit = [], 0, _FIRST
    for batch in batches:
        for part in slices(batch, text_col, _FIRST):
            piece += texts(part, text_col)
            size += part.column(text_col).nbytes
            if size >= limit:
                yield piece
                piece, size, limit = [], 0, min(_PIECE, 2 * limit)
    if piece:
        yield piece


def _learn_mixer(docs: DataFrame, text_col: str) -> ContextMixer:
    """Learn from all texts: one model per task, added up by parts of their tables."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer, seen = ContextMixer(), 0
        for piece in growing_pieces(batches, text_col):
            keys, _ = runs(piece)
            at, distinct = pd.factorize(keys)
            mixer.learn(distinct, np.bincount(at).astype(float))
            seen += len(keys)
        if seen:
            for order, table in enumerate(mixer.counts):
                for start in range(0, len(table), 2 * _PART):
                    packed = zlib.compress(table[start : start + 2 * _PART].tobytes(), 1)
                    part = pa.array([order << 16 | start // (2 * _PART)], pa.int32())
                    yield pa.RecordBatch.from_pydict({"part": part, "data": [packed]})
            rest = np.concatenate([[seen], (mixer.weights * seen).ravel(), mixer.refined.ravel()])
            yield pa.RecordBatch.from_pydict({"part": pa.array([-1], pa.int32()), "data": [zlib.compress(rest.tobytes(), 1)]})

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind, total = (np.float64 if key[0].as_py() < 0 else np.float32), 0
        for batch in batches:
            for data in batch.column("data"):
                total = total + np.frombuffer(zlib.decompress(data.as_py()), kind)
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "data": [total.tobytes()]})

    schema = "part int, data binary"
    found = docs.select(text_col).mapInArrow(run, schema).groupBy("part").applyInArrow(add, schema)
    mixer = ContextMixer()
    # Tables of fixed size, whatever the number of texts.
    for part, data in found.toLocalIterator():
        if part < 0:
            rest = np.frombuffer(data)
            cut = 1 + mixer.weights.size
            mixer.weights = (rest[1:cut] / rest[0]).reshape(mixer.weights.shape)
            mixer.refined = rest[cut:].reshape(mixer.refined.shape)
        else:
            start = (part & 0xFFFF) * 2 * _PART
            mixer.counts[part >> 16][start : start + 2 * _PART] = np.frombuffer(data, np.float32)
    mixer.fix()
    return mixer


def _word_counts(docs: DataFrame, id_col: str, text_col: str, learned_col: str, mixer: Broadcast) -> DataFrame:
    """Per text: its tokens, those known, and the log10 probabilities of the baseline and the mixer.

    The mixer scores a text where its words are numbered, so that its results
    need not be joined by an id, which can be missing or repeat.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts as numbers of their words in a block; the block's words, with their counts, come in a row of their own."""
        block, model = TaskContext.get().partitionId() << 32, mixer.value
        for batch in batches:
            for part in slices(batch, text_col, _PIECE):
                scores = model.score(texts(part, text_col))
                # The end of a text is a token of its own, written as a blank.
                words = [t.encode().lower().split() + [b" "] for t in texts(part, text_col)]
                sizes = np.array([len(w) for w in words])
                at, distinct = pd.factorize(np.array([w for some in words for w in some], object))
                learned = np.repeat(part.column(learned_col).to_numpy(zero_copy_only=False).astype(bool), sizes)
                times = np.bincount(at[learned], minlength=len(distinct))
                data = [zlib.compress(p.astype(np.uint32).tobytes(), 1) for p in np.split(at, np.cumsum(sizes)[:-1])]
                rows = len(data)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block] * (rows + 1), pa.int64()),
                        pa.concat_arrays([part.column(id_col), pa.nulls(1, part.column(id_col).type)]),
                        pa.array(data + [None], pa.binary()),
                        pa.array([None] * rows + [b"\n".join(distinct).decode()], pa.string()),
                        pa.array([None] * rows + [times], pa.list_(pa.int32())),
                        pa.array([*scores, None], pa.float64()),
                        pa.array([*(len(t.encode()) + 1 for t in texts(part, text_col)), None], pa.int64()),
                    ],
                    ["block", "id", "numbers", "words", "times", "score", "n_bytes"],
                )
                block += 1

    schema = f"block long, id {kind}, numbers binary, words string, times array<int>, score double, n_bytes long"
    blocks = docs.select(id_col, text_col, learned_col).mapInArrow(number, schema).checkpoint()
    words = blocks.where("words is not null").select("block", "times", F.posexplode(F.split("words", "\n")).alias("number", "word"))
    words = words.select("block", "number", "word", F.get("times", "number").alias("times"))
    same = Window.partitionBy("word")
    first = F.row_number().over(same.orderBy("block")) == 1
    counted = words.select("block", "number", F.sum("times").over(same).alias("count"), first.alias("first"))

    def score(texts_of: pa.Table, answers: pa.Table) -> pa.Table:
        count = np.zeros(answers.num_rows)
        count[answers.column("number").to_numpy()] = answers.column("count").to_numpy()
        # Words that this block is the first to have, so that each counts once.
        distinct = np.count_nonzero(answers.column("first").to_numpy() & (answers.column("count").to_numpy() > 0))
        weight = np.log10(count + 0.1)
        numbers = [np.frombuffer(zlib.decompress(n), np.uint32) for n in texts_of.column("numbers").to_pylist()]
        return pa.table(
            {
                "id": texts_of.column("id"),
                "score": texts_of.column("score"),
                "n_bytes": texts_of.column("n_bytes"),
                "n_tokens": pa.array([len(n) for n in numbers], pa.int64()),
                "n_known": pa.array([int(np.count_nonzero(count[n])) for n in numbers], pa.int64()),
                "weight": pa.array([float(weight[n].sum()) for n in numbers], pa.float64()),
                "new_words": pa.array([distinct] + [0] * (len(numbers) - 1), pa.int64()),
            }
        )

    numbers = blocks.where("numbers is not null").select("block", "id", "numbers", "score", "n_bytes").groupBy("block")
    scored = numbers.cogroup(counted.groupBy("block")).applyInArrow(
        score, f"id {kind}, score double, n_bytes long, n_tokens long, n_known long, weight double, new_words long"
    ).checkpoint()
    distinct = scored.agg(F.coalesce(F.sum("new_words"), F.lit(0))).first()[0]
    tokens = blocks.agg(F.coalesce(F.sum(F.aggregate("times", F.lit(0).cast("long"), lambda a, b: a + b)), F.lit(0))).first()[0]
    base = F.col("weight") - F.col("n_tokens") * math.log10(tokens + 0.1 * (distinct + 1))
    bits = -F.col("score") / math.log10(2) / F.col("n_bytes")
    return scored.select(
        F.col("id").alias(id_col), "n_tokens", "n_known", F.lit(tokens).cast("long").alias("train_tokens"), base.alias("base_score"), "score", bits.alias("bits_per_byte")
    )


def score_texts(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every text by a model of the texts where ``learned`` is true.

    Returns ``id_col``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    seen in learned texts), ``train_tokens``, ``base_score`` and ``score``, the
    log10 probabilities of the word baseline and of the context mixer, and
    ``bits_per_byte`` of the latter.  NULL and empty texts consist of their end
    only; with nothing learned all guesses are even.  Every row is scored on its
    own, also without an id or with one that repeats.
    """
    docs = docs.select(id_col, text_col, F.coalesce(learned, F.lit(False)).alias("learned"))
    mixer = _learn_mixer(docs.where("learned"), text_col)
    shared = docs.sparkSession.sparkContext.broadcast(mixer)  # of fixed size
    return _word_counts(docs, id_col, text_col, "learned", shared)


def document_probabilities(spark: SparkSession, tables: str) -> DataFrame:
    """Probability of every document; a tenth of them, and those without an id, are held out: never learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(True))
    scored = score_texts(read_table(spark, tables, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "bits_per_byte")
