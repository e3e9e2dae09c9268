"""Language identification by unigrams summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.
A word may be cut into pieces in many ways; its probability in a language is
the sum over all of them, which the forward algorithm takes in one pass over
the word.  A text has the language in which the product over its words is
largest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabstat.llm.batches import read_table, slices, texts, with_columns
from tabstat.llm.byte_bpe import default_vocabulary, read_ranks

UNKNOWN = "und"
_LETTERS = re.compile(r"[^\W\d_]+")
# Longest piece, and longest part of a word that is summed at once, in bytes.
# Longer words are scored part by part.
PIECE, WORD = 7, 32


def letter_pieces(tokens: list[bytes]) -> np.ndarray:
    """The vocabulary's pieces of lower-case letters, as sorted keys.

    A key is the piece's length in the top byte and its bytes below.  Pieces
    longer than seven bytes are left out, and all single bytes are put in, so
    every word has a segmentation.
    """
    lower = {t.decode(errors="ignore").strip().lower().encode() for t in tokens}
    pieces = {p for p in lower if 1 < len(p) <= PIECE and _LETTERS.fullmatch(p.decode(errors="ignore"))}
    return np.sort(np.array([(1 << 56) | b for b in range(256)] + [(len(p) << 56) | int.from_bytes(p, "big") for p in pieces], np.int64))


def _parts(words: list[str]) -> list[bytes]:
    return [data[i : i + WORD] for word in words for data in (word.encode(),) for i in range(0, len(data), WORD)]


class WordTable:
    """Distinct words of a slice of texts, side by side as bytes."""

    def __init__(self, batch: list[str]):
        found = [_parts(_LETTERS.findall(text.lower())) for text in batch]
        self.ends = np.cumsum([len(words) for words in found])
        self.row = np.repeat(np.arange(len(batch)), [len(words) for words in found])
        self.word, distinct = pd.factorize(np.array([w for words in found for w in words], object))
        self.sizes = np.array([len(w) for w in distinct], np.int64)
        order = np.argsort(-self.sizes, kind="stable")
        back = np.empty_like(order)
        back[order] = np.arange(len(order))
        self.word, self.sizes = back[self.word], self.sizes[order]
        width = int(self.sizes[0]) if len(self.sizes) else 0
        joined = b"".join([distinct[i].ljust(width, b"\0") for i in order])
        self.bytes = np.frombuffer(joined, np.uint8).reshape(len(order), width).astype(np.int64)

    def pieces(self, index: pd.Index) -> Iterator[tuple[int, int, int, np.ndarray]]:
        """For each end and length: how many words reach the end, and their pieces
        that end there (-1: not in the vocabulary).  Words go from long to short."""
        for end in range(1, self.bytes.shape[1] + 1):
            reach = int(np.searchsorted(-self.sizes, -end, side="right"))
            key = np.zeros(reach, np.int64)
            for size in range(1, min(PIECE, end) + 1):
                key += self.bytes[:reach, end - size] << (8 * (size - 1))
                yield end, size, reach, index.get_indexer(key | (size << 56))


class LanguageModel:
    """Piece probabilities of each language: ``chances[piece, language]``."""

    def __init__(self, pieces: np.ndarray, languages: list[str], counts: np.ndarray):
        self.pieces, self.languages = pieces, languages
        self.chances = (counts + 0.5) / (counts + 0.5).sum(axis=0) if languages else counts

    def word_scores(self, table: WordTable, index: pd.Index) -> np.ndarray:
        """Log probability of each distinct word in each language.

        The sums are scaled for each byte by the root of the rarest piece's inverse
        chance, half way between the least and the greatest that a byte can be worth,
        so that neither very rare nor very common words leave the range of numbers.
        """
        chances = np.vstack([self.chances, np.zeros(len(self.languages))])
        scale = self.chances.min(axis=0) ** -0.5
        sums = np.zeros((table.bytes.shape[1] + 1, len(table.sizes), len(self.languages)))
        sums[0] = 1
        scaled = [chances * scale**size for size in range(PIECE + 1)]
        for end, size, reach, piece in table.pieces(index):
            sums[end, :reach] += sums[end - size, :reach] * scaled[size][piece]
        return np.log(sums[table.sizes, np.arange(len(table.sizes))]) - table.sizes[:, None] * np.log(scale)

    def predict(self, batch: list[str], index: pd.Index) -> tuple[list[str], list[float]]:
        """The likeliest language of each text, and its share among the languages."""
        table = WordTable(batch)
        total = np.zeros((len(batch), len(self.languages)))
        if len(table.word) and self.languages:
            scores = self.word_scores(table, index)
            for i in range(len(self.languages)):
                total[:, i] = np.bincount(table.row, scores[table.word, i], len(batch))
        seen = np.diff(table.ends, prepend=0) > 0
        if not self.languages:
            return [UNKNOWN] * len(batch), [0.0] * len(batch)
        best = total.argmax(axis=1)
        share = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [self.languages[b] if s else UNKNOWN for b, s in zip(best, seen)], np.where(seen, share, 0.0).tolist()


def fit_languages(docs: DataFrame, vocabulary: str | None = None, text_col: str = "text", lang_col: str = "lang") -> LanguageModel:
    """Learn piece probabilities from every document with a text and a language.

    Pieces are counted wherever they occur in a word.  The counts are summed in
    the tasks first; what reaches the driver is one number for each piece and
    language.
    """
    pieces = letter_pieces(read_ranks(vocabulary or default_vocabulary()))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, found = pd.Index(pieces), {}
        for batch in batches:
            for part in slices(batch, text_col):
                table, langs = WordTable(texts(part, text_col)), np.array(part.column(lang_col).to_pylist(), object)
                times = {
                    lang: np.bincount(table.word[(langs == lang)[table.row]], minlength=len(table.sizes)).astype(float)
                    for lang in set(langs)
                }
                for _, _, reach, piece in table.pieces(index):
                    inside = np.flatnonzero(piece >= 0)
                    for lang, n in times.items():
                        sums = found.setdefault(lang, np.zeros(len(pieces)))
                        sums += np.bincount(piece[inside], n[:reach][inside], len(pieces))
        for lang, sums in found.items():
            piece = np.flatnonzero(sums)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(piece), "piece": piece, "n": sums[piece]})

    known = docs.select(text_col, F.col(lang_col).cast("string").alias(lang_col)).dropna()
    totals = known.mapInArrow(count, "lang string, piece long, n double").groupBy("lang", "piece").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(totals.lang.unique())
    counts = np.zeros((len(pieces), len(languages)))
    counts[totals.piece.to_numpy(int), np.searchsorted(languages, totals.lang.to_numpy(str))] = totals.n if languages else 0
    return LanguageModel(pieces, languages, counts)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred", score_col: str = "score") -> DataFrame:
    """Add the language of each text and its probability among those learned.

    NULL and texts without a letter are ``und`` with score 0, as is everything
    if no language was learned.  Ties go to the first language in order.
    """

    def task():
        index = pd.Index(model.pieces)

        def predict(part: pa.RecordBatch) -> list:
            langs, scores = model.predict(texts(part, text_col), index)
            return [pa.array(langs, pa.string()), pa.array(scores, pa.float64())]

        return predict

    return with_columns(docs, text_col, {lang_col: T.StringType(), score_col: T.DoubleType()}, task)


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document; a quarter of them, marked as held out, is never learned from."""
    docs = read_table(spark, tables, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_languages(docs.where(~held_out))
    return identify_languages(docs.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
