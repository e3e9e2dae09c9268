"""Find benchmark passages in documents, small edits included.

Texts are compared as lower-case words joined by single blanks, so case,
punctuation and line breaks do not matter.  An item may differ from the passage
by an edit distance of up to a fixed share of its length.  By the pigeonhole
principle, an item cut into one piece more than it may have edits keeps one
piece intact, so:

1. the pieces of all items are searched at once (Aho-Corasick automaton);
2. around each hit, the item is aligned with Myers' bit-parallel edit distance,
   which is exact.

Short items allow no edits: they are searched for as whole words.  One or two
words that many documents have say nothing about where a document comes from;
such items match only documents that consist of nothing else, and are listed.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Set

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.batches import read_table, slices, texts

_WORD = re.compile(r"[^\W_]+")
# Characters of benchmark text that are searched for in one pass over the documents.
PASS_CHARS = 2_000_000


def words_of(text: str) -> str:
    """The lower-case words of a text, joined by single blanks."""
    return " ".join(_WORD.findall(text.lower()))


def pieces(item: str, edits: int) -> list[tuple[int, str]]:
    """Cut an item into ``edits + 1`` pieces of about equal length, with their offsets."""
    cuts = [len(item) * i // (edits + 1) for i in range(edits + 2)]
    return [(start, item[start:end]) for start, end in zip(cuts, cuts[1:])]


def best_alignment(item: str, text: str) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any part of ``text``, and where that part ends.

    Myers' algorithm: one column of the distance table is held as two bit
    vectors of vertical differences, here integers as long as the item.
    """
    masks: dict[str, int] = {}
    for i, char in enumerate(item):
        masks[char] = masks.get(char, 0) | 1 << i
    size = len(item)
    every, last = (1 << size) - 1, 1 << (size - 1)
    up, down, distance = every, 0, size
    best, end = size, 0
    for at, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        right, left = down | ~(diagonal | up) & every, up & diagonal
        if right & last:
            distance += 1
        elif left & last:
            distance -= 1
        right, left = right << 1 & every, left << 1 & every
        up, down = left | ~(diagonal | right) & every, right & diagonal
        if distance < best:
            best, end = distance, at
    return best, end


class PhraseSearch:
    """Searches texts for phrases that begin and end where words do."""

    def __init__(self, phrases: Iterable[str]):
        self.automaton = ahocorasick.Automaton()
        for phrase in phrases:
            self.automaton.add_word(f" {phrase} ", phrase)
        self.automaton.make_automaton()

    def first(self, words: str) -> dict[str, int]:
        """The phrases that ``words`` holds, and where each begins first."""
        found: dict[str, int] = {}
        if len(self.automaton):
            for end, phrase in self.automaton.iter(f" {words} "):
                found.setdefault(phrase, end - len(phrase) - 1)
        return found


class PassageSearch:
    """Searches texts for a set of benchmark items, as a task uses it.

    Items in ``common`` match only texts that consist of nothing else.
    """

    def __init__(self, items: list[tuple[object, str]], edit_share: float, least_chars: int, common: Set[str] = frozenset()):
        self.items = [(key, words, int(edit_share * len(words))) for key, words in items]
        self.common = common
        self.short: dict[str, list[int]] = {}
        found: dict[str, list[tuple[int, int]]] = {}
        for number, (_, words, edits) in enumerate(self.items):
            if len(words) < least_chars:
                self.short.setdefault(words, []).append(number)
            else:
                for offset, piece in pieces(words, edits):
                    found.setdefault(piece, []).append((number, offset))
        self.phrases = PhraseSearch(self.short.keys() - common)
        self.automaton = ahocorasick.Automaton()
        for piece, places in found.items():
            self.automaton.add_word(piece, (len(piece), places))
        self.automaton.make_automaton()

    def matches(self, text: str) -> list[tuple[int, int, int, int]]:
        """Per item found: its number, the distance, and the span in ``words_of(text)``."""
        words = words_of(text)
        places = self.phrases.first(words)
        if words in self.common:
            places[words] = 0
        found = [(number, 0, at, at + len(phrase)) for phrase, at in places.items() for number in self.short.get(phrase, ())]
        if not len(self.automaton):
            return found
        windows: dict[int, list[list[int]]] = {}
        for end, (size, places) in self.automaton.iter(words):
            for number, offset in places:
                _, item, edits = self.items[number]
                start = end + 1 - size - offset - edits
                stop, spans = start + len(item) + 2 * edits, windows.setdefault(number, [])
                if spans and start <= spans[-1][1]:
                    spans[-1] = [min(start, spans[-1][0]), max(stop, spans[-1][1])]
                else:
                    spans.append([start, stop])
        for number, spans in windows.items():
            _, item, edits = self.items[number]
            best = None
            for start, stop in spans:
                start = max(0, start)
                distance, end = best_alignment(item, words[start:stop])
                if distance <= edits and (best is None or distance < best[0]):
                    best = distance, start + end
            if best:
                distance, end = best
                start = max(0, end - len(item) - edits)
                _, back = best_alignment(item[::-1], words[start:end][::-1])
                found.append((number, distance, end - back, end))
        return found


def _places(text: str, spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans of ``words_of(text)`` as spans of the text itself."""
    words = [(m.start(), m.end()) for m in _WORD.finditer(text)]
    starts, at = [], 0
    for start, end in words:
        starts.append(at)
        at += len(text[start:end].lower()) + 1
    word = lambda at: words[max(0, bisect_right(starts, at) - 1)]
    return [(word(start)[0], word(end - 1)[1]) for start, end in spans]


def _passes(items: DataFrame, id_col: str, text_col: str) -> Iterator[list[tuple[object, str]]]:
    """The items in groups that are small enough to be sent to every task."""
    group, size = [], 0
    for key, text in items.select(id_col, text_col).toLocalIterator():
        words = words_of(text or "")
        if words:
            if group and size + len(words) > PASS_CHARS:
                yield group
                group, size = [], 0
            group.append((key, words))
            size += len(words)
    yield group


def common_phrases(docs: DataFrame, phrases: Set[str], share: float, text_col: str = "text") -> set[str]:
    """Those of the phrases that stand in several documents, and in more than ``share`` of all."""
    if not phrases:
        return set()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, counts = PhraseSearch(phrases), Counter()
        for batch in batches:
            for part in slices(batch, text_col):
                for text in texts(part, text_col):
                    counts.update(tool.first(words_of(text)).keys())
                    counts[""] += 1  # all documents
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["phrase", "n"])

    counted = docs.select(text_col).mapInArrow(run, "phrase string, n long").groupBy("phrase").agg(F.sum("n").alias("n"))
    # No more rows than there are phrases, which every task was sent.
    counts = {phrase: n for phrase, n in counted.collect()}
    least = max(1, share * counts.pop("", 0))
    return {phrase for phrase, n in counts.items() if n > least}


def benchmark_passages(
    docs: DataFrame,
    items: DataFrame,
    edit_share: float = 0.08,
    least_chars: int = 40,
    common_share: float = 0.01,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every benchmark item that a document holds: one row per document and item.

    An item of ``n`` characters (words joined by blanks) matches at an edit
    distance of ``edit_share * n`` or less, and one shorter than ``least_chars``
    as the same whole words.  Items without words match nothing.  Returns
    ``id_col``, ``item_id_col``, ``distance``, and ``start`` and ``end``, the
    characters of the text that the best match spans.

    An item of one or two words that stands in several documents, and in more
    than ``common_share`` of all, matches only documents that consist of nothing
    else.  It has one more row, with nothing but its ``item_id_col``.

    A benchmark of any size is searched in groups of items, one pass over the
    documents for each 2 million characters.
    """
    kinds = [docs.schema[id_col].dataType.simpleString(), items.schema[item_id_col].dataType.simpleString()]
    schema = f"doc {kinds[0]}, item {kinds[1]}, distance int, start long, end long"
    key_type = {"int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}[kinds[1]]

    def search(group: list[tuple[object, str]]) -> DataFrame:
        brief = {words for _, words in group if len(words) < least_chars and words.count(" ") < 2}
        common = common_phrases(docs, brief, common_share, text_col)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tool = PassageSearch(group, edit_share, least_chars, common)
            for batch in batches:
                for part in slices(batch, text_col):
                    rows, keys, found = [], [], []
                    for row, text in enumerate(texts(part, text_col)):
                        hits = tool.matches(text)
                        if hits:
                            spans = _places(text, [(start, end) for _, _, start, end in hits])
                            for (number, distance, _, _), span in zip(hits, spans):
                                rows.append(row)
                                keys.append(tool.items[number][0])
                                found.append((distance, *span))
                    if rows:
                        columns = [pa.array(c, t) for c, t in zip(zip(*found), (pa.int32(), pa.int64(), pa.int64()))]
                        yield pa.RecordBatch.from_arrays(
                            [part.column(id_col).take(pa.array(rows)), pa.array(keys, key_type), *columns],
                            ["doc", "item", "distance", "start", "end"],
                        )

        found = docs.select(id_col, text_col).mapInArrow(run, schema)
        left_out = [(None, key, None, None, None) for key, words in group if words in common]
        return found.union(docs.sparkSession.createDataFrame(left_out, schema)) if left_out else found

    found = [search(group) for group in _passes(items, item_id_col, item_text_col)]
    for more in found[1:]:
        found[0] = found[0].union(more)
    return found[0].toDF(id_col, item_id_col, "distance", "start", "end")


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages found in the documents; clean documents have no row.

    Items too common to search for have a row without a document.
    """
    return benchmark_passages(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))
