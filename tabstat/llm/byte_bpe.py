"""Byte-level BPE: texts to token ids with character offsets, and back.

The vocabulary is a public rank file (one base64 token and its rank a line).
Byte-level BPE in the ``tokenizers`` library works on characters, so every
byte is mapped to a printable character first; decoding maps the ids back
through the table of token bytes.  A character may be split over several
tokens: the bytes are joined before they are read as text.

The rank file states no merges.  A token's merge is the pair of parts in which
the merges of lower rank leave its bytes, so the list can be derived.

White space ends a token's reach: no token spans the step from a
non-space character to a blank.  Texts are therefore cut there, and each
distinct piece of a few letters is encoded once and remembered, which saves
most of the work on natural text and changes no id.
"""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer, models, pre_tokenizers

from tabstat.llm.batches import read_table, texts, with_columns

# A blank that does not follow white space: a place where a text can be cut.
_CUT = re.compile(r" (?<!\s )")
# A word of Latin letters and signs behind it, and perhaps the same on the next
# line.  Apostrophes are left out, as they start contractions.
_RUN = r"([A-Za-zÀ-ÖØ-öø-ÿ]*)([!-&(-/:-@[-`{-~]*)"
_PLAIN = re.compile(f" {_RUN}(?:(\\n){_RUN})?")
# Pieces up to this length are remembered, up to this many at a time.
_SHORT, _REMEMBERED = 48, 200_000


def default_vocabulary() -> str:
    """The multilingual rank file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by id, from a rank file."""
    with open(path, "rb") as lines:
        ranked = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (max(int(rank) for _, rank in ranked) + 1)
    for token, rank in ranked:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def byte_characters() -> list[str]:
    """A printable character for each byte: itself where it is printable in
    Latin-1, else the next free one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(free)) for b in range(256)]


_CHARACTERS = dict(enumerate(byte_characters()))


def merge_of(token: bytes, rank: int, ranks: dict[bytes, int]) -> tuple[bytes, bytes] | None:
    """The two parts whose merge gives ``token``; None if no merge reaches it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        best, at = min((ranks.get(a + b, rank), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if best >= rank:
            return None
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def build_tokenizer(tokens: list[bytes]) -> str:
    """The ``tokenizers`` definition (JSON) of a vocabulary given by ranks.

    The library's byte-level split is the pattern that these rank files are
    meant for: contractions, then letters, digits and signs with an optional
    blank before them, then white space.
    """
    letters = byte_characters()
    ranks = {token: rank for rank, token in enumerate(tokens) if token}
    shown = lambda data: "".join(letters[b] for b in data)
    merges = [merge_of(token, rank, ranks) for token, rank in ranks.items() if len(token) > 1]
    model = models.BPE(
        vocab={shown(token): rank for token, rank in ranks.items()},
        merges=[(shown(m[0]), shown(m[1])) for m in merges if m],
        ignore_merges=True,
    )
    tokenizer = Tokenizer(model)
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)
    return tokenizer.to_str()


class ByteBpe:
    """Encoder of one vocabulary, as a task uses it."""

    def __init__(self, definition: str, tokens: list[bytes]):
        self.tokenizer = Tokenizer.from_str(definition)
        # Merges without the library's cache: `known` takes its place.
        parts = json.loads(definition)["model"]
        self.model = models.BPE(parts["vocab"], [tuple(m) for m in parts["merges"]], cache_capacity=0, ignore_merges=True)
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.known: dict[str, bytes] = {}

    def _encode_piece(self, piece: str) -> bytes:
        """Ids of one piece that starts with a blank.

        Plain words and signs split at the borders between them; these parts go
        to the merge model directly, which takes a third of the time.  All else
        takes the library's own split.
        """
        plain = _PLAIN.fullmatch(piece)
        if plain is None:
            return self._encode_text(piece).tobytes()
        letters, *others = plain.groups()
        parts = [" " + letters, *others] if letters else [" " + others[0], *others[1:]]
        ids: list[int] = []
        for part in parts:
            if part:
                shown = part.encode().decode("latin-1").translate(_CHARACTERS)
                ids += [token.id for token in self.model.tokenize(shown)]
        return array("I", ids).tobytes()

    def _encode_text(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def encode(self, batch: list[str]) -> list[np.ndarray]:
        """Token ids of each text, without special tokens."""
        if len(self.known) > _REMEMBERED:
            self.known.clear()
        known = self.known
        cut = [_CUT.split(text) for text in batch]
        new = list({piece for pieces in cut for piece in pieces[1:]}.difference(known))
        known.update((piece, self._encode_piece(" " + piece)) for piece in new)
        ids = [self._encode_text(pieces[0]).tobytes() + b"".join(map(known.__getitem__, pieces[1:])) for pieces in cut]
        for piece in new:
            if len(piece) > _SHORT:
                del known[piece]
        return [np.frombuffer(data, np.uint32) for data in ids]

    def starts(self, text: str, ids: np.ndarray) -> np.ndarray:
        """For each token the index of the character that its first byte is part of."""
        data = np.frombuffer(text.encode(), np.uint8)
        character = np.cumsum((data & 0xC0) != 0x80) - 1
        return character[np.cumsum(self.sizes[ids]) - self.sizes[ids]]


def decode_lists(ids: pa.ListArray, tokens: pa.BinaryArray) -> pa.Array:
    """The bytes that each list of ids stands for; a NULL list has none."""
    sizes = pc.fill_null(pc.list_value_length(ids), 0).to_numpy(zero_copy_only=False)
    ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
    return pc.binary_join(pa.ListArray.from_arrays(ends, tokens.take(ids.flatten())), b"")


@lru_cache(maxsize=2)
def _shared(definition: str, tokens: tuple[bytes, ...]) -> ByteBpe:
    return ByteBpe(definition, tokens)


class Vocabulary:
    """A rank file as it is sent to the tasks (about 2 MB for 50,000 tokens)."""

    def __init__(self, path: str | None = None):
        self.tokens = tuple(read_ranks(path or default_vocabulary()))
        self.definition = build_tokenizer(list(self.tokens))

    def codec(self) -> ByteBpe:
        """The encoder; one per Python worker, kept from task to task."""
        return _shared(self.definition, self.tokens)


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0] + [len(a) for a in arrays])
    flat = np.concatenate(arrays) if arrays else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat.astype(np.int32)))


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_col: str = "text",
    ids_col: str = "token_ids",
    starts_col: str | None = "token_starts",
    decoded_col: str | None = None,
) -> DataFrame:
    """Add the token ids of each text and, unless ``starts_col`` is None, the
    index of the character where each token starts.

    With ``decoded_col`` the ids are decoded again in the same pass, which
    spares a second Python worker.  A NULL or empty text has an empty list.
    Other columns pass through; a column with the name of an added one is
    replaced.
    """
    added: dict[str, T.DataType] = {ids_col: T.ArrayType(T.IntegerType())}
    if starts_col:
        added[starts_col] = T.ArrayType(T.IntegerType())
    if decoded_col:
        added[decoded_col] = T.BinaryType()

    def task():
        codec = vocabulary.codec()
        tokens = pa.array(codec.tokens, pa.binary())

        def encode(part: pa.RecordBatch) -> list:
            batch = texts(part, text_col)
            ids = codec.encode(batch)
            found = [_lists(ids)]
            if starts_col:
                found.append(_lists([codec.starts(t, i) for t, i in zip(batch, ids)]))
            if decoded_col:
                found.append(decode_lists(found[0], tokens))
            return found

        return encode

    return with_columns(docs, text_col, added, task)


def decode_documents(encoded: DataFrame, vocabulary: Vocabulary, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that each list of ids stands for (NULL: no bytes).

    Cast the column to string to read it as text: tokens that hold parts of a
    character have been joined by then.
    """
    known = vocabulary.tokens

    def task():
        tokens = pa.array(known, pa.binary())
        return lambda part: [decode_lists(part.column(ids_col), tokens)]

    return with_columns(encoded, ids_col, {bytes_col: T.BinaryType()}, task)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document, decode it again, and give digests of both sides.

    Equal ``decoded_sha256`` and text digests prove that no byte was lost;
    ``ids_sha256`` (over the decimal ids, joined by commas) lets two runs or two
    encoders be compared without shipping the ids.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return encode_documents(docs, Vocabulary(), starts_col=None, decoded_col="text").select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(F.col("text"), 256).alias("decoded_sha256"),
    )
