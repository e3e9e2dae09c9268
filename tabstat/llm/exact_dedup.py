"""Exact duplicates by an exchange of compressed fingerprints.

Most documents have no copy, so their texts need not travel.  Each partition
(a *sender*) sorts the 64-bit fingerprints of its texts, and sends every
*owner* - a range of fingerprints - the ones that fall to it, as Golomb-Rice
coded gaps of about two bits more than their information.  An owner answers
each sender with a bitmap: which of its fingerprints another sender has too.
Only the documents marked there, or repeated within their partition, are
suspects; only their texts are shuffled, and compared byte by byte.  Every task
finds them by a bitmap of hashed ids, whose size is fixed.  The few other
documents that fall on a marked bit do no harm: their texts equal no other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.batches import read_table, slices, texts

# Fingerprints that one owner decodes at a time.
PER_OWNER = 2_000_000
# Partitions are joined into at most this many senders, so that a message holds about a thousand fingerprints or more.
SENDERS = 2_000
# Bits that mark suspects: a bitmap of 16 MB.
MARKS = 1 << 27
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def golomb_encode(values: np.ndarray) -> bytes:
    """Rice code (Golomb with a power of two) of sorted distinct uint64 values.

    Each gap is a quotient in unary and a remainder of fixed width.  The first
    17 bytes hold the width, the count and the first value.
    """
    if len(values) == 0:
        return b""
    gaps = np.diff(values)
    mean = max(1, int(values[-1] - values[0]) // max(1, len(gaps)))
    width = max(0, mean.bit_length() - 1)
    quotient = (gaps >> np.uint64(width)).astype(np.int64)
    unary = np.zeros(int(quotient.sum()) + len(gaps), np.uint8)
    unary[np.cumsum(quotient + 1) - 1] = 1
    shifts = np.arange(width - 1, -1, -1, dtype=np.uint64)
    rest = ((gaps[:, None] >> shifts) & np.uint64(1)).astype(np.uint8)
    head = bytes([width]) + len(values).to_bytes(8, "little") + int(values[0]).to_bytes(8, "little")
    return head + np.packbits(rest).tobytes() + np.packbits(unary).tobytes()


def golomb_decode(data: bytes) -> np.ndarray:
    """The values that :func:`golomb_encode` was given."""
    if not data:
        return np.zeros(0, np.uint64)
    width, count = data[0], int.from_bytes(data[1:9], "little")
    first = np.array([int.from_bytes(data[9:17], "little")], np.uint64)
    cut = 17 + ((count - 1) * width + 7) // 8
    rest = np.unpackbits(np.frombuffer(data[17:cut], np.uint8), count=(count - 1) * width).reshape(count - 1, width)
    remainder = np.zeros(count - 1, np.uint64)
    for bit in range(width):
        remainder = (remainder << np.uint64(1)) | rest[:, bit]
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(data[cut:], np.uint8)))[: count - 1]
    quotient = (np.diff(ones, prepend=-1) - 1).astype(np.uint64)
    return np.cumsum(np.concatenate([first, (quotient << np.uint64(width)) | remainder]), dtype=np.uint64)


def _digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Per row: id, SHA-256 of the normalised text, its first 64 bits, and the sender."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sender = TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, text_col):
                found = [hashlib.sha256(t.encode().lower()).digest() for t in texts(part, text_col)]
                prints = np.frombuffer(b"".join(found), ">i8")[::4].astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [part.column(id_col), pa.array(found, pa.binary()), pa.array(prints), pa.array([sender] * len(found), pa.int32())],
                    ["id", "digest", "print", "sender"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(run, f"id {kind}, digest binary, print long, sender int")


def _send(owners: int):
    """Per sender: its sorted fingerprints, coded for each owner."""
    bounds = np.array([(i << 64) // owners for i in range(1, owners)], np.uint64)

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = np.unique(np.concatenate([b.column("print").to_numpy() for b in batches]).view(np.uint64))
        parts = np.split(prints, np.searchsorted(prints, bounds))
        sent = [(i, golomb_encode(p)) for i, p in enumerate(parts) if len(p)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in sent], pa.int32()), pa.array([key[0].as_py()] * len(sent), pa.int32()), pa.array([d for _, d in sent], pa.binary())],
            ["owner", "sender", "coded"],
        )

    return run


def _answer(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per owner: for each sender a bitmap of the fingerprints that others sent too."""
    table = pa.Table.from_batches(list(batches))
    senders = table.column("sender").to_pylist()
    sent = [golomb_decode(d) for d in table.column("coded").to_pylist()]
    values, counts = np.unique(np.concatenate(sent), return_counts=True)
    shared = values[counts > 1]
    for sender, prints in zip(senders, sent):
        bitmap = np.packbits(np.isin(prints, shared, assume_unique=True)).tobytes()
        yield pa.RecordBatch.from_arrays(
            [pa.array([key[0].as_py()], pa.int32()), pa.array([sender], pa.int32()), pa.array([len(prints)], pa.int64()), pa.array([bitmap], pa.binary())],
            ["owner", "sender", "n", "bitmap"],
        )


def _suspects(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Per sender: ids of the rows whose fingerprint occurs more than once anywhere."""
    prints = rows.column("print").to_numpy().view(np.uint64)
    values, inverse, counts = np.unique(prints, return_inverse=True, return_counts=True)
    answers = answers.sort_by("owner")
    maps = [
        np.unpackbits(np.frombuffer(bitmap, np.uint8), count=n)
        for n, bitmap in zip(answers.column("n").to_pylist(), answers.column("bitmap").to_pylist())
    ]
    repeated = (counts > 1) | np.concatenate(maps).astype(bool)
    return rows.filter(pa.array(repeated[inverse])).select(["id"])


def _marked(docs: DataFrame, suspects: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``id`` shares its bit with one of the suspects'."""
    bit = F.pmod(F.xxhash64("id"), F.lit(MARKS))
    place = bit % 32768
    marks = suspects.groupBy(F.floor(bit / 32768).alias("part")).agg(F.bitmap_construct_agg(place).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = (F.floor(bit / 32768) == F.col("part")) & (F.getbit(byte, (place % 8).cast("int")) == 1)
    return docs.join(F.broadcast(marks), found, "left_semi")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Mark, among documents of equal text, the one with the largest id to keep.

    Texts are equal if they are the same after A-Z became a-z; NULL counts as
    the empty text, and a NULL id as the smallest.  Returns one row for each row of ``docs``: ``id_col``,
    ``keep_id``, ``group_size`` (rows of that text), ``kept`` and
    ``text_sha256`` of the normalised text.  Rows that repeat an id and its
    text count as copies and share the mark of their id.  An empty table gives
    an empty result.
    """
    rows = _digests(docs, id_col, text_col).checkpoint()
    count, last = rows.agg(F.count("*"), F.max("sender")).first()
    owners = 1 + count // PER_OWNER
    rows = rows.withColumn("sender", F.floor(F.col("sender") / (1 + (last or 0) // SENDERS)).cast("int"))
    sent = rows.select("sender", "print").groupBy("sender").applyInArrow(_send(owners), "owner int, sender int, coded binary")
    answers = sent.groupBy("owner").applyInArrow(_answer, "owner int, sender int, n long, bitmap binary")
    kind = docs.schema[id_col].dataType.simpleString()
    suspects = rows.select("id", "print", "sender").groupBy("sender").cogroup(answers.groupBy("sender")).applyInArrow(_suspects, f"id {kind}")

    checked = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    groups = _marked(checked, suspects).groupBy(F.translate("text", _UPPER, _LOWER).alias("text")).agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = groups.where("group_size > 1").select(F.unhex(F.sha2("text", 256)).alias("digest"), "keep_id", "group_size")
    return rows.join(groups, "digest", "left").select(
        F.col("id").alias(id_col),
        F.coalesce("keep_id", "id").alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (F.col("group_size").isNull() | F.col("keep_id").eqNullSafe(F.col("id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Exact duplicates over all documents, one row for each, dropped ones too."""
    return exact_duplicates(read_table(spark, tables, "documents"))
