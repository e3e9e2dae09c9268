"""Near-duplicate documents by SimHash fingerprints, compared exactly.

Texts that share most of their word shingles have 64-bit fingerprints that
differ in few bits.  All pairs of fingerprints within a radius are found, not
only those that agree on some band of bits:

1. Equal fingerprints become one.  The rest are sorted into tiles by their
   population counts, one for each quarter of the bits.  Two fingerprints
   differ in at least as many bits as these counts do in total, so tiles whose
   counts lie further apart than the radius are never brought together.
2. Tiles are cut into blocks of bounded size, and every two blocks that can
   hold neighbours are compared with exclusive-or and bit counts in numpy.
3. A comparison returns links that keep its matches connected, at most one for
   each fingerprint, however many pairs match.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from xxhash import xxh64_digest

from tabstat.llm.batches import read_table, with_columns
from tabstat.llm.components import connected_components, smallest_reachable

SEED = 42
# Fingerprints in a block: two blocks are 16 KB, and comparing them takes milliseconds.
BLOCK = 1024
# Fingerprints for which the largest tile stays far below 100 MB.
_PER_SALT = 200_000_000


def fingerprint(text: str, shingle: int) -> int:
    """SimHash of a text's word shingles, repeats included, as a signed 64-bit number.

    A-Z count as a-z; words are what ASCII white space separates.  A text with
    fewer words than a shingle has is one shingle; one without words gives 0.
    A bit is set if it is set in more than half of the shingles' hashes.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    total, count = np.zeros(64, np.int64), len(words) - size + 1
    for start in range(0, count, 50_000):
        some = words[start : start + 50_000 + size - 1]
        hashes = b"".join([xxh64_digest(b" ".join(s), SEED) for s in zip(*(some[i:] for i in range(size)))])
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8)).reshape(-1, 64)
        total += np.count_nonzero(bits, axis=0)
    return int(np.packbits(2 * total > count).view(">i8")[0])


def add_fingerprints(docs: DataFrame, shingle: int = 3, text_col: str = "text", print_col: str = "fingerprint") -> DataFrame:
    """Add each text's SimHash; a NULL text counts as empty."""

    def task():
        return lambda part: [pa.array([fingerprint(t or "", shingle) for t in part.column(text_col).to_pylist()], pa.int64())]

    return with_columns(docs, text_col, {print_col: T.LongType()}, task)


def compare_blocks(host: np.ndarray, guest: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all pairs of the two blocks within ``radius`` bits.

    Matches are folded into groups as they are found, so memory and output
    grow with the blocks and not with the number of matching pairs.
    """
    both = np.concatenate([host, guest])
    label = np.arange(len(both))
    rows = max(1, 1_000_000 // max(1, len(guest)))
    for start in range(0, len(host), rows):
        near = np.bitwise_count(host[start : start + rows, None] ^ guest[None, :]) <= radius
        a, b = np.nonzero(near)
        if len(a):
            label = smallest_reachable(len(both), np.concatenate([a + start, np.arange(len(both))]), np.concatenate([b + len(host), label]))
    moved = np.flatnonzero((label != np.arange(len(both))) & (both != both[label]))
    return both[moved], both[label[moved]]


def near_links(prints: DataFrame, radius: int, print_col: str = "fingerprint") -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints within ``radius`` bits.

    ``prints`` holds distinct fingerprints.  Every pair within the radius is
    connected through the links, though not each by a link of its own.
    """
    salts = 1 + prints.count() // _PER_SALT
    quarters = [F.bit_count(F.shiftrightunsigned(print_col, 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(4)]
    tile = sum((q * 17**i for i, q in enumerate(quarters)), F.lit(0)).cast("int")
    salt = F.pmod(F.xxhash64(print_col), F.lit(salts)).cast("int")
    sorted_prints = prints.select(print_col, tile.alias("tile"), salt.alias("salt")).repartition("tile", "salt").sortWithinPartitions("tile", "salt")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values, tiles = batch.column(print_col).to_numpy(), batch.column("tile").to_numpy()
            cuts = np.flatnonzero(np.diff(tiles, prepend=-1))
            cuts = [c for start, end in zip(cuts, [*cuts[1:], len(tiles)]) for c in range(start, end, BLOCK)]
            parts = [values[start:end] for start, end in zip(cuts, [*cuts[1:], len(tiles)])]
            names = pa.array([int(part[0]) for part in parts], pa.int64())
            packed = pa.array([part.tobytes() for part in parts], pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(tiles[cuts], pa.int32()), names, packed], ["tile", "block", "prints"])

    blocks = sorted_prints.select(print_col, "tile").mapInArrow(pack, "tile int, block long, prints binary").checkpoint()

    # Steps between tiles that the radius allows, each direction once.
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0, 0, 0, 0)]
    step = F.explode(F.array(*[F.struct(*[F.lit(x).alias(f"s{i}") for i, x in enumerate(s)]) for s in steps]))
    count = lambda i: F.floor(F.col("tile") / 17**i).cast("int") % 17 + F.col(f"step.s{i}")
    inside = [(count(i) >= 0) & (count(i) <= 16) for i in range(4)]
    ways = (
        blocks.select("tile").distinct().select("tile", step.alias("step"))
        .where(inside[0] & inside[1] & inside[2] & inside[3])
        .select("tile", sum((count(i) * 17**i for i in range(4)), F.lit(0)).cast("int").alias("next"))
    )
    hosts = blocks.select("tile", F.col("block").alias("host_block"), F.col("prints").alias("host"))
    guests = blocks.select(F.col("tile").alias("next"), F.col("block").alias("guest_block"), F.col("prints").alias("guest"))
    pairs = hosts.join(ways, "tile").join(guests, "next").where("tile <> next or host_block <= guest_block")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            # A block's partners are compared with it together.
            hosts, guests = batch.column("host").to_pylist(), batch.column("guest").to_pylist()
            if len(set(guests)) < len(set(hosts)):
                hosts, guests = guests, hosts
            partners: dict[bytes, list[bytes]] = {}
            for host, guest in zip(hosts, guests):
                partners.setdefault(host, []).append(guest)
            for host, others in partners.items():
                for start in range(0, len(others), 64):
                    a, b = compare_blocks(np.frombuffer(host, np.int64), np.frombuffer(b"".join(others[start : start + 64]), np.int64), radius)
                    if len(a):
                        yield pa.RecordBatch.from_pydict({"a": a, "b": b})

    return pairs.select("host", "guest").mapInArrow(compare, "a long, b long")


def near_duplicates(
    docs: DataFrame, shingle: int = 3, radius: int = 3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose fingerprints are linked at ``radius`` bits or fewer.

    Returns ``id_col``, ``fingerprint`` (signed 64-bit) and ``component_id``,
    the smallest id that can be reached over links, the document's own
    included.  Documents without words share fingerprint 0 and are linked like
    any others; repeated rows stay repeated; an empty table gives an empty one.
    """
    prints = add_fingerprints(docs.select(id_col, text_col), shingle, text_col, "fingerprint").select(id_col, "fingerprint").checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("first")).checkpoint()
    groups = connected_components(near_links(distinct.select("fingerprint"), radius))
    groups = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    ).checkpoint()
    first = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = groups.join(first, "component").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select(id_col, "fingerprint", "component_id")


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups over all documents, from shingles of three words
    and up to three differing bits; fingerprints are shown as hex digits."""
    found = near_duplicates(read_table(spark, tables, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
