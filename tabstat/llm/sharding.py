"""Even shards that keep linked documents together.

Balanced label propagation: documents start in shards drawn by their ids.  In each
round, linked documents want to move to the shard with most of their neighbours, of
those that have room.  How many may go is settled between the shards: two of them
change as many as both want to, and the others go as far as there is room.  Meanwhile
a shard may hold a little more than its share, so some shard always has room.  A group
too large for one shard fills several.  What overfills a shard in the end leaves in
whole groups and fills the gaps of others, with the documents without links, so the
numbers of rows are exactly even.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabstat.llm.batches import read_table
from tabstat.operators.ranks import running_totals

# A group that takes this part of a shard's quota stays there; further members go elsewhere.
SETTLED = 0.95
# While documents move, a shard may hold this many times its quota.
SLACK = 1.25


def _draw(*what: Column) -> Column:
    """Repeatable number in [0, 1) for a row."""
    return F.pmod(F.xxhash64(*what), F.lit(1 << 30)) / float(1 << 30)


def _values(values: list[float], index: str | Column) -> Column:
    """The entry of a short list at a column's value."""
    return F.array(*[F.lit(float(v)) for v in values])[F.col(index) if isinstance(index, str) else index]


def exchange_shares(wanted: np.ndarray, room: np.ndarray) -> np.ndarray:
    """The part of the rows that want to move between two shards that may do so.

    ``wanted`` counts them, from one shard (row) to another (column).  Two shards
    change as many rows as both want to; all others enter as far as there is room.
    """
    swapped = np.minimum(wanted, wanted.T)
    rest = wanted - swapped
    part = np.minimum(1, np.maximum(room, 0) / np.maximum(rest.sum(0), 1))
    return (swapped + rest * part) / np.maximum(wanted, 1)


def propagate(linked: DataFrame, shards: int, quota: float, rounds: int) -> DataFrame:
    """Move linked rows (``id``, ``group``, ``shard``, ...) towards their neighbours.

    Rows of equal ``group`` are linked.  What is moved is counted per group and
    shard, so a large group costs no more than a small one.  Stops when hardly any
    row can move.
    """
    load = np.zeros(shards)
    for turn in range(rounds):
        votes = linked.groupBy("group", "shard").agg(F.count("*").alias("votes")).checkpoint()
        load[:] = 0
        for shard, rows in votes.groupBy("shard").agg(F.sum("votes")).collect():  # one row per shard
            load[shard] = rows
        movable = votes.where(F.col("votes") < SETTLED * quota)
        # Ties fall otherwise in each round, so nobody waits for a full shard for ever.
        weight = F.struct("votes", F.xxhash64("group", "shard", F.lit(turn)).alias("tie"), "shard")
        room = SLACK * quota - load
        is_open = _values(room.tolist(), "shard") > quota / 100
        best = movable.where(is_open).groupBy("group").agg(F.max(weight).alias("best"))
        moves = movable.join(best, "group").where(F.col("shard") != F.col("best.shard"))
        moves = moves.select("group", "shard", F.col("best.shard").alias("to"), "votes").checkpoint()
        wanted = np.zeros((shards, shards))
        for shard, to, rows in moves.groupBy("shard", "to").agg(F.sum("votes")).collect():  # one row per pair of shards
            wanted[shard, to] = rows
        share = exchange_shares(wanted, room)
        if (wanted * share).sum() <= load.sum() / 1_000:
            break
        # Groups move as one, unless they are so large that they would overfill the shard.
        lot = F.when(F.col("votes") > quota / 20, _draw(F.col("id"), F.lit(turn))).otherwise(_draw(F.col("group"), F.lit(turn)))
        moving = F.col("to").isNotNull() & (lot < _values(share.ravel().tolist(), F.col("shard") * shards + F.coalesce("to", F.lit(0))))
        linked = (
            linked.join(moves, ["group", "shard"], "left")
            .withColumn("shard", F.when(moving, F.col("to")).otherwise(F.col("shard")))
            .drop("to", "votes")
            .checkpoint()
        )
    return linked


def balanced_shards(rows: DataFrame, shards: int = 16, rounds: int = 12, id_col: str = "doc_id", group_col: str = "group") -> DataFrame:
    """Deal rows into shards of even row counts, linked rows together where they fit.

    Rows with equal ``group_col`` are linked; NULL links to nothing.  Adds
    ``shard`` (from 0; counts differ by one at most) and ``slot`` (position in
    the shard, from 0 without gaps).  Other columns pass through, whatever their
    names; ones named like the added two are replaced.  An empty table gives an
    empty result, and rows that repeat an id are rows like any others.
    """
    others = F.struct(*[F.col(c) for c in rows.columns if c not in ("shard", "slot")])
    rows = rows.select(F.col(id_col).alias("id"), F.col(group_col).alias("group"), F.pmod(F.xxhash64(id_col), F.lit(shards)).cast("int").alias("shard"), others.alias("row"), F.lit(1).alias("one"))
    rows = rows.checkpoint()
    total = rows.count()
    sizes = rows.where(F.col("group").isNotNull()).groupBy("group").agg(F.count("*").alias("members"))
    marked = rows.join(sizes.where("members > 1"), "group", "left").checkpoint()
    linked = marked.where("members > 1").drop("members")
    alone = marked.where("members is null").drop("members")
    linked = propagate(linked, shards, total / shards, rounds)

    # In the order of their groups, so that what is over a shard's target is whole groups.
    target = [total // shards + (shard < total % shards) for shard in range(shards)]
    linked = running_totals(linked, ["group", "id"], {"slot": ("sum", "one")}, ["shard"]).checkpoint()
    stays = F.col("slot") < _values(target, "shard")
    load = [0] * shards
    for shard, count in linked.where(stays).groupBy("shard").count().collect():  # one row per shard
        load[shard] = count
    # Everything else fills the gaps: numbers run through the shards' free slots.
    rest = linked.where(~stays).drop("slot").withColumn("alone", F.lit(0)).unionByName(alone.withColumn("alone", F.lit(1)))
    rest = running_totals(rest.drop("shard"), ["alone", "group", "id"], {"number": ("sum", "one")})
    ends = [sum(target[: s + 1]) - sum(load[: s + 1]) for s in range(shards)]
    shard = sum((F.when(F.col("number") >= end, 1).otherwise(0) for end in ends), F.lit(0))
    rest = rest.withColumn("shard", shard.cast("int"))
    starts = [used - begin for used, begin in zip(load, [0, *ends])]
    rest = rest.withColumn("slot", F.col("number") + _values(starts, "shard"))
    return linked.where(stays).select("row", "shard", "slot").unionByName(rest.select("row", "shard", "slot")).select("row.*", "shard", F.col("slot").cast("long").alias("slot"))


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Put all documents into 16 shards of equal row counts; equal texts are linked."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read_table(spark, tables, "documents").select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.sha2(text, 256).alias("group"),
    )
    return balanced_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
