"""Token counts of the documents in flat token files.

A flat file is one run of token ids, with an end-of-document id after each
document and no index.  Tasks read byte ranges of it, so a file may have any
size.  The ranges cut documents anywhere: each is searched for separators on its
own, and sums over the ranges before it then say where its documents start.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


# Bytes in a range, and ranges that one task reads.
RANGE, PER_TASK = 4 << 20, 32


def _file_system(uri: str) -> tuple[FileSystem, str]:
    """Where a full address such as ``file:/data/x`` or ``s3://bucket/x``, with signs quoted, leads."""
    return FileSystem.from_uri("file://" + uri[5:] if uri.startswith("file:/") and not uri.startswith("file://") else uri)


def write_token_files(docs: DataFrame, folder: str, separator: int, ids_col: str = "token_ids", id_bytes: int = 2) -> None:
    """Write each partition's token ids as one flat file in ``folder``, a full address.

    The separator follows every document; NULL counts as no tokens.  A file gets
    its name when it is complete, so tasks may be repeated.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        storage, path = _file_system(quote(folder, safe="/:@"))
        part, count = f"part-{TaskContext.get().partitionId():06d}", 0
        unfinished = f"{path}/_{part}-{uuid.uuid4().hex}"
        with storage.open_output_stream(unfinished) as out:
            for batch in batches:
                for ids in batch.column(0):
                    out.write(np.append(np.array(ids.values if ids.is_valid else [], f"<u{id_bytes}"), np.array(separator, f"<u{id_bytes}")).tobytes())
                    count += 1
        storage.move(unfinished, f"{path}/{part}.bin")
        yield pa.RecordBatch.from_pydict({"documents": [count]})

    storage, path = _file_system(quote(folder, safe="/:@"))
    storage.create_dir(path, recursive=True)
    docs.select(ids_col).mapInArrow(run, "documents long").write.format("noop").mode("overwrite").save()


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The byte ranges of all files at ``path``, spread over tasks: ``file``, ``block`` (the first byte) and ``tokens``.

    Spark lists the files; tasks open them through ``pyarrow.fs``.
    """
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(F.col("_metadata.file_path").alias("file"), "length")
    ranges = files.select("file", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(RANGE).cast("long"))).alias("block"))
    total = files.agg(F.sum(F.ceil(F.col("length") / RANGE))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, start in zip(batch.column("file").to_pylist(), batch.column("block").to_pylist()):
                storage, name = _file_system(file)
                with storage.open_input_file(name) as data:
                    yield pa.RecordBatch.from_pydict({"file": [file], "block": [start], "tokens": [data.read_at(RANGE, start)]})

    return ranges.repartition(1 + int(total) // PER_TASK).mapInArrow(run, "file string, block long, tokens binary")


def count_document_tokens(blocks: DataFrame, separator: int, id_bytes: int = 2) -> DataFrame:
    """One row for each document of each file, with its place and token count.

    ``blocks`` holds ``file``, ``block`` (ascending in file order) and
    ``tokens``, little-endian ids of ``id_bytes`` bytes.  Returns ``file``,
    ``document`` (from 0), ``start`` (of its first token in the file) and
    ``n_tokens`` without the separator.  Tokens after a file's last separator
    are a document too.  Empty documents have 0 tokens; NULL and empty blocks
    add nothing.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends = [], []
            for data in batch.column("tokens"):
                ids = np.frombuffer(data.as_py() or b"", f"<u{id_bytes}")
                sizes.append(len(ids))
                ends.append(np.flatnonzero(ids == separator))
            yield pa.RecordBatch.from_arrays(
                [batch.column("file"), batch.column("block"), pa.array(sizes, pa.int64()), pa.array(ends, pa.list_(pa.int64()))],
                ["file", "block", "size", "ends"],
            )

    found = blocks.select("file", F.col("block").cast("long"), "tokens")
    found = found.mapInArrow(scan, "file string, block long, size long, ends array<long>")
    found = found.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    # The sums over earlier blocks need a few numbers a block, not its separators.
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("file", "block", "row", "size", F.size("ends").alias("count"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    sums = sums.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)))
    sums = sums.withColumn("last", F.col("last") + F.col("offset"))
    sums = sums.withColumn("first", F.coalesce(F.sum("count").over(before), F.lit(0)))
    sums = sums.withColumn("start", F.coalesce(F.max("last").over(before) + 1, F.lit(0)))

    placed = found.select("row", "ends").join(sums, "row")
    placed = placed.withColumn("ends", F.transform("ends", lambda e: e + F.col("offset")))
    # The last start has no end in this block.
    starts = F.concat(F.array("start"), F.transform("ends", lambda e: e + 1))
    closed = placed.select("file", "first", F.posexplode(F.arrays_zip(starts.alias("start"), "ends")).alias("at", "span")).where("span.ends is not null")
    closed = closed.select(
        "file", (F.col("first") + F.col("at")).alias("document"), F.col("span.start").alias("start"), F.expr("span.ends - span.start").alias("n_tokens")
    )

    files = sums.groupBy("file").agg(
        F.sum("count").alias("document"), (F.coalesce(F.max("last"), F.lit(-1)) + 1).alias("start"), F.sum("size").alias("end")
    )
    opened = files.where("end > start").select("file", "document", "start", (F.col("end") - F.col("start")).alias("n_tokens"))
    return closed.unionByName(opened)
