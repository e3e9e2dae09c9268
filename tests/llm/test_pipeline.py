"""Stages and jobs over documents, on rows without an id or with one that repeats."""

from collections import Counter

import corpus_pipeline
from tabstat.llm.exact_dedup import exact_duplicates
from tabstat.llm.language_model import score_texts

# Made-up documents; the long one differs from its near copy in the last word.
LONG = " ".join(f"word{i}" for i in range(400))
ITEM = "Which of the seven bridges did the young surveyor cross before the river rose over its banks?"
SCHEMA = "doc_id long, text string"


def kept(stage, docs, tables="") -> Counter:
    return Counter(tuple(r) for r in stage(docs.sparkSession, docs, tables).collect())


def test_exact_copies_are_dropped_by_row(spark):
    rows = [(1, "one"), (1, "other"), (None, "alone"), (None, "ONE"), (None, "twice"), (None, "twice"), (2, "same"), (2, "same"), (3, None), (4, "")]
    got = kept(corpus_pipeline.drop_exact_copies, spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert got == Counter([(1, "one"), (1, "other"), (None, "alone"), (None, "twice"), (2, "same"), (4, "")])


def test_near_copies_are_dropped_by_row(spark):
    rows = [(1, LONG), (2, LONG + " end"), (2, "something else altogether"), (None, LONG + " stop"), (None, "and one more text")]
    got = kept(corpus_pipeline.drop_near_copies, spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert got == Counter([rows[0], rows[2], rows[4]])


def test_contaminated_documents_are_dropped_by_row(spark, tmp_path):
    spark.createDataFrame([(1, ITEM)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, f"Quiz. {ITEM}"), (1, "a clean text"), (None, ITEM), (None, "another clean text")]
    got = kept(corpus_pipeline.drop_contaminated, spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    assert got == Counter([rows[1], rows[3]])


def test_missing_ids_count_in_groups_of_copies(spark):
    rows = [(None, "a"), (5, "A"), (None, "b"), (None, "c"), (None, "c")]
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == Counter([(None, 5, 2, False), (5, 5, 2, True), (None, None, 1, True), (None, None, 2, True), (None, None, 2, True)])


def test_texts_are_scored_by_row(spark):
    rows = [(1, "one two"), (1, "one two three"), (None, "four"), (None, "one two three four")]
    docs = spark.createDataFrame(rows, SCHEMA)
    got = score_texts(docs, docs.text != "four").collect()
    assert Counter((r.doc_id, r.n_tokens) for r in got) == Counter((i, len(t.split()) + 1) for i, t in rows)
    assert all(r.score < 0 < r.bits_per_byte for r in got)
