"""Operators that read one text at a time: exact results, round trips, held-out accuracy."""

import base64
import math
import os
from collections import Counter

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from tabstat.llm import token_files
from tabstat.llm.byte_bpe import Vocabulary, decode_documents, encode_documents
from tabstat.llm.decontaminate import benchmark_passages, best_alignment
from tabstat.llm.language import fit_languages, identify_languages
from tabstat.llm.language_model import score_texts
from tabstat.llm.main_text import main_text
from tabstat.llm.quality import fit_quality
from tabstat.llm.token_files import count_document_tokens, read_token_files, write_token_files

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts with odd white space, signs, scripts and a very long word.
ODD = ["", None, " ", "a  b\n\n c's don't!", "x  y\t\tz ", "日本語 😀😀 naïve", "1,234.5 --- $$$ it'll", "q" * 50_000, "end. \nNext\r\n line"]


def test_encoder_equals_reference_library_and_round_trips(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    known = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(ODD)], "doc_id long, text string, decoded string")
    vocabulary = Vocabulary(path)
    rows = decode_documents(encode_documents(docs, vocabulary), vocabulary).collect()
    assert len(rows) == len(ODD)
    for r in rows:
        text = ODD[r.doc_id] or ""
        assert r.token_ids == known.encode_ordinary(text) and bytes(r.decoded) == text.encode()
        offsets = known.decode_with_offsets(r.token_ids)[1] if text else []
        assert r.token_starts == offsets
    same_pass = encode_documents(docs, vocabulary, starts_col=None, decoded_col="text").collect()
    assert {r.doc_id: (r.token_ids, r.text) for r in same_pass} == {r.doc_id: (r.token_ids, r.decoded) for r in rows}
    assert encode_documents(docs.limit(0), vocabulary).count() == 0


def test_edit_distance_by_table():
    rng = np.random.default_rng(3)
    for _ in range(300):
        item, text = ("".join(rng.choice(list("ab c"), rng.integers(1, n))) for n in (12, 30))
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        assert best_alignment(item, text) == (min(row), row.index(min(row)))


def test_benchmark_passages(spark):
    item = "Which of the seven bridges did the young surveyor cross before the river rose over its banks that spring?"
    edited = item.upper().replace("SEVEN", "SEVAN").replace(" ", "\n")
    docs = [(1, f"Intro. {item} Outro."), (2, f"x {edited} y"), (3, "Which of the seven bridges is old?"), (4, None), (5, ""), (6, "Why?"), (7, "Why? Because.")]
    items = spark.createDataFrame([(10, item), (11, "why"), (12, None), (13, "?!")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    # "why" is common here: found where it is the whole text, and listed.
    assert set(found) == {(1, 10), (2, 10), (6, 11), (None, 11)}
    hit = found[1, 10]
    assert hit.distance == 0 and docs[0][1][hit.start : hit.end] == item[:-1]
    assert found[2, 10].distance == 1
    assert benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), items.limit(0)).count() == 0


def test_short_benchmark_items_are_found_in_longer_documents(spark):
    # Made-up questions; the filler makes "the end" common and leaves "zinc quartz" rare.
    docs = [(1, "Quiz: Who built\nthe ark? Noah."), (2, "who built the arks"), (3, "Some zinc, quartz and tin."), (4, "The end")]
    docs += [(i, f"Story {i}. The end.") for i in range(100, 400)]
    items = spark.createDataFrame([(1, "Who built the ark?"), (2, "Zinc quartz"), (3, "The end"), (4, "the ark")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in benchmark_passages(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()}
    assert set(found) == {(1, 1), (1, 4), (3, 2), (4, 3), (None, 3)}
    assert docs[0][1][found[1, 1].start : found[1, 1].end] == "Who built\nthe ark" and found[1, 1].distance == 0


def test_main_text():
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><nav><a>Home</a></nav><div class='ad'>Buy</div><article><h1>Fish &amp; chips</h1>"
        "<p>To.<p>One\n two<br>three <script>x('</p>')</script></p><div class='comments'><p>Nice!</p></div></article><footer>&copy;</footer></body>"
    )
    assert main_text(page) == "Fish & chips\nTo.\nOne two three"
    assert main_text("") == main_text("<nav>only a menu") == ""
    plain = "<div>Site</div><div><p>" + "A sentence of the story. " * 6 + "<p>Short.<p>" + "More of the story. " * 8 + "</div><div>Imprint</div>"
    assert main_text(plain).split("\n")[1:2] == ["Short."] and "Site" not in main_text(plain) and "Imprint" not in main_text(plain)


def test_main_text_is_found_by_its_lines_with_and_without_marks():
    story = ["A sentence of the story. " * 6, "More of the story. " * 8]
    text = "<h2>Fish</h2>" + "".join(f"<p>{t}</p>" for t in story) + "<p>The end.</p>"
    links = "<ul>" + "<li><a href='/'>Another story to read</a></li>" * 6 + "</ul>"
    want = "\n".join(["Fish", *(t.strip() for t in story), "The end."])
    for tag in ("article", "div"):
        assert main_text(f"<{tag}>{links}{text}{links}</{tag}>") == want
    assert main_text(f"<article><h1>Title</h1>{links}{text}</article>").startswith("Title\nAnother")
    assert main_text("<div><p>A short note.</p><p>It ends here.</p></div>") == "A short note.\nIt ends here."


def test_main_text_on_wrapped_pages():
    story = "A sentence of the story. " * 6
    text = f"<h1>Fish</h1><p>{story}</p><p>It ends here.</p>"
    want = f"Fish\n{story.strip()}\nIt ends here."
    around = "<div class='nav'><a href='/'>Home</a></div><div class='user-comments'><p>" + "I liked this story a lot. " * 4 + "</p></div>"
    for start, end in (
        ("<form action='/'><input name='state'>", "</form>"),
        ("<div class='container with-sidebar'>", "</div>"),
        ("<div class='page nav-open'><div>", "</div></div>"),
        ("<form><div id='page-with-menu'>", "</div></form>"),
    ):
        assert main_text(f"<body>{start}{text}{around}{end}<footer>Imprint</footer></body>") == want
        assert main_text(f"<body>{start}<article>{text}</article>{around}{end}</body>") == want
    assert main_text(f"<body><form><p>Search all our stories by name</p></form>{text}</body>") == want


def test_all_of_a_marked_article_is_kept():
    story = "A sentence of the story. " * 6
    for last in ("<p>See <a href='/'>the whole report of the year</a></p>", "<ul><li>One thing of many</li><li><a href='/'>The whole report</a></li></ul>"):
        page = f"<article><h1>Fish</h1><div class='social-history'><p>{story}</p></div><div class='share-buttons'>Share this with friends</div>{last}</article>"
        text = main_text(page)
        assert text.startswith(f"Fish\n{story.strip()}\n") and "Share" not in text and text.endswith(("report of the year", "of many\nThe whole report"))


# Made-up sentences in two languages.
EN, DE = "the house and the garden of my father were sold with this", "das haus und der garten von meinem vater wurden mit diesem verkauft"


def sentences(words: str, count: int, seed: int) -> list[str]:
    rng = np.random.default_rng(seed)
    return [" ".join(rng.choice(words.split(), 8)) for _ in range(count)]


def test_languages(spark):
    rows = [(t, lang) for words, lang in ((EN, "en"), (DE, "de")) for t in sentences(words, 40, 1)] + [(None, "en"), ("text", None)]
    model = fit_languages(spark.createDataFrame(rows, "text string, lang string"))
    new = [(t, lang) for words, lang in ((EN, "en"), (DE, "de")) for t in sentences(words, 20, 2)] + [(t, "und") for t in (None, "", "123 !?")]
    got = identify_languages(spark.createDataFrame(new, "text string, score string"), model).collect()
    assert [r.lang_pred for r in got] == [lang for _, lang in new]
    assert all(0 <= r.score <= 1 for r in got)
    nothing = fit_languages(spark.createDataFrame([], "text string, lang string"))
    assert {r.lang_pred for r in identify_languages(spark.createDataFrame(new, "text string, x string"), nothing).collect()} == {"und"}


def test_quality_ranks_held_out_texts(spark):
    good, bad = sentences(EN, 60, 4), [t.upper().replace(" ", "!! ") for t in sentences(EN, 20, 5)]
    docs = spark.createDataFrame(list(enumerate(good + bad)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 60), None) for i in range(80)], "doc_id long, quality int, text string")
    model = fit_quality(docs, labels)
    new = sentences(EN, 20, 6)
    rows = model.score(spark.createDataFrame([(t,) for t in new + [t.upper() + "!!" for t in new] + [None, ""]], "text string")).collect()
    assert min(r.score for r in rows[:20]) > max(r.score for r in rows[20:40])
    assert all(0 <= r.score <= 1 for r in rows)
    assert all(r.score == pytest.approx(0.7) for r in fit_quality(docs, labels.limit(0)).score(docs).collect())


def test_quality_learns_from_every_label(spark):
    """Made-up documents: the few bad ones have the largest hashes among many."""
    ids = [r.id for r in spark.range(20_050).orderBy(F.xxhash64("id"), "id").collect()]
    bad = set(ids[20_000:])
    docs = spark.range(20_050).select(F.col("id").alias("doc_id"), F.when(F.col("id").isin(bad), "WIN!! BIG!! WIN!!").otherwise("a quiet line of words").alias("text"))
    labels = docs.select("doc_id", F.when(F.col("text").startswith("WIN"), 0).otherwise(1).alias("quality"))
    model = fit_quality(docs, labels)
    good, poor = model.score(spark.createDataFrame([(0, "a quiet line of words"), (1, "WIN!! BIG!! WIN!!")], "doc_id int, text string")).orderBy("doc_id").collect()
    assert good.score > 0.6 > poor.score


def test_language_model(spark):
    texts = sentences(EN, 300, 7) + ["", None, "unseen qxz"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in score_texts(docs, docs.doc_id < 250).collect()}
    counts = Counter(w for t in texts[:250] for w in [*t.split(), None])
    total, distinct = sum(counts.values()), len(counts)
    for i, text in enumerate(texts):
        words = [*(text or "").split(), None]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert (rows[i].n_tokens, rows[i].train_tokens) == (len(words), total)
        assert rows[i].n_known == sum(w in counts for w in words) and rows[i].base_score == pytest.approx(base)
    held_out = [rows[i].bits_per_byte for i in range(250, 300)]
    assert max(held_out) < 2 < rows[302].bits_per_byte


def test_token_files(spark):
    rng, separator = np.random.default_rng(8), 9
    files = {name: rng.integers(0, 10, size) for name, size in (("a", 1000), ("b", 17), ("c", 0))}
    files["d"] = np.array([9, 9, 1, 9])
    want = set()
    for name, ids in files.items():
        start = 0
        ends = [*np.flatnonzero(ids == separator), len(ids)]
        for number, end in enumerate(ends):
            if end < len(ids) or end > start:
                want.add((name, number, int(start), int(end - start)))
            start = end + 1
    blocks = [(n, i, ids[at : at + 7].astype("<u2").tobytes()) for n, ids in files.items() for i, at in enumerate(range(0, max(1, len(ids)), 7))]
    blocks.append(("b", 99, None))
    got = count_document_tokens(spark.createDataFrame(blocks, "file string, block long, tokens binary"), separator)
    assert {tuple(r) for r in got.collect()} == want


def test_token_files_are_read_by_ranges(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "RANGE", 64)
    monkeypatch.setattr(token_files, "PER_TASK", 3)
    rng = np.random.default_rng(3)
    docs = [rng.integers(0, 9, size).tolist() for size in (500, 0, 1, 31, 32, 7)] + [None]
    folder = f"file:{tmp_path}/token files"
    write_token_files(spark.createDataFrame([(d,) for d in docs], "token_ids array<int>").repartition(2), folder, 9)
    blocks = read_token_files(spark, folder)
    assert blocks.rdd.getNumPartitions() > 2 and blocks.selectExpr("max(length(tokens))").first()[0] == 64
    got = count_document_tokens(blocks, 9).collect()
    assert Counter(r.n_tokens for r in got) == Counter(len(d or []) for d in docs)
    write_token_files(spark.createDataFrame([], "token_ids array<int>"), f"file:{tmp_path}/none", 9)
    assert count_document_tokens(read_token_files(spark, f"file:{tmp_path}/none"), 9).count() == 0
