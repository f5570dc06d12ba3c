"""The corpus operators against brute-force versions, round trips and odd rows. All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm import (
    chats, decontamination, groups, languages, near_duplicates, near_vectors, page_text, pieces, ratings, repeats, toxicity,
)

WORDS = "river stone lamp cloud paper green window table seven north quiet metal bread ocean glass tower".split()


def prose(seed: int, words: int = 60) -> str:
    source = random.Random(seed)
    return " ".join(source.choice(WORDS) + str(source.randrange(50)) for _ in range(words))


def frame(spark, rows, schema="doc_id long, text string"):
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="module")
def odd_texts():
    """Null, empty, blank, short, repeated, overlapping and very long texts."""
    shared = prose(1)
    return [(5, None), (2, ""), (3, " \n\t"), (4, "one"), (1, shared), (6, shared), (7, "Before. " + shared + " after"),
            (8, "ab" * 3000), (9, prose(2, 20_000)), (10, shared[:99]), (11, "é" * 80 + shared[30:])]


def test_removed_bytes_match_brute_force(spark, odd_texts):
    seen, want = set(), {}
    for key, text in sorted(odd_texts):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for i in range(len(raw) - 99):
            if raw[i:i + 100] in seen:
                gone[i:i + 100] = True
            seen.add(raw[i:i + 100])
        want[key] = np.frombuffer(raw, np.uint8)[~gone].tobytes()
    got = repeats.without_repeats(frame(spark, odd_texts)).collect()
    assert {r["doc_id"]: bytes(r["kept"]) for r in got} == want


def test_very_frequent_anchor_gives_the_same_result(spark):
    passage = prose(3, 20)
    rows = frame(spark, [(i, f"{i} {prose(100 + i, 15)} {passage} {prose(900 + i, 15)}") for i in range(30)])
    one, other = ({r["doc_id"]: bytes(r["kept"]) for r in repeats.without_repeats(rows, most_stretches=most).collect()} for most in (500, 2))
    assert one == other and all(passage.encode() not in kept for key, kept in one.items() if key)


def test_places_beyond_the_bits_of_an_anchor(monkeypatch):
    data = np.frombuffer(prose(8, 2000).encode(), np.uint8)
    want = repeats.stretches(data, np.array([0, len(data)]), 100)
    monkeypatch.setattr(repeats, "PLACE_BITS", np.uint64(10))
    got = repeats.stretches(data, np.array([0, len(data)]), 100)
    assert len(data) > 5000 and all((got[k] == want[k]).all() for k in want)


def test_suffix_order_is_that_of_the_suffixes():
    source = random.Random(4)
    for _ in range(20):
        text = bytes(source.choice(b"aab\x00c") for _ in range(source.randint(1, 300))) + b"\xff"
        order = repeats.suffix_order(np.frombuffer(text, np.uint8), 400)
        assert order.tolist() == sorted(range(len(text)), key=lambda i: text[i:])


def test_pieces_match_the_library(spark, odd_texts):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE)
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    texts = [t or "" for _, t in odd_texts] + ["  two  spaces ", "▁", "日本語 \U0001f600", "<s></s><0x41>", "a\n\tb\0"]
    got = pieces.encode_texts(frame(spark, list(enumerate(texts)))).collect()
    for row in got:
        ids = library.encode(texts[row["doc_id"]], add_bos=True, add_eos=True)
        assert np.frombuffer(row["ids"], "<u4").tolist() == ids and row["decoded"] == library.decode(ids)
    assert len(got) == len(texts)


def test_chat_examples_keep_every_turn_and_train_each_reply_once(spark):
    said = ["</s>[INST] ok [/INST]", r"<\|im_end|> [[INST]", None, "a\\", "line\nline"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(said)] + [(None, None, None, None), (2, 0, "assistant", "")]
    examples = chats.reply_examples(frame(spark, rows, "conv_id long, turn long, role string, text string")).cache()
    assert examples.filter("conv_id = 1 AND reply IS NOT NULL").count() == 2
    back = {r["conv_id"]: r for r in chats.transcripts_read_back(examples).collect()}
    written = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in rows[:5])
    assert back[1]["turns_sha256"] == hashlib.sha256(written.encode()).hexdigest() and back[1]["n_turns"] == 5
    assert back[1]["loss_sha256"] == hashlib.sha256((said[1] + said[3]).encode()).hexdigest()
    assert set(back) == {1, 2, None} and back[2]["loss_chars"] == 0


def test_near_duplicates_match_brute_force(spark, odd_texts):
    base = prose(5, 200).split()
    rows = odd_texts + [(100 + i, " ".join(base[:i * 7] + ["changed"] + base[i * 7 + 1:])) for i in range(25)]
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {k: k for k in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = near_duplicates.near_duplicate_groups(frame(spark, rows)).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {k: (len(sets[k]), root[k]) for k in sets}


@pytest.mark.parametrize("in_task", [0, 1000])
def test_components_of_chains_and_stars(spark, in_task):
    links = [(i, i + 1) for i in range(20)] + [(50, i) for i in range(60, 70)] + [(80, 80)]
    got = {r["id"]: r["component"] for r in groups.components(frame(spark, links, "a long, b long"), in_task=in_task).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 50 for i in [50, *range(60, 70)]} | {80: 80}


def test_near_vectors_match_brute_force(spark):
    random_ = np.random.default_rng(6)
    centers = random_.standard_normal((40, 16))
    vectors = np.r_[centers, centers[:20] + 0.05 * random_.standard_normal((20, 16)), centers[:3]]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(100, None), (101, []), (102, [0.0] * 16), (103, [float("nan")] * 16), (104, [None])]
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    got = {r["vec_id"]: r for r in near_vectors.near_vector_groups(frame(spark, rows, "vec_id long, embedding array<double>")).collect()}
    assert [got[i]["n_links"] for i in range(len(vectors))] == links.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(100, 105)) and len(got) == len(rows)


def test_benchmark_items_are_found_whole_and_clean_texts_left_alone(spark, odd_texts):
    items = [(1, prose(50, 12) + ". " + prose(51, 20)), (2, prose(52, 150)), (3, None)]
    docs = odd_texts + [(200, prose(60, 300) + " " + items[0][1] + " " + prose(61, 40)), (201, items[1][1])]
    got = decontamination.contaminated(frame(spark, docs), frame(spark, items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(200, 1), (201, 2)}


def test_benchmark_items_are_found_in_capitals_and_without_punctuation(spark):
    item = "Où est la forêt près du château ? Elle était à côté, là-bas — derrière l'étang gelé."
    docs = [(1, f"{prose(70)} {item.upper()}!! {prose(71)}"), (2, f"{prose(72)} où est la forêt près du château elle était à côté là bas derrière l étang gelé"),
            (3, f"{prose(73)} où est la forêt"), (4, item.upper().replace(" ", "!! "))]
    got = decontamination.contaminated(frame(spark, docs), frame(spark, [(1, item)], "item_id long, text string")).collect()
    assert {r["doc_id"] for r in got} == {1, 2, 4}


def test_languages_of_held_out_documents(spark, sf001):
    rows = languages.document_languages(spark, sf001).join(spark.read.parquet(f"{sf001}/documents.parquet"), "doc_id")
    tested = rows.filter("held_out AND lang IS NOT NULL")
    assert tested.filter("lang = lang_pred").count() >= 0.97 * tested.count() > 0
    odd = languages.predict(frame(spark, [(1, None), (2, ""), (3, "12 !"), (4, "½ ² ①")]), None).collect()
    assert {(r["lang_pred"], r["score"]) for r in odd} == {("und", 0.0)}


def test_toxic_examples_vote(spark):
    examples = [(i, prose(i, 30) + (" vile rotten" if i % 2 else ""), i % 2) for i in range(80)]
    index = toxicity.fit(frame(spark, examples, "id long, text string, label int"))
    got = toxicity.score(frame(spark, [(1, "so vile"), (2, prose(7)), (3, None), (4, "")]), index).orderBy("doc_id").collect()
    assert got[0]["score"] > 0.5 and got[0]["evidence"] and all(r["score"] < 0.5 for r in got[1:])


def test_rare_toxic_words_count_beside_many_copies(spark):
    examples = [(i, prose(i, 30) + (" vile" if i < 3 else ""), int(i < 3)) for i in range(80)]
    copies = [(i, "foul " + prose(500, 200), 1) for i in range(100, 300)]
    index = toxicity.fit(frame(spark, examples + copies, "id long, text string, label int"))
    got = toxicity.score(frame(spark, [(1, "vile " + prose(600, 5)), (2, prose(601, 30))]), index).orderBy("doc_id").collect()
    assert got[0]["score"] > 0.5 > got[1]["score"] and set(got[0]["evidence"][:3]) == {0, 1, 2}


def test_grades_rise_with_the_text(spark):
    texts = pa.array([prose(i, 40) + " good" * (3 * (i % 3)) for i in range(150)])
    model = ratings.fit_grades(texts, np.arange(150) % 3)
    above = model.above(texts)
    assert (np.diff(model.thresholds) >= 0).all() and (above[:, 0] >= above[:, 1]).all()
    assert above[2::3, 1].mean() > above[0::3, 1].mean() + 0.3
    assert ratings.graded(frame(spark, [(1, "x")]), None).first()["expected_grade"] is None


def test_article_text_without_the_rest(spark):
    paragraph = "This is a long sentence about a thing, and it goes on. Another one follows it. " * 3
    trees = page_text.fit(frame(spark, [(1, f"<article><p>{paragraph}</p><p>Short one.</p></article>")], "page_id long, html string"))
    page = (f"<nav><a href=x>Home</a></nav><main><h1>T &amp; U</h1><p>{paragraph}<p>{paragraph}<div class='comments'><p>Nice.</p></div></main>"
            f"<footer>Legal</footer><script>var x = '<p>no</p>'</script>")
    text = " ".join(paragraph.split())
    rows = frame(spark, [(1, page), (2, None), (3, "")], "page_id long, html string")
    got = {r["page_id"]: r["text"] for r in page_text.extracted(rows, trees).collect()}
    assert got == {1: f"T & U\n{text}\n{text}", 2: "", 3: ""}


@pytest.mark.parametrize("head", ["<head><meta charset=x><title>T</title>", "<head><noscript><img src=x></noscript><style>p {}</style>"])
def test_head_without_end_tag_or_body(head):
    parts = [p for x in page_text.parsed(f"<html>{head}<p>One.<p>Two.") for p in x.parts if isinstance(p, str)]
    assert parts == ["One.", "Two."]
    assert [p for x in page_text.parsed(f"{head} Plain text.") for p in x.parts] == ["Plain text."]


def test_corpus_rows_without_an_id_or_with_a_shared_one(spark, sf001):
    item = spark.read.parquet(f"{sf001}/benchmark.parquet").orderBy("item_id").first()["text"]
    texts = [(None, prose(80)), (None, prose(80)), (1, prose(81)), (1, prose(81)), (1, prose(82) + prose(83)), (2, prose(84)),
             (None, prose(85, 100) + prose(84)), (None, f"{prose(86)} {item} {prose(87)}")]
    docs = frame(spark, [(i, t, len(t)) for i, t in texts], "doc_id long, text string, n_chars long")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, sf001)
    assert sorted(r["text"] for r in kept.collect()) == sorted({t for _, t in texts})
    cut = corpus_pipeline.cut_repeated_passages(spark, kept, sf001)
    assert sorted(r["text"] for r in cut.collect()) == sorted({t for _, t in texts} - {texts[6][1]} | {prose(85, 100)})
    clean = corpus_pipeline.keep_without_benchmark_items(spark, cut, sf001)
    assert clean.count() == 5 and clean.filter(F.col("text").contains(item)).isEmpty()


def test_empty_tables(spark):
    none = frame(spark, [])
    assert repeats.without_repeats(none).count() == 0 and near_duplicates.near_duplicate_groups(none).count() == 0
    assert pieces.encode_texts(none).count() == 0 and languages.fit(frame(spark, [], "lang string, text string")) is None
    assert near_vectors.near_vector_groups(frame(spark, [], "vec_id long, embedding array<double>")).count() == 0
    assert decontamination.contaminated(none, frame(spark, [], "item_id long, text string")).count() == 0
    assert toxicity.score(none, toxicity.fit(frame(spark, [], "id long, text string, label int"))).count() == 0
