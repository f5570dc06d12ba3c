"""The nearest labelled examples against cosines with all examples."""

import math
import random
import tracemalloc
from collections import Counter

import numpy as np

from tidemark.llm import toxicity


def vectors(texts, index):
    """TF-IDF vectors of unit length, as plain dictionaries; the empty key is what all texts share."""
    found = []
    for text in texts:
        counts = Counter(w for w in toxicity.WORD.findall(text.lower()) if w in index.terms)
        v = {w: (1 + math.log(n)) * index.strength[index.terms[w]] for w, n in counts.items()} | {"": toxicity.SHARED}
        length = math.sqrt(sum(x * x for x in v.values()))
        found.append({w: x / length for w, x in v.items()})
    return found


def test_nearest_examples_have_the_largest_cosines():
    draw = random.Random(8)
    words = [f"w{int(draw.paretovariate(0.6)) % 900}" for _ in range(60_000)]  # a few words are in nearly all texts
    texts = [" ".join(draw.choices(words, k=draw.choice([3, 20, 80])) + ["vile"] * (i % 9 == 0)) for i in range(1500)]
    labels = np.array([i % 9 == 0 for i in range(1500)], int)
    index = toxicity.ExampleIndex(texts, labels, np.arange(1500))
    asked = [*texts[:60], "vile", "", "unknown words only", " ".join(draw.choices(words, k=3000))]
    list(index.nearest([""]))
    examples = vectors(texts, index)
    for (places, found), v in zip(index.nearest(asked), vectors(asked, index), strict=True):
        cosines = sorted((sum(x * e.get(w, 0) for w, x in v.items()) for e in examples), reverse=True)
        assert len(set(places)) == toxicity.NEAREST and np.allclose(found, cosines[:toxicity.NEAREST], atol=1e-5)


def test_other_columns_and_ties(spark):
    examples = spark.createDataFrame([(i, "same vile words", 1) for i in range(9)] + [(9, "other good words", 0)], "id long, text string, label int")
    docs = spark.createDataFrame([(None, "same vile words", {"a b": 1}, 5)], "doc_id long, text string, `odd name` map<string,int>, label int")
    row = toxicity.score(docs, toxicity.fit(examples)).first()
    assert row.evidence == [0, 9] and row["odd name"] == {"a b": 1} and 0 <= row.score <= 1


def test_cosines_with_far_examples_are_exact():
    draw = random.Random(3)
    texts = [" ".join(f"w{int(draw.paretovariate(0.6)) % 5000}" for _ in range(40)) + " vile" * (i < 200) for i in range(2000)]
    texts[1999] += " beta"
    index = toxicity.ExampleIndex(texts, np.arange(2000) < 200, np.arange(2000))
    list(index.nearest([""]))
    asked, examples = ["vile beta", "w1 beta", texts[0]], vectors(texts, index)
    for cosines, v in zip(index.cosines(asked), vectors(asked, index), strict=True):
        assert np.allclose(cosines, [sum(x * e.get(w, 0) for w, x in v.items()) for e in examples], atol=1e-5)


def test_an_index_of_many_rare_words_is_small():
    texts = [" ".join(f"rare{i}x{j}" for j in range(100)) for i in range(1000)]
    index = toxicity.ExampleIndex(texts, np.arange(1000) % 2, np.arange(1000))
    tracemalloc.start()
    list(index.nearest([""]))
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 100 * 100_000  # bytes a word


def test_texts_are_returned_on_request(spark):
    examples = spark.createDataFrame([(0, "vile words", 1), (1, "good words", 0)], "id long, text string, label int")
    index = toxicity.fit(examples)
    assert toxicity.score(examples, index).columns == ["id", "label", "score", "evidence"]
    rows = toxicity.score(examples, index, with_text=True).orderBy("id").collect()
    assert [r.text for r in rows] == ["vile words", "good words"] and rows[0].score > rows[1].score
