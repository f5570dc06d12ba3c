"""Spelling variants against a comparison of all words with all others."""

import random
from collections import Counter

from tests.oracle import duckdb_rows
from tidemark.llm import spellings


def near(a, b):
    """Whether one added, missing or replaced letter makes ``b`` of ``a``."""
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + (len(a) >= len(b)):] == b[start + (len(b) >= len(a)):]


def plain(texts, least_count=3):
    counts = Counter(w for t in texts for w in spellings.RUN.findall(spellings.lowered(t or "")) if len(w) >= 5)
    counts = {w: n for w, n in counts.items() if n >= least_count}
    by_length, rows = {}, {}
    for w in counts:
        by_length.setdefault(len(w), []).append(w)
    for w, n in counts.items():
        found = [x for k in (-1, 0, 1) for x in by_length.get(len(w) + k, []) if near(w, x)]
        form = min(found, key=lambda x: (-counts[x], x), default=None)
        rows[w] = [form if form and counts[form] >= 2 * n else None, n, len(found)]
    for w in rows:
        root = w
        while rows[root][0]:
            root = rows[root][0]
        rows[w] += [root, counts.get(rows[w][0])]
    return {w: tuple(r) for w, r in rows.items()}


def misspelt(words, seed):
    """Made-up misspellings: ``words`` with a letter changed here and there."""
    draw = random.Random(seed)
    for word in words:
        at = draw.randrange(len(word))
        kind = draw.randrange(12)
        letter = draw.choice("aeiorstß")
        yield {0: word[:at] + word[at + 1:], 1: word[:at] + letter + word[at:], 2: word[:at] + letter + word[at + 1:]}.get(kind, word)


def test_forms_equal_a_full_comparison(spark, sf0001):
    texts = [t for (t,) in duckdb_rows("SELECT text FROM documents", sf0001)[1]]
    texts = [" ".join(misspelt((t or "").split(), i)) for i, t in enumerate(texts)]
    found = spellings.spelling_forms(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert {r.word: (r.form, r.n, r.n_near, r.root, r.form_n) for r in found} == plain(texts)
    assert len(found) > 500 and any(r.form and r.root != r.form for r in found)


def test_pairs_are_found_whatever_grams_are_frequent(spark, monkeypatch):
    draw = random.Random(5)
    words = sorted({"".join(draw.choices("abc", k=draw.choice([5, 5, 6, 7, 9]))) for _ in range(700)})
    wanted = {frozenset((a, b)) for a in words for b in words if near(a, b)}
    rows = spark.createDataFrame([(w,) for w in words], "word string")
    for limit in (3, 40, 10_000_000):
        monkeypatch.setattr(spellings.frequent_grams, "__defaults__", (5, limit))
        found = spellings.near_words(rows).collect()
        assert len(found) == len(wanted) and {frozenset(r) for r in found} == wanted


def test_odd_rows(spark):
    schema = "text string, word string, n string"
    assert spellings.spelling_forms(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a", "b"), ("", "a", "b"), ("Étude Étude étude " * 3, None, None), ("x" * 2_000_000, None, None)]
    found = {r.word: r.n for r in spellings.spelling_forms(spark.createDataFrame(rows, schema)).collect()}
    assert found == {"Étude": 6, "étude": 3}
