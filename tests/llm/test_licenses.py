"""License notices against a plain search over word lists."""

import re

from tests.oracle import duckdb_rows
from tidemark.llm import licenses, tables


def plain(text):
    lowered = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
    words = [w for w in re.split(r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered) if w]
    places = sorted((i, t.label) for t in licenses.PHRASES for i in range(len(words))
                    if words[i:i + len(t.text.split())] == t.text.split())
    return (len(words), len(places), places[0][0] if places else None, places[-1][0] if places else None,
            ",".join(sorted({label for _, label in places})))


def test_phrases_equal_a_plain_search(spark, sf001, odd):
    for folder in (sf001, odd):
        texts = dict(duckdb_rows("SELECT doc_id, text FROM documents", folder)[1])
        found = licenses.document_licenses(spark, folder).collect()
        assert len(found) == len(texts)
        for r in found:
            assert tuple(r)[1:6] == plain(texts[r.doc_id]), r
            assert set(filter(None, r.base_labels.split(","))) <= set(filter(None, r.labels.split(",")))
            assert (r.score > 0) == bool(r.labels) and r.score <= 1


def test_changed_notice_is_found(spark):
    notice = licenses.NOTICES[0].text.replace("person", "natural person").replace("documentation ", "")
    texts = [(1, "Some words before. " + notice + " and some after."), (2, "Permission is granted, free of charge, to use a copy."),
             (3, "x " * 200_000 + licenses.NOTICES[1].text)]
    rows = {r.doc_id: r for r in licenses.license_notices(spark.createDataFrame(texts, "doc_id long, text string")).collect()}
    (n,) = rows[1].notices
    assert (n.label, n.phrase, n.first) == ("mit", False, 3) and 0.7 <= n.covered < 1
    assert rows[2].notices == []
    assert {n.first for n in rows[3].notices} == {200_000, 200_003} and rows[3].n_words == 200_000 + 22


def test_odd_rows(spark):
    schema = "doc_id long, text string, words string, row long, at int"
    rows = [(None, "MIT license, mit License", "a", 1, 1), (7, None, None, None, None), (7, "", "b", 2, 2), (7, "mit", None, 3, 3)]
    found = licenses.license_labels(licenses.license_notices(spark.createDataFrame(rows, schema))).collect()
    assert sorted((r.doc_id or 0, r.n_words, r.n_base, r.labels) for r in found) == [
        (0, 4, 2, "mit"), (7, 0, 0, ""), (7, 0, 0, ""), (7, 1, 0, "")]
    assert licenses.license_notices(spark.createDataFrame([], schema)).count() == 0
