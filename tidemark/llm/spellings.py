"""Spelling variants of words: which frequent word a rarer one is a letter away from.

Words are looked up in an index of grams whose length varies. Starting from two
characters, a gram that too many words hold is not used but made longer, so that lists
stay short. A word is cut into the shortest unfrequent gram at each of its places. One
changed letter can affect only some of them, and how many is known for each word: two
words a letter apart share all others. It is thus enough to look each word up by its
rarest grams, one more than can be affected. What is found is compared letter by letter.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm import tables

RUN = re.compile("[A-Za-zÀ-ÿ]+")
#: Words are at least this long, which is also the longest gram: a changed letter then never affects all grams.
LEAST_LENGTH, LEAST_COUNT = 5, 3
SHORTEST_GRAM = 2
#: Frequent grams, at most; they are known to every task. A gram is frequent if it has more than this share of all places.
FREQUENT_GRAMS = 50_000
#: Different words that a task counts before it passes them on.
WORDS_AT_ONCE = 200_000


def lowered(text: str) -> str:
    """``text`` with A to Z in lower case, and no other letter."""
    return text.encode().lower().decode()


def _counted(least_length: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        words = [w for w in counts if len(w) >= least_length]
        columns = [pa.array(words, pa.string()), pa.array([counts[w] for w in words], pa.int64())]
        counts.clear()
        return pa.RecordBatch.from_arrays(columns, ["word", "n"])

    for part in tables.pieces(batches, "text", 1 << 20):
        for text in part.column("text").to_pylist():
            counts.update(RUN.findall(lowered(text or "")))
        if len(counts) > WORDS_AT_ONCE:
            yield passed_on()
    yield passed_on()


def word_counts(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH) -> DataFrame:
    """Words of at least ``least_length`` letters and how often they occur (``word``, ``n``).

    Words are runs of Latin letters without A to Z in upper case. Null counts as empty.
    """
    counted = docs.select(F.col(text).alias("text")).mapInArrow(partial(_counted, least_length), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


def frequent_grams(words: DataFrame, longest: int = LEAST_LENGTH, limit: int = FREQUENT_GRAMS) -> dict[str, int]:
    """The grams, at most ``limit``, that hold more than their share of all places of ``words``, with their counts."""
    marked = words.select(F.concat(F.lit("^"), "word", F.lit("$")).alias("word"))
    sizes = range(SHORTEST_GRAM, longest + 1)
    places = marked.agg(F.sum(F.length("word"))).first()[0] or 0
    starts = F.sequence(F.lit(1), F.length("word") - SHORTEST_GRAM + 1)
    grams_at = lambda at: F.array(*(F.substring("word", at, F.lit(n)) for n in sizes))
    grams = marked.select(F.explode(F.array_distinct(F.flatten(F.transform(starts, grams_at)))).alias("gram"))
    # There are at most len(sizes) grams for each place, so no more than ``limit`` of them can have so many words.
    frequent = grams.groupBy("gram").count().filter(F.col("count") > places * len(sizes) / limit)
    return {r["gram"]: r["count"] for r in frequent.collect()}


def cut(word: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The gram at each place of a marked word: the shortest one that is not frequent, or else the longest one."""
    grams = []
    for start in range(len(word) - SHORTEST_GRAM + 1):
        stop = start + SHORTEST_GRAM
        while stop < len(word) and stop - start < longest and word[start:stop] in frequent:
            stop += 1
        grams.append(word[start:stop])
    return grams


def most_affected(grams: list[str]) -> int:
    """Grams that one changed, added or missing letter can affect, at most.

    These are the grams that hold the letter's place. What a gram is depends on its own
    characters alone, so that all others come up in the other word too.
    """
    reach = [0] * (len(grams) + SHORTEST_GRAM)
    for start, gram in enumerate(grams):
        for at in range(start, start + len(gram)):
            reach[at] += 1
    return max(reach)


def gram_lists(words: DataFrame, longest: int = LEAST_LENGTH) -> DataFrame:
    """The index: each word of ``words`` under its rarest grams, one more than a single letter can affect.

    Grams that are not frequent count as equally rare, in the order of their letters.
    Columns ``word``, ``length``, ``letters`` (a bit for each letter in it), and the word up
    to the end of the gram (``head``) and from its start on (``tail``).
    """
    frequent = words.sparkSession.sparkContext.broadcast(frequent_grams(words, longest))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for word in batch.column("word").to_pylist():
                marked = f"^{word}$"
                grams = cut(marked, frequent.value, longest)
                rarity = [(frequent.value.get(gram, 0), gram) for gram in grams]
                last = sorted(rarity)[most_affected(grams)]
                letters = sum({1 << ord(letter) % 63 for letter in word})
                rows += ((word, len(word), letters, marked[:at + len(gram)], marked[at:])
                         for at, gram in enumerate(grams) if rarity[at] <= last)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["word", "length", "letters", "head", "tail"])

    return words.select("word").mapInArrow(run, "word string, length long, letters long, head string, tail string")


def near_words(words: DataFrame, longest: int = LEAST_LENGTH) -> DataFrame:
    """All pairs (``one``, ``other``) of ``words`` that differ by one added, missing or replaced letter, each pair once.

    If they share a gram before that letter, they are equal up to its end; if they share one
    after it, they are equal from its start on.
    """
    lists = tables.saved(gram_lists(words, longest))
    key = lambda part, length: F.xxhash64(part, length)
    sought = [key("head", F.col("length")), key("tail", F.col("length")), key("head", F.col("length") + 1), key("tail", F.col("length") + 1)]
    listed = [key("head", F.col("length")), key("tail", F.col("length"))]
    one = lists.select(F.col("word").alias("one"), F.col("letters").alias("letters"), F.explode(F.array(*sought)).alias("list"))
    other = lists.select(F.col("word").alias("other"), F.col("letters").alias("others"), F.explode(F.array(*listed)).alias("list"))
    once = (F.length("one") < F.length("other")) | (F.col("one") < F.col("other"))
    # One letter more, less or another changes two bits at most, which is quick to see.
    few = F.bit_count(F.col("letters").bitwiseXOR(F.col("others"))) <= 2
    return one.join(other, "list").filter(few & once & (F.levenshtein("one", "other", 1) == 1)).select("one", "other").distinct()


def roots(forms: DataFrame) -> DataFrame:
    """The last word reached from each ``word`` by following ``form`` from row to row: ``word``, ``root``."""
    at = tables.saved(forms.select("word", F.col("form").alias("root")))
    while True:
        further = at.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = tables.saved(at.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), "further"))
        at = moved.select("word", "root")
        if moved.filter("further IS NOT NULL").isEmpty():
            return at


def spelling_forms(docs: DataFrame, text: str = "text", least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT) -> DataFrame:
    """The words of all texts, each with the frequent word that it is a variant of.

    Words are runs of Latin letters with A to Z in lower case, of at least ``least_length``
    letters (2 or more) and ``least_count`` occurrences (``n``). Words are near each other
    if they differ by one added, missing or replaced letter; ``n_near`` counts them.
    ``form`` is the near word with the largest count ``form_n``, the first of equal ones,
    if it occurs at least twice as often; else null. ``root`` is the last word reached from
    form to form, or the word itself.

    Null and empty texts have no words. Repeated rows count each time. Other columns are
    ignored. An empty table gives no row.
    """
    words = tables.saved(word_counts(docs, text, least_length).filter(F.col("n") >= least_count))
    pairs = near_words(words, least_length)
    both = tables.saved(pairs.union(pairs.select("other", "one"))).toDF("word", "near")
    counted = both.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    best = counted.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    best = best.select("word", "n_near", F.col("best.near").alias("near"), (-F.col("best.col1")).alias("near_n"))
    found = words.join(best, "word", "left")
    is_form = F.col("near_n") >= 2 * F.col("n")
    found = tables.saved(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                      F.when(is_form, F.col("near")).alias("form"), F.when(is_form, F.col("near_n")).alias("form_n")))
    ends = roots(found.filter("form IS NOT NULL"))
    return found.join(ends, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
