"""Words one edit apart, against a comparison of every pair. All words are made up."""

import random

import pytest
from pyspark.sql import functions as F

from candlekit.llm import spelling


def edits(word, letters):
    """Every other string that one inserted, deleted or replaced letter gives."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    made = {a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
    return (made | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def plain_variants(counts, letters, times=5):
    near = {w: edits(w, letters) & counts.keys() for w in counts}
    best = {w: min(found, key=lambda o: (-counts[o], o)) for w, found in near.items() if found}
    form = {w: o for w, o in best.items() if counts[o] >= times * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.fixture(scope="module")
def counts():
    draw = random.Random(3)
    words = {"".join(draw.choices("abÀÿ", k=draw.randint(6, 9))) for _ in range(400)}
    words |= {"a" * n for n in range(6, 12)} | {"é" * 3000, "é" * 3001, "b" + "é" * 3000}
    return {word: 5 ** draw.randint(1, 4) + draw.randint(0, 2) for word in sorted(words)}


@pytest.mark.parametrize("most", [2, 50, 10_000])
def test_variants_match_a_comparison_of_all_pairs(spark, counts, most):
    rows = spark.createDataFrame(list(counts.items()), "word string, n int")
    words = rows.select("word", F.explode(F.sequence(F.lit(1), "n")).alias("WORDS"))
    got = spelling.spelling_variants(words, most=most)
    assert {tuple(row) for row in got.collect()} == plain_variants(counts, "abÀÿé")


def test_a_list_shows_each_pair_once_over_all_ranges(counts):
    for length in (6, 7):
        words = [word for word in counts if len(word) in (length, length + 1)]
        found = []
        for low in range(length + 1):
            starts = {word[:low] for word in words}
            for start in starts:
                members = [word for word in words if word[:low] == start]
                found += [
                    (members[i], members[j]) for i, j in spelling.one_edit_apart(members, length, low, low + 1)
                ]
        want = {(a, b) for a in words if len(a) == length for b in edits(a, "abÀÿ") & set(words)}
        assert sorted(found) == sorted(want)


def test_runs_of_letters(spark):
    docs = spark.createDataFrame(
        [(1, "ABCdef ghijklm-Éabcdefg x"), (2, None), (3, ""), (4, "short 123456"), (None, "lonely"), (1, "İstanbul")],
        "doc_id bigint, text string",
    )
    got = sorted(map(tuple, spelling.letter_runs(docs).collect()), key=repr)
    assert got == sorted([(1, "abcdef"), (1, "ghijklm"), (1, "Éabcdefg"), (None, "lonely"), (1, "stanbul")], key=repr)


def test_rare_short_and_missing_words_are_left_out(spark):
    words = spark.createDataFrame([(w,) for w in ["seldom"] * 4 + ["often"] * 9 + [None] * 9 + ["regular"] * 5], "word string")
    assert [tuple(r) for r in spelling.spelling_variants(words).collect()] == [("regular", None, "regular", 5, 0, None)]
    assert spelling.spelling_variants(words.limit(0)).count() == 0
