"""Words of a corpus that are one letter apart, each tied to the spelling it most likely means.

Two words one edit apart agree up to the edit and after it. The places where the edit can be
are split into ranges; words that agree outside a range share a key, and each key's words are
scanned as a sorted list. While a word is held against the list, one row of the edit matrix is
kept for each prefix. The next word reuses the rows of the prefix that it shares with the last
one, and all words behind a prefix that is already two edits away are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from os.path import commonprefix

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekit.config import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LIST_WORDS = 2_000  # longer lists are split by a narrower range of edits
KEY = ["length", "low", "high", "shared"]
FOUND = "word string, n_near bigint, best struct<less: bigint, word: string>"


def letter_runs(docs: DataFrame, key: str = "doc_id", text: str = "text", least_length: int = 6) -> DataFrame:
    """(key, word) for each run of letters, A-Z lower-cased. Runs shorter than
    ``least_length`` are left out; NULL and empty texts have none."""
    lowered = F.translate(text, UPPER, LOWER)
    runs = F.regexp_extract_all(lowered, F.lit(f"[a-zÀ-ÿ]{{{least_length},}}"), F.lit(0))
    return docs.select(F.col(key), F.explode(runs).alias("word"))


def one_edit_apart(words: list[str], length: int, low: int, high: int) -> Iterator[tuple[int, int]]:
    """Pairs (i, j) of a sorted list where word ``i`` has ``length`` letters, word ``j`` has
    as many or one more, and one edit between letters ``low`` and ``high`` makes them equal.

    All words must agree in their first ``low`` letters. A matrix row holds two distances to
    the prefix read so far: from the word without that prefix's last letter, and as far as it.
    """
    shared = [low, *(len(commonprefix(pair)) for pair in zip(words, words[1:]))]
    behind, waiting = [len(words)] * len(words), []
    for j, n in enumerate(shared):
        while waiting and n < shared[waiting[-1]]:
            behind[waiting.pop()] = j
        waiting.append(j)
    for i, word in enumerate(words):
        if len(word) != length:
            continue
        rows, j = [(2, 0)], 0
        while j < len(words):
            other, gone = words[j], False
            shorter, equal = rows[-1]
            for at in range(low + len(rows) - 1, len(other)):
                letter = other[at]
                shorter = min(equal + 1, shorter + (letter != word[at - 1]))
                equal += at >= length or letter != word[at]
                rows.append((shorter, equal))
                if shorter > 1 < equal or (not equal and at + 1 == high):
                    gone = True
                    break
            if not gone and (equal if len(other) == length else shorter) == 1:
                yield i, j
            read, j = low + len(rows) - 1, j + 1
            while gone and j < len(words) and shared[j] >= read:
                j = behind[j]
            if j < len(words):
                del rows[shared[j] - low + 1 :]


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each list's words with how many near ones it shows and the most frequent of them."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    found = []
    for (length, low, high, _), group in groupby(rows, itemgetter(0, 1, 2, 3)):
        members = [row[4:] for row in group]
        if len(members) == 1:
            continue
        words = [word for word, _ in members]
        count, best = [0] * len(words), [None] * len(words)
        for i, j in one_edit_apart(words, length, low, high):
            for own, near in ((i, j), (j, i))[: 1 + (len(words[j]) > length)]:
                other = (-members[near][1], words[near])
                count[own] += 1
                best[own] = min(best[own] or other, other)
        found += [(words[i], n, {"less": best[i][0], "word": best[i][1]}) for i, n in enumerate(count) if n]
        if len(found) > 10_000:
            yield _batch(found)
            found = []
    if found:
        yield _batch(found)


def _batch(found: list[tuple]) -> pa.RecordBatch:
    best = pa.struct([("less", pa.int64()), ("word", pa.string())])
    columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.string(), pa.int64(), best), strict=True)]
    return pa.record_batch(columns, names=["word", "n_near", "best"])


def _ranges(*bounds: Column) -> Column:
    """The ranges between neighbouring bounds, one row each."""
    return F.inline(F.array(*[
        F.struct(low.cast("int").alias("low"), high.cast("int").alias("high"))
        for low, high in zip(bounds, bounds[1:])
    ]))


def _lists(words: DataFrame, most: int) -> DataFrame:
    """``words`` (word, n) once for each list that they belong to, named by the columns KEY.

    A list holds words of ``length`` letters or one more that agree in all but the letters
    from ``low`` to ``high``. Lists of more than ``most`` words are split by halving that range.
    Once it is one letter wide, a list's words differ in two letters at most.
    """
    shared = F.concat(
        F.substring("word", F.lit(1), F.col("low")),
        F.expr("right(word, greatest(length - high, 0))"),
    )
    sizes = words.select("*", F.explode(F.array(F.length("word"), F.length("word") - 1)).alias("length"))
    half = F.floor((F.col("length") + 1) / 2)
    parts = sizes.select("*", _ranges(F.lit(0), half, F.col("length") + 1)).withColumn("shared", shared)
    done = None
    while True:
        long = parts.where("high - low > 1").groupBy(*KEY).count().where(F.col("count") > most).drop("count").checkpoint()
        rest = parts if long.isEmpty() else parts.join(long, KEY, "left_anti")
        done = rest if done is None else done.unionByName(rest)
        if rest is parts:
            return done
        split = parts.join(long, KEY, "left_semi").withColumnsRenamed({"low": "from", "high": "to"})
        half = F.floor((F.col("from") + F.col("to")) / 2)
        halves = split.select("word", "n", "length", _ranges(F.col("from"), half, F.col("to")))
        parts = halves.withColumn("shared", shared).checkpoint()


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for ``forms`` (word, form), following forms to the last one. Each turn
    doubles the steps taken, and each step leads to a more frequent word, so turns are few."""
    steps = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = steps.join(further, "root", "left")
        if joined.where("next is not null").isEmpty():
            return steps
        steps = joined.select("word", F.coalesce("next", "root").alias("root")).checkpoint()


def spelling_variants(
    words: DataFrame, word: str = "word", least_length: int = 6, least_count: int = 5,
    times: int = 5, most: int = LIST_WORDS,
) -> DataFrame:
    """One row per distinct word of ``words`` (a row per occurrence) with its count ``n``.

    Words of fewer than ``least_length`` code points or ``least_count`` occurrences are left
    out, and so are NULLs. ``n_near`` counts the other words that one inserted, deleted or
    replaced code point gives. The most frequent of these (of equal ones the first in code
    point order) is the word's ``form`` if it occurs at least ``times`` as often, and
    ``form_n`` its count. ``root`` is where following forms ends, the word itself without one.
    Words of any length are compared whole. An empty table gives no rows; other columns are
    not read.
    """
    if times < 2:
        raise ValueError("times must be at least 2, or forms could lead in a circle")
    checkpoint_root(words.sparkSession)
    counted = (
        words.where(F.length(word) >= least_length).groupBy(F.col(word).alias("word"))
        .agg(F.count("*").alias("n")).where(F.col("n") >= least_count).checkpoint()
    )
    lists = _lists(counted, most).select(*KEY, "word", "n")
    sorted_lists = lists.repartition(*KEY).sortWithinPartitions(*KEY, "word")
    near = sorted_lists.mapInArrow(_near_words, FOUND).groupBy("word").agg(
        F.sum("n_near").alias("n_near"), F.min("best").alias("best")
    )
    form_n = -F.col("best.less")
    follows = form_n >= F.lit(times) * F.col("n")
    known = counted.join(near, "word", "left").select(
        "word", F.when(follows, F.col("best.word")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(follows, form_n).alias("form_n"),
    ).checkpoint()
    return known.join(_roots(known.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
