"""Rearranged texts against a version that cuts lists of tokens. All texts are made up."""

import hashlib
import re

import pytest

from candlekit.llm import fill_in_middle as fim

TEXTS = [
    (1, "Plain words, and  more."), (2, None), (3, ""), (4, "héllo wörld 東京 𝒳y"), (5, "a"), (6, "é"),
    (7, "holds <S> a marker"), (8, "a<b <<S <M" * 9), (9, "a" * 5000), (10, ("long é text 東 " * 90_000)),
    (None, "no id"), (11, "twice here"), (11, "twice here"), *((i, f"row {i} – ends in ü") for i in range(20, 60)),
]


def plain_version(key, text):
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted((a % (len(tokens) + 1), b % (len(tokens) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (tokens[:low], tokens[low:high], tokens[high:]))
    if not text or re.search("<[PSM]>", text) or c % 100 >= 90:
        return key, len(tokens), "plain", None, None, text
    form, output = "psm", f"<P>{prefix}<S>{suffix}<M>{middle}"
    if d % 100 < 20:
        form, output = "spm", f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, len(tokens), form, len(prefix), len(middle), output


@pytest.fixture(scope="module")
def turned(spark):
    docs = spark.createDataFrame([(i, t, "x", 0) for i, t in TEXTS], "doc_id bigint, text string, output string, n int")
    return fim.fill_in_middle(docs.repartition(3)).cache()


def test_rows_match_a_version_on_lists_of_tokens(turned):
    want = sorted((plain_version(*row) for row in TEXTS), key=repr)
    assert sorted(map(tuple, turned.collect()), key=repr) == want
    assert {row[2] for row in want} == {"plain", "psm", "spm"}


def test_every_text_can_be_restored(turned):
    restored = turned.select("doc_id", fim.original_text("output", "form")).collect()
    assert sorted(map(tuple, restored), key=repr) == sorted(((i, t or "") for i, t in TEXTS), key=repr)


def test_an_empty_table_gives_no_rows(spark):
    assert fim.fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
