"""Each operator against a plain version of its rule, on small invented rows that include
NULL, empty, repeated and oddly spaced texts."""

import hashlib
import os
import re
import time
import zlib
from re import _parser

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from candlekit.llm import (
    decontamination, exact_dedup, html_text, license_rules, licenses, packing, simhash, substrings, tokens,
)
from candlekit.llm.components import connected
from candlekit.llm.text_arrays import find_words

SCHEMA = "doc_id bigint, text string, score double, hashes string, bucket int"
PASSAGE = " ".join(f"shared{i}" for i in range(15))

#: Invented texts; the last columns only have names that operators use themselves.
TEXTS = [
    (1, f"one {PASSAGE} two"), (2, f"Three\t{PASSAGE}\n\nfour  five"), (3, None), (4, ""),
    (5, "  \n "), (6, "ßtraße É café 東京 mit license"), (7, f"one {PASSAGE} two"),
    (8, "a a a a a a a a a a a a a a a a a a"), (9, "The MIT License, cc-by 4.0; GNU General Public License version 3"),
    (10, "word " * 5000), (None, f"{PASSAGE} kept"), (11, "short"), (11, "short"), (-4, PASSAGE + " x"),
    (12, "licensed under the Apache License, Version 2.0 apache license"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 0.5, "h", 3) for i, t in TEXTS], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_license_phrases_match_a_word_by_word_search(docs):
    expected = []
    for i, text in TEXTS:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
        places = [
            (k, label) for phrase, label in license_rules.BASE_PHRASES.items()
            for k in range(len(found)) if found[k : k + len(phrase.split())] == phrase.split()
        ]
        starts = [k for k, _ in places]
        expected.append((
            i, len(found), len(places), min(starts, default=None), max(starts, default=None),
            ",".join(sorted({label for _, label in places})),
        ))
    got = licenses.license_report(docs).select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert rows_of(got) == sorted(expected, key=repr)


def test_longer_and_earlier_license_signatures_win(docs):
    found = {r.doc_id: r for r in licenses.license_report(docs).where("doc_id in (9, 12)").collect()}
    assert found[9].labels == "cc-by,cc-by-4.0,gpl,gpl-3.0,mit"
    assert [h.label for h in found[12].licenses] == ["apache-2.0", "apache"]
    assert found[12].score == 1.0


def test_a_general_notice_does_not_hide_a_named_license(spark):
    text = "Copyright 2021 Acme. Licensed under the Eclipse Public License. All rights reserved."
    docs = spark.createDataFrame([(1, text)], "doc_id bigint, text string")
    assert licenses.license_report(docs).first().labels == "epl,proprietary"


def test_overlapping_licenses_are_resolved_by_priority(spark):
    notices = [
        "Copyright 2020 X. MIT License. All rights reserved.", "under the GNU Lesser General Public License version 3 only",
        "Apache License, Version 2.0", "Licensed under the BSD 3-Clause License", "CC BY-SA 4.0", "(c) all rights reserved",
        "see the license for details", "GNU General Public License version 2 with the Classpath exception",
    ]
    draw = np.random.default_rng(2)
    texts = [(i, " ".join(draw.choice([*notices, "filler words"], 8))) for i in range(40)]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    for i, text in texts:
        found = " ".join(re.findall("[a-z0-9]+", text.lower()))
        hits = [
            (rank, found[: m.start()].count(" "), found[: m.start()].count(" ") + m[0].count(" ") + 1, label)
            for rank, (label, keyword, expression) in enumerate(license_rules.signatures())
            for m in re.finditer(rf"(?<![^ ])(?:{expression})(?![^ ])", found)
        ]
        taken = []
        for hit in sorted(hits):
            if all(hit[2] <= start or stop <= hit[1] for _, start, stop, _ in taken):
                taken.append(hit)
        texts[i] = (i, [(start, stop, label) for _, start, stop, label in sorted(taken, key=lambda h: h[1])])
    got = {r.doc_id: [(h.start, h.stop, h.label) for h in r.licenses] for r in licenses.find_licenses(docs).collect()}
    assert got == dict(texts)


def test_every_license_keyword_has_a_root():
    assert all(any(root in keyword for root in license_rules.ROOTS) for _, keyword, _ in license_rules.signatures())


def forms(parsed):
    """Texts that a parsed expression matches: every alternative, with and without each optional part."""
    found = [""]
    for kind, value in parsed:
        match str(kind):
            case "LITERAL":
                parts = [chr(value)]
            case "ANY":
                parts = ["-"]
            case "IN":
                parts = [chr(v if str(k) == "LITERAL" else v[0]) for k, v in value]
            case "SUBPATTERN":
                parts = forms(value[-1])
            case "BRANCH":
                parts = [text for branch in value[1] for text in forms(branch)]
            case "MAX_REPEAT" | "MIN_REPEAT":
                parts = {text * n for text in forms(value[2]) for n in (value[0], max(value[0], 1))}
        found = [text + part for text in found for part in parts]
    return found


def test_every_form_of_a_license_signature_has_its_keyword_and_a_root():
    assert not [
        (keyword, text) for _, keyword, expression in license_rules.signatures() for text in forms(_parser.parse(expression))
        if keyword not in text or not any(root in text for root in license_rules.ROOTS)
    ]


def test_licenses_are_found_in_their_less_usual_forms(spark):
    texts = {
        "May not be reproduced without prior written permission.": "no-copying", "The same license as Ruby": "ruby",
        "BigScience Open RAIL-M License": "openrail-m", "Against DRM 2.0 license": "against-drm",
        "a BSD-style license": "bsd", "University of Illinois Open Source License": "ncsa", "an open source license": "",
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.labels for r in licenses.license_report(table).collect()}
    assert found == dict(enumerate(texts.values()))


def test_packing_restores_every_document(docs):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = packing.pack_documents(docs, f"{folder}/byte_bpe_50k.tiktoken", capacity=64).collect()
    ids = [np.array(tokenizer.encode(t or "", add_special_tokens=False).ids + [0], "<u4") for _, t in TEXTS]
    allowed = {(i, len(x)): x for (i, _), x in zip(TEXTS, ids, strict=True)}
    assert sum(p.length for p in pieces) == sum(map(len, ids))
    for p in pieces:
        own = allowed[p.doc_id, p.doc_tokens][p.start : p.start + p.length]
        assert len(own) == p.length and zlib.crc32(own.tobytes()) == p.ids_crc32
    sequences = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert sequences.get(p.sequence_id, 0) == p.offset
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 64


def test_packing_knows_the_end_of_text_token(spark):
    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    mark = "<|endoftext|>"
    texts = ["a<|endoftext|>b", mark, f"{mark}{mark} one  {mark}\n two {mark}", f"<{mark}>. <|endoftext |>", "<|ENDOFTEXT|>"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = packing.pack_documents(table.coalesce(1), f"{folder}/byte_bpe_50k.tiktoken").collect()
    ids = [np.array([*tokenizer.encode(t, add_special_tokens=False).ids, 0], "<u4") for t in texts]
    assert [(p.doc_tokens, p.ids_crc32) for p in found] == [(len(x), zlib.crc32(x.tobytes())) for x in ids]


def test_the_encoder_remembers_no_long_words():
    encoder = tokens.Encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    once = encoder.encode("a word " + "東京都" * 500)
    assert encoder.encode("a word " + "東京都" * 500) == once
    assert max(map(len, encoder)) <= tokens.LONGEST and "word" in encoder


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(50):
        cuts = [0, *np.cumsum(rng.integers(1, 5, 12)).tolist()]
        penalties = rng.integers(0, 6, 13).tolist()
        best = [0] + [10**9] * 12
        for j in range(1, 13):
            best[j] = min(best[i] + 8 - (cuts[j] - cuts[i]) + penalties[j] for i in range(j) if cuts[j] - cuts[i] <= 8)
        chosen = packing.choose_cuts(cuts, penalties, 8)
        price = sum(8 - (b - a) + penalties[cuts.index(b)] for a, b in zip(chosen, chosen[1:], strict=False))
        assert price == best[-1]


def test_exact_groups_match_digests(docs):
    digest = lambda t: hashlib.sha256((t or "").encode()).hexdigest()
    groups = {}
    for i, text in TEXTS:
        groups.setdefault(digest(text), []).append(i)
    expected = []
    for i, text in TEXTS:
        ids = groups[digest(text)]
        keep = max((x for x in ids if x is not None), default=None)
        expected.append((i, keep, len(ids), i == keep, digest(text)))
    assert rows_of(exact_dedup.exact_groups(docs, keep="largest")) == sorted(expected, key=repr)


def test_trie_keeps_prefixes_apart():
    trie = exact_dedup.Trie()
    texts = [b"", b"a", b"ab", b"abc", b"abd", b"b", b"ab", b""]
    for i, text in enumerate(texts):
        trie.insert(text, i, 1, min)
    assert sorted(trie.terminals()) == sorted((t, texts.index(t), texts.count(t)) for t in set(texts))


def test_repeated_spans_match_a_search_of_all_windows(docs):
    seen = {}
    for i, text in TEXTS:
        if i is not None:
            w = words(text)
            for k in range(len(w) - 12):
                seen.setdefault(tuple(w[k : k + 13]), set()).add(i)
    expected = []
    for i, text in TEXTS:
        w = words(text)
        gone = {
            k + n for k in range(len(w) - 12) for n in range(13)
            if i is not None and min(seen[tuple(w[k : k + 13])]) < i
        }
        expected.append((i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)))
    got = substrings.repeated_spans(docs).select("doc_id", "n_words", "n_removed", "text")
    assert rows_of(got) == sorted(expected, key=repr)


def test_windows_whose_hashes_collide_both_stay(spark):
    """Thue-Morse words and their complements have equal polynomial hashes modulo 2**64."""
    word = "".join("ab"[i.bit_count() % 2] for i in range(2048))
    other = word.translate(str.maketrans("ab", "ba"))
    hashes = [find_words(np.frombuffer(w.encode(), np.uint8), np.array([0, 2048])).hashes for w in (word, other)]
    assert hashes[0] == hashes[1] and word != other
    start = " ".join(f"word{i}" for i in range(12))
    made_up = [(1, f"{start} {word}"), (2, f"{start} {other}"), (3, f"so {start} {word}"), (4, f"{start} {other} {start} {word}")]
    got = substrings.repeated_spans(spark.createDataFrame(made_up, "doc_id bigint, text string"))
    assert {r.doc_id: r.n_removed for r in got.collect()} == {1: 0, 2: 0, 3: 13, 4: 13}


def test_stretches_that_touch_become_one_path():
    rng = np.random.default_rng(5)
    found = np.stack([rng.integers(0, 3, 400), rng.integers(0, 2, 400), rng.integers(-1, 2, 400), rng.integers(0, 90, 400), rng.integers(1, 4, 400)])
    covered = {(*line, at) for *line, start, n in found.T.tolist() for at in range(start, start + n)}
    paths = substrings.join_stretches(found).T.tolist()
    assert sorted((*line, at) for *line, start, n in paths for at in range(start, start + n)) == sorted(covered)
    assert not any((*line, start - 1) in covered or (*line, start + n) in covered for *line, start, n in paths)


def test_fingerprints_match_the_definition_bit_by_bit():
    for _, text in TEXTS:
        w = [x.encode() for x in words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))]
        runs = [b" ".join(w[k : k + 4]) for k in range(max(len(w) - 3, 1))] if w else []
        hashes = [xxh64_intdigest(r, 42) for r in runs]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint((text or "").encode(), 4) == bits


@pytest.mark.parametrize("radius", [1, 4])
def test_close_fingerprints_share_a_component(spark, radius):
    rng = np.random.default_rng(radius)
    centres = rng.integers(-(2**63), 2**63, 40)
    near = [int(c) ^ (1 << int(b)) for c in centres for b in rng.integers(0, 63, 6)]
    prints = sorted({*map(int, centres), *near, *(p ^ 7 for p in near[:60]), 0})
    table = spark.createDataFrame([(p,) for p in prints], "print bigint")
    roots = {r.node: r.root for r in connected(simhash.near_links(table, radius)).collect()}
    group = {p: p for p in prints}
    for _ in range(len(prints)):
        before = dict(group)
        for p in prints:
            group[p] = min(group[q] for q in prints if ((p ^ q) & (2**64 - 1)).bit_count() <= radius)
        if before == group:
            break
    assert {p: roots.get(p, p) for p in prints} == group


def test_a_tree_finds_all_links_of_a_large_shard():
    rng = np.random.default_rng(3)
    prints = np.unique(rng.integers(0, 2**14, 900).astype(np.uint64))
    roots = simhash.Links(prints, 1).search()
    near = np.bitwise_count(prints[:, None] ^ prints) <= 1
    assert (roots[:, None] == roots)[near].all()
    assert all(len(set(np.flatnonzero(near[roots == r].any(axis=0))) - set(np.flatnonzero(roots == r))) == 0 for r in set(roots))


def test_a_large_group_of_close_fingerprints_is_one_component():
    draw = np.random.default_rng(8)
    prints = np.zeros(22_000, dtype=np.uint64)
    for _ in range(4):
        prints ^= np.uint64(1) << draw.integers(0, 64, len(prints)).astype(np.uint64)
    prints = np.unique(np.concatenate((prints, [2**64 - 1])).astype(np.uint64))
    began = time.process_time()
    roots = simhash.Links(prints, 4).search()
    assert len(prints) > 20_000 and (roots[:-1] == 0).all() and roots[-1] == len(prints) - 1
    assert time.process_time() - began < 60


def test_components_match_a_comparison_of_all_documents(spark):
    draw = np.random.default_rng(4)
    words = np.array([f"w{i}" for i in range(300)])
    texts = [draw.choice(words, 60).tolist() for _ in range(12)]
    rows = [(1000 - i * 7, " ".join(["new", *t[1:]] if i % 2 else t)) for i, t in enumerate(t for t in texts for _ in range(4))]
    rows += [(5, None), (6, " "), (7, "a"), (None, "a")]
    prints = [simhash.fingerprint((t or "").encode(), 4) for _, t in rows]
    root = list(range(len(rows)))
    for _ in rows:
        for i in range(len(rows)):
            root[i] = min(root[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 4)
    want = [
        (key, f"{prints[i]:016x}", min(k for j, (k, _) in enumerate(rows) if root[j] == root[i] and k is not None))
        for i, (key, _) in enumerate(rows)
    ]
    got = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert rows_of(got) == sorted(want, key=repr)


def test_reordered_test_items_are_found(spark, docs):
    item = [f"w{i}" for i in range(20)]
    texts = [
        (1, "Before. " + " ".join(item).upper() + "! After"), (2, " ".join(item[10:] + ["x"] + item[:10])),
        (3, " ".join(item[:15])), (4, None), (5, " ".join(w + " y" for w in item)), (6, ""),
    ]
    tests = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "w1 w2")], "item_id bigint, text string")
    found = decontamination.leaks(spark.createDataFrame(texts, "doc_id bigint, text string"), tests)
    short = [(i, 9, 1.0, 1) for i in (1, 2, 3)]  # an item below five words, whole in three documents
    assert rows_of(found) == sorted([(1, 7, 1.0, 1), (2, 7, 1.0, 2), *short])
    assert decontamination.leaks(docs, tests.limit(0)).count() == 0


def test_short_test_items_are_found_whole(spark):
    tests = spark.createDataFrame(
        [(1, "Which river is longest?"), (2, "Photosynthesis!"), (3, "a b"), (4, None), (5, " ")], "item_id bigint, text string"
    )
    docs = spark.createDataFrame([
        (1, "which river is longest"), (2, "Which river is the longest"), (3, "so: WHICH river, is longest? yes"),
        (4, "photosynthesis"), (5, "b a b"), (6, "a c b"), (7, None), (8, "x"),
    ], "doc_id bigint, text string")
    found = decontamination.leaks(docs, tests)
    assert rows_of(found) == [(1, 1, 1.0, 1), (3, 1, 1.0, 1), (4, 2, 1.0, 1), (5, 3, 1.0, 1)]


def plain_share(document, item, least):
    """Greedy tiling by trying every pair of places, longest common run first."""
    used, done, covered = set(), set(), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(document)):
            for b in range(len(item)):
                n = 0
                while (
                    a + n < len(document) and b + n < len(item) and document[a + n] == item[b + n]
                    and a + n not in used and b + n not in done
                ):
                    n += 1
                if n > best[0]:
                    best = (n, a, b)
        n, a, b = best
        if n < least:
            return covered / len(item)
        used |= set(range(a, a + n))
        done |= set(range(b, b + n))
        covered += n


def test_leaks_match_a_search_of_all_places(spark):
    draw = np.random.default_rng(5)
    letters = np.array(list("abcdefgh"))
    items = [(i, draw.choice(letters, draw.integers(5, 20)).tolist()) for i in range(12)]
    texts = []
    for i in range(60):
        cut = [items[j][1] for j in draw.integers(0, 12, 2)]
        half = len(cut[0]) // 2
        texts.append((i, [*cut[0][half:], "x", *cut[1], *draw.choice(letters, 5).tolist(), *cut[0][:half]]))
    found = decontamination.leaks(
        spark.createDataFrame([(i, " ".join(t)) for i, t in texts], "doc_id bigint, text string"),
        spark.createDataFrame([(i, " ".join(t)) for i, t in items], "item_id bigint, text string"), least_words=3,
    )
    want = {
        (i, j): share for i, text in texts for j, item in items if (share := plain_share(text, item, 3)) >= 0.8
    }
    got = {(r.doc_id, r.item_id): r.share for r in found.collect()}
    assert got.keys() == want.keys() and got == pytest.approx(want)


@pytest.mark.parametrize("part", [
    '<section aria-label="The hidden cost of rent"><p>Kept words of the text.</p></section>',
    '<div class="prose hidden md:block"><p>Kept words of the text.</p></div>',
    '<h2 id="related-work">Kept words of the text.</h2>',
    '<h2 id="search">Kept words of the text.</h2>',
    '<section id="social-history"><p>Kept words of the text.</p></section>',
    '<p title="display: none">Kept words of the text.</p>',
])
def test_parts_that_only_sound_like_boilerplate_stay(part):
    page = f"<body><article><p>{'First sentence. ' * 20}</p>{part}<p>{'Last one. ' * 20}</p></article></body>"
    assert "Kept words of the text." in html_text.main_text(page).split("\n")


@pytest.mark.parametrize("part", [
    "<div hidden>Gone</div>", '<p class="x" hidden="">Gone</p>', '<p style="color: red; display: none">Gone</p>',
    '<div class="related-links">Gone</div>', '<div id="comments-section">Gone</div>', '<div class="ad">Gone</div>',
])
def test_hidden_and_foreign_parts_of_an_article_go(part):
    page = f"<body><article><p>{'First sentence. ' * 20}</p>{part}<p>{'Last one. ' * 20}</p></article></body>"
    assert "Gone" not in html_text.main_text(page)


def test_main_text_leaves_out_everything_around_the_article():
    page = """<!DOCTYPE html><html><head><title>No</title><script>var a = "<p>no</p>";</script></head><body>
    <header>Site name</header><nav><a href=/>Home</a></nav><div class="ad">Buy</div><div class='cookie-notice'>We use</div>
    <article><header><h1>A  title</h1></header><p>First &amp; <b>second
    line<br><p>Caf&eacute;<ul><li>one<li>two</ul><form>Mail <input></form>
    <div id=comments><p>Nice!</p></div></article><aside>More</aside><footer>&copy; us</footer>"""
    assert html_text.main_text(page) == "A title\nFirst & second line\nCafé\none\ntwo"


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_main_text_keeps_every_part_of_the_article(around):
    long, short = ["long " * 60] * 5, ["short " * 33] * 5
    parts = [["A heading"], ["A lead."], long, short, ["one", "two"]]
    inner = "<h1>A heading</h1><p>A lead.</p>" + "".join(
        "<section>" + "".join(f"<p>{text}</p>" for text in part) + "</section>" for part in (long, short)
    ) + "<ul><li>one<li>two</ul>"
    links = "<div>" + "<a href=/>Elsewhere</a> " * 9 + "</div>"
    page = f"<body>{links}<{around}>{inner}</{around}><footer>us</footer></body>"
    assert html_text.main_text(page).split("\n") == [text.strip() for part in parts for text in part]


@pytest.mark.parametrize("wrapper", [
    'div class="layout has-sidebar"', 'div class="content no-comments"', 'div class="sidebar-layout"',
    'form action="/page.aspx"', 'form><div class="widget"',
])
@pytest.mark.parametrize("inner", ["article", "main", "div"])
def test_a_wrapper_named_like_boilerplate_does_not_hide_the_article(wrapper, inner):
    page = f"""<body><{wrapper}><nav><a href=/>Home</a></nav><{inner}><h1>A heading</h1><p>The text of the page.</p>
    <select><option>one</select><button>Send</button></{inner}>
    <div class="sidebar">Also</div><ol class="comments"><li class="comment">Nice!</ol></div></form></body>"""
    assert html_text.main_text(page) == "A heading\nThe text of the page."


def test_articles_among_comments_and_related_pages_stay_out():
    page = """<div class="ad">Far longer than all of the article</div><article><p>Short.</p></article><div class="related"><article><p>Other</p></article></div>
    <ol id="comments"><li class="comment"><article class="comment-body"><p>First!</p></article>
    <li class="comment"><article class="comment-body"><p>Second!</p></article></ol>"""
    assert html_text.main_text(page) == "Short."


@pytest.mark.parametrize("page", ["", "   ", "<", "<p", "<div class=\"x", "<nav>menu</nav>", "<!-- open", "</p></div>"])
def test_pages_without_an_article_do_not_fail(page):
    assert isinstance(html_text.main_text(page), str)


def test_pages_keep_their_other_columns(spark):
    pages = spark.createDataFrame([(1, "u", None, "old"), (2, None, "<p>hi", "old")], "page_id bigint, url string, html string, text string")
    assert rows_of(html_text.extract_text(pages)) == [(1, "u", ""), (2, None, "hi")]


def test_empty_tables_give_empty_results(nothing):
    ranks = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.tiktoken"
    for result in (
        licenses.license_report(nothing), packing.pack_documents(nothing, ranks), exact_dedup.exact_groups(nothing),
        substrings.repeated_spans(nothing), simhash.near_duplicates(nothing),
        html_text.extract_text(nothing.select("doc_id", F.col("text").alias("html"))),
    ):
        assert result.count() == 0
