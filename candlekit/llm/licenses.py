"""Which licences a text names, and where.

Runs in Spark's own expressions: texts are reduced to lower-case words, a few common roots
and then each signature's keyword decide which expressions are tried, and of overlapping
detections the one of higher priority stays. Nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlekit.llm.license_rules import BASE_PHRASES, ROOTS, signatures

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
NOT_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
MARK = "\x01"  # cannot occur among the words

HIT = "struct<start:int,stop:int,rank:int,label:string,text:string>"


def _rule_array(rules: list[tuple[str, str, str]]) -> Column:
    """The rules as one constant array; a match begins and ends at a word's edge."""
    return F.array(*[
        F.struct(
            F.lit(rank).alias("rank"),
            F.lit(label).alias("label"),
            F.lit(keyword).alias("keyword"),
            F.lit(f"(?<![^ ])(?:{expression})(?![^ ])").alias("expression"),
        )
        for rank, (label, keyword, expression) in enumerate(rules)
    ])


def _hits(words: Column, rules: Column) -> Column:
    """Every place where a rule whose keyword occurs matches, as an array of HIT."""

    def places(rule: Column) -> Column:
        marked = F.regexp_replace(words, rule["expression"], F.lit(f"{MARK}$0"))
        starts = F.filter(
            F.transform(F.split(marked, " "), lambda w, i: F.when(w.startswith(MARK), i)),
            lambda i: i.isNotNull(),
        )
        found = F.regexp_extract_all(words, rule["expression"], F.lit(0))
        return F.zip_with(starts, found, lambda start, text: F.struct(
            start.alias("start"),
            (start + F.size(F.split(text, " "))).alias("stop"),
            rule["rank"].alias("rank"),
            rule["label"].alias("label"),
            text.alias("text"),
        ))

    tried = F.filter(rules, lambda rule: F.contains(words, rule["keyword"]))
    return F.flatten(F.transform(tried, places))


def _best(group: Column) -> Column:
    """Hits in order of priority, less those that overlap one already taken."""
    ranked = F.array_sort(group, lambda a, b: F.coalesce(
        F.nullif(F.signum(a["rank"] - b["rank"]), F.lit(0.0)), F.signum(a["start"] - b["start"])
    ).cast("int"))

    def step(taken: Column, hit: Column) -> Column:
        overlaps = F.exists(taken, lambda t: (t["start"] < hit["stop"]) & (hit["start"] < t["stop"]))
        return F.when(overlaps, taken).otherwise(F.concat(taken, F.array(hit)))

    best = F.aggregate(ranked, F.array().cast(f"array<{HIT}>"), step)
    return F.when(F.size(group) < 2, group).otherwise(best)


def _resolve(hits: Column) -> Column:
    """Of hits that overlap, keep the one of highest priority, then those clear of it.

    In order of start, hits form groups that no hit reaches beyond, and each group is settled
    alone. A text with very many hits then needs no comparison of all with all.
    """
    placed = F.array_sort(hits, lambda a, b: F.signum(a["start"] - b["start"]).cast("int"))
    none = F.array().cast(f"array<{HIT}>")
    start = F.struct(none.alias("kept"), none.alias("group"), F.lit(0).alias("reach"))

    def step(acc: Column, hit: Column) -> Column:
        apart = hit["start"] >= acc["reach"]
        return F.struct(
            F.when(apart, F.concat(acc["kept"], _best(acc["group"]))).otherwise(acc["kept"]).alias("kept"),
            F.when(apart, F.array(hit)).otherwise(F.concat(acc["group"], F.array(hit))).alias("group"),
            F.greatest(acc["reach"], hit["stop"]).alias("reach"),
        )

    kept = F.aggregate(placed, start, step, lambda acc: F.concat(acc["kept"], _best(acc["group"])))
    return F.array_sort(kept, lambda a, b: F.signum(a["start"] - b["start"]).cast("int"))


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``n_words``, ``phrases`` and ``licenses``.

    ``phrases`` holds every place of the base phrases, ``licenses`` the resolved detections
    of all signatures; both are arrays of (start, stop, rank, label, text) with word
    positions from 0. Words are runs of ASCII letters and digits and of any non-ASCII
    characters, with A-Z lower-cased. A NULL or empty text has no words and empty arrays.
    Repeated rows each get their result; other columns are not read.
    """
    phrases = _rule_array([(label, phrase, phrase) for phrase, label in BASE_PHRASES.items()])
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER)
    words = docs.select(
        F.col(key), F.trim(F.regexp_replace(lowered, NOT_WORD, " ")).alias("words")
    )
    worth = F.lit(False)
    for root in ROOTS:
        worth = worth | F.contains("words", F.lit(root))
    nothing = F.array().cast(f"array<{HIT}>")
    found = words.select(
        key,
        F.when(F.col("words") == "", F.lit(0))
        .otherwise(F.length("words") - F.length(F.replace("words", F.lit(" "), F.lit(""))) + 1)
        .cast("bigint").alias("n_words"),
        F.when(worth, _hits(F.col("words"), phrases)).otherwise(nothing).alias("phrases"),
        F.when(worth, _hits(F.col("words"), _rule_array(signatures())))
        .otherwise(nothing).alias("hits"),
    )
    return found.select(
        key, "n_words", "phrases",
        F.when(F.size("hits") > 0, _resolve(F.col("hits"))).otherwise(nothing).alias("licenses"),
    )


def license_report(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its counts, labels and the share of its words that
    licence text covers (``score``)."""

    def joined(labels: Column) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    base = F.transform("phrases", lambda p: p["label"])
    starts = F.transform("phrases", lambda p: p["start"])
    covered = F.aggregate(
        "licenses", F.lit(0), lambda n, hit: n + hit["stop"] - hit["start"]
    )
    return find_licenses(docs, key, text).select(
        key,
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min(starts).cast("bigint").alias("first_word"),
        F.array_max(starts).cast("bigint").alias("last_word"),
        joined(base).alias("base_labels"),
        joined(F.concat(base, F.transform("licenses", lambda hit: hit["label"]))).alias("labels"),
        F.coalesce(F.try_divide(covered, F.col("n_words")), F.lit(0.0)).alias("score"),
        "licenses",
    )
