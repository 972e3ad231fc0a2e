"""Fingerprints, lexical search and the filter audit against brute-force versions, on small made-up rows with odd cases."""

from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from quarry.llm import filter_audit, fingerprints, lexical_search

SCHEMA = "doc_id long, text string, lang string, n int, item int, score string"


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up documents: copies, null and empty texts, symbols, capitals, a long text, a repeated row, a null id."""
    rng = random.Random(7)
    words = ["the", "of", "and"] * 9 + ["".join(rng.choices("abdeilnorst", k=rng.randint(2, 8))) for _ in range(300)]
    texts = [" ".join(rng.choices(words, k=rng.randint(3, 400))) for _ in range(80)]
    odd = [None, "", " \n\t", texts[0], texts[0], texts[1].upper(), "# " + texts[2], "same word " * 300, " ".join(rng.choices(words, k=9000)), "né à l'été — 東京 Σς x1,x2", "x"]
    found = [(i, t, rng.choice(["en", "de", "", None]), i, i, "extra") for i, t in enumerate(texts + odd)]
    return [*found, found[3], (None, texts[5], "en", None, None, None)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def test_audit_equals_applying_the_filters_in_every_order(spark, documents, rows):
    labels = [(i, i % 3 % 2, int(i % 5 == 0)) for i in range(60)] + [(60, None, None), (None, 1, 1)]
    by_id = {i: (q, t) for i, q, t in labels if i is not None}
    smallest = {}
    for r in rows:
        if r[0] is not None:
            smallest[r[1] or ""] = min(r[0], smallest.get(r[1] or "", r[0]))
    want, removed = {}, Counter()
    for doc_id, text, lang, *_ in rows:
        text, part = text or "", lang or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and smallest[text] < doc_id,
        }
        quality, toxic = by_id.get(doc_id, (0, 0))
        for order in permutations("ABCDE"):
            gone = False
            for step, letter in enumerate(order, 1):
                row = want.setdefault((part, "".join(order), step), [0] * 6)
                first = fails[letter] and not gone
                removed[part, letter] += first
                row[2] += fails[letter] and gone
                gone |= fails[letter]
                counts = not gone, first, 0, fails[letter] and sum(fails.values()) == 1, first and quality == 1, first and toxic == 1
                for k, n in enumerate(counts):
                    row[k] += n
    want = {key: (*row, removed[key[0], key[1][key[2] - 1]]) for key, row in want.items()}
    table = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")
    audit = filter_audit.filter_audit(documents, table)
    assert {tuple(r)[:3]: tuple(r)[3:] for r in audit.collect()} == want
    assert any(r[5] for r in want.values()) and {key[0] for key in want} == {"en", "de", ""}
    assert filter_audit.filter_audit(documents.limit(0), table).isEmpty()


def test_sketch_lets_every_repeat_through(documents, rows):
    hashes = documents.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))
    bits = filter_audit.shared_slots(hashes, 1 << 15)
    times = Counter(r[1] or "" for r in rows)
    marked = documents.select("text", filter_audit.may_repeat(F.xxhash64(F.coalesce("text", F.lit(""))), bits).alias("may")).collect()
    assert all(r.may for r in marked if times[r.text or ""] > 1)
    assert sum(r.may for r in marked) < sum(n for n in times.values() if n > 1) + 5


def brute_ranking(rows: list[tuple], items: list[tuple]) -> set[tuple]:
    terms = lambda text: Counter(re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")))
    vectors = [(r[0], terms(r[1])) for r in rows]
    vectors = [(i, c, c.total()) for i, c in vectors if c]
    n_docs, total, df = len(vectors), sum(n for *_, n in vectors), Counter(t for _, c, _ in vectors for t in c)
    want = set()
    for item_id, text in set(items):
        scored = []
        for doc_id, counts, n in vectors:
            m = 25 + 75 * n * n_docs // total
            score = sum(
                k * math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * m))
                for t, k in terms(text).items() if counts[t]
            )
            if score > 0 and doc_id is not None:
                scored.append((-score, doc_id))
        want |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scored)[:10], 1)}
    return want


@pytest.mark.parametrize("max_terms", [4096, 40])
def test_search_equals_scoring_every_document(spark, documents, rows, max_terms):
    rng = random.Random(9)
    items = [(i, " ".join(rng.choices((rows[rng.randrange(80)][1]).split(), k=15))) for i in range(6)]
    items += [(6, "THE the the"), (7, None), (8, "zzzzzz"), (9, "東京"), items[0]]
    found = lexical_search.search(documents, spark.createDataFrame(items, "item_id int, text string"), max_terms=max_terms).collect()
    assert {tuple(r) for r in found} == brute_ranking(rows, items)


def test_search_without_documents_or_items(spark, documents):
    items = spark.createDataFrame([(1, "the of")], "item_id int, text string")
    assert lexical_search.search(documents.limit(0), items).isEmpty()
    assert lexical_search.search(documents, items.limit(0)).isEmpty()


def weighted_jaccard(a: str | None, b: str | None) -> float:
    one, other = ({w: n * len(w) for w, n in Counter((t or "").encode().lower().split()).items()} for t in (a, b))
    words = one.keys() | other.keys()
    return sum(min(one.get(w, 0), other.get(w, 0)) for w in words) / sum(max(one.get(w, 0), other.get(w, 0)) for w in words) if words else 1.0


def test_likeness_estimates_weighted_similarity(spark, rows):
    rng = random.Random(3)
    pairs = [(r[1], s[1]) for r, s in zip(rows, rows[1:])]
    for text in [r[1] for r in rows[:80]] * 3:
        words = text.split()
        kept = words[: rng.randint(0, len(words))]
        pairs.append((text, " ".join(kept + rng.choices(words, k=len(words) - len(kept)))))
    table = spark.createDataFrame(pairs, "a string, b string").select("*", fingerprints.fingerprints("a", "b").alias("f"))
    errors = [r.near - weighted_jaccard(r.a, r.b) for r in table.withColumn("near", fingerprints.likeness(F.col("f")[0], F.col("f")[1])).collect()]
    assert abs(sum(errors)) / len(errors) < 0.01 and max(map(abs, errors)) < 0.2


def test_equal_texts_have_equal_fingerprints(documents):
    found = documents.select(F.coalesce("text", F.lit("")).alias("text"), fingerprints.fingerprints("text")[0].alias("f")).distinct().collect()
    assert len(found) == len({r.text for r in found}) and {len(r.f) for r in found} == {512}
    assert documents.limit(0).select(fingerprints.fingerprints("text")).isEmpty()
