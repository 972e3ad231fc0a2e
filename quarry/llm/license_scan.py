"""License scans with a positional index of rare words.

The index holds, for each licence notice, where its rarest words stand, by how
few documents of the corpus have them. A text's occurrences of these words are
looked up; each says at which place the notice would begin. Where enough of them
agree, and the notice's key phrase stands where it should, the text has the
notice. All steps are Spark expressions, and a text's work grows with the
number of its licence words.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import stored, whole_text
from quarry.session import read_table

#: What separates words: all ASCII characters but digits and letters.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """A licence notice: its label, its wording and the phrase that must not be missing."""

    label: str
    text: str
    key_phrase: str


#: The usual notices of common licences.
NOTICES = (
    Notice("apache-2.0", "licensed under the apache license version 2 0", "apache license version 2 0"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "binary forms"),
    Notice("cc-by-nc-4.0", "licensed under cc by nc 4 0", "cc by nc 4 0"),
    Notice("cc-by-sa-4.0", "licensed under cc by sa 4 0", "cc by sa 4 0"),
    Notice("gpl-3.0", "licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("mit", "released under the mit license", "mit license"),
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy", "hereby granted free"),
)
#: Phrases that count wherever they stand, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def words_of(text: Column) -> Column:
    """The lower-cased words of a text. Separators can leave an empty string at either end, which goes."""
    return F.array_remove(F.split(F.lower(text), BETWEEN_WORDS), "")


def rare_words(documents: DataFrame, notices: tuple[Notice, ...], per_notice: int, text_col: str) -> list[set[str]]:
    """The words of each notice that the fewest documents have."""
    vocabulary = sorted({word for notice in notices for word in notice.text.split()})
    known = F.array_intersect(words_of(whole_text(text_col)), F.array(*map(F.lit, vocabulary)))
    counted = documents.select(F.explode(known).alias("word")).groupBy("word").count()
    frequency = {row["word"]: row["count"] for row in counted.collect()}
    by_idf = lambda notice: sorted(set(notice.text.split()), key=lambda word: (frequency.get(word, 0), word))
    return [set(by_idf(notice)[:per_notice]) for notice in notices]


def places(phrase: str) -> Column:
    """Where the phrase begins, from ``hits``, which has all occurrences of its words in order."""
    first, *rest = phrase.split()
    hits = F.col("hits")

    def begins(hit: Column, at: Column) -> Column:
        found = hit["word"] == first
        for i, word in enumerate(rest, 1):
            later = F.get(hits, at + i)
            found = found & (later["word"] == word) & (later["at"] == hit["at"] + i)
        return F.coalesce(found, F.lit(False))

    return F.transform(F.filter(hits, begins), lambda hit: hit["at"])


def rare_positions(notice: Notice, rare: set[str]) -> list[tuple[str, int]]:
    """The notice's postings: its rare words and their positions."""
    return [(word, i) for i, word in enumerate(notice.text.split()) if word in rare]


def beginnings(postings: list[tuple[str, int]]) -> Column:
    """In order, where the notice would begin by each occurrence of one of its rare words."""

    def by_posting(word: str, position: int) -> Column:
        return F.transform(F.filter("hits", lambda hit: hit["word"] == word), lambda hit: hit["at"] - position)

    return F.array_sort(F.flatten(F.array(*[by_posting(*posting) for posting in postings])))


def agreement(begins: str, keys: str, key_offset: int, n_postings: int, min_share: float) -> Column:
    """The largest share of rare words that agree on a beginning where the key phrase stands as well.

    ``begins`` is sorted, so m words agree where the same number stands again
    m - 1 places later.
    """

    def agreed(m: int) -> Column:
        same = lambda begin, k: F.coalesce(F.get(F.col(begins), k + (m - 1)) == begin, F.lit(False))
        verified = lambda begin, k: same(begin, k) & F.array_contains(F.col(keys), begin + key_offset)
        return F.when(F.size(F.filter(begins, verified)) > 0, F.lit(m / n_postings))

    least = max(1, math.ceil(min_share * n_postings))
    return F.coalesce(*[agreed(m) for m in range(n_postings, least - 1, -1)], F.lit(0.0))


def scan_licenses(
    documents: DataFrame,
    notices: tuple[Notice, ...] = NOTICES,
    rare_per_notice: int = 4,
    min_share: float = 0.75,
    text_col: str = "text",
) -> DataFrame:
    """Find licence phrases and notices in every text.

    Adds to the columns of ``documents``, replacing any of these names: n_words;
    phrase_places, structs (at, label) of the phrases in ``PHRASES``; labels of
    phrases and notices, distinct and sorted; score, the best notice's share of
    rare words found. A null or empty text has no words, labels or score.
    Repeated rows are scanned like any others.
    """
    rare = rare_words(documents, notices, rare_per_notice, text_col)
    needed = set().union(*rare, *[n.key_phrase.split() for n in notices], *map(str.split, PHRASES))
    words = documents.select(F.struct("*").alias("row"), words_of(whole_text(text_col)).alias("words"))
    numbered = F.transform("words", lambda word, i: F.struct(i.alias("at"), word.alias("word")))
    hits = words.select("row", F.size("words").cast("long").alias("n_words"), F.filter(numbered, lambda w: w["word"].isin(*needed)).alias("hits"))
    postings = [rare_positions(notice, words) for notice, words in zip(notices, rare)]
    looked_up = hits.withColumns(
        {f"begins_{i}": beginnings(p) for i, p in enumerate(postings)}
        | {f"keys_{i}": places(notice.key_phrase) for i, notice in enumerate(notices)}
    )
    labelled = lambda phrase, label: F.transform(places(phrase), lambda at: F.struct(at.alias("at"), F.lit(label).alias("label")))
    offset = lambda notice: len(notice.text[: notice.text.index(notice.key_phrase)].split())
    scored = looked_up.withColumns(
        {f"share_{i}": agreement(f"begins_{i}", f"keys_{i}", offset(n), len(postings[i]), min_share) for i, n in enumerate(notices)}
        | {"found": F.flatten(F.array(*[labelled(*phrase) for phrase in PHRASES.items()]))}
    )
    noticed = F.array_compact(F.array(*[F.when(F.col(f"share_{i}") > 0, F.lit(n.label)) for i, n in enumerate(notices)]))
    added = {
        "n_words": F.col("n_words"),
        "phrase_places": F.col("found"),
        "labels": F.array_sort(F.array_union(F.transform("found", lambda f: f["label"]), noticed)),
        "score": F.greatest(*[F.col(f"share_{i}") for i in range(len(notices))]),
    }
    others = [F.col("row")[c].alias(c) for c in documents.columns if c not in added]
    return scored.select(*others, *[column.alias(name) for name, column in added.items()])


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and notices of every document.

    Columns: doc_id, n_words, n_base (places of phrases), first_word and
    last_word (the first and last of them), base_labels (of phrases), labels (of
    notices too) and score.
    """
    scanned = scan_licenses(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    at = F.transform("phrase_places", lambda place: place["at"])
    return scanned.select(
        "doc_id",
        "n_words",
        F.size("phrase_places").cast("long").alias("n_base"),
        F.array_min(at).cast("long").alias("first_word"),
        F.array_max(at).cast("long").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.array_distinct(F.transform("phrase_places", lambda place: place["label"])))).alias("base_labels"),
        F.concat_ws(",", "labels").alias("labels"),
        "score",
    )
