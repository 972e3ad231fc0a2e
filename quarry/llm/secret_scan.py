"""Secret scans over a trigram inverted index.

Most rules can only match a text that holds certain trigrams: each rule's
regular expression gives a Boolean trigram query. The index holds a posting
(trigram, text) for every trigram that some query asks for; intersecting the
postings leaves few texts per rule, and the expression itself decides on those.
Rules without mandatory trigrams read every text. All steps are Spark
expressions.
"""

from __future__ import annotations

from itertools import product
from re import _parser as regex_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import broadcast_if_small, stored, whole_text
from quarry.session import read_table


class Rule(NamedTuple):
    """A kind of secret: matches of ``regex`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    regex: str
    group: int = 0
    min_chars: int = 1


#: The forms of common credentials. Expressions must mean the same in Java and Python.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("google", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)


def literal_runs(regex: str, max_strings: int = 64) -> list[set[str]]:
    """Stretches of the expression that are one of a few strings: every match has one of each stretch."""
    runs: list[set[str]] = [{""}]

    def append(strings: set[str] | None) -> None:
        if strings is None or len(runs[-1]) * len(strings) > max_strings:
            runs.append({""})
        else:
            runs[-1] = {a + b for a, b in product(runs[-1], strings)}

    def strings_of(items) -> set[str] | None:
        """All strings that the items match, or None if they aren't few."""
        found = {""}
        for item in items:
            step = strings_of_item(item)
            if step is None or len(found) * len(step) > max_strings:
                return None
            found = {a + b for a, b in product(found, step)}
        return found

    def strings_of_item(item) -> set[str] | None:
        kind, value = str(item[0]), item[1]
        if kind == "LITERAL":
            return {chr(value)}
        if kind == "IN" and all(str(k) == "LITERAL" for k, _ in value):
            return {chr(c) for _, c in value}
        if kind == "SUBPATTERN":
            return strings_of(value[3])
        if kind == "BRANCH":
            options = [strings_of(option) for option in value[1]]
            return None if None in options else set().union(*options)
        if kind == "MAX_REPEAT" and value[:2] == (0, 1):
            inner = strings_of(value[2])
            return None if inner is None else inner | {""}
        return None

    for item in regex_parser.parse(regex):
        append(strings_of_item(item))
    return runs


def trigram_query(regex: str) -> list[set[str]]:
    """Alternatives of trigrams: a text can match only if it has all trigrams of one of them.

    Trigrams are in lower case, as the index is. An empty list means that the
    expression has no mandatory trigrams.
    """
    trigrams = lambda s: {s[i : i + 3].lower() for i in range(len(s) - 2)}
    queries = [[trigrams(s) for s in run] for run in literal_runs(regex) if min(map(len, run)) >= 3]
    best = max(queries, key=lambda query: min(map(len, query)), default=[])
    return [set(q) for q in sorted(set(map(frozenset, best)), key=sorted) if not any(other < q for other in best)]


def text_key(text: Column) -> Column:
    """The key of a text in the index. Should two texts share it, both are verified."""
    return F.xxhash64(text)


def trigram_postings(documents: DataFrame, trigrams: list[str], text_col: str = "text") -> DataFrame:
    """The inverted index: a row (trigram, text_key) for each of the trigrams that a text has."""
    lowered = documents.select(text_key(whole_text(text_col)).alias("text_key"), F.lower(whole_text(text_col)).alias("low"))
    present = F.array(*[F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams])
    return lowered.select(F.explode(F.array_compact(present)).alias("trigram"), "text_key")


def candidates(postings: DataFrame, queries: dict[str, list[set[str]]]) -> DataFrame:
    """Intersect postings: for each text, the kinds of secret whose query it satisfies."""
    wanted = [(kind, f"{kind} {i}", len(q), t) for kind, query in queries.items() for i, q in enumerate(query) for t in sorted(q)]
    terms = postings.sparkSession.createDataFrame(wanted, "kind string, query string, n_terms int, trigram string")
    return (
        postings.join(F.broadcast(terms), "trigram")
        .groupBy("text_key", "kind", "query", "n_terms")
        .agg(F.count_distinct("trigram").alias("n"))
        .where("n = n_terms")
        .groupBy("text_key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def spans(text: Column, rule: Rule, order: int) -> Column:
    """Where the rule matches, as structs (start, order, end, kind) in code points.

    Built-in functions give the matches and the text between them; the running
    sum of their lengths gives the positions.
    """
    regex = F.lit(rule.regex)
    lengths = F.transform(
        F.arrays_zip(F.split(text, rule.regex).alias("gap"), F.regexp_extract_all(text, regex, F.lit(0)).alias("match"), F.regexp_extract_all(text, regex, F.lit(rule.group)).alias("value")),
        lambda m: F.struct(F.length(m["gap"]).alias("gap"), F.length(m["match"]).alias("match"), F.length(m["value"]).alias("value")),
    )
    span = "struct<start:int,order:int,end:int,kind:string>"
    start = lambda at, m: at["upto"] + m["gap"]
    found = F.aggregate(
        F.filter(lengths, lambda m: m["match"].isNotNull()),
        F.struct(F.lit(0).alias("upto"), F.array().cast(f"array<{span}>").alias("found")),
        lambda at, m: F.struct(
            (start(at, m) + m["match"]).alias("upto"),
            F.when(
                m["value"] >= rule.min_chars,
                F.array_append(at["found"], F.struct(start(at, m).alias("start"), F.lit(order).alias("order"), (start(at, m) + m["match"]).alias("end"), F.lit(rule.kind).alias("kind")).cast(span)),
            ).otherwise(at["found"]).alias("found"),
        ),
        lambda at: at["found"],
    )
    return found


def scan_secrets(documents: DataFrame, rules: tuple[Rule, ...] = RULES, text_col: str = "text") -> DataFrame:
    """Add ``secrets``: all spans (start, order, end, kind) in the text, by start, then in the rules' order.

    Matches of one rule don't overlap; those of different rules may. A null or
    empty text has none. Rows without an id and repeated rows are scanned like
    any others. All columns pass through; one named ``secrets`` is replaced.
    """
    queries = {rule.kind: trigram_query(rule.regex) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    trigrams = sorted(set().union(*[t for query in indexed.values() for t in query]))
    postings = stored(trigram_postings(documents, trigrams, text_col), "trigram-postings")
    found = broadcast_if_small(stored(candidates(postings, indexed), "secret-candidates"))
    text = F.col("text")
    matches = [
        F.when(F.array_contains("kinds", F.lit(rule.kind)) if rule.kind in indexed else F.regexp_like(text, F.lit(rule.regex)), spans(text, rule, i))
        for i, rule in enumerate(rules)
    ]
    rows = documents.select(F.struct("*").alias("row"), whole_text(text_col).alias("text"))
    others = [F.col("row")[c].alias(c) for c in documents.columns if c != "secrets"]
    return (
        rows.withColumn("text_key", text_key(text))
        .join(found, "text_key", "left")
        .select(*others, F.array_sort(F.flatten(F.array_compact(F.array(*matches)))).alias("secrets"))
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document, the number of secrets by kind and where all of them are.

    Columns: doc_id, n_assign, n_access, n_hex, base_sha256 (of the spans of
    these three kinds) and spans (of all kinds), as kind:start:end with commas.
    """
    scanned = scan_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    base = [rule.kind for rule in RULES[:3]]
    listed = lambda found: F.concat_ws(",", F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return scanned.select(
        "doc_id",
        *map(count, base),
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
