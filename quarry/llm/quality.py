"""Quality rules by distribution divergence.

A document's histograms of character classes and of common words are compared
with those of reference languages by the Jensen-Shannon distance. Running text
of a language is close to its reference; tables of symbols, shouted text and
word salad are not. The references are counted over all documents of a labelled
language that pass the basic rules, apart for each script, and a text is only
compared with those in its own script. Short texts have no stable histogram, and
other scripts no reference, so only the basic rules judge them.
"""

from __future__ import annotations

import unicodedata
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quarry.llm.tables import BLANKS, bound_batches, stored, whole_text
from quarry.session import read_table

#: The most common function words of some languages; for others they are taken from the documents.
COMMON_WORDS = {
    "de": "der die das und in zu den von mit ist des sich auf für im dem nicht ein eine als",
    "en": "the of and to in a is that for it was on as with be by at this are from",
    "es": "de la que el en y a los se del las un por con no una su para es al",
    "fr": "de la le et les des en un du une que est pour qui dans par sur au plus ne",
}
WORDS = sorted({w for words in COMMON_WORDS.values() for w in words.split()})
WORD_BIN = {w.encode(): i for i, w in enumerate(WORDS)}
#: Labels that name no language.
NO_LANGUAGE = ("", "mis", "mul", "und", "zxx")
SYMBOLS = [b"#", b"*", b"$", b"%", b"&", b"|", b"<", b">"]
MEASURES = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "char_counts array<long>, word_counts array<long>, script string"
)
DISTANCES = "char_distance double, word_distance double"
#: By language and script, the counts of character classes and of common words.
References = dict[tuple[str, str], tuple[np.ndarray, np.ndarray]]


def _character_classes() -> np.ndarray:
    """The class of each UTF-8 byte: one of 7 by what character begins there, or 7 inside a character."""
    classes = np.full(256, 5)
    for number, members in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\x0b\f\r", b".,;:!?'\"()-")):
        classes[list(members)] = number
    classes[0x80:0xC0], classes[0xC0:] = 7, 6
    return classes


CHARACTER_CLASS = _character_classes()


def words_in_repeated_windows(words: list[bytes], width: int = 5) -> int:
    """How many words lie in a window of ``width`` words that the text has twice or more."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for start, window in enumerate(windows):
        if times[window] > 1:
            covered += start + width - max(start, end)
            end = start + width
    return covered


def script_of(text: str, by_class: np.ndarray) -> str:
    """The script of most letters, by the first word of their Unicode names; LATIN if there are none."""
    if by_class[0] + by_class[1] >= by_class[6]:
        return "LATIN"
    letters: Counter[str] = Counter()
    for character, n in Counter(text).items():
        if character.isalpha():
            letters[unicodedata.name(character, "").split(" ")[0]] += n
    return max(letters, key=letters.get, default="LATIN")


def common_words(documents: DataFrame, per_language: int = 20) -> dict[bytes, int]:
    """Numbers of the common words, from columns lang and text.

    To those of ``COMMON_WORDS`` come, for every other labelled language, the
    words that most of its documents have.
    """
    others = documents.where(~F.col("lang").isin(*COMMON_WORDS, *NO_LANGUAGE))
    words = F.explode(F.array_distinct(F.split(whole_text(), BLANKS + "+"))).alias("word")
    most = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    counted = others.select("lang", words).where("word != ''").groupBy("lang", "word").count()
    top = counted.withColumn("rank", F.row_number().over(most)).where(F.col("rank") <= per_language)
    found = sorted({row.word for row in top.select("word").distinct().collect()} - set(WORDS))
    return WORD_BIN | {word.encode(): len(WORDS) + i for i, word in enumerate(found)}


def measure_text(text: str | None, word_bin: dict[bytes, int] = WORD_BIN) -> tuple:
    """Counts of one text, in the order of ``MEASURES``."""
    raw = (text or "").encode()
    words = raw.split()  # bytes split at the six ASCII blanks only
    lines = [line for line in raw.split(b"\n") if line.strip()]
    by_class = np.bincount(CHARACTER_CLASS, weights=np.bincount(np.frombuffer(raw, np.uint8), minlength=256), minlength=8)[:7].astype(np.int64)
    common = Counter(map(word_bin.get, words))
    by_word = [common[i] for i in range(len(word_bin))] + [common[None]]
    return (
        len(words),
        int(by_class.sum() - by_class[3]),
        sum(map(raw.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        words_in_repeated_windows(words),
        by_class,
        by_word,
        script_of(text or "", by_class),
    )


def measure(text: Column | str, word_bin: dict[bytes, int], references: References | None = None) -> Column:
    """The counts of ``MEASURES`` as a struct, with the distances if there are references.

    Both come from one function, as each Python function in a stage needs a
    Python process of its own for every running task.
    """
    names = [field.split()[0] for field in MEASURES.split(", ")]

    def measured(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            table = pd.DataFrame([measure_text(t, word_bin) for t in batch], columns=names)
            yield pd.concat([table, distances(table["char_counts"], table["word_counts"], table["script"], references)], axis=1) if references else table

    return pandas_udf(measured, f"{MEASURES}, {DISTANCES}" if references else MEASURES)(text)


def base_failed(m: Column) -> Column:
    """Fewer than 10 words, or over a fifth of the words in repeated windows."""
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def language_references(measured: DataFrame, n_common: int, min_documents: int = 10, min_words: int = 1000) -> References:
    """Histograms of character classes and common words per labelled language and script.

    A reference needs ``min_documents`` documents with ``min_words`` words
    together, so that a few mislabelled texts don't make one.

    ``measured`` has columns lang and m, with counts of ``n_common`` words. The
    driver gets one number for each of them, language and script.
    """
    sound = measured.where(~F.col("lang").isin(*NO_LANGUAGE) & ~base_failed(F.col("m")))
    counts = F.posexplode(F.concat("m.char_counts", "m.word_counts", F.array(F.lit(1).cast("long")))).alias("bin", "n")
    table: dict[tuple[str, str], np.ndarray] = {}
    by_bin = sound.select("lang", "m.script", counts).where("n > 0").groupBy("lang", "script", "bin").agg(F.sum("n").alias("n"))
    for row in by_bin.collect():
        table.setdefault((row.lang, row.script), np.zeros(7 + n_common + 2))[row.bin] = row.n
    return {
        key: (counts[:7], counts[7:-1]) for key, counts in sorted(table.items())
        if counts[-1] >= min_documents and counts[7:-1].sum() >= min_words
    }


def jensen_shannon(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Distance (0 to 1) of each row of counts from the reference counts."""
    p = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    q = np.broadcast_to(reference / max(reference.sum(), 1), p.shape)
    mean = (p + q) / 2
    with np.errstate(divide="ignore", invalid="ignore"):
        bits = np.where(p > 0, p * np.log2(p / mean), 0) + np.where(q > 0, q * np.log2(q / mean), 0)
    return np.sqrt(np.clip(bits.sum(axis=1) / 2, 0, 1))


def distances(chars: pd.Series, words: pd.Series, scripts: pd.Series, references: References) -> pd.DataFrame:
    """Distances from the reference of the same script that is nearest in both histograms together, null without one."""
    names = [field.split()[0] for field in DISTANCES.split(", ")]
    found = np.full((len(chars), 2), np.nan)
    for script in scripts.unique():
        near = [counts for (_, of), counts in references.items() if of == script]
        rows = np.flatnonzero(scripts == script)
        if near:
            c, w = np.stack(chars.iloc[rows]).astype(float), np.stack(words.iloc[rows]).astype(float)
            each = np.stack([[jensen_shannon(c, r), jensen_shannon(w, s)] for r, s in near])
            found[rows] = each[each.sum(axis=1).argmin(axis=0), :, np.arange(len(c))]
    return pd.DataFrame(found, columns=names)


def kept(m: Column, char_distance: Column, word_distance: Column, min_words: int = 75) -> Column:
    """The verdict on a text by its measures and distances.

    Texts of ``min_words`` or more are strange if their characters are far from
    the reference, or if both characters and common words are somewhat off.
    Unknown distances are never strange.
    """
    strange = (char_distance > 0.3) | ((char_distance > 0.12) & (word_distance > 0.28))
    return ~base_failed(m) & ((m["n_words"] < min_words) | ~F.coalesce(strange, F.lit(False)))


def drop_low_quality(
    documents: DataFrame, min_words: int = 75, text_col: str = "text", lang_col: str = "lang"
) -> DataFrame:
    """The documents that pass the rules, in their own columns.

    Texts that are null, empty or under 10 words are dropped. A missing
    language keeps a document out of the references only; without any reference
    the basic rules decide alone. Repeated rows share their fate.
    """
    bound_batches(documents.sparkSession)
    labelled = documents.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    word_bin = common_words(labelled)
    references = language_references(labelled.select("lang", measure("text", word_bin).alias("m")), len(word_bin))
    m, unknown = F.col("m"), F.lit(None).cast("double")
    distance = [m["char_distance"], m["word_distance"]] if references else [unknown, unknown]
    rows = documents.select(F.struct("*").alias("row"), measure(text_col, word_bin, references).alias("m"))
    return rows.where(kept(m, *distance, min_words)).select("row.*")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of every document.

    Columns: doc_id, n_words, word_chars (characters in words), n_symbols,
    n_dup_lines (lines equal to an earlier one), n_repeat_words (words in
    repeated 5-word windows), base_failed, kept, char_distance, word_distance.
    """
    bound_batches(spark)
    documents = read_table(spark, tables_dir, "documents")
    word_bin = common_words(documents)
    measured = stored(documents.select("doc_id", "lang", measure("text", word_bin).alias("m")), "text-measures")
    references, m = language_references(measured, len(word_bin)), F.col("m")

    def by_reference(chars: pd.Series, words: pd.Series, scripts: pd.Series) -> pd.DataFrame:
        return distances(chars, words, scripts, references)

    unknown = F.lit(None).cast("struct<char_distance:double,word_distance:double>")
    rows = measured.withColumn("d", pandas_udf(by_reference, DISTANCES)(m["char_counts"], m["word_counts"], m["script"]) if references else unknown)
    numbers = [m[n].alias(n) for n in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    verdict = kept(m, F.col("d.char_distance"), F.col("d.word_distance"))
    return rows.select("doc_id", *numbers, base_failed(m).alias("base_failed"), verdict.alias("kept"), "d.*")
