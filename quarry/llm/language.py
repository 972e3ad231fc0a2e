"""Language identification with error-correcting output codes.

Every language has a codeword of bits. For each bit a binary classifier on
character trigrams tells the languages with a 1 from those with a 0; it is a
naive Bayes ratio, learned from trigram counts of all labelled documents. A
text gets the language whose codeword fits the classifiers' margins at the
smallest loss, where bits that are easier to tell weigh more, so some wrong
bits are corrected. A small lead over the next language marks the text as
ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from quarry.llm.tables import bound_batches
from quarry.session import read_table

#: Trigrams are hashed to this many features.
FEATURES = 1 << 13
#: ASCII capitals become small letters, all other ASCII characters but letters become spaces.
LETTERS = bytes(b if b >= 128 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))
#: Margins are averaged over a text's trigrams and scaled as if it had this many.
TYPICAL_TRIGRAMS = 50


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the hashed byte trigrams of the lower-cased text."""
    b = np.frombuffer(text.lower().encode().translate(LETTERS), np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(FEATURES)
    mixed = (b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(19)
    spaces = (b[:-2] == 32) & (b[1:-1] == 32)  # runs of signs and digits say nothing
    return np.bincount(mixed[~spaces], minlength=FEATURES)


def _partition_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            totals[lang] = totals.get(lang, 0) + trigram_counts(text)
    for lang, counts in totals.items():
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"lang": lang, "feature": used, "n": counts[used].astype(np.int64)})


@dataclass
class LanguageModel:
    """Languages, their codewords (-1 or 1 per bit), and each bit's trigram weights and importance."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    importance: np.ndarray


def codewords(n_languages: int, max_bits: int = 31, seed: int = 5) -> np.ndarray:
    """A codeword per language: distinct two-way splits of the languages, at most ``max_bits``."""
    rng = np.random.default_rng(seed)
    splits: dict[bytes, np.ndarray] = {}
    wanted = min(max_bits, 2 ** min(n_languages - 1, 30) - 1)
    while len(splits) < wanted:
        split = rng.choice([-1, 1], n_languages)
        split *= split[0]
        if split.min() < 0:
            splits[split.tobytes()] = split
    return np.array(list(splits.values())).reshape(-1, n_languages).T


def learn_languages(labelled: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Fit the model on all rows (text, lang); null texts and languages are left out.

    Spark sums the trigram counts; the driver gets one row of ``FEATURES``
    numbers per language.
    """
    bound_batches(labelled.sparkSession)
    usable = labelled.where(F.col("text").isNotNull() & F.col("lang").isNotNull()).select("lang", "text")
    sums = usable.mapInPandas(_partition_counts, "lang string, feature int, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n"))
    table = sums.toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((len(languages), FEATURES))
    counts[[languages.index(x) for x in table["lang"]], table["feature"]] = table["n"]
    share = counts + smoothing
    share /= share.sum(axis=1, keepdims=True)
    code = codewords(len(languages)) if languages else np.zeros((0, 0))
    ones, zeros = (code > 0).astype(float), (code < 0).astype(float)
    p, q = ones.T @ share / np.maximum(ones.sum(axis=0), 1)[:, None], zeros.T @ share / np.maximum(zeros.sum(axis=0), 1)[:, None]
    weights = np.log(np.maximum(p, 1e-12)) - np.log(np.maximum(q, 1e-12))
    apart = ((p - q) * weights).sum(axis=1)
    return LanguageModel(languages, code, weights.T, apart / max(apart.sum(), 1e-12))


def predictor(model: LanguageModel, min_lead: float = 0.2):
    """A column function: (lang_pred, score, ambiguous) of a text."""

    @pandas_udf("lang_pred string, score double, ambiguous boolean")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            rows = []
            for text in batch:
                if not model.languages or text is None or not any(map(str.isalpha, text)):
                    rows.append(("und", 0.0, True))
                    continue
                counts = trigram_counts(text)
                margins = TYPICAL_TRIGRAMS * (counts @ model.weights) / max(counts.sum(), 1)
                loss = np.logaddexp(0, -model.code * margins) @ model.importance
                fit = np.exp(loss.min() - loss)
                best, share = int(loss.argmin()), fit / fit.sum()
                lead = share[best] - np.delete(share, best).max(initial=0.0)
                rows.append((model.languages[best], float(share[best]), bool(lead < min_lead)))
            yield pd.DataFrame(rows, columns=["lang_pred", "score", "ambiguous"])

    return predict


def identify_languages(documents: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add a struct ``language`` (lang_pred, score, ambiguous), read from the text alone.

    A text that is null or has no letter gets ``und`` and score 0. All columns
    pass through; one named ``language`` is replaced.
    """
    bound_batches(documents.sparkSession)
    return documents.withColumn("language", predictor(model)(text_col))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, a quarter of which is held out of learning.

    Columns: doc_id, held_out, lang_pred, score, ambiguous.
    """
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))
    model = learn_languages(documents.where(~held_out))
    return identify_languages(documents.select("doc_id", "text"), model).select("doc_id", held_out.alias("held_out"), "language.*")
