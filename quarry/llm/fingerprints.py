"""Document fingerprints by consistent weighted sampling.

A text's words are weighted by the bytes that they take up in it. Each of 128
samples picks one word with its weight, by random numbers that depend on the word
only, such that two texts pick the same with a chance equal to their generalised
Jaccard similarity: the weights they share, divided by the larger of both weights
of every word. The share of equal samples estimates it, with a standard error of
at most 0.045.

Fingerprints need no corpus statistics, so those of different corpora compare.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import lru_cache
from itertools import chain
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

SAMPLES = 128
#: Words whose samples a process remembers, half a kB each.
REMEMBERED = 1 << 17
_RANDOM = np.random.default_rng(11)
SALTS = _RANDOM.integers(0, 2**32, SAMPLES, np.uint32)
FACTORS = _RANDOM.integers(0, 2**31, 4, np.uint32) * np.uint32(2) + np.uint32(1)


def gamma_quantiles(bits: int) -> np.ndarray:
    """Values of the gamma distribution of shape 2 at 2 ** ``bits`` evenly spread probabilities."""
    x = np.geomspace(1e-4, 40, 1 << 20)
    return np.interp((np.arange(1 << bits) + 0.5) / (1 << bits), 1 - (1 + x) * np.exp(-x), x)


STEPS = gamma_quantiles(12).astype(np.float32)
LOG_LUCK = np.log(gamma_quantiles(18)).astype(np.float32)


def scrambled(numbers: np.ndarray) -> np.ndarray:
    """Spread the bits of 32-bit numbers."""
    for shift, factor in ((16, FACTORS[0]), (15, FACTORS[1])):
        numbers = (numbers ^ (numbers >> shift)) * factor
    return numbers ^ (numbers >> 16)


def weighted_samples(words: list[tuple[bytes, int]]) -> np.ndarray:
    """For each word with its count a row of numbers, one per sample.

    The smallest number in a sample's column wins. Its last 16 bits stand for the
    word and its weight.
    """
    hashes = scrambled(np.array([crc32(word) for word, _ in words], np.uint32))[:, None]
    log_weight = np.array([math.log(count * len(word)) for word, count in words], np.float32)[:, None]
    bits = scrambled(hashes ^ SALTS)
    step = STEPS.take(bits >> 20, mode="clip")
    shift = (bits & 0xFFFFF).astype(np.float32) * np.float32(2**-20)
    bits = scrambled(bits + FACTORS[2])
    level = np.floor(log_weight / step + shift)
    order = LOG_LUCK.take(bits >> 14, mode="clip") - step * (level - shift + 1)
    name = (bits ^ (level.astype(np.int32).view(np.uint32) * FACTORS[3])) & 0xFFFF
    return ((order + 40) * np.float32(1 << 10)).astype(np.uint32) << 16 | name


class SampledWords:
    """The numbers of words seen lately, so that common words are sampled once."""

    def __init__(self) -> None:
        self.rows: dict[tuple[bytes, int], int] = {}
        self.numbers = np.empty((REMEMBERED, SAMPLES), np.uint32)

    def smallest(self, words: list[tuple[bytes, int]]) -> np.ndarray:
        """The smallest number of each sample over at most ``REMEMBERED`` words."""
        new = [word for word in words if word not in self.rows]
        if len(self.rows) + len(new) > REMEMBERED:
            self.rows.clear()
            new = words
        if new:
            start = len(self.rows)
            self.numbers[start : start + len(new)] = weighted_samples(new)
            self.rows.update(zip(new, range(start, start + len(new))))
        return self.numbers.take([self.rows[word] for word in words], axis=0).min(axis=0)


sampled_words = lru_cache(1)(SampledWords)


def fingerprint_text(text: str | None) -> str:
    """The samples as four hexadecimal digits each; zeros for a text without words."""
    words = list(Counter((text or "").encode().lower().split()).items())
    smallest = np.full(SAMPLES, 0xFFFF0000, np.uint32)
    for start in range(0, len(words), 256):
        smallest = np.minimum(smallest, sampled_words().smallest(words[start : start + 256]))
    return (smallest & 0xFFFF).astype(">u2").tobytes().hex()


def fingerprints(*texts: Column | str) -> Column:
    """An array with the fingerprint of each given text column.

    Words are split at ASCII blanks, and A-Z count as lower case. A null text is
    empty. Texts that several rows or columns of a batch share are read once. Time
    grows with the length of a text, memory with its different words.
    """

    @pandas_udf("array<string>")
    def found(*columns: pd.Series) -> pd.Series:
        known = {text: fingerprint_text(text) for text in dict.fromkeys(chain(*zip(*columns)))}
        return pd.Series([[known[text] for text in row] for row in zip(*columns)])

    return found(*texts)


def likeness(one: Column | str, other: Column | str) -> Column:
    """Share of equal samples of two fingerprint columns, null if either is null."""

    @pandas_udf("double")
    def equal_samples(ones: pd.Series, others: pd.Series) -> pd.Series:
        samples = lambda text: np.frombuffer(bytes.fromhex(text), ">u2")
        return pd.Series([None if a is None or b is None else float((samples(a) == samples(b)).mean()) for a, b in zip(ones, others)], dtype="float64")

    return equal_samples(one, other)
