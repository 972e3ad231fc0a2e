"""Best-fit packing of tokenised documents by exact-complement hashing.

Documents are cut into pieces of at most ``capacity`` tokens. How the pieces
are combined depends on their lengths only, so the driver plans with one count
per length: a table of at most ``capacity`` rows whatever the corpus. For the
longest pieces first, it looks up one, two or three available lengths that fill
the gap exactly and uses the combination as often as the counts allow. What
finds no exact partner is packed best-fit. Spark then numbers the pieces of
each length and looks up their places.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

from quarry.llm.tables import bound_batches, stored
from quarry.session import read_table

#: Texts of these characters fall into the tokenizer's own units by ``UNIT``: ASCII and Latin letters.
SIMPLE = re.compile(r"[\t\n\r -~¡-ɏ]*")
UNIT = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W_]+|(?:_|[^\w\s])+")


#: How the vocabulary writes bytes: printable Latin-1 characters as themselves, the rest from code point 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_SIGNS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


class TokenCache(dict):
    """Token ids, as little-endian 32-bit integers, of the parts of texts seen so far.

    The tokenizer never joins text across blanks, so the ids of a text are those
    of its words in a row, and words recur. Words that are new are looked up by
    unit (a run of letters or of signs), as these recur even more. A unit needs
    none of the tokenizer's steps but its last, which takes a third of the time.
    """

    def __init__(self, tokenizer: Tokenizer, max_entries: int = 100_000):
        self.tokenizer, self.max_entries, self.units = tokenizer, max_entries, {}

    def encode(self, part: str) -> bytes:
        return np.array(self.tokenizer.encode(part, add_special_tokens=False).ids, "<u4").tobytes()

    def unit(self, unit: str) -> bytes:
        if unit not in self.units:
            if len(self.units) >= 3 * self.max_entries:
                self.units.clear()
            if unit.isalpha() or not any(map(str.isalnum, unit)):
                tokens = self.tokenizer.model.tokenize(unit.encode().decode("latin-1").translate(BYTE_SIGNS))
                self.units[unit] = b"".join(token.id.to_bytes(4, "little") for token in tokens)
            else:
                self.units[unit] = self.encode(unit)
        return self.units[unit]

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.max_entries:
            self.clear()
        text = word.decode()
        simple = SIMPLE.fullmatch(text) and "<|" not in text
        self[word] = ids = b"".join(map(self.unit, UNIT.findall(text.lower()))) if simple else self.encode(text)
        return ids

    def text_ids(self, text: str | None) -> bytes:
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


@lru_cache(maxsize=2)
def _tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_str(vocabulary)


def token_pieces(vocabulary: str, capacity: int, end_id: int, with_ids: bool):
    """A column function: the pieces of a text as structs (piece, start, length, ids_crc32, ids)."""

    @pandas_udf("array<struct<piece:int,start:long,length:long,ids_crc32:long,ids:binary>>")
    def pieces(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        # a cache for each task, so that idle Python processes hold no memory
        cache, end, step = TokenCache(_tokenizer(vocabulary)), np.array([end_id], "<u4").tobytes(), 4 * capacity
        for batch in texts:
            found = []
            for text in batch:
                ids = cache.text_ids(text) + end
                cut = [ids[at : at + step] for at in range(0, len(ids), step)]
                found.append([(i, i * capacity, len(c) // 4, zlib.crc32(c), c if with_ids else None) for i, c in enumerate(cut)])
            yield pd.Series(found)

    return pieces


def _exact_filling(available: np.ndarray, longest: int, sums: np.ndarray) -> tuple[int, ...] | None:
    """Up to three available lengths that fill the sequence begun with ``longest``."""
    gap = len(available) - 1 - longest
    left = available.copy()
    left[longest] -= 1

    def pair(total: int) -> tuple[int, int] | None:
        a = np.arange(1, total // 2 + 1)
        both = np.minimum(left[a], left[total - a])
        if total % 2 == 0 and total:
            both[-1] = left[total // 2] // 2
        return (int(a[both.argmax()]), int(total - a[both.argmax()])) if len(a) and both.max() > 0 else None

    if left[gap] > 0:
        return (gap,)
    if found := pair(gap):
        return found
    thirds = np.flatnonzero((left[: gap + 1] > 0) & sums[gap::-1])
    for third in thirds[np.argsort(-left[thirds], kind="stable")]:
        left[third] -= 1
        found = pair(gap - third)
        left[third] += 1
        if found:
            return (int(third), *found)
        sums[gap - third] = False  # counts only fall, so the sum stays out of reach
    return None


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Combinations of lengths that fill sequences, each with how often it is used."""
    available = np.zeros(capacity + 1, np.int64)
    for length, n in counts.items():
        available[length] = n
    present = np.flatnonzero(available)
    sums = np.zeros(capacity + 1, bool)  # sums of two available lengths
    for length in present:
        sums[(s := length + present)[s <= capacity]] = True
    plan, rest = [], {}
    for longest in map(int, present[::-1]):
        while available[longest]:
            filling = () if longest == capacity else _exact_filling(available, longest, sums)
            if filling is None:
                rest[longest], available[longest] = int(available[longest]), 0
                break
            uses = Counter((longest, *filling))
            times = min(int(available[x]) // n for x, n in uses.items())
            plan.append(((longest, *filling), times))
            for x, n in uses.items():
                available[x] -= times * n
    return plan + _best_fit(rest, capacity)


def _best_fit(rest: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Best-fit decreasing, with equal sequences handled together."""
    by_gap: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    open_gaps = np.zeros(capacity + 1, bool)

    def put(lengths: tuple[int, ...], times: int) -> None:
        gap = capacity - sum(lengths)
        by_gap[gap].append((lengths, times))
        open_gaps[gap] = True

    for length in sorted(rest, reverse=True):
        n = rest[length]
        while n:
            gap = length + int(open_gaps[length:].argmax())
            if not open_gaps[gap]:
                each = min(n, capacity // length)
                put((length,) * each, n // each)
                n %= each
                continue
            lengths, times = by_gap[gap].pop()
            open_gaps[gap] = bool(by_gap[gap])
            used = min(n, times)
            if times > used:
                put(lengths, times - used)
            put((*lengths, length), used)
            n -= used
    return [group for groups in by_gap.values() for group in groups]


def places(plan: list[tuple[tuple[int, ...], int]]):
    """A column function: (sequence_id, offset) of the piece with a given length and rank."""
    ranks: dict[int, int] = defaultdict(int)
    rows, first = [], 0
    for lengths, times in plan:
        offset = 0
        for length in lengths:
            rows.append((length, ranks[length], first, offset))
            ranks[length] += times
            offset += length
        first += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 44) + table[:, 1]

    @pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy(np.int64) << 44) + rank.to_numpy(np.int64), side="right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + rank.to_numpy(np.int64) - table[at, 1], "offset": table[at, 3]})

    return place


def ranked_by_length(pieces: DataFrame, buckets: int = 512) -> DataFrame:
    """Number the pieces of each length from 0, in column ``rank``.

    Pieces are numbered within hash buckets, and each bucket starts where the
    smaller ones end, so a length that many pieces share is split over tasks.
    """
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "piece", "ids_crc32"), F.lit(buckets)))
    earlier = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("length", "bucket").count().select(
        "length", "bucket", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start_rank")
    )
    inside = Window.partitionBy("length", "bucket").orderBy("id", "piece", "ids_crc32")
    return (
        dealt.withColumn("inner_rank", F.row_number().over(inside) - 1)
        .join(starts, ["length", "bucket"])
        .select(*pieces.columns, (F.col("start_rank") + F.col("inner_rank")).alias("rank"))
    )


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 4096,
    end_id: int = 1,
    with_ids: bool = False,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Cut the documents into pieces and give each a place in a packed sequence.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names; it is read by the driver and sent
    along. A document's ids end with ``end_id``; a null or empty text has that
    id alone. Returns id, piece, start, length, ids_crc32, sequence_id, offset
    and, if asked for, the piece's ids as little-endian 32-bit integers. Repeated
    rows are packed as often as they come; other columns are left out.
    """
    bound_batches(documents.sparkSession)
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        cut = token_pieces(file.read(), capacity, end_id, with_ids)
    pieces = documents.select(F.col(id_col).alias("id"), F.explode(cut(text_col)).alias("p")).select("id", "p.*")
    pieces = stored(pieces if with_ids else pieces.drop("ids"), "token-pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    place = places(plan_sequences(counts, capacity))
    return ranked_by_length(pieces).withColumn("at", place("length", "rank")).select(*pieces.columns, "at.*")


def sequence_ids(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: sequence_id and ids, of pieces packed ``with_ids``."""
    inside = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(inside.alias("parts")).select(
        "sequence_id", F.aggregate("parts", F.lit(b""), lambda ids, part: F.concat(ids, part["ids"])).alias("ids")
    )


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of at most 4096 tokens.

    Columns: doc_id, piece, start, length, ids_crc32, sequence_id, offset.
    """
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pack_documents(documents, tokenizer_file).withColumnRenamed("id", "doc_id")
