"""Score texts with an n-gram language model: interpolated modified Kneser-Ney smoothing.

The model lies in shared storage as one hash table for each length of n-gram. Tasks
that score texts map the tables into memory, so a model may be larger than that.

A token is a run of characters other than ASCII white space, with A-Z in lower case, or the
end of a text. ``order`` - 1 begin marks stand before the first token as context only.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import HashTable, mixed, shard_bits, shards_of, write_shard
from basketry.session import checkpoint_path

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Words hold no spaces, so these marks meet none.
BEGIN, END = b" begin", b" end"
#: What is known of an n-gram: how often it counts (above the model's order: after how many different
#: words it comes), how often it occurs, and as a context: the counts that follow it, and how many are 1, 2 and more.
_COUNT, _SEEN, _TOTAL, _ONCE, _TWICE, _MORE = range(6)
_COLUMNS = ("count", "seen", "total", "once", "twice", "more")


@dataclass(frozen=True)
class Model:
    """Where a model's tables lie, and its totals: for each length of n-gram the discounts
    of counts 1, 2 and more; the training ``tokens`` and distinct ``words``; and the distinct
    bigrams (``types``) that the lowest level shares out among words, with what it keeps back."""
    folder: str
    order: int
    bits: int
    discounts: dict[int, tuple[float, float, float]]
    tokens: int
    words: int
    types: int
    kept_back: float


class WordHashes:
    """Turns texts into arrays of word numbers, and keeps the hash of every word met."""

    def __init__(self, most: int = 300_000):
        self.most = most
        self.cleared = 0
        self.clear()

    def clear(self) -> None:
        self.cleared += 1
        self.known: dict[bytes, int] = {}
        self.hashes = np.zeros(0, dtype=np.uint64)

    def number(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens of the texts in turn as positions in ``hashes``, and each text's token count."""
        if len(self.known) > self.most:
            self.clear()
        split = [(text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split() for text in texts]
        new = list(set().union({BEGIN, END}, *split).difference(self.known))
        self.known.update(zip(new, range(len(self.known), len(self.known) + len(new))))
        self.hashes = np.append(self.hashes, np.fromiter(map(xxhash.xxh64_intdigest, new), dtype=np.uint64, count=len(new)))
        sizes = np.fromiter((len(words) + 1 for words in split), dtype=np.int64, count=len(split))
        end = self.known[END]
        numbers = np.fromiter((i for words in split for i in (*map(self.known.__getitem__, words), end)),
                              dtype=np.int64, count=int(sizes.sum()))
        return numbers, sizes


def _grams(hashes: np.ndarray, sizes: np.ndarray, order: int, begin: np.uint64) -> np.ndarray:
    """One row for each token: the ``order`` - 1 tokens before it in its text, and itself."""
    starts = np.repeat(np.cumsum(sizes) - sizes, sizes)
    place = np.arange(len(hashes))
    return np.stack([np.where(place - back >= starts, hashes[np.maximum(place - back, 0)], begin)
                     for back in range(order - 1, -1, -1)], axis=1) if len(hashes) else np.zeros((0, order), dtype=np.uint64)


def _key(grams: np.ndarray) -> np.ndarray:
    key = np.zeros(len(grams), dtype=np.uint64)
    for column in grams.T:
        key = mixed(key * np.uint64(3) + column)
    return key


def _summed(grams: np.ndarray, stats: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams in order of their keys, with the sums of their ``stats``, or else their number."""
    key = _key(grams)
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.append(True, key[1:] != key[:-1])[:len(key)])
    if stats is None:
        summed = np.diff(first, append=len(key))[:, None]
    else:
        summed = np.add.reduceat(stats[order], first, axis=0) if len(key) else stats
    return key[first], grams[order[first]], summed


def _narrow(values: np.ndarray) -> np.ndarray:
    """Numbers from 0 on in as few bytes as the greatest needs."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def _blocks(grams: np.ndarray, stats: np.ndarray | None, bits: int) -> pd.DataFrame:
    """Distinct n-grams as one row for each shard: its distinct words, each n-gram as positions
    in them, and the ``stats``, column by column."""
    key, grams, stats = _summed(grams, stats)
    shards = shards_of(key, bits)
    edges = np.flatnonzero(np.diff(shards, prepend=-1, append=-1)).tolist()
    rows = []
    for a, b in zip(edges, edges[1:]):
        words, places = np.unique(grams[a:b], return_inverse=True)
        rows.append((int(shards[a]), words.tobytes(), _narrow(places).tobytes(), stats[a:b].T.tobytes(), None))
    return pd.DataFrame(rows, columns=["shard", "words", "grams", "stats", "tally"])


def _unblocked(frame: pd.DataFrame, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of ``length`` words and the stats of all rows of ``_blocks``, which are taken out of ``frame``."""
    words = [np.frombuffer(raw, dtype=np.uint64) for raw in frame.pop("words")]
    places = [np.frombuffer(raw, dtype=np.min_scalar_type(len(own) - 1)) for raw, own in zip(frame.pop("grams"), words)]
    numbers = frame.pop("stats")
    ends = np.cumsum([len(some) // length for some in places]).tolist()
    grams = np.empty((ends[-1], length), dtype=np.uint64)
    stats = np.empty((ends[-1], len(numbers.iloc[0]) // 8 // ends[0]), dtype=np.int64)
    for begin, end, own, some, raw in zip([0, *ends], ends, words, places, numbers):
        grams[begin:end] = own[some].reshape(-1, length)
        stats[begin:end] = np.frombuffer(raw, dtype=np.int64).reshape(-1, end - begin).T
    return grams, stats


def _discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, float, float]:
    """What is taken from counts of 1, 2 and more, estimated from how many n-grams have the counts 1 to 4."""
    if min(n1, n2, n3, n4) > 0:
        share = n1 / (n1 + 2 * n2)
        found = tuple(i - (i + 1) * share * b / a for i, a, b in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
        if all(0 < discount < i for i, discount in enumerate(found, 1)):
            return found
    return 0.5, 1.0, 1.5


def train_model(documents: DataFrame, folder: str, order: int = 2, shard_size: int = 1 << 25) -> Model:
    """Count all runs of ``order`` (2 or more) tokens in the documents' texts and write the model to ``folder``, a new one in
    shared storage. Null texts are empty. None are left out or cut off.

    N-grams are summed within each task and once more in shards by their hash, so a frequent
    one is a row of each task at most. What a shard knows of shorter n-grams (those that end
    or begin its own) goes on to the next level as sums. ``shard_size`` is in characters of text.
    """
    texts = documents.select("text")
    bits = shard_bits(texts.agg(F.sum(F.length("text"))).first()[0] or 0, shard_size)
    schema = "shard long, words binary, grams binary, stats binary, tally array<long>"

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordHashes()
        held: list[np.ndarray] = []
        for frame in frames:
            for at in range(0, len(frame), 500):
                numbers, sizes = words.number(frame["text"].iloc[at:at + 500].tolist())
                held.append(_grams(words.hashes[numbers], sizes, order, words.hashes[words.known[BEGIN]]))
                if sum(map(len, held)) > 2_000_000:
                    yield counted(held)
        if held:
            yield counted(held)

    def counted(held: list[np.ndarray]) -> pd.DataFrame:
        grams = np.concatenate(held)
        held.clear()
        pa.default_memory_pool().release_unused()
        return _blocks(grams, None, bits)

    def merged(length: int):
        def merge(frame: pd.DataFrame) -> pd.DataFrame:
            if frame["shard"].iloc[0] < 0:  # tallies of longer n-grams
                return frame
            key, grams, stats = _summed(*_unblocked(frame, length))
            pa.default_memory_pool().release_unused()
            write_shard(f"{folder}/{length}", int(frame["shard"].iloc[0]), key,
                        **{name: _narrow(values) for name, values in zip(_COLUMNS, stats.T)})
            counts, seen = stats[:, _COUNT], stats[:, min(_SEEN, stats.shape[1] - 1)]
            tally = [length, *(int((counts == i).sum()) for i in (1, 2, 3, 4)), int((counts > 0).sum()), int(counts.sum()),
                     int(seen.sum())]
            out = [pd.DataFrame({"shard": [-1], "words": [None], "grams": [None], "stats": [None], "tally": [tally]})]
            del key
            if length > 1:
                if not (real := counts > 0).all():  # contexts alone
                    grams, counts, seen = grams[real], counts[real], seen[real]
                ending = _summed(grams[:, 1:], np.stack([np.ones_like(seen), seen], axis=1))
                before = _summed(grams[:, :-1], np.stack([counts, counts == 1, counts == 2, counts > 2], axis=1))
                wide = [np.pad(ending[2], ((0, 0), (0, 4))), np.pad(before[2], ((0, 0), (2, 0)))]
                out.append(_blocks(np.concatenate([ending[1], before[1]]), np.concatenate(wide), bits))
            return pd.concat(out)
        return merge

    level = texts.mapInPandas(count, schema)
    for length in range(order, 0, -1):
        level = level.repartition(1 << bits, "shard").groupBy("shard").applyInPandas(merged(length), schema)
    sums = level.groupBy(F.col("tally")[0].alias("length")).agg(*(F.sum(F.col("tally")[i]).alias(f"n{i}") for i in range(1, 8)))
    tallies = {row["length"]: row[1:] for row in sums.collect()}  # a row for each length
    discounts = {length: _discounts(*tally[:4]) for length, tally in tallies.items()}
    n1, n2, _, _, words, types, tokens = tallies.get(1, [0] * 7)
    kept_back = sum(n * d for n, d in zip((n1, n2, words - n1 - n2), discounts.get(1, (0, 0, 0))))
    return Model(folder, order, bits, discounts, tokens, words, types, kept_back)


class Scorer:
    """Probabilities from a model's mapped tables."""

    def __init__(self, model: Model):
        self.model = model
        self.tables = [HashTable(f"{model.folder}/{length}", model.bits, _COLUMNS if length < model.order else ("count",))
                       for length in range(1, model.order + 1)]
        self.words = WordHashes()
        self.known = np.zeros((0, len(_COLUMNS)))
        self.cleared = 0

    def _stats(self, length: int, grams: np.ndarray) -> np.ndarray:
        table = self.tables[length - 1]
        out = np.zeros((len(grams), len(table.columns)))
        for arrays, which, at in table.find(_key(grams)):
            for column, name in enumerate(table.columns):
                out[which, column] = arrays[name][at]
        return out

    def _less(self, length: int, counts: np.ndarray) -> np.ndarray:
        """Counts less their discounts."""
        taken = np.array([0, *self.model.discounts.get(length, (0, 0, 0))])
        return counts - taken[np.minimum(counts, 3).astype(np.int64)]

    def score(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all tokens of the texts in turn: how often training saw them, and their log10
        probability; and each text's number of tokens."""
        model = self.model
        numbers, sizes = self.words.number(texts)
        if self.cleared != self.words.cleared:
            self.known, self.cleared = self.known[:0], self.words.cleared
        if len(self.known) < len(self.words.hashes):
            new = self.words.hashes[len(self.known):]
            self.known = np.concatenate([self.known, self._stats(1, new[:, None])])
        hashes, begin = self.words.hashes[numbers], self.words.known[BEGIN]
        grams = _grams(hashes, sizes, model.order, self.words.hashes[begin])
        own = self.known[numbers]
        chance = np.full(len(numbers), 1 / (model.words + 1))
        if model.types:
            chance = (self._less(1, own[:, _COUNT]) + model.kept_back * chance) / model.types
        for length in range(2, model.order + 1):
            if length == 2:
                before = self.known[_grams(numbers, sizes, 2, begin)[:, 0]]
            else:
                before = self._stats(length - 1, grams[:, -length:-1])
            total = before[:, _TOTAL]
            counts = self._stats(length, grams[:, -length:])[:, _COUNT]
            back = before[:, [_ONCE, _TWICE, _MORE]] @ np.array(model.discounts.get(length, (0, 0, 0)))
            chance = np.where(total > 0, (self._less(length, counts) + back * chance) / np.maximum(total, 1), chance)
        return own[:, _SEEN], np.log10(chance), sizes


def score_texts(documents: DataFrame, model: Model) -> DataFrame:
    """``n_tokens``, ``n_known`` (tokens that training saw), ``base_score``, ``score`` and ``perplexity``
    of every text, beside its ``doc_id`` and the other columns before ``text``.

    ``score`` is the log10 probability of the whole text, ``base_score`` that of its tokens one by
    one by their frequency in training with 0.1 added. A null or empty text is its end alone.
    """
    others = [c for c in documents.columns if c != "text"]

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        scorer = Scorer(model)
        for frame in frames:
            for at in range(0, len(frame), 500):
                part = frame.iloc[at:at + 500]
                seen, logs, sizes = scorer.score(part["text"].tolist())
                starts = np.cumsum(sizes) - sizes
                base = np.log10((seen + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
                total = np.add.reduceat(logs, starts)
                yield part[others].assign(n_tokens=sizes, n_known=np.add.reduceat((seen > 0).astype(np.int64), starts),
                                          base_score=np.add.reduceat(base, starts), score=total, perplexity=10 ** (-total / sizes))

    kinds = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in documents.schema if field.name != "text")
    return documents.select(*others, "text").mapInPandas(
        score, f"{kinds}, n_tokens long, n_known long, base_score double, score double, perplexity double")


def document_scores(documents: DataFrame, order: int = 2) -> DataFrame:
    """Train on nine tenths of the documents, chosen by ``doc_id``, and score all.

    One row per document: ``doc_id``, ``held_out``, ``train_tokens`` and the columns of
    ``score_texts``. Repeated rows count and are scored each; rows without ``doc_id`` are trained on.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    rows = documents.select("doc_id", held_out.alias("held_out"), "text")
    model = train_model(rows.where("not held_out"), checkpoint_path(documents.sparkSession, f"ngrams-{uuid.uuid4().hex}"), order)
    return score_texts(rows, model).withColumn("train_tokens", F.lit(model.tokens).cast("long"))
