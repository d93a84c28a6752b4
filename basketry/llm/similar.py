"""Documents whose sets of word n-grams overlap: a Jaccard similarity join."""

from __future__ import annotations

import functools
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.blocks import Links, link_in_blocks, link_report
from basketry.llm.components import connected_components
from basketry.session import checkpoint_root

#: Bytes of words: ASCII letters (lower-cased) and digits, and all of other characters.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
_BASE = 0x9E3779B97F4A7C15


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.lru_cache(maxsize=4)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, modulo 2**64."""
    return tuple(np.append(np.uint64(1), np.cumprod(np.full(length - 1, x, dtype=np.uint64)))
                 for x in (_BASE, pow(_BASE, -1, 1 << 64)))


def word_grams(text: str | None, n: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's runs of ``n`` words; a shorter text is
    one run, a text without words none. Case of A-Z and punctuation don't count."""
    raw = np.frombuffer((text or "").encode("utf-8", "surrogatepass").translate(_LOWER) + b" ", dtype=np.uint8)
    inside = np.append(False, raw != 32)
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    # A word's hash is a polynomial in its bytes: a difference of running sums, moved to the text's start.
    powers, inverse = _powers(max(1 << 16, 1 << len(raw).bit_length()))
    sums = np.append(np.uint64(0), np.cumsum(raw * powers[:len(raw)]))
    words = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    n = min(n, len(words))
    grams = np.zeros(len(words) - n + 1, dtype=np.uint64)
    for i in range(n):
        grams = _mixed(grams * np.uint64(3) + words[i:len(words) - n + 1 + i])
    return np.unique(grams)


def choose_bands(similarity: float, recall: float, most_hashes: int = 128) -> tuple[int, int]:
    """(bands, rows): the most selective banding of at most ``most_hashes`` MinHash values
    that makes a pair at ``similarity`` a candidate with probability ``recall``."""
    for rows in range(16, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows <= most_hashes:
            return bands, rows
    raise ValueError("no banding of so few hashes reaches this recall")


def shared_grams(one: list[np.ndarray], two: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many n-grams each set of ``one`` has in common with each set of ``two``."""
    grams_1, grams_2 = np.concatenate(one), np.concatenate(two)
    common = np.intersect1d(grams_1, grams_2)
    found = np.zeros((len(one), len(two)), dtype=np.float32)
    places = []
    for sets, grams in ((one, grams_1), (two, grams_2)):
        row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(common, grams), max(0, len(common) - 1))
        hit = common[at] == grams if len(common) else np.zeros(len(grams), dtype=bool)
        order = np.argsort(at[hit], kind="stable")
        places.append((row[hit][order], at[hit][order]))
    for start in range(0, len(common), columns):
        tables = []
        for sets, (row, at) in zip((one, two), places):
            low, high = np.searchsorted(at, [start, start + columns])
            table = np.zeros((len(sets), min(columns, len(common) - start)), dtype=np.float32)
            table[row[low:high], at[low:high] - start] = 1
            tables.append(table)
        found += tables[0] @ tables[1].T
    return found


def similar_documents(documents: DataFrame, similarity: float = 0.8, words: int = 5,
                      recall: float = 0.995, seed: int = 5) -> DataFrame:
    """Link documents whose ``words``-gram sets have a Jaccard index of ``similarity`` or more.

    One row per document: ``doc_id``, ``n_links`` (other documents linked with
    it), ``component_id`` (the smallest ``doc_id`` reachable by links) and ``kept``
    (it is that one). A text without words links with nothing.

    Rows that repeat a ``doc_id`` are copies if their sets are equal, else separate
    classes that share links.

    Documents with equal sets are one class. MinHash bands, shuffled on their
    hashes, tie each class to the smallest of its band; the groups that result
    hold all candidates, and their full n-gram sets are compared exactly, in
    blocks, so that no large group is expanded into pairs.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    bands, rows = choose_bands(similarity, recall)
    rng = np.random.default_rng(seed)
    factors = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, bands * rows, dtype=np.uint32)

    def digest(grams: np.ndarray) -> bytes:
        return hashlib.blake2b(grams.tobytes(), digest_size=16).digest()

    def sign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            out = []
            for key, text in zip(frame["doc_id"], frame["text"]):
                grams = word_grams(text, words)
                if not len(grams):
                    out.append((key, None, 0, None))
                    continue
                short = (grams >> np.uint64(32)).astype(np.uint32)
                least = np.full(bands * rows, np.uint32(0xFFFFFFFF))
                for at in range(0, len(short), 2048):
                    hashed = short[at:at + 2048, None] * factors + shifts
                    least = np.minimum(least, hashed.min(axis=0))
                signed = np.zeros(bands, dtype=np.uint64)
                for value in least.reshape(bands, rows).T.astype(np.uint64):
                    signed = _mixed(signed * np.uint64(3) + value)
                out.append((key, digest(grams), len(grams), signed.view(np.int64)))
            yield pd.DataFrame(out, columns=["doc_id", "set_id", "n_grams", "bands"])

    signed = documents.select("doc_id", "text").mapInPandas(
        sign, "doc_id long, set_id binary, n_grams long, bands array<long>").checkpoint()
    classes = signed.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("rep"), F.count("*").alias("copies"), F.first("n_grams").alias("n_grams"),
        F.first("bands").alias("bands")).checkpoint()

    banded = classes.select("rep", F.posexplode("bands").alias("band", "hash"))
    hubs = banded.groupBy("band", "hash").agg(F.min("rep").alias("hub"), F.count("*").alias("n")).where("n > 1")
    groups = connected_components(banded.join(hubs, ["band", "hash"]).select(
        F.col("rep").alias("a"), F.col("hub").alias("b")))
    members = groups.select(F.col("node").alias("rep"), F.col("component").alias("group")) \
        .join(classes.select("rep", "set_id", "copies", "n_grams"), "rep")

    def gather(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            grams = [word_grams(text, words) for text in frame.pop("text")]
            frame["grams"] = [x.tobytes() for x in grams]
            yield frame[[digest(x) == key for x, key in zip(grams, frame["set_id"])]]

    def compare(one: pd.DataFrame, two: pd.DataFrame) -> Links:
        sets = [[np.frombuffer(x, dtype=np.uint64) for x in frame["grams"]] for frame in (one, two)]
        common = shared_grams(*sets)
        union = np.add.outer(one["n_grams"].to_numpy(), two["n_grams"].to_numpy()) - common
        return np.nonzero(common >= similarity * union - 1e-6)

    texts = documents.select(F.col("doc_id").alias("rep"), "text")
    sets = members.join(texts, "rep").select("rep", "set_id", "group", "copies", "n_grams", "text").mapInPandas(
        gather, "rep long, set_id binary, group long, copies long, n_grams long, grams binary")
    linked = link_in_blocks(sets, ["group"], "n_grams", compare, once=["rep", "set_id"])
    return link_report(signed, classes, linked, ["set_id"], "doc_id")


def without_near_copies(documents: DataFrame) -> DataFrame:
    """The documents less those that are linked, directly or not, with an earlier one."""
    gone = similar_documents(documents).where("not kept").select(F.col("doc_id").alias("_gone"))
    return documents.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
