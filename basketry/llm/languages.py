"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

import functools
import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"


@functools.lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point: itself for a letter or mark, else a space."""
    table = np.full(0x110000, 32, dtype=np.int64)
    for point in range(0x110000):
        if unicodedata.category(chr(point))[0] in "LM":
            table[point] = point
    return table


def top_grams(text: str | None, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The letter n-grams of 1 to 3 places in the lower-cased text with their counts, the
    most frequent first, ties by value. Words are set off by one space each. Marks such as
    accents belong to words, but a text without any letter has no n-grams."""
    points = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    points = _letters()[points]
    space = points == 32
    points = points[~(space & np.append(False, space[:-1]))]
    if len(points) < 2:
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    pairs = points[:-1] << 21 | points[1:]
    grams = np.concatenate([points[points != 32], pairs, pairs[:-1] << 21 | points[2:]])
    grams, counts = np.unique(grams, return_counts=True)
    if not any(chr(point).isalpha() for point in grams[:np.searchsorted(grams, 1 << 21)].tolist()):
        return grams[:0], counts[:0]
    order = np.lexsort((grams, -counts))[:most]
    return grams[order], counts[order]


def learn_profiles(labelled: DataFrame, size: int = 400, per_language: int = 2000) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language in ``lang``, by rank.

    Counts come from about ``per_language`` whole documents of each language, drawn
    by a hash of ``doc_id``; rows without language or text are left out.
    """
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    rows = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not rows:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in rows.items() for x in (lang, min(1.0, per_language / n))))
    drawn = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < 1_000_000 * share[F.col("lang")])

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for lang, texts in frame.groupby("lang")["text"]:
                grams, counts = top_grams("\n".join(texts))
                yield pd.DataFrame({"lang": lang, "gram": grams, "n": counts})

    counts = drawn.mapInPandas(count, "lang string, gram long, n long").groupBy("lang", "gram") \
        .agg(F.sum("n").alias("n")).toPandas()  # n-grams of the bounded sample
    counts = counts.sort_values(["lang", "n", "gram"], ascending=[True, False, True])
    return {lang: part["gram"].to_numpy()[:size] for lang, part in counts.groupby("lang")}


def detect_language(documents: DataFrame, profiles: dict[str, np.ndarray], size: int = 400) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of every document, from its whole text.

    The distance to a language adds up how far each of the document's ``size``
    most frequent n-grams is out of its place in the profile (``size`` if it
    isn't there); the least distance wins, ties by name. The score is 1 at no
    distance and 0 if nothing is shared. A text that is null or has no letters,
    and any text if nothing was learned, is ``und`` with score 0.
    """
    names = sorted(profiles)
    known = [(np.sort(profiles[n]), np.argsort(profiles[n])) for n in names]

    def place(text: str | None) -> tuple[str, float]:
        grams, _ = top_grams(text, size)
        if not len(grams) or not names:
            return UNKNOWN, 0.0
        ranks, distances = np.arange(len(grams)), []
        for values, places in known:
            at = np.minimum(np.searchsorted(values, grams), len(values) - 1)
            gap = np.minimum(np.abs(places[at] - ranks), size)
            distances.append(np.where(values[at] == grams, gap, size).sum())
        best = int(np.argmin(distances))
        return names[best], 1 - distances[best] / (size * len(grams))

    def detect(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = [place(text) for text in frame["text"]]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": [x for x, _ in found],
                                "score": [y for _, y in found]})

    return documents.select("doc_id", "text").mapInPandas(detect, "doc_id long, lang_pred string, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """A third of the documents, by a checksum of the id, that profiles never learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def document_languages(documents: DataFrame) -> DataFrame:
    """The predicted language of every document, learned from two thirds of them."""
    found = detect_language(documents, learn_profiles(documents.where(~held_out())))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
