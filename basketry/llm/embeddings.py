"""Near-duplicate embeddings by an inverted multi-index."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.blocks import Links, link_in_blocks, link_report
from basketry.session import checkpoint_root


def learn_codebook(vectors: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 12) -> np.ndarray:
    """``size`` centres of ``vectors`` by Lloyd's k-means from a random start."""
    centres = vectors[rng.choice(len(vectors), min(size, len(vectors)), replace=False)]
    for _ in range(rounds):
        nearest = _squares(vectors, centres).argmin(axis=1)
        counts = np.bincount(nearest, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, vectors)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    return centres


def _squares(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors ** 2).sum(1)[:, None] - 2 * vectors @ centres.T + (centres ** 2).sum(1)


class MultiIndex:
    """Two codebooks, one for each half of a vector; a cell is a pair of their centres."""

    def __init__(self, first: np.ndarray, second: np.ndarray):
        self.first, self.second = first, second

    def nearest_cells(self, vectors: np.ndarray, visits: int | None = None) -> np.ndarray:
        """The ``visits`` nearest cells of every vector, nearest first: sums of the distances
        to both halves' centres in rising order, as a multi-sequence traversal
        meets them. It never needs more than ``visits`` centres of a half."""
        half = self.first.shape[1]
        one, two = _squares(vectors[:, :half], self.first), _squares(vectors[:, half:], self.second)
        visits = min(visits or one.shape[1] * two.shape[1], one.shape[1] * two.shape[1])
        order_1, order_2 = (np.argsort(x, axis=1, kind="stable")[:, :visits] for x in (one, two))
        sums = np.take_along_axis(one, order_1, 1)[:, :, None] + np.take_along_axis(two, order_2, 1)[:, None, :]
        cells = order_1[:, :, None] * two.shape[1] + order_2[:, None, :]
        best = np.argsort(sums.reshape(len(vectors), -1), axis=1, kind="stable")[:, :visits]
        return np.take_along_axis(cells.reshape(len(vectors), -1), best, 1)

    def visits_for(self, vectors: np.ndarray, cosine: float, recall: float, rng: np.random.Generator) -> int:
        """How many cells a unit vector must visit to meet a neighbour at exactly ``cosine``,
        in a random direction, with probability ``recall``."""
        noise = rng.normal(size=vectors.shape)
        noise -= (noise * vectors).sum(1, keepdims=True) * vectors
        noise /= np.linalg.norm(noise, axis=1, keepdims=True)
        home = self.nearest_cells(cosine * vectors + np.sqrt(1 - cosine ** 2) * noise, 1)
        rank = (self.nearest_cells(vectors) == home).argmax(axis=1)
        return int(np.quantile(rank, recall, method="higher")) + 1


def near_embeddings(embeddings: DataFrame, cosine: float = 0.93, recall: float = 0.98,
                    cell_rows: int = 1000, sample: int = 4000, seed: int = 3) -> DataFrame:
    """Link vectors of one label whose cosine, in double precision, is ``cosine`` or more.

    One row per vector: ``vec_id``, ``n_links`` (other vectors linked with it),
    ``component_id`` (the smallest ``vec_id`` reachable by links) and ``kept`` (it is
    that one). A null label or vector, a zero vector and one with a null or
    non-finite component link with nothing; nor do vectors of different length.

    The codebooks and the number of cells to visit come from about ``sample``
    vectors; every vector is indexed in its own cell and compared with all of
    the cells it visits. Codebooks grow with the largest label so that a cell
    holds about ``cell_rows`` of it. Equal vectors are one class.
    """
    spark = embeddings.sparkSession
    checkpoint_root(spark)
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & finite & F.exists(value, lambda x: x != 0)
    rows = embeddings.select("vec_id", F.when(usable, F.col("label")).alias("label"),
                             F.when(usable, F.transform(value, lambda x: x + 0.0)).alias("vector"))
    classes = rows.where("vector is not null").groupBy("label", "vector") \
        .agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")).checkpoint()
    groups = classes.groupBy("label", F.size("vector").alias("width")).count()
    widths = {r["width"]: (r["rows"], r["most"]) for r in groups.groupBy("width").agg(
        F.sum("count").alias("rows"), F.max("count").alias("most")).collect()}
    rng, indexes = np.random.default_rng(seed), {}
    for width, (count, most) in widths.items():
        share = min(1.0, sample / count)
        drawn = classes.where((F.size("vector") == width) & (F.pmod(F.xxhash64("rep"), F.lit(10**6)) < share * 10**6)) \
            .select("rep", "vector").toPandas().sort_values("rep")["vector"].tolist()
        if not drawn:
            drawn = [r["vector"] for r in classes.where(F.size("vector") == width).limit(1).collect()]
        unit = _unit(drawn)
        size = max(1, round((most / cell_rows) ** 0.5))
        half = (width + 1) // 2
        index = MultiIndex(learn_codebook(unit[:, :half], size, rng), learn_codebook(unit[:, half:], size, rng))
        indexes[width] = index, index.visits_for(unit[:2000], cosine, recall, rng)

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for width, part in frame.groupby(frame["vector"].map(len)):
                for at in range(0, len(part), 1000):
                    some = part.iloc[at:at + 1000]
                    unit = _unit(some["vector"].tolist())
                    index, visits = indexes[width]
                    cells = index.nearest_cells(unit, visits)
                    yield pd.DataFrame({
                        "rep": some["rep"], "copies": some["copies"], "label": some["label"], "width": width,
                        "home": cells[:, 0], "cells": list(cells.astype(np.int64)),
                        "unit": [row.tobytes() for row in unit]})

    def compare(one: pd.DataFrame, two: pd.DataFrame) -> Links:
        left, right = (np.frombuffer(b"".join(x["unit"]), dtype=np.float64).reshape(len(x), -1) for x in (one, two))
        a, b = np.nonzero(left @ right.T >= cosine)
        cell = one["cell"].iloc[0]
        home_a, home_b = one["home"].to_numpy()[a], two["home"].to_numpy()[b]
        seen_a, seen_b = np.stack(one["cells"]), np.stack(two["cells"])
        # A pair meets in the home cell of either; it counts in the first of the two where it meets.
        meets_a = (seen_b[b] == home_a[:, None]).any(axis=1)
        meets_b = (seen_a[a] == home_b[:, None]).any(axis=1)
        place = np.where(meets_a & meets_b, np.minimum(home_a, home_b), np.where(meets_a, home_a, home_b))
        own = (meets_a | meets_b) & (place == cell)
        return a[own], b[own]

    kind = ("rep long, copies long, label int, width int, home long, cells array<long>, unit binary")
    visitors = classes.mapInPandas(visit, kind).withColumn("cell", F.explode("cells"))
    linked = link_in_blocks(visitors, ["label", "width", "cell"], "width", compare)
    return link_report(rows, classes, linked, ["label", "vector"], "vec_id")


def _unit(vectors: list) -> np.ndarray:
    """Rows of length 1; dividing by the largest component first keeps squares in range."""
    table = np.stack(vectors).astype(np.float64)
    table /= np.abs(table).max(axis=1, keepdims=True)
    return table / np.linalg.norm(table, axis=1, keepdims=True)
