"""Mix the sources of a corpus to target weights.

Every source's documents are laid end to end in a random order and cut into
blocks of words. Its target says how many blocks the mix takes; a splitting
tree deals these exact quotas out among the output shards, each split drawn
from the multivariate hypergeometric distribution, so a shard's composition is
that of a random shuffle of all taken blocks. Each shard then owns its own run
of every source's permuted blocks, and only local order remains to be shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.ordering import totals_before

WORD = r"[^\x20\x09-\x0D]+"


def target_sizes(sizes: Sequence[int], weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                 most_passes: float = 2.0) -> list[float]:
    """Split ``share`` of all sizes by weight (repeating); no target exceeds
    ``most_passes`` times its source, and what is cut off is shared again by weight."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets: list[float] = [0.0] * len(sizes)
    budget, free = share * sum(sizes), set(range(len(sizes)))
    while free:
        unit = budget / sum(weight[i] for i in free)
        full = {i for i in free if unit * weight[i] > most_passes * sizes[i]}
        for i in full or free:
            targets[i] = most_passes * sizes[i] if full else unit * weight[i]
        budget -= sum(targets[i] for i in full)
        free -= full or free
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Deal the block quotas of all sources out to ``shards``: one row of counts per
    shard, columns adding up to the quotas, shard totals as equal as possible."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    total = int(quotas.sum())
    taken = rng.multivariate_hypergeometric(quotas, total * left // shards, method="marginals")
    return np.vstack([split_quotas(taken, left, rng), split_quotas(quotas - taken, shards - left, rng)])


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most_passes: float = 2.0, shards: int = 64, block_words: int = 2048, seed: int = 17,
                whole_documents: bool = False) -> DataFrame:
    """One row per input row: ``doc_id, source, size`` (words), ``source_size``,
    ``target`` and ``pieces``, the parts of the document that the mix takes.

    A piece has ``pass``, ``first_word``, ``n_words``, ``shard`` and ``position``
    (sort a shard by it for its local shuffle). Sources are ordered by code
    point, null last, before weights are dealt out. The last block of a source
    is cut so that the words taken equal its target. With ``whole_documents`` a
    document is taken with all its words wherever its first word is, and the
    target is met to within a document. Sources are read on the driver: they are
    as many as the mix has weights to tell apart. Null and empty texts have no
    words and no pieces. The same input and seed give the same mix.
    """
    spark = documents.sparkSession
    words = documents.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64("doc_id", F.lit(seed)).alias("_draw"))
    placed = totals_before(words, ["source", "_draw", "doc_id", "size"], {"_words": F.col("size")})
    found = placed.groupBy("source").agg(F.sum("size").alias("n"), F.min("_words_before").alias("base")).collect()
    found.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-32-be")))
    targets = target_sizes([r["n"] for r in found], weights, share, most_passes)

    rng = np.random.default_rng(seed)
    block = max(block_words, sum(r["n"] for r in found) // 10**8)
    taken = [round(t) for t in targets]
    passes = [t // r["n"] if r["n"] else 0 for t, r in zip(taken, found)]
    rest = [t - p * r["n"] for t, p, r in zip(taken, passes, found)]
    blocks = [math.ceil(r["n"] / block) for r in found]
    quotas = np.array([p * b + math.ceil(x / block) for p, b, x in zip(passes, blocks, rest)], dtype=np.int64)
    ends = np.cumsum(split_quotas(quotas, shards, rng), axis=0) if found else np.zeros((shards, 0), dtype=np.int64)
    plan = []
    for i, r in enumerate(found):
        full = max(1, r["n"] // block)
        step = next(s for s in range(int(rng.integers(1, full + 1)), 2 * full + 2) if math.gcd(s, full) == 1)
        plan.append((r["source"], r["base"], r["n"], targets[i], passes[i], rest[i], blocks[i], full, step,
                     ends[:-1, i].tolist()))
    kind = ("_source string, _base long, source_size long, target double, _passes long, _rest long, "
            "_blocks long, _full long, _step long, _ends array<long>")
    sources = F.broadcast(spark.createDataFrame(plan, kind))
    rows = placed.join(sources, F.col("source").eqNullSafe(F.col("_source"))) \
        .withColumn("_start", F.col("_words_before") - F.col("_base"))

    # A block's number in the draw: full blocks are permuted, a short last block stays last.
    b = F.lit(block)
    first = F.floor(F.col("_start") / b)
    last = first if whole_documents else F.floor((F.col("_start") + F.col("size") - 1) / b)
    visits = F.flatten(F.transform(F.sequence(F.lit(0).cast("long"), F.col("_passes")), lambda p: F.transform(
        F.sequence(first, F.greatest(first, last)), lambda k: F.struct(
            p.alias("pass"), k.alias("block"),
            F.when((k < F.col("_full")) & (F.col("source_size") >= b),
                   (k * F.col("_step") + p) % F.col("_full")).otherwise(k).alias("turn")))))

    def piece(v):
        allowed = F.when(v["pass"] < F.col("_passes"), b).otherwise(
            F.least(b, F.greatest(F.lit(0), F.col("_rest") - v["turn"] * b)))
        low = F.greatest(F.col("_start"), v["block"] * b)
        high = F.least(F.col("_start") + F.col("size"), v["block"] * b + allowed)
        if whole_documents:
            high = F.when(F.col("_start") < v["block"] * b + allowed, low + F.col("size")).otherwise(low)
        draw = v["pass"] * F.col("_blocks") + v["turn"]
        return F.struct(v["pass"].alias("pass"), (low - F.col("_start")).alias("first_word"),
                        (high - low).alias("n_words"),
                        F.size(F.filter("_ends", lambda e: e <= draw)).alias("shard"),
                        F.xxhash64(F.lit(seed), F.col("source"), draw, low).alias("position"))

    pieces = F.filter(F.transform(visits, piece), lambda x: x["n_words"] > 0)
    return rows.select("doc_id", "source", "size", "source_size", "target",
                       F.when(F.col("size") > 0, pieces).otherwise(F.filter(pieces, lambda x: F.lit(False)))
                       .alias("pieces"))


def mixed_words(documents: DataFrame) -> DataFrame:
    """Words that the default mix takes from each document, repeats counted, and the
    ``shards`` and ``positions`` of its pieces there, in order of pass and first word."""
    taken = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, x: total + x["n_words"])
    return mix_sources(documents).withColumn("pieces", F.array_sort("pieces")).select(
        "doc_id", "size", "source_size", "target", taken.alias("taken"),
        F.col("pieces.shard").alias("shards"), F.col("pieces.position").alias("positions"))


def mixed_documents(documents: DataFrame, shards: int = 64) -> DataFrame:
    """The default mix as whole documents, a row for each time that a document is taken:
    the input's columns, ``mix_shard`` and ``mix_position``.

    Each shard lies in one partition, sorted by position, which shuffles the sources
    into one another. Rows that repeat a ``doc_id`` share its fate.
    """
    mix = mix_sources(documents, shards=shards, whole_documents=True) \
        .select(F.col("doc_id").alias("_mixed_id"), "pieces") \
        .groupBy("_mixed_id").agg(F.max_by("pieces", F.size("pieces")).alias("_pieces")).where(F.size("_pieces") > 0)
    kept = [c for c in documents.columns if c not in ("mix_shard", "mix_position")]
    return documents.join(mix, F.col("doc_id") == F.col("_mixed_id")).withColumn("_piece", F.explode("_pieces")) \
        .select(*kept, F.col("_piece.shard").alias("mix_shard"), F.col("_piece.position").alias("mix_position")) \
        .repartitionByRange(shards, "mix_shard").sortWithinPartitions("mix_shard", "mix_position")
