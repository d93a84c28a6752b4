"""Compare all members of groups with one another in blocks of bounded size.

Groups can hold a large part of all rows. Each is cut into blocks, and every
pair of blocks is one task's work that returns a row per member, never a row
per pair: how many rows a member is linked with, and a member that stands for
its part of the block pair's links, which keeps their components whole.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.components import connected_components, local_components

#: Links between two lists of members, as positions in each.
Links = tuple[np.ndarray, np.ndarray]


def link_in_blocks(members: DataFrame, group: list[str], weight: str, compare: Callable[[pd.DataFrame, pd.DataFrame], Links],
                   block_rows: int = 2000, block_weight: int = 4_000_000, once: list[str] | None = None) -> DataFrame:
    """``rep, links, component`` for the ``members`` that are linked with another.

    ``members`` has ``rep`` (a long; it can be in several groups), ``copies`` (the
    rows it stands for), the ``group`` columns and what ``compare`` reads. ``compare``
    gets two blocks of one group, or one block twice, and returns the linked
    positions; it must report each pair in one group only. ``links`` adds up
    the copies of linked members. A block holds about ``block_rows`` members and
    ``block_weight`` in the column ``weight``. Members that agree in the columns ``once``
    are one.
    """
    sizes = members.groupBy(*group).agg(F.greatest(
        F.ceil(F.count("*") / block_rows), F.ceil(F.sum(weight) / block_weight)).alias("_blocks"))
    dealt = members.join(sizes, group).withColumn("_own", F.pmod(F.xxhash64("rep"), F.col("_blocks"))) \
        .withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))) \
        .withColumn("_i", F.least("_own", "_other")).withColumn("_j", F.greatest("_own", "_other"))

    def linked(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.drop_duplicates(once) if once else frame
        first = frame["_own"].to_numpy() == frame["_i"].iloc[0]
        same = frame["_i"].iloc[0] == frame["_j"].iloc[0]
        one, two = frame[first], frame if same else frame[~first]
        if len(frame) < 2 or not len(two):
            return pd.DataFrame({"rep": [], "links": [], "hub": []})
        a, b = compare(one, two)
        if same:
            a, b = a[a < b], b[a < b]
        rep = np.concatenate([one["rep"], [] if same else two["rep"]]).astype(np.int64)
        copies = np.concatenate([one["copies"], [] if same else two["copies"]]).astype(np.int64)
        b = b if same else b + len(one)
        links = np.bincount(a, copies[b], len(rep)) + np.bincount(b, copies[a], len(rep))
        hub = rep[local_components(len(rep), a, b)]
        return pd.DataFrame({"rep": rep, "links": links.astype(np.int64), "hub": hub})[links > 0]

    found = dealt.groupBy(*group, "_i", "_j").applyInPandas(linked, "rep long, links long, hub long").checkpoint()
    parts = connected_components(found.select(F.col("rep").alias("a"), F.col("hub").alias("b")))
    return found.groupBy("rep").agg(F.sum("links").alias("links")) \
        .join(parts.withColumnRenamed("node", "rep"), "rep")


def link_report(rows: DataFrame, classes: DataFrame, linked: DataFrame, key: list[str], row_id: str) -> DataFrame:
    """``row_id, n_links, component_id, kept`` for every row: copies of one class (equal,
    non-null ``key``) are linked with one another and with all rows of linked classes."""
    of_class = classes.select(*key, "rep", "copies").join(linked, "rep", "left").select(
        *key, (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "rep").alias("component_id"))
    return rows.select(row_id, *key).join(of_class, key, "left").select(
        row_id, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", row_id).alias("component_id"),
        (F.coalesce("component_id", row_id) == F.col(row_id)).alias("kept"))
