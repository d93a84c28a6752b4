"""Contiguous shards of equal byte size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.ordering import totals_before


def assign_shards(rows: DataFrame, order: list[str], size: str, shards: int) -> DataFrame:
    """Add ``shard`` (0 to ``shards`` - 1) and ``slot`` (gapless from 0 in each shard).

    Rows are laid end to end in ``order`` by their ``size``; the global prefix
    sum of sizes is cut at equal targets, and a row that crosses a cut goes to
    the side that holds its middle, so a shard is off its target by at most
    half a row at either end. ``size`` must be positive and not null. Pass the
    keys and sizes only and join the shard to wider rows. Rows that tie in
    ``order`` may swap places; an empty table gives an empty result.
    """
    placed = totals_before(rows, order, {"_size": F.col(size), "_rows": F.lit(1)})
    middle = 2 * F.col("_size_before") + F.col(size)
    placed = placed.withColumn("shard", F.least(
        F.floor(middle * F.lit(shards) / (2 * F.col("_size_total"))), F.lit(shards - 1)).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("_rows_before").alias("_first"))
    return placed.join(F.broadcast(firsts), "shard").select(
        *rows.columns, "shard", (F.col("_rows_before") - F.col("_first")).alias("slot"))


def shard_documents(documents: DataFrame, shards: int = 16) -> DataFrame:
    """One row per document: its size (UTF-8 bytes of the text plus 1 for the
    separator; a null text has none), the text's CRC-32, and its shard and slot
    in ascending ``doc_id`` order. Only these narrow columns are shuffled."""
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    sizes = documents.select("doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"),
                             F.crc32(raw).alias("text_crc32"))
    placed = assign_shards(sizes, ["doc_id", "size", "text_crc32"], "size", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
