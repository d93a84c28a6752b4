"""SimHash fingerprints of documents and the search for near ones."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.ordering import totals_before

BITS = 128


def simhash(texts: DataFrame, keys: list[str], words: int = 5) -> DataFrame:
    """``keys`` and ``fingerprint``, 32 hex digits, of each row's whole ``text``.

    Every run of ``words`` words, as often as it occurs, votes with the bits of
    its hash; a bit is set if more than half of the votes are. A shorter text is
    one run; a null text counts as empty. ``keys`` must identify a row. Two
    counts of 32 bits share one sum, which no text can overflow.
    """
    tokens = F.split(F.trim(F.coalesce("text", F.lit(""))), r"\s+")
    split = texts.select(*keys, tokens.alias("_w"))
    most = F.greatest(F.size("_w") - words + 1, F.lit(1))
    runs = split.select(*keys, F.explode(F.arrays_zip(
        *(F.slice("_w", F.lit(i + 1), most).alias(f"w{i}") for i in range(words)))).alias("_run"))
    hashed = runs.select(*keys, *(F.xxhash64(F.lit(half), *(F.col(f"_run.w{i}") for i in range(words))).alias(f"_h{half}")
                                  for half in (0, 1)))
    pair = F.lit(0x100000001)
    votes = hashed.groupBy(*keys).agg(F.count("*").alias("_n"), *(
        F.sum(F.shiftrightunsigned(f"_h{half}", bit).bitwiseAND(pair)).alias(f"_v{half}_{bit}")
        for half in (0, 1) for bit in range(32)))

    def half_word(half: int, high: bool) -> Column:
        value = F.lit(0).cast("long")
        for bit in range(32):
            votes_for = F.shiftrightunsigned(f"_v{half}_{bit}", 32) if high \
                else F.col(f"_v{half}_{bit}").bitwiseAND(F.lit(0xFFFFFFFF))
            value = value.bitwiseOR(F.when(2 * votes_for > F.col("_n"), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
        return F.lower(F.lpad(F.hex(value), 8, "0"))

    return votes.select(*keys, F.concat(*(half_word(half, high) for half in (0, 1) for high in (True, False)))
                        .alias("fingerprint"))


def _word(fingerprint: str | Column, at: int) -> Column:
    return F.conv(F.substring(fingerprint, 8 * at + 1, 8), 16, 10).cast("long")


def distance(one: str, two: str) -> Column:
    """How many bits of two fingerprint columns differ."""
    total = F.lit(0)
    for at in range(BITS // 32):
        total = total + F.bit_count(_word(one, at).bitwiseXOR(_word(two, at)))
    return total


def likeness(one: str, two: str) -> Column:
    """The share of bits that two fingerprint columns have in common."""
    return 1 - distance(one, two) / F.lit(float(BITS))


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = 3, blocks: int = 8) -> DataFrame:
    """``query, fingerprint, distance``: for each fingerprint of ``queries``, all of
    ``fingerprints`` (both columns named ``fingerprint``) within ``radius`` bits.

    The bits are cut into ``blocks``. At most ``radius`` blocks of a near pair
    differ, so the others agree: one table for each choice of ``blocks`` -
    ``radius`` blocks, moved to the front as its key, finds every pair by
    equality. Equal fingerprints are looked up once; nulls match nothing.
    """
    if not radius < blocks or (BITS // 4) % blocks:
        raise ValueError("blocks must be more than radius and divide the fingerprint's hex digits")
    digits = BITS // 4 // blocks
    chosen = list(combinations(range(blocks), blocks - radius))

    def tables(frame: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.xxhash64(F.lit(i), *(F.substring("fingerprint", b * digits + 1, digits) for b in table))
                         for i, table in enumerate(chosen)))
        return frame.select("fingerprint").where("fingerprint is not null").distinct() \
            .select(F.col("fingerprint").alias(name), F.explode(keys).alias("_key"))

    pairs = tables(queries, "query").join(tables(fingerprints, "fingerprint"), "_key") \
        .withColumn("distance", distance("query", "fingerprint")).where(F.col("distance") <= radius)
    return pairs.select("query", "fingerprint", "distance").distinct()


def with_next(documents: DataFrame) -> DataFrame:
    """``doc_id, next_id, n_chars``: each document's follower by ``doc_id``, the first after the last."""
    sizes = documents.select("doc_id", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("n_chars"))
    placed = totals_before(sizes, ["doc_id"], {"_rows": F.lit(1)}).withColumnRenamed("_rows_before", "_row")
    after = placed.select(F.col("doc_id").alias("next_id"),
                          F.pmod(F.col("_row") - 1, F.col("_rows_total")).alias("_row"))
    return placed.join(after, "_row").select("doc_id", "next_id", "n_chars")


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprint every document and a version of it whose second half is replaced.

    The last half of its code points gives way to as many from the start of the
    next document. One row per document: ``doc_id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint``, and ``near_edited`` and ``near_next``, the
    likeness to the edited text's and to the next document's fingerprint.
    """
    order = with_next(documents).checkpoint()
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    lent = texts.join(order.select("n_chars", F.col("doc_id").alias("to_id"), F.col("next_id").alias("doc_id")), "doc_id") \
        .select(F.col("to_id").alias("doc_id"), "n_chars", F.substring("text", F.lit(1), half).alias("lent"))
    edited = F.concat(F.substring("text", F.lit(1), (F.col("n_chars") - half).cast("int")), F.col("lent"))
    both = texts.join(lent, "doc_id").select("doc_id", "n_chars", "text", edited.alias("edited"))
    versions = both.select("doc_id", F.inline(F.array(
        F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("text"), F.lit(None).cast("string").alias("sha")),
        F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text"), F.sha2("edited", 256).alias("sha")))))
    marks = simhash(versions.select("doc_id", "is_edited", "sha", "text"), ["doc_id", "is_edited", "sha"]) \
        .groupBy("doc_id").agg(
            F.max("sha").alias("edited_sha256"),
            F.max(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("fingerprint"),
            F.max(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited_fingerprint")).checkpoint()
    following = marks.select(F.col("doc_id").alias("next_id"), F.col("fingerprint").alias("_next"))
    return order.join(marks, "doc_id").join(following, "next_id").select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
        likeness("fingerprint", "_next").alias("near_next"))
