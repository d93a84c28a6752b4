"""A Merkle manifest: one digest that stands for a whole corpus, and short proofs for its documents.

Every document is a leaf. The leaves of a language, in order of ``doc_id``, are
hashed together by eights, their digests again, and so on up to the language's
own root; the languages' roots give the corpus's root in the same way. The
manifest's folder holds ``leaves`` (each document's digest, tree and place in
it) and ``nodes``: records of a digest and the digests of its children. Whoever
knows the root can check a document against its siblings on the way up alone.
"""

from __future__ import annotations

import string
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.stats import running_total
from basketry.session import checkpoint_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: Children of a node.
FAN = 8
#: The tree whose leaves are the roots of all languages.
TOP = -1


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields, each written with its length, so that no two rows read alike."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*(F.when(text.isNull(), "-").otherwise(
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)) for text in texts)), 256)


def _height(size: Column, most: int) -> Column:
    """Levels above the leaves of a tree with ``size`` leaves, of at most ``most``."""
    levels = [F.lit(0)]
    while FAN ** (len(levels) - 1) < most:
        levels.append((size > FAN ** (len(levels) - 1)).cast("int"))
    return reduce(Column.__add__, levels)


def _grow(nodes: DataFrame, folder: str) -> DataFrame:
    """Write the records of all nodes above ``nodes`` (``tree, place, size, digest``; ``size``
    nodes of a tree on this level) and return the trees' roots."""
    spark = nodes.sparkSession
    most = nodes.agg(F.max("size")).first()[0] or 0
    roots, level = nodes.where("size = 1"), 0
    while most > 1:
        level, most = level + 1, -(-most // FAN)
        nodes.where("size > 1").groupBy("tree", F.floor(F.col("place") / FAN).alias("place")).agg(
            F.ceil(F.max("size") / FAN).alias("size"),
            F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"].alias("children")) \
            .withColumn("digest", F.sha2(F.array_join("children", ""), 256)) \
            .write.parquet(f"{folder}/level={level}")
        nodes = spark.read.parquet(f"{folder}/level={level}")
        roots = roots.unionByName(nodes.where("size = 1").drop("children"))
    return roots.select("tree", F.col("digest").alias("subroot"))


def write_manifest(leaves: DataFrame, folder: str) -> None:
    """Write the manifest of ``leaves`` (``doc_id``, ``lang``, ``leaf`` and any more columns)
    to a new folder in shared storage.

    Null languages make a tree of their own, the first. Rows that repeat a
    ``doc_id`` are all leaves, side by side.
    """
    spark = leaves.sparkSession
    placed = running_total(leaves, [F.col("doc_id"), F.col("leaf")], group_cols=("lang",), out="_n")
    trees = running_total(leaves.select("lang").distinct(), [F.col("lang").asc_nulls_first()], out="_tree") \
        .select(F.col("lang").alias("_lang"), (F.col("_tree") - 1).alias("tree"))
    placed.join(trees, F.col("lang").eqNullSafe(F.col("_lang"))) \
        .select(*leaves.columns, "tree", (F.col("_n") - 1).alias("place"), F.col("_n_total").alias("size")) \
        .write.parquet(f"{folder}/leaves")
    written = spark.read.parquet(f"{folder}/leaves")
    subroots = _grow(written.select("tree", "place", "size", F.col("leaf").alias("digest")), f"{folder}/nodes")
    sizes = written.where("place = 0").select("tree", "size")
    subroots.join(sizes, "tree").write.parquet(f"{folder}/trees")
    trees = spark.read.parquet(f"{folder}/trees")
    top = trees.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"),
                       F.lit(trees.count()).cast("long").alias("size"), F.col("subroot").alias("digest"))
    _grow(top, f"{folder}/top").withColumn("size", F.lit(trees.count()).cast("long")).write.parquet(f"{folder}/root")


def _descend(spark: SparkSession, starts: DataFrame, requests: DataFrame, folder: str) -> DataFrame:
    """Follow ``requests`` (``tree, place, size`` of leaves, and what they ask with) down from
    ``starts`` (``tree, digest`` of the trees' roots, and what belongs to a tree).

    Requests for leaves below the same node go down as one row. The digits of a leaf's
    place, to the base of ``FAN``, say which child comes next; the other children
    join ``path``. Returns each request with ``path``, ``digest`` and the tree's columns.
    """
    most = requests.agg(F.max("size")).first()[0] or 0
    asked = [c for c in requests.columns if c not in ("tree", "place")]
    requests = requests.withColumn("_height", _height(F.col("size"), most))
    heights = requests.select("tree", "_height").distinct()
    starts = starts.join(heights, "tree").withColumn("_node", F.lit(0).cast("long"))
    height = 0
    while FAN ** height < most:
        height += 1
    at = starts.where(F.col("_height") == height)
    for level in range(height, 0, -1):
        below = requests.where(F.col("_height") >= level).select(
            "tree", F.floor(F.col("place") / FAN ** level).alias("_node"),
            (F.floor(F.col("place") / FAN ** (level - 1)) % FAN).cast("int").alias("_digit"),
            *([F.struct("place", *asked).alias("_ask")] if level == 1 else []))
        wanted = below.groupBy("tree", "_node").agg(
            F.collect_list(F.struct("_digit", "_ask")).alias("_next") if level == 1 else
            F.transform(F.collect_set("_digit"), lambda d: F.struct(d.alias("_digit"))).alias("_next"))
        records = spark.read.parquet(f"{folder}/level={level}").groupBy("digest").agg(F.first("children").alias("children"))
        digit = F.col("_next._digit")
        siblings = F.struct(F.array_join(F.slice("children", F.lit(1), digit), "").alias("before"),
                            F.array_join(F.slice("children", digit + 2, F.lit(FAN)), "").alias("after"))
        at = at.join(wanted, ["tree", "_node"]).join(records, "digest").withColumn("_next", F.explode("_next")) \
            .withColumns({"path": F.concat("path", F.array(siblings)), "digest": F.col("children")[digit],
                          "_node": F.col("_node") * FAN + digit})
        if level > 1:
            at = at.drop("_next", "children").unionByName(starts.where(F.col("_height") == level - 1))
    single = starts.where("_height = 0").join(requests.drop("_height", "size"), "tree")
    columns = [c for c in starts.columns if c not in ("_height", "_node")]
    if not height:
        return single.select(*columns, "place", *(c for c in asked if c != "size"))
    return at.select(*columns, "_next._ask.*").drop("size").unionByName(
        single.select(*columns, "place", *(c for c in asked if c != "size")))


def prove(spark: SparkSession, folder: str, requests: DataFrame | None = None) -> DataFrame:
    """The way from each requested leaf up to the root of the manifest in ``folder``.

    ``requests`` are rows of the manifest's ``leaves``, all of them by default. Each comes
    back with ``subroot``, ``root`` and ``path``: for every level, from the leaf's to the
    root's, the digests ``before`` and ``after`` the one that the way passes through.
    """
    requests = spark.read.parquet(f"{folder}/leaves") if requests is None else requests
    trees = spark.read.parquet(f"{folder}/trees")
    root = spark.read.parquet(f"{folder}/root").select(
        "tree", F.col("subroot").alias("digest"), F.col("subroot").alias("root"),
        F.array().cast("array<struct<before:string,after:string>>").alias("path"))
    top = trees.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"),
                       F.lit(trees.count()).cast("long").alias("size"))
    starts = _descend(spark, root, top, f"{folder}/top").select(
        F.col("place").alias("tree"), "digest", "root", "path", F.col("digest").alias("subroot"))
    return _descend(spark, starts, requests, f"{folder}/nodes").withColumn("path", F.reverse("path")).drop("digest", "tree")


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def manifest_audit(documents: DataFrame) -> DataFrame:
    """Write the manifest of the documents and prove every one of them against its root.

    A third of the documents, chosen by ``doc_id``, is shown to the check with A-Z in the
    text in lower case; ``verified`` tells whether what was shown leads to the root. One row
    per document: ``doc_id, leaf, subroot, root, proof_sha256`` (of all siblings on the
    way), ``folded_root`` and ``verified``. Null fields differ from empty ones. Repeated
    rows are leaves of their own; an empty table gives no rows.
    """
    spark = documents.sparkSession
    folder = checkpoint_path(spark, f"manifest-{uuid.uuid4().hex}")
    row = {name: F.col(name) for name in FIELDS}
    lowered = row | {"text": F.translate("text", string.ascii_uppercase, string.ascii_lowercase)}
    altered = F.crc32(F.col("doc_id").cast("string")) % 3 == 0
    write_manifest(documents.select("doc_id", "lang", row_digest(*row.values()).alias("leaf"),
                                    F.when(altered, row_digest(*lowered.values())).alias("altered")), folder)
    siblings = F.array_join(F.transform("path", lambda level: F.concat(level["before"], level["after"])), "")
    return prove(spark, folder).withColumn("folded_root", folded(F.coalesce("altered", "leaf"), F.col("path"))) \
        .select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root",
                (F.col("folded_root") == F.col("root")).alias("verified"))
