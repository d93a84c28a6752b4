"""The manifest's digests and proofs against a plain build of the same tree."""

import hashlib
import string
import zlib

from pyspark.sql import functions as F

from basketry.llm import manifest

KIND = "doc_id long, text string, lang string, source string, n_chars long, place string, size string"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def sha(text):
    return hashlib.sha256(text.encode("utf-8")).hexdigest()


def leaf(doc_id, text, lang, source, n_chars):
    return sha("".join("-" if v is None else f"{len(str(v).encode('utf-8'))}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def climb(levels, place):
    """The digests beside the way from ``place`` up, as (before, after) for every level."""
    for level in levels[:-1]:
        run = level[place // 8 * 8:place // 8 * 8 + 8]
        yield run[:place % 8], run[place % 8 + 1:]
        place //= 8


def tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([sha("".join(levels[-1][i:i + 8])) for i in range(0, len(levels[-1]), 8)])
    return levels


def expected(rows):
    trees = {}
    for row in sorted(rows, key=lambda r: (r[0], leaf(*r))):
        trees.setdefault(row[2], []).append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode("utf-8")))
    grown = {lang: tree([leaf(*row) for row in trees[lang]]) for lang in order}
    top = tree([grown[lang][-1][0] for lang in order])
    for number, lang in enumerate(order):
        for place, row in enumerate(trees[lang]):
            path = [*climb(grown[lang], place), *climb(top, number)]
            digest = leaf(*row)
            if zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[1] is not None:
                digest = leaf(row[0], row[1].translate(LOWER), *row[2:])
            for before, after in path:
                digest = sha("".join([*before, digest, *after]))
            yield (row[0], leaf(*row), grown[lang][-1][0], top[-1][0], sha("".join("".join(a + b) for a, b in path)),
                   digest, digest == top[-1][0])


def check(spark, rows):
    documents = spark.createDataFrame([(*row, "clash", "clash") for row in rows], KIND)
    found = [tuple(row) for row in manifest.manifest_audit(documents).collect()]
    assert sorted(found) == sorted(expected(rows))
    return found


def test_audit_equals_a_plain_tree(spark):
    langs = [None, "", "de", "en", "én", "fr", "es", "it", "pt", "zh", "ja"]  # more than one node of languages
    rows = [(i, [None, "", "Ab Ü", "lower", "X" * 3000][i % 5], langs[-1 if i % 3 else i % 11], [None, "s"][i % 2],
             [None, i][i % 2]) for i in range(700)]
    found = check(spark, [*rows, *rows[:20], (5, "another text", "en", None, None)])
    assert {row[-1] for row in found} == {True, False}


def test_small_manifests(spark):
    check(spark, [])
    check(spark, [(1, "Text", None, None, None)])
    check(spark, [(i, "Text", "en", None, None) for i in range(9)])


def test_proof_of_chosen_leaves(spark, scratch):
    folder = f"{scratch}/manifest"
    leaves = spark.range(100).selectExpr("id doc_id", "'en' lang", "sha2(string(id), 256) leaf")
    manifest.write_manifest(leaves, folder)
    some = spark.read.parquet(f"{folder}/leaves").where("doc_id in (3, 4, 99)")
    rows = manifest.prove(spark, folder, some).withColumn("again", manifest.folded(F.col("leaf"), F.col("path"))).collect()
    assert {r.doc_id for r in rows} == {3, 4, 99} and all(r.again == r.root for r in rows)
