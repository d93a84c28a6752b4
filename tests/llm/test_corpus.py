"""Corpus operators against brute force, round trips and held-out text. All texts here are
made up for the tests."""

import os
import random
import zlib
from itertools import combinations

import numpy as np
import pytest

from basketry.llm import (components, embeddings, fingerprints, languages, licenses, mixing, packing, sharding,
                          similar, token_files, tokens)

KIND = "doc_id long, text string, lang string, source string, n_chars long, size string, shard string"
ODD = [None, "", " ", "one", "\n\n", "a  b \n c", "same text here", "same text here", "x" * 5000, "é ü 日本"]


def corpus(spark, texts, sources=("s1", None, "s2")):
    rows = [(i, t, None, sources[i % len(sources)], len(t or ""), "clash", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, KIND)


def prose(seed, count=40, words=120):
    rng = random.Random(seed)
    pool = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(800)]
    return [" ".join(rng.choices(pool, k=rng.randint(1, words))) + "." for _ in range(count)]


def test_mix_meets_its_targets(spark):
    rows = mixing.mixed_words(corpus(spark, prose(1))).collect()
    taken = {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r.size
        taken[r.target] = taken.get(r.target, 0) + r.taken
    assert all(abs(target - words) <= 1 for target, words in taken.items())


def test_mix_shuffles_sources_into_the_packed_order(spark, scratch):
    import corpus_pipeline
    texts = prose(14, 400)
    documents = corpus(spark, texts, ["s1"] * 200 + ["s2"] * 200)
    corpus_pipeline.mix_to_weights(spark, documents, scratch).write.parquet(os.path.join(scratch, "mixed"))
    mixed = spark.read.parquet(os.path.join(scratch, "mixed"))
    order = {}
    for r in mixed.collect():
        order.setdefault(r.mix_shard, []).append((r.mix_position, r.doc_id))
    packed = {}
    for r in sorted(corpus_pipeline.pack_sequences(spark, mixed, scratch).collect(), key=lambda r: (r.sequence_id, r.offset)):
        if r.start == 0:
            packed.setdefault(r.sequence_id >> 40, []).append(r.doc_id)
    runs = [" ".join(map(str, ids)) + " " for ids in packed.values()]
    for shard in order.values():
        assert any(" ".join(str(i) for _, i in sorted(shard)) + " " in run for run in runs)
    assert any(ids != sorted(ids) for ids in packed.values())


def test_split_quotas_add_up():
    counts = mixing.split_quotas(np.array([5, 0, 40, 17]), 8, np.random.default_rng(0))
    assert counts.sum(0).tolist() == [5, 0, 40, 17] and np.ptp(counts.sum(1)) <= 1


def test_encoder_equals_whole_text_encoding():
    encoder = tokens.TextEncoder(tokens.tokenizer_path())
    texts = [t or "" for t in ODD] + prose(2) + ["it's 3, 4. <|endoftext|> x", " lead", "trail ", "a\t b"]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_token_files_hold_all_ids_in_order(spark):
    texts = ODD + prose(3)
    encoder, start = tokens.TextEncoder(tokens.tokenizer_path()), 0
    rows = token_files.token_file_digest(corpus(spark, texts)).orderBy("doc_id").collect()
    for row, ids in zip(rows, encoder.encode([t or "" for t in texts]), strict=True):
        whole = np.append(ids, 0).astype("<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(whole), zlib.crc32(whole.tobytes()))
        start += len(whole)


def brute_cuts(length, costs, window, free):
    least = [0.0]
    for j in range(1, length + 1):
        cost = 0 if j == length else costs.get(j, free)
        least.append(min(least[i] + window - (j - i) + cost for i in range(max(0, j - window), j)))
    return least[-1]


def test_cuts_are_the_cheapest():
    rng = random.Random(4)
    for _ in range(300):
        length, window, free = rng.randint(1, 60), rng.randint(1, 12), rng.randint(2, 9)
        costs = {rng.randint(1, length): rng.randint(0, 1) for _ in range(rng.randint(0, 12))}
        costs.pop(length, None)
        ends = sorted(costs)
        cuts = packing.best_cuts(length, np.array(ends, dtype=int), np.array([costs[e] for e in ends], dtype=int), window, free)
        paid = sum(window - (b - a) + (0 if b == length else costs.get(b, free)) for a, b in zip(cuts, cuts[1:]))
        assert cuts[0] == 0 and cuts[-1] == length and max(np.diff(cuts)) <= window
        assert paid == brute_cuts(length, costs, window, free)


def test_packed_pieces_cover_every_document(spark):
    rows = packing.pack_documents(corpus(spark, ODD + prose(5)).coalesce(1), window=32).collect()
    filled, read = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
        read.setdefault(r.doc_id, []).append((r.start, r.length, r.doc_tokens))
    assert max(filled.values()) <= 32
    for pieces in read.values():
        assert sum(length for _, length, _ in pieces) == pieces[0][2] and min(pieces)[0] == 0


def test_languages_of_held_out_documents(spark, data_root):
    documents = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    rows = languages.document_languages(documents).join(documents.select("doc_id", "lang"), "doc_id") \
        .where("held_out and lang is not null").collect()
    assert sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)


def test_fingerprints_follow_the_text(spark):
    texts = prose(6, 30, 300)
    rows = fingerprints.edited_fingerprints(corpus(spark, texts + texts[:3])).orderBy("doc_id").collect()
    assert [r.fingerprint for r in rows[:3]] == [r.fingerprint for r in rows[-3:]]
    assert np.mean([r.near_edited for r in rows]) > np.mean([r.near_next for r in rows]) + 0.1


def test_near_fingerprints_equal_brute_force(spark):
    rng = random.Random(7)
    marks = [rng.getrandbits(128) for _ in range(20)]
    marks += [m ^ sum(1 << b for b in rng.sample(range(128), k % 6)) for k, m in enumerate(marks)]
    frame = spark.createDataFrame([(f"{m:032x}",) for m in marks] + [(None,)], "fingerprint string")
    got = {(r.query, r.fingerprint, r.distance) for r in fingerprints.near_fingerprints(frame, frame).collect()}
    assert got == {(f"{a:032x}", f"{b:032x}", (a ^ b).bit_count()) for a in marks for b in marks if (a ^ b).bit_count() <= 3}


def components_of(nodes, links):
    root = {n: n for n in nodes}
    for _ in nodes:
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_connected_components(spark):
    rng = random.Random(8)
    links = [(rng.randrange(80), rng.randrange(80)) for _ in range(60)] + [(i, i + 1) for i in range(100, 130)]
    got = dict(components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    want = components_of({x for link in links for x in link}, links)
    assert got == {n: want[n] for n in {x for a, b in links if a != b for x in (a, b)}}


def test_similar_documents_equal_brute_force(spark):
    rng, texts = random.Random(9), prose(9, 25, 200)
    for text in texts[:12]:
        words = text.split()
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(len(words))] = "changed"
        texts += [" ".join(words), text]
    grams = [set(similar.word_grams(t).tolist()) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2)
             if len(grams[a] & grams[b]) >= 0.8 * len(grams[a] | grams[b])]
    root = components_of(range(len(texts)), links)
    for r in similar.similar_documents(corpus(spark, texts)).collect():
        assert (r.n_links, r.component_id) == (sum(r.doc_id in link for link in links), root[r.doc_id])


def test_repeated_rows_count_once_in_links_and_licences(spark):
    text = " ".join(f"word{i}" for i in range(60)) + " mit license"
    documents = corpus(spark, [text, text.replace("word0 ", "other "), "apache license"])
    twice = documents.union(documents.where("doc_id = 0")).union(documents.where("doc_id = 2").selectExpr(
        "1L as doc_id", "text", "lang", "source", "n_chars", "size", "shard"))
    links = sorted((r.doc_id, r.component_id) for r in similar.similar_documents(twice).collect() if r.n_links == 2)
    assert (0, 0) in links and links.count((0, 0)) == 2
    found = sorted((r.doc_id, r.n_base, r.labels) for r in licenses.license_report(twice).collect())
    assert found == [(0, 1, "mit"), (0, 1, "mit"), (1, 1, "apache"), (1, 1, "mit"), (2, 1, "apache")]


def test_near_embeddings_find_links(spark):
    rng = np.random.default_rng(10)
    base = rng.normal(size=(150, 16))
    vectors = np.concatenate([base, base[:60] + 0.15 * rng.normal(size=(60, 16)), base[:5]])
    rows = [(i, v.tolist(), i % 150 % 3) for i, v in enumerate(vectors)]
    rows += [(900, None, 1), (901, [0.0] * 16, 1), (902, [float("nan")] * 16, 1), (903, base[0].tolist(), None), (904, [None] * 16, 1)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in embeddings.near_embeddings(frame, cell_rows=5).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(len(vectors)) % 150 % 3
    want = ((unit @ unit.T >= 0.93) & (label[:, None] == label)).sum(1) - 1
    found = np.array([got[i].n_links for i in range(len(vectors))])
    assert (found <= want).all() and found.sum() >= 0.9 * want.sum()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))
    assert embeddings.near_embeddings(frame.limit(0)).count() == 0


def test_shards_are_contiguous_and_balanced(spark):
    rows = sharding.shard_documents(corpus(spark, prose(11, 300)), 4).orderBy("doc_id").collect()
    assert [r.shard for r in rows] == sorted(r.shard for r in rows)
    sizes, slots = np.zeros(4), {}
    for r in rows:
        sizes[r.shard] += r["size"]
        assert r.slot == slots.get(r.shard, 0)
        slots[r.shard] = r.slot + 1
    assert np.ptp(sizes) <= 2 * max(r["size"] for r in rows)


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_texts_without_letters_have_no_language(spark):
    profiles = {"en": languages.top_grams("the end of the letters")[0]}
    rows = languages.detect_language(corpus(spark, ["\u2764\ufe0f", "e\u0301", "12 + 3", "the end"]), profiles).collect()
    assert [r.lang_pred for r in sorted(rows)] == ["und", "en", "und", "en"]


def test_unlabelled_corpus_keeps_texts_with_letters(spark, scratch):
    import corpus_pipeline
    kept = corpus_pipeline.keep_known_languages(spark, corpus(spark, ["some text", None, "12", "é"]), scratch)
    assert sorted(r.doc_id for r in kept.collect()) == [0, 3]


def test_repeated_phrase_is_no_notice(spark):
    texts = ["Licensed under CC BY; CC BY, CC BY icons"]
    assert [r.labels for r in licenses.license_report(corpus(spark, texts)).collect()] == ["cc-by"]


def test_ids_equal_those_of_whole_texts(spark):
    from tokenizers import Tokenizer
    path = tokens.tokenizer_path()
    whole = Tokenizer.from_file(path)
    whole.encode_special_tokens = True
    texts = [t or "" for t in ODD] + prose(15) + [
        "it's  a\n b 'll don't é.!? ä! İ. x²,", "\x1c a \x85 b  c", "one.\nTwo,\n\nThree \n four", "<|endoftext|> a<|endoftext|>.,", "Ω жук ա 日本. a"]
    found = tokens.TextEncoder(path, most_words=50)
    for _ in range(2):
        assert [ids.tolist() for ids in found.encode(texts)] == [
            e.ids for e in whole.encode_batch(texts, add_special_tokens=False)]


def test_licences_are_found_in_place(spark):
    notice = licenses.NOTICES["mit-notice"].replace("free of charge", "wholly free of charge")
    texts = ["Under the MIT License, or the mit-license.", "an apache  LICENSE", notice, "the mit", "apache (c) license"]
    got = licenses.license_report(corpus(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_base, r.first_word, r.last_word, r.labels) for r in got] == [
        (2, 2, 6, "mit"), (1, 1, 1, "apache"), (0, None, None, "mit-notice"), (0, None, None, ""), (0, None, None, "")]


def test_pipeline_on_small_corpus(spark, scratch):
    import corpus_pipeline
    texts = prose(12, 30) + prose(12, 30)[:5] + ["123 456", None]
    corpus(spark, texts).selectExpr("doc_id", "text", "if(doc_id % 2 = 0, 'xx', null) as lang", "source", "n_chars") \
        .write.parquet(os.path.join(scratch, "documents.parquet"))
    packed = {r.doc_id for r in corpus_pipeline.run(spark, scratch).collect()}
    assert packed and packed <= set(range(30))
