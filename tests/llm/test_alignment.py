"""Aligned tokens against whole texts encoded in one piece. The texts are made up for the tests."""

import hashlib
import os
import random
from collections import Counter
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from basketry.llm import alignment, tokens

KIND = "doc_id long, text string, n_a string, shard string"
TEXTS = [None, "", " ", "  two  spaces ", "one", "é€😀 x\ty", "a▁b", "a  b\n c <s> <|endoftext|> ﬁ １", "x\x00y", "\r\n x y  　z",
         "it's 12,5 km; don't", "日本語のテキスト と 空白", "q" * 4000, "\x1c a \x85 b  c", "same words same words", "same words same words"]


def prose(seed, count):
    rng = random.Random(seed)
    pool = ["".join(rng.choices("abcdeéß€.,'\n", k=rng.randint(1, 9))) for _ in range(500)] + ["", "the", "of"]
    return [" ".join(rng.choices(pool, k=rng.randint(1, 60))) for _ in range(count)]


def expected(rows):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, tokens.TOKENIZER_FILE))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, alignment.PIECE_FILE))
    # The characters that a tokenizer of this kind writes for single bytes, found by encoding characters with every lead byte.
    shown = {}
    for code in [*range(0x800), *range(0x800, 0xD800, 0x400), *range(0xE000, 0x110000, 0x1000)]:
        pieces = a.encode(chr(code), add_special_tokens=False).tokens
        shown.update(zip("".join(pieces), chr(code).encode()))

    def a_size(i):
        return bytes(shown.get(c, 0) for c in a.id_to_token(i))

    def b_size(i):
        piece = b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b.is_byte(i) else piece.replace("▁", " ").encode()

    parts, counts = [], Counter()
    for _, text in rows:
        one = a.encode(" " + (text or ""), add_special_tokens=False).ids
        two = b.encode(text or "")
        whole = (" " + (text or "")).encode()
        if not text or b"".join(map(a_size, one)) != whole or b"".join(map(b_size, two)) != whole:
            parts.append(([], [], [], ""))
            continue
        ends = [list(accumulate(len(size(i)) for i in ids)) for size, ids in ((a_size, one), (b_size, two))]
        spans = [list(zip([0, *e], e)) for e in ends]
        links = [(x, y) for x, (s, e) in zip(one, spans[0]) for y, (t, f) in zip(two, spans[1]) if max(s, t) < min(e, f)]
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups = []
        for start, stop in zip([0, *cuts], cuts):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, own) if start < e <= stop)
                                   for ids, own in ((one, ends[0]), (two, ends[1]))))
        counts.update(links)
        parts.append((one, two, links, ";".join(groups)))
    best = Counter()
    for (_, y), n in counts.items():
        best[y] = max(best[y], n)
    for (key, _), (one, two, links, groups) in zip(rows, parts):
        yield (key, len(one), len(two), groups.count("|"), len(links), sum(counts[x, y] == best[y] for x, y in links),
               sum(counts[link] for link in links), hashlib.sha256(groups.encode()).hexdigest() if one else "")


def test_alignment_equals_whole_texts(spark):
    rows = list(enumerate(TEXTS + prose(3, 200)))
    documents = spark.createDataFrame([(*row, "clash", "clash") for row in rows], KIND)
    found = sorted(tuple(row) for row in alignment.align_tokens(documents).collect())
    assert found == sorted(expected(rows))


def test_empty_table(spark):
    assert alignment.align_tokens(spark.createDataFrame([], KIND)).count() == 0
