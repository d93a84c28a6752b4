"""The n-gram model against a plain one built from its definition. The texts are made up for the tests."""

import math
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from basketry.llm import scoring

KIND = "doc_id long, text string, score string, shard string"
TEXTS = [None, "", " \n", "One one ONE", "É é", "x" * 3000, "a b a b", "end begin  end", "same text here", "same text here"]


def prose(seed, count):
    rng = random.Random(seed)
    pool = ["".join(rng.choices("abcdef", k=rng.randint(1, 4))) for _ in range(150)]
    return [" ".join(rng.choices(pool, range(len(pool), 0, -1), k=rng.randint(0, 40))) for _ in range(count)]


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lower) + [None]


class Plain:
    def __init__(self, texts, order):
        self.order = order
        self.counts = {order: Counter()}
        for text in texts:
            words = ["<b>"] * (order - 1) + tokens(text)
            self.counts[order].update(tuple(words[i:i + order]) for i in range(len(words) - order + 1))
        for n in range(order - 1, 0, -1):
            self.counts[n] = Counter(gram[1:] for gram in self.counts[n + 1])
        self.discount = {n: scoring._discounts(*(list(c.values()).count(i) for i in (1, 2, 3, 4))) for n, c in self.counts.items()}
        self.after = {n: defaultdict(list) for n in self.counts}
        for n, counts in self.counts.items():
            for gram, count in counts.items():
                self.after[n][gram[:-1]].append(count)

    def chance(self, gram):
        if not gram:
            return 1 / (len(self.counts[1]) + 1)
        n, lower = len(gram), self.chance(gram[1:])
        after = self.after[n].get(gram[:-1])
        if not after:
            return lower
        taken = [0, *self.discount[n]]
        count = self.counts[n][gram]
        return (count - taken[min(count, 3)] + sum(taken[min(c, 3)] for c in after) * lower) / sum(after)


@pytest.mark.parametrize("order", [2, 3])
def test_scores_equal_the_definition(spark, order):
    rows = list(enumerate(TEXTS + prose(7, 250)))
    found = scoring.document_scores(spark.createDataFrame([(*row, "clash", "clash") for row in rows], KIND), order).collect()
    train = [text for key, text in rows if zlib.crc32(str(key).encode()) % 10]
    seen = Counter(word for text in train for word in tokens(text))
    model = Plain(train, order)
    texts = dict(rows)
    assert len(found) == len(rows)
    for r in found:
        words = tokens(texts[r.doc_id])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (
            zlib.crc32(str(r.doc_id).encode()) % 10 == 0, len(words), sum(w in seen for w in words), sum(seen.values()))
        base = sum(math.log10((seen[w] + 0.1) / (sum(seen.values()) + 0.1 * (len(seen) + 1))) for w in words)
        padded = ["<b>"] * (order - 1) + words
        score = sum(math.log10(model.chance(tuple(padded[i:i + order]))) for i in range(len(words)))
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score == pytest.approx(score, rel=1e-6)


def test_chances_of_all_words_add_up_to_one():
    model = Plain(prose(8, 100), 2)
    words = [gram[0] for gram in model.counts[1]]
    for before in (*words[:20], "<b>", "never seen"):
        assert sum(model.chance((before, word)) for word in words) + model.chance((before, "unknown")) == pytest.approx(1)


def test_empty_tables(spark):
    assert scoring.document_scores(spark.createDataFrame([], KIND)).count() == 0
    held_out = spark.createDataFrame([(i, "a b", "", "") for i in range(50) if zlib.crc32(str(i).encode()) % 10 == 0], KIND)
    assert all(r.score == 0 and r.n_known == 0 for r in scoring.document_scores(held_out).collect())
