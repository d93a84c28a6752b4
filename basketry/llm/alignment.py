"""Align the tokens of two tokenizers over a corpus, byte by byte.

One is a byte-level BPE of the tokenizers library, the other a sentencepiece model.
Where tokens of both end at the same byte, a text falls into groups; two tokens are
linked where they share bytes. Neither tokenizer joins what stands before a single
space with what follows it, so each distinct stretch between such spaces is aligned
once for the whole corpus, and a text's alignment is that of its stretches in turn.
"""

from __future__ import annotations

import functools
import hashlib
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.tables import HashTable, mixed, shard_bits, shards_of, write_shard
from basketry.llm.tokens import byte_of_character, tokenizer_path
from basketry.session import checkpoint_path

PIECE_FILE = "piece_bpe_32k.model"
#: What a sentencepiece vocabulary writes for a space.
MARK = "▁"
#: Bits of a shard number in the table of linked pairs, which the two vocabularies bound.
PAIR_BITS = 4

_NEXT_TO_SPACE = re.compile(r" \s|\s ")
_INNER_SPACE = re.compile(r"(?<=\S) (?=\S)")
_NUMBERS = ("n_a", "n_b", "n_groups")


class TokenAligner:
    """Both tokenizers, and the bytes that each of their ids stands for."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.a = Tokenizer.from_file(byte_file)
        self.a.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=piece_file)
        bytes_of = byte_of_character()
        self.a_bytes = [bytes(bytes_of.get(c, 63) for c in self.a.id_to_token(i) or "")
                        for i in range(self.a.get_vocab_size())]
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(MARK, " ").encode("utf-8")
                        for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]
        self.known: dict[str, int] = {}
        self.numbers = np.zeros((0, 6), dtype=np.int64)
        self.groups: list[str] = []

    def comparable(self, text: str | None) -> bool:
        """Whether both tokenizers keep all bytes of the text."""
        return bool(text) and MARK not in text and self.b.normalize(text) == MARK + text.replace(" ", MARK)

    def align(self, texts: Sequence[str]) -> Iterator[tuple[list[int], list[int], list[tuple[int, int]], str]]:
        """For each text after a space: the ids of both tokenizers, the linked pairs of ids
        and the groups.

        The spans that the tokenizers report are token ends in plain ASCII text. Where
        characters have several bytes, tokens can end within one, so their own bytes count.
        """
        encoded = self.a.encode_batch([" " + text for text in texts], add_special_tokens=False)
        for text, one, two in zip(texts, encoded, self.b.encode(list(texts), return_type="proto", num_threads=1)):
            a, b = one.ids, []
            if text.isascii():
                a_ends, b_ends = [end for _, end in one.offsets], []
                for piece in two.pieces:
                    b.append(piece.id)
                    b_ends.append(piece.end + 1)
            else:
                b = [piece.id for piece in two.pieces]
                a_ends = list(accumulate(len(self.a_bytes[i]) for i in a))
                b_ends = list(accumulate(len(self.b_bytes[i]) for i in b))
            links, groups = [], []
            i = j = group_a = group_b = 0
            while i < len(a) and j < len(b):
                links.append((a[i], b[j]))
                a_end, b_end = a_ends[i], b_ends[j]
                i += a_end <= b_end
                j += b_end <= a_end
                if a_end == b_end:
                    groups.append(f"{','.join(map(str, a[group_a:i]))}|{','.join(map(str, b[group_b:j]))}")
                    group_a, group_b = i, j
            yield a, b, links, ";".join(groups)

    def learn(self, stretches: set[str], words: HashTable, pairs: HashTable, most: int = 300_000) -> None:
        """Look up the aligned ``stretches`` that this worker has not met."""
        if len(self.known) > most:
            self.known, self.groups, self.numbers = {}, [], self.numbers[:0]
        new = list(stretches.difference(self.known))
        keys = _keys(new)
        numbers = np.zeros((len(new), 6), dtype=np.int64)
        groups = [""] * len(new)
        for table, which, at in words.find(keys):
            for column, name in enumerate(_NUMBERS):
                numbers[which, column] = table[name][at]
            begins, ends = table["text_end"][at], table["text_end"][at + 1]
            for i, begin, end in zip(which.tolist(), begins.tolist(), ends.tolist()):
                groups[i] = table["text"][begin:end].tobytes().decode("ascii")
            begins, sizes = table["link_end"][at], table["link_end"][at + 1] - table["link_end"][at]
            owner = np.repeat(which, sizes)
            place = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(begins, sizes)
            distinct, inverse = np.unique(table["link"][place], return_inverse=True)
            count, best = np.zeros((2, len(distinct)), dtype=np.int64)
            for counted, found, there in pairs.find(mixed(distinct)):
                count[found], best[found] = counted["count"][there], counted["best"][there]
            np.add.at(numbers, (owner, 3), 1)
            np.add.at(numbers, (owner, 4), best[inverse])
            np.add.at(numbers, (owner, 5), count[inverse])
        self.known.update(zip(new, range(len(self.groups), len(self.groups) + len(new))))
        self.groups += groups
        self.numbers = np.concatenate([self.numbers, numbers])


@functools.lru_cache(maxsize=1)
def _shared_aligner(byte_file: str, piece_file: str, run: str) -> TokenAligner:
    return TokenAligner(byte_file, piece_file)


def stretches_of(text: str) -> list[str]:
    """The text's parts between single spaces; a space next to other white space cuts nothing."""
    return _INNER_SPACE.split(text) if text[0].isspace() or text[-1].isspace() or _NEXT_TO_SPACE.search(text) else text.split(" ")


def _keys(stretches: Sequence[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(s.encode("utf-8", "surrogatepass")) for s in stretches),
                       dtype=np.uint64, count=len(stretches))


def align_tokens(documents: DataFrame, byte_tokenizer: str | None = None, piece_tokenizer: str | None = None,
                 shard_size: int = 1 << 25) -> DataFrame:
    """How the two tokenizations of every whole text relate.

    One row per document: ``doc_id``, tokens ``n_a`` and ``n_b``, ``n_groups``, ``n_links``,
    ``n_best`` (links whose pair of ids is the most frequent one in the corpus for its
    ``b`` id, ties included), ``count_sum`` (the corpus-wide counts of its links' pairs, added
    up) and ``groups_sha256`` of the groups as ``a1,a2|b1;a3|b2,b3``. Texts that are null or
    empty, or that a tokenizer does not keep byte by byte, have no tokens: zeros and an
    empty digest. Repeated rows each count. ``shard_size`` is the characters of text for
    each shard of the table of aligned stretches, which lies below the shared checkpoint folder.
    """
    spark = documents.sparkSession
    a_file = tokenizer_path(byte_tokenizer)
    b_file = piece_tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_FILE)
    folder = checkpoint_path(spark, f"alignment-{uuid.uuid4().hex}")
    texts = documents.select("doc_id", "text")
    bits = shard_bits(texts.agg(F.sum(F.length("text"))).first()[0] or 0, shard_size)

    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _shared_aligner(a_file, b_file, folder)
        counts: Counter[str] = Counter()

        def counted() -> pd.DataFrame:
            found = list(counts)
            return pd.DataFrame({"shard": shards_of(_keys(found), bits), "stretch": found, "n": list(counts.values())})

        for frame in frames:
            for text in frame["text"]:
                if aligner.comparable(text):
                    counts.update(stretches_of(text))
                    if len(counts) > 500_000:
                        yield counted()
                        counts.clear()
        if counts:
            yield counted()

    def align(frame: pd.DataFrame) -> pd.DataFrame:
        aligner = _shared_aligner(a_file, b_file, folder)
        keys = _keys(frame["stretch"])
        order = np.argsort(keys)
        stretches, times = frame["stretch"].to_numpy()[order], frame["n"].to_numpy()[order]
        numbers, links, link_ends, groups, text_ends = [], [], [0], [], [0]
        for begin in range(0, len(order), 2000):
            for a, b, linked, group in aligner.align(stretches[begin:begin + 2000].tolist()):
                numbers.append((len(a), len(b), group.count("|")))
                links += [one << 32 | two for one, two in linked]
                link_ends.append(len(links))
                groups.append(group)
                text_ends.append(text_ends[-1] + len(group))
        pairs, ends = np.array(links, dtype=np.uint64), np.array(link_ends)
        write_shard(f"{folder}/stretches", int(frame["shard"].iloc[0]), keys[order], link=pairs, link_end=ends,
                    text=np.frombuffer("".join(groups).encode("ascii"), dtype=np.uint8), text_end=np.array(text_ends),
                    **dict(zip(_NUMBERS, np.array(numbers, dtype=np.int64).T)))
        distinct, inverse = np.unique(pairs, return_inverse=True)
        total = np.bincount(inverse, np.repeat(times, np.diff(ends)), len(distinct))
        return pd.DataFrame({"shard": shards_of(mixed(distinct), PAIR_BITS), "pair": distinct.view(np.int64),
                             "n": total.astype(np.int64)})

    def keep(frame: pd.DataFrame) -> pd.DataFrame:
        keys = mixed(frame["pair"].to_numpy().astype(np.uint64))
        order = np.argsort(keys)
        shard = int(frame["shard"].iloc[0])
        write_shard(f"{folder}/pairs", shard, keys[order], count=frame["n"].to_numpy()[order], best=frame["best"].to_numpy()[order])
        return pd.DataFrame({"shard": [shard]})

    def describe(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = _shared_aligner(a_file, b_file, folder)
        words = HashTable(f"{folder}/stretches", bits, (*_NUMBERS, "link", "link_end", "text", "text_end"))
        pairs = HashTable(f"{folder}/pairs", PAIR_BITS, ("count", "best"))
        for frame in frames:
            for begin in range(0, len(frame), 500):
                part = frame.iloc[begin:begin + 500]
                cut = [stretches_of(text) if aligner.comparable(text) else [] for text in part["text"]]
                aligner.learn(set().union(*cut), words, pairs)
                out = []
                for key, stretches in zip(part["doc_id"], cut):
                    known = [aligner.known[s] for s in stretches]
                    groups = ";".join([aligner.groups[i] for i in known])
                    out.append((key, *aligner.numbers[known].sum(axis=0).tolist(),
                                hashlib.sha256(groups.encode("ascii")).hexdigest() if known else ""))
                yield pd.DataFrame(out, columns=["doc_id", *_NUMBERS, "n_links", "n_best", "count_sum", "groups_sha256"])

    stretches = texts.select("text").mapInPandas(count, "shard long, stretch string, n long") \
        .repartition(1 << bits, "shard").groupBy("shard", "stretch").agg(F.sum("n").alias("n"))
    pairs = stretches.groupBy("shard").applyInPandas(align, "shard long, pair long, n long") \
        .groupBy("shard", "pair").agg(F.sum("n").alias("n"))
    # A piece has at most as many partners as the other vocabulary has ids.
    of_piece = Window.partitionBy(F.col("pair").bitwiseAND((1 << 32) - 1))
    pairs.withColumn("best", (F.col("n") == F.max("n").over(of_piece)).cast("long")) \
        .groupBy("shard").applyInPandas(keep, "shard long").count()
    return texts.mapInPandas(describe, "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, "
                                       "count_sum long, groups_sha256 string")
