"""Pack documents into fixed-length training sequences in their own order."""

from __future__ import annotations

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from basketry.llm.tokens import encoded_documents, shared_encoder, tokenizer_path

#: Cost, in tokens of padding, of ending a sequence after a sentence and within one.
SENTENCE_CUT, FREE_CUT = 2, 8


def best_cuts(length: int, ends: np.ndarray, costs: np.ndarray, window: int, free_cut: int) -> list[int]:
    """Cuts of 0..``length`` into windows of at most ``window`` tokens that minimise
    padding plus the cost of every cut.

    ``ends`` (ascending, within 1..length - 1) are preferred places with their
    ``costs``; any other place costs ``free_cut``. With f(j) the least cost up to
    a cut at j, f(j) = cost(j) + window - j + min(f(i) + i) over the cuts i
    that one window reaches, so a queue of cuts with rising f(i) + i gives each
    minimum at once. A free cut pays off only where a window is full: one is
    tried where the best cut so far goes out of reach.
    """
    queue: deque[tuple[int, int]] = deque([(0, 0)])  # (place, f + place)
    came_from = {}
    head, best = 0, 0
    for place, cost in [*zip(ends.tolist(), costs.tolist()), (length, 0)]:
        while (full := head + window) < place:
            if full not in came_from:
                came_from[full] = head
                value = window + free_cut + best
                while queue[-1][1] >= value:
                    queue.pop()
                queue.append((full, value))
            queue.popleft()
            head, best = queue[0]
        came_from[place] = head
        value = window + cost + best
        while queue[-1][1] >= value:
            queue.pop()
        queue.append((place, value))
    cuts = [length]
    while cuts[-1]:
        cuts.append(came_from[cuts[-1]])
    return cuts[::-1]


def pack_documents(documents: DataFrame, window: int = 1024, tokenizer: str | None = None,
                   span: int = 1 << 20) -> DataFrame:
    """Cut the token stream of all documents into sequences of at most ``window`` ids.

    One row per piece of a document in a sequence: ``doc_id``, ``start`` (its
    document's ids before it), ``length``, ``ids_crc32``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence. Documents keep their order
    within each input partition, which is packed by itself in spans of about
    ``span`` tokens; only a span's last sequence can be far from full. A null
    or empty text is its end id alone; repeated rows are packed each time.
    """
    path = tokenizer_path(tokenizer)

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = shared_encoder(path).tokenizer
        words = [vocabulary.id_to_token(i) or "" for i in range(vocabulary.get_vocab_size())]
        ends_sentence = np.array([w[-1:] in ".!?" and w != "" or "Ċ" in w for w in words])  # 010a: a line break
        sequence = TaskContext.get().partitionId() << 40
        keys: list[int] = []
        parts: list[np.ndarray] = []
        held = 0

        def packed() -> pd.DataFrame:
            nonlocal sequence
            ids = np.concatenate(parts)
            sizes = np.fromiter(map(len, parts), dtype=np.int64)
            stops = np.cumsum(sizes)
            cost = np.full(len(ids) + 1, FREE_CUT, dtype=np.int64)
            cost[1:][ends_sentence[ids]] = SENTENCE_CUT
            cost[stops] = 0
            places = np.flatnonzero(cost[1:-1] < FREE_CUT) + 1
            cuts = np.array(best_cuts(len(ids), places, cost[places], window, FREE_CUT))
            begins = np.union1d(cuts[:-1], stops - sizes)
            lengths = np.diff(np.append(begins, len(ids)))
            doc = np.searchsorted(stops, begins, side="right")
            number = np.searchsorted(cuts, begins, side="right") - 1
            wide = ids.astype("<u4")
            out = pd.DataFrame({
                "doc_id": np.array(keys)[doc], "start": begins - (stops - sizes)[doc], "length": lengths,
                "ids_crc32": [zlib.crc32(wide[a:a + n].tobytes()) for a, n in zip(begins.tolist(), lengths.tolist())],
                "doc_tokens": sizes[doc], "sequence_id": sequence + number, "offset": begins - cuts[number]})
            sequence += len(cuts) - 1
            return out

        for some, ids in encoded_documents(frames, path):
            for key, own in zip(some, ids):
                keys.append(key)
                parts.append(own)
                held += len(own)
                if held >= span:
                    yield packed()
                    keys, parts, held = [], [], 0
        if parts:
            yield packed()

    return documents.select("doc_id", "text").mapInPandas(
        pack, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")
