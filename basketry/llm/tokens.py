"""Fast whole-text tokenization inside tasks."""

from __future__ import annotations

import functools
import os
import re
from array import array
from collections.abc import Iterator, Sequence

import numpy as np

TOKENIZER_FILE = "byte_bpe_50k.json"

_MARKED = re.compile(r"([^\W\d_]+)([.,;:!?]+)")


def tokenizer_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write a visible character for every byte: printable bytes
    stand for themselves, the others follow from 256 on."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [byte for byte in range(256) if byte not in visible]
    return {chr(byte): byte for byte in visible} | {chr(256 + i): byte for i, byte in enumerate(hidden)}


#: The character that stands for each byte.
_SHOWN = {byte: character for character, byte in byte_of_character().items()}
#: The first script whose letters are left to the tokenizer's own tables.
_OTHER_SCRIPTS = "\u0530"


class _Words(dict):
    """The ids of words as bytes; new ones are encoded when they are looked up.

    ``space`` stands before every word, if given. None stands for a word with white
    space at an end, which can't be encoded by itself.
    """

    def __init__(self, tokenizer, dtype: np.dtype, space: str = "", known=()):
        super().__init__(known)
        self.tokenizer, self.kind, self.space = tokenizer, dtype.char, space
        #: Words at the start of a line, line breaks, and marks at the end of a word: tokens of their own.
        self.others = _Words(tokenizer, dtype) if space else self

    def _any(self, text: str) -> bytes:
        return array(self.kind, self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes | None:
        if word.isalpha() and max(word) < _OTHER_SCRIPTS:
            shown = (self.space + word).encode("utf-8").decode("latin-1").translate(_SHOWN)
            ids = array(self.kind, [token.id for token in self.tokenizer.model.tokenize(shown)]).tobytes()
        elif not word or word[0].isspace() or word[-1].isspace():
            ids = None if self.space else self._any(word)
        elif end := _MARKED.fullmatch(word):
            ids = self[end[1]] + self.others[end[2]]
        elif "\n" in word and not any(not line or line[0].isspace() or line[-1].isspace() for line in word.split("\n")):
            first, *lines = word.split("\n")
            ids = self[first] + b"".join(self.others["\n"] + self.others[line] for line in lines)
        else:
            ids = self._any(self.space + word)
        self[word] = ids
        return ids


class TextEncoder:
    """Encode texts with a byte-level BPE of the tokenizers library, each distinct word once.

    Such a tokenizer never joins what stands before a single space with the
    space and what follows it, so a text's ids are those of its space-separated
    words in turn. Texts with other white space next to a space are encoded in
    one piece. The ids equal those of encoding every text as a whole.
    """

    def __init__(self, path: str, most_words: int = 700_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        small = self.tokenizer.get_vocab_size() <= 1 << 16
        self.dtype = np.dtype("<u2" if small else "<u4")
        self.most_words = most_words
        self.words = _Words(self.tokenizer, self.dtype, " ")

    def whole(self, texts: Sequence[str]) -> list[bytes]:
        return [np.array(e.ids, dtype=self.dtype).tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, texts: Sequence[str]) -> list[np.ndarray]:
        """The ids of every text."""
        parts = [text.split(" ") for text in texts]
        firsts = [part.pop(0) for part in parts]
        if len(self.words) + len(self.words.others) > self.most_words:  # words that occur here again are the frequent ones
            again = set().union(*parts).intersection(self.words)
            self.words = _Words(self.tokenizer, self.dtype, " ", {word: self.words[word] for word in again})
        out = []
        for text, first, ids, part in zip(texts, firsts, map(self.words.others.__getitem__, firsts), parts):
            try:
                if part and (not first or first[-1].isspace()):
                    raise TypeError
                ids += b"".join(map(self.words.__getitem__, part))
            except TypeError:  # white space next to a space
                ids = self.whole([text])[0]
            out.append(np.frombuffer(ids, dtype=self.dtype))
        return out


@functools.lru_cache(maxsize=1)
def shared_encoder(path: str) -> TextEncoder:
    """The encoder of this Python worker, kept from task to task with its words."""
    return TextEncoder(path)


def encoded_documents(frames: Iterator, path: str, rows: int = 500) -> Iterator[tuple[list, list[np.ndarray]]]:
    """(ids of documents, token ids with an end id 0 after each document) for slices
    of pandas frames with columns ``doc_id`` and ``text``; null texts are empty."""
    encoder = shared_encoder(path)
    for frame in frames:
        for at in range(0, len(frame), rows):
            part = frame.iloc[at:at + rows]
            texts = [text or "" for text in part["text"].tolist()]
            end = np.zeros(1, dtype=encoder.dtype)
            yield part["doc_id"].tolist(), [np.concatenate([ids, end]) for ids in encoder.encode(texts)]
