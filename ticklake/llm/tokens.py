"""Byte-level BPE encoding of whole texts with the tokenizers library, each distinct word encoded once.

The split pattern of these vocabularies never joins a word with what precedes
its leading blank, nor a comma, full stop or line feed with the letters before
it. So a text can be cut there, and the ids of equal parts are the same
wherever they stand.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from typing import TYPE_CHECKING

import numpy as np

if TYPE_CHECKING:
    from tokenizers import Tokenizer

#: Distinct parts a worker remembers (some 200 bytes each); later ones are encoded each time.
REMEMBERED = 600_000

#: Unicode white space as code points, first and last of each range.
_WHITE = ((0x09, 0x0D), (0x20, 0x20), (0x85, 0x85), (0xA0, 0xA0), (0x1680, 0x1680), (0x2000, 0x200A),
          (0x2028, 0x2029), (0x202F, 0x202F), (0x205F, 0x205F), (0x3000, 0x3000))
_SPACE = "".join(f"{chr(a)}-{chr(b)}" for a, b in _WHITE)
_PARTS = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]")
_WORD = re.compile(rf" [^\x00{_SPACE}]+")
_OTHER, _LETTER, _BLANK, _STOP, _RARE = range(5)


@lru_cache(maxsize=1)
def _simple_pairs() -> tuple[np.ndarray, np.ndarray]:
    """Class of every code point, and which pairs of neighbouring classes allow the simple cut."""
    kinds = np.fromiter((_LETTER if chr(c).isalnum() else _OTHER for c in range(0x110000)), np.uint8, 0x110000)
    for a, b in _WHITE:
        kinds[a:b + 1] = _RARE
    kinds[[0x20, 0x0A]], kinds[[0x2C, 0x2E]], kinds[0] = _BLANK, _STOP, _RARE
    fine = np.ones((5, 5), bool)
    fine[_RARE] = fine[:, _RARE] = fine[_BLANK, _BLANK] = False
    fine[:, _STOP] = np.arange(5) == _LETTER
    return kinds, fine.ravel()


def parts(text: str) -> list[str]:
    """Keys of the parts of a text: a word stands for itself after a blank, with a NUL before it for itself alone."""
    kinds, fine = _simple_pairs()
    kind = kinds[np.frombuffer(f"\n{text}\n".encode("utf-32-le", "surrogatepass"), np.uint32)]
    if not fine[kind[:-1] * np.uint8(5) + kind[1:]].all():
        return [p[1:] if _WORD.fullmatch(p) else "\0" + p for p in _PARTS.findall(text)]
    return ("\0" + text.replace(",", " \0,").replace(".", " \0.").replace("\n", " \0\n \0")).split(" ")


class PartEncoder:
    """Texts to the ids of a byte-level tokenizer, as little-endian 32-bit integers."""

    remembered = REMEMBERED

    def __init__(self, tokenizer: Tokenizer):
        # Spark runs a task for each core; more threads in each would only hold more memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer, self._known = tokenizer, {"\0": b""}
        vocabulary = tokenizer.get_vocab()
        self._opens = np.zeros(max(vocabulary.values()) + 1, bool)  # ids that begin with a blank
        self._opens[[i for token, i in vocabulary.items() if token[:1] == "Ġ"]] = True

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [e.ids for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Ids of each word after a blank. They are encoded in rows: only a word's first id begins with a blank."""
        rows = [" " + " ".join(words[k:k + 500]) for k in range(0, len(words), 500)]
        ids = np.array([i for row in self._ids(rows) for i in row], "<u4")
        cuts = (np.append(np.flatnonzero(self._opens[ids]), len(ids)) * 4).tolist()
        data = ids.tobytes()
        return [data[a:b] for a, b in zip(cuts, cuts[1:])]

    def encode_alone(self, texts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in self._ids(texts)]

    def forget(self) -> None:
        """Free the remembered parts, for the next user of this worker's memory."""
        self._known = {"\0": b""}

    def __call__(self, texts: list[str]) -> list[bytes]:
        known, cut = self._known, [parts(t) for t in texts]
        new = set().union(*cut).difference(known)
        words, alone = [k for k in new if k[:1] != "\0"], [k for k in new if k[:1] == "\0"]
        found = dict(zip(words, self.encode_words(words))) | dict(zip(alone, self.encode_alone([k[1:] for k in alone])))
        if len(known) + len(found) <= self.remembered:
            known.update(found)
            return [b"".join(map(known.__getitem__, keys)) for keys in cut]
        return [b"".join([known.get(k) or found.get(k, b"") for k in keys]) for keys in cut]


def groups(texts: list[str | None], size: int = 1 << 19) -> Iterable[list[str]]:
    """Runs of texts of about ``size`` characters; null counts as empty."""
    run, chars = [], 0
    for text in texts:
        run.append(text or "")
        chars += len(run[-1])
        if chars >= size:
            yield run
            run, chars = [], 0
    if run:
        yield run
