"""Token ids of whole texts from a byte-level BPE tokenizer file, with a cache of words.

The tokenizer splits a text before it merges bytes, and never inside ``<blanks><word>`` pieces that
start where blanks start. So ids can be looked up piece by piece: each task keeps the ids of the
words it has seen and hands only new ones to the ``tokenizers`` library, many at a time. The ids
equal those of encoding the whole text at once.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, islice

import numpy as np

END = np.zeros(1, "<u4").tobytes()
#: Words that a worker remembers, at about 230 bytes each.
CACHE_WORDS = 600_000
#: What the tokenizer's split pattern counts as white space.
BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PLAIN = re.compile(f" ?[^{BLANK}]+")
PIECE = re.compile(f"[{BLANK}]*[^{BLANK}]+|[{BLANK}]+")
#: A space before another blank or the end; only without one may a text be split at each space.
LOOSE = re.compile(f" (?:[{BLANK}]|$)")
JOINED, TEXTS = 64, 128


def tokenizer_file() -> str:
    """The default tokenizer: byte-level BPE with 50,000 merges, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Ids of texts as little-endian unsigned 32-bit integers, without special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.newline = self.tokenizer.token_to_id("\u010a")  # the vocabulary's name for a newline
        self.known: dict[str, bytes] = {}

    def _learn(self, pieces: list[str]) -> None:
        """Encode new pieces; plain words are joined by newlines, so that one call serves many."""
        plain = [p for p in pieces if PLAIN.fullmatch(p)]
        groups = [plain[i : i + JOINED] for i in range(0, len(plain), JOINED)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(["\n".join(g) for g in groups], add_special_tokens=False), strict=True):
            ids = np.array(found.ids, "<u4")
            data, ends = ids.tobytes(), (4 * np.flatnonzero(ids == self.newline)).tolist()
            starts = [0, *(e + 4 for e in ends)]
            self.known.update(zip(group, map(data.__getitem__, map(slice, starts, [*ends, len(data)])), strict=True))
        rest = [p for p in pieces if not PLAIN.fullmatch(p)]
        found = self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        self.known.update((p, np.array(f.ids, "<u4").tobytes()) for p, f in zip(rest, found, strict=True))

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The ids of each text; NULL is an empty text."""
        for some in batched(texts, TEXTS):
            split = [pieces_of(t) if t else [] for t in some]
            seen = set().union(*split)
            new = [p for p in seen if p not in self.known]
            if len(self.known) + len(new) > CACHE_WORDS:  # make room; common words are among the first that were met
                common = islice(self.known.items(), CACHE_WORDS // 2)
                self.known = dict(common) | {p: self.known[p] for p in seen if p in self.known}
            self._learn(new)
            for pieces in split:
                yield b"".join(map(self.known.__getitem__, pieces))


def pieces_of(text: str) -> list[str]:
    """The parts of a text that the tokenizer handles apart from each other."""
    if LOOSE.search(text):
        return PIECE.findall(text)
    first, *rest = text.split(" ")
    return ([first] if first else []) + [" " + p for p in rest]


@lru_cache(maxsize=1)
def encoder(path: str) -> Encoder:
    """This Python worker's encoder; workers are reused, and so is the cache."""
    return Encoder(path)
