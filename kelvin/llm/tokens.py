"""Token ids of whole texts by a ``tokenizers`` vocabulary file.

A byte-level BPE vocabulary always starts a new token at a single space between
two other characters. Texts are therefore cut there, each distinct piece is
encoded once per worker, and the ids of a text are its pieces' ids in a row: the
same ids as from the whole text, several times faster.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

# A double white space may bind a space to what precedes it; there only safe cuts are made.
DOUBLE_SPACE = re.compile(r"\s\s")
SAFE_CUT = re.compile(r"(?<=\S) (?=\S)")
# Pieces of two generations are remembered per worker, so many in each: about 240 MB.
REMEMBERED = 600_000
# Pieces encoded in one call, as one text.
TOGETHER = 64


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class Encoder:
    """Encodes texts to ids, kept as little-endian unsigned 32-bit integers in bytes."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        # In byte-level vocabularies each character of a token stands for one byte.
        self.width = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.width[i] = len(token)
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        self.marks = {m: np.array(self.tokenizer.encode(m, add_special_tokens=False).ids, "<u4").tobytes() for m in ",."}

    def _encode(self, pieces: list[str]) -> None:
        """Encode pieces that follow a space, many in one text, and divide the ids by their bytes."""
        groups = [pieces[i:i + TOGETHER] for i in range(0, len(pieces), TOGETHER)]
        texts = [" " + " ".join(g) for g in groups]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False), strict=True):
            ids = np.array(encoded.ids, "<u4")
            ends = np.cumsum([len(p.encode()) + 1 for p in group])
            cuts = np.searchsorted(np.cumsum(self.width[ids]), ends, "left") + 1
            raw, start = ids.tobytes(), 0
            for piece, cut in zip(group, (4 * cuts).tolist(), strict=True):
                self.known[piece] = raw[start:cut]
                start = cut

    def _learn(self, pieces: set[str]) -> None:
        """Remember pieces: from the older generation, from the word before a comma or stop, or anew."""
        known, older, marks = self.known, self.older, self.marks
        words, marked = set(), []
        for piece in pieces:
            if piece in older:
                known[piece] = older[piece]
            elif piece[-1] in marks and piece[-2:-1].isalpha():
                word = piece[:-1]
                marked.append(piece)
                if word in older:
                    known[word] = older[word]
                elif word not in known:
                    words.add(word)
            else:
                words.add(piece)
        self._encode(list(words))
        for piece in marked:
            known[piece] = known[piece[:-1]] + marks[piece[-1]]

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each text; null counts as empty."""
        split = []
        for text in texts:
            text = text or ""
            # White space at the edges of a text could merge with a neighbour, so it stays attached.
            plain = not DOUBLE_SPACE.search(text) and not text[:1].isspace() and not text[-1:].isspace()
            split.append(text.split(" ") if plain else SAFE_CUT.split(text))
        if len(self.known) > REMEMBERED:
            self.known, self.older = {}, self.known
        known = self.known
        used = set().union(*(pieces[1:] for pieces in split))
        new = used.difference(known)
        tails = {p[-1] for p in split if len(p) > 1 and p[-1][-1].isspace()} & new
        for piece in tails:
            known[piece] = np.array(self.tokenizer.encode(" " + piece, add_special_tokens=False).ids, "<u4").tobytes()
        self._learn(new - tails)
        at_hand = {piece: known[piece] for piece in used}.__getitem__  # small enough for the CPU's cache
        heads = self.tokenizer.encode_batch_fast([p[0] for p in split], add_special_tokens=False)
        return [np.array(head.ids, "<u4").tobytes() + b"".join(map(at_hand, pieces[1:]))
                for head, pieces in zip(heads, split, strict=True)]


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder for a vocabulary file, kept between tasks."""
    return Encoder(path)


def id_lists(encoded: list[bytes]) -> pa.Array:
    """Encoded texts as an Arrow column of integer lists."""
    ends = np.cumsum([0, *(len(e) // 4 for e in encoded)])
    values = pa.Array.from_buffers(pa.int32(), int(ends[-1]), [None, pa.py_buffer(b"".join(encoded))])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)


def text_slices(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[tuple[pa.Array, list[str | None]]]:
    """Ids and texts of two-column batches, a few rows at a time to bound memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            part = batch.slice(start, rows)
            yield part.column(0), part.column(1).to_pylist()
