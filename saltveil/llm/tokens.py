"""Token ids of whole texts, exactly as the ``tokenizers`` library gives them.

Corpus text repeats its words, so a text is cut at single spaces, where neither a
byte-level nor a word-level BPE vocabulary lets a token cross, and each distinct piece is
encoded once per worker. Single line breaks are cut as well: the word after one becomes a
piece of its own, instead of a rare pair with the word before. Texts where a cut could change
the result (runs of spaces under a byte-level vocabulary, special tokens) go to the library whole.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from string import punctuation

import numpy as np
from tokenizers import Tokenizer

#: Distinct pieces remembered per worker (about 200 bytes each).
REMEMBERED_PIECES = 1_000_000
#: Characters encoded together, which bounds a worker's memory.
CHUNK_CHARS = 1_000_000

#: Byte-level vocabularies write bytes that don't print as the letters from U+0100 on.
BYTE_LETTERS = {b: 256 + i for i, b in enumerate(
    b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or 174 <= b))}

#: Begins a piece that follows a line break instead of a space.
BREAK = "\0"

_open: dict[tuple[str, int], "PieceEncoder"] = {}


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file, by default in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _plain(word: str) -> str:
    """The word if it holds only letters below U+0100, else an empty string."""
    return word if word.isalpha() and (word.isascii() or max(word) < "\u0100") else ""


class Remembered(dict):
    """The ids of pieces, each encoded when it is first asked for."""

    def __init__(self, encode: Callable[[str], bytes], known: dict[str, bytes] | None = None):
        super().__init__(known or {})
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.encode(piece)
        return ids


class PieceEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, remembering about ``remembered`` pieces."""

    def __init__(self, path: str, remembered: int = REMEMBERED_PIECES):
        self.remembered = remembered
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.library = Tokenizer.from_file(path)
        # The library's own memory of words costs more than it saves beside this one.
        self.library.model._resize_cache(1)
        self.specials = [t.content for t in self.library.get_added_tokens_decoder().values()]
        # A byte-level vocabulary keeps white space: a piece carries the space before it.
        self.lead = " " if self.library.encode("a b", add_special_tokens=False).tokens[1][0] == "Ġ" else ""
        self.bytes_of = [i.to_bytes(4, "little") for i in range(self.library.get_vocab_size())]
        self.newline = self._encode_text("\n")
        self.marks = Remembered(self._encode_text)
        self.ids = Remembered(self._encode_piece)

    def _encode_text(self, text: str) -> bytes:
        return np.array(self.library.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes()
                for e in self.library.encode_batch(texts, add_special_tokens=False)]

    def _whole(self, text: str) -> bool:
        return (self.lead and "  " in text) or BREAK in text or any(s in text for s in self.specials)

    def _cut(self, text: str) -> list[str]:
        """The text between its single spaces and, where white space is kept, lone line breaks."""
        if not self.lead:
            return text.replace("\n", " ").split(" ")
        if "\n" in text and not any(
                not line or line[0].isspace() or line[-1].isspace() for line in text.split("\n")):
            text = text.replace("\n", " " + BREAK)
        return text.split(" ")

    def _encode_piece(self, piece: str) -> bytes:
        if not piece:
            return self._encode_text(self.lead)
        after = piece[0] == BREAK
        # Punctuation after letters is always a token run of its own.
        word = piece.rstrip(punctuation)
        if word != piece and (word[1:] if after else word).isalpha():
            return self.ids[word] + self.marks[piece[len(word):]]
        if letters := _plain(piece[1:] if after else piece):
            return self.newline + self._encode_word(letters, "") if after else self._encode_word(letters, self.lead and "Ġ")
        return self._encode_text("\n" + piece[1:] if after else self.lead + piece)

    def _encode_word(self, letters: str, before: str) -> bytes:
        """One word of letters, which is one token run: the model alone decides."""
        if not self.lead:
            letters = letters.lower()
        if not letters.isascii():
            letters = letters.encode().decode("latin-1").translate(BYTE_LETTERS)
        return b"".join([self.bytes_of[t.id] for t in self.library.model.tokenize(before + letters)])

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        out: list[bytes] = [b""] * len(texts)
        whole = [i for i, t in enumerate(texts) if self._whole(t)]
        for i, ids in zip(whole, self._encode([texts[i] for i in whole])):
            out[i] = ids
        skip = set(whole)
        cut = [(i, self._cut(t)) for i, t in enumerate(texts) if t and i not in skip]
        # The first piece has no space before it, so it is encoded on its own.
        first = self._encode([pieces.pop(0) for _, pieces in cut])
        if len(self.ids) > self.remembered:
            # Short pieces recur most.
            short = {p: i for p, i in self.ids.items() if len(p) < 9}
            self.ids = Remembered(self._encode_piece, short if len(short) < self.remembered // 2 else None)
            self.marks.clear()
        for (i, pieces), head in zip(cut, first):
            out[i] = head + b"".join(map(self.ids.__getitem__, pieces))
        return out


def encoder(path: str, remembered: int = REMEMBERED_PIECES) -> PieceEncoder:
    """The worker's encoder for a vocabulary file."""
    key = path, remembered
    if key not in _open:
        _open[key] = PieceEncoder(path, remembered)
    return _open[key]


def chunks(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    """(first position, texts) of runs of about CHUNK_CHARS characters; NULL counts as empty."""
    start, size, run = 0, 0, []
    for i, text in enumerate(texts):
        run.append(text or "")
        size += len(run[-1])
        if size >= CHUNK_CHARS:
            yield start, run
            start, size, run = i + 1, 0, []
    if run:
        yield start, run
