"""Token ids of whole texts, with a memory of the words met before.

Byte-pair encoding works inside the pieces that a tokenizer's pattern cuts a
text into, and no piece reaches across a blank that stands before a word. A
text can therefore be encoded chunk by chunk, each chunk once, and the ids are
those of the whole text. Running prose repeats most of its words, so most
chunks come from memory.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import regex

#: A blank or line end that is followed by anything but white space opens a new chunk.
_BEFORE_WORD = re.compile(r"(?=[ \n]\S)")
_LONG_SPACE = re.compile(r"\s\s|\0")
#: A chunk whose only white space is its first character.
_ONE_SPACE = re.compile(r"[ \n][!-~\xa1-\xff]+")

#: The published patterns by which the two kinds of tokenizer cut their pieces.
_KEEPS_SPACE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
_DROPS_SPACE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class ChunkEncoder:
    """Encodes texts with a `tokenizers` file as little-endian unsigned 32-bit ids.

    `drops_space` says which kind of file it is: one that lower-cases and throws
    white space away, or a byte-level one that keeps every byte. At most about `memory`
    chunks are remembered, in a newer and an older half. When the newer half is full, it
    becomes the older one; chunks that are met again move back, and the others are
    forgotten with it. Strings of special
    tokens inside a text are ordinary text.
    """

    def __init__(self, path: str, drops_space: bool, memory: int = 600_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.drops_space = drops_space
        self.memory = memory
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.edge = np.zeros(max(vocabulary.values()) + 1, bool)
        if drops_space:
            self.edge[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        else:
            blank, self.line_end = (self.tokenizer.id_to_token(self._ids(" ")[0]), self._ids("\n")[0])
            self.edge[[i for token, i in vocabulary.items() if token.startswith(blank)]] = True
            self.edge[self.line_end] = True

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def chunks(self, text: str) -> list[str]:
        if not self.drops_space:
            if _LONG_SPACE.search(text):
                return _BEFORE_WORD.split(text)
            return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            pass  # composed characters and letters whose lower case depends on their neighbours stay as they are
        else:
            text = text.lower()
        return text.replace("\n", " ").split(" ")

    def _pieces(self, chunk: str) -> list[str]:
        """What the tokenizer's pattern makes of a chunk; a word with one sign after it is the usual case."""
        word = chunk if self.drops_space else chunk[1:]
        if word.isascii() and (self.drops_space or chunk[:1] == " "):
            if word.isalpha():
                return [chunk]
            if word[:-1].isalpha() and word[-1] in ".,;:!?":
                return [chunk[:-1], chunk[-1]]
        try:
            chunk.encode("latin-1")
        except UnicodeEncodeError:
            return [chunk]
        return (_DROPS_SPACE if self.drops_space else _KEEPS_SPACE).findall(chunk)

    def _unknown(self, chunks: set[str]) -> set[str]:
        """Those that must be encoded; what the older half still has moves to the newer one."""
        chunks = chunks.difference(self.known)
        again = {chunk for chunk in chunks if chunk in self.older}
        self.known.update((chunk, self.older[chunk]) for chunk in again)
        return chunks - again

    def _learn(self, new: set[str]) -> None:
        if not self.drops_space:
            plain = list(filter(_ONE_SPACE.fullmatch, new))
            self._learn_joined(plain, "")
            new = new.difference(plain)
        pieces = {chunk: self._pieces(chunk) for chunk in new}
        missing = self._unknown({p for found in pieces.values() for p in found})
        words = [p for p in missing if p.isalpha() and self._is_latin(p)]
        if self.drops_space:
            self._learn_joined(words, " ")
        else:
            self._learn_joined(words, "\n")
            spaced = [p for p in missing if p[0] == " " and p[1:].isalpha() and self._is_latin(p)]
            self._learn_joined(spaced, "")
            words += spaced
        others = list(missing.difference(words))
        for piece, found in zip(others, self.tokenizer.encode_batch_fast(others, add_special_tokens=False)):
            self.known[piece] = np.array(found.ids, "<u4").tobytes()
        for chunk, found in pieces.items():
            if len(found) != 1 or found[0] != chunk:
                self.known[chunk] = b"".join([self.known[p] for p in found])

    @staticmethod
    def _is_latin(piece: str) -> bool:
        return piece.isascii() or max(piece) <= "\xff"

    def _learn_joined(self, pieces: list[str], joint: str, group: int = 256) -> None:
        """Encode pieces many at a time and tell their ids apart by the tokens at their edges."""
        groups = [pieces[i:i + group] for i in range(0, len(pieces), group)]
        for words, found in zip(groups, self.tokenizer.encode_batch_fast(
                [joint.join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            if joint == "\n":
                ends = np.append(np.flatnonzero(ids == self.line_end), len(ids))
                starts = np.append(0, ends[:-1] + 1)
            elif joint:
                ends = np.flatnonzero(self.edge[ids]) + 1
                starts = np.append(0, ends[:-1])
            else:
                starts = np.flatnonzero(self.edge[ids])
                ends = np.append(starts[1:], len(ids))
            if len(starts) != len(words):
                raise ValueError("this tokenizer file cuts texts in another way; its words can't be told apart")
            raw = ids.tobytes()
            self.known.update(zip(words, [raw[a:b] for a, b in zip((4 * starts).tolist(), (4 * ends).tolist())]))

    def encode(self, texts: Iterable[str | None], batch_chars: int = 1_000_000) -> Iterator[bytes]:
        """The ids of each text, in order; a null text has none."""
        batch: list[list[str]] = []
        size = 0
        for text in texts:
            batch.append(self.chunks(text) if text else [])
            size += len(text or "")
            if size >= batch_chars:
                yield from self._encode_chunks(batch)
                batch, size = [], 0
        yield from self._encode_chunks(batch)

    def _encode_chunks(self, batch: list[list[str]]) -> Iterator[bytes]:
        if len(self.known) > self.memory // 2:
            self.older, self.known = self.known, {}
        new = self._unknown(set().union(*batch))
        if new:
            self._learn(new)
        for chunks in batch:
            yield b"".join(map(self.known.__getitem__, chunks))


_encoders: dict[tuple[str, bool], ChunkEncoder] = {}


def encoder(path: str, drops_space: bool) -> ChunkEncoder:
    """This Python process's encoder for a file, kept from task to task."""
    key = (path, drops_space)
    if key not in _encoders:
        _encoders[key] = ChunkEncoder(path, drops_space)
    return _encoders[key]
