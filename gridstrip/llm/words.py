"""Words as integer codes, and the token ids of each distinct word.

For byte-pair tokenizers that drop white space and split letters from
punctuation, a text's ids are the ids of its words one after another.  So a
text becomes an array of word codes, and only distinct words go through the
tokenizer.
"""

from __future__ import annotations

import os

import numpy as np


def load_tokenizer(path: str):
    """The tokenizer in file ``path``; it must encode words independently of each other."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tok = Tokenizer.from_file(path)
    tok.no_truncation()
    tok.no_padding()
    ids = lambda text: tok.encode(text, add_special_tokens=False).ids
    if ids("Ab,\t cd.") != ids("ab") + ids(",") + ids("cd") + ids("."):
        raise ValueError(f"{path} does not encode words one by one")
    return tok


class WordCodes(dict):
    """Maps a word (bytes without white space) to its packed codes.

    Closing commas and full stops get a code of their own and plain words are
    lower-cased, which leaves far fewer distinct words.  ``words`` has the
    distinct words by code.
    """

    def __init__(self) -> None:
        super().__init__()
        self.words: list[str] = []
        self.codes: dict[bytes, bytes] = {}

    def __missing__(self, word: bytes) -> bytes:
        core = word.rstrip(b".,")
        parts = [core, word[len(core) :]] if len(core) < len(word) and core[-1:].isalnum() else [word]
        if parts[0].isalnum():
            parts[0] = parts[0].lower()
        packed = b""
        for part in parts:
            if (code := self.codes.get(part)) is None:
                code = self.codes[part] = len(self.words).to_bytes(4, "little")
                self.words.append(part.decode())
            packed += code
        self[word] = packed
        return packed

    def pack(self, text: str | None) -> bytes:
        """The codes of a text's words as little-endian 32-bit integers; null counts as empty."""
        return b"".join(map(self.__getitem__, (text or "").encode().split()))


class WordEncoder:
    """Token ids of distinct words."""

    def __init__(self, path: str) -> None:
        self.tok = load_tokenizer(path)
        size = self.tok.get_vocab_size()
        self.closes = np.array([(self.tok.id_to_token(i) or "").endswith("</w>") for i in range(size)])

    def normalised(self, word: str) -> str:
        """The word as the tokenizer splits it; some letters become a letter and a mark, which part words."""
        return self.tok.normalizer.normalize_str(word) if self.tok.normalizer else word

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each word has, and all ids in order."""
        plain = np.array([w.isalpha() and (w.isascii() or self.normalised(w).isalpha()) for w in words], bool)
        # A word of letters alone ends with its only closing id, so many of
        # them can share a call.
        letters = [w for w, p in zip(words, plain) if p]
        joined = ["\n".join(letters[i : i + 256]) for i in range(0, len(letters), 256)]
        ids = [e.ids for e in self.tok.encode_batch_fast(joined, add_special_tokens=False)]
        flat = np.array([i for x in ids for i in x], np.uint32)
        counts = np.zeros(len(words), np.int64)
        counts[plain] = np.diff(np.flatnonzero(self.closes[flat]), prepend=-1)
        if plain.all():
            return counts, flat
        rest = [e.ids for e in self.tok.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False)]
        counts[~plain] = [len(x) for x in rest]
        out = np.empty(counts.sum(), np.uint32)
        own = np.repeat(plain, counts)
        out[own] = flat
        out[~own] = np.array([i for x in rest for i in x], np.uint32)
        return counts, out


def spread(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The positions starts[0], starts[0] + 1, ... of all runs, one after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - counts), counts)


class TextEncoder:
    """Token ids of whole texts; remembers the words of earlier ones.

    Forgets them all beyond ``most_words`` distinct words, which bounds memory
    and changes no result.
    """

    def __init__(self, path: str, most_words: int = 1_000_000) -> None:
        self.encoder, self.most_words = WordEncoder(path), most_words
        self.forget()

    def forget(self) -> None:
        self.known = WordCodes()
        self.flat, self.counts, self.starts = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """How many ids each text has, and all ids in order."""
        if len(self.known) > self.most_words:
            self.forget()
        packed = [self.known.pack(t) for t in texts]
        if new := self.known.words[len(self.counts) :]:
            counts, flat = self.encoder.encode(new)
            self.starts = np.concatenate([self.starts, len(self.flat) + np.cumsum(counts) - counts])
            self.counts, self.flat = np.concatenate([self.counts, counts]), np.concatenate([self.flat, flat])
        codes = np.frombuffer(b"".join(packed), np.uint32)
        per_word = self.counts[codes]
        ends = np.concatenate([[0], np.cumsum(per_word)])
        words = np.cumsum([0] + [len(p) // 4 for p in packed])
        return np.diff(ends[words]), self.flat[spread(self.starts[codes], per_word)]
