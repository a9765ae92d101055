"""Byte-level BPE of texts, word by word with remembered results."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable

#: Words that one worker remembers, and the longest of them.
MAX_KNOWN, MAX_LENGTH = 1_000_000, 64

#: White space that rarely occurs, and pairs of the usual kinds.
_UNUSUAL = ["\0", "  ", " \n", "\n ", "\n\n",
            *(c for c in map(chr, range(0x3001)) if c.isspace() and c not in " \n")]
#: A word that may follow a line feed, and ASCII signs but the apostrophe after it.
_PLAIN = re.compile(r"(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@[-`{-~]*)")

#: Places where a space or line feed follows something else than white space, also for
#: Spark's split(). The tokenizer never joins what such a place separates, so the parts
#: between them are encoded alone as within the text.
CUT = r"(?<=\S)(?=[ \n])"
_CUT = re.compile(CUT)


def byte_bpe_path(folder: str | None = None) -> str:
    """The byte-level tokenizer's file; the folder defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def load_tokenizer(path: str):
    """The tokenizer without truncation and padding, as one thread."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def byte_characters() -> list[str]:
    """The character that stands for each byte in byte-level vocabularies: printable bytes
    are themselves, the others follow in order from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(256, 512))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def library_encode(tokenizer, most: int = MAX_KNOWN) -> Callable[[str], bytes]:
    """Encodes a word to ids as little-endian unsigned 32-bit integers.

    The tokenizer always splits a line feed, a plain word and the signs after it from each
    other. So each of them goes straight to the tokenizer's merges, once for all words that
    differ in the others (at most `most` are remembered); all else passes through the whole
    tokenizer.
    """
    merges, letters, known = tokenizer.model.tokenize, byte_characters(), {}
    written, space, line_feed = dict(enumerate(letters)), letters[32], letters[10]

    def part(text: str) -> bytes:
        ids = known.get(text)
        if ids is None:
            if text.isascii():
                plain = text.replace(" ", space).replace("\n", line_feed)
            else:
                plain = text.encode().decode("latin-1").translate(written)
            ids = array("I", [t.id for t in merges(plain)]).tobytes()
            if len(known) > most:
                known.clear()
            if len(text) <= MAX_LENGTH:
                known[text] = ids
        return ids

    def encode(word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if not plain:
            found = tokenizer.encode_batch_fast([word], add_special_tokens=False)
            return array("I", found[0].ids).tobytes()
        before, stem, signs = plain.groups()
        ids = part(stem)
        if signs:
            ids += part(signs)
        return part(before) + ids if before else ids

    return encode


class _Remembered(dict):
    """Ids by word; a word that isn't there is encoded when it is asked for."""

    def __init__(self, encode: Callable[[str], bytes]):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        ids = self.encode(word)
        if len(word) <= MAX_LENGTH:
            self[word] = ids
        return ids


class Encoder:
    """Encodes whole texts, cut at the places of CUT, and remembers the ids of their words."""

    def __init__(self, encode: Callable[[str], bytes], most: int = MAX_KNOWN):
        self.most = most
        self.whole = _Remembered(encode)
        # most texts are split at spaces, which their words are remembered without
        self.after_space = _Remembered(lambda w: encode(w if w[:1] == "\n" else " " + w))

    def __call__(self, text: str | None) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers; none for null."""
        for known in (self.whole, self.after_space):
            if len(known) > self.most:
                known.clear()
        if not text:
            return b""
        if any(x in text for x in _UNUSUAL):
            return b"".join(map(self.whole.__getitem__, _CUT.split(text)))
        first, *others = text.replace("\n", " \n").split(" ")
        return (self.whole[first] if first else b"") + b"".join(map(self.after_space.__getitem__, others))
