"""BPE over a compiled lexicon: frequent words sit in a minimal acyclic transducer."""

from __future__ import annotations

import mmap
import struct
import tempfile
from hashlib import sha256

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leakledger.llm import tokens
from leakledger.llm.common import append_columns, per_worker
from leakledger.session import drop_scratch, scratch_table

_BYTE = [bytes([i]) for i in range(256)]


def compile_lexicon(entries: dict[bytes, bytes]) -> bytes:
    """File image of the smallest automaton that accepts the words and yields their ids.

    Words with equal endings share states. The number of words that sort before an accepted
    word, summed along its path, is the word's place in the table of ids.
    """
    words = sorted(entries)
    states, counts, known = [], [], {}
    path = [[False, []]]

    def close(upto: int, word: bytes) -> None:
        while len(path) > upto + 1:
            final, edges = path.pop()
            key = (final, tuple(edges))
            if key not in known:
                known[key] = len(states)
                states.append(key)
                counts.append(final + sum(counts[t] for _, t in edges))
            path[-1][1].append((word[len(path) - 1], known[key]))

    last = b""
    for word in words:
        shared = 0
        while shared < min(len(last), len(word)) and last[shared] == word[shared]:
            shared += 1
        close(shared, last)
        path += [[False, []] for _ in range(len(word) - shared)]
        path[-1][0] = True
        last = word
    close(0, last)
    states.append((path[0][0], tuple(path[0][1])))
    first, final, labels, targets, skips = [0], bytearray(), bytearray(), [], []
    for is_final, edges in states:
        before = int(is_final)
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            skips.append(before)
            before += counts[target]
        final.append(is_final)
        first.append(len(targets))
    ends = np.cumsum([0, *(len(entries[w]) for w in words)])
    numbers = [np.asarray(x, np.uint32).tobytes() for x in (first, targets, skips, ends)]
    return b"".join([struct.pack("<3I", len(states), len(targets), len(words)), *numbers,
                     bytes(final), bytes(labels), *(entries[w] for w in words)])


class Lexicon:
    """A compiled lexicon, memory-mapped from an unnamed file of this process."""

    def __init__(self, image: bytes):
        with tempfile.TemporaryFile() as file:
            file.write(image)
            file.flush()
            self.map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        states, edges, words = struct.unpack_from("<3I", self.map)
        view, at = memoryview(self.map), 12

        def numbers(count: int) -> memoryview:
            nonlocal at
            at += 4 * count
            return view[at - 4 * count:at].cast("I")

        self.first, self.targets = numbers(states + 1), numbers(edges)
        self.skips, self.ends = numbers(edges), numbers(words + 1)
        self.final, self.labels, self.ids = at, at + states, at + states + edges
        self.root = states - 1

    def find(self, word: bytes) -> bytes | None:
        """The word's ids, or None if the lexicon doesn't hold it."""
        state, place, labels, first = self.root, 0, self.labels, self.first
        for byte in word:
            edge = self.map.find(_BYTE[byte], labels + first[state], labels + first[state + 1])
            if edge < 0:
                return None
            place += self.skips[edge - labels]
            state = self.targets[edge - labels]
        if not self.map[self.final + state]:
            return None
        return self.map[self.ids + self.ends[place]:self.ids + self.ends[place + 1]]


def frequent_words(documents: DataFrame, limit: int, least: int = 16) -> list[str]:
    """The most frequent words of all texts, at most limit, each with the white space before it.

    Words found fewer than least times are left out. A histogram of the counts, in steps of
    an eighth of a power of two, gives the count from which the words fit the limit, so
    only those reach the driver.
    """
    words = documents.select(F.explode(F.split("text", tokens.CUT)).alias("word"))
    counts, path = scratch_table(
        words.where(F.length("word").between(1, tokens.MAX_LENGTH)).groupBy("word").count()
        .where(F.col("count") >= least), "word-counts")
    counts = counts.withColumn("step", F.floor(8 * F.log2("count")))
    from_step, total = None, 0
    for row in sorted(counts.groupBy("step").agg(F.count("*").alias("n")).collect(), reverse=True):
        total += row["n"]
        if total > limit:
            break
        from_step = row["step"]
    found = [] if from_step is None else \
        [r["word"] for r in counts.where(F.col("step") >= from_step).select("word").collect()]
    drop_scratch(documents.sparkSession, path)
    return found


def build(documents: DataFrame, tokenizer_path: str, limit: int = 50_000) -> bytes:
    """Lexicon of the texts' most frequent words with the tokenizer's ids."""
    words = frequent_words(documents, limit)
    encode = tokens.library_encode(tokens.load_tokenizer(tokenizer_path))
    return compile_lexicon({w.encode(): encode(w) for w in words})


def token_bytes(tokenizer) -> list[bytes]:
    """The bytes that each id stands for."""
    of = {c: b for b, c in enumerate(tokens.byte_characters())}
    special = {i for i, t in tokenizer.get_added_tokens_decoder().items()}
    table = [b""] * (max(tokenizer.get_vocab().values()) + 1)
    for token, i in tokenizer.get_vocab().items():
        table[i] = token.encode() if i in special else bytes(of[c] for c in token)
    return table


#: Words that a codec remembers beside its lexicon, and parts of words.
WORDS, PARTS = 500_000, 50_000


class Codec:
    """Encodes with the lexicon, and with the tokenizer's merges where a word isn't in it."""

    def __init__(self, tokenizer_path: str, image: bytes):
        tokenizer = tokens.load_tokenizer(tokenizer_path)
        lexicon, merge = Lexicon(image), tokens.library_encode(tokenizer, PARTS)

        def encode(word: str) -> bytes:
            ids = lexicon.find(word.encode("utf-8", "replace"))
            return merge(word) if ids is None else ids

        self.encode = tokens.Encoder(encode, WORDS)
        self.bytes = token_bytes(tokenizer)
        self.names = [str(i) for i in range(len(self.bytes))]

    def decode(self, ids: list[int]) -> str:
        """The text of some ids, special tokens included."""
        return b"".join(map(self.bytes.__getitem__, ids)).decode("utf-8", "replace")


def _codec(path: str, sent) -> Codec:
    return per_worker("codec", f"{path} {sent.id}", lambda: Codec(path, sent.value))


class _Sent:
    """A broadcast lexicon with a key that tells it from others."""

    def __init__(self, documents: DataFrame, image: bytes):
        self.broadcast = documents.sparkSession.sparkContext.broadcast(image)
        self.id = sha256(image).hexdigest()

    @property
    def value(self) -> bytes:
        return self.broadcast.value


def encode(documents: DataFrame, image: bytes, tokenizer_path: str) -> DataFrame:
    """documents with ids, the byte-level BPE ids of the whole text; none for a null text.

    Strings of special tokens in a text become those tokens, as in the tokenizer.
    """
    sent = _Sent(documents, image)

    def compute(texts: list) -> tuple:
        codec = _codec(tokenizer_path, sent)
        return ([np.frombuffer(codec.encode(t), "<u4").astype(np.int32) for t in texts],)

    return append_columns(documents, "text", compute, "ids array<int>")


def round_trip(documents: DataFrame, image: bytes, tokenizer_path: str) -> DataFrame:
    """documents with n_tokens, ids_sha256 (of the decimal ids joined by commas) and
    decoded_sha256 (of the text decoded from the ids): fingerprints that show whether two
    encodings agree and whether a text survives encoding.
    """
    sent = _Sent(documents, image)

    def compute(texts: list) -> tuple:
        codec = _codec(tokenizer_path, sent)
        counts, of_ids, of_texts = [], [], []
        for text in texts:
            ids = np.frombuffer(codec.encode(text), "<u4").tolist()
            counts.append(len(ids))
            names = ",".join(map(codec.names.__getitem__, ids))
            of_ids.append(sha256(names.encode()).hexdigest())
            of_texts.append(sha256(codec.decode(ids).encode()).hexdigest())
        return counts, of_ids, of_texts

    return append_columns(documents, "text", compute,
                          "n_tokens long, ids_sha256 string, decoded_sha256 string")
