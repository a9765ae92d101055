"""Token ids against the tokenizer itself."""
import hashlib
import os
import random
import zlib

import numpy as np
import pytest
from leakledger.llm import lexicon, token_shards, tokens

TEXTS = ["", " ", "\n", "a", " a", "a ", "a  b", "a\n\nb", "it's. He'll, go", "x.y,z", "3.14", "...", "a .b",
         "<|endoftext|>", "a<|endoftext|> b", "tab\tand nbsp", "日本語 テスト。", "end\t", "\x00", "a\x1c b",
         "é.", "_.", "½.", "١٢,", "'s", "a 's", "\r\n x", "no-space" * 50, "🙂.🙂, ok"]


@pytest.fixture(scope="module")
def tokenizer():
    return tokens.load_tokenizer(tokens.byte_bpe_path())


def whole(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_words_encode_as_within_the_text(tokenizer):
    encode = tokens.Encoder(tokens.library_encode(tokenizer))
    pick = random.Random(1)
    signs = [" ", "\n", ".", ",", "'s", "a", "É", "7", "\t", "#", "_", "the", " ", "<|endoftext|>", "́"]
    texts = TEXTS + ["".join(pick.choices(signs, k=pick.randint(1, 12))) for _ in range(3000)]
    for text in texts:
        assert np.frombuffer(encode(text), "<u4").tolist() == whole(tokenizer, text), repr(text)


def test_lexicon_finds_its_words_only():
    words = ["a", "ab", "abc", "b", "bc", "tap", "taps", "top", "tops", ""]
    entries = {w.encode(): np.arange(len(w) + 1, dtype="<u4").tobytes() for w in words}
    lex = lexicon.Lexicon(lexicon.compile_lexicon(entries))
    for word in words:
        assert lex.find(word.encode()) == entries[word.encode()]
    for word in ("ta", "tapss", "c", "abcd", "to"):
        assert lex.find(word.encode()) is None
    assert lexicon.Lexicon(lexicon.compile_lexicon({})).find(b"a") is None


def test_round_trip_equals_the_tokenizer(spark, documents, tokenizer):
    path = tokens.byte_bpe_path()
    image = lexicon.build(documents, path, limit=20)
    got = {r["doc_id"]: r for r in lexicon.round_trip(documents, image, path).collect()}
    for row in documents.collect():
        ids = whole(tokenizer, row["text"])
        found = got[row["doc_id"]]
        assert found["n_tokens"] == len(ids)
        assert found["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        text = tokenizer.decode(ids, skip_special_tokens=False)
        assert found["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert lexicon.round_trip(documents.limit(0), image, path).count() == 0


def test_wavelet_matrix_answers_like_a_list():
    ids = np.random.default_rng(3).integers(0, 300, 5000).astype(np.uint32)
    matrix = token_shards.WaveletMatrix.of(ids)
    assert matrix.ids().tolist() == ids.tolist()
    for at in (0, 1, 511, 512, 513, 4999):
        assert matrix.access(at) == ids[at]
    for token in (0, 7, 299, 300, 70000):
        places = np.flatnonzero(ids == token)
        assert matrix.count(token) == len(places)
        assert matrix.count(token, 100, 3000) == ((places >= 100) & (places < 3000)).sum()
        for k in range(0, len(places), 5):
            assert matrix.occurrence(token, k) == places[k]


def test_shards_hold_every_document_in_order(spark, documents, tokenizer, workdir):
    path = os.path.join(workdir, "shards")
    token_shards.write_shards(documents, path, tokens.byte_bpe_path(), 2, shard_tokens=1000, partitions=3)
    got = token_shards.read_documents(spark, path).orderBy("doc_id").collect()
    start = 0
    for row, found in zip(documents.orderBy("doc_id").collect(), got, strict=True):
        ids = np.array([*whole(tokenizer, row["text"]), 2], "<u4")
        assert tuple(found) == (row["doc_id"], start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = os.path.join(workdir, "none")
    token_shards.write_shards(documents.limit(0), empty, tokens.byte_bpe_path(), 2)
    assert token_shards.read_documents(spark, empty).count() == 0
