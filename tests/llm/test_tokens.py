"""Token files, pieces and counts against the tokenizer libraries and brute force."""

import hashlib
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tillscope.llm.piece_counts import PieceCounter, piece_counts, read_pieces
from tillscope.llm.sentencepiece_codec import PieceCodec, encode_documents, round_trip_digests
from tillscope.llm.token_files import WordTokenizer, pack, read_token_files, unpack, write_token_files
from tillscope.sources.shared import shared_folder

PARTS = ["a", "th", "ing", "É", "é", "İ", "ß", "Σ", "日本", "\u0301", " ", "  ", "\n", "\t", "\x1c", "'s", "'", ".", "12", "\u2581", "<s>", "<|endoftext|>", "😀", "---", "\x00"]


def random_texts(n):
    rng = random.Random(9)
    return ["".join(rng.choice(PARTS) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def test_numbers_of_every_length_come_back():
    for numbers in ([], [0], [255, 256, 65_535, 65_536, 1 << 24, (1 << 32) - 1], list(range(0, 1 << 20, 77))):
        control, data = pack(np.array(numbers, np.uint32))
        assert unpack(control, data, len(numbers)).tolist() == numbers


def test_words_like_the_tokenizer_library(tokenizers, monkeypatch):
    spec = open(f"{tokenizers}/word_bpe_49k.json", encoding="utf-8").read()
    library = Tokenizer.from_str(spec)
    texts = random_texts(3_000) + [None, "", "a" * 100, "a" * 100]
    for slots, most, at_once in ((1 << 21, 1 << 20, 1), (64, 500, 100), (1 << 21, 1 << 20, 4_000)):
        monkeypatch.setattr(WordTokenizer, "SLOTS", slots)
        monkeypatch.setattr(WordTokenizer, "MOST_WORDS", most)
        own = WordTokenizer(spec)
        for start in range(0, len(texts), at_once):
            some = texts[start : start + at_once]
            ids, bounds = own.encode(pa.array(some, pa.string()))
            for text, a, b in zip(some, bounds[:-1], bounds[1:], strict=True):
                assert ids[a:b].tolist() == library.encode(text or "", add_special_tokens=False).ids


def test_token_files_of_odd_documents(spark, odd_docs, no_docs, tokenizers):
    file = f"{tokenizers}/word_bpe_49k.json"
    library, folder, at = Tokenizer.from_file(file), shared_folder(spark), 0
    write_token_files(odd_docs, folder, file, end_id=2)
    got = sorted(read_token_files(spark, folder).collect(), key=lambda r: r.start)
    texts = sorted(odd_docs.select("doc_id", "text").collect(), key=lambda r: (r.doc_id is not None, r.doc_id))
    for r, doc in zip(got, texts, strict=True):
        ids = library.encode(doc.text or "", add_special_tokens=False).ids + [2]
        assert tuple(r) == (doc.doc_id, at, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        at += len(ids)
    write_token_files(no_docs, empty := shared_folder(spark), file, end_id=2)
    assert read_token_files(spark, empty).collect() == []


def test_pieces_like_the_sentencepiece_library(spark, odd_docs, no_docs, tokenizers):
    file = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    codec = PieceCodec(open(file, "rb").read())
    for text in random_texts(3_000):
        assert codec.encode(text) == library.encode(text)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    texts = dict(odd_docs.select("doc_id", "text").collect())
    for r in round_trip_digests(odd_docs, file).collect():
        ids = library.encode(texts[r.doc_id] or "")
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids)))
    encoded = encode_documents(odd_docs, file)
    assert sorted(encoded.columns) == sorted(odd_docs.columns)
    assert all(r.ids == library.encode(r.text or "") for r in encoded.collect())
    assert encode_documents(no_docs, file).collect() == round_trip_digests(no_docs, file).collect() == []


def test_pieces_with_few_remembered_words(odd_docs, tokenizers):
    file = f"{tokenizers}/piece_bpe_32k.model"
    codec, library = PieceCodec(open(file, "rb").read(), remembered=50), sentencepiece.SentencePieceProcessor(model_file=file)
    for text in random_texts(200):
        assert codec.encode(text) == library.encode(text)
    encode = lambda **few: sorted(map(str, encode_documents(odd_docs, file, **few).select("doc_id", "ids").collect()))
    assert encode(remembered=50) == encode()


def greedy(word, starting, continuing):
    at = n = 0
    while at < len(word):
        ends = [e for e in range(len(word), at, -1) if word[at:e] in (continuing if at else starting)]
        if not ends:
            return None
        at, n = ends[0], n + 1
    return n


@pytest.mark.parametrize("seed", range(5))
def test_piece_counts_like_greedy_matching(seed):
    rng = random.Random(seed)
    some = lambda n: {"".join(rng.choice("abc") for _ in range(rng.randint(1, 5))) for _ in range(n)}
    starting, continuing = some(12), some(12)
    counter = PieceCounter(starting, continuing)
    for word in some(300) | {"d", "ad", "abcabcabcabc"}:
        assert counter.count(word) == greedy(word, starting, continuing)


def test_piece_counts_of_odd_documents(odd_docs, no_docs):
    got = {r.doc_id: r[1:] for r in piece_counts(odd_docs, {"w", "t"}, {*"0123456789", "wo"}).collect()}
    assert got[1] == (100, 190 + 100, 0)
    assert got[5] == got[6] == got[7] == (0, 0, 0)
    assert got[8] == (2, 2, 2)
    assert piece_counts(no_docs, {"w"}, set()).collect() == []


def greedy_with_bytes(word, pieces):
    text, at, n = "\u2581" + word, 0, 0
    while at < len(text):
        end = next((e for e in range(min(len(text), at + 64), at, -1) if text[at:e] in pieces), None)
        at, n = (end, n + 1) if end else (at + 1, n + len(text[at].encode()))
    return n


def test_piece_counts_with_a_real_vocabulary(spark, tokenizers):
    file = f"{tokenizers}/piece_bpe_32k.model"
    library = sentencepiece.SentencePieceProcessor(model_file=file)
    pieces = {library.id_to_piece(i) for i in range(library.get_piece_size()) if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
    counter = PieceCounter(*read_pieces(file))
    assert counter.count("2024") == len(library.encode("2024")) == 5
    odd = ["ñandú", "ça", "años", "¿qué?", "今天天气很好我们去公园散步吧", "ภาษาไทย", "😀x", "a\u2581b", "\u2581", "\x00", "\U00013000"]
    for word in odd + [w for text in random_texts(3_000) for w in text.split()]:
        assert counter.count(word) == greedy_with_bytes(word, pieces), word
    docs = spark.createDataFrame([(1, "2024 2024"), (2, " ".join(odd[:5]))], "doc_id bigint, text string")
    got = {r.doc_id: r[1:] for r in piece_counts(docs, *read_pieces(file)).collect()}
    assert got == {1: (2, 10, 0), 2: (5, sum(greedy_with_bytes(w, pieces) for w in odd[:5]), 0)}
