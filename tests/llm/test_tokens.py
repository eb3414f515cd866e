"""Encoders, token files, counts and packing against the libraries themselves."""

from __future__ import annotations

import collections
import io
import random
import tempfile
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from churnkit.llm import packing, token_counts, token_files
from churnkit.llm.piece_codec import PieceCodec
from churnkit.llm.tokenizing import WordEncoder, tokenizer_file
from made_up import prose

PARTS = ["a", "b", "the", "ing", " ", " ", "  ", "\n", "\t", "!", "1", "'s", "é", "é", "\x1c", "\xa0", "Σ", "漢", "😀",
         "<|endoftext|>", "▁", "aaaa", "--", "\x00"]


def odd_texts(count: int) -> list[str]:
    rng = random.Random(5)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 20))) for _ in range(count)] + ["a" * 3000, " " * 500]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_as_whole_texts(name):
    path, texts = tokenizer_file(name), odd_texts(3000)
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    encoder = WordEncoder(path, memo_words=50)  # small, so that it is renewed
    got = [i for k in range(0, len(texts), 100) for i in encoder.encode(texts[k:k + 100])]
    assert [np.frombuffer(i, "<u4").tolist() for i in got] == expected
    assert encoder.encode([None, ""]) == [b"", b""]


def test_pieces_as_the_library():
    path, texts = tokenizer_file("piece_bpe_32k.model"), odd_texts(3000)
    library, codec = sentencepiece.SentencePieceProcessor(model_file=path), PieceCodec(path)
    for text, got, expected in zip(texts, codec.encode(texts), library.encode(texts, add_bos=True, add_eos=True)):
        assert got.tolist() == expected, repr(text)
        assert codec.decode(got) == library.decode(expected)


def test_frames_give_single_documents_and_notice_damage():
    out = io.BytesIO()
    writer = token_files.FrameWriter(out, frame_bytes=400)
    docs = {k: np.arange(k % 70, dtype="<u4") for k in range(0, 200, 2)}
    for key, ids in docs.items():
        writer.add(key, ids.tobytes())
    writer.close()
    reader = token_files.FrameReader(io.BytesIO(out.getvalue()))
    assert [(k, i.tolist()) for k, i in reader] == [(k, i.tolist()) for k, i in docs.items()]
    assert all([i.tolist() for i in reader.get(k)] == [docs[k].tolist()] for k in docs) and reader.get(7) == []
    damaged = bytearray(out.getvalue())
    damaged[40] ^= 1
    with pytest.raises(Exception):
        list(token_files.FrameReader(io.BytesIO(bytes(damaged))))


def test_token_files_round_trip(spark, odd_docs, no_docs):
    path = tokenizer_file("byte_bpe_50k.json")
    out = tempfile.mkdtemp(prefix="tokens-") + "/out"
    token_files.write_token_files(odd_docs, path, 0, out, file_text_bytes=50_000)
    got = sorted(token_files.read_token_files(spark, out).collect(), key=lambda r: r.start)
    rows = sorted(odd_docs.select("doc_id", "text").collect(), key=lambda r: (r[0] is not None, r[0], r[1] or ""))
    library, start = Tokenizer.from_file(path), 0
    assert [r.doc_id for r in got] == [r.doc_id for r in rows]
    for r, row in zip(got, rows):
        ids = np.array([*library.encode(row.text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    empty = tempfile.mkdtemp(prefix="tokens-") + "/out"
    token_files.write_token_files(no_docs, path, 0, empty)
    assert token_files.read_token_files(spark, empty).count() == 0


def test_counts_are_cached_by_content(spark, odd_docs, no_docs):
    path, cache = tokenizer_file("byte_bpe_50k.json"), tempfile.mkdtemp(prefix="counts-") + "/cache"
    library = Tokenizer.from_file(path)
    expected = collections.Counter(
        (r.doc_id, len((r.text or "").encode()), len(library.encode(r.text or "", add_special_tokens=False).ids))
        for r in odd_docs.collect())
    for _ in range(2):  # the second run finds every content in the cache
        assert collections.Counter(map(tuple, token_counts.count_tokens(odd_docs, path, cache).collect())) == expected
        contents = odd_docs.selectExpr("coalesce(text, '')").distinct().count()
        assert spark.read.parquet(cache).count() == contents
    assert token_counts.count_tokens(no_docs, path).count() == 0


def test_every_id_is_packed_once(odd_docs, no_docs):
    path = tokenizer_file("word_bpe_49k.json")
    pieces = packing.pack_documents(odd_docs, path, 2, window=256, shard_text_bytes=100_000, with_ids=True).toPandas()
    library = Tokenizer.from_file(path)
    expected = sorted([*library.encode(r.text or "", add_special_tokens=False).ids, 2] for r in odd_docs.collect())
    lengths = pieces.groupby("sequence_id")["length"].sum()
    assert all(n == 256 or n & (n - 1) == 0 for n in lengths)
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows["offset"].tolist() == [0, *rows["length"].cumsum()[:-1]]
    assert sum(map(len, expected)) == lengths.sum()
    one = pieces[pieces["doc_id"] == 7].sort_values("start")
    ids = np.frombuffer(b"".join(one["ids"]), "<u4").tolist()
    assert ids in expected and one["start"].tolist() == [0, *one["length"].cumsum()[:-1]]
    assert packing.pack_documents(no_docs, path, 2).count() == 0


def test_windows_hold_related_documents():
    rng = np.random.default_rng(1)
    topics = [rng.integers(100 * t, 100 * t + 60, 50) for t in range(4) for _ in range(8)]
    order = rng.permutation(32)
    placed = collections.defaultdict(set)
    for doc, _, _, sequence, _ in packing.pack([topics[k] for k in order], window=400):
        placed[sequence].add(int(order[doc]) // 8)
    assert all(len(t) == 1 for t in placed.values())


def test_related_documents_meet_across_shards(spark):
    topics = {8 * k + t: t for t in range(8) for k in range(20)}
    rows = [(k, " ".join(f"{word}{'abcdefgh'[t]}" for word in prose(1000 * t + k % 7, 80).split()))
            for k, t in topics.items()]
    size = sum(len(text) + 16 for _, text in rows)
    pieces = packing.pack_documents(spark.createDataFrame(rows, "doc_id bigint, text string"),
                                    tokenizer_file("word_bpe_49k.json"), 2, 256, shard_text_bytes=size // 8 + 1)
    shards = collections.defaultdict(collections.Counter)
    for doc, shard in {(r.doc_id, r.sequence_id >> 32) for r in pieces.collect()}:
        shards[topics[doc]][shard] += 1
    assert len(set().union(*shards.values())) == 8
    assert sum(max(s.values()) for s in shards.values()) >= 0.7 * len(rows)


def test_neighbours_count_every_shared_term():
    rng = np.random.default_rng(2)
    docs = [np.r_[np.arange(60), 60:64], np.repeat(np.arange(60), 3), np.array([60, 61, 70]), np.array([62, 71, 70]),
            *(rng.integers(60, 90, 20) for _ in range(40))]
    corpus = packing.CorpusTerms.of(docs)
    index, mean = packing.LexicalIndex(docs, corpus), np.mean([len(d) for d in docs])
    for seed in (0, 1, 9):
        expected = np.zeros(len(docs))
        for term in set(docs[seed].tolist()):
            held = sum(term in d for d in docs)
            for k, d in enumerate(docs):
                n = np.count_nonzero(d == term)
                expected[k] += np.log1p((len(docs) - held + 0.5) / (held + 0.5)) * n * 2.2 \
                    / (n + 1.2 * (0.25 + 0.75 * len(d) / mean))
        assert np.allclose(index.scores(seed), expected, rtol=1e-5)
        assert set(index.neighbours(seed, np.ones(len(docs), bool))) == set(np.flatnonzero(expected))
