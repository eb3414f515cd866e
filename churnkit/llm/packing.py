"""Packing documents into training windows together with related ones.

Documents are related by BM25 over their token ids, with document frequencies
and the mean length of the whole corpus. A tree of splits by content deals
documents to bounded shards, so that a seed finds many related ones in its own. A
window starts with a seed document; unused documents that match the seed best
fill it up, and the last one is cut where the window ends and opens the next
window.
"""

from __future__ import annotations

import functools
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnkit.llm.arrow import CHUNK_BYTES, map_texts, texts_by_id
from churnkit.llm.tokenizing import word_encoder
from churnkit.session import new_run_dir

WINDOW = 4096
#: Text bytes in a shard; a task holds one shard's ids and index.
SHARD_TEXT_BYTES = 8 << 20
K1, B = 1.2, 0.75
#: Numbers in a document's sketch, and sketches for each shard that shape the tree.
SKETCH, SKETCHES_PER_SHARD = 64, 64

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


def term_counts(docs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, term and count of every distinct term of each document, in this order."""
    if not docs:
        return (np.zeros(0, "i8"),) * 3
    keys = np.repeat(np.arange(len(docs)) << 32, [len(d) for d in docs]) | np.concatenate(docs).astype("i8")
    keys.sort()
    first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]][:len(keys)])
    return keys[first] >> 32, keys[first] & 0xFFFFFFFF, np.diff(np.r_[first, len(keys)])


@dataclass(frozen=True)
class CorpusTerms:
    """What BM25 needs to know of all documents."""

    documents: int
    mean_length: float
    #: Documents that hold each term.
    frequencies: np.ndarray

    @classmethod
    def of(cls, docs: list[np.ndarray]) -> CorpusTerms:
        return cls(len(docs), sum(map(len, docs)) / max(1, len(docs)), np.bincount(term_counts(docs)[1]))

    def weights(self, terms: np.ndarray, counts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """What terms add to the score of documents of these lengths that hold them so often."""
        idf = np.log1p((self.documents - self.frequencies + 0.5) / (self.frequencies + 0.5))
        return idf[terms] * counts * (K1 + 1) / (counts + K1 * (1 - B + B * lengths / self.mean_length))


class LexicalIndex:
    """BM25 over documents given as arrays of token ids."""

    def __init__(self, docs: list[np.ndarray], corpus: CorpusTerms) -> None:
        owner, term, counts = term_counts(docs)
        self.size = len(docs)
        weights = corpus.weights(term, counts, np.array([len(d) for d in docs], "i8")[owner])
        self.doc_starts = np.searchsorted(owner, np.arange(len(docs) + 1))
        spread = np.bincount(term)
        # Terms of many documents are columns of a matrix, the others lists of documents.
        common = spread > len(docs) / 8
        self.column = np.where(common, np.cumsum(common) - 1, -1)
        self.matrix = np.zeros((len(docs), int(common.sum())), "f4")
        dense = common[term]
        self.matrix[owner[dense], self.column[term[dense]]] = weights[dense]
        self.terms = term
        rare = np.flatnonzero(~dense)
        rare = rare[np.argsort(term[rare].astype("u2" if len(spread) <= 1 << 16 else "i8"), kind="stable")]
        self.docs, self.weights = owner[rare], weights[rare]
        self.spread = np.where(common, 0, spread)
        self.opens = np.cumsum(self.spread) - self.spread

    def scores(self, seed: int) -> np.ndarray:
        """BM25 of every document for all terms of the seed."""
        terms = self.terms[self.doc_starts[seed]:self.doc_starts[seed + 1]]
        column, spread = self.column[terms], self.spread[terms]
        asked = np.zeros(self.matrix.shape[1], "f4")
        asked[column[column >= 0]] = 1
        places = np.arange(spread.sum()) + np.repeat(self.opens[terms] - np.cumsum(spread) + spread, spread)
        return self.matrix @ asked + np.bincount(self.docs[places], self.weights[places], minlength=self.size)

    def neighbours(self, seed: int, unused: np.ndarray) -> np.ndarray:
        """Unused documents that share a term with the seed, best first."""
        scores = self.scores(seed) * unused
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


@functools.lru_cache(maxsize=1)
def _term_directions(terms: int) -> np.ndarray:
    return np.random.default_rng(0).standard_normal((terms, SKETCH), "f4")


def sketches(docs: list[np.ndarray], marks: np.ndarray, corpus: CorpusTerms) -> np.ndarray:
    """Short vectors that lie close to each other for documents which share weighty terms.

    The last number comes from the document's mark alone and is tiny: it only
    tells copies apart, so that a large group of them can be split too.
    """
    owner, term, counts = term_counts(docs)
    weights = np.sqrt(corpus.weights(term, counts, np.array([len(d) for d in docs], "i8")[owner])).astype("f4")
    directions, ends = _term_directions(len(corpus.frequencies)), np.searchsorted(owner, np.arange(len(docs) + 1))
    out = np.empty((len(docs), SKETCH + 1), "f4")
    for k, (a, b) in enumerate(zip(ends.tolist(), ends[1:].tolist())):
        out[k, :-1] = weights[a:b] @ directions[term[a:b]]
    out[:, :-1] /= np.maximum(np.linalg.norm(out[:, :-1], axis=1, keepdims=True), 1e-9)
    out[:, -1] = marks / 2.0 ** 63 * 1e-3
    return out


class ContentTree:
    """Deals sketches to shards of about equal weight, close ones to the same.

    Every node splits its sketches across the direction in which they differ most.
    """

    def __init__(self, rows: np.ndarray, weights: np.ndarray, shards: int) -> None:
        self.directions = np.zeros((max(1, shards - 1), rows.shape[1]), "f4")
        self.cuts = np.zeros(max(1, shards - 1), "f4")
        #: The next node on either side, or -1 - shard.
        self.next = np.full((max(1, shards - 1), 2), -1)
        self._nodes = self._shards = 0
        self._grow(rows, weights, shards)

    def _grow(self, rows: np.ndarray, weights: np.ndarray, shards: int) -> int:
        if shards == 1:
            self._shards += 1
            return -self._shards
        node, self._nodes = self._nodes, self._nodes + 1
        if len(rows) > 1:
            apart = rows - rows.mean(axis=0)
            self.directions[node] = np.linalg.eigh(apart.T.astype("f8") @ apart)[1][:, -1]
            places = rows @ self.directions[node]
            order = np.argsort(places)
            share = np.cumsum(weights[order]) / weights.sum()
            self.cuts[node] = places[order[np.searchsorted(share, (shards // 2) / shards)]]
        else:
            self.directions[node, -1] = 1
        right = rows @ self.directions[node] > self.cuts[node]
        self.next[node] = (self._grow(rows[~right], weights[~right], shards // 2),
                           self._grow(rows[right], weights[right], shards - shards // 2))
        return node

    def shards(self, rows: np.ndarray) -> np.ndarray:
        """The shard of each sketch."""
        node = np.full(len(rows), 0 if self._nodes else -1)
        while (inner := np.flatnonzero(node >= 0)).size:
            at = node[inner]
            right = np.einsum("ij,ij->i", rows[inner], self.directions[at]) > self.cuts[at]
            node[inner] = self.next[at, right.astype("i8")]
        return -1 - node


def pack(docs: list[np.ndarray], window: int = WINDOW,
         corpus: CorpusTerms | None = None) -> list[tuple[int, int, int, int, int]]:
    """Pieces (document, start, length, sequence, offset) that fill windows.

    ``corpus`` describes all documents if ``docs`` are only some of them.
    Only the last window can stay short; it is cut into sequences whose lengths
    are powers of two, which need no padding.
    """
    index = LexicalIndex(docs, corpus or CorpusTerms.of(docs))
    unused = np.ones(len(docs), bool)
    pieces: list[tuple[int, int, int, int, int]] = []
    related, next_seed, sequence, filled = iter(()), 0, 0, 0
    while True:
        doc = next((d for d in related if unused[d]), None)
        seeds = doc is None
        if seeds:
            while next_seed < len(docs) and not unused[next_seed]:
                next_seed += 1
            if next_seed == len(docs):
                return _in_powers(pieces, sequence) if filled else pieces
            doc = next_seed
        unused[doc] = False
        start = 0
        while start < len(docs[doc]):
            length = min(window - filled, len(docs[doc]) - start)
            pieces.append((doc, start, length, sequence, filled))
            start, filled = start + length, filled + length
            if filled == window:
                sequence, filled, seeds = sequence + 1, 0, True
        if seeds:
            related = iter(index.neighbours(doc, unused).tolist())


def _in_powers(pieces: list[tuple[int, int, int, int, int]], sequence: int) -> list[tuple[int, int, int, int, int]]:
    """Cut the last sequence into ones of 2^k tokens, the largest first."""
    out = [p for p in pieces if p[3] < sequence]
    last = [p for p in pieces if p[3] == sequence]
    left = sum(p[2] for p in last)
    room, offset = 1 << (left.bit_length() - 1), 0
    for doc, start, length, _, _ in last:
        while length:
            part = min(length, room - offset)
            out.append((doc, start, part, sequence, offset))
            start, length, offset, left = start + part, length - part, offset + part, left - part
            if offset == room and left:
                sequence, offset, room = sequence + 1, 0, 1 << (left.bit_length() - 1)
    return out


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int, window: int = WINDOW,
                   shard_text_bytes: int = SHARD_TEXT_BYTES, with_ids: bool = False) -> DataFrame:
    """Pack every document, ended by ``end_id``, into windows of ``window`` ids.

    One row per piece: its document, start and length there, the checksum of
    its ids, the document's ids in all, its sequence and offset, and with
    ``with_ids`` the ids as little-endian 32-bit bytes. Every id lies in one
    piece. A null or empty text is its end id alone; repeated rows are packed
    as documents of their own, also under a null doc_id. An empty table gives
    no rows.
    """
    end = np.array([end_id], "<u4").tobytes()
    # Ids of small vocabularies travel as 16-bit numbers.
    terms = max(word_encoder(tokenizer_path).size, end_id + 1)
    kind = "<u2" if terms <= 1 << 16 else "<u4"

    def encode(batch: list[str]) -> dict[str, list]:
        ids = word_encoder(tokenizer_path).encode(batch)
        return {"ids": [np.frombuffer(i + end, "<u4").astype(kind).tobytes() for i in ids]}

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["doc_id", "ids"], ignore_index=True)
        ids = [np.frombuffer(i, kind) for i in group["ids"]]
        made = pd.DataFrame(pack(ids, window, corpus), columns=["doc", "start", "length", "sequence", "offset"])
        parts = [ids[d][a:a + n].astype("<u4").tobytes() for d, a, n in zip(made["doc"], made["start"], made["length"])]
        doc = made["doc"].to_numpy()
        out = {
            "doc_id": group["doc_id"].astype("Int64").to_numpy()[doc],
            "start": made["start"], "length": made["length"],
            "ids_crc32": [zlib.crc32(p) for p in parts],
            "doc_tokens": np.array([len(i) for i in ids], "i8")[doc],
            "sequence_id": (int(group["shard"].iloc[0]) << 32) + made["sequence"],
            "offset": made["offset"],
        }
        return pd.DataFrame(out | ({"ids": parts} if with_ids else {})).astype({"doc_id": "Int64"})

    texts = texts_by_id(docs).withColumn("bytes", F.octet_length("text"))
    stored = f"{new_run_dir(docs.sparkSession, 'packing')}/ids"
    map_texts(texts, encode, "ids binary", keep=("doc_id", "bytes")).write.parquet(stored)
    encoded = docs.sparkSession.read.parquet(stored)
    corpus, shards = _corpus_terms(encoded, kind, terms, shard_text_bytes)
    dealt = _deal(encoded.select("doc_id", "ids"), kind, corpus, shards)
    return dealt.groupBy("shard").applyInPandas(fill, PIECES + (", ids binary" if with_ids else ""))


def _corpus_terms(encoded: DataFrame, kind: str, terms: int, shard_text_bytes: int) -> tuple[CorpusTerms, int]:
    """Statistics of all documents, and how many shards their texts need."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(terms, "i8")
        for batch in _parts(batches):
            held += np.bincount(term_counts(_ids(batch, kind))[1], minlength=terms)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": found, "documents": held[found]})

    rows, size, id_bytes = encoded.agg(F.count("ids"), F.sum("bytes"), F.sum(F.octet_length("ids"))).first()
    counts = encoded.select("ids").mapInArrow(count, "term bigint, documents bigint") \
        .groupBy("term").agg(F.sum("documents").alias("documents")).toPandas()
    frequencies = np.zeros(terms, "i8")
    frequencies[counts["term"].to_numpy("i8")] = counts["documents"].to_numpy("i8")
    corpus = CorpusTerms(rows, (id_bytes or 0) / np.dtype(kind).itemsize / max(1, rows), frequencies)
    return corpus, max(1, -(-((size or 0) + 16 * rows) // shard_text_bytes))


def _deal(encoded: DataFrame, kind: str, corpus: CorpusTerms, shards: int) -> DataFrame:
    """Add the shard of each document, chosen by its content."""
    if shards == 1:
        return encoded.withColumn("shard", F.lit(0).cast("bigint"))
    marked = encoded.withColumn("mark", F.xxhash64("doc_id", "ids"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            docs = _ids(batch, kind)
            rows = sketches(docs, batch.column("mark").to_numpy(), corpus)
            yield pa.RecordBatch.from_pydict({"sketch": [r.tobytes() for r in rows], "tokens": [len(d) for d in docs]})

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            rows = sketches(_ids(batch, kind), batch.column("mark").to_numpy(), corpus)
            yield pa.RecordBatch.from_pydict(
                {"doc_id": batch.column("doc_id"), "ids": batch.column("ids"), "shard": tree.shards(rows)})

    some = marked.where(F.pmod("mark", F.lit(corpus.documents)) < SKETCHES_PER_SHARD * shards)
    drawn = sorted(map(tuple, some.select("ids", "mark").mapInArrow(sketch, "sketch binary, tokens bigint").collect()))
    tree = ContentTree(np.frombuffer(b"".join(s for s, _ in drawn), "f4").reshape(-1, SKETCH + 1),
                       np.array([n for _, n in drawn], "f8"), shards)
    return marked.mapInArrow(deal, "doc_id bigint, ids binary, shard bigint")


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about CHUNK_BYTES of ids at most."""
    for batch in batches:
        part = np.cumsum(pa.compute.binary_length(batch.column("ids")).to_numpy(), dtype="i8") // CHUNK_BYTES
        cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]).tolist()
        for start, stop in zip(cuts, cuts[1:]):
            yield batch.slice(start, stop - start)


def _ids(batch: pa.RecordBatch, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(i, kind) for i in batch.column("ids").to_pylist()]
