"""Token ids in seekable Zstandard files.

A file holds independent frames and ends with a seek table in the public
seekable format: a skippable frame with each frame's compressed size, size
and checksum (the low 32 bits of XXH64), then the footer. A frame holds whole
documents: their number, ids and lengths, then their token ids, all little
endian. Documents ascend through a file and from file to file, so a reader
finds a document's frame by the first id of each frame, which a second
skippable frame lists, and decompresses that frame alone.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnkit.llm.arrow import texts_by_id
from churnkit.llm.tokenizing import word_encoder

SKIPPABLE, SEEK_TABLE, SEEKABLE = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
#: Token bytes after which a frame is closed.
FRAME_BYTES = 256 << 10
#: Text bytes for each output file.
FILE_TEXT_BYTES = 64 << 20

#: Stands for a null doc_id in the files.
NO_ID = -(2 ** 63)

MANIFEST = "file string, part int, n_docs bigint, n_tokens bigint"


def file_system(folder: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder given as a path or a URI, and its path there."""
    if folder.startswith("file:"):
        return pafs.LocalFileSystem(), "/" + folder.removeprefix("file:").lstrip("/")
    return pafs.FileSystem.from_uri(folder) if "://" in folder else (pafs.LocalFileSystem(), folder)


class CorruptFrame(ValueError):
    """A frame does not match its checksum."""


class FrameWriter:
    """Writes documents, in ascending order of id, to an open binary file."""

    def __init__(self, out, frame_bytes: int = FRAME_BYTES, level: int = 3) -> None:
        self._out, self._limit = out, frame_bytes
        self._zstd = zstandard.ZstdCompressor(level=level)
        self._docs: list[tuple[int, bytes]] = []
        self._held = 0
        self._table: list[tuple[int, int, int]] = []
        self._first: list[int] = []

    def add(self, doc_id: int, ids: bytes) -> None:
        self._docs.append((doc_id, ids))
        self._held += len(ids) + 12
        if self._held >= self._limit:
            self._flush()

    def _flush(self) -> None:
        if not self._docs:
            return
        keys = np.array([d for d, _ in self._docs], "<i8")
        lengths = np.array([len(ids) // 4 for _, ids in self._docs], "<u4")
        raw = b"".join([struct.pack("<I", len(keys)), keys.tobytes(), lengths.tobytes(), *(i for _, i in self._docs)])
        packed = self._zstd.compress(raw)
        self._out.write(packed)
        self._table.append((len(packed), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))
        self._first.append(int(keys[0]))
        self._docs, self._held = [], 0

    def close(self) -> None:
        """Write what is left, the first ids and the seek table."""
        self._flush()
        first = np.array(self._first, "<i8").tobytes()
        self._out.write(struct.pack("<II", SKIPPABLE, len(first)) + first)
        # The list of first ids is a frame of the table too, of size 0.
        entries = [*self._table, (8 + len(first), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF)]
        table = b"".join(struct.pack("<III", *e) for e in entries)
        footer = struct.pack("<IBI", len(entries), 0x80, SEEKABLE)
        self._out.write(struct.pack("<II", SEEK_TABLE, len(table) + len(footer)) + table + footer)


class FrameReader:
    """Reads documents from an open, seekable binary file."""

    def __init__(self, source) -> None:
        self._in = source
        end = source.seek(0, 2)
        source.seek(end - 9)
        count, flags, magic = struct.unpack("<IBI", source.read(9))
        if magic != SEEKABLE or flags != 0x80:
            raise ValueError("not a seekable file with checksums")
        source.seek(end - 9 - 12 * count)
        table = np.frombuffer(source.read(12 * count), "<u4").reshape(count, 3)
        self._table = table[:-1]
        self._starts = np.concatenate([[0], np.cumsum(table[:, 0], dtype="i8")])
        source.seek(int(self._starts[count - 1]) + 8)
        self._first = np.frombuffer(source.read(int(table[-1, 0]) - 8), "<i8")

    def frame(self, k: int) -> Iterator[tuple[int, np.ndarray]]:
        """The documents of the k-th frame, after checking it."""
        packed, size, checksum = (int(x) for x in self._table[k])
        self._in.seek(int(self._starts[k]))
        raw = zstandard.ZstdDecompressor().decompress(self._in.read(packed), max_output_size=size)
        if len(raw) != size or xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != checksum:
            raise CorruptFrame(f"frame {k}")
        count = struct.unpack_from("<I", raw)[0]
        keys = np.frombuffer(raw, "<i8", count, 4)
        ends = np.cumsum(np.frombuffer(raw, "<u4", count, 4 + 8 * count), dtype="i8")
        ids = np.frombuffer(raw, "<u4", offset=4 + 12 * count)
        start = 0
        for key, end in zip(keys.tolist(), ends.tolist()):
            yield key, ids[start:end]
            start = end

    def __iter__(self) -> Iterator[tuple[int, np.ndarray]]:
        for k in range(len(self._table)):
            yield from self.frame(k)

    def get(self, doc_id: int) -> list[np.ndarray]:
        """The ids of each row stored under ``doc_id``, from its frames alone."""
        k = max(0, int(np.searchsorted(self._first, doc_id, "left")) - 1)
        found = []
        while k < len(self._first) and self._first[k] <= doc_id:
            found += [ids for key, ids in self.frame(k) if key == doc_id]
            k += 1
        return found


def write_token_files(docs: DataFrame, tokenizer_path: str, end_id: int, out_dir: str,
                      file_text_bytes: int = FILE_TEXT_BYTES) -> DataFrame:
    """Encode every text, end it with ``end_id`` and write files to ``out_dir``.

    Returns the manifest, one row per file in ascending order of ``part``. A
    task writes under a name of its own, and only finished tasks enter the
    manifest, so files of lost or repeated attempts are never read. A null
    text is stored as the end id alone, a null doc_id under NO_ID. Repeated rows are stored again; an empty table gives an empty manifest.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(1, -(-size // file_text_bytes))
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        fs, root = file_system(out_dir)
        part, name = TaskContext.get().partitionId(), None
        n_docs = n_tokens = 0
        out = writer = None
        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1)
            for start in range(0, len(keys), 1000):
                for key, ids in zip(keys[start:start + 1000],
                                    word_encoder(tokenizer_path).encode(texts.slice(start, 1000).to_pylist())):
                    if writer is None:
                        name = f"tokens-{part:06d}-{uuid.uuid4().hex[:8]}.zst"
                        fs.create_dir(root, recursive=True)
                        out = fs.open_output_stream(f"{root}/{name}", compression=None)
                        writer = FrameWriter(out)
                    writer.add(key, ids + end)
                    n_docs, n_tokens = n_docs + 1, n_tokens + len(ids) // 4 + 1
        if writer is not None:
            writer.close()
            out.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "part": pa.array([part], pa.int32()),
                                              "n_docs": [n_docs], "n_tokens": [n_tokens]})

    rows = texts_by_id(docs).withColumn("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)))
    rows.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id", "text") \
        .mapInArrow(write, MANIFEST).write.parquet(f"{out_dir}/manifest")
    return spark.read.parquet(f"{out_dir}/manifest")


def read_token_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Each stored document: doc_id, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it. Every frame is checked;
    a document stored under NO_ID has a null doc_id.
    """
    manifest = spark.read.parquet(f"{out_dir}/manifest")
    # One row per file; the running total needs no more than these.
    files = manifest.select("file", "part", "n_tokens").orderBy("part").collect()
    starts, total = [], 0
    for f in files:
        starts.append((f.file, total))
        total += f.n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(out_dir)
        for batch in batches:
            for name, start in zip(*(c.to_pylist() for c in batch.columns)):
                with fs.open_input_file(f"{root}/{name}") as source:
                    rows: list[tuple[int, int, int, int]] = []
                    for key, ids in FrameReader(source):
                        rows.append((key, start, len(ids), zlib.crc32(ids)))
                        start += len(ids)
                        if len(rows) == 10_000:
                            yield _read_batch(rows)
                            rows = []
                    yield _read_batch(rows)

    return spark.createDataFrame(starts, "file string, start bigint") \
        .repartition(max(1, len(starts))) \
        .mapInArrow(read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def _read_batch(rows: list[tuple[int, int, int, int]]) -> pa.RecordBatch:
    columns = np.array(rows, "i8").reshape(-1, 4).T
    keys = pa.array(columns[0], mask=columns[0] == NO_ID)
    return pa.RecordBatch.from_pydict({"doc_id": keys, "start": columns[1], "n_tokens": columns[2],
                                       "ids_crc32": columns[3]})
