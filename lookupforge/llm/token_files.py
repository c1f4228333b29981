"""Token ids in seekable files of independent zstandard frames.

Each document is a frame of its own. A table at the end of the file has every
frame's size and checksum, so a reader finds a document, decompresses nothing
else, and notices damage. The table follows the public seekable format: any
zstandard tool can decompress the whole file. A skippable frame before it has
the documents' ids and the width of a token id.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookupforge.llm.byte_encoder import encoder
from lookupforge.llm.pieces import read_tokenizer, tokenizer
from lookupforge.llm.shared_files import locate, new_folder

_SKIPPABLE = struct.Struct("<II")     # magic, size of what follows
_DOCUMENTS = struct.Struct("<BQ")     # bytes of a token id, documents whose id is NULL
_FOOTER = struct.Struct("<IBI")       # frames, flags, magic
_DOCUMENTS_MAGIC, _TABLE_MAGIC, _SEEKABLE_MAGIC, _WITH_CHECKSUMS = 0x184D2A5D, 0x184D2A5E, 0x8F92EAB1, 0x80
_ENTRY = np.dtype([("stored", "<u4"), ("size", "<u4"), ("checksum", "<u4")])


def _checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFileWriter:
    """Writes documents in the order of their ids, those without an id first."""

    def __init__(self, out, width: int):
        self._out, self._width, self.n_tokens = out, width, 0
        self._compress = zstandard.ZstdCompressor().compress
        self._entries: list[tuple[int, int, int]] = []
        self._ids: list[int] = []

    def add(self, doc_id: int | None, tokens: bytes) -> None:
        """``tokens``: the document's token ids, each ``width`` bytes, little-endian."""
        frame = self._compress(tokens)
        self._out.write(frame)
        self._entries.append((len(frame), len(tokens), _checksum(tokens)))
        self.n_tokens += len(tokens) // self._width
        if doc_id is not None:
            self._ids.append(doc_id)

    def finish(self) -> None:
        ids = (_DOCUMENTS.pack(self._width, len(self._entries) - len(self._ids))
               + np.array(self._ids, dtype="<i8").tobytes())
        self._out.write(_SKIPPABLE.pack(_DOCUMENTS_MAGIC, len(ids)) + ids)
        table = np.array([*self._entries, (_SKIPPABLE.size + len(ids), 0, _checksum(b""))], dtype=_ENTRY)
        self._out.write(_SKIPPABLE.pack(_TABLE_MAGIC, table.nbytes + _FOOTER.size) + table.tobytes()
                        + _FOOTER.pack(len(table), _WITH_CHECKSUMS, _SEEKABLE_MAGIC))


class TokenFile:
    """Reads single documents out of a file that can seek."""

    def __init__(self, file, size: int):
        self._file = file
        frames, flags, magic = _FOOTER.unpack(self._read(size - _FOOTER.size, _FOOTER.size))
        if magic != _SEEKABLE_MAGIC or flags != _WITH_CHECKSUMS:
            raise ValueError("not a file of seekable frames with checksums")
        begin = size - _FOOTER.size - frames * _ENTRY.itemsize
        table = np.frombuffer(self._read(begin, frames * _ENTRY.itemsize), dtype=_ENTRY)
        self._starts = np.concatenate([[0], np.cumsum(table["stored"], dtype="int64")])
        self._table = table[:-1]
        ids = self._read(int(self._starts[-2]) + _SKIPPABLE.size, int(table["stored"][-1]) - _SKIPPABLE.size)
        self._width, missing = _DOCUMENTS.unpack_from(ids)
        self.doc_ids = [None] * missing + np.frombuffer(ids, dtype="<i8", offset=_DOCUMENTS.size).tolist()
        self._decompress = zstandard.ZstdDecompressor().decompress

    def _read(self, start: int, size: int) -> bytes:
        self._file.seek(start)
        return self._file.read(size)

    def __len__(self) -> int:
        return len(self._table)

    def __getitem__(self, i: int) -> np.ndarray:
        """The token ids of the file's ``i``-th document."""
        tokens = self._decompress(self._read(int(self._starts[i]), int(self._table["stored"][i])))
        if _checksum(tokens) != self._table["checksum"][i]:
            raise ValueError(f"document {i} is damaged")
        return np.frombuffer(tokens, dtype=f"<u{self._width}").astype("<u4")


def write_token_files(documents: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Encodes every row's whole ``text``, ends it with ``end_id``, and writes the files.

    Rows are ordered by ``doc_id`` over all files, NULL first; a NULL text is an
    empty one. Rows that share an id are ordered by their text's hash, which also
    lets a very frequent id fill several files. Returns the written files:
    ``part`` (their order), ``address, n_documents, n_tokens``. A task that is
    run again writes a new file, and only files listed here count.
    """
    spark = documents.sparkSession
    definition, folder = read_tokenizer(tokenizer_file), new_folder(spark, "tokens")
    shared = spark.sparkContext.broadcast(definition)
    width = 2 if max(tokenizer(definition).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task = TaskContext.get()
        address = f"{folder}/{task.partitionId():06d}-{task.taskAttemptId()}.zst"
        encode, kind = encoder(shared.value), f"<u{width}"
        filesystem, path = locate(address)
        n_documents = 0
        with filesystem.open_output_stream(path, compression=None) as out:  # frames are compressed already
            writer = TokenFileWriter(out, width)
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"].array, batch["text"]):
                    writer.add(None if pd.isna(doc_id) else int(doc_id),
                               np.array([*encode(text or ""), end_id], dtype=kind).tobytes())
                n_documents += len(batch)
            writer.finish()
        yield pd.DataFrame({"part": [task.partitionId()], "address": [address],
                            "n_documents": [n_documents], "n_tokens": [writer.n_tokens]})

    files = f"{folder}/files.parquet"
    # Ids travel as text, since pandas turns whole numbers beside NULLs into floating-point ones.
    (documents.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("order"))
     .repartitionByRange("doc_id", "order").sortWithinPartitions("doc_id", "order")
     .select(F.col("doc_id").cast("string"), "text")
     .mapInPandas(write, "part int, address string, n_documents long, n_tokens long")
     .write.parquet(files))
    return spark.read.parquet(files)


def read_token_files(files: DataFrame) -> DataFrame:
    """Reads every document back: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the tokens of all documents before it, over all files.
    Only the list of files, a row for each, is ordered in one task.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("address", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for address, start in zip(batch["address"], batch["start"]):
                filesystem, path = locate(address)
                with filesystem.open_input_file(path) as file:
                    stored = TokenFile(file, file.size())
                    rows = [(len(tokens), zlib.crc32(tokens.tobytes()))
                            for tokens in map(stored.__getitem__, range(len(stored)))]
                    frame = pd.DataFrame(rows, columns=["n_tokens", "ids_crc32"])
                    frame["doc_id"] = pd.array(stored.doc_ids, dtype="Int64")
                    frame["start"] = start + frame["n_tokens"].cumsum() - frame["n_tokens"]
                    yield frame

    return (placed.repartition(max(1, files.count())).mapInPandas(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"))
