"""Byte-pair encoding of texts and the way back.

Frequent words are looked up in a compiled lexicon; the tokenizer merges the
others exactly, once a worker.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from lookupforge.llm.batches import by_length
from lookupforge.llm.byte_encoder import decoder, encoder
from lookupforge.llm.lexicon import Lexicon, compile_lexicon
from lookupforge.llm.pieces import PieceCache, frequent_pieces, read_tokenizer, splitter, tokenizer
from lookupforge.llm.shared_files import locate, new_folder


@lru_cache(maxsize=2)
def _piece_ids(definition: str, lexicon_file: str) -> PieceCache:
    """A worker's ids by piece, as bytes that can be joined."""
    lexicon, encode = Lexicon(SparkFiles.get(lexicon_file)), encoder(definition)

    def known_or_merged(piece: str) -> list[int]:
        ids = lexicon.get(piece)
        return encode(piece) if ids is None else ids

    return PieceCache(definition, lambda ids: array("i", ids).tobytes(), known_or_merged, most=300_000)


def _share_lexicon(documents: DataFrame, definition: str) -> str:
    """Compiles the lexicon of the corpus and hands it to all executors; returns the file's name."""
    spark = documents.sparkSession
    encode = tokenizer(definition).encode
    ids = {piece: encode(piece, add_special_tokens=False).ids for piece in frequent_pieces(documents)}
    address = new_folder(spark, "lexicon")
    name = f"{address.rpartition('/')[2]}.bin"
    filesystem, folder = locate(address)
    with filesystem.open_output_stream(f"{folder}/{name}") as out:
        out.write(compile_lexicon(ids))
    spark.sparkContext.addFile(f"{address}/{name}")
    return name


def _encode_rows(rows: pa.RecordBatch, definition: str, lexicon_file: str, decoded: bool) -> list[pa.Array]:
    """The ids of each ``text``, and what they stand for if that is wanted."""
    ids, pieces = _piece_ids(definition, lexicon_file).__getitem__, splitter(definition)
    encoded = [b"".join(map(ids, pieces(text or ""))) for text in rows["text"].to_pylist()]
    ends = np.cumsum([0, *map(len, encoded)]) // 4
    columns = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                        pa.array(np.frombuffer(b"".join(encoded), dtype="i4")))]
    if decoded:
        decode = decoder(definition)
        columns.append(pa.array([decode(memoryview(row).cast("i")) for row in encoded], pa.string()))
    return columns


def encode_texts(documents: DataFrame, tokenizer_file: str, decoded: str | None = None) -> DataFrame:
    """All rows and columns with ``ids``, the tokens of the whole ``text``.

    The ids are those of the tokenizer itself without added special tokens; a
    NULL or empty text has none. If ``decoded`` names a column, it gets what the ids
    stand for, by the same workers, so that a core never feeds two of them. Columns
    of the input with these names are replaced.
    """
    definition = read_tokenizer(tokenizer_file)
    lexicon_file = _share_lexicon(documents, definition)
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    kept = documents.drop("ids", *[decoded] * (decoded is not None))
    schema = StructType([*kept.schema.fields]).add("ids", ArrayType(IntegerType()))
    if decoded is not None:
        schema = schema.add(decoded, StringType())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in by_length(batch):
                yield pa.RecordBatch.from_arrays(
                    part.columns + _encode_rows(part, shared.value, lexicon_file, decoded is not None),
                    names=schema.fieldNames())

    return kept.mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """All rows and columns with ``text``, what the ``ids`` stand for, special tokens included.

    NULL ids give a NULL text, and no ids an empty one. A column ``text`` of the
    input is replaced.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    def decode(rows: pd.Series) -> pd.Series:
        # One row's ids at a time: as Python numbers they take many times their size.
        text = decoder(shared.value)
        return pd.Series([None if ids is None else text(ids.tolist()) for ids in rows], dtype=object)

    return encoded.withColumn("text", F.pandas_udf(decode, "string")("ids"))
