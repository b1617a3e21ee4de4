"""Byte-level BPE encoding and decoding of whole texts.

A long text is cut into overlapping chunks that are pre-tokenized in parallel.
Two neighbouring chunks agree from the first pre-token boundary that both find
in their overlap, so the text is stitched there and each piece is encoded on
its own.  Decoding concatenates the bytes of the tokens.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecraft.llm.common import documents, whole_text
from tablecraft.session import ship_package

# The split pattern that belongs to the rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
CHUNK, OVERLAP = 1 << 16, 1 << 10
DECODED = "doc_id long, token_ids array<int>, decoded binary"


def default_rank_file() -> str:
    """The rank file in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks, from lines of a base64 token and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def _boundaries(text: str, begin: int, end: int, pattern: regex.Pattern) -> list[int]:
    """Starts of the pre-tokens of ``text[begin:end]``; what follows the last one may be cut off."""
    return [begin + m.start() for m in pattern.finditer(text[begin:end], concurrent=True)]


def stitched_pieces(text: str, pattern: regex.Pattern, chunk: int = CHUNK, overlap: int = OVERLAP) -> Iterator[str]:
    """Pieces of ``text`` that start at pre-token boundaries, each about ``chunk`` long.

    A piece never ends in white space, whose splits depend on what follows.  A
    chunk that shares no such boundary with the one before lies inside a pre-token
    longer than the overlap; the earlier chunk is then read on.
    """
    if len(text) <= chunk:
        yield text
        return
    begins = range(0, len(text), chunk)
    with ThreadPoolExecutor(4) as pool:
        streams = pool.map(lambda b: _boundaries(text, b, b + chunk + overlap, pattern), begins)
        done, current = 0, next(streams)
        for begin, stream in zip(begins[1:], streams):
            shared = [cut for cut in set(current).intersection(stream) if not text[cut - 1].isspace()]
            if shared:
                cut = min(shared)
                yield text[done:cut]
                done, current = cut, stream
            else:
                current = _boundaries(text, current[-1], begin + chunk + overlap, pattern)
    yield text[done:]


def _encoder(spark: SparkSession, rank_file: str | None, pattern: str) -> Callable:
    """A function that turns batches of ``doc_id, text`` into batches of ``doc_id, token_ids``."""
    ship_package(spark)
    ranks = spark.sparkContext.broadcast(read_ranks(rank_file or default_rank_file()))  # one vocabulary

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks.value, special_tokens={})
        split = regex.compile(pattern)
        for batch in batches:
            ids, ends = [], [0]
            for text in batch.column("text"):
                own = [np.array(encoding.encode_ordinary(piece), dtype=np.int32)
                       for piece in stitched_pieces(text.as_py(), split)]
                ids += own
                ends.append(ends[-1] + sum(map(len, own)))
            values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
            arrays = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), arrays], ["doc_id", "token_ids"])

    return encode


def _decoder(spark: SparkSession, rank_file: str | None) -> Callable:
    """A function that adds ``decoded`` to batches of ``doc_id, token_ids``."""
    ship_package(spark)
    ranks = read_ranks(rank_file or default_rank_file())
    table = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    tokens = spark.sparkContext.broadcast(table)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get = tokens.value.__getitem__
        for batch in batches:
            texts = [b"".join(map(get, ids.values.to_numpy().tolist())) for ids in batch.column("token_ids")]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())],
                                             ["doc_id", "token_ids", "decoded"])

    return decode


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), whole_text().alias("text"))


def encode_texts(docs: DataFrame, rank_file: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``doc_id`` and ``token_ids`` (array of int) of every whole text; null and empty texts have no ids.

    Special tokens are not recognised: their strings are ordinary text.  Repeated
    rows are encoded like any other, and an empty table gives an empty result.
    """
    return _texts(docs).mapInArrow(_encoder(docs.sparkSession, rank_file, pattern), "doc_id long, token_ids array<int>")


def decode_tokens(encoded: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``decoded``: the tokens' bytes joined, which need not be valid UTF-8 by themselves."""
    return encoded.select("doc_id", "token_ids").mapInArrow(_decoder(encoded.sparkSession, rank_file), DECODED)


def encode_and_decode(docs: DataFrame, rank_file: str | None = None, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``decode_tokens`` of ``encode_texts``, by one Python worker per task instead of two."""
    encode, decode = _encoder(docs.sparkSession, rank_file, pattern), _decoder(docs.sparkSession, rank_file)
    return _texts(docs).mapInArrow(lambda batches: decode(encode(batches)), DECODED)


def token_digests(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """Per document the number of tokens and digests of the ids and of the decoded bytes."""
    return encode_and_decode(docs, rank_file).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and decode all stored documents."""
    return token_digests(documents(spark, base_dir))
