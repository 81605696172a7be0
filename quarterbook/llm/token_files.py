"""Binary token files for a training data loader, with Elias-Fano encoded document offsets.

An output folder contains size-bounded shards and a manifest::

    shards/NAME.bin   the concatenated token ids of the shard's documents, as little-endian
                      uint16, or uint32 if the vocabulary requires it
    shards/NAME.idx   a header, then two Elias-Fano sequences: the document offsets within the
                      shard, and the doc_ids relative to the first doc_id
    manifest/         Parquet, one row per shard, with its global document and token offsets

The index takes about two bytes per document, versus sixteen for plain offset and doc_id arrays.

Texts are shuffled once, range-partitioned by doc_id, and each task writes its own shards. Every
task attempt uses unique file names and Spark commits the manifest last, so orphaned files from a
lost executor are never read. The folder must be accessible to both Spark and PyArrow.
"""

from __future__ import annotations

import io
import json
import struct
import uuid
from codecs import charmap_decode
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from quarterbook.llm import pieces
from quarterbook.llm.arrays import (
    binary_parts,
    bounded_slices,
    lengths_to_offsets,
    list_parts,
)
from quarterbook.llm.columns import CHUNK_SIZE, chunks, sanitize_text
from quarterbook.llm.elias_fano import EliasFano
from quarterbook.sources.files import Folder

TOKENS_PER_SHARD = 2**27

# Caps the memory needed to build or scan an index, even when documents are very short.
_DOCS_PER_SHARD = 2**19
_MAGIC = b"QBTOKEN1"
# Magic bytes, bytes per token id, number of null doc_ids, and the first doc_id.
_INDEX_HEADER = "<8sBIq"


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> None:
    """Encode each ``text`` with a ``tokenizers`` file, append ``end_id`` and write in doc_id order.

    A null or empty text is stored as just ``end_id``. Null doc_ids sort first. Rows with duplicate
    doc_ids are all written, ordered by text hash. Other columns are ignored, and empty input
    produces an empty manifest. A shard is closed at a document boundary soon after it reaches
    ``tokens_per_shard`` tokens. Fails if ``folder`` already contains a manifest.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    base_uri = shards_uri(docs.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_chunks = (
            batch[rows]
            for batch in batches
            for rows in chunks(batch["text"], pieces.ENCODING_CHUNK_BYTES)
        )
        encoder = None
        for first_chunk in doc_chunks:
            encoder = encoder or _Encoder(tokenizer_json, end_id)
            entry = _write_shard(
                base_uri, chain([first_chunk], doc_chunks), encoder, tokens_per_shard
            )
            yield pa.RecordBatch.from_pylist([entry])

    # The last two keys let a skewed doc_id spread across several range partitions.
    sort_keys = ("doc_id", "text_hash", "origin")
    shard_stats = (
        docs.select(F.col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        .withColumns(
            {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
        )
        .orderBy(*sort_keys)
        .select("doc_id", "text")
        .mapInArrow(write_partition, "shard string, n_docs bigint, n_tokens bigint")
        .withColumn("place", F.monotonically_increasing_id())
    )
    # This window runs in a single task, but 100 TB of text yields under a million small rows.
    preceding_shards = Window.orderBy("place").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_stats.select(
        "shard",
        F.coalesce(F.sum("n_docs").over(preceding_shards), F.lit(0)).alias("first_doc"),
        "n_docs",
        F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0)).alias("start"),
        "n_tokens",
    ).write.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, packed: bool = False
) -> DataFrame:
    """Read one row per document, with ``doc_id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` is the document's token offset across all shards. ``token_ids`` is an array or, if
    ``packed`` is set, a single binary value of little-endian unsigned 32-bit integers.
    """
    base_uri = shards_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for doc_ids, offsets, token_ids in Shard(base_uri, entry["shard"]).scan():
                build_array = binary_parts if packed else list_parts
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": entry["start"] + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "token_ids": build_array(
                            token_ids.astype("<i4"), offsets - offsets[0]
                        ),
                    }
                )

    manifest = spark.read.parquet(f"{folder}/manifest").select("shard", "start")
    ids_type = "binary" if packed else "array<int>"
    return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
        read_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, token_ids {ids_type}",
    )


def shards_uri(spark: SparkSession, folder: str) -> str:
    """Return the PyArrow-compatible URI of the folder's ``shards`` directory."""
    uri = Folder(spark, folder).qualified_uri("shards")
    return uri.replace("s3a:", "s3:", 1) if uri.startswith("s3a:") else uri


class Shard:
    """Random-access reader for one shard's documents; ``base_uri`` comes from ``shards_uri``."""

    def __init__(self, base_uri: str, name: str) -> None:
        self._files, path = FileSystem.from_uri(base_uri)
        self._ids_path = f"{path}/{name}.bin"
        with self._files.open_input_stream(f"{path}/{name}.idx") as stream:
            index = io.BytesIO(stream.read())
        header = struct.unpack(
            _INDEX_HEADER, index.read(struct.calcsize(_INDEX_HEADER))
        )
        magic, self._id_bytes, self._unnamed, self._first_doc_id = header
        if magic != _MAGIC:
            raise ValueError(f"{path}/{name}.idx is not a token index")
        self._boundaries = EliasFano.read(index)
        self._doc_ids = EliasFano.read(index)

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def __getitem__(self, index: int) -> np.ndarray:
        """Return the token ids of the document at ``index`` in the shard."""
        with self._files.open_input_file(self._ids_path) as source:
            return self._read_ids(
                source, *self._boundaries.select(index, index + 2).tolist()
            )

    def scan(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the doc_ids, offsets and token ids of all documents in size-bounded chunks."""
        non_null_ids = (
            self._doc_ids.select(0, self._doc_ids.count).view(np.int64)
            + self._first_doc_id
        )
        doc_ids = pa.concat_arrays(
            [pa.nulls(self._unnamed, pa.int64()), pa.array(non_null_ids)]
        )
        offsets = self._boundaries.select(0, len(self) + 1).astype(np.int64)
        with self._files.open_input_file(self._ids_path) as source:
            for rows in bounded_slices(np.diff(offsets), CHUNK_SIZE):
                chunk_offsets = offsets[rows.start : rows.stop + 1]
                yield doc_ids[rows], chunk_offsets, self._read_ids(
                    source, chunk_offsets[0], chunk_offsets[-1]
                )

    def _read_ids(self, source: pa.NativeFile, start: int, stop: int) -> np.ndarray:
        data = source.read_at((stop - start) * self._id_bytes, start * self._id_bytes)
        return np.frombuffer(data, f"<u{self._id_bytes}", stop - start)


class _Encoder:
    """Wrapper around a ``tokenizers`` tokenizer that appends an end-of-document id to each text."""

    def __init__(self, tokenizer_json: str, end_id: int) -> None:
        config = json.loads(tokenizer_json)
        self._end_id = end_id
        self._specials = pieces.special_tokens(config)
        self._is_plain = pieces.is_plain_byte_bpe(config)
        if self._is_plain:
            vocabulary = config["model"]["vocab"]
            merges = pieces.merge_pairs(config)
            # Pieces are already deduplicated, so the model's cache would only add overhead.
            self._model = models.BPE(vocabulary, merges, cache_capacity=0)
        else:
            self._tokenizer = Tokenizer.from_str(tokenizer_json)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
            vocabulary = self._tokenizer.get_vocab()
        max_token_id = max(end_id, *vocabulary.values(), *self._specials.values())
        self.id_bytes = 2 if max_token_id < 2**16 else 4

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids in storage format and the token count of each text."""
        if self._is_plain:
            encoded = pieces.encode_by_piece(texts, self._specials, self._encode_pieces)
        else:
            encode = self._tokenizer.encode
            token_ids = [
                encode(text, add_special_tokens=False).ids for text in texts.to_pylist()
            ]
            encoded = pa.array(token_ids, pa.list_(pa.int32()))
        offsets = encoded.offsets.to_numpy()
        flat_ids = encoded.values.to_numpy()
        flat_ids = np.insert(
            flat_ids.astype(f"<u{self.id_bytes}"), offsets[1:], self._end_id
        )
        return flat_ids, np.diff(offsets) + 1

    def _encode_pieces(self, distinct_pieces: pa.Array) -> pa.ListArray:
        byte_to_char = pieces.bytes_to_unicode()
        tokenize = self._model.tokenize
        token_ids, offsets = [], [0]
        for piece in distinct_pieces.to_numpy(zero_copy_only=False):
            token_ids += [
                token.id
                for token in tokenize(charmap_decode(piece, "strict", byte_to_char)[0])
            ]
            offsets.append(len(token_ids))
        return list_parts(np.array(token_ids, np.int32), np.array(offsets))


def _write_shard(
    base_uri: str,
    doc_chunks: Iterator[pa.RecordBatch],
    encoder: _Encoder,
    tokens_per_shard: int,
) -> dict:
    """Write chunks of documents until the shard is full, and return its manifest entry."""
    fs, path = FileSystem.from_uri(base_uri)
    fs.create_dir(path)
    name = uuid.uuid4().hex
    n_tokens = 0
    lengths = []
    doc_ids = []
    with fs.open_output_stream(f"{path}/{name}.bin") as sink:
        for chunk in doc_chunks:
            token_ids, counts = encoder(chunk["text"])
            sink.write(token_ids)
            lengths.append(counts)
            doc_ids.append(chunk["doc_id"].drop_null().to_numpy().copy())
            n_tokens += len(token_ids)
            if (
                n_tokens >= tokens_per_shard
                or sum(map(len, lengths)) >= _DOCS_PER_SHARD
            ):
                break

    lengths = np.concatenate(lengths)
    doc_ids = np.concatenate(doc_ids)
    n_null_ids = len(lengths) - len(doc_ids)
    first_doc_id = doc_ids[0] if len(doc_ids) else 0
    with fs.open_output_stream(f"{path}/{name}.idx") as sink:
        sink.write(
            struct.pack(
                _INDEX_HEADER, _MAGIC, encoder.id_bytes, n_null_ids, first_doc_id
            )
        )
        sink.write(EliasFano.encode(lengths_to_offsets(lengths)).to_bytes())
        sink.write(EliasFano.encode(doc_ids - first_doc_id).to_bytes())
    return {"shard": name, "n_docs": len(lengths), "n_tokens": n_tokens}
