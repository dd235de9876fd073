"""Store token sequences as length-delimited binary records, with an offset index for random access.

Records use TFRecord framing, with all numbers little-endian::

    uint64 payload length | uint32 masked CRC-32C of the length | payload | uint32 masked CRC-32C of the payload

The payload is one document's token ids, 16-bit if the vocabulary fits and 32-bit otherwise. A release holds the record
files, ``index.parquet`` and ``manifest.json``. Each task attempt writes its own file, and only files referenced by
the index are read, so failed, retried and speculative tasks are safe.

Edge cases: null or empty text produces a record with only the end id, and long text is not split. Null ids sort last,
and duplicate rows are all written. Empty input produces an empty index and no record files. Other columns are ignored.
"""

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, broadcast, expr, lit, xxhash64

from haulcast.llm.checksums import masked_crc32c
from haulcast.llm.corpus import select_id_and_text
from haulcast.llm.texts import as_binary, chunk_slices, row_offsets, chunk_batches
from haulcast.llm.tokenizing import ID_TYPE, Encoder
from haulcast.runtime import create_local_df, materialize
from haulcast.sources import files
from haulcast.sources.releases import Release, publishing, require_release

_HEADER_DTYPE = np.dtype([("length", "<u8"), ("checksum", "<u4")])
_FOOTER_DTYPE = np.dtype("<u4")
_FRAME_BYTES = _HEADER_DTYPE.itemsize + _FOOTER_DTYPE.itemsize


@dataclass(frozen=True)
class TokenRecords:
    """A published set of records. Reads return ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the record's global token offset. Reads fail on a length or checksum mismatch.
    """

    release: Release

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "TokenRecords":
        """Open the latest release of records in ``folder``."""
        return cls(require_release(spark, folder, "token records"))

    def index(self) -> DataFrame:
        """Return one row per record: ``doc_id``, ``start``, ``n_tokens``, ``shard``, ``file`` and byte ``offset``."""
        return self.release.read_table("index")

    def read(self) -> DataFrame:
        """Read all records sequentially, with one task per file."""
        return self.fetch(
            self.index()
            .repartitionById(self._shards(), "shard")
            .sortWithinPartitions("start")
        )

    def read_shuffled(self, seed: int) -> DataFrame:
        """Read all records in a random order determined solely by ``seed``; only the index is sorted."""
        sort_keys = [xxhash64(lit(seed), "start"), "start"]
        return self.fetch(
            self.index()
            .repartitionByRange(self._shards(), *sort_keys)
            .sortWithinPartitions(*sort_keys)
        )

    def fetch(self, entries_df: DataFrame) -> DataFrame:
        """Read the records for the given index entries, preserving their order."""
        folder = files.qualify_path(self.release.spark, self.release.path("records"))
        reader = partial(
            _read_entries,
            folder,
            np.dtype(self.release.read_json("manifest")["id_type"]),
        )
        locations_df = entries_df.select(
            "doc_id", "start", "n_tokens", "file", "offset"
        )
        return locations_df.mapInArrow(
            reader, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )

    def _shards(self) -> int:
        return self.release.read_json("manifest")["shards"]


def write_records(
    documents: DataFrame, encoder: Encoder, end_id: int, output_dir: str | None = None
) -> TokenRecords:
    """Publish one record per document in ascending ``doc_id`` order, holding its token ids followed by ``end_id``.

    Null or empty text produces a record with only ``end_id``. Rows with duplicate ids are all written, ordered by text
    hash. Executors access the output through PyArrow, which supports mounted filesystems, HDFS, S3 and GCS.
    """
    spark = documents.sparkSession
    id_type = encoder.narrowest_type(end_id)
    # Including the input partition id lets duplicates of one row spread across several shards.
    sort_keys = [asc_nulls_last("doc_id"), "text_hash", "origin"]
    keyed_df = select_id_and_text(documents).selectExpr(
        "*", "xxhash64(text) AS text_hash", "spark_partition_id() AS origin"
    )
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", "text")
    )
    with publishing(spark, output_dir) as staged_release:
        writer = partial(
            _write_shard,
            files.qualify_path(spark, staged_release.path("records")),
            encoder,
            end_id,
            id_type,
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, shard int, file string, offset bigint"
        entries_df = materialize(sorted_df.mapInArrow(writer, schema))
        tokens_by_shard = dict(
            sorted(entries_df.groupBy("shard").agg(F.sum("n_tokens")).collect())
        )
        shard_offsets_df = create_local_df(
            spark,
            zip(tokens_by_shard, accumulate(tokens_by_shard.values(), initial=0)),
            "shard int, earlier bigint",
        )
        index_df = entries_df.join(broadcast(shard_offsets_df), "shard").withColumn(
            "start", expr("start + earlier")
        )
        staged_release.write_table("index", index_df.select(entries_df.columns))
        totals = {
            "tokens": sum(tokens_by_shard.values()),
            "shards": max(tokens_by_shard, default=0) + 1,
        }
        staged_release.write_json(
            "manifest", {"id_type": id_type, "end_id": end_id} | totals
        )
    return TokenRecords(staged_release)


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_shard(
    folder: str,
    encoder: Encoder,
    end_id: int,
    id_type: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one partition to one file and yield its index entries, with ``start`` relative to that file."""
    chunks = chunk_batches(batches)
    if (first_chunk := next(chunks, None)) is None:
        return
    shard_id, (filesystem, path) = TaskContext.get().partitionId(), _resolve_filesystem(
        folder
    )
    file_name = f"shard-{shard_id:06d}-{uuid.uuid4().hex}.records"
    tokens_written = 0
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{file_name}") as stream:
        for chunk in chain([first_chunk], chunks):
            token_ids, token_counts = encoder.encode(chunk["text"], end_id)
            payload_sizes = token_counts * np.dtype(id_type).itemsize
            entries = {
                "doc_id": chunk["doc_id"],
                "start": tokens_written + row_offsets(token_counts)[:-1],
                "n_tokens": token_counts,
                "shard": np.full(len(chunk), shard_id, np.int32),
                "file": pa.repeat(file_name, len(chunk)),
                "offset": stream.tell()
                + row_offsets(payload_sizes + _FRAME_BYTES)[:-1],
            }
            stream.write(
                _encode_records(token_ids.astype(id_type).view(np.uint8), payload_sizes)
            )
            tokens_written += len(token_ids)
            yield pa.record_batch(entries)


def _read_entries(
    folder: str, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = _resolve_filesystem(folder)
    for batch in batches:
        for row_slice in chunk_slices(batch["n_tokens"].to_numpy() * id_type.itemsize):
            entries = batch[row_slice]
            file_names, offsets, token_counts = (
                entries[name].to_numpy(False) for name in ("file", "offset", "n_tokens")
            )
            payload_sizes = token_counts * id_type.itemsize
            end_offsets = offsets + payload_sizes + _FRAME_BYTES
            buffer = bytearray()
            # Coalesce contiguous records into a single range read.
            range_boundaries = (
                np.flatnonzero(
                    (file_names[1:] != file_names[:-1])
                    | (offsets[1:] != end_offsets[:-1])
                )
                + 1
            )
            for start, stop in pairwise([0, *range_boundaries, len(entries)]):
                n_bytes = end_offsets[stop - 1] - offsets[start]
                with filesystem.open_input_file(f"{path}/{file_names[start]}") as file:
                    buffer += file.read_at(n_bytes, offsets[start]).ljust(
                        n_bytes, b"\0"
                    )
            payloads, is_valid = _decode_records(
                np.frombuffer(buffer, np.uint8), payload_sizes
            )
            if not is_valid.all():
                raise OSError(
                    f"corrupt record in {file_names[is_valid.argmin()]} at byte {offsets[is_valid.argmin()]}"
                )
            token_ids = as_binary(payloads.view(id_type).astype(ID_TYPE), token_counts)
            yield entries.select(["doc_id", "start", "n_tokens"]).append_column(
                "ids", token_ids
            )


def _compute_record_layout(payload_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the header and footer byte indices of consecutive records, and a mask of their payload bytes."""
    record_offsets = row_offsets(payload_sizes + _FRAME_BYTES)[:, None]
    frame_indices = np.hstack(
        [
            record_offsets[:-1] + np.arange(_HEADER_DTYPE.itemsize),
            record_offsets[1:] + np.arange(-_FOOTER_DTYPE.itemsize, 0),
        ]
    )
    is_payload = np.ones(record_offsets[-1], bool)
    is_payload[frame_indices] = False
    return frame_indices, is_payload


def _build_headers_and_footers(
    payloads: np.ndarray, payload_sizes: np.ndarray
) -> np.ndarray:
    """Return each record's header and footer as one row of bytes."""
    headers = np.empty(len(payload_sizes), _HEADER_DTYPE)
    headers["length"] = payload_sizes
    length_bytes = payload_sizes.astype("<u8").view(np.uint8)
    headers["checksum"] = masked_crc32c(
        length_bytes, np.arange(0, len(length_bytes), 8), np.full(len(payload_sizes), 8)
    )
    footers = masked_crc32c(
        payloads, row_offsets(payload_sizes)[:-1], payload_sizes
    ).astype(_FOOTER_DTYPE)
    return np.hstack(
        [
            part.view(np.uint8).reshape(len(payload_sizes), -1)
            for part in (headers, footers)
        ]
    )


def _encode_records(payloads: np.ndarray, payload_sizes: np.ndarray) -> np.ndarray:
    frame_indices, is_payload = _compute_record_layout(payload_sizes)
    buffer = np.empty(len(is_payload), np.uint8)
    buffer[frame_indices], buffer[is_payload] = (
        _build_headers_and_footers(payloads, payload_sizes),
        payloads,
    )
    return buffer


def _decode_records(
    buffer: np.ndarray, payload_sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the payloads and a mask of the records whose length and checksums are valid."""
    frame_indices, is_payload = _compute_record_layout(payload_sizes)
    payloads = buffer[is_payload]
    return payloads, (
        buffer[frame_indices] == _build_headers_and_footers(payloads, payload_sizes)
    ).all(axis=1)
