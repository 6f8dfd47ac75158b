"""Token ids in length-delimited binary record files with an offset index.

A record file is a run of records, each framed as

    uint64 payload length | uint32 masked checksum of those 8 bytes | payload | uint32 masked checksum

and a payload is ``uint8 has_id | int64 doc_id | uint8 id width | ids``, all little-endian. Ids take
two bytes each when they fit, else four. A checksum is the CRC-32, rotated right by 15 bits plus a
constant, so that checksums stored inside a payload do not weaken the outer one. Beside each record
file an ``.index`` file lists every record's byte offset (uint64): a reader can fetch records in any
order without scanning.

Records are in ascending ``doc_id`` order within and across files. Each task writes a file under a
name of its own, and the saved manifest lists the files of the tasks that Spark committed, so a
rerun of a lost task leaves at most an unlisted file behind.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelfold.llm.text_arrays import text_slices
from labelfold.llm.tokens import ENCODING_SLICE_BYTES, text_encoder
from labelfold.settings import piece_count

MANIFEST_SCHEMA = "position int, file string, n_records long, n_ids long"
_HEAD = struct.Struct("<QI")
_CHECK = struct.Struct("<I")
_PAYLOAD = struct.Struct("<BqB")
# Records are handed on in batches of about this many ids.
_BATCH_IDS = 4 << 20


class CorruptRecord(ValueError):
    """A record whose length or payload does not match its checksum, or that is cut short."""


def masked_checksum(data: bytes) -> int:
    crc = zlib.crc32(data)
    return (((crc >> 15) | (crc << 17)) + 0xA282EAD8) & 0xFFFFFFFF


def framed(doc_id: int | None, ids: np.ndarray) -> bytes:
    """One record as bytes."""
    width = 2 if not len(ids) or ids.max() < 1 << 16 else 4
    payload = _PAYLOAD.pack(doc_id is not None, doc_id or 0, width) + ids.astype(f"<u{width}").tobytes()
    length = struct.pack("<Q", len(payload))
    return length + _CHECK.pack(masked_checksum(length)) + payload + _CHECK.pack(masked_checksum(payload))


def read_record(stream) -> tuple[int | None, np.ndarray] | None:
    """The record at the stream's position, or None at the end of the file."""
    head = stream.read(_HEAD.size)
    if not head:
        return None
    if len(head) < _HEAD.size or masked_checksum(head[:8]) != _HEAD.unpack(head)[1]:
        raise CorruptRecord("record length does not match its checksum")
    length = _HEAD.unpack(head)[0]
    body = stream.read(length + _CHECK.size)
    if len(body) < length + _CHECK.size or masked_checksum(body[:length]) != _CHECK.unpack(body[length:])[0]:
        raise CorruptRecord("record payload does not match its checksum")
    has_id, doc_id, width = _PAYLOAD.unpack_from(body)
    ids = np.frombuffer(body, dtype=f"<u{width}", offset=_PAYLOAD.size, count=(length - _PAYLOAD.size) // width)
    return (doc_id if has_id else None), ids.astype("<u4")


def _file_system(path: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def read_records_at(file: str, numbers: Sequence[int]) -> Iterator[tuple[int | None, np.ndarray]]:
    """The records with these numbers in ``file``, in the given order, through the offset index."""
    system, path = _file_system(file)
    with system.open_input_file(path + ".index") as index:
        offsets = np.frombuffer(index.read(), dtype="<u8")
    with system.open_input_file(path) as stream:
        for number in numbers:
            stream.seek(int(offsets[number]))
            yield read_record(stream)


def write_token_records(
    docs: DataFrame,
    folder: str,
    vocabulary: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    files: int | None = None,
) -> DataFrame:
    """Encode every text, append ``end_id`` and write record files; returns the saved manifest.

    Null texts are written as empty ones and null ids as absent, first in the order; rows that
    repeat an id each get a record, ordered by their text. An empty table gives no records.
    """
    spark = docs.sparkSession

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        position = TaskContext.get().partitionId()
        file = f"{folder}/part-{position:06d}-{uuid.uuid4().hex}.records"
        system, path = _file_system(file)
        system.create_dir(path.rpartition("/")[0], recursive=True)
        encoder, offsets, at, n_ids = text_encoder(vocabulary), [], 0, 0
        with system.open_output_stream(path) as out:
            for batch in batches:
                for part in text_slices(batch.column(1), ENCODING_SLICE_BYTES):
                    doc_ids = batch.column(0).slice(part.first, part.rows).to_pylist()
                    ids, begins = encoder.encode(part, end_id)
                    for doc_id, begin, end in zip(doc_ids, begins[:-1].tolist(), begins[1:].tolist()):
                        record = framed(doc_id, ids[begin:end])
                        out.write(record)
                        offsets.append(at)
                        at += len(record)
                    n_ids += len(ids)
        with system.open_output_stream(path + ".index") as out:
            out.write(np.array(offsets, dtype="<u8").tobytes())
        row = {"position": position, "file": file, "n_records": len(offsets), "n_ids": n_ids}
        yield pa.RecordBatch.from_pylist([row], schema=_MANIFEST_ARROW)

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(files or piece_count(spark), "id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(write, MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


_MANIFEST_ARROW = pa.schema(
    [("position", pa.int32()), ("file", pa.string()), ("n_records", pa.int64()), ("n_ids", pa.int64())]
)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The committed record files of ``folder``, with the number of ids before each file."""
    files = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{folder}/manifest")
    before = Window.orderBy("position").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.withColumn("ids_before", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def _over_records(manifest: DataFrame, columns: dict[str, pa.DataType], schema: str, row) -> DataFrame:
    """Read the manifest's files, one per task, and return ``row(doc_id, start, ids)`` for each record."""
    arrow = pa.schema(list(columns.items()))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (e for batch in batches for e in batch.to_pylist()):
            start, rows, held = entry["ids_before"], [], 0
            system, path = _file_system(entry["file"])
            with system.open_input_stream(path, buffer_size=1 << 20) as stream:
                while (record := read_record(stream)) is not None:
                    rows.append(row(record[0], start, record[1]))
                    start += len(record[1])
                    held += len(record[1])
                    if held >= _BATCH_IDS:
                        yield pa.RecordBatch.from_pylist(rows, schema=arrow)
                        rows, held = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema=arrow)

    files = manifest.select("file", "ids_before")
    return files.repartition(piece_count(manifest.sparkSession), "file").mapInArrow(read, schema)


def read_token_records(manifest: DataFrame) -> DataFrame:
    """Every record with its ids: ``doc_id``, ``start`` (ids of all records before it), ``ids``."""
    return _over_records(
        manifest,
        {"doc_id": pa.int64(), "start": pa.int64(), "ids": pa.list_(pa.int64())},
        "doc_id long, start long, ids array<long>",
        lambda doc_id, start, ids: {"doc_id": doc_id, "start": start, "ids": ids.tolist()},
    )


def token_record_digests(manifest: DataFrame) -> DataFrame:
    """Every record as read from its file: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The checksum covers the ids as little-endian unsigned 32-bit integers.
    """
    return _over_records(
        manifest,
        {"doc_id": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "ids_crc32": pa.int64()},
        "doc_id long, start long, n_tokens long, ids_crc32 long",
        lambda doc_id, start, ids: {
            "doc_id": doc_id,
            "start": start,
            "n_tokens": len(ids),
            "ids_crc32": zlib.crc32(ids.tobytes()),
        },
    )
