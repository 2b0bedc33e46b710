"""Store a tokenized corpus as Arrow IPC files of fixed-length sequences that can be memory-mapped for training.

Each row is a sequence: ``input_ids`` and ``attention_mask`` are fixed-size lists, and ``doc_ids`` and ``doc_ends``
list the documents ending in it and their end offsets. Documents are packed contiguously and never span files,
so only the last sequence of each file is padded. The Parquet table ``manifest`` lists the files in order.

Each task attempt writes to unique file names, and only files in the manifest belong to the dataset. Failed
or retried tasks therefore can't corrupt it, though they may leave orphaned files.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.arrays import lengths_to_offsets, to_binary, to_lists
from riskloom.llm.frames import materialize, text_column, with_prefix_sums
from riskloom.llm.text import iter_chunk_slices
from riskloom.llm.tokenizing import Encoder, Vocabulary
from riskloom.session import shuffle_partitions
from riskloom.sources import files

_ENCODE_BATCH_BYTES = 4 << 20
_MAX_OPEN_FILES = 256


@dataclass(frozen=True)
class SequenceLayout:
    """Sequence packing settings. ``end_id`` is the EOS and padding token; files roll over at ``file_tokens``."""

    sequence_length: int = 2048
    batch_sequences: int = 1024
    file_tokens: int = 1 << 24
    end_id: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.sequence_length, self.batch_sequences, self.file_tokens) < 1
            or self.end_id < 0
        ):
            raise ValueError("sizes must be positive and end_id not negative")


class TokenFile:
    """Random-access reader for one token file. Local files are memory-mapped and return zero-copy views."""

    def __init__(self, location: str):
        filesystem, path = fs.FileSystem.from_uri(location)
        source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(source)
        self._batch_sequences = int(self._reader.schema.metadata[b"batch_sequences"])
        self._sequences = int(self._reader.schema.metadata[b"sequences"])

    def __len__(self) -> int:
        return self._sequences

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and its attention mask, which is false for padding."""
        batch_index, row_index = divmod(range(len(self))[index], self._batch_sequences)
        batch = self._reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values.to_numpy(),
            batch["attention_mask"][row_index].values,
        )

    def documents(self) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        """Yield the document IDs, tokens and token offsets of the documents that end in each record batch."""
        pending = []
        for batch_index in range(self._reader.num_record_batches):
            batch = self._reader.get_batch(batch_index)
            tokens = batch["input_ids"].flatten().to_numpy()
            ends = batch["doc_ends"]
            sequence_starts = (
                pc.list_parent_indices(ends).to_numpy()
                * batch["input_ids"].type.list_size
            )
            ends = sequence_starts + ends.flatten().to_numpy()
            if len(ends):
                offsets = np.append(0, ends + sum(map(len, pending)))
                yield batch["doc_ids"].flatten(), np.concatenate(
                    [*pending, tokens[: ends[-1]]]
                ), offsets
                pending, tokens = [], tokens[ends[-1] :]
            pending.append(tokens)


class TokenDataset:
    """Random-access reader for the dataset in ``folder`` (an absolute path or URI). No Spark session is required.

    Only the manifest is read up front. Files are opened lazily and kept open in an LRU cache.
    """

    def __init__(self, folder: str):
        self._folder = folder.rstrip("/")
        filesystem, path = fs.FileSystem.from_uri(self._folder)
        manifest = pq.read_table(f"{path}/manifest", filesystem=filesystem).sort_by(
            "first_sequence"
        )
        self._names = manifest["file"]
        self._bounds = lengths_to_offsets(manifest["n_sequences"].to_numpy())

    def __len__(self) -> int:
        return int(self._bounds[-1])

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token IDs and attention mask, indexed across all files in document order."""
        index = range(len(self))[index]
        file_index = int(np.searchsorted(self._bounds, index, side="right")) - 1
        return _open_file(f"{self._folder}/sequences/{self._names[file_index]}")[
            index - self._bounds[file_index]
        ]


@lru_cache(_MAX_OPEN_FILES)
def _open_file(location: str) -> TokenFile:
    return TokenFile(location)


def _write_file(
    folder: str, chunks: list[tuple], layout: SequenceLayout
) -> pa.RecordBatch:
    """Write ``(doc_ids, tokens, lengths)`` chunks to a new file and return its manifest row."""
    doc_ids, tokens, lengths = zip(*chunks)
    ends = lengths_to_offsets(np.concatenate(lengths))[1:]
    seq_len = layout.sequence_length
    n_tokens = int(ends[-1])
    n_sequences = -(-int(ends[-1]) // seq_len)
    padded = np.concatenate(
        [
            *tokens,
            np.full(n_sequences * seq_len - n_tokens, layout.end_id, tokens[0].dtype),
        ]
    )
    mask = np.ones(len(padded), bool)
    mask[n_tokens:] = False
    list_offsets = np.searchsorted(
        ends, np.arange(n_sequences + 1) * seq_len, side="right"
    )
    columns = {
        "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), seq_len),
        "attention_mask": pa.FixedSizeListArray.from_arrays(pa.array(mask), seq_len),
        "doc_ids": to_lists(pa.concat_arrays(doc_ids), list_offsets),
        "doc_ends": to_lists(((ends - 1) % seq_len + 1).astype(np.int32), list_offsets),
    }
    table = pa.table(
        columns,
        metadata={
            "batch_sequences": str(layout.batch_sequences),
            "sequences": str(n_sequences),
        },
    )

    filename = f"tokens-{uuid.uuid4().hex}.arrow"
    filesystem, path = fs.FileSystem.from_uri(folder)
    filesystem.create_dir(path)
    with filesystem.open_output_stream(f"{path}/{filename}") as sink, pa.ipc.new_file(
        sink, table.schema
    ) as writer:
        writer.write_table(table, layout.batch_sequences)
    file_stats = {
        "n_documents": [len(ends)],
        "n_tokens": [n_tokens],
        "n_sequences": [n_sequences],
    }
    return pa.record_batch({"file": [filename], **file_stats})


def _arrow_location(spark: SparkSession, folder: str) -> str:
    """Return the token file directory as an absolute URI that Arrow can resolve on any node."""
    return f"{files.absolute_uri(spark, folder).rstrip('/')}/sequences".replace(
        "s3a://", "s3://", 1
    )


def write_token_files(
    docs: DataFrame,
    folder: str,
    vocabulary: Vocabulary,
    layout: SequenceLayout = SequenceLayout(),
) -> DataFrame:
    """Tokenize each full text into a new dataset in ``folder``, by ascending ``doc_id``, and return the manifest.

    The manifest lists each ``file`` with its ``n_documents``, ``n_tokens`` and ``n_sequences``, and its global token
    and sequence offsets ``start`` and ``first_sequence``. Token IDs are uint16 if they fit, otherwise uint32.

    Null or empty text is encoded as just ``end_id``. Null document IDs sort last, and ties are broken by text hash.
    Rows are not deduplicated. Empty input produces an empty manifest. Extra columns are ignored.
    """
    spark = docs.sparkSession
    if files.exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds a dataset")
    location = _arrow_location(spark, folder)
    token_dtype = (
        np.uint16 if max(vocabulary.size - 1, layout.end_id) < 1 << 16 else np.uint32
    )
    # Each worker process keeps its own copy of a broadcast, so the encoder and its cache are reused across tasks.
    encoder_cache = spark.sparkContext.broadcast([])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not encoder_cache.value:
            encoder_cache.value.append(Encoder(vocabulary))
        encoder, buffer = encoder_cache.value[0], []
        for chunk in (
            batch[rows]
            for batch in batches
            for rows in iter_chunk_slices(batch["text"], _ENCODE_BATCH_BYTES)
        ):
            ids, offsets = encoder.encode(chunk["text"])
            ids_with_eos = np.insert(
                ids.astype(token_dtype), offsets[1:], layout.end_id
            )
            buffer.append(
                (
                    pa.concat_arrays([chunk["doc_id"]]),
                    ids_with_eos,
                    np.diff(offsets) + 1,
                )
            )
            if sum(len(tokens) for _, tokens, _ in buffer) >= layout.file_tokens:
                yield _write_file(location, buffer, layout)
                buffer = []
        if buffer:
            yield _write_file(location, buffer, layout)

    # Salt the range key with the source partition ID so that heavily duplicated rows can be split across tasks.
    salted_df = docs.select(
        F.col("doc_id").cast("bigint"),
        text_column().alias("text"),
        F.spark_partition_id().alias("origin"),
    )
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), "origin"]
    sorted_df = (
        salted_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    files_df = sorted_df.mapInArrow(
        write_partition,
        "file string, n_documents bigint, n_tokens bigint, n_sequences bigint",
    )
    files_df = materialize(
        files_df.withColumn("place", F.monotonically_increasing_id())
    )
    manifest_df = with_prefix_sums(
        files_df,
        ["place"],
        start=F.col("n_tokens"),
        first_sequence=F.col("n_sequences"),
    )
    manifest_df.drop("place").write.parquet(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a dataset's manifest, adding each file's ``location`` URI for use with :class:`TokenFile`."""
    location = F.concat_ws("/", F.lit(_arrow_location(spark, folder)), "file")
    return spark.read.parquet(f"{folder}/manifest").withColumn("location", location)


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start``, ``n_tokens``, and ``ids`` packed as little-endian uint32."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            start = entry["start"]
            for doc_ids, tokens, offsets in TokenFile(entry["location"]).documents():
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": start + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary(tokens.astype("<u4"), offsets),
                    }
                )
                start += len(tokens)

    files_df = (
        read_manifest(spark, folder)
        .select("location", "start")
        .repartition(shuffle_partitions(spark), "start")
    )
    return files_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
