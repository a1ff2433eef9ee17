"""Compressed token id storage, sorted by `doc_id`, with parallel reads and writes.

blocks/        One Parquet file per shard, sorted by `doc_id`. Each row is a block of complete
               documents: their ids and lengths, its offset in the shard, and the rANS payload.
manifest.json  The shared frequency table and the start offset of each shard. It is written
               last, so a store without a manifest is incomplete.
"""

import json
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartcue.llm.blocks import Block, sizes_to_offsets, iter_slices
from chartcue.llm.runtime import (
    Batches,
    doc_id,
    frugal_jobs,
    iter_chunks,
    map_batches,
    iter_rows,
    materialize,
    text_or_empty,
    with_computed_columns,
)
from chartcue.llm.tokens import rans
from chartcue.llm.tokens.library import HuggingFaceTokenizer
from chartcue.llm.tokens.pieces import make_text_encoder
from chartcue.llm.tokens.spec import read_tokenizer
from chartcue.sources.files import Folder

_MANIFEST = "manifest.json"
_BLOCK_SCHEMA = (
    "shard int, start long, n_tokens long, doc_ids array<long>, lengths array<long>, "
    "index_crc long, payload binary"
)
# Rows can be several megabytes, so use small row groups and check the size after every row.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def tokenize(
    docs: DataFrame, tokenizer_file: str, end_id: int | None = None, id_bytes: int = 4
) -> DataFrame:
    """Add `token_ids` by encoding the full `text` with any Hugging Face `tokenizers` tokenizer.

    No truncation or padding is applied, and `end_id` is the only special token added. Null or empty
    text yields only that token. Rows are encoded independently, so document ids may be null or
    duplicated.

    Args:
        id_bytes: Bytes per packed token id, 2 or 4.
    """
    tokenizer = HuggingFaceTokenizer(read_tokenizer(tokenizer_file))
    if (max_id := max(end_id or 0, tokenizer.largest_id)) >> 8 * id_bytes:
        raise ValueError(f"id {max_id} does not fit into {id_bytes} bytes")
    encoder = make_text_encoder(
        partial(tokenizer.encode, id_bytes=id_bytes), tokenizer.piecewise
    )
    broadcast_encoder = docs.sparkSession.sparkContext.broadcast(encoder)

    def encode_partition(batches: Iterator[pa.Array]) -> Iterator[dict]:
        return ({"token_ids": ids} for ids in broadcast_encoder.value(batches))

    end_token_bytes = b"" if end_id is None else end_id.to_bytes(id_bytes, "little")
    encoded = with_computed_columns(
        docs, encode_partition, "token_ids binary", text_or_empty()
    )
    return encoded.withColumn(
        "token_ids", F.concat("token_ids", F.lit(end_token_bytes))
    )


def _count_ids(tokens: DataFrame, id_dtype: str) -> np.ndarray:
    """Count each token id across all documents, collecting at most `rans.TOTAL_FREQUENCY` rows."""

    def count_partition(batches: Batches) -> Batches:
        counts = np.zeros(rans.TOTAL_FREQUENCY, np.int64)
        for batch in batches:
            for row_slice in iter_slices(batch["token_ids"], 1 << 20):
                ids = Block.of(batch["token_ids"][row_slice]).data.view(id_dtype)
                if ids.max(initial=0) >= rans.TOTAL_FREQUENCY:
                    raise ValueError(f"ids must be less than {rans.TOTAL_FREQUENCY}")
                slice_counts = np.bincount(ids)
                counts[: len(slice_counts)] += slice_counts
        observed_ids = np.flatnonzero(counts)
        yield pa.record_batch({"id": observed_ids, "count": counts[observed_ids]})

    partial_counts = map_batches(
        tokens.select("token_ids"), count_partition, "id long, count long"
    )
    with frugal_jobs(tokens.sparkSession):
        aggregated_counts = partial_counts.groupBy("id").sum("count").toArrow()
    ids, totals = (column.to_numpy() for column in aggregated_counts)
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = totals
    return counts


def _index_crc(
    shard: int, start: int, doc_ids: list[int | None], lengths: list[int]
) -> int:
    return zlib.crc32(json.dumps([shard, start, doc_ids, lengths]).encode())


def write_token_store(
    tokens: DataFrame, path: str, id_bytes: int = 4, block_tokens: int = 1 << 21
) -> None:
    """Write the `token_ids` of all rows to a new store, in ascending order of `doc_id`.

    Null `token_ids` are stored as empty sequences. Rows with a null `doc_id` sort first. Rows with
    a duplicate `doc_id` are all stored, ordered by a hash of their token ids. Other columns are
    ignored. Empty input produces an empty store.

    Args:
        path: Output directory. Must be accessible from all nodes and not already contain a store.
        id_bytes: Bytes per packed token id.
        block_tokens: Approximate number of tokens per block. Blocks end on document boundaries.
    """
    spark = tokens.sparkSession
    id_dtype = f"<u{id_bytes}"
    tokens = materialize(
        tokens.select(doc_id(), F.coalesce("token_ids", F.lit(b"")).alias("token_ids"))
    )
    broadcast_table = spark.sparkContext.broadcast(
        rans.FrequencyTable.from_counts(_count_ids(tokens, id_dtype))
    )

    def encode_shard(batches: Batches) -> Batches:
        shard, start = TaskContext.get().partitionId(), 0
        # Include the index entry in each row's size so blocks of empty documents stay bounded.
        chunks = iter_chunks(
            iter_rows(batches), lambda row: len(row[1]) + 16, id_bytes * block_tokens
        )
        for rows in chunks:
            doc_ids, packed_ids = map(list, zip(*rows))
            lengths = [len(ids) // id_bytes for ids in packed_ids]
            ids = np.frombuffer(b"".join(packed_ids), id_dtype)
            yield pa.record_batch(
                {
                    "shard": pa.array([shard], pa.int32()),
                    "start": [start],
                    "n_tokens": [len(ids)],
                    "doc_ids": pa.array([doc_ids], pa.list_(pa.int64())),
                    "lengths": [lengths],
                    "index_crc": [_index_crc(shard, start, doc_ids, lengths)],
                    "payload": [rans.encode(ids, broadcast_table.value)],
                }
            )
            start += len(ids)

    sorted_tokens = tokens.orderBy("doc_id", F.xxhash64("token_ids"))
    blocks = map_batches(sorted_tokens, encode_shard, _BLOCK_SCHEMA)
    with frugal_jobs(spark):
        blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{path}/blocks")

    shard_sizes = sorted(
        _read_blocks(spark, path).groupBy("shard").sum("n_tokens").collect()
    )
    offsets = sizes_to_offsets(
        np.array([size for _, size in shard_sizes], np.int64)
    ).tolist()
    manifest = {
        "n_tokens": offsets[-1],
        "shard_starts": [
            [shard, start] for (shard, _), start in zip(shard_sizes, offsets)
        ],
        "frequencies": broadcast_table.value.frequencies.tolist(),
    }
    Folder(spark, path).create_text(_MANIFEST, json.dumps(manifest))


def _read_blocks(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_BLOCK_SCHEMA).parquet(f"{path}/blocks")


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `token_ids`.

    Token ids are packed as little-endian unsigned 32-bit integers.

    Raises:
        CorruptTokensError: If blocks are missing. A corrupt block fails the task that reads it.
    """
    manifest = json.loads(Folder(spark, path).read_text(_MANIFEST))
    blocks = _read_blocks(spark, path)
    if (blocks.agg(F.sum("n_tokens")).first()[0] or 0) != manifest["n_tokens"]:
        raise rans.CorruptTokensError(
            f"the blocks in {path} do not add up to its manifest"
        )
    broadcast_metadata = spark.sparkContext.broadcast(
        (rans.FrequencyTable(manifest["frequencies"]), dict(manifest["shard_starts"]))
    )

    def decode_partition(batches: Batches) -> Batches:
        for shard, start, _, doc_ids, lengths, index_crc, payload in iter_rows(batches):
            if index_crc != _index_crc(shard, start, doc_ids, lengths):
                raise rans.CorruptTokensError(
                    "the index of a block does not match its checksum"
                )
            frequency_table, shard_starts = broadcast_metadata.value
            offsets = sizes_to_offsets(np.array(lengths))
            ids = rans.EncodedBlock(payload, frequency_table).decode()
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": shard_starts[shard] + start + offsets[:-1],
                    "n_tokens": lengths,
                    "token_ids": Block(ids.view(np.uint8), 4 * offsets).to_arrow(),
                }
            )

    return map_batches(
        blocks,
        decode_partition,
        "doc_id long, start long, n_tokens long, token_ids binary",
    )
