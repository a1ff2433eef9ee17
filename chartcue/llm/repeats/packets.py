"""Batch small records into binary packets to reduce the number of rows Spark shuffles."""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from chartcue.llm.blocks import mix64, run_offsets, stable_argsort

PACKET_SCHEMA = "target int, records binary"


def pack(records: np.ndarray) -> bytes:
    """Serialize records as byte planes (all first bytes, then all second, ...) to compress well."""
    return records.view(np.uint8).reshape(len(records), records.itemsize).T.tobytes()


def unpack(packed: bytes, dtype: np.dtype) -> np.ndarray:
    """Deserialize records written by `pack`."""
    byte_planes = np.frombuffer(packed, np.uint8).reshape(dtype.itemsize, -1)
    return np.frombuffer(byte_planes.T.tobytes(), dtype)


def partition_records(
    dtype: np.dtype, fields: list[np.ndarray], targets: np.ndarray
) -> pa.RecordBatch:
    """Build one packet per target partition, preserving record order within each."""
    order = stable_argsort(targets)
    records = np.asarray(np.rec.fromarrays(fields, dtype)).take(order)
    offsets = run_offsets(targets[order])
    packets = pa.array(
        [pack(records[start:end]) for start, end in pairwise(offsets)], pa.binary()
    )
    return pa.record_batch(
        {"target": targets[order[offsets[:-1]]].astype("i4"), "records": packets}
    )


def unpack_packets(packets: pa.Table, dtype: np.dtype) -> list[np.ndarray]:
    """Deserialize all packets into one array per record field."""
    parts = [unpack(packed, dtype) for packed in packets["records"].to_pylist()]
    return [np.concatenate([part[name] for part in parts]) for name in dtype.names]


def assign_shards(doc_ids: np.ndarray, num_shards: int) -> np.ndarray:
    """Hash-partition by document id, so that all of a document's records go to the same shard."""
    return (mix64(doc_ids.view(np.uint64)) % num_shards).view(np.int64)
