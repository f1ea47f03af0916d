"""Shuffle and store billions of small records as compressed packets.

A Spark row takes tens of bytes, while a record of word ids needs only a few, so each task batches
its records into one packet per shard. Records are the columns of a matrix of 64-bit integers.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays

SCHEMA = "shard long, packet binary"

# Values below this take at most three bytes. Others are replaced by it and stored separately.
_ESCAPE = 2**24 - 1
_COUNT_BYTES = 4
_PROBE_EVERY = 16
_END_BLOCK = zstandard.COMPRESSOBJ_FLUSH_BLOCK


def pack(fields: Sequence[np.ndarray]) -> bytes:
    """Compress records field by field, delta-encoding fields that are mostly increasing."""
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    header = []
    parts = []
    for field in fields:
        is_delta = _is_mostly_increasing(field)
        values = (
            _delta_encode(field.view(np.uint64)) if is_delta else field.view(np.uint64)
        )
        clipped = np.minimum(values, _ESCAPE).astype(np.uint32)
        n_planes = (int(clipped.max(initial=0)).bit_length() + 7) // 8
        byte_planes = [
            (clipped >> 8 * plane).astype(np.uint8) for plane in range(n_planes)
        ]
        for section in (*byte_planes, values[clipped == _ESCAPE]):
            # End the zstd block so that each section gets its own entropy coding statistics.
            parts += stream.compress(section), stream.flush(_END_BLOCK)
        header += is_delta, n_planes
    return b"".join(
        [len(fields[0]).to_bytes(_COUNT_BYTES), bytes(header), *parts, stream.flush()]
    )


def unpack(packets: Sequence[pa.BinaryScalar], fields: int) -> np.ndarray:
    """Decompress packets and concatenate their records into one matrix."""
    buffers = [packet.as_buffer() for packet in packets]
    offsets = arrays.offsets(
        [int.from_bytes(buffer[:_COUNT_BYTES]) for buffer in buffers]
    )
    records = np.empty((fields, offsets[-1]), np.uint64)
    for buffer, start, end in zip(buffers, offsets, offsets[1:]):
        _unpack_into(records[:, start:end], buffer[_COUNT_BYTES:])
    return records.view(np.int64)


def _unpack_into(records: np.ndarray, payload: pa.Buffer) -> None:
    header = np.frombuffer(payload, np.uint8, 2 * len(records)).reshape(-1, 2)
    stream = zstandard.ZstdDecompressor().stream_reader(payload[header.size :])
    for values, (is_delta, n_planes) in zip(records, header):
        clipped = np.zeros(len(values), np.uint32)
        for plane in range(n_planes):
            clipped |= (
                np.frombuffer(stream.read(len(clipped)), np.uint8).astype(np.uint32)
                << 8 * plane
            )
        values[:], escaped = clipped, np.flatnonzero(clipped == _ESCAPE)
        values[escaped] = np.frombuffer(stream.read(8 * len(escaped)), np.uint64)
        if is_delta:
            values[:] = _delta_decode(values)


@dataclass(frozen=True)
class Exchange:
    """Shuffles records into ``shards`` numbered shards.

    With a very large shard count, each packet would hold a single record. Tasks therefore write
    to at most ``fan_out`` destinations: records are first routed to shard ranges, where packets
    are merged and partitioned further.
    """

    shards: int
    fan_out: int = 512

    def send(self, fields: Sequence[np.ndarray], shard_ids: np.ndarray) -> pa.Table:
        """Build the packets for :meth:`deliver`, preserving record order within each packet."""
        return _build_packets(fields, shard_ids, self._spans[0])

    def deliver(self, packets: DataFrame, fields: int) -> DataFrame:
        """Run the intermediate shuffle stages so that each packet belongs to one ``shard``."""
        for span, next_span in zip(self._spans, self._spans[1:]):
            # A range holds the records of all its shards, so salt it into one group per shard.
            salted_df = packets.withColumn(
                "lane", F.pmod(F.xxhash64("packet"), F.lit(span))
            )
            packets = salted_df.groupBy("shard", "lane").applyInArrow(
                _make_relay(fields, next_span), SCHEMA
            )
        return packets

    @property
    def _spans(self) -> list[int]:
        spans = [1]
        while spans[0] * self.fan_out < self.shards:
            spans.insert(0, spans[0] * self.fan_out)
        return spans


def _make_relay(fields: int, span: int):
    def repartition_packets(table: pa.Table) -> pa.Table:
        records = unpack(table["packet"], fields + 1)
        return _build_packets(records[:-1], records[-1], span)

    return repartition_packets


def _build_packets(
    fields: Sequence[np.ndarray], shard_ids: np.ndarray, span: int
) -> pa.Table:
    """Build one packet per range of ``span`` shards.

    If ``span`` is greater than 1, the shard id is appended as an extra field for the next stage.
    """
    dest, fields = (
        (shard_ids // span, [*fields, shard_ids]) if span > 1 else (shard_ids, fields)
    )
    sort_keys = dest.astype(np.uint16)
    order = np.argsort(sort_keys, kind="stable")
    sizes = np.bincount(sort_keys)
    # Scattering into a few hundred sequential runs has better cache locality than gathering.
    positions = np.empty_like(order)
    grouped = np.empty((len(fields), len(order)), np.int64)
    positions[order] = np.arange(len(order))
    for row, field in zip(grouped, fields):
        row[positions] = field
    offsets = arrays.offsets(sizes[sizes > 0])
    packed = [pack(grouped[:, start:end]) for start, end in zip(offsets, offsets[1:])]
    packet_dests = dest[order[offsets[:-1]]]
    return pa.table({"shard": packet_dests, "packet": pa.array(packed, pa.binary())})


def _is_mostly_increasing(field: np.ndarray) -> bool:
    """Check whether most sampled pairs of adjacent values are non-decreasing.

    Always false if all values are 0, or if any is negative, as the delta encoding has no sign bit.
    """
    in_order = field[1::_PROBE_EVERY] >= field[:-1:_PROBE_EVERY]
    return bool(
        np.count_nonzero(in_order) > 0.7 * len(in_order)
        and np.bitwise_or.reduce(field) > 0
    )


def _delta_encode(values: np.ndarray) -> np.ndarray:
    """Encode each value as ``2 * delta``, or as ``2 * value + 1`` where the sequence decreases."""
    encoded = values << 1
    encoded[1:] -= values[:-1] << 1
    resets = np.flatnonzero(values[1:] < values[:-1]) + 1
    encoded[resets] = values[resets] << 1 | 1
    return encoded


def _delta_decode(encoded: np.ndarray) -> np.ndarray:
    deltas = encoded >> 1
    run_starts = np.append(0, np.flatnonzero(encoded & 1 == 1))
    deltas[run_starts[1:]] -= np.add.reduceat(deltas, run_starts)[:-1]
    return np.cumsum(deltas)
