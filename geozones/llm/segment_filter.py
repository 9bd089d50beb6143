"""A Bloom filter built on the workers, one segment per bucket of hashes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geozones.llm.text_arrays import mix

PROBES = 4
#: Bits per entry; with four probes about one absent entry in 150 seems present.
BITS_PER_ENTRY = 12
_U = np.uint64


class SegmentFilter:
    """Membership of 64-bit hashes; the top `bucket_bits` bits of a hash name its segment.

    All probes of a hash fall into its own segment, so a task that holds a bucket's
    hashes can fill that segment alone and segments are only laid side by side.
    """

    def __init__(self, bucket_bits: int, segment_bytes: int, data: np.ndarray | None = None) -> None:
        self.bucket_bits = bucket_bits
        self.segment_bytes = segment_bytes
        self.data = np.zeros(segment_bytes << bucket_bits, np.uint8) if data is None else data

    def _places(self, hashes: np.ndarray, probe: int) -> np.ndarray:
        spread = mix(hashes + _U(probe * 0x9E3779B97F4A7C15 % 2**64)) >> _U(32)
        return ((spread * _U(8 * self.segment_bytes)) >> _U(32)).astype(np.int64)

    def fill_segment(self, hashes: np.ndarray) -> bytes:
        """The bytes of the one segment that holds `hashes`."""
        bits = np.zeros(8 * self.segment_bytes, bool)
        for probe in range(PROBES):
            bits[self._places(hashes, probe)] = True
        return np.packbits(bits, bitorder="little").tobytes()

    def __contains__(self, value: int) -> bool:
        return bool(self.holds(np.array([value], np.uint64))[0])

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each hash seems present; never False for one that was added."""
        start = (hashes >> _U(64 - self.bucket_bits)).astype(np.int64) * self.segment_bytes
        found = np.ones(len(hashes), bool)
        for probe in range(PROBES):
            place = self._places(hashes, probe)
            found &= (self.data[start + (place >> 3)] >> (place & 7).astype(np.uint8)) & 1 == 1
        return found


def build_filter(hashes: DataFrame, most_bytes: int = 1 << 26, bucket_bits: int = 6) -> SegmentFilter:
    """The filter of all values of the one 64-bit column of `hashes`.

    Segments are filled where their hashes are; the driver lays them together, at most
    `most_bytes`.  Beyond that size more absent values seem present, and none is lost.
    """
    (name,) = hashes.columns
    segment = max(64, -(-hashes.count() * BITS_PER_ENTRY // (8 << bucket_bits)) * 17 // 16)
    full = SegmentFilter(bucket_bits, min(segment, most_bytes >> bucket_bits))
    empty = SegmentFilter(bucket_bits, full.segment_bytes, np.zeros(0, np.uint8))

    def fill(table: pa.Table) -> pa.Table:
        values = table["hash"].to_numpy().view(np.uint64)
        return pa.table({"bucket": table["bucket"][:1], "segment": pa.array([empty.fill_segment(values)], pa.binary())})

    bucket = F.shiftrightunsigned(F.col(name), 64 - bucket_bits).cast("int")
    parts = hashes.select(bucket.alias("bucket"), F.col(name).alias("hash")).groupBy("bucket")
    for row in parts.applyInArrow(fill, "bucket int, segment binary").collect():
        start = row["bucket"] * full.segment_bytes
        full.data[start : start + full.segment_bytes] = np.frombuffer(row["segment"], np.uint8)
    return full
