"""Vectorized decoding of Arrow batches of Avro datums, one field at a time across all rows.

This module is serialized to the executors with each task, so it must not import from the package.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CORRUPTION_REASONS = (
    None,
    "empty",
    "truncated",
    "long_overflow",
    "bad_length",
    "bad_utf8",
)
_SOUND, _EMPTY, _TRUNCATED, _LONG_OVERFLOW, _BAD_LENGTH, _BAD_UTF8 = range(
    len(CORRUPTION_REASONS)
)


class DamagedMessage(ValueError):
    """Raised when a value that must be decoded is not a valid Avro datum."""


class _Cursors:
    """Tracks one read offset per value. Offsets stay within their value, so corruption cannot affect other rows."""

    def __init__(self, values: pa.Array):
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
        self.buffer = data if data else pa.py_buffer(b"\0")
        self.bytes = np.frombuffer(self.buffer, np.uint8)
        self.position = bounds[:-1].copy()
        self.end = bounds[1:]
        self.damage = np.where(self.position == self.end, _EMPTY, _SOUND).astype(
            np.int8
        )

    def _fail(self, rows: np.ndarray, reason: int) -> None:
        self.damage[rows[self.damage[rows] == _SOUND]] = reason
        self.position[rows] = self.end[rows]

    def longs(self) -> np.ndarray:
        byte = self.bytes.take(self.position, mode="clip")
        zigzag = (byte & 0x7F).astype(np.uint64)
        self.position += 1
        rows = np.flatnonzero(byte > 0x7F)
        for shift in range(7, 64, 7):
            if not rows.size:
                break
            offsets = self.position[rows]
            byte = self.bytes.take(offsets, mode="clip")
            zigzag[rows] |= (byte & 0x7F).astype(np.uint64) << np.uint64(shift)
            self.position[rows] = offsets + 1
            if shift == 63:
                self._fail(
                    rows[(byte > 1) & (offsets < self.end[rows])], _LONG_OVERFLOW
                )
            rows = rows[byte > 0x7F]
        self._fail(np.flatnonzero(self.position > self.end), _TRUNCATED)
        return (zigzag >> np.uint64(1)).view(np.int64) ^ -(zigzag & np.uint64(1)).view(
            np.int64
        )

    def strings(self) -> pa.Array:
        length = self.longs()
        self._fail(
            np.flatnonzero((length < 0) | (length > self.end - self.position)),
            _BAD_LENGTH,
        )
        length[self.damage != _SOUND] = 0

        # View the buffer as alternating string and gap segments, then take only the strings.
        offsets = np.empty(2 * length.size, np.int64)
        offsets[0::2] = self.position
        self.position += length
        offsets[1::2] = self.position
        buffers = [None, pa.py_buffer(offsets), self.buffer]
        segments = pa.Array.from_buffers(
            pa.large_binary(), max(offsets.size - 1, 0), buffers
        )
        texts = segments.take(np.arange(0, offsets.size, 2))
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return self._without_bad_utf8(texts)

    def fields(self, schema: Sequence[tuple[str, str]]) -> dict[str, pa.Array]:
        names = [name for name, _ in schema]
        fields = [
            self.strings() if field_type == "string" else pa.array(self.longs())
            for _, field_type in schema
        ]
        if names and (corrupt_mask := self.damage != _SOUND).any():
            fields = pa.StructArray.from_arrays(
                fields, names, mask=pa.array(corrupt_mask)
            ).flatten()
        return dict(zip(names, fields))

    def _without_bad_utf8(self, texts: pa.Array) -> pa.Array:
        non_ascii_rows = pc.indices_nonzero(
            pc.invert(pc.string_is_ascii(texts.view(pa.large_string())))
        )
        invalid_mask = [
            raw.decode(errors="ignore").encode() != raw
            for raw in texts.take(non_ascii_rows).to_pylist()
        ]
        self._fail(non_ascii_rows.to_numpy()[invalid_mask], _BAD_UTF8)
        return pc.if_else(self.damage == _SOUND, texts, None).cast(pa.string())


def decode_datums(
    values: pa.Array,
    schema: Sequence[tuple[str, str]],
    optional: Sequence[tuple[str, str]] = (),
) -> dict[str, pa.Array]:
    """Decode a batch of values into one column per field in `schema`, plus a `damage` column.

    Null or corrupt values decode to null fields. `damage` is one of `CORRUPTION_REASONS`, and is null
    for valid or null values. The `optional` fields follow the required ones and are all null if any of
    them cannot be decoded. Trailing bytes are ignored.
    """
    cursors = _Cursors(values)
    required = cursors.fields(schema)
    reason_codes = np.where(
        values.is_null().to_numpy(zero_copy_only=False), _SOUND, cursors.damage
    )
    return {
        **required,
        **cursors.fields(optional),
        "damage": pa.array(CORRUPTION_REASONS, pa.string()).take(reason_codes),
    }


def raise_on_corruption(damage: pa.Array, location_cols: Sequence[pa.Array]) -> None:
    """Raise `DamagedMessage` for the first corrupt value, identifying it by `location_cols`."""
    if damage.null_count < len(damage):
        row = pc.index(damage.is_valid(), True).as_py()
        raise DamagedMessage(
            f"{'/'.join(str(col[row]) for col in location_cols)} {damage[row]}"
        )
