"""Helpers for the numpy arrays that a task works on."""

import struct

import numpy as np
import pyarrow as pa

_HEADER_FORMAT = "<3sq"


def packed(values: np.ndarray) -> bytes:
    """Numbers without loss in few bytes: those of equal significance are compressed together."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    header = struct.pack(_HEADER_FORMAT, values.dtype.str.encode(), values.nbytes)
    return header + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack_array(data: bytes | pa.Buffer) -> np.ndarray:
    """The numbers that were `packed`."""
    name, size = struct.unpack_from(_HEADER_FORMAT, data)
    kind = np.dtype(name.decode())
    planes = np.frombuffer(
        pa.decompress(data[struct.calcsize(_HEADER_FORMAT) :], size, "zstd"), np.uint8
    )
    return np.stack(planes.reshape(kind.itemsize, -1), axis=1).view(kind).ravel()


def spans(
    owners: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each owner beside each integer of its span."""
    lengths = ends - starts
    shifts = ends - lengths.cumsum()
    return owners.repeat(lengths), np.arange(lengths.sum()) + shifts.repeat(lengths)


def get_run_indices(labels: np.ndarray) -> list[np.ndarray]:
    """The positions of each stretch of equal labels."""
    cuts = np.flatnonzero(np.diff(labels)) + 1
    return np.split(np.arange(len(labels)), cuts) if len(labels) else []


def segmented_argmax(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where the greatest value first stands in each of the stretches that begin at `starts`."""
    greatest = np.maximum.reduceat(values, starts).repeat(
        np.diff(starts, append=len(values))
    )
    places = np.flatnonzero(values == greatest)
    return places[np.searchsorted(places, starts)]
