"""Executor-side decoding of pickled image shards (self-contained: NumPy, PyArrow and the standard library).

A shard is a pickled dict with byte-string keys ``data`` (N x 3072 unsigned
bytes, one planar 32x32 image per row) and ``labels`` (N integers).
Unpickling can run arbitrary code, so the unpickler here resolves only the
globals needed to rebuild an unsigned-byte NumPy array, as pickle protocols 0
to 5 name them; any other global stops it before anything is called.
"""

from __future__ import annotations

import io
import pickle

#: Values per image row of a shard (3 x 32 x 32, planar).
ROW_VALUES = 3072

class ShardRefused(Exception):
    """A shard that cannot be ingested; ``reason`` says why."""

    def __init__(self, reason: str, detail: str = ""):
        super().__init__(f"{reason}: {detail}")
        self.reason = reason


def _byte_dtype(spec, *args):
    import numpy as np

    dt = np.dtype(spec, *args)
    if dt != np.dtype("u1"):
        raise ShardRefused("forbidden_global", f"numpy.dtype({spec!r}) is not an unsigned byte type")
    return dt


def _latin1_bytes(text="", encoding="latin1"):
    """Bytes as protocol 2 writes them: text with one character for each byte."""
    if encoding != "latin1" or not isinstance(text, str):
        raise ShardRefused("forbidden_global", f"encoding as {encoding!r}")
    return text.encode("latin1")


def _array_of_buffer(buffer, dtype, shape, order):
    """A byte array as protocol 5 writes it."""
    import numpy as np

    return np.frombuffer(buffer, dtype=dtype).reshape(shape, order=order)


def _empty_array(kind, shape, typecode):
    """The array that protocols 2 to 4 fill with its saved state."""
    import numpy as np

    return np.ndarray.__new__(np.ndarray, shape, "u1")


#: The only globals a shard may name, with what stands in for each.
ALLOWED_GLOBALS = {
    ("numpy", "ndarray"): None,
    ("numpy", "dtype"): _byte_dtype,
    ("numpy._core.multiarray", "_reconstruct"): _empty_array,
    ("numpy.core.multiarray", "_reconstruct"): _empty_array,
    ("numpy._core.numeric", "_frombuffer"): _array_of_buffer,
    ("numpy.core.numeric", "_frombuffer"): _array_of_buffer,
    ("_codecs", "encode"): _latin1_bytes,
    ("__builtin__", "bytes"): _latin1_bytes,
}


class _SafeUnpickler(pickle.Unpickler):
    def find_class(self, module, name):
        if (module, name) not in ALLOWED_GLOBALS:
            raise ShardRefused("forbidden_global", f"{module}.{name}")
        return ALLOWED_GLOBALS[module, name]


def decode_shard(content: bytes):
    """(pixels N x 3072 uint8 array, labels int64 array) or raise ShardRefused."""
    import numpy as np

    if not content:
        raise ShardRefused("unreadable", "empty file")
    try:
        obj = _SafeUnpickler(io.BytesIO(content), encoding="bytes").load()
    except ShardRefused:
        raise
    except Exception as exc:
        raise ShardRefused("unreadable", f"{type(exc).__name__}: {exc}")
    if not isinstance(obj, dict):
        raise ShardRefused("unreadable", "not a dict")
    data = obj.get(b"data", obj.get("data"))
    labels = obj.get(b"labels", obj.get("labels"))
    if data is None or labels is None:
        raise ShardRefused("unreadable", "missing data or labels")
    if not isinstance(data, np.ndarray) or data.dtype != np.uint8 or data.ndim != 2 or data.shape[1] != ROW_VALUES:
        raise ShardRefused("bad_shape", f"data is not N x {ROW_VALUES} bytes")
    if isinstance(labels, np.ndarray):
        ok = labels.ndim == 1 and np.issubdtype(labels.dtype, np.integer)
    else:
        ok = isinstance(labels, (list, tuple)) and all(
            isinstance(v, int) and not isinstance(v, bool) for v in labels)
    if ok and not all(-(2**31) <= int(v) < 2**31 for v in labels):
        raise ShardRefused("label_count", "a label doesn't fit in 32 bits")
    values = np.asarray(labels, dtype=np.int64) if ok else None
    if not ok or len(values) != data.shape[0]:
        raise ShardRefused("label_count", f"{0 if values is None else len(values)} labels for {data.shape[0]} rows")
    return data, values


def shard_mapper(chunk_rows: int = 1024):
    """mapInArrow function: shard file rows in, one row per image (or one reject row per refused shard) out."""

    def run(batches):
        import numpy as np
        import pyarrow as pa

        names = ["path", "length", "row_idx", "shard_rows", "label", "pixels_chw", "reason"]

        def emit(path, length, start, n_rows, labels, pixels, reason):
            k = 0 if pixels is None else pixels.shape[0]
            if pixels is None:
                offsets = pa.array([0], pa.int32())
                flat = pa.array([], pa.int32())
                values = pa.array([None], pa.list_(pa.int32()))
                count = 1
            else:
                offsets = pa.array(np.arange(k + 1, dtype=np.int32) * ROW_VALUES)
                flat = pa.array(pixels.reshape(-1).astype(np.int32))
                values = pa.ListArray.from_arrays(offsets, flat)
                count = k
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([path] * count, pa.string()),
                    pa.array([length] * count, pa.int64()),
                    pa.array(np.arange(start, start + k, dtype=np.int64) if pixels is not None else [None], pa.int64()),
                    pa.array([n_rows] * count, pa.int64()),
                    pa.array(labels.astype(np.int32) if labels is not None else [None], pa.int32()),
                    values,
                    pa.array([reason] * count, pa.string()),
                ],
                names=names,
            )

        for batch in batches:
            paths = batch.column("path").to_pylist()
            lengths = batch.column("length").to_pylist()
            contents = batch.column("content")
            for k in range(batch.num_rows):
                try:
                    data, labels = decode_shard(contents[k].as_py())
                except ShardRefused as exc:
                    yield emit(paths[k], lengths[k], 0, None, None, None, exc.reason)
                    continue
                n = data.shape[0]
                for start in range(0, n, chunk_rows):
                    stop = min(n, start + chunk_rows)
                    yield emit(paths[k], lengths[k], start, n, labels[start:stop], data[start:stop], None)

    return run
