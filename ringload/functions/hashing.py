"""Hashes that must agree bit for bit with other systems.

* ``java_string_hash``: ``String.hashCode`` of the JVM, over UTF-16 code
  units, computed with built-in expressions (no Python on executors).
* ``ring_token``: the keyed store's partitioner token, the first 64-bit half
  of MurmurHash3 x64-128 (seed 0) over the key's serialized bytes, with the
  store's sign extension of tail bytes. Spark's own ``hash``/``xxhash64``
  are different functions, so this runs as a vectorised pandas UDF.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MASK32 = (1 << 32) - 1


def java_string_hash(text: str | Column) -> Column:
    """Signed 32-bit ``String.hashCode``: h = 31*h + unit, over UTF-16 units."""
    col = F.col(text) if isinstance(text, str) else text
    hx = F.hex(F.encode(col, "UTF-16BE"))
    # One regex pass cuts the hex text into 4-digit UTF-16 code units.
    units = F.transform(
        F.regexp_extract_all(hx, F.lit("[0-9A-F]{4}"), 0),
        lambda u: F.conv(u, 16, 10).cast("bigint"),
    )
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + u, F.lit(1 << 32).cast("bigint")),
    )
    signed = F.when(folded >= (1 << 31), folded - (1 << 32)).otherwise(folded)
    return F.when(col.isNotNull(), signed.cast("int"))


def java_abs_text(h: Column) -> Column:
    """Decimal text of ``Math.abs(h)`` for a 32-bit int (MIN_VALUE stays negative)."""
    wide = h.cast("bigint")
    return F.when(wide == -(1 << 31), F.lit(str(-(1 << 31)))).otherwise(F.abs(wide).cast("string"))


# ---- MurmurHash3 x64-128, first half, keyed-store variant ----------------------

_C1 = np.uint64(0x87C37B91114253D5)
_C2 = np.uint64(0x4CF5AD432745937F)
_MIN64 = np.int64(-(1 << 63))
_MAX64 = np.int64((1 << 63) - 1)


def _rotl(x: np.ndarray, r: int) -> np.ndarray:
    return (x << np.uint64(r)) | (x >> np.uint64(64 - r))


def _fmix(k: np.ndarray) -> np.ndarray:
    k = k ^ (k >> np.uint64(33))
    k = k * np.uint64(0xFF51AFD7ED558CCD)
    k = k ^ (k >> np.uint64(33))
    k = k * np.uint64(0xC4CEB9FE1A85EC53)
    k = k ^ (k >> np.uint64(33))
    return k


def _signed_byte_lanes(data: np.ndarray, start: int, count: int) -> np.ndarray:
    """Tail word: bytes ``start..start+count`` sign-extended and shifted into place."""
    k = np.zeros(data.shape[0], dtype=np.uint64)
    for j in range(count):
        b = data[:, start + j].astype(np.int8).astype(np.int64).astype(np.uint64)
        k ^= b << np.uint64(8 * j)
    return k


def _block_words(data: np.ndarray, offset: int) -> tuple[np.ndarray, np.ndarray]:
    """Two little-endian 64-bit words of the 16-byte block at ``offset``."""
    words = np.ascontiguousarray(data[:, offset:offset + 16]).view("<u8")
    return words[:, 0].astype(np.uint64), words[:, 1].astype(np.uint64)


def murmur3_token_fixed(data: np.ndarray) -> np.ndarray:
    """Tokens for a batch of equal-length keys (``uint8`` array, rows x length)."""
    n, length = data.shape
    h1 = np.zeros(n, dtype=np.uint64)
    h2 = np.zeros(n, dtype=np.uint64)
    with np.errstate(over="ignore"):
        nblocks = length // 16
        for b in range(nblocks):
            k1, k2 = _block_words(data, b * 16)
            k1 = _rotl(k1 * _C1, 31) * _C2
            h1 ^= k1
            h1 = _rotl(h1, 27) + h2
            h1 = h1 * np.uint64(5) + np.uint64(0x52DCE729)
            k2 = _rotl(k2 * _C2, 33) * _C1
            h2 ^= k2
            h2 = _rotl(h2, 31) + h1
            h2 = h2 * np.uint64(5) + np.uint64(0x38495AB5)
        tail = nblocks * 16
        rem = length - tail
        if rem > 8:
            k2 = _signed_byte_lanes(data, tail + 8, rem - 8)
            h2 ^= _rotl(k2 * _C2, 33) * _C1
        if rem > 0:
            k1 = _signed_byte_lanes(data, tail, min(rem, 8))
            h1 ^= _rotl(k1 * _C1, 31) * _C2
        h1 ^= np.uint64(length)
        h2 ^= np.uint64(length)
        h1 = h1 + h2
        h2 = h2 + h1
        h1 = _fmix(h1)
        h2 = _fmix(h2)
        h1 = h1 + h2
    token = h1.view(np.int64)
    return np.where(token == _MIN64, _MAX64, token)


def murmur3_token_bytes(keys: list[bytes]) -> np.ndarray:
    """Tokens for variable-length keys, grouped by length and vectorised per group."""
    out = np.zeros(len(keys), dtype=np.int64)
    by_len: dict[int, list[int]] = {}
    for i, k in enumerate(keys):
        by_len.setdefault(len(k), []).append(i)
    for length, idx in by_len.items():
        buf = np.frombuffer(b"".join(keys[i] for i in idx), dtype=np.uint8).reshape(len(idx), length)
        out[idx] = murmur3_token_fixed(buf)
    return out


def _serialize(values: pd.Series, kind: str) -> tuple[np.ndarray | list[bytes], np.ndarray]:
    mask = values.isna().to_numpy()
    if kind in ("bigint", "int"):
        width = ">i8" if kind == "bigint" else ">i4"
        arr = values.fillna(0).astype("int64").to_numpy()
        be = arr.astype(width)
        return np.frombuffer(be.tobytes(), dtype=np.uint8).reshape(len(arr), -1), mask
    if kind == "string":
        return [("" if v is None or v is pd.NA else v).encode("utf-8") for v in values], mask
    return [b"" if v is None else bytes(v) for v in values], mask


def _token_udf(kind: str):
    @F.pandas_udf(T.LongType())
    def token(values: pd.Series) -> pd.Series:
        data, mask = _serialize(values, kind)
        if isinstance(data, np.ndarray):
            toks = murmur3_token_fixed(data) if len(data) else np.zeros(0, dtype=np.int64)
        else:
            toks = murmur3_token_bytes(data)
        return pd.Series(toks, dtype="Int64").mask(mask)

    return token


_TOKEN_UDFS = {k: _token_udf(k) for k in ("bigint", "int", "string", "binary")}


def ring_token(key: str | Column, key_type: T.DataType) -> Column:
    """The keyed store's Murmur3 token of a partition key column (null stays null)."""
    col = F.col(key) if isinstance(key, str) else key
    if isinstance(key_type, T.LongType):
        return _TOKEN_UDFS["bigint"](col)
    if isinstance(key_type, (T.IntegerType, T.ShortType, T.ByteType)):
        return _TOKEN_UDFS["int"](col.cast("int"))
    if isinstance(key_type, T.StringType):
        return _TOKEN_UDFS["string"](col)
    if isinstance(key_type, T.BinaryType):
        return _TOKEN_UDFS["binary"](col)
    raise TypeError(f"ring tokens support int, bigint, string and binary keys, not {key_type}")


def token_range(token: Column, n_ranges: int) -> Column:
    """Index of ``token`` among ``n_ranges`` equal slices of the ring, 0..n-1.

    ``(((token >> 32) + 2**31) * n) >> 32`` in 64-bit integers: needs no
    sampling and always lands in range.
    """
    hi = F.shiftright(token, 32) + F.lit(1 << 31)
    return F.shiftright(hi * F.lit(int(n_ranges)), 32).cast("int")
