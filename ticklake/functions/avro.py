"""Avro binary records as whole Arrow columns, per the Avro specification.

Spark's own ``from_avro``/``to_avro`` need the spark-avro package; where it is
not loaded, the decode and encode operators use these helpers inside Arrow batch
jobs. A batch of records is read field by field: each step takes one field of all
records at once with numpy, since a field begins where the one before it ended.
Covered is what record schemas of flat messages use: primitives, records, enums,
fixed, and unions of null and one type.
"""

from __future__ import annotations

import json
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import types as T


class AvroError(ValueError):
    """The schema has a type that columns cannot hold."""


_PRIMITIVES = {"null", "boolean", "int", "long", "float", "double", "bytes", "string"}
_FIXED_WIDTH = {"float": (4, "<f4"), "double": (8, "<f8")}
#: Bytes after a batch's last record, so that a fixed-width value can be read anywhere.
_PADDING = 16


def parse_schema(text: str) -> Any:
    """Parse schema JSON text into plain Python values."""
    return json.loads(text)


def _named(schema: Any, names: dict[str, Any], namespace: str | None) -> Any:
    """Resolve a reference to an already defined named type."""
    if schema in _PRIMITIVES:
        return schema
    full = schema if "." in schema or not namespace else f"{namespace}.{schema}"
    for key in (full, schema):
        if key in names:
            return names[key]
    raise AvroError(f"unknown type {schema!r}")


def _register(schema: dict, names: dict[str, Any], namespace: str | None) -> str | None:
    name = schema.get("name")
    ns = schema.get("namespace", namespace)
    if name:
        names[name if "." in name or not ns else f"{ns}.{name}"] = schema
        names.setdefault(name.split(".")[-1], schema)
    return ns


def _optional(schema: list) -> tuple[int, Any]:
    """(branch of null, the other type) of a union of null and one type."""
    rest = [s for s in schema if s != "null"]
    if len(rest) != 1 or len(schema) != 2:
        raise AvroError("only unions of null and one type map to a column")
    return schema.index("null"), rest[0]


def _spans(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The places of all bytes of the given spans, one after another."""
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(int(length.sum()))


def binary_parts(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of a binary column, and where each value starts and ends in them; a null is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return np.concatenate([raw[bounds[0]:bounds[-1]], np.zeros(_PADDING, np.uint8)]), bounds[:-1] - bounds[0], bounds[1:] - bounds[0]


class _Reader:
    """Where each record has been read to, and which ones turned out not to fit the schema."""

    def __init__(self, data: np.ndarray, start: np.ndarray, end: np.ndarray):
        self.data, self.at, self.end, self.ok = data, start.copy(), end, np.ones(len(start), bool)

    def take(self, rows: np.ndarray, width: np.ndarray | int) -> np.ndarray:
        """Step over ``width`` bytes of each row; returns where they start, and 0 for rows that lack them."""
        at = self.at[rows]
        fits = (width >= 0) & (at + width <= self.end[rows])
        self.ok[rows] &= fits
        self.at[rows] = np.where(fits, at + width, at)
        return np.where(fits, at, 0)

    def longs(self, rows: np.ndarray, most: int = 10) -> np.ndarray:
        """Zig-zag numbers of at most ``most`` bytes."""
        value, going = np.zeros(len(rows), np.uint64), np.arange(len(rows))
        for k in range(most):
            byte = self.data[self.take(rows[going], 1)].astype(np.uint64)
            value[going] |= (byte & np.uint64(0x7F)) << np.uint64(7 * k)
            going = going[(byte >= 0x80) & self.ok[rows[going]]]
            if not len(going):
                break
        self.ok[rows[going]] = False
        return (value >> np.uint64(1)).view(np.int64) ^ -(value & np.uint64(1)).view(np.int64)

    def index(self, rows: np.ndarray, count: int) -> np.ndarray:
        found = self.longs(rows)
        fits = (found >= 0) & (found < count)
        self.ok[rows] &= fits
        return np.where(fits, found, 0)

    def texts(self, rows: np.ndarray, length: np.ndarray | None, kind: str) -> pa.Array:
        length = self.longs(rows) if length is None else length
        start = self.take(rows, length)
        length = np.where(self.ok[rows], length, 0)
        data = self.data[_spans(start, length)]
        if kind == "string" and len(data) and data.max() >= 0x80:
            opens = (np.cumsum(length) - length)[length > 0]
            try:  # all at once: valid together, and none begins inside a character
                data.tobytes().decode()
                fine = not ((data[opens] & 0xC0) == 0x80).any()
            except UnicodeDecodeError:
                fine = False
            if not fine:
                for k in np.flatnonzero(length):
                    try:
                        self.data[start[k]:start[k] + length[k]].tobytes().decode()
                    except UnicodeDecodeError:
                        self.ok[rows[k]], length[k] = False, 0
                data = self.data[_spans(start, length)]
        offsets = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
        return pa.Array.from_buffers(pa.string() if kind == "string" else pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(data)])

    def read(self, schema: Any, rows: np.ndarray, names: dict[str, Any], namespace: str | None = None) -> pa.Array:
        """The next field of each row, as a column."""
        if isinstance(schema, list):
            none, rest = _optional(schema)
            given = self.index(rows, 2) != none
            found = self.read(rest, rows[given], names, namespace)
            return found.take(pa.array(np.cumsum(given) - 1, mask=~given))
        kind = schema if isinstance(schema, str) else schema["type"]
        if isinstance(kind, (dict, list)):
            return self.read(kind, rows, names, namespace)
        if kind == "null":
            return pa.nulls(len(rows))
        if kind in ("string", "bytes"):
            return self.texts(rows, None, kind)
        if kind == "int":
            found = self.longs(rows, 5)
            fits = found == found.astype(np.int32)
            self.ok[rows] &= fits
            return pa.array(np.where(fits, found, 0).astype(np.int32))
        if kind == "long":
            return pa.array(self.longs(rows))
        if kind == "boolean":
            found = self.data[self.take(rows, 1)]
            self.ok[rows] &= found <= 1
            return pa.array(found == 1)
        if kind in _FIXED_WIDTH:
            width, form = _FIXED_WIDTH[kind]
            return pa.array(self.data[self.take(rows, width)[:, None] + np.arange(width)].view(form)[:, 0])
        if isinstance(schema, str):
            return self.read(_named(schema, names, namespace), rows, names, namespace)
        namespace = _register(schema, names, namespace)
        if kind == "enum":
            return pa.array(schema["symbols"], pa.string()).take(pa.array(self.index(rows, len(schema["symbols"]))))
        if kind == "fixed":
            return self.texts(rows, np.full(len(rows), int(schema["size"])), "bytes")
        if kind == "record":
            fields = [(f["name"], self.read(f["type"], rows, names, namespace)) for f in schema["fields"]]
            return pa.StructArray.from_arrays([a for _, a in fields], [n for n, _ in fields])
        raise AvroError(f"unsupported type {kind!r}")


def decode_records(schema: Any, data: np.ndarray, start: np.ndarray, end: np.ndarray, *, exact: bool = True) -> tuple[pa.Array, np.ndarray]:
    """The records at the given spans of ``data`` (see ``binary_parts``), and which of them are sound.

    With ``exact``, no byte of a span may be left over. What an unsound row holds means nothing.
    """
    reader = _Reader(data, start, end)
    found = reader.read(schema, np.arange(len(start)), {})
    return found, reader.ok & (reader.at == end) if exact else reader.ok


def _varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Zig-zag numbers as bytes, and how many each one takes."""
    left = ((values << 1) ^ (values >> 63)).view(np.uint64)
    parts = left[:, None] >> (np.arange(10, dtype=np.uint64) * np.uint64(7))
    length = np.maximum(1, (parts > 0).sum(1))
    data = (parts & np.uint64(0x7F)).astype(np.uint8)
    data[np.arange(10) < length[:, None] - 1] |= 0x80
    return data[np.arange(10) < length[:, None]], length


class _Writer:
    """Pieces of bytes for all rows, field by field, and the first reason why a row does not fit."""

    def __init__(self, rows: int):
        self.pieces: list[tuple[np.ndarray, np.ndarray]] = []
        self.errors, self._rows = np.full(rows, None, object), rows

    def refuse(self, rows: np.ndarray, reason: str) -> None:
        self.errors[rows[self.errors[rows] == None]] = reason

    def add(self, rows: np.ndarray, data: np.ndarray, length: np.ndarray) -> None:
        lengths = np.zeros(self._rows, np.int64)
        lengths[rows] = length
        self.pieces.append((data, lengths))

    def write(self, schema: Any, column: pa.Array, rows: np.ndarray, names: dict[str, Any], namespace: str | None = None) -> None:
        if isinstance(schema, list):
            none, rest = _optional(schema)
            given = column.is_valid().to_numpy(zero_copy_only=False)
            self.add(rows, *_varints(np.where(given, 1 - none, none)))
            self.write(rest, column.filter(pa.array(given)), rows[given], names, namespace)
            return
        kind = schema if isinstance(schema, str) else schema["type"]
        if isinstance(kind, (dict, list)):
            self.write(kind, column, rows, names, namespace)
            return
        if isinstance(schema, str) and kind not in _PRIMITIVES:
            self.write(_named(schema, names, namespace), column, rows, names, namespace)
            return
        if column.null_count and kind != "null":
            self.refuse(rows[column.is_null().to_numpy(zero_copy_only=False)], f"null is not of type {kind}")
        if kind == "record":
            namespace = _register(schema, names, namespace)
            for f in schema["fields"]:
                at = column.type.get_field_index(f["name"])
                self.write(f["type"], pc.struct_field(column, at) if at >= 0 else pa.nulls(len(column)), rows, names, namespace)
        elif kind == "enum":
            _register(schema, names, namespace)
            index = pc.index_in(column.cast(pa.string()), pa.array(schema["symbols"], pa.string()))
            self.refuse(rows[index.is_null().to_numpy(zero_copy_only=False)], "not an enum symbol")
            self.add(rows, *_varints(index.fill_null(0).to_numpy().astype(np.int64)))
        elif kind in ("string", "bytes", "fixed"):
            data, start, end = binary_parts(column.cast(pa.large_string()) if kind == "string" else column)
            if kind == "fixed":
                _register(schema, names, namespace)
                self.refuse(rows[end - start != int(schema["size"])], "wrong fixed size")
            else:
                self.add(rows, *_varints(end - start))
            self.add(rows, data[:-_PADDING], end - start)
        elif kind in ("int", "long"):
            self.add(rows, *_varints(column.cast(pa.int32() if kind == "int" else pa.int64()).fill_null(0).to_numpy().astype(np.int64)))
        elif kind in _FIXED_WIDTH:
            width, form = _FIXED_WIDTH[kind]
            values = column.cast(pa.float64()).fill_null(0.0).to_numpy().astype(form)
            self.add(rows, values.view(np.uint8), np.full(len(rows), width))
        elif kind == "boolean":
            self.add(rows, column.cast(pa.bool_()).fill_null(False).to_numpy(zero_copy_only=False).astype(np.uint8), np.ones(len(rows), np.int64))
        elif kind != "null":
            raise AvroError(f"unsupported type {kind!r}")


def encode_records(schema: Any, column: pa.Array, header: bytes = b"") -> tuple[pa.Array, pa.Array]:
    """(values, errors): each record of a struct column after ``header``, or null and why it does not fit the schema."""
    n = len(column)
    writer = _Writer(n)
    writer.add(np.arange(n), np.tile(np.frombuffer(header, np.uint8), n), np.full(n, len(header)))
    writer.write(schema, column, np.arange(n), {})
    ends = np.cumsum(sum(length for _, length in writer.pieces))
    at = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    out = np.zeros(int(ends[-1]) if n else 0, np.uint8)
    for data, length in writer.pieces:
        out[_spans(at, length)] = data
        at = at + length
    offsets = pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32))
    errors = pa.array(writer.errors, pa.string())
    values = pa.Array.from_buffers(pa.binary(), n, [None, offsets, pa.py_buffer(out)])
    return pc.if_else(errors.is_null(), values, pa.scalar(None, pa.binary())), errors


def shaped(column: pa.Array, layout: pa.DataType) -> pa.Array:
    """``column`` in another layout: a record's fields by name, with nulls for those it lacks."""
    if not pa.types.is_struct(layout):
        return column.cast(layout)
    fields = [layout.field(k) for k in range(layout.num_fields)]
    at = [column.type.get_field_index(f.name) for f in fields]
    arrays = [shaped(pc.struct_field(column, k), f.type) if k >= 0 else pa.nulls(len(column), f.type) for k, f in zip(at, fields)]
    return pa.StructArray.from_arrays(arrays, fields=fields, mask=column.is_null())


def spark_type(schema: Any, names: dict | None = None, namespace: str | None = None) -> T.DataType:
    """The Spark type a decoded value of ``schema`` maps to."""
    names = {} if names is None else names
    if isinstance(schema, str):
        simple = {
            "null": T.NullType(), "boolean": T.BooleanType(), "int": T.IntegerType(),
            "long": T.LongType(), "float": T.FloatType(), "double": T.DoubleType(),
            "bytes": T.BinaryType(), "string": T.StringType(),
        }
        if schema in simple:
            return simple[schema]
        return spark_type(_named(schema, names, namespace), names, namespace)
    if isinstance(schema, list):
        rest = [s for s in schema if s != "null"]
        if len(rest) == 1:
            return spark_type(rest[0], names, namespace)
        raise AvroError("only unions of null and one type map to a column")
    kind = schema["type"]
    if kind in ("record", "error"):
        ns = _register(schema, names, namespace)
        return T.StructType(
            [T.StructField(f["name"], spark_type(f["type"], names, ns), True) for f in schema["fields"]]
        )
    if kind == "enum":
        _register(schema, names, namespace)
        return T.StringType()
    if kind == "fixed":
        _register(schema, names, namespace)
        return T.BinaryType()
    return spark_type(kind, names, namespace)


def merge_struct_types(types: list[T.StructType]) -> T.StructType:
    """Union of record layouts: fields in first-seen order, later versions' additions appended."""
    fields: dict[str, T.StructField] = {}
    for st in types:
        for f in st.fields:
            if f.name not in fields:
                fields[f.name] = f
            elif isinstance(f.dataType, T.StructType) and isinstance(fields[f.name].dataType, T.StructType):
                fields[f.name] = T.StructField(
                    f.name, merge_struct_types([fields[f.name].dataType, f.dataType]), True
                )
    return T.StructType(list(fields.values()))
