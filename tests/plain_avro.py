"""A straightforward per-record Avro reader and writer, used only as a test oracle.

It walks the bytes the way the Avro specification describes them, so the
column-expression codec in the library can be compared with it row by row.
"""

from __future__ import annotations

import json


class Short(Exception):
    pass


def _varint(buf: bytes, pos: int, max_bytes: int) -> tuple[int, int]:
    raw = 0
    for i in range(max_bytes):
        if pos + i >= len(buf):
            raise Short()
        b = buf[pos + i]
        raw |= (b & 0x7F) << (7 * i)
        if b < 0x80:
            if max_bytes == 5:
                raw &= 0xFFFFFFFF
            return (raw >> 1) ^ -(raw & 1), pos + i + 1
    raise Short()


def _field(buf: bytes, pos: int, ftype):
    if isinstance(ftype, list):
        idx, pos = _varint(buf, pos, 10)
        if idx < 0 or idx >= len(ftype):
            raise Short()
        branch = ftype[idx]
        if branch == "null":
            return None, pos
        return _field(buf, pos, branch)
    if isinstance(ftype, dict):
        ftype = ftype["type"]
    if ftype == "int":
        return _varint(buf, pos, 5)
    if ftype == "long":
        return _varint(buf, pos, 10)
    if ftype == "boolean":
        if pos >= len(buf) or buf[pos] not in (0, 1):
            raise Short()
        return buf[pos] == 1, pos + 1
    if ftype == "string":
        n, pos = _varint(buf, pos, 10)
        if n < 0 or pos + n > len(buf):
            raise Short()
        return buf[pos:pos + n].decode("utf-8", errors="surrogateescape"), pos + n
    raise ValueError(ftype)


def decode(value: bytes | None, schemas: dict[int, str]) -> tuple[dict | None, int | None, str | None]:
    """(fields, schema_id, reason) of a framed value; schemas maps ids to schema JSON."""
    if value is None:
        return None, None, "null_value"
    if len(value) < 5 or value[0] != 0:
        return None, None, "bad_magic"
    sid = int.from_bytes(value[1:5], "big")
    if sid not in schemas:
        return None, sid, "unknown_schema"
    doc = json.loads(schemas[sid])
    pos = 5
    out = {}
    try:
        for f in doc["fields"]:
            out[f["name"]], pos = _field(value, pos, f["type"])
    except Short:
        return None, sid, "bad_body"
    if pos != len(value):
        return None, sid, "bad_body"
    return out, sid, None


def _zz(n: int, bits: int) -> bytes:
    z = (n << 1) ^ (n >> (bits - 1))
    z &= (1 << bits) - 1
    out = bytearray()
    while True:
        b = z & 0x7F
        z >>= 7
        if z:
            out.append(b | 0x80)
        else:
            out.append(b)
            return bytes(out)


def encode(schema_id: int, schema_json: str, record: dict) -> bytes:
    doc = json.loads(schema_json)
    out = bytearray(b"\x00" + schema_id.to_bytes(4, "big"))
    for f in doc["fields"]:
        ftype = f["type"]
        v = record[f["name"]]
        if isinstance(ftype, list):
            if v is None:
                out += _zz(ftype.index("null"), 64)
                continue
            branch = [b for b in ftype if b != "null"][0]
            out += _zz(ftype.index(branch), 64)
            ftype = branch
        if isinstance(ftype, dict):
            ftype = ftype["type"]
        if ftype == "int":
            out += _zz(v, 32)
        elif ftype == "long":
            out += _zz(v, 64)
        elif ftype == "boolean":
            out += b"\x01" if v else b"\x00"
        elif ftype == "string":
            data = v.encode("utf-8")
            out += _zz(len(data), 64) + data
    return bytes(out)
