"""Framed Avro values as column expressions.

A topic value is byte 0x00, a 4-byte big-endian schema id, then the Avro
binary body written with that schema. Only flat records of int, long (also as
timestamp-millis), string, boolean and a union of null with one of those are
supported; anything else is refused when the plan is built, not per row.

Decoding is expressed with built-in Spark expressions over the value bytes:
each field is read at a position held in a column, and the next field's
position is computed from it. The work therefore stays in the JVM and in
whole-stage code generation; no Python runs per record. A value decodes when
the frame is valid, its schema id is registered for the topic's subject and
the body is consumed exactly.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from logtable.functions.binary import byte_at, uint_be

# Reasons a value does not decode.
NULL_VALUE = "null_value"
BAD_MAGIC = "bad_magic"
UNKNOWN_SCHEMA = "unknown_schema"
BAD_BODY = "bad_body"

_PRIMITIVES = {"int", "long", "string", "boolean"}
_MAX_VARINT_BYTES = {"int": 5, "long": 10}


@dataclass(frozen=True)
class AvroField:
    name: str
    kind: str          # int | long | string | boolean | timestamp-millis
    nullable: bool     # a union of null and ``kind``
    null_first: bool = True

    @property
    def spark_type(self) -> str:
        return {"int": "int", "long": "bigint", "string": "string", "boolean": "boolean",
                "timestamp-millis": "timestamp"}[self.kind]


@dataclass(frozen=True)
class AvroRecord:
    name: str
    fields: tuple[AvroField, ...]

    def field(self, name: str) -> AvroField | None:
        return next((f for f in self.fields if f.name == name), None)


def parse_schema(schema_json: str) -> AvroRecord:
    """Parse a flat Avro record schema, refusing types this codec cannot handle."""
    doc = json.loads(schema_json)
    if not isinstance(doc, dict) or doc.get("type") != "record":
        raise ValueError("only Avro records are supported")
    fields = []
    for f in doc["fields"]:
        fields.append(_parse_field(f["name"], f["type"]))
    return AvroRecord(doc["name"], tuple(fields))


def _parse_field(name: str, ftype) -> AvroField:
    if isinstance(ftype, list):
        branches = [b for b in ftype if b != "null"]
        if len(ftype) != 2 or len(branches) != 1:
            raise ValueError(f"field {name}: only unions of null and one type are supported")
        inner = _parse_field(name, branches[0])
        return AvroField(name, inner.kind, True, ftype[0] == "null")
    if isinstance(ftype, dict):
        if ftype.get("type") == "long" and ftype.get("logicalType") == "timestamp-millis":
            return AvroField(name, "timestamp-millis", False)
        if ftype.get("type") in _PRIMITIVES and "logicalType" not in ftype:
            return AvroField(name, ftype["type"], False)
        raise ValueError(f"field {name}: unsupported type {ftype}")
    if ftype in _PRIMITIVES:
        return AvroField(name, ftype, False)
    raise ValueError(f"field {name}: unsupported type {ftype}")


# --------------------------------------------------------------------------- decoding

def _wire(kind: str) -> str:
    return "long" if kind == "timestamp-millis" else kind


class _Chain:
    """Adds the decode columns of one writer schema to a DataFrame, field by field.

    Expressions are written as SQL text and each level is added with one
    ``selectExpr``, so building the plan costs one call into the JVM per level
    rather than one per expression node. Every intermediate value is its own
    column, so no expression is repeated and each generated method stays small.
    """

    def __init__(self, df: DataFrame, value: str, tag: str):
        self.df = df
        self.value = f"`{value}`"
        self.tag = tag
        self.n = 0

    def _name(self, what: str) -> str:
        self.n += 1
        return f"__avro_{self.tag}_{what}{self.n}"

    def add(self, exprs: dict[str, str]) -> list[str]:
        self.df = self.df.selectExpr("*", *[f"{sql} AS {name}" for name, sql in exprs.items()])
        return list(exprs)

    def _window(self, pos: str, offset: int, n: int) -> tuple[str, str]:
        """SQL for bytes pos+offset .. +n-1 as one big-endian number, and how many exist.

        Missing bytes past the end read as zero bytes at the low end; callers
        check the count.
        """
        window = f"substr({self.value}, {pos} + {offset}, {n})"
        number = f"CAST(conv(rpad(hex({window}), {2 * n}, '0'), 16, 10) AS BIGINT)"
        return number, f"octet_length({window})"

    @staticmethod
    def _terminator(number: str, n: int) -> str:
        """SQL: 1-based index of the first of n big-endian bytes with a clear high bit;
        n + 1 if none has one.

        The clear high bits are smeared towards the low end and counted: the
        count is the number of bytes from the first clear one to the last.
        """
        high_bits = sum(0x80 << (8 * i) for i in range(n))
        clear = f"(~{number} & {high_bits}L)"
        smeared = " | ".join(f"shiftright({clear}, {8 * i})" for i in range(n))
        return f"({n + 1} - bit_count({smeared}))"

    @staticmethod
    def _payload(number: str, n: int) -> str:
        """SQL: the 7-bit groups of n big-endian-read varint bytes packed together."""
        return " | ".join(f"shiftleft(shiftright({number}, {8 * (n - 1 - i)}) & 127L, {7 * i})" for i in range(n))

    def varint(self, pos: str, max_bytes: int, cast: str | None = None) -> tuple[str, str]:
        """Read a zig-zag varint at ``pos``; return (value, next position) column names,
        null on error. ``cast`` optionally wraps the value (for example ``CAST({} AS INT)``).

        Up to seven bytes are read at once as one number; the first byte with a
        clear high bit ends the varint, and the 7-bit groups are packed with
        shifts and masks. Longs read a second group of three bytes. Three
        projection levels per varint: number, length, value.
        """
        low_n = min(max_bytes, 7)
        low, low_avail = self._window(pos, 0, low_n)
        if max_bytes > 7:
            high_n = max_bytes - 7
            high, high_avail = self._window(pos, 7, high_n)
            low_y, low_a, high_y, high_a = self.add({self._name("y"): low, self._name("a"): low_avail,
                                                     self._name("y"): high, self._name("a"): high_avail})
            low_t, high_t = self._terminator(low_y, low_n), self._terminator(high_y, high_n)
            length = f"CASE WHEN {low_t} <= {low_n} THEN {low_t} WHEN {high_t} <= {high_n} THEN {high_t} + 7 END"
            avail = f"({low_a} + coalesce({high_a}, 0))"
            packed = (f"(({self._payload(low_y, low_n)}) | "
                      f"shiftleft(coalesce({self._payload(high_y, high_n)}, 0L), {7 * low_n}))")
        else:
            low_y, low_a = self.add({self._name("y"): low, self._name("a"): low_avail})
            low_t = self._terminator(low_y, low_n)
            length = f"CASE WHEN {low_t} <= {low_n} THEN {low_t} END"
            avail = low_a
            packed = f"({self._payload(low_y, low_n)})"
        n_bytes, packed_col = self.add({self._name("l"): f"CASE WHEN {length} <= {avail} THEN {length} END",
                                        self._name("k"): packed})
        # Keep the low 7 * n_bytes bits (all 64 for a 10-byte varint), without overflow.
        raw = (f"(CASE WHEN {n_bytes} >= 10 THEN {packed_col} "
               f"ELSE {packed_col} & shiftrightunsigned(-1L, 64 - {n_bytes} * 7) END)")
        if max_bytes == 5:
            raw = f"({raw} & 4294967295L)"
        zigzag = f"CASE WHEN {n_bytes} IS NOT NULL THEN shiftrightunsigned({raw}, 1) ^ -({raw} & 1) END"
        after = f"{pos} + {n_bytes}"
        if cast and cast.startswith("timestamp_millis"):
            # Milliseconds outside the years 1 to 9999 are no timestamp: the field is unreadable.
            known = f"({zigzag}) BETWEEN -62135596800000L AND 253402300799999L"
            zigzag, after = f"CASE WHEN {known} THEN {zigzag} END", f"CASE WHEN {known} THEN {after} END"
        value = cast.format(zigzag) if cast else zigzag
        return tuple(self.add({self._name("v"): value, self._name("p"): after}))

    def field(self, field: AvroField, pos: str, end: str) -> tuple[str, str]:
        """Decode one field at ``pos``; return (value column, next position column)."""
        if field.nullable:
            index, after_index = self.varint(pos, 10)
            present_index = 0 if field.null_first else 1
            value_index = 1 - present_index
            inner = AvroField(field.name, field.kind, False)
            # Decode the value branch only where the index says it is present.
            (guarded,) = self.add({self._name("u"): f"CASE WHEN {index} = {value_index} THEN {after_index} END"})
            value, after_value = self.field(inner, guarded, end)
            return tuple(self.add({
                self._name("f"): f"CASE WHEN {index} = {value_index} THEN {value} END",
                self._name("p"): (f"CASE WHEN {index} = {present_index} THEN {after_index} "
                                  f"WHEN {index} = {value_index} THEN {after_value} END")}))
        kind = _wire(field.kind)
        if kind in ("int", "long"):
            cast = {"int": "CAST({} AS INT)", "timestamp-millis": "timestamp_millis({})"}.get(field.kind)
            return self.varint(pos, _MAX_VARINT_BYTES[kind], cast)
        if kind == "boolean":
            byte = f"ascii(decode(substr({self.value}, {pos}, 1), 'ISO-8859-1'))"
            ok = f"({pos} <= {end} AND {byte} IN (0, 1))"
            return tuple(self.add({self._name("f"): f"CASE WHEN {ok} THEN {byte} = 1 END",
                                   self._name("p"): f"CASE WHEN {ok} THEN {pos} + 1 END"}))
        if kind == "string":
            size, start = self.varint(pos, 10)
            fits = f"({size} BETWEEN 0 AND {end} - {start} + 1)"
            return tuple(self.add({
                self._name("f"): f"CASE WHEN {fits} THEN CAST(substr({self.value}, {start}, CAST({size} AS INT)) AS STRING) END",
                self._name("p"): f"CASE WHEN {fits} THEN CAST({start} + {size} AS INT) END"}))
        raise ValueError(field.kind)


def decode_framed(df: DataFrame, value: str, writers: dict[int, AvroRecord],
                  reader: AvroRecord, out: str = "avro") -> DataFrame:
    """Decode framed Avro values in column ``value``.

    ``writers`` maps the schema ids registered for the topic's subject to their
    writer schemas; ``reader`` is the record the application reads (fields it
    lacks are dropped, fields a writer lacks must be nullable and read as null).
    Adds a struct column ``out`` holding the reader fields, ``schema_id`` and
    ``reason`` (null when the value decoded, else why not). Rows are never dropped.
    """
    v = F.col(value)
    size = F.octet_length(v)
    frame_ok = (size >= 5) & (byte_at(v, 1) == 0)
    sid_col = f"__avro_{out}_sid"
    end_col = f"__avro_{out}_end"
    df = df.withColumn(sid_col, F.when(v.isNotNull() & frame_ok, uint_be(v, 2, 4))).withColumn(end_col, size)
    sid, end = F.col(sid_col), F.col(end_col)

    results = {}
    for group in _prefix_groups(writers):
        # Writers whose field lists extend one another share one decode chain:
        # the longest list is read once and each writer ends at its own field.
        longest = max(group, key=lambda k: len(writers[k].fields))
        chain = _Chain(df, value, f"{out}{longest}")
        ids = ", ".join(str(k) for k in group)
        (pos,) = chain.add({chain._name("s"): f"CASE WHEN {sid_col} IN ({ids}) THEN 6 END"})
        values, ends = {}, {}
        for i, field in enumerate(writers[longest].fields):
            values[field.name], pos = chain.field(field, pos, end_col)
            for k in group:
                if len(writers[k].fields) == i + 1:
                    ends[k] = pos
        df = chain.df
        for k in group:
            names = {f.name for f in writers[k].fields}
            done = F.col(ends[k]) == end + 1 if k in ends else F.lit(6) == end + 1
            results[k] = (done, {n: F.col(c) for n, c in values.items() if n in names})

    registered = list(writers)
    ok_cols = {sid_: f"__avro_{out}_ok{sid_}" for sid_ in results}
    df = df.withColumns({ok_cols[sid_]: F.coalesce((sid == sid_) & done, F.lit(False))
                         for sid_, (done, _) in results.items()})
    decoded_any = F.lit(False)
    for name in ok_cols.values():
        decoded_any = decoded_any | F.col(name)
    reason = (F.when(v.isNull(), F.lit(NULL_VALUE))
              .when(sid.isNull(), F.lit(BAD_MAGIC))
              .when(~sid.isin(registered) if registered else F.lit(True), F.lit(UNKNOWN_SCHEMA))
              .when(~decoded_any, F.lit(BAD_BODY)))

    fields = []
    for rf in reader.fields:
        expr = None
        for schema_id, (_done, values) in results.items():
            if rf.name in values:
                branch = values[rf.name]
            elif rf.nullable:
                branch = F.lit(None).cast(rf.spark_type)
            else:
                raise ValueError(f"writer schema {schema_id} lacks required reader field {rf.name}")
            cond = F.col(ok_cols[schema_id])
            expr = F.when(cond, branch) if expr is None else expr.when(cond, branch)
        if expr is None:
            expr = F.lit(None)
        fields.append(expr.cast(rf.spark_type).alias(rf.name))
    record = F.struct(*fields, sid.alias("schema_id"), reason.alias("reason"))
    # The decode is a chain of projections, each field's position computed from
    # the previous one. Ending it with a one-element explode (a Generate node)
    # stops the optimizer from substituting the whole chain into filters on the
    # decoded fields, which would otherwise grow without bound; filters on the
    # envelope columns still reach the scan.
    keep = [c for c in df.columns if not c.startswith("__avro_") and c != out]
    return df.select(*keep, F.explode(F.array(record)).alias(out))


def _prefix_groups(writers: dict[int, AvroRecord]) -> list[list[int]]:
    """Group schema ids whose field lists are prefixes of one another."""
    groups: list[list[int]] = []
    for k in sorted(writers, key=lambda k: len(writers[k].fields), reverse=True):
        fields = writers[k].fields
        for g in groups:
            longest = writers[g[0]].fields
            if longest[:len(fields)] == fields:
                g.append(k)
                break
        else:
            groups.append([k])
    return groups


# --------------------------------------------------------------------------- encoding

def zigzag_varint(n: Column, bits: int = 32) -> Column:
    """Avro's zig-zag varint of an int (bits=32) or long (bits=64), as bytes.

    Byte i holds bits 7i..7i+6 of the zig-zag value and is written when the
    value reaches 2^(7i); its high bit is set when the value reaches
    2^(7(i+1)). Each condition is a comparison with a constant.
    """
    x = n.cast("bigint")
    z = F.shiftleft(x, 1).bitwiseXOR(F.shiftright(x, 63))

    def at_least(power: int) -> Column:
        if power >= 64:
            return F.lit(False)
        if power == 63:
            return (z < 0) if bits == 64 else F.lit(False)
        reached = z >= F.lit(1 << power)
        # A 64-bit zig-zag value above 2^63 reads as negative.
        return reached | (z < 0) if bits == 64 else reached

    parts = []
    for i in range(10 if bits == 64 else 5):
        group = F.shiftrightunsigned(z, 7 * i).bitwiseAND(F.lit(127))
        byte = group.bitwiseOR(F.when(at_least(7 * (i + 1)), F.lit(128)).otherwise(F.lit(0)))
        hexed = F.lpad(F.hex(byte), 2, "0")
        parts.append(hexed if i == 0 else F.when(at_least(7 * i), hexed))
    return F.unhex(F.concat_ws("", *parts))


def avro_string(text: Column) -> Column:
    """Avro string: zig-zag varint byte length, then the UTF-8 bytes."""
    data = F.encode(text, "UTF-8")
    return F.concat(zigzag_varint(F.octet_length(data), 64), data)


def avro_boolean(flag: Column) -> Column:
    return F.when(flag, F.unhex(F.lit("01"))).when(~flag, F.unhex(F.lit("00")))


def frame_prefix(schema_id: int) -> Column:
    """Byte 0x00 and the 4-byte big-endian schema id."""
    return F.unhex(F.lit("00" + format(schema_id, "08x")))


def encode_field(field: AvroField, value: Column) -> Column:
    if field.nullable:
        inner = encode_field(AvroField(field.name, field.kind, False), value)
        null_idx, val_idx = ("00", "02") if field.null_first else ("02", "00")
        return F.when(value.isNull(), F.unhex(F.lit(null_idx))).otherwise(
            F.concat(F.unhex(F.lit(val_idx)), inner))
    kind = field.kind
    if kind == "int":
        return zigzag_varint(value, 32)
    if kind == "long":
        return zigzag_varint(value, 64)
    if kind == "timestamp-millis":
        return zigzag_varint(F.unix_millis(value), 64)
    if kind == "string":
        return avro_string(value)
    if kind == "boolean":
        return avro_boolean(value)
    raise ValueError(kind)


def encode_framed(schema_id: int, writer: AvroRecord, values: dict[str, Column]) -> Column:
    """Frame plus Avro body of ``writer``'s fields taken from ``values`` by name."""
    parts = [frame_prefix(schema_id)]
    for field in writer.fields:
        parts.append(encode_field(field, values[field.name]))
    return F.concat(*parts)
