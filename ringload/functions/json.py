"""JSON encoding and decoding over columns.

Spark's JSON defaults differ from a plain object mapper's in a few places,
so every function here pins the behaviour explicitly:

* null struct fields are written (``ignoreNullFields=false``);
* timestamps keep microseconds (ISO-8601, written in UTC);
* single-quoted JSON is rejected (``allowSingleQuotes=false``);
* empty text, the text ``null`` and SQL NULL all decode to SQL NULL;
* a repeated key keeps its last value;
* decoding is strict (fail the job) or reports a per-row status, never a
  silent struct of nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
TIMESTAMP_NTZ_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"

ENCODE_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
}
DECODE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "timeZone": "UTC",
    "timestampFormat": TIMESTAMP_FORMAT,
    "timestampNTZFormat": TIMESTAMP_NTZ_FORMAT,
}

CORRUPT = "_corrupt_record"

STATUS_OK = "ok"
STATUS_NULL = "null"
STATUS_ERROR = "error"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# ---- encoding ----------------------------------------------------------------


def encode(value: str | Column, pretty: bool = False) -> Column:
    """Compact (or indented) JSON text of a struct, array or map column.

    Null fields and null elements are written as ``null``. The pretty layout
    puts each field on its own line indented two spaces, ``"name" : value``,
    and arrays as ``[ 1, 2 ]``.
    """
    opts = dict(ENCODE_OPTIONS)
    if pretty:
        opts["pretty"] = "true"
    return F.to_json(_col(value), opts)


def encode_fields(*cols: str | Column, pretty: bool = False) -> Column:
    """JSON object of the given columns, keys named and ordered as the columns."""
    return encode(F.struct(*[_col(c) for c in cols]), pretty=pretty)


def encode_scalar(value: str | Column) -> Column:
    """JSON text of a single scalar value (number, text, boolean)."""
    return F.to_json(_col(value).cast("variant"))


# ---- decoding ----------------------------------------------------------------


def is_null_text(text: str | Column) -> Column:
    """SQL NULL, empty text or the text ``null`` (surrounding whitespace ignored)."""
    t = F.regexp_replace(_col(text), r"^\s+|\s+$", "")
    return t.isNull() | (t == "") | (t == "null")


def is_one_value(text: str | Column) -> Column:
    """Whether text that starts with a valid JSON object holds nothing after it.

    Spark's parser stops after the first value. Put first in an array whose
    last element is the text's own hash, which the text can't hold itself, it
    must leave exactly these two. Text with a single pair of braces around it,
    which is most text, needs no such second look.
    """
    mark = F.xxhash64(_col(text)).cast("string")
    parts = F.from_json(F.concat(F.lit("["), _col(text), F.lit(',"'), mark, F.lit('"]')), "array<string>", DECODE_OPTIONS)
    alone = (F.size(parts) == 2) & (F.try_element_at(parts, F.lit(2)) == mark)
    return F.when(_col(text).rlike(r"^[ \t\r\n]*\{[^{}]*\}[ \t\r\n]*$"), F.lit(True)).otherwise(F.coalesce(alone, F.lit(False)))


#: Opens a string that stands for a number: a control character, which texts have no use for.
_NUMBER_MARK = "\\u0001"
# From the end of the last match: whole strings and anything else up to a number, then the number.
_NEXT_NUMBER = r'\G((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?=[ \t\r\n,}\]])'


def _numbers_as_strings(text: Column) -> Column:
    """Valid JSON with every number that a parser could respell put in a marked string."""
    marked = F.regexp_replace(text, _NEXT_NUMBER, f'$1"\\{_NUMBER_MARK}$2"')
    return F.when(text.rlike(r"[0-9][.eE]|-0"), marked).otherwise(text)


def _numbers_as_written(value: Column) -> Column:
    """A decoded value with its marked strings turned back into numbers, at any depth."""
    inner = F.regexp_replace(value, rf'"\{_NUMBER_MARK}([^"]*)"', "$1")
    return F.when(value.startswith("\x01"), F.substring(value, 2, 1 << 30)).when(value.contains(_NUMBER_MARK), inner).otherwise(value)


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let a session's variants take objects that repeat a key; the last value counts.

    Needed by jobs that use :func:`decode_object_types` or :func:`decode_typed_map`.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def decode_strict(text: str | Column, schema: T.StructType | str) -> Column:
    """Decode a JSON object into ``schema``; malformed text fails the job.

    Unknown fields are ignored, names are case-sensitive, the last of a
    repeated key wins. Empty text or ``null`` give SQL NULL. A quoted or
    fractional number for an integer field is an error, as is single-quoted
    JSON or anything other than one object.
    """
    opts = dict(DECODE_OPTIONS, mode="FAILFAST")
    refused = F.raise_error(F.concat(F.lit("not one JSON value: "), F.substring(_col(text), 1, 200))).cast(
        T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    )
    return F.when(is_null_text(text), None).when(~is_one_value(text), refused).otherwise(F.from_json(_col(text), schema, opts))


def decode_scalar(text: str | Column, type_name: str, strict: bool = True) -> Column:
    """Decode JSON text holding one scalar (``5``, ``"x"``, ``true``) into ``type_name``.

    Goes through Spark's variant type, which accepts top-level scalars.
    Null-like text gives SQL NULL. Strict mode fails the job on malformed
    text or a value that does not cast; otherwise those give SQL NULL.
    """
    t = _col(text)
    if strict:
        return F.when(~is_null_text(t), F.variant_get(F.parse_json(t), "$", type_name))
    return F.when(~is_null_text(t), F.try_variant_get(F.try_parse_json(t), "$", type_name))


def _with_corrupt(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, str):
        schema = T._parse_datatype_string(schema)
    return T.StructType(schema.fields + [T.StructField(CORRUPT, T.StringType())])


def decode_with_status(text: str | Column, schema: T.StructType | str) -> Column:
    """``struct(status, value)`` without failing on bad rows.

    status is ``null`` for null-like text, ``error`` for text that is not one
    JSON object of the expected field types, else ``ok``; ``value`` is the
    decoded struct for ``ok`` rows and null otherwise.
    """
    full = _with_corrupt(schema)
    opts = dict(DECODE_OPTIONS, mode="PERMISSIVE", columnNameOfCorruptRecord=CORRUPT)
    parsed = F.from_json(_col(text), full, opts)
    fields = [f.name for f in full.fields if f.name != CORRUPT]
    # A null struct has a null corrupt field too, so one reference covers both.
    bad = F.coalesce(parsed[CORRUPT].isNotNull(), F.lit(True))
    status = (
        F.when(is_null_text(text), F.lit(STATUS_NULL))
        .when(bad | ~is_one_value(text), F.lit(STATUS_ERROR))
        .otherwise(F.lit(STATUS_OK))
    )
    value = F.when(status == STATUS_OK, F.struct(*[parsed[f].alias(f) for f in fields]))
    return F.struct(status.alias("status"), value.alias("value"))


def _last_of_each_key(entries: Column) -> Column:
    """Entries ``(key, i, ...)`` sorted by key, only the last (greatest ``i``) of each key kept."""
    ordered = F.array_sort(entries)
    following = F.slice(ordered, F.lit(2), F.size(ordered))
    paired = F.zip_with(ordered, following, lambda e, after: F.struct(e.alias("e"), after["key"].alias("after")))
    return F.transform(F.filter(paired, lambda p: ~p["e"]["key"].eqNullSafe(p["after"])), lambda p: p["e"])


def decode_object_entries(text: str | Column) -> Column:
    """Top-level ``(key, value)`` entries of a JSON object by key, last repeat winning.

    Values come back as text: strings unquoted, numbers as written,
    ``true``/``false``, JSON null as SQL NULL, objects and arrays as compact
    JSON. Anything other than one valid object gives null.
    """
    parsed = F.when(is_one_value(text), F.from_json(_numbers_as_strings(_col(text)), T.MapType(T.StringType(), T.StringType()), DECODE_OPTIONS))
    entries = F.map_entries(parsed)
    last = _last_of_each_key(
        F.transform(entries, lambda e, i: F.struct(e["key"].alias("key"), i.alias("i"), e["value"].alias("value")))
    )
    return F.transform(last, lambda e: F.struct(e["key"].alias("key"), _numbers_as_written(e["value"]).alias("value")))


def decode_object_types(text: str | Column) -> Column:
    """Top-level ``(key, type)`` entries of a JSON object by key, last repeat winning.

    type is one of array, boolean, null, number, object, string, read from
    the parsed value. Objects that repeat a key need :func:`accept_repeated_keys`.
    """
    typed = F.when(is_one_value(text), F.from_json(_col(text), T.MapType(T.StringType(), T.VariantType()), DECODE_OPTIONS))

    def kind_of_schema(s: Column) -> Column:
        return (
            F.when(s.startswith("OBJECT"), F.lit("object"))
            .when(s.startswith("ARRAY"), F.lit("array"))
            .when(s == "STRING", F.lit("string"))
            .when(s == "BOOLEAN", F.lit("boolean"))
            .when(s == "VOID", F.lit("null"))
            .otherwise(F.lit("number"))
        )

    t_entries = F.transform(
        F.map_entries(typed),
        lambda e, i: F.struct(
            e["key"].alias("key"),
            i.alias("i"),
            F.when(e["value"].isNull(), F.lit("null"))
            .otherwise(kind_of_schema(F.schema_of_variant(e["value"])))
            .alias("type"),
        ),
    )
    return F.transform(_last_of_each_key(t_entries), lambda e: F.struct(e["key"].alias("key"), e["type"].alias("type")))


# Variant types that a JSON value may have to fit a map's value type.
_FITS = {
    "bigint": r"^BIGINT$",
    "double": r"^(BIGINT|DECIMAL.*|DOUBLE|FLOAT)$",
    "boolean": r"^BOOLEAN$",
    "string": r"^STRING$",
}


def decode_typed_map(text: str | Column, value_type: str) -> Column:
    """``(key, value)`` entries of a JSON object whose values all have ``value_type``.

    ``value_type`` is bigint (whole numbers within 64 bits, written without
    fraction or exponent), double, boolean or string. A JSON null fits every
    type; of a repeated key only the last value counts. Null for text that
    isn't one object, or with any value of another type. Objects that repeat a
    key need :func:`accept_repeated_keys`.
    """
    fits = _FITS[value_type]
    parsed = F.when(is_one_value(text), F.from_json(_col(text), T.MapType(T.StringType(), T.VariantType()), DECODE_OPTIONS))
    typed = F.transform(
        F.map_entries(parsed),
        lambda e, i: F.struct(
            e["key"].alias("key"), i.alias("i"),
            F.try_variant_get(e["value"], "$", value_type).alias("value"),
            F.coalesce(e["value"].isNull() | F.is_variant_null(e["value"]) | F.schema_of_variant(e["value"]).rlike(fits), F.lit(False)).alias("fits"),
        ),
    )
    last = _last_of_each_key(typed)
    return F.when(F.forall(last, lambda e: e["fits"]), F.transform(last, lambda e: F.struct(e["key"].alias("key"), e["value"].alias("value"))))


# ---- bytes -------------------------------------------------------------------

UTF8_BOM = bytes.fromhex("efbbbf")
UTF16LE_BOM = bytes.fromhex("fffe")


def _utf16le_units_valid(body: Column) -> Column:
    """Even length and every surrogate correctly paired, checked on the JVM.

    The hex text is cut into 4-digit code units in one regex pass; each
    unit's high byte (the second byte of a little-endian pair) classes it as
    high surrogate (H), low surrogate (L) or other (N), and the class string
    must not hold an H without a following L or an L without a preceding H.
    Every step is linear in the payload length.
    """
    units = F.regexp_extract_all(F.hex(body), F.lit("[0-9A-F]{4}"), 0)
    classes = F.array_join(
        F.transform(
            units,
            lambda u: F.when(F.substr(u, F.lit(3), F.lit(2)).between("D8", "DB"), F.lit("H"))
            .when(F.substr(u, F.lit(3), F.lit(2)).between("DC", "DF"), F.lit("L"))
            .otherwise(F.lit("N")),
        ),
        "",
    )
    paired = ~classes.rlike("H(?!L)|(?<!H)L")
    return (F.length(body) % 2 == 0) & paired


def decode_bytes(raw: str | Column, charset: str | Column | None = None) -> Column:
    """``struct(text, valid)``: bytes decoded in their charset, BOM dropped.

    charset compares case-insensitively; ``utf8`` and null mean UTF-8, and
    UTF-16LE is also understood. Bytes invalid in the charset (or an unknown
    charset) give ``valid = false`` and null text instead of failing the job.
    """
    raw = _col(raw)
    cs = F.lower(F.trim(F.coalesce(_col(charset) if charset is not None else F.lit(None), F.lit("utf-8"))))
    is_utf8 = cs.isin("utf-8", "utf8")
    is_utf16le = cs.isin("utf-16le", "utf16le")

    utf8_body = F.when(
        F.substring(raw, 1, 3) == F.lit(UTF8_BOM), F.substr(raw, F.lit(4))
    ).otherwise(raw)
    utf8_text = F.try_validate_utf8(utf8_body.cast("string"))

    u16_body = F.when(
        F.substring(raw, 1, 2) == F.lit(UTF16LE_BOM), F.substr(raw, F.lit(3))
    ).otherwise(raw)
    u16_ok = _utf16le_units_valid(u16_body)
    u16_text = F.when(u16_ok, F.decode(u16_body, "UTF-16LE"))

    text = F.when(raw.isNull(), F.lit(None).cast("string")).when(is_utf8, utf8_text).when(is_utf16le, u16_text)
    valid = raw.isNull() | text.isNotNull()
    return F.struct(text.alias("text"), valid.alias("valid"))
