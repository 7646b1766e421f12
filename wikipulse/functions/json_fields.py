"""Strict, type-checked decoding of JSON event payloads into the eight event fields.

``from_json`` reads each payload into a struct of eight VARIANT fields: Jackson streams
over the text and skips every other key (nested metadata, long comments), and a VARIANT
keeps enough information to tell the three cases a payload field can be in:

* key absent        -> the path lookup is SQL NULL;
* key present, null -> the value is a variant null (type ``VOID``);
* key present       -> ``schema_of_variant`` names its JSON type, checked against the field.

A value of the wrong JSON type (``"namespace": "x"``, ``"title": 12``) becomes NULL instead of
being coerced, and nothing here runs in Python.

:func:`decode_events` decodes in three projections (parse, pick the eight fields, type
them). Keeping the parsed struct and the picked values as columns means each payload is
parsed once per row; written as one nested expression, the conditional branches would
defeat common-subexpression elimination and parse it once per field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wikipulse.schema import EVENT_FIELDS, FIELD_DEFAULTS

INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _accepted_types(dtype: T.DataType) -> tuple[str, ...]:
    if isinstance(dtype, T.StringType):
        return ("STRING",)
    if isinstance(dtype, T.BooleanType):
        return ("BOOLEAN",)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return INTEGRAL
    raise TypeError(f"no JSON mapping for {dtype}")


# Field that receives the text of a payload the parser rejects.
_MALFORMED = "__malformed_payload"
# Strict JSON: no single quotes, no NaN/Infinity; a malformed payload is flagged, not dropped.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "mode": "PERMISSIVE",
           "columnNameOfCorruptRecord": _MALFORMED}
_RAW_SCHEMA = T.StructType([T.StructField(n, T.VariantType()) for n, _ in EVENT_FIELDS]
                           + [T.StructField(_MALFORMED, T.StringType())])


def _raw_fields(text: Column) -> Column:
    return F.from_json(text, _RAW_SCHEMA, _STRICT)


def _object_flag(raw: Column) -> Column:
    """Whether the parsed payload was a strict JSON object (arrays, scalars, empty and
    malformed text are flagged by the parser)."""
    return raw.isNotNull() & raw.getField(_MALFORMED).isNull()


def is_single_value(text: Column) -> Column:
    """Whether ``text`` holds one JSON value and nothing after it: put between two keys of an
    object, it leaves that object with exactly these keys."""
    keys = F.json_object_keys(F.concat(F.lit('{"value":'), text, F.lit(',"end":0}')))
    return keys == F.array(F.lit("value"), F.lit("end"))


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is a strict JSON object, whole and alone."""
    return F.coalesce(_object_flag(_raw_fields(text)) & is_single_value(text), F.lit(False))


def _typed_from_raw(raw: Column, is_object: Column, name: str, dtype: T.DataType, fill_default: bool) -> Column:
    ok = F.schema_of_variant(raw).isin(*_accepted_types(dtype))
    value = F.when(ok, F.try_variant_get(raw, "$", dtype.simpleString()))
    if fill_default:
        value = F.when(is_object & raw.isNull(), F.lit(FIELD_DEFAULTS[name]).cast(dtype)).otherwise(value)
    return value.cast(dtype).alias(name)


def decode_events(df: DataFrame, text: Column, keep: tuple[str, ...] = (), fill_defaults: bool = False,
                  object_flag: str | None = None) -> DataFrame:
    """``df`` with its JSON text decoded into the eight event fields after ``keep``.

    Rows whose text is not a JSON object get NULL in every field (or are still returned,
    flagged false in ``object_flag`` when a flag name is given).
    """
    parsed = df.select(*keep, _raw_fields(text).alias("_j"), is_single_value(text).alias("_single"))
    is_obj = F.coalesce(_object_flag(F.col("_j")) & F.col("_single"), F.lit(False))
    raw = parsed.select(*keep, is_obj.alias("_is_obj"),
                        *[F.when(is_obj, F.col("_j").getField(n)).alias(f"_raw_{n}") for n, _ in EVENT_FIELDS])
    fields = [_typed_from_raw(F.col(f"_raw_{n}"), F.col("_is_obj"), n, t, fill_defaults) for n, t in EVENT_FIELDS]
    flag = [F.col("_is_obj").alias(object_flag)] if object_flag else []
    return raw.select(*keep, *fields, *flag)


def event_struct_json(columns: list[str] | None = None) -> Column:
    """Serialise event columns as one JSON object, writing NULL as JSON null."""
    names = columns or [n for n, _ in EVENT_FIELDS]
    return F.to_json(F.struct(*[F.col(n) for n in names]), {"ignoreNullFields": "false"})
