"""Strict decoding of JSON text into any Spark schema.

``from_json`` ignores fields that the schema lacks and gives nulls for values that do not fit.  Here both
are faults with a reason, at every level of nesting, and absent and null fields are null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import jsonval as J

INTEGERS = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
NUMBERS = (*INTEGERS, T.FloatType, T.DoubleType, T.DecimalType)


def _list(value: Column) -> Column:
    return value.try_cast("array<variant>")


def _any(conditions: list[Column]) -> Column | None:
    """Whether one of ``conditions`` is true; None if there are none."""
    out = None
    for c in conditions:
        c = F.coalesce(c, F.lit(False))
        out = c if out is None else out | c
    return out


def _inside(value: Column, kind: T.DataType, check, members: Column | None = None) -> list[Column]:
    """``check`` applied to the members of a struct, list or map value."""
    if isinstance(kind, T.StructType):
        members = J.as_object(value) if members is None else members
        kinds = {f.dataType for f in kind}
        if len(kinds) == 1 and check(F.lit(None).cast("variant"), kind[0].dataType) is not None:
            # Fields of one type are checked together; those unknown to the schema are a fault anyway.
            return [F.exists(F.map_values(members), lambda v: check(v, kind[0].dataType))]
        found = [check(F.try_element_at(members, F.lit(f.name)), f.dataType) for f in kind]
        return [c for c in found if c is not None]
    if isinstance(kind, (T.ArrayType, T.MapType)):
        element = kind.elementType if isinstance(kind, T.ArrayType) else kind.valueType
        values = _list(value) if isinstance(kind, T.ArrayType) else F.map_values(J.as_object(value))
        return [] if check(F.lit(None).cast("variant"), element) is None else [F.exists(values, lambda v: check(v, element))]
    return []


def _unknown(value: Column, kind: T.DataType, members: Column | None = None) -> Column | None:
    """Whether an object at any level has a field that its struct lacks."""
    own = []
    if isinstance(kind, T.StructType):
        names = F.array(*[F.lit(f.name) for f in kind])
        own = [F.size(F.array_except(F.map_keys(J.as_object(value) if members is None else members), names)) > 0]
    return _any(own + _inside(value, kind, _unknown, members))


def _misfit(text_kinds: tuple[str, ...]):
    """Whether a value at any level has another type than the schema says."""
    def check(value: Column, kind: T.DataType) -> Column:
        given = J.member_kind(value)
        if isinstance(kind, T.StringType):
            return ~given.isin("null", *text_kinds)
        if isinstance(kind, (T.StructType, T.MapType)):
            bad = given != "object"
        elif isinstance(kind, T.ArrayType):
            bad = given != "array"
        elif isinstance(kind, T.BooleanType):
            bad = given != "boolean"
        elif isinstance(kind, NUMBERS):
            bad = (given != "number") | value.try_cast(kind).isNull()
            if isinstance(kind, INTEGERS):
                bad = bad | (value.try_cast("double") != F.floor(value.try_cast("double")))
        else:
            bad = (given != "string") | value.cast("string").try_cast(kind).isNull()
        return (given != "null") & _any([bad, *_inside(value, kind, check)])

    return check


def _value(value: Column, kind: T.DataType, members: Column | None = None) -> Column:
    if isinstance(kind, T.StructType):
        members = J.as_object(value) if members is None else members
        return F.when(members.isNotNull(), F.struct(
            *[_value(F.try_element_at(members, F.lit(f.name)), f.dataType).alias(f.name) for f in kind]))
    if isinstance(kind, T.ArrayType):
        return F.transform(_list(value), lambda v: _value(v, kind.elementType))
    if isinstance(kind, T.MapType):
        return F.transform_values(J.as_object(value), lambda k, v: _value(v, kind.valueType))
    if isinstance(kind, (T.StringType, T.BooleanType, *NUMBERS)):
        return J.variant_text(value) if isinstance(kind, T.StringType) else value.try_cast(kind)
    return value.cast("string").try_cast(kind)


def decode(df: DataFrame, text: Column | str, schema: T.StructType | str, out: str = "decoded", reason: str = "reason",
           scalars_as_text: bool = False) -> DataFrame:
    """Adds ``out``, the struct decoded from the JSON ``text`` (a column or its name), and ``reason``, null if it fits.

    Reasons, in this order: 'null' (no text), 'invalid_json', 'not_object', 'unknown_field' and
    'wrong_type'; then ``out`` is null.  Dates and times are read from text.  A text field takes JSON
    strings only, or also numbers and booleans with ``scalars_as_text``."""
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    kinds = ("string", "number", "boolean") if scalars_as_text else ("string",)
    parsed = df.withColumn("_text", F.col(text) if isinstance(text, str) else text).withColumn("_json", J.parse(F.col("_text"))) \
        .withColumn("_members", J.as_object(F.col("_json")))
    value, members = F.col("_json"), F.col("_members")
    why = (
        F.when(F.col("_text").isNull(), "null")
        .when(value.isNull(), "invalid_json")
        .when(members.isNull(), "not_object")
        .when(_unknown(value, schema, members), "unknown_field")
        .when(_any(_inside(value, schema, _misfit(kinds), members)), "wrong_type"))
    return (parsed.withColumn(reason, why)
            .withColumn(out, F.when(F.col(reason).isNull(), _value(value, schema, members)))
            .drop("_text", "_json", "_members"))
