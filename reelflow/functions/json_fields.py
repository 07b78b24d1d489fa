"""Typed decoding of flat JSON objects held as text.

Payloads are decoded with ``from_json`` into ``variant`` fields, so every
field keeps its JSON type and the coercion rules of the application can be
applied with built-in expressions (no Python UDF):

* string fields take JSON strings, ``null``, and numbers or booleans as their
  JSON text; objects and arrays are a type error;
* integer fields take ``null``, integers in 32-bit range, fractions
  (truncated toward zero) and strings holding such an integer, the empty
  string counting as null; words, booleans, objects, arrays and larger
  numbers are a type error.

A value is *readable* when it is exactly one JSON object (not null, blank,
an array, a scalar, single-quoted, truncated or followed by other text) and
no known field has a type error. Unknown fields are ignored.

The decode is written as a few stacked projections, each referring only to
columns of the one below. Catalyst keeps them apart (it never collapses a
projection when that would copy an expensive expression such as the JSON
parse), so every payload is parsed once and every field typed once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647
_CORRUPT = "_corrupt_record"
_JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
    "allowNumericLeadingZeros": "false",
    "allowUnquotedControlChars": "false",
}
_INT_TEXT = r"\A[+-]?[0-9]+\z"


def parse_object(text: Column, fields: Sequence[str]) -> Column:
    """A struct of variant ``fields`` if ``text`` is exactly one JSON object, else null.

    The parser stops after the first value of a text. The text is therefore
    parsed as the only element of an array inside another object: anything
    around the object then makes the whole malformed or adds an element. A
    text that closes that array itself must also parse as the field of an
    object, which no such text does; objects before a bracket are the only
    ones that are parsed twice.
    """
    return _parse_single(text, f"struct<{', '.join(f'`{f}`: variant' for f in fields)}>")


def parse_all_fields(text: Column) -> Column:
    """Like ``parse_object``, with a map of all fields at the top level, in which a repeated name stays repeated."""
    return _parse_single(text, "map<string, variant>")


def _parse_single(text: Column, item: str) -> Column:
    whole = F.from_json(F.concat(F.lit('{"v":['), text, F.lit('],"end":1}')),
                        f"v array<{item}>, end variant, `{_CORRUPT}` string", _JSON_OPTIONS)
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit(',"end":1}')),
                        f"v {item}, end variant, `{_CORRUPT}` string", _JSON_OPTIONS)
    closes = text.rlike(r"\}[ \t\r\n]*\]")
    return F.when(text.rlike(r"\A[ \t\r\n]*\{")
                  & (~closes | (field[_CORRUPT].isNull() & field["end"].isNotNull() & field["v"].isNotNull())), whole)


def single_object(whole: Column) -> Column:
    """Whether ``parse_object`` or ``parse_all_fields`` found one well-formed object."""
    return F.coalesce(whole[_CORRUPT].isNull() & whole["end"].isNotNull() & (F.size(whole["v"]) == 1)
                      & F.get(whole["v"], 0).isNotNull(), F.lit(False))


def json_text(text: Column, field: str, kind: Column, value: Column) -> Column:
    """The string ``value`` of a variant field; a number as it is written in ``text``.

    A variant keeps the value of a number but not its digits: ``1.50`` would
    become ``1.5`` and a long id would be rounded. The digits are looked up
    where a number of that value follows the name of the field.
    """
    written = F.regexp_extract_all(text, F.lit(f'"{field}"[ \\t\\r\\n]*:[ \\t\\r\\n]*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda number: number.try_cast("double") == value.try_cast("double"))
    inexact = kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT")
    return F.when(inexact, F.coalesce(F.try_element_at(same, F.lit(-1)), value)).otherwise(value)


def decode_json(df: DataFrame, value_col: str, string_fields: Sequence[str],
                int_fields: Sequence[str], readable_col: str = "readable", strict: bool = False) -> DataFrame:
    """Add ``readable_col`` and one typed column per field to ``df``.

    When the text is not readable every field is null. With ``strict``,
    booleans in string fields and empty strings in integer fields are type
    errors too.
    """
    fields = (*string_fields, *int_fields)
    base = list(df.columns)

    parsed = df.select("*", parse_object(F.col(value_col), fields).alias("_w"))

    # Stage 2: JSON type and raw renderings of every field.
    stage2 = [single_object(F.col("_w")).alias("_shape")]
    for f in fields:
        v = F.get(F.col("_w.v"), 0)[f]
        stage2.append(F.schema_of_variant(v).alias(f"_k_{f}"))
        stage2.append(F.try_variant_get(v, "$", "string").alias(f"_s_{f}"))
    for f in int_fields:
        v = F.get(F.col("_w.v"), 0)[f]
        stage2.append(F.try_variant_get(v, "$", "double").alias(f"_d_{f}"))
        stage2.append(F.try_variant_get(v, "$", "bigint").alias(f"_l_{f}"))
    typed = parsed.select(*base, *stage2)

    # Stage 3: coerced value and type-error flag of every field.
    stage3 = []
    for f in string_fields:
        kind = F.col(f"_k_{f}")
        bad = F.coalesce(kind.startswith("OBJECT") | kind.startswith("ARRAY") | (F.lit(strict) & (kind == "BOOLEAN")),
                         F.lit(False))
        stage3.append(bad.alias(f"_e_{f}"))
        stage3.append(F.when(kind.isNull() | (kind == "VOID") | bad, F.lit(None).cast("string"))
                      .otherwise(json_text(F.col(value_col), f, kind, F.col(f"_s_{f}"))).alias(f"_v_{f}"))
    for f in int_fields:
        kind, text, dbl, lng = F.col(f"_k_{f}"), F.trim(F.col(f"_s_{f}")), F.col(f"_d_{f}"), F.col(f"_l_{f}")
        truncated = F.when(dbl >= 0, F.floor(dbl)).otherwise(F.ceil(dbl))
        number = (F.when(kind.isin("TINYINT", "SMALLINT", "INT", "BIGINT"), lng)
                  .when(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"),
                        F.when((dbl > INT_MIN - 1.0) & (dbl < INT_MAX + 1.0), truncated))
                  .when((kind == "STRING") & text.rlike(_INT_TEXT), text.try_cast("bigint")))
        is_null = kind.isNull() | (kind == "VOID") | ((kind == "STRING") & (text == "") & F.lit(not strict))
        stage3.append(is_null.alias(f"_n_{f}"))
        stage3.append(number.alias(f"_i_{f}"))
    coerced = typed.select(*base, "_shape", *stage3)

    stage4 = []
    for f in int_fields:
        in_range = F.coalesce(F.col(f"_i_{f}").between(INT_MIN, INT_MAX), F.lit(False))
        stage4.append((~F.col(f"_n_{f}") & ~in_range).alias(f"_e_{f}"))
        stage4.append(F.when(~F.col(f"_n_{f}") & in_range, F.col(f"_i_{f}").cast("int")).alias(f"_v_{f}"))
    checked = coerced.select(*base, "_shape", *[F.col(f"_e_{f}") for f in string_fields],
                             *[F.col(f"_v_{f}") for f in string_fields], *stage4)

    any_error = F.lit(False)
    for f in fields:
        any_error = any_error | F.col(f"_e_{f}")
    flagged = checked.select("*", (F.col("_shape") & ~any_error).alias(readable_col))
    return flagged.select(*base, readable_col,
                          *[F.when(F.col(readable_col), F.col(f"_v_{f}")).alias(f) for f in fields])
