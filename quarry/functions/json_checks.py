"""JSON checks done inside the JVM with the VARIANT type.

``try_parse_json`` gives NULL for text that is not JSON; ``schema_of_variant``
then tells a string from a number, boolean, null, array or object, which a
struct-schema ``from_json`` cannot (it turns ``5`` into ``"5"``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quarry.functions.text import strip_ws

NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def parse_object(text: Column) -> Column:
    """The variant of ``text`` when, ignoring surrounding white space, it is a
    single JSON object; NULL otherwise.

    The parser stops after the first complete value.  Anything after it shows when
    the text is parsed again inside an array, which then fails or has further
    elements, and inside an object, which a closing bracket in the text would break.
    """
    t = strip_ws(text)
    v = F.try_parse_json(t)
    elements = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))), "$", "array<variant>")
    member = F.try_parse_json(F.concat(F.lit('{"v":'), t, F.lit("}")))
    alone = (F.size(elements) == 1) & member.isNotNull()
    return F.when(alone & F.schema_of_variant(v).startswith("OBJECT"), v)


def field_type(v: Column, path: str) -> Column:
    """JSON type name of the value at ``path`` ('STRING', 'BIGINT', 'VOID' for
    null, ...), NULL when the key is missing."""
    return F.schema_of_variant(F.try_variant_get(v, path, "variant"))


def is_number(v: Column, path: str) -> Column:
    t = field_type(v, path)
    return t.isin(*NUMBER_TYPES) | t.startswith("DECIMAL")


def is_string_array(v: Column, path: str) -> Column:
    """An array whose elements are all strings (an empty array included)."""
    t = field_type(v, path)
    arr = F.try_variant_get(v, path, "array<variant>")
    all_strings = F.forall(arr, lambda e: F.coalesce(F.schema_of_variant(e) == "STRING", F.lit(False)))
    return t.startswith("ARRAY") & F.coalesce(all_strings, F.lit(False))
