"""Strict parsing of JSON request bodies, built on Spark's lenient JSON functions."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    instr,
    length,
    lit,
    replace,
    size,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **dict.fromkeys(("maxNestingDepth", "maxNumLen", "maxStringLen"), str(2**31 - 1)),
    "columnNameOfCorruptRecord": "corrupt",
}
_NON_STRING_JSON_PATTERN = r'\A(?:[-\d\[{"]|true\z|false\z)'


def parse_object(body: Column, fields: Sequence[str]) -> Column:
    """Parse ``body`` into ``struct<post: struct<fields as strings>, corrupt: string>``.

    ``from_json`` unwraps arrays and ignores content after the first value. Wrapping the body in
    an outer object makes it reject both cases.
    """
    fields_ddl = ", ".join(f"`{field}`: string" for field in fields)
    wrapped = concat(lit('{"post":'), body, lit("}"))
    return from_json(
        wrapped, f"post struct<{fields_ddl}>, corrupt string", _STRICT_JSON_OPTIONS
    )


def is_single_object(body: Column, parsed: Column) -> Column:
    """Check whether ``body`` is exactly one JSON object, given its ``parse_object`` result.

    Trailing text that is valid inside the object wrapper cannot also be valid in an array wrapper.
    Most bodies start with a brace and end at the first closing brace, so they skip the second parse.
    """
    is_flat = body.startswith("{") & (instr(body, "}") == length(body))
    wrapped = concat(lit('{"posts":['), body, lit("]}"))
    posts = from_json(
        wrapped,
        "posts array<struct<unused: string>>, corrupt string",
        _STRICT_JSON_OPTIONS,
    )
    has_one_element = posts["corrupt"].isNull() & size(posts["posts"]).eqNullSafe(1)
    return (
        parsed["post"].isNotNull()
        & parsed["corrupt"].isNull()
        & (is_flat | has_one_element)
    )


def is_string_field(body: Column, field: str, text: Column) -> Column:
    """Check whether the field parsed as ``text`` was a JSON string in ``body``.

    Only values of ambiguous type, such as ``7203``, require a second parse. Inserting a space after
    every double quote gives keys and strings a leading space that no other type has.
    """
    reparsed = parse_object(replace(body, lit('"'), lit('" ')), [f" {field}"])
    is_string = reparsed["post"][f" {field}"].startswith(" ").eqNullSafe(True)
    return when(text.rlike(_NON_STRING_JSON_PATTERN), is_string).otherwise(
        text.isNotNull()
    )
