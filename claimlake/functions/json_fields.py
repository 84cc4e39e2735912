"""Parse landed JSON lines with Spark's own JSON reader.

The line is wrapped as ``[<line>,<end>]`` and read as an array of objects,
where ``<end>`` is an object holding a hash of the line. The line is exactly
one JSON object when the wrapped array has two elements, the first is not null
and the second is that end. Trailing text, a second value, a byte-order mark,
single quotes or a non-object value all break that shape, and text that closes
the array itself cannot hold its own hash. Reading the object as a struct of strings gives each
field's text (a repeated key keeps its last value); reading it as
``map<string,variant>`` keeps every key with its JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false"}


def _end_mark(line: Column) -> Column:
    return F.xxhash64(line).cast("string")


# Marks texts that stand for numbers; a control character that no field holds.
_NUMBER = "\x01"


def numbers_as_text(line: Column, keys) -> Column:
    """The line with the numbers that ``keys`` hold as marked texts, so that the JSON reader keeps every digit.

    A quoted key after ``{``, ``,`` or white space is never part of a text, whose own quotes are escaped. Only whole,
    valid numbers are changed, so a line that is not JSON stays so. :func:`unmarked` gives the tokens back.
    The pattern starts at the quote that ends a key and asks for a number first: most quotes of a line fail right there.
    """
    colon = r"[ \t\r\n]*+:[ \t\r\n]*+"
    key_end = rf'"(?={colon}[-0-9])(?<=[{{,\s]"(?:{"|".join(keys)})")'
    number = r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=[ \t\r\n]*[,}])"
    return F.regexp_replace(line, key_end + colon + number, r'":"\\u0001$1"')


def unmarked(text: Column) -> Column:
    """A field's text without marks: a number as written, also those inside an object or array."""
    inside = F.regexp_replace(text, r'"\\u0001([^"]*)"', "$1")
    return (
        F.when(text.startswith(_NUMBER), F.substring(text, 2, 1 << 30))
        .when(text.startswith("{") | text.startswith("["), inside)
        .otherwise(text)
    )


def parse_object(line: Column, schema, end_field: str, body: Column | None = None) -> Column:
    """``[<line>,<end>]`` parsed as an array of ``schema``; null when it is not valid JSON.

    ``end_field`` is the text field of the schema that holds the mark of the end. ``body`` is what to read instead of the
    line itself.
    """
    end = F.concat(F.lit(f',{{"{end_field}":"'), _end_mark(line), F.lit('"}]'))
    return F.from_json(F.concat(F.lit("["), line if body is None else body, end), schema, _STRICT_JSON)


def is_single_object(line: Column, wrapped: Column, end_field: str) -> Column:
    """True when the wrapped parse proves the line held exactly one JSON object."""
    ended = F.get(wrapped, F.lit(1))[end_field] == _end_mark(line)
    return F.coalesce((F.size(wrapped) == 2) & wrapped.getItem(0).isNotNull() & ended, F.lit(False))


def last_entries(entries: Column) -> Column:
    """Map entries keeping only the last occurrence of each key (JSON allows repeats)."""
    return F.filter(
        entries,
        lambda e, i: ~F.exists(
            F.slice(entries, i + 2, F.greatest(F.size(entries) - i - 1, F.lit(1))), lambda x: x["key"] == e["key"]
        ),
    )
