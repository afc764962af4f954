"""Strict JSON parsing with Spark's built-in parser."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from basketloom.functions.binding import bind_once

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}


def parse_json_strict(text: Column | str, schema: str) -> Column:
    """Parse text containing exactly one JSON value that matches ``schema``. Returns null for any other input.

    On its own, ``from_json`` ignores trailing content and accepts a single object as a one-element array.
    The text is therefore wrapped in an envelope that ends with its checksum (the ``seal`` field). The parser only
    reaches the checksum if the text is complete, and the text cannot forge its own checksum.
    """
    checksum = F.md5(text)
    envelope = F.concat(
        F.lit('{"content":['), text, F.lit('],"seal":"'), checksum, F.lit('"}')
    )
    parsed = F.from_json(
        envelope,
        f"content array<{schema}>, seal string, damage string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap(record: Column) -> Column:
        is_valid = (
            (record["seal"] == checksum)
            & (F.array_size(record["content"]) == 1)
            & record["damage"].isNull()
        )
        return F.when(is_valid, record["content"][0])

    return bind_once(parsed, unwrap)
