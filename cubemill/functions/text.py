"""Decoding, splitting and number parsing for delimited text."""

# Spark's casts accept values that the feed format does not allow, such as " 1", "inf" or "1d".
_NUMBER_FORMATS = {
    "int": r"[+-]?\d++",
    "double": r"\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|Infinity)\s*+",
}


def text_literal(text: str) -> str:
    """Build a SQL string literal, hex-encoded so that the text needs no escaping."""
    return f"STRING(X'{text.encode().hex()}')"


def decode_utf8(raw: str) -> str:
    """Decode bytes as UTF-8, replacing malformed sequences with U+FFFD."""
    return f"make_valid_utf8(CAST({raw} AS STRING))"


def cut(text: str, separator: str) -> str:
    """Split a string on a single literal character.

    Only trailing empty fields are dropped. An empty string yields one empty field, while a string
    containing only separators yields none. Quotes are not interpreted and fields are not trimmed.
    """
    trimmed = f"trim(TRAILING '{separator}' FROM {text})"
    return (
        f"CASE WHEN NOT endswith({text}, '{separator}') THEN split({text}, '{separator}') "
        f"WHEN {trimmed} = '' THEN array() ELSE split({trimmed}, '{separator}') END"
    )


def parse_as(text: str, data_type: str) -> str:
    """Parse a field as an int, double or string. Values invalid for the type become null."""
    if data_type == "string":
        return text
    return (
        rf"CASE WHEN {text} RLIKE r'\A{_NUMBER_FORMATS[data_type]}\z' "
        f"THEN try_cast({text} AS {data_type}) END"
    )
