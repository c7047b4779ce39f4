"""Splitting UTF-8 text into words inside tasks.

The functions work on the encoded bytes.  Every byte of a non-ASCII character
is above 127, so rules that name only ASCII characters can be applied byte by
byte, which is far faster than decoding.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_LETTERS_AND_DIGITS = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b > 127 else 32 for b in range(256)
)


def utf8(text: str) -> Column:
    """The text column ``text`` as bytes, the form in which tasks receive it."""
    return F.col(text).cast("binary")


def alphanumeric_words(text: bytes | None) -> list[bytes]:
    """Runs of ASCII letters and digits and non-ASCII characters, A-Z lower-cased; none for null."""
    return text.translate(_LETTERS_AND_DIGITS).split() if text else []


def spaced_words(text: bytes | None) -> list[bytes]:
    """Runs of characters other than ASCII white space, A-Z lower-cased; none for null."""
    return text.lower().split() if text else []
