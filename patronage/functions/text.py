"""Text functions: review tokens, keyword flags and character scrubbing."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The six ASCII whitespace characters (space, tab, LF, VT, FF, CR), as a Java
# regex class. Non-ASCII spaces such as U+00A0 are deliberately not included.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"

# Characters kept by ``strip_non_word``: ASCII letters, digits and underscore.
NON_WORD_ASCII = "[^A-Za-z0-9_]"

# Characters kept by ``scrub``: any Unicode letter, any Unicode number, underscore.
NON_WORD_UNICODE = "[^\\p{L}\\p{N}_]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lower_each(text: Column | str) -> Column:
    """Lower-case character by character: a capital sigma gives the same letter wherever it stands."""
    return F.lower(F.translate(_col(text), "Σ", "σ"))


def tokenize(text: Column | str) -> Column:
    """Lower-case ``text`` and split it at every single ASCII whitespace character.

    Leading and inner empty tokens are kept, trailing ones are dropped; text that
    is only whitespace gives an empty array, empty text gives ``[""]`` and null
    stays null.  This is the token list a whitespace tokenizer produces.
    """
    c = _col(text)
    # \z anchors at the very end; $ would also match before a final line terminator.
    body = F.regexp_replace(lower_each(c), ASCII_WHITESPACE + "+\\z", "")
    pieces = F.split(body, ASCII_WHITESPACE)
    # Text that is only whitespace leaves [""] after the split; drop that one
    # piece.  Written without CASE branches, so Spark computes the split once.
    only_whitespace = ((F.length(c) > 0) & (F.length(body) == 0)).cast("int")
    return F.slice(pieces, 1, F.size(pieces) - only_whitespace)


def remove_stop_words(tokens: Column | str, words: Iterable[str]) -> Column:
    """Drop tokens equal to one of ``words`` ignoring case, keeping order and repeats.

    ``words`` is a bounded list (a stop-word list); it becomes a hash-set lookup
    inside the generated code, with no join and no shuffle.
    """
    lowered = sorted({w.lower() for w in words})
    if not lowered:
        return _col(tokens)
    return F.filter(_col(tokens), lambda t: ~F.lower(t).isin(lowered))


def has_token(text: Column | str, keyword: str = "good") -> Column:
    """True when ``keyword`` equals one of the ``tokenize`` tokens of ``text``.

    Evaluated as one regular expression over the lower-cased text, which gives the
    same answer as building the token array and testing membership, without
    allocating the array.  Null text gives false.
    """
    if keyword == "" or any(ch in keyword for ch in " \t\n\x0b\f\r"):
        # Such a keyword can never be a non-empty token; "" is a token only of
        # text that starts with, or has two consecutive, whitespace characters.
        return F.coalesce(F.array_contains(tokenize(text), keyword), F.lit(False))
    quoted = "\\Q" + keyword.replace("\\E", "\\E\\\\E\\Q") + "\\E"
    pattern = "(?:^|" + ASCII_WHITESPACE + ")" + quoted + "(?:" + ASCII_WHITESPACE + "|\\z)"
    return F.coalesce(lower_each(text).rlike(pattern), F.lit(False))


def as_flag(condition: Column) -> Column:
    """1 when ``condition`` is true, 0 when it is false or null."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def positive_flag(text: Column | str, keyword: str = "good") -> Column:
    """The review classifier: 1 if ``keyword`` is a token of ``text``, else 0."""
    return as_flag(has_token(text, keyword))


def strip_non_word(text: Column | str) -> Column:
    """Delete every character other than ASCII letters, digits and underscore."""
    return F.regexp_replace(_col(text), NON_WORD_ASCII, "")


def scrub(text: Column | str) -> Column:
    """Delete every character other than Unicode letters, Unicode numbers and underscore."""
    return F.regexp_replace(_col(text), NON_WORD_UNICODE, "")


def replace_double_quotes(text: Column | str) -> Column:
    """Turn every ``"`` (U+0022) into ``'`` (U+0027); typographic quotes stay."""
    return F.translate(_col(text), '"', "'")
