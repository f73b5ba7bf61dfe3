"""Column expressions shared by the text operators; all run inside the JVM."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words; other characters, such as a no-break space, do not.
SPACES = "\t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row.

    A lambda that refers to an outer expression evaluates it again for every
    element; binding the expression to a lambda variable first avoids that.
    """
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and leave every other character alone."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def split_words(text: Column) -> Column:
    """Words between runs of ASCII white space; null text has none.

    Splitting at one plain character is several times faster than at a pattern.
    """
    text = F.coalesce(text, F.lit(""))
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def shift_left(value: Column, bits: Column) -> Column:
    return F.call_function("shiftleft", value, bits)


def shift_right(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def text_key(text: Column) -> Column:
    """A 64-bit key of the text, to tell rows apart that share an id."""
    return F.xxhash64(text)
