"""Column helpers for text work with Spark's own functions."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Characters that separate words: space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and use the result in ``body`` as often as needed.

    Inside an array function's lambda, a plain column expression is computed
    again for each element; a bound value is not.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def text_of(column: str = "text") -> Column:
    """The text, empty where it is NULL."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def white_space_words(text: Column) -> Column:
    """The runs of characters other than ASCII white space, in order."""
    spaced = F.translate(text, WHITE_SPACE, " " * len(WHITE_SPACE))
    return F.array_remove(F.split(spaced, " "), "")


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def total(numbers: Column) -> Column:
    """Sum of an array of integers."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)
