"""Words, lines and local bindings as column expressions, and the same words in Python.

A word is a run of characters other than space and the control characters
tab to carriage return; a line is what stands between line feeds.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_BREAK = r"[\x20\x09-\x0D]+"
WORD_CHAR = r"[^\x20\x09-\x0D]"


def words(text: Column) -> Column:
    """The words of a text, in order; none for an empty text."""
    return F.array_remove(F.split(text, WORD_BREAK), "")


def word_chars(text: Column) -> Column:
    """The number of characters in the words of a text."""
    return F.char_length(F.translate(text, " \t\n\x0b\x0c\r", ""))


def lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body names it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def line_key(line: Column) -> Column:
    """64-bit hash of a line without regard to case, outer spaces and the digits it holds."""
    return F.xxhash64(F.regexp_replace(F.lower(F.trim(line)), "[0-9]+", "0"))


def lower_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8 bytes, with A-Z lower-cased and other letters as they are."""
    return (text or "").encode("utf-8", "surrogatepass").lower().split()


def numbered_words(texts: pa.Array) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The distinct words of texts, as in lower_words; the place there of every word, in order; the number of words in each text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    flat = pc.list_flatten(split)
    full = pc.greater(pc.binary_length(flat), 0)  # spaces at a text's ends leave empty words
    sizes = np.bincount(pc.list_parent_indices(split).filter(full).to_numpy(), minlength=len(texts))
    coded = flat.filter(full).dictionary_encode()
    return coded.dictionary.cast(pa.binary()).to_pylist(), coded.indices.to_numpy().astype(np.int64), sizes
