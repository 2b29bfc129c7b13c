"""Fill-in-middle form of texts, from which a left-to-right model learns to complete gaps.

A text is a run of units, single code points unless told otherwise.  One match of
``(unit)*`` over the whole text keeps the end of every repetition; their number
and two of them are the text's length and both cuts.  The parts between the cuts
change places, each behind its mark.  Cuts and forms follow from a hash of a key,
so reruns agree.
"""

from __future__ import annotations

from typing import NamedTuple

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, SUFFIX_FIRST, PREFIX_FIRST = "plain", "spm", "psm"
CODE_POINT = r"(?s:.)"


class Cut(NamedTuple):
    """A text's number of units, the form it took, the code points of prefix and middle, and the text in that form."""

    n: int | None
    form: str
    prefix_chars: int | None
    middle_chars: int | None
    output: str


def cut(text: str, low: int, high: int, form: str, units: regex.Pattern) -> Cut:
    """The text in the wanted form, or plain if it is empty, holds a mark or isn't covered by units.

    ``low`` and ``high`` are any two numbers; their remainders by the number of possible cuts choose the cuts.
    """
    found = units.fullmatch(text)
    ends = found.ends(1) if found else None
    n = len(ends) if found else None
    if form == PLAIN or not n or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return Cut(n, PLAIN, None, None, text)
    first, second = (ends[k - 1] if k else 0 for k in sorted((low % (n + 1), high % (n + 1))))
    prefix, middle, suffix = PREFIX + text[:first], MIDDLE + text[first:second], SUFFIX + text[second:]
    output = suffix + prefix + middle if form == SUFFIX_FIRST else prefix + suffix + middle
    return Cut(n, form, first, second - first, output)


def _hash_group(key: Column, group: int) -> Column:
    """An unsigned 32-bit number: one of the 8-digit groups of the key's hexadecimal SHA-256."""
    return F.conv(F.substring(F.sha2(key, 256), 8 * group + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(text: Column, key: Column, plain_percent: int = 10, suffix_first_percent: int = 20,
                   unit: str = CODE_POINT) -> Column:
    """A struct (n, form, prefix_chars, middle_chars, output) for each text.

    ``n`` counts units, the other two code points.  ``form`` is ``plain`` (the text itself, both counts null), ``psm``
    (prefix, suffix, middle) or ``spm`` (suffix, prefix, middle).  A text stays plain if it is null or empty, holds one
    of the marks, or is one of ``plain_percent`` in a hundred; of the others, ``suffix_first_percent`` take ``spm``.
    A null text counts as empty and a null key as an empty one; equal keys draw alike.  A text that units don't cover
    is plain with a null ``n``.  A text takes about 120 bytes of a worker's memory for each unit while it is cut.
    """
    units = regex.compile(f"({unit})*")
    kinds = {"n": pa.int64(), "form": pa.string(), "prefix_chars": pa.int64(), "middle_chars": pa.int64(), "output": pa.string()}

    @F.arrow_udf("struct<n:bigint,form:string,prefix_chars:bigint,middle_chars:bigint,output:string>")
    def of(texts: pa.Array, lows: pa.Array, highs: pa.Array, forms: pa.Array) -> pa.Array:
        rows = [cut(t.as_py() or "", *how, units) for t, *how in zip(texts, lows.to_pylist(), highs.to_pylist(), forms.to_pylist())]
        return pa.StructArray.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds.values())], names=list(kinds))

    key = F.coalesce(key.cast("string"), F.lit(""))
    form = (F.when(_hash_group(key, 2) % 100 >= 100 - plain_percent, PLAIN)
            .when(_hash_group(key, 3) % 100 < suffix_first_percent, SUFFIX_FIRST).otherwise(PREFIX_FIRST))
    return of.asNondeterministic()(text, _hash_group(key, 0), _hash_group(key, 1), form)  # else each field would run it again


def restored(output: Column, form: Column) -> Column:
    """The text that an output of :func:`fill_in_middle` was made from.

    Texts in parts hold none of the marks, and a mark cannot overlap another, so each mark occurs once.
    """
    def between(start: str, end: str | None) -> Column:
        after = F.substring_index(output, start, -1)
        return F.substring_index(after, end, 1) if end else after

    return (F.when(form == PLAIN, output)
            .when(form == SUFFIX_FIRST, F.concat(between(PREFIX, MIDDLE), between(MIDDLE, None), between(SUFFIX, PREFIX)))
            .otherwise(F.concat(between(PREFIX, SUFFIX), between(MIDDLE, None), between(SUFFIX, MIDDLE))))
