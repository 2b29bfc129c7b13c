"""Per-text statistics that quality scores and rules are built on.

Words are runs of characters other than the space and the five control
characters from tab to carriage return.  Whole texts are read; a null text has
the statistics of an empty one, which are all zero.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
WORD_WINDOW = 3

#: name -> what it counts
STATISTICS = {
    "n_bytes": "bytes of UTF-8",
    "n_chars": "code points",
    "n_words": "words",
    "word_chars": "code points inside words",
    "n_symbols": "characters of #*$%&|<>",
    "n_upper": "letters A to Z",
    "n_digits": "digits 0 to 9",
    "n_marks": "ASCII punctuation",
    "n_wide": "code points beyond ASCII",
    "n_distinct_words": "different words",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in three-word windows found twice or more",
    "longest_word": "bytes of the longest word",
}


def _members(chars: bytes) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[list(chars)] = 1
    return table


# One row for each statistic that is a sum over byte values.
_BYTE_SUMS = np.stack([
    np.array([(b & 0xC0) != 0x80 for b in range(256)], dtype=np.int64),
    _members(b" \t\n\v\f\r"),
    _members(SYMBOLS),
    _members(bytes(range(65, 91))),
    _members(bytes(range(48, 58))),
    _members(bytes(b for b in range(33, 127) if not chr(b).isalnum())),
    np.array([b >= 0xC0 for b in range(256)], dtype=np.int64),
])


def repeated_window_words(words: list[bytes], size: int = WORD_WINDOW) -> int:
    """Words covered by a window of ``size`` words that the text holds twice or more."""
    if len(words) <= size:
        return 0
    names: dict[bytes, int] = {}
    ids = np.fromiter((names.setdefault(w, len(names)) for w in words), dtype=np.int64, count=len(words))
    n = len(ids) - size + 1
    key = ids[:n]
    for k in range(1, size):
        if int(key.max()) >= 2**62 // len(names):  # rename so that the next product fits
            key = np.unique(key, return_inverse=True)[1]
        key = key * len(names) + ids[k:k + n]
    order = np.argsort(key, kind="stable")
    same = key[order][1:] == key[order][:-1]
    repeated = np.zeros(n, dtype=bool)
    repeated[order[1:][same]] = True
    repeated[order[:-1][same]] = True
    edges = np.zeros(len(ids) + 1, dtype=np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + size, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def measure(text: bytes) -> tuple[int, ...]:
    """The values of STATISTICS for one text, in that order."""
    if not text:
        return (0,) * len(STATISTICS)
    counts = np.bincount(np.frombuffer(text, dtype=np.uint8), minlength=256)
    chars, spaces, symbols, upper, digits, marks, wide = (_BYTE_SUMS @ counts).tolist()
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    return (len(text), chars, len(words), chars - spaces, symbols, upper, digits, marks, wide, len(set(words)),
            len(lines), len(lines) - len(set(lines)), repeated_window_words(words), max(map(len, words), default=0))


def _statistics(texts: pa.Array) -> pa.Array:
    rows = [measure(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts]
    values = np.array(rows, dtype=np.int64).reshape(-1, len(STATISTICS))
    return pa.StructArray.from_arrays([pa.array(values[:, k]) for k in range(len(STATISTICS))], names=list(STATISTICS))


def text_statistics(text: Column | str) -> Column:
    """A struct with every statistic of STATISTICS for the text."""
    kind = "struct<" + ",".join(f"{name}:bigint" for name in STATISTICS) + ">"
    return F.arrow_udf(_statistics, kind).asNondeterministic()(text)
