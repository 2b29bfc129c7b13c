"""Token ids of texts by a tokenizer file, with one lookup for each word.

The tokenizer never joins characters across a space, so the ids of a text are
those of its space-separated parts in order.  Parts repeat a lot; a worker
encodes a different part once and then looks it up.
"""

from __future__ import annotations

import os
from functools import lru_cache
from unicodedata import normalize

import numpy as np
from tokenizers import Tokenizer

KNOWN_WORDS = 700_000  # about 150 MB
LONGEST_KNOWN = 40
AT_ONCE = 1000
BORDER = "^"  # encoded between words, where one id shows that it stands alone
LATIN = "\u0250"  # letters below are the same in every Unicode version
SAMPLES = ["the", "straße", "déjàvu", "xqzjw", "łódź"]


def byte_characters() -> str:
    """The characters that stand for the 256 bytes in a byte-level vocabulary: printable ones for themselves, the rest from U+0100."""
    others = iter(range(256, 512))
    return "".join(chr(b if 33 <= b < 127 or 161 <= b and b != 173 else next(others)) for b in range(256))


class WordEncoder:
    """Encodes texts with a tokenizer that treats spaces as borders, lower-cases, and parts letters from full stops and commas.

    Ids come as little-endian unsigned 32-bit bytes.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        border = self._alone(BORDER)
        self.border = border[0] if len(border) == 1 else None
        self.marks = {mark: np.array(self._alone(mark), dtype="<u4").tobytes() for mark in ".,"}
        self.known: dict[str, bytes] = {"": b""}
        self.model = self.tokenizer.model
        self.bytes_of = [i.to_bytes(4, "little") for i in range(self.tokenizer.get_vocab_size())]
        self.characters = dict(enumerate(byte_characters()))
        self.direct = all(self._letters(w) == np.array(self._alone(w), dtype="<u4").tobytes() for w in SAMPLES)

    def _letters(self, word: str) -> bytes:
        """Ids of a word of small Latin letters straight from the model, as there is nothing to normalize or cut."""
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.characters)
        return b"".join([self.bytes_of[token.id] for token in self.model.tokenize(word)])

    def _alone(self, word: str) -> list[int]:
        return self.tokenizer.encode(word, add_special_tokens=False).ids

    def _encode(self, words: list[str]) -> dict[str, bytes]:
        """Ids of words: of small letters by the model, of others many at a time, and alone if they hold the border or a special token."""
        found = {w: self._letters(w) for w in words if w.isalpha() and w.islower() and (w.isascii() or max(w) < LATIN and w == normalize("NFC", w))} \
            if self.direct else {}
        words = [w for w in words if w not in found]
        apart = [BORDER, *self.special]
        joined = " ".join(words)
        plain = words if not any(s in joined for s in apart) else [w for w in words if not any(s in w for s in apart)]
        if self.border is None:
            plain = []
        groups = [plain[at:at + AT_ONCE] for at in range(0, len(plain), AT_ONCE)]
        for group, encoded in zip(groups, self.tokenizer.encode_batch_fast(
                [f" {BORDER} ".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(encoded.ids, dtype="<u4")
            cuts = np.flatnonzero(ids == self.border)
            data = ids.tobytes()
            found.update(zip(group, [data[4 * a:4 * b] for a, b in zip([0, *(cuts + 1).tolist()], [*cuts.tolist(), len(ids)])]))
        for word in set(words) - found.keys():
            found[word] = np.array(self._alone(word), dtype="<u4").tobytes()
        return found

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        """Ids of unknown words, each reduced to its letters in lower case where that is safe."""
        known, stems = self.known, {}
        for word in new:
            mark = word[-1] if word[-1] in self.marks and word[-2:-1].lower().isalpha() else ""
            stem = word[:-1] if mark else word
            if "A" <= stem[0] <= "Z":
                stem = stem[0].lower() + stem[1:]
            stems[word] = stem, mark
        found = self._encode([s for s in {s for s, _ in stems.values()} if s not in known])
        known.update((s, ids) for s, ids in found.items() if len(s) <= LONGEST_KNOWN)
        return {word: (found[s] if s in found else known[s]) + (self.marks[m] if m else b"") for word, (s, m) in stems.items()}

    def ids(self, text: str) -> bytes:
        """The ids of one text, without special tokens."""
        if len(self.known) > KNOWN_WORDS:
            self.known = {"": b""}
        words = text.replace("\n", " ").split(" ")
        known = self.known
        new = [w for w in set(words) if w not in known]
        if not new:
            return b"".join([known[w] for w in words])
        found = self._learn(new)
        if max(map(len, new)) <= LONGEST_KNOWN:
            known.update(found)
            return b"".join([known[w] for w in words])
        known.update((w, ids) for w, ids in found.items() if len(w) <= LONGEST_KNOWN)
        return b"".join([found[w] if w in found else known[w] for w in words])


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The worker process's encoder for a file; it outlives a task."""
    return WordEncoder(tokenizer_file)


def vocabulary_size(tokenizer_file: str) -> int:
    """Number of ids, special tokens included."""
    return Tokenizer.from_file(tokenizer_file).get_vocab_size(with_added_tokens=True)
