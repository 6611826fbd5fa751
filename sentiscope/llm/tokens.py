"""Token ids of whole texts with a ``tokenizers`` definition, one word at a time.

Tokenizers that cut texts at white space before merging give a text the ids of its words in a
row. So each worker process encodes a word once and remembers its ids, which is several times
faster on real text than encoding every text in full. Texts are cut only before single spaces
and line breaks between two other characters; longer runs of white space stay in one piece, because their
ids depend on the whole run.

A batch of texts is cut on its bytes, Arrow numbers the different pieces, and the ids of all texts
are gathered by these numbers, so Python code runs only for each different piece.

Most new words are ASCII letters, perhaps with punctuation at the end. If the tokenizer hands such
letters to its merges in a known form, their ids come straight from there.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from sentiscope.llm.shingles import byte_buffer

_PLAIN_WORD = re.compile(rb" ([A-Za-z]+)([.,;:!?%&*#$|]*)")
_PROBES = ("the", "The", "XYZ", "qwrtzp", "Internationalisation")
#: Pieces that a worker remembers for each use, and the longest of them in bytes.
_REMEMBERED, _LONGEST = 150_000, 64
#: New pieces that are encoded at once.
_AT_ONCE = 10_000

# A space or line break may be cut off if no white space is next to it. Characters of white space outside
# ASCII start with one of four bytes, and their last byte but one is one of four others.
_SOLID = np.array([b > 0x20 and b != 0x7F for b in range(256)])
_AFTER = _SOLID & ~np.isin(np.arange(256), [0xC2, 0xE1, 0xE2, 0xE3])
_LAST_BUT_ONE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


def read_definition(path: str) -> str:
    """The tokenizer definition in the local file ``path``; tasks receive it as text."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def cut_pieces(texts: pa.Array) -> tuple[list[bytes], pa.Array, np.ndarray]:
    """Cut texts (null: empty) before single spaces and single line breaks between words.

    Returns the different pieces, every piece of all texts as its number among them, and for each
    text the index of its first piece (one entry more than texts).
    """
    raw, offsets = byte_buffer(texts)
    begins = (raw == 0x20) | (raw == 0x0A)
    begins[1:] &= _SOLID[raw[:-1]]
    begins[2:] &= (raw[1:-1] < 0x80) | ~_LAST_BUT_ONE[raw[:-2]]
    begins[:-1] &= _AFTER[raw[1:]]
    ends = offsets[1:][offsets[1:] > 0] - 1
    begins[ends] = False
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    cuts = np.append(np.flatnonzero(begins), len(raw))
    pieces = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(raw)])
    numbered = pieces.dictionary_encode()
    return numbered.dictionary.to_pylist(), numbered.indices, np.searchsorted(cuts, offsets)


class PieceMemo:
    """What ``compute`` returns for pieces, remembered within bounds while the worker lives."""

    def __init__(self, compute: Callable[[list[bytes]], list], most: int = _REMEMBERED):
        self._compute = compute
        self._most = most
        self._known: dict[bytes, object] = {}

    def __call__(self, pieces: list[bytes]) -> list:
        if len(self._known) > self._most:
            self._known.clear()
        new = [piece for piece in pieces if piece not in self._known]
        found = {}
        for start in range(0, len(new), _AT_ONCE):
            some = new[start : start + _AT_ONCE]
            found.update(zip(some, self._compute(some)))
        values = [found[piece] if piece in found else self._known[piece] for piece in pieces]
        self._known.update((piece, value) for piece, value in found.items() if len(piece) <= _LONGEST)
        return values


def gathered(values: list[bytes] | pa.Array, numbers: pa.Array, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all pieces in a row as bytes, and the texts' offsets in them."""
    values = values if isinstance(values, pa.Array) else pa.array(values, pa.large_binary())
    taken = values.take(numbers)
    _, offsets, data = taken.buffers()
    offsets = np.frombuffer(offsets, np.int64)[: len(taken) + 1]
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets[firsts]


class WordEncoder:
    """Encodes texts as the given tokenizer does, without adding special tokens.

    A special token that is written out in a text gets its special id, as the tokenizer gives it,
    unless ``plain`` is set, which makes it ordinary text.
    """

    def __init__(self, definition: str, plain: bool = False):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = plain
        self._endings: dict[bytes, bytes] = {b"": b""}
        self._merges = self._tokenizer.model.tokenize
        # Byte-level tokenizers mark the space before a word; others have lower-case words.
        forms = ("Ġ{}".format, str.lower)
        self._form = next((form for form in forms if all(self._merged(form(w)) == self._encoded([f" {w}"])[0] for w in _PROBES)), None)
        self._remembered = PieceMemo(self._ids)

    def _encoded(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    def _merged(self, word: str) -> bytes:
        return array("I", [token.id for token in self._merges(word)]).tobytes()

    def _ids(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as unsigned 32-bit integers."""
        ids, others, stems = [b""] * len(pieces), [], {}
        for k, piece in enumerate(pieces):
            if self._form and (word := _PLAIN_WORD.fullmatch(piece)):
                stem, ending = word.groups()
                if stem not in stems:
                    stems[stem] = self._merged(self._form(stem.decode()))
                if ending not in self._endings:
                    self._endings[ending] = self._encoded([ending.decode()])[0]
                ids[k] = stems[stem] + self._endings[ending]
            else:
                others.append(k)
        for k, found in zip(others, self._encoded([pieces[k].decode() for k in others])):
            ids[k] = found
        return ids

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of pieces that ``cut_pieces`` gave, as unsigned 32-bit integers."""
        return self._ids(pieces)

    def vocabulary(self) -> dict[int, str]:
        """The entries of the vocabulary by id."""
        return {k: entry for entry, k in self._tokenizer.get_vocab(with_added_tokens=False).items()}

    def ids_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts (null: empty) in a row, and the texts' offsets in them."""
        pieces, numbers, firsts = cut_pieces(texts)
        raw, offsets = gathered(self._remembered(pieces), numbers, firsts)
        return np.frombuffer(raw, np.uint32), offsets // 4

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        ids, offsets = self.ids_of(pa.array(texts, pa.string()))
        return [ids[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]


@lru_cache(2)
def encoder(definition: str, plain: bool = False) -> WordEncoder:
    """The encoder of this worker process for a tokenizer definition."""
    return WordEncoder(definition, plain)
