"""Whole texts to token ids, with each distinct piece of text encoded once."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space as the tokenizers' own patterns read it (Unicode's White_Space property).
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Latin letters that stay letters in lower case (U+0130 doesn't), and ASCII punctuation.
_LETTER, _MARK = r"A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f", r"!-/:-@\[-`{-~"
_PIECE = re.compile(f"[{_BLANK}]*(?:[^{_BLANK}{_MARK}]+(?:(?<=[{_LETTER}])(?=[{_MARK}])|[^{_BLANK}]*)|[^{_BLANK}]+)|[{_BLANK}]+")
_WORD = re.compile(r" ?[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\xff]+")
#: Byte-level vocabularies write each byte as one character: itself if it is printable, else the next from 256 on.
_BYTES = {b: 256 + n for n, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174))}
_BLANK_BYTE = chr(_BYTES[ord(" ")])
END_OF_DOCUMENT = 0


def _flags(first: Callable[[int], bool], second: Callable[[int], bool]) -> bytes:
    """For each byte, bit 0 by the first rule and bit 1 by the second."""
    return bytes(first(b) | second(b) << 1 for b in range(256))


# A text may be cut before ASCII white space that follows other characters (bit 0) and before ASCII punctuation
# that follows a Latin letter (bit 1).  The character before ends in _LAST, or has two bytes: _LEAD, then _NEXT.
_WHITE = b"\t\n\x0b\x0c\r "
_HERE = _flags(lambda b: b in _WHITE, lambda b: 33 <= b <= 126 and not chr(b).isalnum())
#: White space of more than one byte ends in one of the bytes left out here.
_LAST = _flags(lambda b: b not in _WHITE and b not in b"\x80\x81\x82\x83\x84\x85\x86\x87\x88\x89\x8a\x9f\xa0\xa8\xa9\xaf",
               lambda b: b < 128 and chr(b).isalpha())
_LEAD = _flags(lambda b: 0xC3 <= b <= 0xDF, lambda b: 0xC3 <= b <= 0xC8)
#: Times and division signs are no letters, and U+0130 doesn't stay one in lower case.
_NEXT = _flags(lambda b: True, lambda b: b not in b"\x97\xb7\xb0")


def _cuts(data: bytes) -> np.ndarray:
    """Where UTF-8 text can be cut so that its parts have the ids of the whole."""
    here, last, lead, following = (np.frombuffer(data.translate(t), np.uint8) for t in (_HERE, _LAST, _LEAD, _NEXT))
    before = last.copy()
    before[1:] |= lead[:-1] & following[1:]
    cut = np.zeros(len(data), np.uint8)
    cut[1:] = here[1:] & before[:-1]
    # A single line end before a letter is a token of its own.
    line_ends = np.flatnonzero((np.frombuffer(data, np.uint8)[:-1] == 10) & (cut[:-1] > 0))
    cut[line_ends + 1] |= last[line_ends + 1] & 2
    return np.flatnonzero(cut)


class _Pieces(dict):
    """Ids of pieces met lately; a piece that is missing is looked up or encoded, and kept."""

    def __init__(self, find: Callable[[str], bytes]):
        super().__init__()
        self._find = find

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self._find(piece)
        return ids


class PieceEncoder:
    """Encodes texts as the tokenizer does, but looks up pieces that it has met before.

    The vocabularies used here split a text before any merging, and always where white
    space begins or punctuation follows a letter.  So a text's ids are those of such pieces
    put together, and a corpus has far fewer distinct pieces than pieces.  New plain words go
    straight to the tokenizer's model.  At most about ``2 * max_pieces`` are remembered;
    those not met for long go first.  A text that holds the string of a special token is
    encoded as a whole.
    """

    def __init__(self, tokenizer_json: str, max_pieces: int = 300_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        special = [re.escape(t.content) for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._special = re.compile("|".join(special) or "(?!)")
        self._model, self._lower_case = self._tokenizer.model, self._tokenizer.normalizer is not None
        self._max_pieces = max_pieces
        self._recent, self._older = _Pieces(self._find), {}
        self._known = pa.array([], pa.string()), pa.array([], pa.binary())

    def _find(self, piece: str) -> bytes:
        ids = self._older.get(piece)
        if ids is not None:
            return ids
        if piece[0] == "\n" and _WORD.fullmatch(piece, 1) and piece[1] != " ":
            return self._recent["\n"] + self._recent[piece[1:]]
        return self._encode_piece(piece)

    def _encode_piece(self, piece: str) -> bytes:
        if not _WORD.fullmatch(piece):
            return self._encode_whole(piece)
        # Latin letters, perhaps after a blank: no pattern splits them and only lower case changes them.
        word = piece.lower().lstrip() if self._lower_case else piece
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(_BYTES)
        elif word[0] == " ":
            word = _BLANK_BYTE + word[1:]
        tokens = self._model.tokenize(word)
        return b"".join([t.id.to_bytes(4, "little") for t in tokens])

    def _encode_whole(self, text: str) -> bytes:
        return np.array(self._tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def pieces(self, text: str) -> list[str]:
        """The pieces that can be encoded one by one; a single one if the text holds a special token's string."""
        return [text] if self._special.search(text) else _PIECE.findall(text)

    def ids(self, piece: str) -> bytes:
        """Ids of a piece, looked up if it was met lately."""
        if len(self._recent) > self._max_pieces:
            self._recent, self._older = _Pieces(self._find), self._recent
        return self._recent[piece]

    def encode(self, text: str | None) -> bytes:
        """Ids of the text, then the end id, as little-endian unsigned 32-bit integers."""
        end = END_OF_DOCUMENT.to_bytes(4, "little")
        if not text:
            return end
        if self._special.search(text):
            return self._encode_whole(text) + end
        if len(self._recent) > self._max_pieces:
            self._recent, self._older = _Pieces(self._find), self._recent
        return b"".join(map(self._recent.__getitem__, _PIECE.findall(text))) + end

    def encode_all(self, texts: pa.StringArray, part_bytes: int = 8 << 20, known_bytes: int = 64 << 20) -> Iterator[bytes]:
        """What :meth:`encode` gives for each text, for many texts at a time.

        About ``part_bytes`` of text are cut at once, and only their distinct pieces are looked up.
        Pieces are remembered up to ``known_bytes``; then those of the latest part stay.
        """
        texts = texts.cast(pa.string()).fill_null("")
        special = np.zeros(len(texts), bool)
        for token in self._tokenizer.get_added_tokens_decoder().values():
            special |= pc.match_substring(texts, token.content).to_numpy(zero_copy_only=False)
        offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + part_bytes, "right")) - 1)
            yield from self._encode_part(texts[first:last], offsets[first:last + 1] - offsets[first], special[first:last], known_bytes)
            first = last

    def _encode_part(self, texts: pa.StringArray, offsets: np.ndarray, special: np.ndarray, known_bytes: int) -> Iterator[bytes]:
        data = "".join(texts.to_pylist()).encode()
        starts, ends = offsets[:-1], offsets[1:]
        cuts = _cuts(data) if data else np.zeros(0, np.int64)
        text = np.searchsorted(ends, cuts, "right")
        cuts = cuts[(cuts > starts[text]) & ~special[text]]
        # An empty piece closes each text and stands for the end id.
        closing = np.repeat(ends, 1 + (ends > starts))
        bounds = np.concatenate([[0], np.insert(cuts, np.searchsorted(cuts, closing), closing)])
        pieces = pa.StringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype("<i4")), pa.py_buffer(data)).dictionary_encode()

        known, known_ids = self._known
        places = pc.index_in(pieces.dictionary, value_set=known)
        new, end = pieces.dictionary.filter(places.is_null()), END_OF_DOCUMENT.to_bytes(4, "little")
        new_ids = pa.array([self._encode_piece(p) if p else end for p in new.to_pylist()], pa.binary())
        places = pc.replace_with_mask(places, places.is_null(), pa.array(np.arange(len(new), dtype=np.int32) + len(known), pa.int32()))
        known, known_ids = pa.concat_arrays([known, new]), pa.concat_arrays([known_ids, new_ids])
        ids = known_ids.take(places)
        self._known = (known, known_ids) if known.nbytes + known_ids.nbytes <= known_bytes else (pieces.dictionary, ids)

        ids = ids.take(pieces.indices)
        content, done = ids.buffers()[2].to_pybytes(), 0
        for stop in np.frombuffer(ids.buffers()[1], "<i4")[np.flatnonzero(np.diff(bounds) == 0) + 1].tolist():
            yield content[done:stop]
            done = stop


@lru_cache(maxsize=2)
def encoder(tokenizer_json: str) -> PieceEncoder:
    """The encoder of this worker process; later tasks of the worker find its memory filled."""
    return PieceEncoder(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The tokenizer's definition, read once where the job starts; executors need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()
