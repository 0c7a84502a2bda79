"""Token ids of whole texts, from a tokenizer file of the ``tokenizers`` library.

Most running text is words that occur again and again, so each task keeps the ids of the
pieces between blanks, or between all places where a text may safely be cut. For the two common byte-level pipelines a plain Latin word goes
straight to the tokenizer's merge model; everything else goes through the whole tokenizer.
The ids equal those of ``Tokenizer.encode`` on the whole text.
"""

from __future__ import annotations

import json
import os
import re
import struct
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

WORD_SPLIT = "'s|'t|'re|'ve|'m|'ll|'d|[\\p{L}]+|[\\p{N}]|[^\\s\\p{L}\\p{N}]+"
#: Texts of these characters only are split below as the two pipelines would split them.
PLAIN = re.compile(r"[\t\n -~À-ÖØ-öø-ÿ]*")
LETTER = "A-Za-zÀ-ÖØ-öø-ÿ"
CLITICS = "'s|'t|'re|'ve|'m|'ll|'d"
PLAIN_PARTS = {
    "blank": re.compile(rf"{CLITICS}| ?[{LETTER}]+| ?[0-9]+| ?[^\s0-9{LETTER}]+|\s+(?!\S)|\s+"),
    "lower": re.compile(rf"{CLITICS}|[{LETTER}]+|[0-9]|[^\s0-9{LETTER}]+"),
}
#: A blank between white space or the end: such texts can't be cut at single blanks.
JOINED_BLANKS = re.compile(r"\s (?:\s|\Z)")

#: What a character is, by its last byte: unknown, a letter, another mark or digit, white space.
UNKNOWN, LETTERS, MARKS, SPACES = range(4)
KINDS = np.array(
    [SPACES if c in b"\t\n\v\f\r " else LETTERS if chr(c).isalpha() else MARKS if 32 < c < 127 else UNKNOWN for c in range(128)]
    + [UNKNOWN] * 128, np.uint8,
)

#: Writers of so many ids.
PACKED = [struct.Struct(f"<{n}I").pack for n in range(16)]


def safe_cuts(text: np.ndarray) -> np.ndarray:
    """Whether UTF-8 ``text`` may be cut before each byte, so that its pieces have the ids of the whole.

    No token of the two pipelines goes on from a word to a mark, from either to white space, or
    past a single line break.
    """
    kinds = KINDS[text]
    wide = np.flatnonzero(text >= 128)
    last, lead, far_lead = text[wide], text[wide - 1], text[wide - 2]
    solid = (lead >= 0xC3) & (lead <= 0xDF) | (far_lead == 0xE0) | (far_lead >= 0xE4) & (far_lead <= 0xEF)
    kinds[wide] = np.where((lead == 0xC3) & (last != 0x97) & (last != 0xB7), LETTERS, np.where(solid, MARKS, UNKNOWN))
    ascii_mark = (kinds == MARKS) & (text < 128)
    space = kinds == SPACES
    solid = (kinds == LETTERS) | (kinds == MARKS)
    cuts = np.zeros(len(text), bool)
    cuts[1:] = solid[:-1] & space[1:] | (kinds[:-1] == LETTERS) & ascii_mark[1:]
    after = np.flatnonzero(cuts[:-1] & (text[:-1] == 10)) + 1
    cuts[after] = solid[after] | (text[after] >= 0xC3) & (text[after] <= 0xDF)
    return cuts


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, small enough to send along with tasks.

    A bare file name is looked up in the folder that TOKENIZER_DIR names.
    """
    if not os.path.dirname(path):
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    with open(path, encoding="utf-8") as file:
        return file.read()


class Known(dict):
    """Ids by piece of text, computed once. Of the least used pieces only so many are kept."""

    def __init__(self, compute: Callable[[str], bytes], limit: int):
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        ids = self.older.get(piece)
        if ids is None:
            ids = self.compute(piece)
        self[piece] = ids
        return ids


class Encoder:
    """Encodes texts as little-endian unsigned 32-bit ids."""

    def __init__(self, definition: str, known_pieces: int = 800_000):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        kind = _pipeline(json.loads(definition))
        self.by_piece, self.leading_blank, self.lower = kind is not None, kind == "blank", kind == "lower"
        self.split = PLAIN_PARTS[kind].findall if kind else None
        self.pieces = Known(self._word, known_pieces)
        self.parts = Known(self._part, known_pieces // 2)
        self.cut_pieces = Known(self._cut_piece, known_pieces)
        model = self.tokenizer.model
        model._resize_cache(0)  # a known piece does not reach the model again
        self.merge = model.tokenize
        letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        plain = [*map(chr, (9, 10, *range(32, 127))), *map(chr, range(0xC0, 0x100))]
        self.mapped = {ord(c): letters.pre_tokenize_str(c)[0][0] for c in plain}

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if not self.by_piece or (self.leading_blank and JOINED_BLANKS.search(text)):
            return self._whole(text)
        first, *rest = text.split(" ")
        return self._piece(first) + b"".join(map(self.pieces.__getitem__, rest))

    def encode_all(self, texts: Iterable[bytes | None], at_once: int = 1 << 22) -> Iterator[np.ndarray]:
        """The ids of each UTF-8 text, none for null.

        About ``at_once`` bytes are cut together, and what recurs in them is looked up once.
        """
        held, size = [], 0
        for text in texts:
            held.append(text or b"")
            size += len(held[-1])
            if size >= at_once:
                yield from self._encode_joined(held)
                held, size = [], 0
        yield from self._encode_joined(held)

    def _encode_joined(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        if not self.by_piece:
            return (np.frombuffer(self._whole(text.decode()), "<u4") for text in texts)
        joined = b"".join(texts)
        bounds = np.cumsum([0, *map(len, texts)])
        cuts = np.append(safe_cuts(np.frombuffer(joined, np.uint8)), True)
        cuts[bounds] = True
        cuts = np.flatnonzero(cuts)
        buffers = [None, pa.py_buffer(cuts), pa.py_buffer(joined)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(cuts) - 1, buffers).dictionary_encode()
        place = pieces.indices.to_numpy()
        known = [self.cut_pieces[piece] for piece in pieces.dictionary.to_numpy(zero_copy_only=False)]
        sizes = np.fromiter(map(len, known), np.int64, len(known)) // 4
        starts, sizes = (np.cumsum(sizes) - sizes)[place], sizes[place]
        ends = np.append(0, np.cumsum(sizes))
        ids = np.frombuffer(b"".join(known), "<u4")[np.repeat(starts - ends[:-1], sizes) + np.arange(ends[-1])]
        bounds = ends[np.searchsorted(cuts, bounds)].tolist()
        return (ids[start:end] for start, end in zip(bounds, bounds[1:]))

    def _cut_piece(self, piece: str) -> bytes:
        """What stands between two cuts, most often a blank and a word of plain letters."""
        if self.leading_blank and piece[0] == " " and piece.isascii() and piece[1:].isalpha():
            return self._merged(self.mapped[32] + piece[1:])
        if PLAIN.fullmatch(piece):
            return b"".join(map(self._part, self.split(piece.lower() if self.lower else piece)))
        return self._whole(piece)

    def _word(self, piece: str) -> bytes:
        """What stands between two blanks, most often a word of plain letters."""
        if piece.isascii() and piece.isalpha():
            return self._merged(self.mapped[32] + piece if self.leading_blank else piece.lower())
        return self._piece(" " + piece if self.leading_blank else piece)

    def _whole(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        if PLAIN.fullmatch(piece):
            return b"".join(map(self.parts.__getitem__, self.split(piece.lower() if self.lower else piece)))
        return self._whole(piece)

    def _part(self, part: str) -> bytes:
        return self._merged(part.translate(self.mapped))

    def _merged(self, mapped: str) -> bytes:
        ids = [token.id for token in self.merge(mapped)]
        return PACKED[len(ids)](*ids) if len(ids) < len(PACKED) else struct.pack(f"<{len(ids)}I", *ids)


def _pipeline(definition: dict) -> str | None:
    """Which of the two pipelines with a shortcut a tokenizer has, if any."""
    before, normal = definition.get("pre_tokenizer") or {}, definition.get("normalizer")
    if before.get("type") == "ByteLevel" and before.get("use_regex", True) and not before["add_prefix_space"]:
        return "blank" if normal is None else None
    steps = before.get("pretokenizers") or [{}]
    if [s.get("type") for s in steps] == ["Split", "ByteLevel"] and not steps[1]["add_prefix_space"]:
        kinds = [n["type"] for n in (normal or {}).get("normalizers", [])]
        if steps[0]["pattern"] == {"Regex": WORD_SPLIT} and kinds == ["NFC", "Replace", "Lowercase"]:
            return "lower"
    return None


_ENCODERS: dict[tuple[str, int], Encoder] = {}


def encoder(definition: str, known_pieces: int = 800_000) -> Encoder:
    """The encoder of this Python worker, kept with its known words from task to task.

    Varied text encodes faster with more ``known_pieces``; 800,000 take about 300 MB.
    """
    key = (definition, known_pieces)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(definition, known_pieces)
    return _ENCODERS[key]
