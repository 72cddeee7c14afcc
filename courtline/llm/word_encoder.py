"""Token ids of whole texts, looked up word by word.

The split patterns of the vocabularies used here cut a text at least at every
single space between two other characters, so the ids of a text are the ids of
its parts in a row. Each distinct part is encoded once and then found in a
cache, which makes texts with recurring words several times faster.
"""

from __future__ import annotations

import json
import re
import string
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from courtline.llm.text import BoundedCache

#: The split pattern of byte-level BPE vocabularies.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_BETWEEN = re.compile(r"(?<=\S) (?=\S)")


class WordEncoder:
    """Encodes texts by a function that gives the ids of a part as bytes.

    `spaces`: whether a space belongs to the word after it (byte-level
    vocabularies). Otherwise white space only separates words.
    """

    def __init__(self, encode_part: Callable[[str], bytes], spaces: bool):
        self.encode_part, self.spaces = encode_part, spaces
        self.known = BoundedCache(self._after_space if spaces else encode_part)

    def _after_space(self, part: str) -> bytes | None:
        """Ids of a space and the part, or None if other white space touches that space or the next one."""
        return self.encode_part(" " + part) if part and not part[0].isspace() and not part[-1].isspace() else None

    def encode(self, texts: pa.StringArray) -> pa.BinaryArray:
        """The ids of each text. Only the distinct words of `texts` are looked up one by one."""
        if not len(texts):
            return pa.array([], pa.binary())
        texts = texts.fill_null("")
        split = pc.split_pattern(texts if self.spaces else pc.replace_substring(texts, "\n", " "), " ")
        ends, words = split.offsets.to_numpy() - split.offsets[0].as_py(), split.flatten().dictionary_encode()
        ids, at = list(map(self.known.__getitem__, words.dictionary.to_pylist())), words.indices.to_numpy()
        if self.spaces:  # the first word of a text has no space before it
            firsts = words.dictionary.take(pa.array(at[ends[:-1]])).to_pylist()
            at = at.copy()
            at[ends[:-1]] = len(ids) + np.arange(len(firsts))
            last = np.diff(ends) == 1
            ids += [self.encode_part(w) if only or w and not w[-1].isspace() else None for w, only in zip(firsts, last.tolist())]
        joined = pa.array(ids, pa.binary()).take(pa.array(at))
        _, offsets, data = joined.buffers()
        out = pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(np.frombuffer(offsets, np.int32)[ends]), data])
        if not joined.null_count:
            return out
        irregular = np.unique(np.searchsorted(ends, np.flatnonzero(joined.is_null().to_numpy(zero_copy_only=False)), "right") - 1)
        fixed = out.to_pylist()
        for i in irregular.tolist():
            fixed[i] = self._irregular(texts[i].as_py())
        return pa.array(fixed, pa.binary())

    def _irregular(self, text: str) -> bytes:
        """For spaces beside other white space: cut only where a single space stands between two other characters."""
        first, *rest = _BETWEEN.split(text)
        return b"".join([self.encode_part(first), *((self.known[part] if " " not in part else None) or self.encode_part(" " + part) for part in rest)])


def splitter(pattern: str, spaces: bool) -> Callable[[str], list[str]]:
    """Pre-tokens of a part. A run of letters, with the space before it if `spaces`, is one piece in all patterns here."""
    find = regex.compile(pattern).findall
    return lambda part: [part] if (part[1:] if spaces and part[:1] == " " else part).isalpha() else find(part)


def _byte_letters() -> dict[int, int]:
    """The characters by which byte-level vocabularies write bytes: printable ones stand for themselves, others for 256 and up."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    return {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - set(plain)))}


class FileTokenizer(WordEncoder):
    """A byte-level BPE tokenizer of the tokenizers library, without special tokens.

    Ids come as little-endian integers of `width` bytes.
    """

    def __init__(self, path: str, spaces: bool):
        super().__init__(self._part, spaces)
        tokenizer = Tokenizer.from_file(path)
        self.kind = "H" if tokenizer.get_vocab_size() <= 1 << 16 else "I"
        self.width = array(self.kind).itemsize
        normalize, plain = tokenizer.normalizer.normalize_str if tokenizer.normalizer else str, string.printable[:94]
        lower = normalize(plain) == plain.lower()
        self.normalize = (lambda part: part.lower() if part.isascii() and part.isprintable() else normalize(part)) if lower else normalize
        found = re.search(r'"pattern":\{"Regex":("(?:[^"\\]|\\.)*")\},"behavior"', tokenizer.to_str())
        self.split = splitter(json.loads(found[1]) if found else BYTE_LEVEL_PATTERN, spaces)
        self.letters = _byte_letters()
        self.merge = tokenizer.model.tokenize
        self.pieces = BoundedCache(self._piece)

    def _piece(self, piece: str) -> bytes:
        return array(self.kind, [t.id for t in self.merge(piece.encode().decode("latin-1").translate(self.letters))]).tobytes()

    def _part(self, part: str) -> bytes:
        return b"".join(map(self.pieces.__getitem__, self.split(self.normalize(part))))


_TOKENIZERS: dict[tuple[str, bool], FileTokenizer] = {}


def file_tokenizer(path: str, spaces: bool) -> FileTokenizer:
    """The tokenizer of this Python process for a file."""
    if (path, spaces) not in _TOKENIZERS:
        _TOKENIZERS[path, spaces] = FileTokenizer(path, spaces)
    return _TOKENIZERS[path, spaces]
