"""Token ids of texts, encoding each distinct word once."""

from __future__ import annotations

import functools
from array import array
from unicodedata import is_normalized, normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

SEPARATOR = ","


class _Letters(dict):
    """How the tokenizer spells each letter for its model, filled in as letters are met."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.pre_tokenizer = tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        self[code] = self.pre_tokenizer.pre_tokenize_str(chr(code))[0][0]
        return self[code]


class WordEncoder:
    """Encodes texts with a tokenizer that drops white space, so that words encode independently.

    The ids equal those of ``Tokenizer.encode(text, add_special_tokens=False)``.
    Words already met are looked up; the look-up table starts afresh at
    ``remember`` words, which bounds its memory and changes no result.
    """

    def __init__(self, path: str, remember: int = 600_000):
        self.tokenizer = Tokenizer.from_file(path)
        self.remember = remember
        self.known: dict[str, bytes] = {}
        marker = self.tokenizer.encode(SEPARATOR, add_special_tokens=False).ids
        alone = self.tokenizer.encode("a", add_special_tokens=False).ids
        if len(marker) != 1 or self._whole(f"a {SEPARATOR}\na").tolist() != alone + marker + alone:
            raise ValueError(f"{path} does not encode words independently of white space")
        self.marker = marker[0]
        self.letters = _Letters(self.tokenizer)
        alphabet = "thequickbrownfoxjumpsoverthelazydogé"
        if self._spelled(alphabet) != self._whole(alphabet).tobytes():
            raise ValueError(f"{path} does not keep lower-case words whole")
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        #: Special tokens are found before words are; these control characters part words here but not there.
        self.whole_only = "|".join([*(_quoted(t) for t in special), rf"[\x1c-\x1f{_letters_that_gain_marks()}]"])

    def _whole(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _spelled(self, word: str) -> bytes:
        """Ids of a lower-case word of letters, straight from the tokenizer's model."""
        return array("I", [t.id for t in self.tokenizer.model.tokenize(word.translate(self.letters))]).tobytes()

    def _learn(self, words: list[str]) -> None:
        if len(self.known) + len(words) > self.remember:
            self.known.clear()
        plain = []
        for word in words:
            if word.isalpha() and word.islower() and is_normalized("NFC", word):
                self.known[word] = self._spelled(word)
            elif SEPARATOR in word:
                self.known[word] = self._whole(word).tobytes()
            else:
                plain.append(word)
        for i in range(0, len(plain), 4096):
            some = plain[i:i + 4096]
            joined = f" {SEPARATOR} ".join(some)
            ids = np.array(self.tokenizer.encode_batch_fast([joined], add_special_tokens=False)[0].ids, np.uint32)
            data = ids.tobytes()
            cuts = (np.flatnonzero(ids == self.marker) * 4).tolist()
            self.known |= zip(some, map(data.__getitem__, map(slice, [0, *(c + 4 for c in cuts)], [*cuts, len(data)])))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """The ids of every text; null counts as empty."""
        # Copied, because Arrow's string functions misread the offsets of a slice.
        texts = pc.fill_null(texts.take(pa.array(range(len(texts)), pa.int64())).cast(pa.large_string()), "")
        whole = pc.match_substring_regex(texts, self.whole_only).to_numpy(zero_copy_only=False)
        spaced = pc.replace_substring_regex(pc.ascii_lower(texts), r"(\pL)([.,])(\s)", r"\1 \2\3")
        lists = pc.utf8_split_whitespace(spaced)
        coded = pc.dictionary_encode(lists.flatten())
        words = coded.dictionary.to_pylist()
        missing = [w for w in words if w not in self.known]
        if missing:
            self._learn(missing)
            if len(missing) < len(words):  # the table may have started afresh
                self._learn([w for w in words if w not in self.known])
        parts = [self.known[w] for w in words]
        pool = np.frombuffer(b"".join(parts), np.uint32)
        size = np.array([len(p) for p in parts], np.int64) // 4
        place = np.cumsum(size) - size
        codes = coded.indices.to_numpy()
        sizes = size[codes]
        ends = np.cumsum(sizes)
        ids = pool[np.repeat(place[codes] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        bounds = np.concatenate([[0], ends])[lists.offsets.to_numpy() - lists.offsets[0].as_py()]
        return [self._whole(texts[i].as_py()) if whole[i] else ids[bounds[i]:bounds[i + 1]] for i in range(len(texts))]


def _letters_that_gain_marks() -> str:
    """Letters that the tokenizer spells with a mark at the end, which it keeps together with what follows."""
    letters = filter(str.isalpha, map(chr, range(0x80, 0x10000)))
    return "".join(c for c in letters if not normalize("NFC", c).lower()[-1].isalpha())


def _quoted(text: str) -> str:
    return "".join(c if c.isalnum() else "\\" + c for c in text)


@functools.cache
def encoder(path: str) -> WordEncoder:
    """One encoder for each tokenizer file and Python process, kept between tasks."""
    return WordEncoder(path)
