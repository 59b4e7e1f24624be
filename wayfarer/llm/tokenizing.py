"""Tokenize texts with the ``tokenizers`` library, once per distinct word.

Byte-pair encoding never merges across the places where a tokenizer splits a text
first, so a text's ids are the ids of its parts in order. Corpora repeat their
words, so each Python worker keeps the ids of words that it has seen and passes
only new ones to the library. The ids are exactly those of ``encode`` on the whole
text.
"""

from __future__ import annotations

import os
import re
from array import array
from unicodedata import is_normalized

#: Words, and as many letter runs, whose ids a worker remembers (about 200 MB in all).
REMEMBERED = 700_000

# Python counts these as white space; Unicode does not.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_WHITE_RUN = re.compile(r"\s\s|^\s")
_WHITE_AFTER_WORD = re.compile(r"(?<=\S)(?=\s)")
# Letters between ASCII marks. An apostrophe may start a contraction, so it never matches.
_MARKS = r"[!-&(-/:-@\[-`{-~]*"
_MARKED_WORD = re.compile(rf"( ?)({_MARKS})([^\W\d_]+)({_MARKS})")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _byte_letters() -> dict[int, str]:
    """How byte-level vocabularies write bytes: printable ones as themselves, the rest from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


_BYTE_LETTERS = _byte_letters()


class _Remembered(dict):
    """Computes what it does not hold yet."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key: str) -> bytes:
        value = self[key] = self.compute(key)
        return value

    def trim(self) -> None:
        """The words seen first are the frequent ones; they stay."""
        if len(self) > REMEMBERED:
            for key in list(self)[REMEMBERED // 2:]:
                del self[key]


class WordTokenizer:
    """A tokenizer file with a memory of word ids.

    ``keeps_blanks`` is for byte-level vocabularies, where a word carries the blank
    before it. Without it the vocabulary ignores white space and letter case.
    """

    def __init__(self, path: str, keeps_blanks: bool):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.keeps_blanks = keeps_blanks
        self.words = _Remembered(self._word)
        self.runs = _Remembered(self._run)

    def split(self, text: str) -> list[str]:
        """Cut where the tokenizer is sure to cut as well."""
        if not self.keeps_blanks:
            return [text] if _SEPARATORS.search(text) else text.split()
        if _WHITE_RUN.search(text):  # safe only before white space that follows a visible character
            return _WHITE_AFTER_WORD.split(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0") if "\0" not in text else [text]

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _run(self, run: str) -> bytes:
        """Ids of letters, or of marks, that the tokenizer never splits further."""
        letters = run if run.isascii() and run[0] != " " else run.encode().decode("latin-1").translate(_BYTE_LETTERS)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(letters)]).tobytes()

    def _word(self, word: str) -> bytes:
        parts = _MARKED_WORD.fullmatch(word)
        if parts is None or "<|" in word:
            return self._whole(word)
        blank, before, letters, after = parts.groups()
        if not letters.isalpha() or blank and not self.keeps_blanks:
            return self._whole(word)
        if not self.keeps_blanks:
            if not is_normalized("NFC", letters):
                return self._whole(word)
            # Letter by letter: str.lower() would treat a Greek sigma by its place in the word.
            letters = letters.lower() if letters.isascii() else "".join(map(str.lower, letters))
            if not letters.isalpha():
                return self._whole(word)
        runs = self.runs
        ids = runs[blank + before] + runs[letters] if before else runs[blank + letters]
        return ids + runs[after] if after else ids

    def encode(self, text: str) -> bytes:
        """The text's ids as unsigned 32-bit integers in the machine's byte order."""
        ids = b"".join(map(self.words.__getitem__, self.split(text)))
        self.words.trim()
        self.runs.trim()
        return ids


_LOADED: dict[tuple[str, bool], WordTokenizer] = {}


def load_tokenizer(path: str, keeps_blanks: bool) -> WordTokenizer:
    """One tokenizer per worker process and file, reused by its later tasks."""
    if (path, keeps_blanks) not in _LOADED:
        _LOADED[path, keeps_blanks] = WordTokenizer(path, keeps_blanks)
    return _LOADED[path, keeps_blanks]
