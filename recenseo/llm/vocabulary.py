"""A byte-level BPE vocabulary file, and the splitting of texts into the words that merges stay within."""

from __future__ import annotations

import json
import os
import re
import unicodedata
from dataclasses import dataclass
from functools import lru_cache

import regex
from tokenizers import pre_tokenizers

def _words(letter: str, digit: str, blank: str) -> str:
    """Contractions, runs of letters, of digits or of other characters, each with one leading blank, and white space."""
    return rf"'(?:s|t|re|ve|m|ll|d)| ?[{letter}]+| ?[{digit}]+| ?[^{blank}{letter}{digit}]+|[{blank}]+(?![^{blank}])|[{blank}]+"


def _listed(kind: str) -> str:
    """The characters of a Unicode class up to Armenian capitals, as ranges that the faster ``re`` understands."""
    runs = regex.findall(rf"[{kind}]+", "".join(map(chr, range(0x558))))
    return "".join(re.escape(run) if len(run) < 3 else f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs)


_WORDS = regex.compile(_words(r"\p{L}", r"\p{N}", r"\p{White_Space}"))
#: The same for texts of ASCII characters, and for texts without later scripts.
_ASCII_WORDS = re.compile(_words("A-Za-z", "0-9", r"\t-\r "))
_LATIN_WORDS = re.compile(_words(*map(_listed, (r"\p{L}", r"\p{N}", r"\p{White_Space}"))))
#: Latin, Greek, Cyrillic and Armenian capitals have had their letters for long; new ones come after them.
_PAST_LATIN = re.compile("[^\x00-\u0557]")


@lru_cache(maxsize=1)
def _new_letters() -> re.Pattern:
    """Letters and digits that ``regex`` knows from a later Unicode version than Python's own tables."""
    late = (chr(c) for c in range(0x80, 0x110000) if unicodedata.category(chr(c)) == "Cn")
    found = regex.findall(r"[\p{L}\p{N}]+", "".join(late))
    return re.compile("[" + "".join(f"{run[0]}-{run[-1]}" if len(run) > 2 and ord(run[-1]) - ord(run[0]) == len(run) - 1 else run for run in found) + "]" if found else "(?!)")


def split_words(text: str) -> list[str]:
    """The words of a text in order; joined they are the text.

    The vocabulary's own library decides where a text has letters so new that
    Unicode versions differ on them.
    """
    if text.isascii():
        return _ASCII_WORDS.findall(text)
    if not _PAST_LATIN.search(text):
        return _LATIN_WORDS.findall(text)
    if _new_letters().search(text):
        split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str(text)
        return [text[a:b] for _, (a, b) in split]
    return _WORDS.findall(text)


def _byte_letters() -> dict[str, int]:
    """The character that stands for each byte in vocabulary files: itself if printable, else one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


@dataclass(frozen=True)
class Vocabulary:
    """``labels``: bytes of each id. ``merges``: pairs of ids with the id that they become, in order of rank."""

    labels: dict[int, bytes]
    merges: list[tuple[int, int, int]]
    byte_ids: list[int]
    specials: dict[str, int]

    def segments(self, text: str) -> list[str]:
        """The text cut at special strings, which stand at the odd places."""
        if not self.specials:
            return [text]
        return re.split("(" + "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + ")", text)


@lru_cache(maxsize=2)
def parse_vocabulary(content: str) -> Vocabulary:
    """Reads the content of a tokenizers ``.json`` file; kept for the life of a Python worker."""
    file = json.loads(content)
    letters, ids = _byte_letters(), file["model"]["vocab"]
    specials = {token["content"]: token["id"] for token in file["added_tokens"]}
    labels = {i: s.encode() if s in specials else bytes(letters[c] for c in s) for s, i in (ids | specials).items()}
    pairs = (m.split(" ") if isinstance(m, str) else m for m in file["model"]["merges"])
    merges = [(ids[a], ids[b], ids[a + b]) for a, b in pairs]
    by_byte = {b: ids[c] for c, b in letters.items()}
    return Vocabulary(labels, merges, [by_byte[b] for b in range(256)], specials)


def vocabulary_content(name: str, folder: str | None = None) -> str:
    """Content of vocabulary file ``name``, read where the job is planned and sent along with its tasks.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordCache(dict):
    """Results by word, worked out on first use; emptied when ``limit`` words are held, so memory stays bounded."""

    def __init__(self, work, limit: int = 200_000):
        super().__init__()
        self.work, self.limit = work, limit

    def __missing__(self, word: str):
        if len(self) >= self.limit:
            self.clear()
        # very long words are rare and would fill the memory
        result = self.work(word.encode())
        if len(word) <= 64:
            self[word] = result
        return result
