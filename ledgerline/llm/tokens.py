"""Token ids of whole texts, with each distinct word encoded once per worker."""

from __future__ import annotations

import functools
import os
import re
import sys
from array import array

#: Words that a worker remembers, the first ones it meets, in some 200 MB; others are encoded each time.
REMEMBERED_WORDS = 1_000_000
LONGEST_REMEMBERED = 48
#: A blank between two characters that are not white space, and any other blank.
WORD_START = re.compile(r"(?<=\S) (?=\S)")
OTHER_BLANK = re.compile(r" (?!\S)|(?<!\S) ")


def space_led_words(text: str) -> list[str]:
    """The text cut at blanks where a tokenizer surely starts a new token; each part but the first had a blank before it.

    A blank beside other white space, such as a no-break space or a line break, may belong to
    one token with it, so no cut is made there.
    """
    return WORD_START.split(text) if OTHER_BLANK.search(text) else text.split(" ")


def tokenizer_file(name: str = "byte_bpe_50k.json", folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def tokenizer_json(path: str) -> str:
    """The tokenizer's own JSON text, to be sent along with a job: executors need no such file."""
    with open(path, encoding="utf-8") as f:
        return f.read()


class ByteLevelEncoder(dict):
    """Encodes texts with a byte-level BPE tokenizer as little-endian unsigned 32-bit ids.

    The ids of a text are those of its space-led words in a row.  The mapping remembers
    ``word -> ids of " " + word``.
    """

    def __init__(self, json_text: str):
        from tokenizers import Tokenizer

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(json_text)

    def plain(self, text: str) -> bytes:
        ids = array("I", self.tokenizer.encode(text, add_special_tokens=False).ids)
        if sys.byteorder == "big":
            ids.byteswap()
        return ids.tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self.plain(" " + word)
        if len(word) <= LONGEST_REMEMBERED and len(self) < REMEMBERED_WORDS:
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        first, *rest = space_led_words(text)
        return self.plain(first) + b"".join(map(self.__getitem__, rest))


@functools.lru_cache(maxsize=1)
def encoder(json_text: str) -> ByteLevelEncoder:
    """The worker's encoder; Spark reuses workers, so it serves all tasks of one worker."""
    return ByteLevelEncoder(json_text)
