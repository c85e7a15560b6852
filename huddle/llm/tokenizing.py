"""Fast use of tokenizer files inside Spark tasks: text is encoded stretch by stretch, each distinct one once.

Where a tokenizer never joins characters across a blank, the tokens of a text
are those of its stretches between blanks put together, and corpora repeat
most stretches. A worker keeps the results of recent ones.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Callable
from functools import cache

#: Distinct stretches whose tokens a worker keeps at a time.
KEPT = 400_000
#: A blank before further white space belongs to that white space, not to a word.
JOINED_BLANK = re.compile(r" \s")


def load_tokenizer(path: str):
    """The tokenizer of a ``.json`` file, without truncation or padding, encoding in one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class StretchCache(dict):
    """Token results of text stretches: ``result`` turns ids into what is kept, which must add up.

    ``lower`` says that the tokenizer doesn't tell capital letters from small ones.
    """

    def __init__(self, path: str, result: Callable[[list[int]], object], lower: bool):
        super().__init__()
        self.tokenizer, self.result, self.lower = load_tokenizer(path), result, lower
        self.model = self.tokenizer.model

    def ids(self, stretch: str) -> list[int]:
        word = stretch.removeprefix(" ")
        if word.isascii() and word.isalpha():
            # Plain letters are never split before the model sees them, so it can have them at once. It writes a blank as Ġ.
            whole = "Ġ" * (word != stretch) + (word.lower() if self.lower else word)
            return [token.id for token in self.model.tokenize(whole)]
        return self.tokenizer.encode(stretch, add_special_tokens=False).ids

    def __missing__(self, stretch: str):
        if len(self) > KEPT:
            self.clear()
        if stretch[-1:] in (".", ",") and stretch[-2:-1].isalpha():
            # The mark is a token of its own, and the word is most often known already.
            value = self[stretch[:-1]] + self[stretch[-1]]
        else:
            value = self.result(self.ids(stretch))
        self[stretch] = value
        return value


def id_bytes(ids: list[int]) -> bytes:
    """Token ids as little-endian unsigned 32-bit numbers."""
    found = array("I", ids)
    if sys.byteorder == "big":
        found.byteswap()
    return found.tobytes()


@cache
def word_tokenizer(path: str) -> Callable[[str], bytes]:
    """For tokenizers that drop white space and case: a function that gives a text's ids as bytes. It is kept from task to task."""
    known = StretchCache(path, id_bytes, lower=True)
    return lambda text: b"".join(map(known.__getitem__, text.replace("\n", " ").split(" ")))


@cache
def token_counter(path: str) -> Callable[[str], int]:
    """For byte-level tokenizers that join a single blank to the word after it: a function that counts a text's tokens.

    Texts in which a blank stands before other white space are encoded whole.
    """
    known = StretchCache(path, len, lower=False)

    def count(text: str) -> int:
        if JOINED_BLANK.search(text):
            return len(known.tokenizer.encode(text, add_special_tokens=False).ids)
        first, *rest = text.split(" ")
        return known[first] + sum(map(known.__getitem__, map(" ".__add__, rest)))

    return count
