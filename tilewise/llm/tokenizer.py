"""Exact, memoised use of a Hugging Face tokenizer file inside Spark tasks.

Texts are cut at white space into units that the tokenizer treats alike
wherever they stand, and units of well-known letters further into pre-tokens.
Each distinct one goes through the tokenizer's merges once per worker.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache

from tokenizers import Tokenizer

MOST_UNITS = 1_000_000  # kept per worker; beyond that the memo starts afresh

# Latin letters whose class, case and composed form all libraries agree on.
LETTER = "A-Za-z" + "".join(f"{chr(a)}-{chr(b)}" for a, b in ((0xC0, 0xD6), (0xD8, 0xF6), (0xF8, 0x12F), (0x131, 0x24F)))

# White space other than space, tab and line breaks, and characters that some
# libraries count as white space and others don't.
ODD_SPACE = re.compile("[" + "".join(map(chr, (
    0x0B, 0x0C, *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200E),
    0x2028, 0x2029, 0x202F, 0x205F, 0x2060, 0x3000, 0xFEFF))) + "]")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The content of a tokenizer file, to be sent to the executors.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@lru_cache(maxsize=4)
def load(definition: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def special_strings(tokenizer: Tokenizer) -> re.Pattern:
    """Matches the added tokens' strings, which the tokenizer looks for before it cuts a text."""
    added = [re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()]
    return re.compile("|".join(added) or "(?!)")


def byte_letters() -> dict[int, str]:
    """The printable character by which byte-level BPE vocabularies write each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + k) for k, b in enumerate(others)}


BYTE_LETTERS = byte_letters()


class UnitMemo(dict):
    """What each unit of text encodes to; unknown units are worked out when asked for.

    A unit of plain characters is cut by ``pre_token`` and each part encoded by
    :meth:`merged`; any other unit is left to the whole tokenizer (:meth:`encoded`).
    Subclasses say what is kept of the tokens and how parts are joined.
    """

    plain: re.Pattern
    pre_token: re.Pattern

    def __init__(self, definition: str):
        super().__init__()
        self.tokenizer = load(definition)
        self.special = special_strings(self.tokenizer)

    def tokens(self, pre_token: str) -> list:
        return self.tokenizer.model.tokenize(pre_token.encode().decode("latin-1").translate(BYTE_LETTERS))

    def __missing__(self, unit: str):
        if self.plain.fullmatch(unit):
            parts = self.pre_token.findall(unit)
            value = self.merged(unit) if parts == [unit] else self.joined(map(self.__getitem__, parts))
        else:
            value = self.encoded(unit)
        self[unit] = value
        return value

    def trim(self) -> None:
        """Called between texts: keeps the memo within its bound."""
        if len(self) > MOST_UNITS:
            self.clear()
