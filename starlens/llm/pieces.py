"""Encodes texts piece by piece, so that each worker encodes a frequent piece once.

A piece is a run of white space with the text that follows it, and a word is a piece without the digits or
punctuation after it. Byte-pair tokenizers of this kind never join text across the start of a
white-space run or the end of a run of letters, so the tokens of a text are those of its pieces in order.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable

#: White space as the Unicode standard defines it, and as the tokenizers see it.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Common letters, after which a piece ends if an ASCII digit or punctuation follows. The capital i with a dot
#: (U+0130) is left out, as its lower case ends in a mark that joins with punctuation.
_LETTERS = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f"
split_pieces = re.compile(
    f"[{_SPACE}]*+[{_LETTERS}]++(?=[!-@\\[-`{{-~])|[{_SPACE}]*[^{_SPACE}]+|[{_SPACE}]+").findall
#: Pieces that a worker remembers; past this it forgets them all and starts anew.
REMEMBERED = 500_000


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in ``folder``, by default in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(definition: str):
    """A tokenizer from the text of its JSON file, using one thread, as Spark runs a task per core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


class Memory(dict):
    """What ``encode_many`` makes of each piece, remembered up to a limit besides the ``known`` ones."""

    def __init__(self, encode_many: Callable[[list[str]], Iterable], known: dict | None = None):
        super().__init__(known or {})
        self._encode_many, self._known = encode_many, known or {}

    def learn(self, texts: list[list[str]]) -> None:
        """Encodes all pieces of ``texts`` that are new."""
        if len(self) > REMEMBERED + len(self._known):
            self.clear()
            self.update(self._known)
        new = list(set().union(*texts).difference(self))
        self.update(zip(new, self._encode_many(new)))


_memories: dict[str, Memory] = {}


def worker_memory(key: str, make: Callable[[], Memory]) -> Memory:
    """The memory of this Python worker for ``key``; tasks that follow in the same worker share it."""
    if key not in _memories:
        _memories.clear()
        _memories[key] = make()
    return _memories[key]
