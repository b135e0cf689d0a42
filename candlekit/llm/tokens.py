"""Token ids of whole texts, fast enough for a corpus.

A byte-level BPE vocabulary never merges across a space that starts a word, so a text can be
encoded word by word and each word's ids remembered. Most words of a corpus are repeats.
"""

from __future__ import annotations

import base64
import re
from array import array

PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Not in the ranks; its id follows theirs. A text that holds it gets that one id for it.
END_OF_TEXT = "<|endoftext|>"
REMEMBERED = 300_000  # words, near 60 MB
LONGEST = 64  # characters; text without spaces has longer "words", which hardly ever repeat
#: A space before more white space, or at the end, does not start a word.
LOOSE_SPACE = re.compile(r" (?:\s|$)")


class Encoder(dict):
    """Maps a word to the ids of a space and that word, as little-endian uint32 bytes."""

    def __init__(self, ranks_file: str):
        """``ranks_file``: a byte-level BPE vocabulary, one base64 token and its id a line."""
        import tiktoken

        with open(ranks_file, "rb") as lines:
            ranks = {base64.b64decode(t): int(i) for t, i in map(bytes.split, lines)}
        self.end_of_text = max(ranks.values()) + 1
        self.tokens = ranks | {END_OF_TEXT.encode(): self.end_of_text}
        self.plain = tiktoken.Encoding(
            "corpus", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.plain(" " + word)).tobytes()
        if len(word) <= LONGEST:
            self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian uint32 bytes."""
        if END_OF_TEXT in text:
            mark = array("I", [self.end_of_text]).tobytes()
            return mark.join(map(self.encode, text.split(END_OF_TEXT)))
        if LOOSE_SPACE.search(text):
            return array("I", self.plain(text)).tobytes()
        if len(self) > REMEMBERED:
            self.clear()
        head, *words = text.split(" ")
        return array("I", self.plain(head)).tobytes() + b"".join(map(self.__getitem__, words))
