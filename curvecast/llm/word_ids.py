"""Token ids of whole texts from a tokenizer file, word by word through a bounded memory of words seen."""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

# A space with white space beside it may belong to a longer token, so such texts are cut only where it cannot.
BESIDE_SPACE = re.compile(r"\s |  | \s")
LONE_SPACE = re.compile(r"(?<=\S) (?=\S)")
LONE_BREAK = re.compile(r"(?<=\S)\n(?=\S)")

# Letters that no normalisation recombines, then any marks but apostrophes: the tokenizer splits these the same way.
PLAIN_WORD = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")


def byte_letters() -> dict[int, str]:
    """The letter by which byte-level vocabularies write each byte: itself if printable, else one from 256 up."""
    own = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {b: chr(b if b in own else next(spare)) for b in range(256)}


class WordIds(dict):
    """Maps a word to its ids as little-endian unsigned 32-bit bytes, asking the tokenizer on first sight.

    lead goes before the word ("" or a space).  At most limit words of up to
    longest characters are remembered; longer ones are encoded each time.
    """

    def __init__(self, tokenizer, lead: str, lower: bool, limit: int = 1_000_000, longest: int = 48):
        super().__init__()
        self.tokenizer, self.merge, self.lead, self.lower = tokenizer, tokenizer.model.tokenize, lead, lower
        self.limit, self.longest, self.letters = limit, longest, byte_letters()
        self.spelled_lead = lead.translate(self.letters)
        self.marks = lru_cache(10_000)(self.merged)

    def merged(self, part: str, lead: str = "") -> bytes:
        """Ids of one run of letters, or of marks, straight from the merge table."""
        if not part.isascii():
            part = part.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.merge(lead + part)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(word) > self.longest:
            return self.whole(word)
        if word.isascii() and word.isalpha():
            ids = self.merged(word.lower() if self.lower else word, self.spelled_lead)
        elif plain := PLAIN_WORD.fullmatch(word):
            letters, marks = plain.groups()
            ids = self[letters] + self.marks(marks) if marks else self.merged(letters.lower() if self.lower else letters, self.spelled_lead)
        else:
            ids = self.whole(word)
        if len(self) >= self.limit:
            self.clear()
        self[word] = ids
        return ids

    def whole(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(self.lead + word, add_special_tokens=False).ids).tobytes()


class TextEncoder:
    """Ids of a text exactly as the tokenizer gives them for the whole text.

    keeps_space says that the vocabulary joins a space to the word after it;
    else white space only separates words.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.encode_special_tokens = True
        ids = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self.keeps_space = len(ids("a b")) != len(ids("a  b"))
        self.first = WordIds(tokenizer, "", ids("A") == ids("a"))
        self.later = WordIds(tokenizer, " ", self.first.lower) if self.keeps_space else self.first
        # A line break between two words stands alone, so the lines of a text can be encoded one by one.
        self.line_break = array("I", ids("\n")).tobytes()
        self.by_line = all(ids(f"{a}\n{b}") == ids(a) + ids("\n") + ids(b) for a in ("a", "a.", "1") for b in ("a", ".", "1"))

    def encode(self, text: str | None) -> bytes:
        if not text:
            return b""
        if self.by_line and "\n" in text:
            return self.line_break.join(map(self.encode_line, LONE_BREAK.split(text)))
        return self.encode_line(text)

    def encode_line(self, text: str) -> bytes:
        words = LONE_SPACE.split(text) if self.keeps_space and BESIDE_SPACE.search(text) else text.split(" ")
        return self.first[words[0]] + b"".join(map(self.later.__getitem__, words[1:]))


@lru_cache(maxsize=2)
def encoder(path: str) -> TextEncoder:
    """One encoder per worker process and file."""
    return TextEncoder(path)
