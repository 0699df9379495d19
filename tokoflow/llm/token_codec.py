"""Byte-pair encoding and decoding with the vocabulary of a tokenizer file.

A byte-pair encoder merges neighbouring tokens in the order of a merge list.
Its result is found here from left to right: at each place the longest token
that matches is taken, if merging could really leave it beside the token
before it; else the next shorter one, and where none fits, the token before is
given up. Matches come from an Aho-Corasick automaton over the vocabulary.
Whether two tokens can stand side by side depends on them alone and is
remembered. A place once given up is never tried again, so the time grows with
the length of the text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

# Letters of distinct words whose tokens a Python process remembers at a time.
REMEMBERED_LETTERS = 1 << 22
REMEMBERED_PAIRS = 1 << 18
# Rows whose tokens are held at once.
ROWS = 256
NEVER = 1 << 62
# Latin letters and signs, which every normaliser treats one by one, and words
# that have others. Nothing is joined across ASCII white space.
LATIN = range(0x250)
OTHER_WORD = re.compile(r"([^ \t-\r]*[^\x00-\u024f][^ \t-\r]*)")


class TokenCodec:
    """Encoder and decoder for a vocabulary file of the ``tokenizers`` library.

    The file must normalise letters one by one or with the marks after them,
    then split words by one pattern, dropping white space, and write bytes as
    letters; its model must be a byte-pair model without dropout.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model, added = content["model"], content["added_tokens"]
        self.ending = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.special = {token["content"]: token["id"] for token in added}
        self.prepare = Tokenizer.from_file(path)
        self.is_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")" if added else r"(?!)()")
        normal = self.prepare.normalizer.normalize_str
        self.normal_latin = {letter: normal(chr(letter)) for letter in LATIN}
        as_letters = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self.latin_bytes = {ord(letter): as_letters(letter)[0][0] for letter in set("".join(self.normal_latin.values()))}
        self.pattern = regex.compile(content["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        # Each merge: its parts, and its place in the order of merges.
        self.merges = {}
        self.parts = {}
        for order, (left, right) in enumerate(model["merges"]):
            pair = self.ids[left], self.ids[right]
            self.merges[pair] = order
            self.parts.setdefault(self.ids[left + right], (*pair, order))
        self.beside = lru_cache(REMEMBERED_PAIRS)(self.can_stand_beside)
        # A token whose own text is merged into others is never found whole.
        found = set(self.ids.values()) - set(self.parts)
        found.update(number for number, (left, right, order) in self.parts.items()
                     if left in found and right in found and self.can_stand_beside(left, right, order))
        texts = {self.marked(token): number for token, number in self.ids.items() if number in found}
        self.matches = ahocorasick.Automaton()
        self.starts = {}
        for text, number in texts.items():
            self.matches.add_word(text, number)
            for end in range(1, len(text) + 1):
                self.starts.setdefault(text[:end], -1)
            self.starts[text] = number
        self.matches.make_automaton()
        self.lengths = {number: len(text) for text, number in texts.items()}
        self.longest = max(self.lengths.values())
        # The next shorter token that a token starts with, and the longest one that any start of a token has.
        self.shorter = {}
        for text in sorted(self.starts, key=len):
            before = self.starts.get(text[:-1], -1)
            if self.starts[text] < 0:
                self.starts[text] = before
            else:
                self.shorter[self.starts[text]] = before
        self.known: dict[str, tuple[int, ...]] = {}
        self.letters = 0
        self.other_tokens = lru_cache(1 << 14)(self.encode_other)
        self.offsets, self.pieces = self.offset_table(self.ids | self.special)

    def marked(self, token: str) -> str:
        """A token with the word ending as a single character."""
        return token.removesuffix(self.ending) + "\n" if self.ending and token.endswith(self.ending) else token

    def spine(self, token: int, side: int, until: int) -> list[tuple[int, int]]:
        """Tokens that stood at one side of ``token`` while it was merged, each with the merge that ended it."""
        found = [(token, until)]
        while token in self.parts:
            until, token = self.parts[token][2], self.parts[token][side]
            found.append((token, until))
        return found

    def can_stand_beside(self, left: int, right: int, until: int = NEVER) -> bool:
        """Whether no merge before ``until`` joins what stands on both sides of the border of two tokens."""
        before, after = self.spine(left, 1, until), self.spine(right, 0, until)
        at = to = 0
        while True:
            (first, first_ends), (second, second_ends) = before[at], after[to]
            # Of equal merges the one further left comes first.
            if self.merges.get((first, second), NEVER) < min(first_ends, second_ends + 1):
                return False
            first_starts = self.parts[first][2] if first in self.parts else -1
            second_starts = self.parts[second][2] if second in self.parts else -1
            if first_starts < 0 and second_starts < 0:
                return True
            # Go back to before the later of the two was merged. The same merge
            # on both sides was done on the left first, so the right one is undone first.
            if first_starts > second_starts:
                at += 1
            else:
                to += 1

    def encode_pieces(self, pieces: list[str]) -> Iterator[list[int]]:
        """Tokens of each piece of text, its bytes written as letters."""
        end_mark = "\n" if self.ending else ""
        # One pass finds the longest matches of all pieces, one after the other.
        matches = self.matches.iter_long("\n".join(pieces) + "\n")
        last, token = next(matches, (NEVER, -1))
        edge = -1
        for piece in pieces:
            edge += len(piece) + 1
            tokens = []
            while last <= edge:
                tokens.append(token)
                last, token = next(matches, (NEVER, -1))
            yield self.settle(piece + end_mark, tokens)

    def settle(self, text: str, tokens: list[int]) -> list[int]:
        """The merged tokens of ``text``, starting from its longest matches ``tokens``."""
        lengths, shorter, beside = self.lengths, self.shorter, self.beside
        fitting = 1
        while fitting < len(tokens) and beside(tokens[fitting - 1], tokens[fitting]):
            fitting += 1
        chosen = tokens[:fitting]
        at = sum(map(lengths.__getitem__, chosen))
        given_up = set()
        token = shorter[tokens[fitting]] if fitting < len(tokens) else None
        while at < len(text) or token is not None:
            if token is None:
                start = text[at:at + self.longest]
                token = self.starts.get(start[:self.matches.longest_prefix(start)], -1)
            while token >= 0 and (at + lengths[token] in given_up or chosen and not beside(chosen[-1], token)):
                token = shorter[token]
            if token >= 0:
                chosen.append(token)
                at += lengths[token]
                token = None
            elif chosen:
                given_up.add(at)
                token = chosen.pop()
                at -= lengths[token]
                token = shorter[token]
            else:
                raise ValueError(f"the vocabulary has no tokens for {text!r}")
        return chosen

    def encode_other(self, word: str) -> tuple[int, ...]:
        """Tokens of a word with letters that are not Latin."""
        normal = self.prepare.normalizer.normalize_str(word)
        pieces = [piece for piece, _ in self.prepare.pre_tokenizer.pre_tokenize_str(normal)]
        return tuple(chain.from_iterable(self.encode_pieces(pieces)))

    def encode_latin(self, text: str) -> list[tuple[int, ...]]:
        """Tokens of each piece of a text in Latin letters."""
        pieces = self.pattern.findall(text.translate(self.normal_latin))
        if self.letters > REMEMBERED_LETTERS:
            self.known, self.letters = {}, 0
        new = list(set(pieces).difference(self.known))
        self.known.update(zip(new, map(tuple, self.encode_pieces([p.translate(self.latin_bytes) for p in new]))))
        self.letters += sum(map(len, new))
        return list(map(self.known.__getitem__, pieces))

    def encode(self, text: str) -> np.ndarray:
        """Tokens of a whole text."""
        found: list[tuple[int, ...]] = []
        for part in self.is_special.split(text):
            if part in self.special:
                found.append((self.special[part],))
                continue
            for at, stretch in enumerate(OTHER_WORD.split(part)):
                if at % 2:
                    found.append(self.other_tokens(stretch))
                elif stretch:
                    found.extend(self.encode_latin(stretch))
        return np.fromiter(chain.from_iterable(found), "<u4")

    @staticmethod
    def offset_table(ids: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens in one array of bytes, a space after each, and where each starts."""
        texts = [b""] * (max(ids.values(), default=-1) + 1)
        for token, number in ids.items():
            texts[number] = token.encode() + b" "
        return np.cumsum([0, *map(len, texts)]), np.frombuffer(b"".join(texts), np.uint8)

    def decode(self, tokens: np.ndarray) -> str:
        """Texts of the tokens, joined by spaces, as a vocabulary without a decoder gives them."""
        start = self.offsets[tokens]
        length = self.offsets[tokens.astype(np.int64) + 1] - start
        # Bytes of one token follow each other; each next token jumps to its own start.
        place = np.repeat(start - np.concatenate(([0], length.cumsum()[:-1])), length) + np.arange(length.sum())
        return self.pieces[place][:-1].tobytes().decode()


@lru_cache(2)
def load_codec(path: str) -> TokenCodec:
    """The codec of a vocabulary file, built once per Python process."""
    return TokenCodec(path)


def encode_documents(docs: DataFrame, path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokens of every text, and what they decode to.

    ``path`` is a tokenizer file that every executor can read. Returns the id,
    ``ids`` (the tokens as little-endian unsigned 32-bit integers) and
    ``decoded``. The strings of special tokens are found in the text, none are
    added. A null text is encoded as an empty one, which has no tokens.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = load_codec(path)
        for batch in batches:
            for start in range(0, len(batch), ROWS):
                part = batch.slice(start, ROWS)
                tokens = [codec.encode(content or "") for content in part.column(1).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([own.tobytes() for own in tokens], pa.binary()),
                     pa.array(map(codec.decode, tokens), pa.string())], [doc_id, "ids", "decoded"])

    kind = dict(docs.dtypes)[doc_id]
    return docs.select(doc_id, text).mapInArrow(encode, f"`{doc_id}` {kind}, ids binary, decoded string")
