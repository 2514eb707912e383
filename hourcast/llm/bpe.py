"""Byte-level BPE encoding and decoding by speculation and verification.

A word's greedy longest matches are proposed as its tokens. They are its BPE encoding exactly when no
pair of neighbours would have merged differently, so every adjacent pair is tested, for all new words
at once. Only words with a failing pair go through the merges one by one.
"""

from __future__ import annotations

import hashlib
import json
import re
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column

from hourcast.llm.texts import flat_bytes, text_function

OTHER, LETTER, DIGIT, SPACE = range(4)
NEVER = np.int64(1) << 40
BETWEEN = "Ā"
KNOWN_WORDS = 400_000


def byte_characters() -> dict[str, int]:
    """The characters that stand for bytes in the vocabulary file: printable Latin-1 ones for themselves,
    characters from U+0100 on for the rest, in order."""
    own = [b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(rest)}


def character_kinds() -> np.ndarray:
    """The kind of every code point: letter, number, white space or other."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(chr(c) if not 0xD800 <= c < 0xE000 else "\0" for c in range(0x110000))
    for kind, pattern in ((LETTER, r"\p{L}+"), (DIGIT, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, every):
            kinds[run.start() : run.end()] = kind
    return kinds


class Vocabulary:
    """Tokens and merges of a byte-level BPE file, as arrays over token ids."""

    def __init__(self, specification: str):
        spec = json.loads(specification)
        byte_of = byte_characters()
        ids = spec["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.bytes = [b""] * size
        for token, i in ids.items():
            self.bytes[i] = token.encode() if token in self.special else bytes(byte_of[c] for c in token)
        for token, i in self.special.items():
            self.bytes[i] = token.encode()
        self.of_byte = np.zeros(256, np.int64)
        for character, b in byte_of.items():
            self.of_byte[b] = ids[character]

        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        left, right = (np.array([ids[p[side]] for p in pairs], np.int64) for side in (0, 1))
        self.merged = np.array([ids[a + b] for a, b in pairs], np.int64)
        self.index_pairs(left << 32 | right)
        self.made_at = np.full(size, -1, np.int64)  # rank of the merge that makes a token; -1 for single bytes
        self.left, self.right = np.zeros(size, np.int64), np.zeros(size, np.int64)
        self.made_at[self.merged], self.left[self.merged], self.right[self.merged] = np.arange(len(pairs)), left, right

        # A token that its own halves would not form never occurs in an encoding, so it is never proposed.
        formed = self.compatible(left, right, self.made_at[self.merged])
        self.longest = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i in chain(self.of_byte.tolist(), self.merged[formed].tolist()):
            self.longest.add_word(self.bytes[i].decode("latin-1"), i)
        self.longest.make_automaton()
        lengths = np.array([len(b) for b in self.bytes], np.int64)
        self.ends = np.cumsum(lengths)
        self.lengths = lengths
        self.flat = np.frombuffer(b"".join(self.bytes), np.uint8)

    def index_pairs(self, keys: np.ndarray) -> None:
        """A hash table of the merges, about a tenth full: a taken slot passes a key on to the next."""
        self.shift = np.uint64(64 - int(len(keys) * 8).bit_length())
        self.slots = np.full((1 << 64 - int(self.shift)) + len(keys), -1, np.int64)
        self.ranks = np.full(len(self.slots), NEVER, np.int64)
        todo, slot = np.arange(len(keys)), self.slot(keys)
        while todo.size:
            free = self.slots[slot] < 0
            _, first = np.unique(np.where(free, slot, -1 - slot), return_index=True)
            won = first[free[first]]
            self.slots[slot[won]], self.ranks[slot[won]] = keys[todo[won]], todo[won]
            lost = np.ones(len(todo), bool)
            lost[won] = False
            todo, slot = todo[lost], slot[lost] + 1

    def slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> self.shift).astype(np.int64)

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of tokens, NEVER where there is none."""
        keys = a << 32 | b
        slot = self.slot(keys)
        held = self.slots[slot]
        ranks = np.where(held == keys, self.ranks[slot], NEVER)
        todo = np.flatnonzero((held != keys) & (held >= 0))
        slot = slot[todo]
        while todo.size:
            slot = slot + 1
            held = self.slots[slot]
            hit = held == keys[todo]
            ranks[todo[hit]] = self.ranks[slot[hit]]
            go_on = ~hit & (held >= 0)
            todo, slot = todo[go_on], slot[go_on]
        return ranks

    def compatible(self, a: np.ndarray, b: np.ndarray, until: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether tokens a and b stay apart when their joined bytes are merged up to rank ``until``.

        Goes back in time from the finished tokens: the later made of the two is split, and the parts
        that then face each other must not have had an earlier merge of their own. Of equal merges the
        leftmost comes first.
        """
        apart = self.rank(a, b) >= until
        todo = np.flatnonzero(apart)
        a, b = a[todo], b[todo]
        while todo.size:
            made_a, made_b = self.made_at[a], self.made_at[b]
            split_a = made_a > made_b
            limit = np.maximum(made_a, made_b)
            a, b = np.where(split_a, self.right[a], a), np.where(split_a, b, self.left[b])
            whole = limit < 0
            rank = self.rank(a, b)
            good = whole | (rank > limit) | (split_a & (rank == limit))
            apart[todo[~good]] = False
            go_on = good & ~whole
            todo, a, b = todo[go_on], a[go_on], b[go_on]
        return apart

    def merge(self, tokens: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Exact merging of the single-byte ``tokens`` of many words: in each round every word makes its
        lowest-ranked merge wherever it occurs, from left to right."""
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while tokens.size:
            inside = words[1:] == words[:-1]
            rank = np.append(np.where(inside, self.rank(tokens[:-1], tokens[1:]), NEVER), NEVER)
            first = np.flatnonzero(np.append(True, ~inside))
            best = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(tokens))))
            ended = best == NEVER
            done.append((tokens[ended], words[ended]))
            at = np.flatnonzero((rank == best) & ~ended)
            run = np.append(True, np.diff(at) != 1)  # overlapping places, as in "aaa"
            in_run = np.arange(len(at)) - np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[in_run % 2 == 0]
            tokens = tokens.copy()
            tokens[at] = self.merged[rank[at]]
            stay = ~ended
            stay[at + 1] = False
            tokens, words = tokens[stay], words[stay]
        tokens, words = (np.concatenate([d[i] for d in done]) if done else tokens for i in (0, 1))
        order = np.argsort(words, kind="stable")
        return tokens[order], words[order]

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes of the tokens, one after the other."""
        lengths = self.lengths[ids]
        ends = np.cumsum(lengths)
        return self.flat[np.repeat(self.ends[ids] - ends, lengths) + np.arange(ends[-1] if len(ends) else 0)].tobytes()


class Encoder:
    """Encodes texts, remembering the tokens of up to about KNOWN_WORDS words.

    All steps run over the characters or words of many texts at once. Words are looked up by a random
    linear hash and then compared byte by byte; should two words ever share a hash, others are drawn.
    """

    def __init__(self, specification: str):
        self.vocabulary = Vocabulary(specification)
        self.special = {text.encode(): i for text, i in self.vocabulary.special.items()}
        self.find_special = re.compile(b"|".join(map(re.escape, sorted(self.special, key=len, reverse=True)))).finditer
        self.kinds = character_kinds()
        self.random = np.random.default_rng(0)
        self.forget()

    def forget(self) -> None:
        self.weights = self.random.integers(1 << 63, size=256, dtype=np.uint64)
        self.places = self.random.integers(1 << 63, size=64, dtype=np.uint64)
        self.hashes, self.numbers = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.known = np.empty(0, np.uint8)  # bytes of the known words, one after the other
        self.known_at, self.tokens, self.tokens_at = np.zeros(1, np.int64), np.empty(0, np.int64), np.zeros(1, np.int64)

    def word_starts(self, flat: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where words start in the bytes ``flat`` of texts that start at ``at``.

        A run of letters, of digits or of other signs is a word, with one blank before it. White space
        before such a word gives up its last character; an apostrophe that starts a word takes one of
        seven endings with it. A special token is a word of its own, which parts the text around it.
        """
        raw = flat.tobytes()
        special = [m.span() for m in self.find_special(raw)] if self.special else []
        special = [(a, b) for a, b in special if np.searchsorted(at, a, "right") == np.searchsorted(at, b - 1, "right")]
        points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
        kind = self.kinds[points]
        byte_at = np.flatnonzero((flat & 0xC0) != 0x80)
        cuts = np.unique(np.concatenate([at[:-1], np.array(special, np.int64).ravel()]))
        cuts = np.searchsorted(byte_at, cuts[cuts < len(flat)])

        start = np.append(True, kind[1:] != kind[:-1])
        cut = np.zeros(len(points), bool)
        cut[cuts] = True
        after = np.flatnonzero((kind[1:] != SPACE) & (kind[:-1] == SPACE) & ~cut[1:]) + 1
        start[after - 1] = True
        start[after] = points[after - 1] != ord(" ")
        start |= cut

        quote = np.flatnonzero((points == ord("'")) & start)
        quote = quote[cut[quote] | (kind[quote - 1] != OTHER)]
        padded = np.append(points, [0, 0, 0])
        ended = np.append(cut, [True] * 3)
        one, two = padded[quote + 1], padded[quote + 2]
        short = np.isin(one, [ord(c) for c in "stmd"]) & ~ended[quote + 1]
        long = np.isin(one << 8 | two, [ord(a) << 8 | ord(b) for a, b in ("re", "ve", "ll")]) & (two < 256)
        long &= ~ended[quote + 1] & ~ended[quote + 2]
        for taken, size in ((quote[short], 2), (quote[long], 3)):
            start[taken + 1] = False
            follow = taken + size
            follow = follow[follow < len(start)]
            # White space after the ending has its starts already.
            start[follow[(kind[follow] != SPACE)]] = True
        starts = byte_at[start]
        for a, b in special:
            starts = starts[(starts <= a) | (starts >= b)]
        return starts

    def learn(self, flat: np.ndarray, first: np.ndarray, lengths: np.ndarray) -> None:
        """Adds the tokens of new words, which start at ``first`` in ``flat``."""
        v = self.vocabulary
        letters = flat.tobytes().decode("latin-1")
        spelled = [letters[a:b] for a, b in zip(first.tolist(), (first + lengths).tolist())]
        ends = np.cumsum(lengths + 1) - 2  # of each word's last byte, when words are joined
        found = np.fromiter(chain.from_iterable(v.longest.iter_long(BETWEEN.join(spelled))), np.int64).reshape(-1, 2)
        tokens, word = found[:, 1], np.searchsorted(ends, found[:, 0])

        fails = np.bincount(word, v.lengths[tokens], len(spelled)) != lengths
        inner = np.flatnonzero(word[1:] == word[:-1])
        pairs, which = np.unique(tokens[inner] << 32 | tokens[inner + 1], return_inverse=True)
        apart = v.compatible(pairs >> 32, pairs & 0xFFFFFFFF)
        fails[word[inner[~apart[which]]]] = True

        again = np.flatnonzero(fails)
        raw = np.frombuffer("".join([spelled[i] for i in again]).encode("latin-1"), np.uint8)
        exact, exact_word = v.merge(v.of_byte[raw], np.repeat(again, lengths[again]))
        good = ~fails[word]
        tokens, word = np.concatenate([tokens[good], exact]), np.concatenate([word[good], exact_word])
        for text, i in self.special.items():
            for own in np.flatnonzero(lengths == len(text)):
                if spelled[own].encode("latin-1") == text:
                    tokens, word = np.append(tokens[word != own], i), np.append(word[word != own], own)
        self.tokens = np.concatenate([self.tokens, tokens[np.argsort(word, kind="stable")]])
        counts = np.bincount(word, minlength=len(spelled))
        self.tokens_at = np.append(self.tokens_at, self.tokens_at[-1] + np.cumsum(counts))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all texts in one array, and the n + 1 offsets of the texts in it."""
        flat, at = flat_bytes(texts)
        if not len(flat):
            return np.empty(0, np.uint32), np.zeros(len(at), np.int64)
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        starts = self.word_starts(flat, at)
        lengths = np.diff(np.append(starts, len(flat)))
        if (longest := int(lengths.max())) > len(self.places):
            self.places = np.append(self.places, self.random.integers(1 << 63, size=longest, dtype=np.uint64))
        byte = np.arange(len(flat))
        hashes = np.add.reduceat(self.weights[flat] * self.places[byte - np.repeat(starts, lengths)], starts)
        different, where, which = np.unique(hashes, return_index=True, return_inverse=True)

        near = np.searchsorted(self.hashes, different)
        new = np.append(self.hashes, 0)[near] != different if len(self.hashes) else np.ones(len(different), bool)
        new |= near == len(self.hashes)
        if new.any():
            own = where[new]
            self.learn(flat, starts[own], lengths[own])
            span = np.repeat(starts[own] - (np.cumsum(lengths[own]) - lengths[own]), lengths[own])
            self.known = np.append(self.known, flat[span + np.arange(len(span))])
            self.known_at = np.append(self.known_at, self.known_at[-1] + np.cumsum(lengths[own]))
            self.numbers = np.insert(self.numbers, near[new], np.arange(len(own)) + len(self.numbers))
            self.hashes = np.insert(self.hashes, near[new], different[new])
            near = np.searchsorted(self.hashes, different)
        word = self.numbers[near][which]

        same = np.array_equal(np.diff(self.known_at)[word], lengths)
        if not same or (self.known[byte + np.repeat(self.known_at[word] - starts, lengths)] != flat).any():
            self.forget()
            return self.encode(texts)
        counts = np.diff(self.tokens_at)[word]
        ends = np.cumsum(counts)
        ids = self.tokens[np.repeat(self.tokens_at[word] - (ends - counts), counts) + np.arange(ends[-1])]
        return ids.astype(np.uint32), np.append(0, ends)[np.searchsorted(starts, at)]


@lru_cache(maxsize=2)
def encoder(specification: str) -> Encoder:
    """One encoder for each Python process and vocabulary."""
    return Encoder(specification)


def read_specification(path: str) -> str:
    """The vocabulary file's text. It is sent to the executors, which need no such file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def token_digests(texts: Column, specification: str) -> Column:
    """Encodes each text, decodes its tokens again, and describes both.

    Returns a struct: ``n_tokens``; ``ids_sha256`` of the ids as little-endian unsigned 32-bit integers;
    ``decoded_sha256`` of the decoded text in UTF-8. A null text counts as empty; special tokens written
    out in a text are encoded as such.
    """

    def digests(part: pa.Array) -> pa.Array:
        encode = encoder(specification)
        ids, at = encode.encode(part)
        hexes, decoded = [], []
        for first, last in zip(at[:-1].tolist(), at[1:].tolist()):
            own = ids[first:last]
            hexes.append(hashlib.sha256(own.astype("<u4").tobytes()).hexdigest())
            text = encode.vocabulary.decode(own).decode("utf-8", "replace")
            decoded.append(hashlib.sha256(text.encode()).hexdigest())
        return pa.StructArray.from_arrays(
            [pa.array(np.diff(at), pa.int64()), pa.array(hexes, pa.string()), pa.array(decoded, pa.string())],
            ["n_tokens", "ids_sha256", "decoded_sha256"])

    return text_function(digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")(texts)


def token_ids(texts: Column, specification: str) -> Column:
    """The token ids of each text, as an array of ints; a null text has none."""

    def encoded(part: pa.Array) -> pa.Array:
        ids, at = encoder(specification).encode(part)
        return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(ids.astype(np.int32)))

    return text_function(encoded, "array<int>")(texts)
