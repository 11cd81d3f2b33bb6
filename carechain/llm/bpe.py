"""Byte-pair encoding and decoding from a tokenizer file.

The encoder walks each word from left to right.  An automaton gives the longest token at every
position; a token is accepted when merging would leave it and the token before it side by side, which
a table of merges decides.  Otherwise a shorter token is tried, and then the one before is taken back.
Positions known to lead nowhere are not tried again, so the time is linear in the word, and the result
equals that of merging pairs by rank.  Decoding copies token strings out of one buffer by an offset table.

Supports files with word-end tokens and without a decoder: NFC, lower case, white space dropped.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORD_END = "</w>"
# How the vocabulary writes bytes: printable ones as themselves, the others from U+0100 on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_OTHER = [b for b in range(256) if b not in set(_PRINTABLE)]
BYTES = {b: chr(b) for b in _PRINTABLE} | {0x100 + k: chr(b) for k, b in enumerate(_OTHER)}
_SEPARATORS = re.compile("[\x1c-\x1f]")   # str.split() takes these for white space, the tokenizer does not
FINAL = 0x100    # added to the last byte of a word: the byte joined with the word end
CACHED_WORDS = 200_000
KNOWN_PAIRS = 200_000


class Encoder:
    """Exact BPE for one tokenizer file."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        vocabulary = spec["model"]["vocab"]
        self.ids = {self._symbols(token): i for token, i in vocabulary.items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.words = regex.compile(next(p["pattern"]["Regex"] for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")).findall
        self.merged, self.parts = {}, {}
        rank = {}
        for k, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            a, b = vocabulary[left], vocabulary[right]
            made = vocabulary[left + right]
            self.merged[a, b] = made
            self.parts.setdefault(made, (a, b))
            rank.setdefault(made, k)
        if [made for made, _ in sorted(rank.items(), key=lambda x: x[1])] != sorted(rank):
            raise ValueError("token ids must follow the order of merges")
        self.automaton = ahocorasick.Automaton()
        for symbols, i in self.ids.items():
            self.automaton.add_word(symbols, i)
        self.automaton.make_automaton()
        self.length = {i: len(symbols) for symbols, i in self.ids.items()}
        self.packed = {i: i.to_bytes(4, "little") for i in self.length}
        self.shorter = {}
        for symbols, i in self.ids.items():
            self.shorter[i] = next((self.ids[symbols[:n]] for n in range(len(symbols) - 1, 0, -1) if symbols[:n] in self.ids), None)
        self.apart: dict[tuple[int, int], bool] = {}
        self.cache = _Cache(self.encode_run)
        strings = {i: t for t, i in vocabulary.items()} | {i: t for t, i in self.special.items()}
        pieces = [(strings.get(i, "") + " ").encode() for i in range(max(strings) + 1)]
        self.piece_lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        self.piece_starts = np.concatenate([[0], np.cumsum(self.piece_lengths)[:-1]])
        self.piece_bytes = np.frombuffer(b"".join(pieces), np.uint8)

    @staticmethod
    def _symbols(token: str) -> str:
        """A vocabulary string with one character per byte."""
        body = token.removesuffix(WORD_END)
        plain = body.translate(BYTES)
        return plain if body == token or not body else plain[:-1] + chr(ord(plain[-1]) + FINAL)

    def side_by_side(self, left: int, right: int) -> bool:
        """Whether merging by rank leaves the tokens apart when their texts stand next to each other.

        Undoes merges from the latest back.  A pair met on the way that merges earlier than the
        merges still standing would have joined across the border.
        """
        known = self.apart.get((left, right))
        if known is not None:
            return known
        a, b, limit, apart = left, right, 1 << 62, True
        while True:
            made = self.merged.get((a, b))
            if made is not None and made < limit:
                apart = False
                break
            # Undo the later of the two merges; one on the left wins ties by standing first.
            a_parts, b_parts = self.parts.get(a), self.parts.get(b)
            if a_parts and (a > b or not b_parts):
                limit, a = a, a_parts[1]
            elif b_parts:
                limit, b = b + 1, b_parts[0]
            else:
                break
        if len(self.apart) >= KNOWN_PAIRS:
            self.apart.clear()
        self.apart[left, right] = apart
        return apart

    def encode_symbols(self, symbols: str) -> list[int]:
        """Token ids of one word, given as symbols of the vocabulary."""
        matches = self.automaton.iter_long
        longest = [token for _, token in matches(symbols)]
        # Most often the longest token each time is right; otherwise go on from the first pair that is not.
        apart = self.apart
        for k in range(1, len(longest)):
            pair = longest[k - 1], longest[k]
            if not (apart[pair] if pair in apart else self.side_by_side(*pair)):
                break
        else:
            return longest
        length, shorter = self.length, self.shorter
        out, token, dead, end = longest[:k], shorter[longest[k]], set(), len(symbols)
        at = sum([length[t] for t in out])
        while True:
            while token is not None:
                pair = out[-1] if out else None, token
                if at + length[token] not in dead and (
                        not out or (apart[pair] if pair in apart else self.side_by_side(*pair))):
                    break
                token = shorter[token]
            if token is None:
                dead.add(at)
                token = out.pop()
                at -= length[token]
                token = shorter[token]
            else:
                out.append(token)
                at += length[token]
                if at == end:
                    return out
                token = next(matches(symbols, at))[1]

    def encode_word(self, word: str) -> bytes:
        symbols = word.encode().decode("latin-1")
        return b"".join(map(self.packed.__getitem__, self.encode_symbols(symbols[:-1] + chr(ord(symbols[-1]) + FINAL))))

    def encode_run(self, run: str) -> bytes:
        """Ids of a text without white space; a run of letters is one word."""
        if run.isalpha():
            return self.encode_word(run)
        words = self.words(run)
        return self.encode_word(run) if words == [run] else b"".join(map(self.cache.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """Ids of a text as little-endian unsigned 32-bit integers; special tokens in it count as such."""
        parts = self.special_pattern.split(text) if self.special_pattern and "<|" in text else [text]
        out = []
        for k, part in enumerate(parts):
            if k % 2:
                out.append(np.uint32(self.special[part]).astype("<u4").tobytes())
            elif part:
                # Lower-casing goes character by character: no special form for a final sigma.
                part = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
                # No word spans white space, so whole runs between it can be looked up.
                runs = self.words(part) if _SEPARATORS.search(part) else part.split()
                out += map(self.cache.__getitem__, runs)
        return b"".join(out)

    def decode(self, ids: bytes) -> bytes:
        """The token strings in UTF-8, a space between them."""
        ids = np.frombuffer(ids, "<u4")
        out = []
        for at in range(0, len(ids), 1 << 16):
            part = ids[at:at + (1 << 16)]
            lengths = self.piece_lengths[part]
            ends = np.cumsum(lengths)
            out.append(self.piece_bytes[np.repeat(self.piece_starts[part] - ends + lengths, lengths) + np.arange(ends[-1])].tobytes())
        return b"".join(out)[:-1]


class _Cache(dict):
    """Results of ``make`` by text; starts over when full, so memory stays bounded."""

    def __init__(self, make: Callable[[str], bytes]):
        super().__init__()
        self.make = make

    def __missing__(self, text: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        made = self.make(text)
        if len(text) < 64:
            self[text] = made
        return made


@lru_cache(maxsize=2)
def _encoder(key: str, shared) -> Encoder:
    return Encoder(shared.value)


def tokenize(docs: DataFrame, tokenizer_file: str, digests: bool = False) -> DataFrame:
    """Encode every text of ``docs`` (doc_id, text) and decode it again.

    Returns (doc_id, n_tokens, ids, decoded): the ids packed as little-endian unsigned 32-bit integers,
    and the decoded text.  With ``digests`` the SHA-256 of both instead: (doc_id, n_tokens, ids_sha256,
    decoded_sha256).  Null counts as an empty text and gives no tokens.  Repeated rows are encoded one
    by one; other columns are ignored.  ``tokenizer_file`` is read once, where the job is started.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        content = file.read()
    key = hashlib.sha256(content.encode()).hexdigest()
    shared = docs.sparkSession.sparkContext.broadcast(content)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(key, shared)
        for batch in batches:
            for at in range(0, len(batch), 256):
                part = batch.slice(at, 256)
                ids = [encoder.encode(text.as_py() or "") for text in part.column(1)]
                decoded = [encoder.decode(x) for x in ids]
                columns = [part.column(0), pa.array([len(x) // 4 for x in ids], pa.int64())]
                if digests:
                    columns += [pa.array([hashlib.sha256(x).hexdigest() for x in y], pa.string()) for y in (ids, decoded)]
                else:
                    columns += [pa.array(ids, pa.binary()), pa.array([x.decode() for x in decoded], pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "n_tokens", *(["ids_sha256", "decoded_sha256"] if digests else ["ids", "decoded"])]
    kinds = "ids_sha256 string, decoded_sha256 string" if digests else "ids binary, decoded string"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(rows, f"doc_id long, n_tokens long, {kinds}")
