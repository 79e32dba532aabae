"""Byte-pair encoding as a streaming transducer, and decoding as an incremental state machine.

Applying a merge list from the lowest rank on needs the whole word. The transducer reads symbols from left to
right instead. It relies on two facts: a token sequence is the encoding of its text exactly when each pair of
neighbours is the encoding of their joined text, so every prefix has one possible last token; and when more
text follows, the encoding still has a token end within the last ``lookahead`` symbols, where ``lookahead`` is
the longest token that the merge list can build. Tokens before the point where the encodings of those recent
prefixes meet can't change any more and leave at once, so memory doesn't grow with the text.

Supports tokenizer files with NFC, lower case, a split pattern for words, byte-level symbols and a word-end
mark. A tokenizer file is small and of fixed size; it is read on the driver and broadcast.
"""

from __future__ import annotations

import codecs
import json
import re
import unicodedata
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Unicode white space for a character class; spelled out, as libraries disagree on control characters.
WHITE_SPACE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
PIECE_CHARS = 1 << 16
PIECE_IDS = 1 << 14
ROWS_AT_ONCE = 500
#: A worker remembers so many encoded runs of text without spaces, and as many from before.
REMEMBERED_RUNS = 200_000
LONGEST_REMEMBERED = 64
#: Pairs of tokens of which a worker remembers whether they can be neighbours.
REMEMBERED_PAIRS = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte value in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves, the others take the characters from U+0100 on in order.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(spare)) for b in range(256)]


class Vocabulary:
    """Token strings and ids of a tokenizer file."""

    def __init__(self, specification: str):
        self.spec = json.loads(specification)
        model = self.spec["model"]
        self.end = model.get("end_of_word_suffix") or ""
        self.ids: dict[str, int] = model["vocab"]
        self.added = {t["content"]: t["id"] for t in self.spec["added_tokens"]}
        self.tokens = [""] * (max([*self.ids.values(), *self.added.values()]) + 1)
        for token, i in (self.ids | self.added).items():
            self.tokens[i] = token
        self.symbols = byte_symbols()


class MergeTransducer(Vocabulary):
    """Encodes one word after another with the vocabulary and merge list of a tokenizer file."""

    def __init__(self, specification: str):
        super().__init__(specification)
        merges = self.spec["model"]["merges"]
        self.ranks = {tuple(m if isinstance(m, list) else m.split(" ")): i for i, m in enumerate(merges)}
        self.lookahead = max([1, *(len(self._symbols(a + b)) for a, b in self.ranks)])
        patterns = [p["pattern"]["Regex"] for p in self.spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.words = regex.compile(patterns[0].replace(r"\s", WHITE_SPACE)).findall
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, self.added)) + ")") if self.added else None
        self.lengths = self._lengths_by_start()
        self.packed = {token: i.to_bytes(4, "little") for token, i in (self.ids | self.added).items()}
        self.pairs: dict[int, bool] = {}  # by both ids in one number, which takes a third of the memory of strings
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _lengths_by_start(self) -> dict[str, tuple[int, ...]]:
        """For the next three symbols of a word, the lengths of the tokens that can start there, longest first."""
        lengths: dict[str, set[int]] = {}
        for token in self.ids:
            if not (self.end and token.endswith(self.end)):
                lengths.setdefault(token[:3], {1, 2}).add(len(token))
        return {start: tuple(sorted(found, reverse=True)) for start, found in lengths.items()}

    def _symbols(self, token: str) -> list[str]:
        if self.end and token.endswith(self.end) and token != self.end:
            token = token[: -len(self.end)]
            return [*token[:-1], token[-1] + self.end]
        return list(token)

    def merge(self, symbols: list[str]) -> list[str]:
        """The definition of the encoding: apply the lowest-ranked merge, leftmost first, until none applies."""
        while len(symbols) > 1:
            rank, i = min((self.ranks.get(pair, len(self.ranks)), i) for i, pair in enumerate(zip(symbols, symbols[1:])))
            if rank == len(self.ranks):
                break
            symbols = [*symbols[:i], symbols[i] + symbols[i + 1], *symbols[i + 2:]]
        return symbols

    def _fits(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` (or start a word, if ``left`` is empty)."""
        pair = (self.ids.get(left, -1) + 1) << 32 | self.ids[right]
        fits = self.pairs.get(pair)
        if fits is None:
            both = [left, right] if left else [right]
            fits = self.merge([s for t in both for s in self._symbols(t)]) == both
            if len(self.pairs) >= REMEMBERED_PAIRS:
                self.pairs.clear()
            self.pairs[pair] = fits
        return fits

    def encode_word(self, word: str) -> Iterator[str]:
        """Tokens of one word of byte symbols, each as soon as it is stable."""
        return iter(self._search(word)) if len(word) <= 4 * self.lookahead else self._stream(word)

    def _search(self, word: str) -> list[str]:
        """A word whose end is in sight: take the longest token that fits, and step back from dead ends."""
        ids, n = self.ids, len(word)
        path, position, tried = [""], 0, []
        while position < n:
            before = path[-1]
            rest = word[position:] + self.end
            if rest in ids and self._fits(before, rest):
                path.append(rest)
                break
            if len(tried) < len(path):
                tried.append(iter(self.lengths.get(word[position:position + 3], (2, 1))))
            for length in tried[-1]:
                token = word[position:position + length]
                if position + length < n and token in ids and self._fits(before, token):
                    path.append(token)
                    position += length
                    break
            else:
                tried.pop()
                position -= len(path.pop())
        return path[1:]

    def _stream(self, word: str) -> Iterator[str]:
        """A word of any length, with the last tokens of the recent prefixes as the only memory."""
        ids, lookahead, n = self.ids, self.lookahead, len(word)
        base, last = 0, [""]  # last[i]: the last token of the encoding of word[:base + i]
        for end in range(1, n + 1):
            mark = self.end if end == n else ""
            for start in range(max(base, end - lookahead), end):
                token = word[start:end] + mark
                if token in ids and self._fits(last[start - base], token):
                    last.append(token)
                    break
            if len(last) > 4 * lookahead and end < n:
                ends = set(range(end - lookahead + 1, end + 1))
                while len(ends) > 1:
                    latest = max(ends)
                    ends.remove(latest)
                    ends.add(latest - len(last[latest - base]))
                stable = ends.pop()
                yield from self._back(last, stable - base)
                last, base = last[stable - base:], stable
        yield from self._back(last, n - base)

    def _back(self, last: list[str], end: int) -> list[str]:
        tokens = []
        while end > 0:
            token = last[end]
            tokens.append(token)
            end -= len(token) - (len(self.end) if self.end and token.endswith(self.end) else 0)
        return tokens[::-1]

    def _ids_of(self, run: str) -> bytes:
        """Ids of a run without spaces, which is one word or a few; the runs seen last are remembered."""
        found = self.older.get(run)
        if found is None:
            words = self.words(run)
            if words == [run]:
                plain = run.isascii() and run.isprintable()
                symbols = run if plain else "".join([self.symbols[b] for b in run.encode()])
                found = b"".join([self.packed[t] for t in self.encode_word(symbols)])
            else:
                found = b"".join([self.known.get(w) or self._ids_of(w) for w in words])
        if len(run) <= LONGEST_REMEMBERED:
            if len(self.known) >= REMEMBERED_RUNS:
                self.older, self.known = self.known, {}
            self.known[run] = found
        return found

    def encode(self, text: str) -> Iterator[bytes]:
        """Token ids of a text as little-endian unsigned 32-bit integers, piece by piece."""
        for i, part in enumerate(self.added_pattern.split(text) if self.added_pattern else [text]):
            if i % 2:
                yield self.packed[part]
                continue
            for piece in pieces(part):
                piece = unicodedata.normalize("NFC", piece).replace("Σ", "σ").lower()
                runs = piece.split(" ")
                known = list(map(self.known.get, runs))
                yield b"".join([self._ids_of(run) if ids is None else ids for run, ids in zip(runs, known)])


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text before spaces or line feeds, where no word and no composed character can be split."""
    start = 0
    while len(text) - start > size:
        cut = max(text.rfind(" ", start + 1, start + size), text.rfind("\n", start + 1, start + size))
        if cut <= start:
            found = [i for i in (text.find(" ", start + size), text.find("\n", start + size)) if i >= 0]
            cut = min(found, default=len(text))
        yield text[start:cut]
        start = cut
    yield text[start:]


class Decoder:
    """Turns token ids into text piece by piece, holding back the bytes of an unfinished character.

    With ``words`` it gives the encoded text back, a space after each word. Otherwise it joins vocabulary
    strings by spaces, which is what tokenizer files without a decoder of their own ask for.
    """

    def __init__(self, vocabulary: Vocabulary, words: bool = False):
        self.separator = b"" if words else b" "
        self.bytes_of = [self._plain(t, vocabulary) if words else t.encode() for t in vocabulary.tokens]
        self.restart()

    @staticmethod
    def _plain(token: str, vocabulary: Vocabulary) -> bytes:
        if token in vocabulary.added:
            return token.encode()
        values = {symbol: value for value, symbol in enumerate(vocabulary.symbols)}
        word = token.removesuffix(vocabulary.end) if token != vocabulary.end else token
        return bytes(values[c] for c in word) + b" " * (word != token)

    def restart(self) -> None:
        self.state = codecs.getincrementaldecoder("utf-8")("replace")
        self.between = b""

    def feed(self, ids: Sequence[int]) -> str:
        if not len(ids):
            return ""
        joined = self.between + self.separator.join([self.bytes_of[i] for i in ids])
        self.between = self.separator
        return self.state.decode(joined)

    def finish(self) -> str:
        rest = self.state.decode(b"", True)
        self.restart()
        return rest

    def decode(self, ids: np.ndarray) -> str:
        parts = [self.feed(ids[i:i + PIECE_IDS].tolist()) for i in range(0, len(ids), PIECE_IDS)]
        return "".join([*parts, self.finish()])


#: What the last tasks of this worker found out about pairs of tokens, by tokenizer file: pairs and whether they fit.
_LEARNT: dict[int, tuple[np.ndarray, np.ndarray]] = {}


@contextmanager
def _borrowed_transducer(specification: str) -> Iterator[MergeTransducer]:
    """A transducer for one task. Afterwards only the learnt pairs stay, packed.

    Workers outlive their task and share the executor's memory with whatever runs next.
    """
    transducer = MergeTransducer(specification)
    pairs, fits = _LEARNT.get(hash(specification), (np.empty(0, np.int64), np.empty(0, bool)))
    transducer.pairs = dict(zip(pairs.tolist(), fits.tolist()))
    yield transducer
    _LEARNT.clear()
    _LEARNT[hash(specification)] = (np.fromiter(transducer.pairs, np.int64), np.fromiter(transducer.pairs.values(), bool))


def tokenize(docs: DataFrame, tokenizer_file: str, text_col: str = "text", decoded_col: str | None = None) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` to each document; all rows and other columns stay as they are.

    Ids are binary, little-endian unsigned 32-bit integers. Null text gives no ids, like empty text. With
    ``decoded_col`` the ids are also decoded again, the way tokenizer files without a decoder ask for.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        specification = docs.sparkSession.sparkContext.broadcast(file.read())
    decoded = [decoded_col] if decoded_col else []

    def encode_batches(batches: Iterator[pa.RecordBatch], transducer: MergeTransducer) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(transducer) if decoded else None
        for batch in (whole.slice(i, ROWS_AT_ONCE) for whole in batches for i in range(0, whole.num_rows, ROWS_AT_ONCE)):
            ids = [b"".join(transducer.encode(text.as_py() or "")) for text in batch[text_col]]
            texts = [pa.array([decoder.decode(np.frombuffer(i, "<u4")) for i in ids], pa.string()) for _ in decoded]
            counts = pa.array([len(i) // 4 for i in ids], pa.int64())
            yield pa.record_batch([*batch.columns, pa.array(ids, pa.binary()), counts, *texts],
                                  names=[*batch.schema.names, "token_ids", "n_tokens", *decoded])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _borrowed_transducer(specification.value) as transducer:
            yield from encode_batches(batches, transducer)
        del transducer
        pa.default_memory_pool().release_unused()

    docs = docs.drop("token_ids", "n_tokens", *decoded).withColumn(text_col, F.col(text_col).cast("string"))
    schema = StructType([*docs.schema.fields]).add("token_ids", "binary").add("n_tokens", "long")
    for name in decoded:
        schema = schema.add(name, "string")
    return docs.mapInArrow(encode, schema)
