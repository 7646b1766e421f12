"""Byte-pair encoding of whole texts with a word-level vocabulary, and decoding.

Some pairs of neighbouring symbols occur inside no vocabulary token. No merge can ever
cross such a pair, so a word is cut there and its fragments are encoded on their own and
concatenated. Texts repeat their words, so each worker keeps the encodings it has made.
"""

from __future__ import annotations

import hashlib
import json
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache
from operator import add

import pyarrow as pa
from pyspark.sql import DataFrame, types as T

def _byte_symbols() -> list[str]:
    """The character that stands for each byte in the vocabulary: printable Latin-1
    characters for themselves, the others in order from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


BYTE_SYMBOLS = _byte_symbols()


def pairs(symbols: str) -> Iterator[str]:
    """Each two neighbouring symbols."""
    return map(add, symbols, symbols[1:])


#: Python's ``split`` also cuts at these four separators, which are no white space here.
_SEPARATORS = re.compile("[\x1c-\x1f]")
_CHUNKS = re.compile(r"(?:[^\s]|[\x1c-\x1f])+")
#: Estimated bytes of encodings that a worker remembers, and what each takes beside its text.
_REMEMBERED = 48 << 20
_ENTRY = 300
#: Words of up to so many symbols are encoded in one piece: cutting them costs more than it saves.
_SHORT = 64


def _in_a_row(parts: list[tuple[int, str, str]]) -> tuple[int, str, str]:
    """Encoded pieces as one: their tokens' number, ids and strings, which this vocabulary
    decodes to when joined by spaces."""
    return sum([p[0] for p in parts]), " ".join([p[1] for p in parts]), " ".join([p[2] for p in parts])


class WordEncoder:
    """Encodes and decodes with the vocabulary in ``spec``, a tokenizer's JSON text."""

    def __init__(self, spec: str):
        import regex
        from tokenizers import models

        parsed = json.loads(spec)
        model, self._special = parsed["model"], {t["content"]: t["id"] for t in parsed["added_tokens"]}
        end = model["end_of_word_suffix"]
        merges = [tuple(pair) for pair in model["merges"]]
        self._last = models.BPE(model["vocab"], merges, end_of_word_suffix=end).tokenize
        self._inner = models.BPE(model["vocab"], merges).tokenize
        self._words = regex.compile(parsed["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]).findall
        self._specials = re.compile("(" + "|".join(map(re.escape, self._special)) + ")")
        self._token = {i: t for t, i in (model["vocab"] | self._special).items()}
        self._joined = {pair for token in model["vocab"] for pair in pairs(token.removesuffix(end))}
        self._known: dict[str, tuple[int, str, str]] = {}
        self._known_words: dict[str, tuple[int, str, str]] = {}
        self._held = 0

    def forget(self) -> None:
        """Give back the memory of all remembered encodings."""
        self._known.clear()
        self._known_words.clear()
        self._held = 0

    def _hold(self, size: int) -> None:
        self._held += size + _ENTRY
        if self._held > _REMEMBERED:
            self.forget()

    def fragments(self, word: str) -> list[str]:
        """``word`` cut between the symbols that no vocabulary token holds side by side."""
        cuts = [i for i, pair in enumerate(pairs(word), 1) if pair not in self._joined]
        return [word[a:b] for a, b in zip([0, *cuts], [*cuts, len(word)], strict=True)] if cuts else [word]

    def _word(self, word: str) -> tuple[int, str, str]:
        # Printable ASCII characters stand for themselves.
        symbols = word if word.isascii() and word.isprintable() else "".join([BYTE_SYMBOLS[b] for b in word.encode()])
        *inner, last = self.fragments(symbols) if len(symbols) > _SHORT else (symbols,)
        ids = [t.id for f in inner for t in self._inner(f)] + [t.id for t in self._last(last)]
        found = self._known_words[word] = len(ids), " ".join(map(str, ids)), " ".join([self._token[i] for i in ids])
        self._hold(len(word) + len(found[1]) + len(found[2]))
        return found

    def _words_of(self, chunk: str) -> list[tuple[int, str, str]]:
        """The encoded words of a piece of text without white space."""
        known = self._known_words.get
        if chunk.isascii() and chunk.isalpha():
            word = chunk.lower()
            return [known(word) or self._word(word)]
        found = []
        for part in self._specials.split(chunk) if "<" in chunk else (chunk,):
            if part in self._special:
                found.append((1, str(self._special[part]), part))
                continue
            # Letter by letter: lower-casing whole words would treat a final sigma apart.
            part = part.lower() if part.isascii() else "".join(map(str.lower, unicodedata.normalize("NFC", part)))
            found += [known(word) or self._word(word) for word in self._words(part)]
        return found

    def _chunk(self, chunk: str) -> tuple[int, str, str]:
        words = self._words_of(chunk)
        found = words[0] if len(words) == 1 else _in_a_row(words)
        self._known[chunk] = found
        self._hold(len(chunk) + (len(found[1]) + len(found[2]) if len(words) != 1 else 0))
        return found

    def encode(self, text: str | None) -> tuple[int, str, str]:
        """Number of tokens, their ids as decimals joined by spaces, and the decoded text."""
        text = text or ""
        known = self._known.get
        chunks = _CHUNKS.findall(text) if _SEPARATORS.search(text) else text.split()
        parts = [p for c in chunks if (p := known(c) or self._chunk(c))[0]]
        return _in_a_row(parts)


@lru_cache(maxsize=1)
def word_encoder(spec: str) -> WordEncoder:
    """One encoder for each worker, so that the vocabulary is read once."""
    return WordEncoder(spec)


def encode_documents(docs: DataFrame, tokenizer_path: str, digests: bool = False) -> DataFrame:
    """``docs`` with ``n_tokens``, ``token_ids`` and ``decoded`` for each whole text.

    ``token_ids`` are decimals joined by spaces. With ``digests``, ``ids_sha256`` and
    ``decoded_sha256`` (hex SHA-256 of those strings) come in their place, so that the
    encoded corpus needn't leave the task. A null text has no tokens and decodes to the empty string.
    Other columns pass through; the named ones are replaced where they exist.
    The vocabulary is read once and sent to the tasks: it is a file of a few megabytes.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = spark.sparkContext.broadcast(f.read())
    names = ("n_tokens", "ids_sha256", "decoded_sha256") if digests else ("n_tokens", "token_ids", "decoded")
    kept = docs.drop(*names)
    columns = kept.columns
    at = columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(spec.value)
        for batch in batches:
            for rows in (batch.slice(k, 256) for k in range(0, batch.num_rows, 256)):
                found = [encoder.encode(t) for t in rows.column(at).to_pylist()]
                strings = [[f[k] for f in found] for k in (1, 2)]
                if digests:
                    strings = [[hashlib.sha256(s.encode()).hexdigest() for s in x] for x in strings]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([f[0] for f in found], pa.int64()), *(pa.array(s, pa.string()) for s in strings)],
                    names=[*columns, *names])
        # Workers are used again, also by other operators.
        encoder.forget()

    schema = T.StructType([*kept.schema])
    for name, kind in zip(names, ("long", "string", "string"), strict=True):
        schema.add(name, kind)
    return kept.mapInArrow(run, schema)
