"""Personal data in whole texts: exact patterns, and a conditional random field on top.

The patterns find e-mail addresses, IP addresses, card and phone numbers in their usual
forms. The field labels words by their shapes and by telling words nearby, and finds further
spans that the patterns don't match. It is a linear chain over the surroundings of digits, at
signs and spelled-out signs: words further away are outside by definition, which parts the
chain, so runs are decoded on their own and in batches.
"""

from __future__ import annotations

import hashlib
import ipaddress
import re
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

KINDS = ("email", "ip", "card", "phone")
#: Labels: outside, then the begin and the inside of each kind.
_LABELS = 1 + 2 * len(KINDS)
_SLOTS = 1 << 16
#: How much likelier than outside a span found by the field must be, as a difference of logs.
CAUTION = 3.0
#: Words before and after a mark that belong to its run.
_BEFORE, _AFTER = 3, 2
#: Words that tell what a number or name beside them is.
_CUES = frozenset("at dot tel phone telephone call fax mobile dial ring mail email e-mail write contact card ip host server order no version isbn id room in pm euros org com net de edu".split())

# Each run of local-part characters or digits is taken whole: no later start in it can match.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]++(\.[0-9]+\.[0-9]+\.[0-9]+)?")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT, _WORD = re.compile("[0-9]"), re.compile(r"\S+")
_MARK = re.compile(r"[0-9@]+|[\[({<](?:at|dot)[\])}>]|\bdot\b", re.IGNORECASE)

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit for the others."""
    doubled = sum(int(d) * 2 - 9 * (d > "4") for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """Kind, start and end of each match, by kind and then start."""
    found: list[Span] = []
    if "@" in text:
        found += [("email", *m.span()) for m in _EMAIL.finditer(text) if m[1]]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if m[1] and all(len(p := part.lstrip("0")) < 4 and int(p or 0) < 256 for part in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 13:
                digits = re.sub("[^0-9]", "", m[0])
                if 13 <= len(digits) <= 19 and luhn(digits):
                    found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(map(str.isdigit, m[0])) <= 15]
    return found


def marked_runs(text: str) -> list[list[tuple[int, int]]]:
    """Runs of words around digits, at signs and spelled-out signs, as word spans."""
    marks = [m.start() for m in _MARK.finditer(text)]
    if not marks:
        return []
    words = [m.span() for m in _WORD.finditer(text)]
    starts = [a for a, _ in words]
    runs: list[list[int]] = []
    for mark in marks:
        at = bisect_right(starts, mark) - 1
        if runs and at - _BEFORE <= runs[-1][1]:
            runs[-1][1] = at + _AFTER + 1
        else:
            runs.append([max(0, at - _BEFORE), at + _AFTER + 1])
    return [words[a:b] for a, b in runs]


def shape(word: str) -> str:
    """The word with letters as a, digit runs as 9 and their length, and signs unchanged."""
    return re.sub("[0-9]+", lambda m: f"9{min(len(m[0]), 20)}", re.sub(r"[^\W\d_]+", "a", word[:80]))


def _long_address(word: str) -> bool:
    """Whether the word is an IP address of version 6."""
    try:
        return word.count(":") > 1 and ipaddress.ip_address(word.strip(".,;()[]")).version == 6
    except ValueError:
        return False


def features(text: str, run: list[tuple[int, int]]) -> np.ndarray:
    """Feature slots of each word: its shape, its neighbours' shapes, telling words up to three
    places away, and number checks."""
    words = [text[a:b] for a, b in run]
    cues = [c if (c := w.strip("[](){}<>.,:;").lower()) in _CUES else "" for w in words]
    cues = ["", "", "", *cues, "", "", ""]
    shapes = ["^", *map(shape, words), "$", "$"]
    digits = re.sub("[^0-9]", "", "".join(words[:20]))
    card = 13 <= len(digits) <= 19 and luhn(digits)
    rows = []
    for i, word in enumerate(words, 1):
        own = re.sub("[^0-9]", "", word)
        parts = word.strip(".,;:()").split(".")
        octets = len(parts) == 4 and all(p.isascii() and p.isdigit() and len(p) < 4 and int(p) < 256 for p in parts)
        number = 13 <= len(own) <= 19 and luhn(own)
        # The word's place in an address like "name at host dot org", if it is in one.
        spelled = next((j for j in range(5) if cues[max(0, i + 3 - j)] == "at" and cues[min(i + 5 - j, len(cues) - 1)] == "dot"), None)
        names = (f"s{shapes[i]}", f"p{shapes[i - 1]}|{shapes[i]}", f"n{shapes[i]}|{shapes[i + 1]}", f"@{'@' in word}", f"+{word[:1]}",
                 f"t{shapes[i]}|{shapes[i + 1]}|{shapes[i + 2]}", f"m{shapes[i - 1]}|{shapes[i]}|{shapes[i + 1]}", f"e{spelled}",
                 f"o{octets}{_long_address(word)}", f"c{card}{number}{min(len(own), 20)}", *(f"k{j}{cues[i + j - 1]}" for j in range(7)))
        rows.append([zlib.crc32(n.encode()) % _SLOTS for n in names])
    return np.array(rows)


@dataclass
class Field:
    """Weights of features and of label pairs. Inside follows only begin or inside of its kind."""

    emit: np.ndarray
    move: np.ndarray


def _allowed() -> np.ndarray:
    move = np.zeros((_LABELS, _LABELS))
    for inside in range(2, _LABELS, 2):
        move[:, inside] = -1e4
        move[[inside - 1, inside], inside] = 0
    return move


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def fit(runs: list[tuple[np.ndarray, np.ndarray]], passes: int = 60, rate: float = 0.5) -> Field:
    """Maximise the likelihood of labelled runs (features, labels) by adaptive gradients.

    Runs of equal length are computed together, forwards and backwards along the chain."""
    field = Field(np.zeros((_SLOTS, _LABELS)), _allowed())
    squares = [np.full_like(field.emit, 1e-6), np.full_like(field.move, 1e-6)]
    lengths: dict[int, list[int]] = {}
    for k, (slots, _) in enumerate(runs):
        lengths.setdefault(len(slots), []).append(k)
    groups = [(np.stack([runs[k][0] for k in ks]), np.stack([runs[k][1] for k in ks])) for ks in lengths.values()]
    for _ in range(passes if runs else 0):
        emit, move = -1e-3 * field.emit, np.zeros_like(field.move)
        for slots, labels in groups:
            n, steps = labels.shape
            score = field.emit[slots].sum(2)
            ahead, back = np.empty_like(score), np.zeros_like(score)
            first = np.full(_LABELS, 0.0)
            first[2::2] = -1e4
            ahead[:, 0] = score[:, 0] + first
            for t in range(1, steps):
                ahead[:, t] = score[:, t] + _log_sum(ahead[:, t - 1, :, None] + field.move, 1)
            for t in range(steps - 2, -1, -1):
                back[:, t] = _log_sum(field.move + (score[:, t + 1] + back[:, t + 1])[:, None], 2)
            total = _log_sum(ahead[:, -1], 1)
            error = np.eye(_LABELS)[labels] - np.exp(ahead + back - total[:, None, None])
            np.add.at(emit, slots, error[:, :, None])
            for t in range(1, steps):
                both = ahead[:, t - 1, :, None] + field.move + (score[:, t] + back[:, t])[:, None]
                np.add.at(move, (labels[:, t - 1], labels[:, t]), 1)
                move -= np.exp(both - total[:, None, None]).sum(0)
        for weights, step, square in ((field.emit, emit, squares[0]), (field.move, move, squares[1])):
            square += step ** 2
            weights += rate * step / np.sqrt(square)
    return field


def decode(field: Field, runs: list[np.ndarray]) -> list[np.ndarray]:
    """The likeliest labels of each run, by Viterbi over all runs of a length at once."""
    out: list[np.ndarray] = [np.zeros(0, int)] * len(runs)
    lengths: dict[int, list[int]] = {}
    for k, slots in enumerate(runs):
        lengths.setdefault(len(slots), []).append(k)
    for steps, ks in lengths.items():
        score = field.emit[np.stack([runs[k] for k in ks])].sum(2)
        score[:, :, 1::2] -= CAUTION  # once for each span, however many words it has
        best, came = score[:, 0].copy(), np.zeros((len(ks), steps, _LABELS), np.int8)
        best[:, 2::2] = -1e4
        for t in range(1, steps):
            step = best[:, :, None] + field.move
            came[:, t] = step.argmax(1)
            best = step.max(1) + score[:, t]
        labels = np.empty((len(ks), steps), int)
        labels[:, -1] = best.argmax(1)
        for t in range(steps - 1, 0, -1):
            labels[:, t - 1] = came[np.arange(len(ks)), t, labels[:, t]]
        for k, row in zip(ks, labels, strict=True):
            out[k] = row
    return out


def label_run(run: list[tuple[int, int]], spans: list[Span]) -> np.ndarray:
    """Labels of a run's words where ``spans`` are the true ones."""
    labels = np.zeros(len(run), int)
    for kind, start, end in spans:
        inside = [i for i, (a, b) in enumerate(run) if a < end and start < b]
        labels[inside] = 2 + 2 * KINDS.index(kind)
        labels[inside[:1]] -= 1
    return labels


def train(labelled: list[tuple[str, list[Span]]]) -> Field:
    """Fit the field to texts with their true spans."""
    return fit([(features(text, run), label_run(run, spans)) for text, spans in labelled for run in marked_runs(text)])


def _added(text: str, runs: list[list[tuple[int, int]]], labels: list[np.ndarray], known: list[Span]) -> list[Span]:
    """Spans that the field's labels mark, without outer punctuation, beside the known ones."""
    spans: list[Span] = []
    for run, row in zip(runs, labels, strict=True):
        for i in np.flatnonzero(row % 2):
            j = i
            while j + 1 < len(row) and row[j + 1] == row[i] + 1:
                j += 1
            start, end = run[i][0], run[j][1]
            while start < end and not (text[start].isalnum() or text[start] == "+"):
                start += 1
            while start < end and not text[end - 1].isalnum():
                end -= 1
            if start < end and all(end <= a or b <= start for _, a, b in known):
                spans.append((KINDS[(row[i] - 1) // 2], start, end))
    return spans


def listed(spans: list[Span]) -> str:
    """Spans as kind:start:end by kind, then start, joined by commas."""
    return ",".join(f"{k}:{a}:{b}" for k, a, b in sorted(spans, key=lambda s: (KINDS.index(s[0]), s[1])))


def find_personal_data(docs: DataFrame, field: Field) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the number of pattern matches of each kind (``n_email``,
    ``n_ip``, ``n_card``, ``n_phone``), ``base_sha256`` (hex digest of their list) and ``spans``.

    ``spans`` lists the matches and what the field adds as kind:start:end in code points. The field never
    changes or overlaps a match. Null texts are empty. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(field)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(k, 512) for b in batches for k in range(0, b.num_rows, 512)):
            texts = [t or "" for t in batch.column(1).to_pylist()]
            base = [pattern_spans(t) for t in texts]
            runs = [marked_runs(t) for t in texts]
            labels = iter(decode(shared.value, [features(t, r) for t, rs in zip(texts, runs, strict=True) for r in rs]))
            spans = [b + _added(t, rs, [next(labels) for _ in rs], b) for t, rs, b in zip(texts, runs, base, strict=True)]
            counts = [pa.array([sum(s[0] == kind for s in b) for b in base], pa.int64()) for kind in KINDS]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *counts, pa.array([hashlib.sha256(listed(b).encode()).hexdigest() for b in base], pa.string()),
                 pa.array([listed(s) for s in spans], pa.string())], names=names)

    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, {', '.join(f'n_{k} long' for k in KINDS)}, base_sha256 string, spans string")
