"""Removal of passages that an earlier document already holds.

A window is a run of ``words`` consecutive words. The windows of a text are grouped by
their minimiser, the smallest hash among their inner word runs, which depends on the window
alone. Neighbouring windows mostly share it, so they travel to their bucket as one packed
string. There, sorting brings equal windows together, and the smallest document id of each
decides which other copies go.

All copies of a passage meet in one bucket. Buckets that a common passage makes large are
split by document: every part finds its smallest ids, and those of the other parts join it
before it decides.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, functions as F, types as T

from wikipulse.llm.storage import stored
from wikipulse.llm.words import Words, mix, ngram_hashes, split_words

WINDOW_WORDS = 13
_INNER = 3
#: Bytes of text whose windows one bucket gathers, on average.
_BUCKET_BYTES = 4 << 20
#: Bytes of text that a task reads before it packs their windows for the buckets.
_PACKED_BYTES = 16 << 20
#: Windows that one task sorts at once, about; buckets with more are split.
_PART_WINDOWS = 2_000_000
#: One document in so many is looked at to find large buckets. Results don't depend on it.
_SAMPLE = 16
_PARTS = [("minimiser", np.uint64), ("doc", np.int64), ("text", np.int64), ("first", np.int32), ("size", np.int32)]
_REPEATS = "doc_id long, text_id long, first int, windows int"


def _runs(chunk: Words, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: text, first word, number of windows, minimiser."""
    text = np.repeat(np.arange(len(chunk.offset) - 1), np.diff(chunk.offset))
    if len(text) < words:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    inner = ngram_hashes(chunk.hash, _INNER)
    lowest = sliding_window_view(inner, words - _INNER + 1).min(1)
    whole = text[:len(lowest)] == text[words - 1:]
    at = np.flatnonzero(whole)
    if not len(at):
        return at, at, at, lowest[:0]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (lowest[at[1:]] != lowest[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
    head = np.flatnonzero(new)
    return text[at[head]], at[head], np.diff(np.append(head, len(at))), lowest[at[head]]


def _buckets(minimiser: np.ndarray, count: int) -> np.ndarray:
    return (mix(minimiser) % np.uint64(count)).astype(np.int64)


def _parts(docs: DataFrame, words: int, buckets: int) -> np.ndarray:
    """Into how many parts each bucket is split, estimated from a sample of documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in split_words(batch.column(0)):
                _, _, windows, minimiser = _runs(chunk, words)
                np.add.at(seen, _buckets(minimiser, buckets), windows)
        found = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(seen[found])], names=["bucket", "n"])

    parts = np.ones(buckets, np.int64)
    sample = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(_SAMPLE)) == 0).select("text")
    for row in (sample.mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
                .where(F.col("n") * _SAMPLE > _PART_WINDOWS).collect()):
        parts[row["bucket"]] = -(-row["n"] * _SAMPLE // _PART_WINDOWS)
    return parts


def _strings(runs: list[tuple[np.ndarray, ...]], data: list[bytes], buckets: int) -> pa.RecordBatch:
    """Collected runs as one packed string per part of a bucket, compressed."""
    bucket, part, start, *fields = map(np.concatenate, zip(*runs, strict=True))
    order = np.lexsort((fields[0], part, bucket))
    place = (part * buckets + bucket)[order]
    cuts = np.flatnonzero(np.diff(place, prepend=-1, append=-1)) if len(order) else []
    text, blobs = b"".join(data), []
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        rows = order[a:b]
        first, size = start[rows], fields[-1][rows]
        raw = b"".join([np.int64(b - a).tobytes(), *(x[rows].astype(kind).tobytes() for x, (_, kind) in zip(fields, _PARTS, strict=True)),
                        *(text[i:j] for i, j in zip(first.tolist(), (first + size).tolist(), strict=True))])
        blobs.append(np.int64(len(raw)).tobytes() + pa.compress(raw, "zstd", asbytes=True))
    heads = order[cuts[:-1]] if len(order) else order
    return pa.RecordBatch.from_arrays([pa.array(bucket[heads], pa.int64()), pa.array(part[heads], pa.int64()), pa.array(blobs, pa.binary())],
                                      names=["bucket", "part", "windows"])


def _packed(docs: DataFrame, words: int, parts: np.ndarray, split: bool) -> DataFrame:
    """Rows (``bucket``, ``part``, ``windows``): the packed strings of many texts for one part
    of a bucket, compressed together. Equal strings lie side by side, so copies take next to
    no room. Only buckets that are ``split``, or only the others.

    A task packs some megabytes of text at a time: the more buckets there are, the fewer
    windows each gets from one piece of text, and a string of its own for each costs far more
    than its windows do."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs, data, held = [], [], 0
        for batch in batches:
            ids, text_ids = batch.column(0).to_numpy(zero_copy_only=False), batch.column(1).to_numpy()
            for chunk in split_words(batch.column(2)):
                text, first, count, minimiser = _runs(chunk, words)
                bucket = _buckets(minimiser, len(parts))
                wanted = (parts[bucket] > 1) == split
                if not wanted.any():
                    continue
                text, first, count, minimiser, bucket = (x[wanted] for x in (text, first, count, minimiser, bucket))
                row = text + chunk.first_text
                part = (mix(ids[row].astype(np.uint64)) % parts[bucket].astype(np.uint64)).astype(np.int64)
                start, end = chunk.start[first], chunk.end[first + count + words - 2]
                runs.append((bucket, part, start + held, minimiser, ids[row], text_ids[row], first - chunk.offset[text], end - start))
                data.append(chunk.data.tobytes())
                held += len(chunk.data)
                if held >= _PACKED_BYTES:
                    yield _strings(runs, data, len(parts))
                    runs, data, held = [], [], 0
        if runs:
            yield _strings(runs, data, len(parts))

    return docs.select("doc_id", "text_id", "text").mapInArrow(run, "bucket long, part long, windows binary")


def _unpack(blob: bytes) -> tuple[dict[str, np.ndarray], pa.Array]:
    raw = pa.decompress(blob[8:], int.from_bytes(blob[:8], "little"), "zstd", asbytes=True)
    n, at, fields = int.from_bytes(raw[:8], "little"), 8, {}
    for name, kind in _PARTS:
        fields[name] = np.frombuffer(raw, kind, n, at)
        at += fields[name].nbytes
    offsets = np.concatenate(([0], np.cumsum(fields["size"], dtype=np.int64)))
    return fields, pa.LargeStringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(raw[at:]))


def _windows(blobs: pa.ChunkedArray, words: int) -> list[np.ndarray]:
    """Minimiser, hash, document, text and first word of every window."""
    unpacked, strings = zip(*(_unpack(blob.as_py()) for blob in blobs), strict=True)
    fields = {name: np.concatenate([f[name] for f in unpacked]) for name, _ in _PARTS}
    columns = []
    for chunk in split_words(pa.concat_arrays(strings)):
        windows = ngram_hashes(chunk.hash, words)
        counts = np.diff(chunk.offset) - words + 1
        row = np.repeat(np.arange(len(counts)), counts)
        inside = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        rows = row + chunk.first_text
        columns.append((fields["minimiser"][rows], windows[chunk.offset[row] + inside], fields["doc"][rows],
                        fields["text"][rows], (fields["first"][rows] + inside).astype(np.int32)))
    return [np.concatenate(c) for c in zip(*columns, strict=True)]


def _sorted(minimiser: np.ndarray, window: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of windows by hash and document, and where in it another hash begins."""
    order = np.lexsort((doc, window, minimiser))
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(window[order]) != 0) | (np.diff(minimiser[order]) != 0)
    return order, new


def _repeated(minimiser: np.ndarray, window: np.ndarray, doc: np.ndarray, text: np.ndarray, first: np.ndarray) -> pa.Table:
    """The windows that also start in a document with a smaller id, as runs of neighbours."""
    order, new = _sorted(minimiser, window, doc)
    doc = doc[order]
    later = doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]
    doc, text, first = doc[later], text[order][later], first[order][later]
    order = np.lexsort((first, text, doc))
    doc, text, first = doc[order], text[order], first[order]
    new = np.ones(len(order), bool)
    new[1:] = (np.diff(first) != 1) | (np.diff(text) != 0) | (np.diff(doc) != 0)
    head = np.flatnonzero(new)
    return pa.Table.from_arrays([pa.array(x) for x in (doc[head], text[head], first[head], np.diff(np.append(head, len(new))).astype(np.int32))],
                                names=["doc_id", "text_id", "first", "windows"])


def _repeats_in_parts(packed: DataFrame, words: int) -> DataFrame:
    """What ``_repeated`` finds in buckets that are split into parts."""
    def smallest(key: tuple, table: pa.Table) -> pa.Table:
        minimiser, window, doc, *_ = _windows(table.column("windows"), words)
        order, new = _sorted(minimiser, window, doc)
        at = order[new]
        return pa.table({"bucket": pa.array([key[0].as_py()] * len(at), pa.int64()), "part": pa.array([key[1].as_py()] * len(at), pa.int64()),
                         "minimiser": minimiser[at].view(np.int64), "window": window[at].view(np.int64), "doc": doc[at]})

    def decide(table: pa.Table, earlier: pa.Table) -> pa.Table:
        # An earlier document of another part counts like one more copy, at no place of its own.
        minimiser, window, doc = (earlier.column(c).to_numpy() for c in ("minimiser", "window", "least"))
        others = minimiser.view(np.uint64), window.view(np.uint64), doc, np.zeros(len(doc), np.int64), np.full(len(doc), -1, np.int32)
        return _repeated(*map(np.concatenate, zip(_windows(table.column("windows"), words), others, strict=True)))

    packed = stored(packed, "large-buckets")
    key = ["bucket", "part"]
    own = stored(packed.groupBy(*key).applyInArrow(smallest, "bucket long, part long, minimiser long, window long, doc long"), "smallest-ids")
    least = own.groupBy("minimiser", "window").agg(F.min("doc").alias("least"), F.count("*").alias("n")).where("n > 1").drop("n")
    earlier = own.join(least, ["minimiser", "window"]).where("least < doc").select(*key, "minimiser", "window", "least")
    return packed.groupBy(*key).cogroup(earlier.groupBy(*key)).applyInArrow(decide, _REPEATS)


def remove_repeated_passages(docs: DataFrame, words: int = WINDOW_WORDS, digest: bool = False) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words that
    stay, joined by single spaces; with ``digest``, ``kept_sha256`` in its place.

    Words lie between ASCII white space and stay unchanged. A word goes if any window of
    ``words`` words that covers it also starts in a document with a smaller ``doc_id``;
    windows are those of the given texts, not of what is left. Null texts have no words.
    Rows that share an id don't remove each other's words; a null id neither removes
    nor loses words. ``doc_id`` is an integer. Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_id"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    named = rows.where("doc_id IS NOT NULL")
    parts = _parts(named, words, max(partitions, size // _BUCKET_BYTES))
    found = _packed(named, words, parts, False).groupBy("bucket").applyInArrow(lambda table: _repeated(*_windows(table.column("windows"), words)), _REPEATS)
    if parts.max() > 1:
        found = found.union(_repeats_in_parts(_packed(named, words, parts, True), words))
    found = stored(found, "repeats")
    # One row per place: identical rows of a repeated document find the same places.
    gone = (found.distinct().groupBy(F.col("doc_id").alias("gone_id"), F.col("text_id").alias("gone_text"))
            .agg(F.collect_list(F.struct("first", "windows")).alias("gone")))
    joined = rows.join(gone, (F.col("doc_id") == F.col("gone_id")) & (F.col("text_id") == F.col("gone_text")), "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, places in zip(batch.column(1), batch.column(2).to_pylist(), strict=True):
                found = (text.as_py() or "").encode().split()
                stay, after = [], 0
                for first, windows in sorted((p["first"], p["windows"]) for p in places or []):
                    if first > after:
                        stay += found[after:first]
                    after = max(after, first + windows + words - 1)
                stay += found[after:]
                counts.append(len(found))
                removed.append(len(found) - len(stay))
                kept.append(hashlib.sha256(b" ".join(stay)).hexdigest() if digest else b" ".join(stay).decode())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                                             names=schema.names)

    schema = T.StructType().add("doc_id", "long").add("n_words", "long").add("n_removed", "long").add("kept_sha256" if digest else "kept", "string")
    return joined.select("doc_id", "text", "gone").mapInArrow(cut, schema)
