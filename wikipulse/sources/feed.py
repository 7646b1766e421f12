"""The captured event feed: pick out payload lines and turn them into edit events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wikipulse.functions.json_fields import decode_events, is_json_object
from wikipulse.schema import EVENT_NAMES

DATA_PREFIX = "data:"


def strip_whitespace(text: F.Column) -> F.Column:
    """Remove leading and trailing white space (space, tab, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def payload_of(text: F.Column) -> F.Column:
    """The payload of a feed line: the stripped text after ``data:``, or NULL when the
    line does not start with exactly ``data:``."""
    return F.when(text.startswith(DATA_PREFIX),
                  strip_whitespace(F.substring(text, len(DATA_PREFIX) + 1, 1 << 30)))


def sse_extract(lines: DataFrame, text_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Payload lines of a server-sent-event feed with the ``data:`` prefix stripped.

    A line counts only when it starts with exactly ``data:`` (case-sensitive, no leading
    space); event, id, heartbeat and blank lines drop out. The payload is trimmed but not
    validated. Works on batch and streaming frames alike.
    """
    return (lines.where(F.col(text_col).startswith(DATA_PREFIX))
                 .select("line_id", payload_of(F.col(text_col)).alias("payload"), *keep))


def normalize_events(payloads: DataFrame) -> DataFrame:
    """Payloads that are strict JSON objects, as the eight-field event.

    Absent keys take their defaults ('' / false / -1 / 0), explicit nulls stay NULL, values
    of the wrong JSON type become NULL and every other key is dropped.
    """
    extra = tuple(c for c in payloads.columns if c not in ("line_id", "payload"))
    decoded = decode_events(payloads, F.col("payload"), ("line_id",) + extra, fill_defaults=True,
                            object_flag="_is_obj")
    return decoded.where(F.col("_is_obj")).select("line_id", *EVENT_NAMES, *extra)


def reject_malformed(payloads: DataFrame) -> DataFrame:
    """Payloads that cannot become an event: invalid JSON (including single-quoted
    pseudo-JSON), arrays, scalars and empty text. Complements :func:`normalize_events`."""
    return payloads.where(~is_json_object(F.col("payload"))).select("line_id", "payload")
