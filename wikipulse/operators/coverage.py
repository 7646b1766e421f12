"""What a capture of the feed missed or received twice, told by the offsets in its id lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wikipulse.functions.joins import measured
from wikipulse.functions.json_fields import INTEGRAL, is_single_value
from wikipulse.sources.feed import strip_whitespace

ID_PREFIX = "id:"
FEED = ("topic", "partition")
#: Offsets that one task puts in order.
RANGE = 1 << 20


def feed_positions(lines: DataFrame) -> DataFrame:
    """Every position (``topic``, ``partition``, ``offset``, ``received_at``) in the feed's id lines.

    An id line holds a JSON array of objects. Objects without a string topic, an integer
    partition and an integer offset of at least 0 are skipped, as is any other line."""
    text = strip_whitespace(F.substring("value", len(ID_PREFIX) + 1, 1 << 30))
    arrays = lines.where(F.col("value").startswith(ID_PREFIX)).select(text.alias("text"), "received_at")
    arrays = arrays.where(F.col("text").startswith("[") & is_single_value(F.col("text")))
    items = arrays.select(F.explode(F.from_json("text", "array<variant>")).alias("item"), "received_at")

    def typed(name: str, types: tuple[str, ...], kind: str) -> F.Column:
        value = F.try_variant_get("item", f"$.{name}", "variant")
        return F.when(F.schema_of_variant(value).isin(*types), F.try_variant_get(value, "$", kind)).alias(name)

    found = items.select(typed("topic", ("STRING",), "string"), typed("partition", INTEGRAL, "long"), typed("offset", INTEGRAL, "long"), "received_at")
    return found.where("topic IS NOT NULL AND partition IS NOT NULL AND offset >= 0")


def feed_coverage(lines: DataFrame, width: int = RANGE) -> DataFrame:
    """The unbroken stretches of offsets that were received, with repeats and the gap before each.

    Offsets are ordered in ranges of ``width``, so the one busy partition of a feed is shared by
    many tasks. Only the first and the last stretch of a range can go on in a neighbouring
    one; these few are ordered once more and joined across the range ends.
    """
    seen = (feed_positions(lines).groupBy(*FEED, "offset")
            .agg(F.count(F.lit(1)).alias("received"), F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))
            .withColumn("range", F.floor(F.col("offset") / width)))
    place = F.row_number().over(Window.partitionBy(*FEED, "range").orderBy("offset"))
    pieces = seen.withColumn("run", F.col("offset") - place).groupBy(*FEED, "range", "run").agg(
        F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"), F.sum("received").alias("received"),
        F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    inside = Window.partitionBy(*FEED, "range").orderBy("first_offset")
    pieces = measured(pieces.withColumns({"before": F.lag("last_offset").over(inside), "is_last": F.lead("first_offset").over(inside).isNull()}))
    at_end = F.col("before").isNull() | F.col("is_last")
    across = Window.partitionBy(*FEED).orderBy("first_offset")
    ends = pieces.where(at_end).withColumn("before", F.coalesce("before", F.lag("last_offset").over(across)))
    starts = F.when(F.col("before").isNull() | (F.col("before") + 1 < F.col("first_offset")), F.col("first_offset"))
    ends = ends.withColumn("stretch", F.last(starts, ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, 0)))
    whole = pieces.where(~at_end).withColumn("stretch", F.col("first_offset")).unionByName(ends)
    merged = whole.groupBy(*FEED, F.col("stretch").alias("first_offset")).agg(
        F.max("last_offset").alias("last_offset"), F.sum("received").alias("received"),
        F.min_by("before", F.col("first_offset")).alias("before"), F.min("first_at").alias("first_at"), F.max("last_at").alias("last_at"))
    offsets = F.col("last_offset") - F.col("first_offset") + 1
    return merged.select(*FEED, "first_offset", "last_offset", "received", (F.col("received") - offsets).alias("replayed"),
                         (F.col("first_offset") - F.col("before") - 1).alias("missing_before"), "first_at", "last_at")
