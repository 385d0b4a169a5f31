"""Episodes: runs of records with the same keys and no long pause between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def find_episodes(records: DataFrame, keys: list[str], gap_seconds: int = 1800) -> DataFrame:
    """``*keys, first_ts, last_ts, n, sources, flagged, first_flagged_ts`` per episode.

    ``records`` has ``start_ts``, ``src_host`` and the boolean ``flagged``. A pause of
    exactly ``gap_seconds`` still belongs to the episode. Records in one slot of that
    length are always in one episode, so they are merged first: what is put in
    order per key is time slots, however many records a key has.
    """
    micros = F.unix_micros("start_ts")
    slotted = records.withColumn("slot", F.floor(micros / (gap_seconds * 1_000_000)))
    hit = F.when(F.col("flagged"), F.col("start_ts"))
    slots = slotted.groupBy(*keys, "slot").agg(
        F.min("start_ts").alias("first_ts"), F.max("start_ts").alias("last_ts"), F.count("*").alias("n"),
        F.count(hit).alias("flagged"), F.min(hit).alias("first_flagged_ts"),
    )
    in_order = Window.partitionBy(*keys).orderBy("slot")
    pause = F.unix_micros("first_ts") - F.unix_micros(F.lag("last_ts").over(in_order))
    parted = slots.withColumn("starts", (pause > gap_seconds * 1_000_000).cast("int"))
    numbered = parted.withColumn("episode", F.coalesce(F.sum("starts").over(in_order), F.lit(0)))
    hosts = slotted.select(*keys, "slot", "src_host").distinct().join(numbered.select(*keys, "slot", "episode"), [*keys, "slot"])
    sources = hosts.groupBy(*keys, "episode").agg(F.count_distinct("src_host").alias("sources"))
    found = numbered.groupBy(*keys, "episode").agg(
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"), F.sum("n").alias("n"),
        F.sum("flagged").alias("flagged"), F.min("first_flagged_ts").alias("first_flagged_ts"),
    )
    return found.join(sources, [*keys, "episode"]).select(*keys, "first_ts", "last_ts", "n", "sources", "flagged", "first_flagged_ts")
