"""License scans by diagonal voting.

All k-grams of a document's words are looked up in the license templates. Each
match votes for a diagonal: the document position minus the template position,
which is where the template would start. Votes are counted per document, template and
diagonal; neighbouring diagonals, which differ by inserted or missing words, are merged;
a span counts if it holds enough of the template's k-grams.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clusterlens.llm import bits
from clusterlens.llm.words import FOLDED, pieces, signed
from clusterlens.storage import materialize


@dataclass(frozen=True)
class Template:
    """A license text to find. ``exact`` ones must stand word for word."""

    label: str
    text: str
    exact: bool = False


#: Short phrases that name a license.
PHRASES = (
    Template("mit", "under the MIT license", True),
    Template("apache-2", "Apache License, Version 2", True),
    Template("cc-by-nc", "CC BY-NC", True),
)
#: Other names and the opening words of common license texts.
NOTICES = (
    Template("gpl-2", "GNU General Public License, version 2", True),
    Template("gpl-3", "GNU General Public License, version 3", True),
    Template("mpl-2", "Mozilla Public License, version 2", True),
    Template("cc-by-sa", "CC BY-SA", True),
    Template("cc-by-nd", "CC BY-ND", True),
    Template("cc-by-nc", "Creative Commons Attribution-NonCommercial", True),
    Template(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files, to deal in the Software without restriction, including without limitation the rights to "
        "use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    Template(
        "apache-2",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ),
    Template(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    Template(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    Template(
        "gpl",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the "
        "Free Software Foundation",
    ),
    Template(
        "lgpl",
        "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by "
        "the Free Software Foundation",
    ),
    Template(
        "agpl",
        "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by "
        "the Free Software Foundation",
    ),
)
GRAM = 3
_SCAN = "doc_id long, text_key long, n_words long, hash long, at long, gram string"


def _template_grams(spark: SparkSession, templates: tuple[Template, ...]) -> DataFrame:
    words = FOLDED.scan(pa.array([t.text for t in templates]))
    hashes, inside = words.grams(GRAM)
    rows = [
        (int(words.text[i]), int(i - words.first[words.text[i]]), int(signed(hashes)[i]), words.phrase(i, i + GRAM))
        for i in np.flatnonzero(inside)
    ]
    return spark.createDataFrame(rows, "template int, place int, hash long, gram string")


def find_licenses(
    docs: DataFrame, templates: tuple[Template, ...] = PHRASES + NOTICES, share: float = 0.6, slack: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Where documents name or quote licenses.

    Returns one row per document with ``doc_id, n_words`` and ``spans``: an array
    of ``template`` (its place in ``templates``), ``start``, ``stop`` (words) and
    ``score``, the share of the template's k-grams found. Exact templates need
    all of them on one diagonal, others ``share`` of them within diagonals ``slack`` apart.
    Null and empty texts have no words and no spans; equal rows get equal results. Templates need
    three words or more. Where notices that are not exact overlap, only the one that fits best counts, so that licenses with
    nearly the same words are told apart. Other columns are ignored.
    """
    spark = docs.sparkSession
    grams = _template_grams(spark, templates)
    bitmap = spark.sparkContext.broadcast(bits.build(grams, "hash"))

    def scan(batches):
        names = ["doc_id", "text_key", "n_words", "hash", "at", "gram"]
        for batch in pieces(batches, "text"):
            words = FOLDED.scan(batch.column("text"))
            ids, keys = batch.column("doc_id"), batch.column("text_key")
            none = [pa.nulls(batch.num_rows, t) for t in (pa.int64(), pa.int64(), pa.string())]
            yield pa.RecordBatch.from_arrays([ids, keys, pa.array(words.counts, pa.int64()), *none], names)
            hashes, inside = words.grams(GRAM)
            kept = np.flatnonzero(inside & bits.may_hold(bitmap.value, hashes))
            for low in range(0, len(kept), 50_000):
                found = kept[low : low + 50_000]
                text, at = pa.array(words.text[found]), found - words.first[words.text[found]]
                phrases = pa.array([words.phrase(i, i + GRAM) for i in found], pa.string())
                yield pa.RecordBatch.from_arrays([ids.take(text), keys.take(text), pa.nulls(len(found), pa.int64()), pa.array(signed(hashes)[found]), pa.array(at, pa.int64()), phrases], names)

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))
    scanned = materialize(texts.mapInArrow(scan, _SCAN), "license_grams")
    size = grams.groupBy("template").agg(F.count("*").alias("n_grams"))
    exact = F.element_at(F.array(*[F.lit(t.exact) for t in templates]), F.col("template") + 1)
    # The templates come from the caller's memory, so they fit into every task.
    votes = (
        scanned.where("hash is not null").join(F.broadcast(grams), ["hash", "gram"])
        .groupBy("doc_id", "text_key", "template", (F.col("at") - F.col("place")).alias("diagonal"))
        .agg(F.collect_set("place").alias("places"))
        .withColumn("exact", exact)
    )
    line = Window.partitionBy("doc_id", "text_key", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal").over(line) > slack)
    merged = (
        votes.withColumn("run", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(line))
        .groupBy("doc_id", "text_key", "template", "run", "exact")
        .agg(
            F.size(F.array_distinct(F.flatten(F.collect_list("places")))).alias("votes"),
            F.min(F.col("diagonal") + F.array_min("places")).alias("start"),
            F.max(F.col("diagonal") + F.array_max("places") + GRAM).alias("stop"),
        )
        .join(F.broadcast(size), "template")
        .withColumn("score", F.col("votes") / F.col("n_grams"))
        .where(F.when(F.col("exact"), F.col("votes") == F.col("n_grams")).otherwise(F.col("score") >= share))
    )
    spans = merged.select("doc_id", "text_key", F.struct("template", "start", "stop", "score").alias("span"))
    found = (
        scanned.where("hash is null").select("doc_id", "text_key", "n_words").unionByName(spans, allowMissingColumns=True)
        .groupBy("doc_id", "text_key")
        .agg(F.max("n_words").alias("n_words"), F.count("n_words").cast("int").alias("copies"), F.sort_array(F.collect_list("span")).alias("spans"))
    )
    notices = F.array(*[F.lit(i) for i, t in enumerate(templates) if not t.exact]).cast("array<int>")
    loose = lambda s: F.array_contains(notices, s["template"])
    better = lambda s, t: loose(t) & (t["start"] < s["stop"]) & (s["start"] < t["stop"]) & (t["score"] > s["score"])
    found = found.withColumn("spans", F.filter("spans", lambda s: ~loose(s) | ~F.exists("spans", lambda t: better(s, t))))
    return found.withColumn("copy", F.explode(F.array_repeat(F.lit(1), F.col("copies")))).select("doc_id", "n_words", "spans")
