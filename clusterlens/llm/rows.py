"""Taking rows out of a table of texts without moving the texts that stay.

Joining documents with a list of ids would shuffle every text. Here a bitmap of
the listed rows goes to every task, most rows pass there at once, and only those that may
be listed are joined.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.llm import bits


def may_be_in(keys: DataFrame, key: Column) -> Column:
    """Whether a long column may be in the column ``key`` of a table; never false for one that is."""
    bitmap = keys.sparkSession.sparkContext.broadcast(bits.build(keys, "key"))

    @F.arrow_udf("boolean")
    def test(column: pa.Array) -> pa.Array:
        return pa.array(bits.may_hold(bitmap.value, column.to_numpy(zero_copy_only=False).view(np.uint64)))

    return test(key)


def without(docs: DataFrame, listed: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns kept, that ``listed`` does not take out.

    ``listed`` is a written table of distinct ``doc_id, text_key, once``, where ``text_key`` is Spark's xxhash64
    of the text. Where ``once`` is true, one of the rows with that id and text stays; where it is
    false, none. Null ids are compared like any other value.
    """
    doc_id, text_key = F.col(id_col).cast(listed.schema["doc_id"].dataType), F.xxhash64(text_col)
    suspect = may_be_in(listed.select(F.xxhash64("doc_id", "text_key").alias("key")), F.xxhash64(doc_id, text_key))
    packed = docs.where(suspect).select(F.struct("*").alias("row"), doc_id.alias("id"), text_key.alias("key"))
    joined = packed.join(listed, packed["id"].eqNullSafe(listed["doc_id"]) & (packed["key"] == listed["text_key"]), "left")
    kept = joined.where("once is null").select("row").union(joined.where("once").dropDuplicates(["id", "key"]).select("row"))
    return docs.where(~suspect).unionByName(kept.select("row.*"))
