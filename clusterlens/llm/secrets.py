"""Secret scans with corpus-wide ownership of every candidate.

Patterns alone cannot tell a live credential from the example key that every
tutorial prints. A live one belongs to somebody: it turns up with one owner or
a few. So every candidate is hashed, its hashes are counted by distinct
repositories and owners over the whole corpus, and candidates that many of them
share are marked as copied examples. Random-looking tokens, which no pattern
names, count as secrets only if they are not.

Only digests of candidates leave the scanning tasks, never the secrets.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clusterlens.llm.words import pieces
from clusterlens.storage import materialize


@dataclass(frozen=True)
class Kind:
    """Something to look for: group ``part`` of the pattern is the secret and needs ``least`` characters."""

    name: str
    pattern: re.Pattern
    part: int
    least: int


#: Credentials by their form alone.
NAMED = (
    Kind("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    Kind("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    Kind("hex", re.compile("[0-9a-f]+"), 0, 24),
)
#: Candidates that only count where few owners have them.
OWNED = (
    Kind("login", re.compile(r"[a-z][a-z0-9+.-]{1,20}://[^\s:/@]{1,100}:([^\s:/@]+)@"), 1, 6),
    Kind("opaque", re.compile("[A-Za-z0-9+/_-]{20,}"), 0, 20),
)
KINDS = NAMED + OWNED
# Every text with a match of any kind matches this, which one fast pass can tell.
_MAY_HOLD = "(?i)password|passwd|secret|token|api_?key|://|[a-z0-9+/_-]{20}"
_SALTS = 32
_SPAN = "struct<start:long,kind:int,stop:long,digest:string>"


def _random_looking(token: str) -> bool:
    """Small and capital letters and digits, spread as chance would spread them."""
    if not (re.search("[a-z]", token) and re.search("[A-Z]", token) and re.search("[0-9]", token)):
        return False
    n = len(token)
    return -sum(c / n * math.log2(c / n) for c in Counter(token).values()) >= 3.5


def candidates(text: str) -> list[dict]:
    """Spans of all kinds in one text, by start; those of ``OWNED`` never overlap ``NAMED`` ones."""
    found: list[dict] = []
    for number, kind in enumerate(KINDS):
        if number == len(NAMED):
            taken = [(s["start"], s["stop"]) for s in found]
        for match in kind.pattern.finditer(text):
            secret = match.group(kind.part)
            if len(secret) < kind.least:
                continue
            start, stop = match.span()
            if number >= len(NAMED) and any(a < stop and start < b for a, b in taken):
                continue
            if kind.name == "opaque" and not _random_looking(secret):
                continue
            found.append({"start": start, "kind": number, "stop": stop, "digest": hashlib.blake2b(secret.encode("utf-8", "surrogatepass"), digest_size=16).hexdigest()})
    return sorted(found, key=lambda s: (s["start"], s["kind"]))


def _scan(batches):
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("stop", pa.int64()), ("digest", pa.string())]))
    for batch in pieces(batches, "text"):
        texts = batch.column("text")
        hit = pc.fill_null(pc.match_substring_regex(texts, _MAY_HOLD), False)
        spans = [candidates(t.as_py()) if h else [] for t, h in zip(texts, hit.to_pylist())]
        yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in ("doc_id", "owner", "repository")], pa.array(spans, kind)], ["doc_id", "owner", "repository", "spans"])


def widely_copied(found: DataFrame, most_owners: int, most_repositories: int) -> DataFrame:
    """``digest, owners, repositories`` of the candidates that more of either hold, from ``digest, owner, repository``."""
    each = found.distinct().groupBy("digest", "owner").agg(F.count("*").alias("n"))
    usage = each.groupBy("digest").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    return usage.where((F.col("owners") > most_owners) | (F.col("repositories") > most_repositories))


def find_secrets(docs: DataFrame, owner: Column, repository: Column, most_owners: int = 2, most_repositories: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where every document holds secrets, and which of them are copied examples.

    Returns ``doc_id, spans``, one row per input row. A span has ``start`` and
    ``stop`` (code points), ``kind`` (its place in ``KINDS``) and ``copied``: more
    than ``most_owners`` owners or ``most_repositories`` repositories hold the same secret. Spans are
    sorted by start, then kind; kinds of ``OWNED`` are left out where copied.
    Null and empty texts have no spans. A null owner or repository counts as one of
    its own. Repeated rows get equal results; other columns are ignored.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), owner.cast("string").alias("owner"), repository.cast("string").alias("repository"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    scanned = texts.mapInArrow(_scan, f"doc_id {kind}, owner string, repository string, spans array<{_SPAN}>")
    scanned = materialize(scanned.withColumn("row", F.monotonically_increasing_id()), "secret_candidates")
    each = scanned.select("row", "owner", "repository", F.explode("spans.digest").alias("digest"))
    copied = materialize(widely_copied(each.select("digest", "owner", "repository"), most_owners, most_repositories), "copied_secrets")
    # An example may stand in a large part of all documents, so each one is looked up in several tasks.
    spread = copied.select("digest", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))).alias("salt"))
    known = each.select("row", "digest", F.pmod("row", F.lit(_SALTS)).cast("int").alias("salt")).join(spread, ["digest", "salt"])
    known = known.groupBy("row").agg(F.collect_set("digest").alias("copied"))
    marked = F.transform("spans", lambda s: F.struct(s["start"], s["kind"], s["stop"], F.coalesce(F.array_contains("copied", s["digest"]), F.lit(False)).alias("copied")))
    kept = F.filter(marked, lambda s: (s["kind"] < len(NAMED)) | ~s["copied"])
    return scanned.join(known, "row", "left").select("doc_id", kept.alias("spans"))
