"""Finding secrets in texts, and telling live credentials from examples by who has them.

A credential in a tutorial is copied into many owners' repositories; a live one
stays with its owner. So candidates are counted over the whole corpus by
distinct repositories and owners, under a hash, and the counts come back to
every place where the candidate stands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.matches import matches
from tessera.llm.tables import stored, text_of

#: Kinds in their order in results. Letters of ``assign`` match in either case.
KINDS = ("assign", "access", "hex", "owned")
ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{12,}"
HEX = "[0-9a-f]{32,}"
#: Long strings without a keyword next to them.
BARE = "[A-Za-z0-9+/_=-]{20,}"


def candidates(text: Column) -> Column:
    """Spans of possible secrets: an array of (start, kind, end, hash of the secret itself)."""

    def of(kind: int, spans: Column, secret) -> Column:
        return F.transform(spans, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"), F.sha2(secret(m["value"]), 256).alias("hash")))

    value = lambda m: F.regexp_extract(m, ASSIGN, 2)
    assigned = F.filter(matches(text, ASSIGN), lambda m: F.length(value(m["value"])) >= 8)
    looks_random = lambda m: m["value"].rlike("[0-9].*[0-9].*[0-9]") & m["value"].rlike("[A-Za-z].*[A-Za-z].*[A-Za-z]")
    whole = lambda m: m
    return F.concat(of(0, assigned, value), of(1, matches(text, ACCESS), whole), of(2, matches(text, HEX), whole), of(3, F.filter(matches(text, BARE), looks_random), whole))


def find_secrets(docs: DataFrame, repository: str = "source", owner: Column | None = None, max_owners: int = 1) -> DataFrame:
    """One row for each row of ``docs`` (``doc_id``, ``text``, a repository column) with the secrets in its whole text.

    owner: who the repository belongs to; by default what stands before the
    first slash of its name. A long random-looking string without a keyword is
    only a secret (kind ``owned``) if at most ``max_owners`` owners have it and
    no other kind covers it.

    Columns: doc_id, spans (array of start, kind, end, hash, owners,
    repositories; positions in code points, end exclusive), n_live and n_copied
    (spans whose secret at most ``max_owners``, or more, owners have). A null
    text is an empty one, a null repository one of its own. Rows without
    secrets and repeated rows come back as well. An empty table gives no rows.
    """
    name = F.coalesce(F.col(repository).cast("string"), F.lit(""))
    owner = F.split(name, "/")[0] if owner is None else F.coalesce(owner.cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").alias("doc_id"), name.alias("repository"), owner.alias("owner"), candidates(text_of()).alias("found"))
    # stored, so that texts are searched once and row numbers stay
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "secret-candidates")
    each = rows.filter(F.size("found") > 0).select("row", "repository", "owner", F.explode("found").alias("span"))
    # a secret in a third of all documents shrinks to one row for each repository before it is counted
    by_owner = each.select(F.col("span.hash").alias("hash"), "owner", "repository").distinct().groupBy("hash", "owner").agg(F.count("*").alias("n"))
    spread = by_owner.groupBy("hash").agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    known = each.withColumn("hash", F.col("span.hash")).join(spread, "hash")
    is_base, place = F.col("span.kind") < 3, Window.partitionBy("row")
    earlier = place.orderBy("span.start", "span.kind").rowsBetween(Window.unboundedPreceding, -1)
    later = place.orderBy(F.desc("span.start"), F.desc("span.kind")).rowsBetween(Window.unboundedPreceding, -1)
    ended = F.coalesce(F.max(F.when(is_base, F.col("span.end"))).over(earlier), F.lit(0))
    starts = F.coalesce(F.min(F.when(is_base, F.col("span.start"))).over(later), F.col("span.end"))
    known = known.withColumn("ended", ended).withColumn("starts", starts)
    apart = (F.col("ended") <= F.col("span.start")) & (F.col("starts") >= F.col("span.end"))
    span = F.struct("span.start", "span.kind", "span.end", "span.hash", "owners", "repositories")
    by_row = known.filter(is_base | (F.col("owners") <= max_owners) & apart).groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    empty = F.array().cast(by_row.schema["spans"].dataType)
    result = rows.select("row", "doc_id").join(by_row, "row", "left").select("doc_id", F.coalesce("spans", empty).alias("spans"))
    live = F.size(F.filter("spans", lambda s: s["owners"] <= max_owners)).cast("long")
    return result.select("doc_id", "spans", live.alias("n_live"), (F.size("spans") - live).alias("n_copied"))


def span_list(spans: Column) -> Column:
    """Spans as text, ``kind:start:end`` joined by commas, in order of start and kind."""
    kinds = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
