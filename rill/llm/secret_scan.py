"""Secrets in texts, judged by who else has them.

A credential from a manual is copied into the texts of many owners; a live one
stays with its own. Every candidate is hashed, and the hashes are counted by
repository and owner over the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rill.llm.common import stored

# Patterns of the known kinds, and the shortest value that counts.
ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGNED, 1, 6),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
    "token": (r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{20,}", 0, 20),
}
BASE = 3  # the first kinds count wherever they occur, the last only where it looks live
MIXED = r"^(?=.*[0-9].*[0-9])(?=.*[a-z])(?=.*[A-Z])"
SALTS = 16


def matches(text: Column, number: int) -> Column:
    """All matches of one kind in order: the characters before each, its own number
    of characters, and the value's length, hash and look. Null where there is none."""
    pattern, group, _ = list(KINDS.values())[number]
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))

    def described(match: Column, before: Column) -> Column:
        value = F.regexp_extract(match, pattern, group) if group else match
        return F.struct(F.char_length(before).alias("before"), F.char_length(match).alias("size"), F.char_length(value).alias("value_size"),
                        F.sha2(value, 256).alias("hash"), value.rlike(MIXED).alias("mixed"))

    gaps = F.split(text, pattern, -1)
    return F.when(F.size(found) > 0, F.zip_with(found, F.slice(gaps, 1, F.size(found)), described))


def candidates(docs: DataFrame, id_col: str, text_col: str, repository_col: str, owner_col: str) -> DataFrame:
    """One row per row of ``docs``, without its text: ids, repository, owner and the matches of each kind."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("doc_id"),
        F.coalesce(F.col(repository_col).cast("string"), F.lit("")).alias("repository"),
        F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        *(matches(text, i).alias(kind) for i, kind in enumerate(KINDS)))


def find_secrets(docs: DataFrame, repository_col: str = "source", owner_col: str = "source", copied: int = 3,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (doc_id, secrets). ``secrets`` lists (start, number, kind,
    end, hash, repositories, owners, verdict) by start, then kind; it is empty if there are none.

    ``start`` and ``end`` count characters, end exclusive. Kinds are assignments
    to password-like names, access key ids, long hexadecimal numbers, and other
    long tokens of letters and digits. The verdict is ``copied`` for values that at
    least ``copied`` owners have, ``live`` for values of one owner, ``shared`` for the
    rest. Tokens are only listed if they are live, mix cases and digits, and begin outside
    the other kinds. Values themselves are never stored, only their SHA-256.

    Null text counts as empty; a null repository or owner is one of its own. Repeated
    ids each get a row. Other columns are ignored; an empty table gives no rows.
    """
    rows = stored(candidates(docs, id_col, text_col, repository_col, owner_col), "secret-candidates")
    kinds = F.array(*(F.struct(F.lit(i).alias("number"), F.col(kind).alias("matches")) for i, kind in enumerate(KINDS)))
    each = rows.select("row", "repository", "owner", F.explode(kinds).alias("kind")).select(
        "row", "repository", "owner", "kind.number", F.posexplode("kind.matches").alias("place", "match"))
    so_far = Window.partitionBy("row", "number").orderBy("place")
    end = F.sum(F.col("match.before") + F.col("match.size")).over(so_far)
    shortest = F.element_at(F.array(*(F.lit(least) for _, _, least in KINDS.values())), F.col("number") + 1)
    spans = each.select("row", "repository", "owner", "number", "match.hash", "match.mixed", "match.value_size",
                        (end - F.col("match.size")).alias("start"), end.alias("end"))
    spans = spans.where((F.col("value_size") >= shortest) & ((F.col("number") < BASE) | F.col("mixed")))
    covered = F.max(F.when(F.col("number") < BASE, F.col("end"))).over(Window.partitionBy("row").orderBy("start", "number"))
    spans = spans.withColumn("covered", covered).where((F.col("number") < BASE) | F.col("covered").isNull() | (F.col("covered") <= F.col("start")))
    spans = stored(spans.drop("covered", "value_size", "mixed"), "secret-spans")

    # Values with one owner and repository need no lookup; a value that is everywhere is looked up in parts.
    owners = spans.select("hash", "repository", "owner").distinct().groupBy("hash").agg(
        F.count_distinct("repository").alias("repositories"), F.count_distinct("owner").alias("owners")).where("repositories > 1 or owners > 1")
    owners = owners.withColumn("salt", F.explode(F.expr(f"sequence(0L, {SALTS - 1}L)")))
    judged = spans.withColumn("salt", F.pmod("row", F.lit(SALTS))).join(owners, ["hash", "salt"], "left").na.fill(1, ["repositories", "owners"])
    verdict = F.when(F.col("owners") >= copied, "copied").when(F.col("owners") == 1, "live").otherwise("shared")
    judged = judged.withColumn("verdict", verdict).where((F.col("number") < BASE) | (F.col("verdict") == "live"))
    kind = F.element_at(F.array(*map(F.lit, KINDS)), F.col("number") + 1)
    per_row = judged.groupBy("row").agg(F.array_sort(F.collect_list(
        F.struct("start", "number", kind.alias("kind"), "end", "hash", "repositories", "owners", "verdict"))).alias("secrets"))
    return rows.select("row", "doc_id").join(per_row, "row", "left").select(
        "doc_id", F.coalesce("secrets", F.array().cast(per_row.schema["secrets"].dataType)).alias("secrets"))


def secret_report(found: DataFrame) -> DataFrame:
    """Per document, how many secrets of each known kind it has, where they are, and
    how many of them no other owner has."""
    def joined(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, s -> concat(s.kind, ':', s.start, ':', s.end)), ',')")

    known = f"filter(secrets, s -> s.number < {BASE})"
    return found.select(
        "doc_id", *(F.expr(f"cast(size(filter(secrets, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in list(KINDS)[:BASE]),
        F.sha2(joined(known), 256).alias("base_sha256"), joined("secrets").alias("spans"),
        F.expr("cast(size(filter(secrets, s -> s.verdict = 'live')) as long)").alias("n_live"),
        F.expr("cast(size(filter(secrets, s -> s.verdict = 'copied')) as long)").alias("n_copied"))
