"""Fixity audit of web archive files: records are hashed into a tree of offset
ranges per file. Replicas are compared from the roots down, and only ranges that
differ are followed, down to the damaged records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rill.llm.common import stored

RANGE = 2**16
FANOUT = 16
LEVELS = 7  # the root spans 2**16 * 16**7 bytes, more than any archive file


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """Levels of hashes (file, node, digest), from the records to one root per file.

    ``records`` has file, offset and record. A record's hash covers its bytes. The
    first ranges are 64 KiB of offsets, each next one joins up to 16 of them; a
    range's hash covers its children's positions and hashes in order. Rows at the
    same offset all count; a null file is the unnamed one, a null offset is -1.
    """
    leaves = records.select(F.coalesce("file", F.lit("")).alias("file"), F.coalesce("offset", F.lit(-1)).cast("long").alias("node"),
                            F.sha2("record", 256).alias("digest"))
    levels = [stored(leaves, "fixity")]
    for level in range(LEVELS + 1):
        node = F.floor(F.col("node") / F.lit(FANOUT if level else RANGE))
        child = F.struct("node", F.coalesce("digest", F.lit("")).alias("digest"))
        ranges = levels[-1].groupBy("file", node.alias("range")).agg(F.sort_array(F.collect_list(child)).alias("below"))
        joined = F.array_join(F.transform("below", lambda x: F.concat_ws(":", x["node"].cast("string"), x["digest"])), "\n")
        levels.append(stored(ranges.select("file", F.col("range").alias("node"), F.sha2(joined, 256).alias("digest")), "fixity"))
    return levels


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """The records in which two copies of an archive differ: (file, offset, status,
    original_sha256, replica_sha256).

    Both inputs have file, offset and record. status is ``changed``, ``missing``
    (only in the original) or ``extra`` (only in the replica). Null records have no
    hash and equal each other. Equal copies and empty tables give no rows.
    """
    ours, theirs = hash_tree(original), hash_tree(replica)
    differing = None
    for level in range(LEVELS + 1, -1, -1):
        sides = []
        for side, name in ((ours[level], "original"), (theirs[level], "replica")):
            if differing is not None:
                parent = F.floor(F.col("node") / F.lit(FANOUT if level else RANGE))
                side = side.withColumn("parent", parent).join(differing, ["file", "parent"], "left_semi").drop("parent")
            sides.append(side.groupBy("file", "node").agg(
                F.array_join(F.sort_array(F.collect_list("digest")), " ").alias(name), F.lit(True).alias(f"in_{name}")))
        both = sides[0].join(sides[1], ["file", "node"], "full")
        both = both.where("not (original <=> replica) or not (in_original <=> in_replica)")
        if level:
            differing = stored(both.select("file", F.col("node").alias("parent")), "fixity")
    status = F.when(F.col("in_replica").isNull(), "missing").when(F.col("in_original").isNull(), "extra").otherwise("changed")
    return both.select("file", F.col("node").alias("offset"), status.alias("status"),
                       F.col("original").alias("original_sha256"), F.col("replica").alias("replica_sha256"))
