"""Sharding: documents are packed into shards whose bytes, tokens and rows are all near equal.

Equal texts form a group and stay together unless the group is so large that no shard could
hold it and stay level; such a group is split by document. Small groups are taken together
in bundles, whose number is bounded, and the bundles are packed one by one: each goes where
its sizes and the shard's residual capacity have the highest dot product.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.mixing import count_tokens
from staylens.llm.storage import settle

SHARDS = 40
BUNDLES_PER_SHARD = 256
LARGE = 1 / 16  # a group above this part of a shard's fair share is packed on its own
PIECE = 1 / 2  # a group above a whole fair share is split into pieces of about this part at most
OVERHEAD_BYTES = 16  # framing of a stored document
NUMBERED_TOGETHER = 64  # parts of a shard whose rows are numbered by separate tasks

SIZES = ("bytes", "tokens", "rows")
# How much each size counts in the dot product. Where sizes are at odds, as with many tiny copies,
# bytes stay level and the others follow as far as they can.
IMPORTANCE = np.array([64, 1, 1])


def text_size(text: Column) -> Column:
    """Bytes a document takes in a shard: its text in UTF-8 and the framing."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + OVERHEAD_BYTES).cast("long")


def pack(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Place items with several sizes each into ``shards`` bins and return the bin of every item.

    Sizes are scaled to shares of a bin's fair capacity. The largest items go first, each to
    the bin whose residual capacity has the highest dot product with the item.
    """
    total = sizes.sum(axis=0)
    shares = sizes * shards / np.where(total > 0, total, 1)
    residual = np.ones((shards, sizes.shape[1]))
    placed = np.zeros(len(sizes), dtype=np.int64)
    for i in np.lexsort((np.arange(len(sizes)), -shares.max(axis=1))):
        placed[i] = np.argmax(residual @ (shares[i] * IMPORTANCE))
        residual[placed[i]] -= shares[i]
    return placed


def assign_shards(docs: DataFrame, shards: int = SHARDS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the place in the shard, gapless from 0) to every row.

    A null text is an empty one. Rows without id are spread like all others. Rows alike in id
    and text stay together. All other columns are kept; columns named ``shard`` or ``slot``
    are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("shard", "slot")
    group = F.xxhash64(F.coalesce(text, F.lit("")))
    spread = F.xxhash64(F.lit("spread"), F.col(doc_id), group)
    sized = settle(docs.select(group.alias("_group"), spread.alias("_spread"), text_size(F.col(text)).alias("bytes"),
                               count_tokens(F.col(text)).alias("tokens"), F.lit(1).cast("long").alias("rows")),
                   "text-sizes")
    total = sized.agg(*[F.coalesce(F.sum(s), F.lit(1)).alias(s) for s in SIZES]).first()
    share = F.greatest(*[F.col(s) * shards / F.lit(max(total[s], 1)) for s in SIZES])
    # At most 3 * shards / LARGE groups can be this large, however many rows there are.
    large = settle(sized.groupBy("_group").agg(*[F.sum(s).alias(s) for s in SIZES])
                   .where(share > LARGE)
                   .select("_group", F.when(share > 1, F.ceil(share / PIECE)).otherwise(1).alias("_pieces")),
                   "large-groups")

    def bundled(df: DataFrame) -> DataFrame:
        common = F.pmod(F.xxhash64("_group"), F.lit(shards * BUNDLES_PER_SHARD))
        return (df.join(F.broadcast(large), "_group", "left")
                .withColumn("_bundle", F.when(F.col("_pieces").isNull(), common)
                            .otherwise(F.xxhash64("_group", F.pmod("_spread", "_pieces"))))
                .drop("_pieces"))

    bundles = (bundled(sized).groupBy("_bundle").agg(*[F.sum(s).alias(s) for s in SIZES])
               .orderBy("_bundle").toPandas())
    placed = pack(bundles[list(SIZES)].to_numpy(dtype=float), shards)
    plan = spark.createDataFrame(
        list(zip(bundles["_bundle"].tolist(), placed.tolist())), "_bundle long, shard int")
    return number_rows(
        bundled(docs.withColumns({"_group": group, "_spread": spread})).join(F.broadcast(plan), "_bundle"),
        bundled(sized).join(F.broadcast(plan), "_bundle")).drop("_bundle", "_group", "_spread", "_part")


def number_rows(docs: DataFrame, sized: DataFrame) -> DataFrame:
    """Add ``slot``: rows are numbered in parts of a shard, each from where the parts before it end."""
    part = F.pmod(F.col("_spread"), F.lit(NUMBERED_TOGETHER))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    counts = sized.withColumn("_part", part).groupBy("shard", "_part").agg(F.count(F.lit(1)).alias("_rows"))
    offsets = counts.select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("shard", "_part").orderBy("_spread")
    return (docs.withColumn("_part", part).withColumn("_row", F.row_number().over(within))
            .join(F.broadcast(offsets), ["shard", "_part"])
            .withColumn("slot", (F.col("_offset") + F.col("_row") - 1).cast("long")).drop("_row", "_offset"))


def shard_report(docs: DataFrame) -> DataFrame:
    """The shard and slot of every document with its size and the CRC-32 of its text."""
    sharded = assign_shards(docs.select("doc_id", "text"))
    return sharded.select(
        "doc_id", text_size(F.col("text")).alias("size"),
        F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
