"""Mixing sources to target weights.

A token budget is handed down a tree of domain, language and source. Children share their
parent's budget by weight. A child that cannot use its part, because its documents are too
few even when repeated, leaves the rest to its siblings, so a shortage reaches the next
level up only when a whole family is exhausted. Each source then reads its documents in
seeded orders, one per epoch, until its budget is spent. Everything runs on Spark's own
expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.selection import KEY_BITS, first_beyond
from staylens.llm.storage import settle

LEVELS = ("domain", "lang", "source")

# Sources of curated text; all others count as crawled.
CURATED = ("src1", "src2", "src3", "src4", "src5")
WEIGHTS = {
    "domain": {"crawl": 0.6, "curated": 0.4},
    "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15},
}
# What all nodes of a family that the weights of their level do not name share, as a part of the
# stated weights. Documents without a language or in a rare one are thus read as well.
OTHER = 0.05
MAX_EPOCHS = 4
SEED = 17


def count_tokens(text: Column) -> Column:
    """Tokens of a text, counted as runs of characters other than white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def domain_of(source: Column, curated: Sequence[str] = CURATED) -> Column:
    return F.when(source.isin(*curated), "curated").otherwise("crawl")


def _weight(level: str, weights: Mapping[str, Mapping[str, float]]) -> Column:
    """The stated weight of a node, 1 where its level has none, and null where only others are stated."""
    stated = weights.get(level)
    if not stated:
        return F.lit(1.0)
    table = F.create_map(*[F.lit(x) for pair in stated.items() for x in pair])
    return F.try_element_at(table, F.coalesce(level, F.lit(""))).cast("double")


def _family_weight(level: str, weights: Mapping[str, Mapping[str, float]], family: Sequence[str]) -> Column:
    """The weight of a node among its family, in which all nodes without a stated one share ``OTHER``."""
    weight = _weight(level, weights)
    unnamed = F.count_if(weight.isNull()).over(Window.partitionBy(*family))
    other = OTHER * (sum(weights.get(level, {}).values()) or 1.0)
    return F.coalesce(weight, F.lit(other) / unnamed)


def share_budget(nodes: DataFrame, family: Sequence[str], weight: Column) -> DataFrame:
    """Divide ``_parent`` among the nodes of a family by weight, none above its ``_capacity``.

    With the nodes in order of capacity over weight, those that cannot fill their part come
    first. Each takes what it has, and the nodes after it share what is left.
    """
    nodes = nodes.withColumn("_weight", weight)
    ratio = F.when(F.col("_weight") > 0, F.col("_capacity") / F.col("_weight"))
    order = Window.partitionBy(*family).orderBy(ratio.asc_nulls_last(), *LEVELS)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    rest = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("_parent") - F.coalesce(F.sum("_capacity").over(before), F.lit(0))
    return (nodes.withColumns({"_ratio": ratio, "_left": left, "_weights": F.sum("_weight").over(rest)})
            .withColumn("_short", F.col("_ratio") * F.col("_weights") <= F.col("_left"))
            # What is left for a unit of weight where the first node comes that can fill its part;
            # it is lower at every later node.
            .withColumn("_level", F.max(F.when(~F.col("_short"), F.col("_left") / F.col("_weights")))
                        .over(Window.partitionBy(*family)))
            .withColumn("_budget", F.when(F.col("_weight") <= 0, F.lit(0.0)).when(F.col("_short"), F.col("_capacity"))
                        .otherwise(F.col("_level") * F.col("_weight")))
            .drop("_weight", "_ratio", "_left", "_weights", "_short", "_level"))


def budget_for_weights(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]]) -> float:
    """The most tokens that can be read in one epoch with every domain at its weight."""
    domains = leaves.groupBy("domain").agg(F.sum("tokens").alias("tokens")).withColumn("_root", F.lit(0))
    weight = _family_weight("domain", weights, ["_root"])
    shares = domains.where("tokens > 0").withColumn("_weight", weight).withColumn(
        "_share", F.col("_weight") / F.sum("_weight").over(Window.partitionBy("_root")))
    return shares.where("_share > 0").agg(F.min(F.col("tokens") / F.col("_share"))).first()[0] or 0.0


def leaf_budgets(leaves: DataFrame, budget: float, weights: Mapping[str, Mapping[str, float]],
                 max_epochs: int) -> DataFrame:
    """The tokens each leaf gets, from its ``tokens`` and the budget of the whole tree.

    A node can use at most what the leaves below it hold in ``max_epochs`` epochs, without
    those that a stated weight of 0 leaves out.
    """
    usable = F.lit(1.0)
    for level in LEVELS:
        usable = F.when(_weight(level, weights) <= 0, 0.0).otherwise(usable)
    nodes = leaves.withColumns({"_own": F.col("tokens") * max_epochs * usable, "_root": F.lit(0),
                                "_budget": F.lit(float(budget))})
    for depth, level in enumerate(LEVELS):
        path = ["_root", *LEVELS[:depth + 1]]
        parents = nodes.groupBy(*path).agg(F.sum("_own").alias("_capacity"), F.first("_budget").alias("_parent"))
        for missing in LEVELS[depth + 1:]:
            parents = parents.withColumn(missing, F.lit(None).cast("string"))
        shares = share_budget(parents, path[:-1], _family_weight(level, weights, path[:-1]))
        same = [F.col(f"n.{c}").eqNullSafe(F.col(f"s.{c}")) for c in path]
        nodes = (nodes.drop("_budget").alias("n").join(shares.select(*path, "_budget").alias("s"), same)
                 .select("n.*", "s._budget"))
    return nodes.withColumn("budget", F.floor("_budget").cast("long")).drop("_own", "_root", "_budget")


def _order_key(epoch: Column, document: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), epoch.cast("int"), document).bitwiseAND(F.lit((1 << KEY_BITS) - 1))


def _readings(docs: DataFrame, share: float, weights: Mapping[str, Mapping[str, float]], max_epochs: int, seed: int,
              domain: Column | None, for_weights: bool = False) -> DataFrame:
    """A row for each epoch in which a document is read: its columns as ``document``, and those of the mix.

    With ``for_weights`` the budget is larger than ``share`` says where that still meets the weights.
    """
    domain = domain_of(F.col("source")) if domain is None else domain
    node = {"domain": F.coalesce(domain, F.lit("")), "lang": F.coalesce("lang", F.lit("")),
            "source": F.coalesce("source", F.lit(""))}
    packed = docs.select(*[column.alias(name) for name, column in node.items()], F.xxhash64("doc_id", "text").alias("_document"),
                         count_tokens(F.col("text")).alias("tokens"), F.struct(*docs.columns).alias("document"))
    counted = settle(packed.drop("document"), "token-counts")
    leaves = settle(counted.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens")), "leaf-tokens")
    budget = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0))).first()[0] * share
    if for_weights:
        budget = max(budget, budget_for_weights(leaves, weights))
    budgets = leaf_budgets(leaves, budget, weights, max_epochs)
    epochs = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens"))).otherwise(0).cast("int")
    budgets = settle(budgets.withColumn("_epochs", epochs).withColumn(
        "_rest", F.col("budget") - F.col("_epochs") * F.col("tokens")).drop("tokens"), "leaf-budgets")
    last_epoch = (counted.join(budgets.where("_rest > 0").withColumnRenamed("_rest", "_limit"), list(LEVELS))
                  .withColumn("_key", _order_key(F.col("_epochs"), F.col("_document"), seed)))
    ends = first_beyond(last_epoch, LEVELS, "tokens")
    plan = settle(budgets.join(ends, list(LEVELS), "left").select(*LEVELS, "_epochs", "_end"), "mixing-plan")
    partial = _order_key(F.col("_epochs"), F.col("_document"), seed) < F.col("_end")
    times = F.col("_epochs") + F.coalesce(partial, F.lit(False)).cast("int")
    return (packed.join(plan, list(LEVELS)).withColumn("_times", times).where("_times > 0")
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_times") - 1)))
            .select("document", "domain", "tokens", "epoch", _order_key(F.col("epoch"), F.col("_document"), seed).alias("order_key")))


def mix_sources(docs: DataFrame, share: float = 1.0, weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
                max_epochs: int = MAX_EPOCHS, seed: int = SEED, domain: Column | None = None) -> DataFrame:
    """Select documents for a budget of ``share`` times the tokens there are.

    Returns a row for every epoch in which a document is read, with the columns of ``docs``
    and ``domain``, ``tokens``, ``epoch`` (from 0) and ``order_key``, by which the documents
    of an epoch are ordered; these four replace columns of the same names. A leaf's last epoch
    ends before the first document that would exceed the budget. A null language or source is
    a node of its own, named by the empty string. Rows alike in id and text are taken or left
    together. Nodes that the weights of their level do not name share the weight ``OTHER``; a
    stated weight of 0 leaves a node out.
    """
    added = ["domain", "tokens", "epoch", "order_key"]
    return _readings(docs, share, weights, max_epochs, seed, domain).select(
        *[F.col("document")[c].alias(c) for c in docs.columns if c not in added], *added)


def mix_once(docs: DataFrame, least_share: float, weights: Mapping[str, Mapping[str, float]] = WEIGHTS, seed: int = SEED,
             domain: Column | None = None) -> DataFrame:
    """Leave out documents of domains that hold more than their weight; the others stay, each once, with its columns.

    As much is kept as the weights allow. Where one domain is so small that they would cost more
    than ``least_share`` leaves, that part of the tokens is kept and the weights are only approached.
    """
    return _readings(docs, least_share, weights, 1, seed, domain, for_weights=True).select(
        *[F.col("document")[c].alias(c) for c in docs.columns])


def reached_weights(docs: DataFrame, domain: Column | None = None) -> DataFrame:
    """The part of all tokens that each domain and language holds, to be put beside the targets."""
    domain = domain_of(F.col("source")) if domain is None else domain
    held = docs.groupBy(domain.alias("domain"), "lang").agg(F.sum(count_tokens(F.col("text"))).alias("tokens"))
    return held.withColumn("share", F.col("tokens") / F.sum("tokens").over(Window.partitionBy(F.lit(0))))


def mixture(docs: DataFrame) -> DataFrame:
    """The documents of a full mix with their epochs, without their texts."""
    return mix_sources(docs.select("doc_id", "text", "lang", "source")).drop("text")
