"""Mixing corpus sources to target weights by hierarchical token budgets.

Sources form a tree, such as domain, language, source. The total budget is passed down the tree in
proportion to the weights of siblings. A branch that holds too few tokens, even when repeated for the
allowed number of epochs, keeps what it has, and its shortage goes to its siblings; only what all of
them together cannot take up goes to the siblings of their parent. Each leaf then gives its documents in
a seeded order that changes with every epoch, until its budget is filled.

Only a small table of documents' token counts is shuffled. Where a leaf's order is cut is found from
sums over ranges of that order, then exactly inside one range, so a leaf with a third of all documents
is never sorted as a whole.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from churnscope.llm.shared import c, read_corpus, stored

Weights = Mapping[tuple[str, ...], float]

#: Production mix of the documents table: the share of each domain, then of each language in it.
DOMAIN_WEIGHTS = {"crawl": 0.3, "curated": 0.7}
LANGUAGE_WEIGHTS = {"en": 0.6, "de": 0.15, "fr": 0.15, "es": 0.1}
#: A language outside the list, or none, gets this little beside the listed ones, which add up to 1.
OTHER_WEIGHT = 0.02
MIX: Weights = {(d,): w for d, w in DOMAIN_WEIGHTS.items()} | {(d, l): w for d in DOMAIN_WEIGHTS for l, w in LANGUAGE_WEIGHTS.items()}
ABSENT = "(none)"


def word_count(text: str) -> Column:
    """Words separated by white space; 0 for null."""
    return F.coalesce(F.regexp_count(c(text), F.lit(r"[^ \t\n\r\f\x0B]++")), F.lit(0)).cast("long")


def _weight(path: list[str], weights: Weights, default: float) -> Column:
    """Weight of the node named by the columns of ``path``."""
    own = {"/".join(k): float(w) for k, w in weights.items() if len(k) == len(path)}
    if not own:
        return F.lit(default)
    table = F.create_map(*[F.lit(x) for pair in own.items() for x in pair])
    return F.coalesce(F.element_at(table, F.concat_ws("/", *path)), F.lit(default))


def leaf_budgets(leaves: DataFrame, levels: list[str], budget: int, weights: Weights, max_epochs: int, default_weight: float = 1.0) -> DataFrame:
    """``leaves`` (the level columns and ``supply``) with ``quota``, the tokens to take from each leaf.

    At every level, siblings are ordered by how soon they run out. A sibling runs out if the level of
    filling that its parent's budget allows reaches its capacity; the others share the rest by weight.
    """
    nodes = leaves.withColumn("_quota", F.lit(float(budget)))
    for depth in range(1, len(levels) + 1):
        path, parent = levels[:depth], levels[: depth - 1]
        level = nodes.groupBy(*path).agg(F.sum(c("supply") * max_epochs).cast("double").alias("_room"), F.first("_quota").alias("_parent_quota"))
        level = level.withColumn("_weight", F.when(c("_room") > 0, _weight(path, weights, default_weight)).otherwise(0.0))
        siblings = Window.partitionBy(*(parent or [F.lit(0)]))
        order = siblings.orderBy(F.expr("IF(_weight > 0, _room / _weight, double('infinity'))"), *path)
        earlier = F.coalesce(F.sum("_room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        rest = F.sum("_weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        level = level.withColumn("_place", F.row_number().over(order)).withColumn(
            "_fill", F.when(c("_weight") > 0, F.greatest(c("_parent_quota") - earlier, F.lit(0.0)) / rest)
        )
        lasting = F.when(c("_weight") * c("_fill") < c("_room"), F.struct("_place", "_fill"))
        level = level.withColumn("_final", F.min(lasting).over(siblings)["_fill"])
        share = F.when(c("_weight") <= 0, 0.0).otherwise(F.least("_room", F.coalesce(c("_final") * c("_weight"), c("_room"))))
        nodes = nodes.drop("_quota").join(level.select(*path, share.alias("_quota")), path)
    return nodes.withColumn("quota", F.round("_quota").cast("long")).drop("_quota")


def mix(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Weights,
    budget: int | None = None,
    max_epochs: int = 4,
    seed: int = 42,
    id_col: str = "doc_id",
    text_col: str = "text",
    copies_col: str = "copies",
    default_weight: float = 1.0,
) -> DataFrame:
    """The chosen documents of ``docs`` with ``copies``, how often each is used.

    ``levels`` names the tree's levels from the top, with the column of each; ``weights`` has the weight
    of a node by its path, and ``default_weight`` holds for the others. ``budget`` is in words; by default
    it is what the documents have. Documents are taken whole, so a leaf may exceed its budget by less than
    one document. A null in a level is a branch of its own. Null and empty texts have no words; they are
    taken with the documents around them. Rows that share an id are taken or left together. ``copies_col``
    takes the place of a column of that name; other columns are kept.
    """
    keys = [f"_level_{k}" for k in range(len(levels))]
    placed = docs.withColumns({k: F.coalesce(v.cast("string"), F.lit(ABSENT)) for k, v in zip(keys, levels.values())})
    counted = stored(placed.select(*keys, c(id_col).alias("_id"), word_count(text_col).alias("_words")), "word-counts")
    leaves = counted.groupBy(*keys).agg(F.sum("_words").alias("supply"))
    if budget is None:
        budget = leaves.agg(F.sum("supply")).first()[0] or 0
    budgets = leaf_budgets(leaves, keys, budget, weights, max_epochs, default_weight)
    budgets = budgets.withColumn("_epochs", F.when(c("supply") > 0, F.floor(c("quota") / c("supply"))).otherwise(0))
    budgets = stored(budgets.withColumn("_part", c("quota") - c("_epochs") * c("supply")), "leaf-budgets")

    order = F.xxhash64(F.lit(seed), "_epochs", "_id")
    ordered = counted.join(budgets.where("_part > 0"), keys).withColumn("_order", order).withColumn("_range", F.shiftright("_order", 48))
    ranges = ordered.groupBy(*keys, "_range", "_part").agg(F.sum("_words").alias("_words"))
    so_far = F.sum("_words").over(Window.partitionBy(*keys).orderBy("_range")) - c("_words")
    last = (
        ranges.withColumn("_before", so_far)
        .where("_before < _part AND _before + _words >= _part")
        .groupBy(*keys)
        .agg(F.min(F.struct("_range", "_before")).alias("_cut"))
        .select(*keys, "_cut.*")
    )
    inside = ordered.join(last, [*keys, "_range"]).groupBy(*keys, "_part", "_before", "_order").agg(F.sum("_words").alias("_words"))
    before = c("_before") + F.sum("_words").over(Window.partitionBy(*keys).orderBy("_order")) - c("_words")
    cuts = inside.withColumn("_at", before).where("_at < _part").groupBy(*keys).agg(F.max("_order").alias("_last"))
    plan = stored(budgets.join(cuts, keys, "left").select(*keys, "_epochs", "_last"), "leaf-cuts")

    in_part = F.coalesce(F.xxhash64(F.lit(seed), "_epochs", c(id_col)) <= c("_last"), F.lit(False)).cast("long")
    chosen = placed.join(plan, keys).withColumn(copies_col, c("_epochs") + in_part)
    return chosen.where(c(copies_col) > 0).drop(*keys, "_epochs", "_last")


def document_levels() -> dict[str, Column]:
    """Tree of the documents table: the open crawl apart from curated sources, then language and source."""
    return {"domain": F.when(c("source") == "src0", "crawl").otherwise("curated"), "lang": c("lang"), "source": c("source")}


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents chosen for the production mix, and how often each is used."""
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "lang", "source", "text")
    return mix(docs, document_levels(), MIX, default_weight=OTHER_WEIGHT).select("doc_id", document_levels()["domain"].alias("domain"), "lang", "source", "copies", word_count("text").alias("n_words"))
