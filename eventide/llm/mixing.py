"""Mix documents to target weights along a tree of domains, languages and sources.

Every node shares its token budget among its children by weight. A child that cannot use its
share, even when repeated as often as allowed, leaves the rest to its siblings; only what all
of them together cannot use goes back up and to the siblings of their parent. A source is then
read in seeded epochs: as many whole ones as its budget covers, and the first part of the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.tables import broadcast_if_small, read_documents, word_count
from eventide.session import materialize

LEVELS = ("domain", "lang", "source")
LONG_FORM_WORDS = 300

# Share of each node among its siblings, by path; nodes not listed weigh 1.
WEIGHTS = {
    ("long-form",): 3.0, ("brief",): 1.0,
    ("long-form", "en"): 3.0, ("brief", "en"): 2.0,
}
MAX_EPOCHS = 2.0


def domain_of(text: Column) -> Column:
    """Long-form texts and brief ones form the two domains."""
    return F.when(word_count(text) >= LONG_FORM_WORDS, "long-form").otherwise("brief")


def share_budget(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Split ``budget`` (equal on all rows of a parent) by ``weight`` among rows with a
    ``capacity``; what a full row cannot take is split among the others. Adds ``share``."""
    ratio = F.col("capacity") / F.col("weight")
    order = Window.partitionBy(*parent).orderBy(ratio, *[c for c in LEVELS if c in nodes.columns])
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    level = (F.col("budget") - before) / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # Rows fill up in order of capacity per weight; the first that does not sets the level.
    ranked = nodes.withColumn("level", F.when(ratio > level, level))
    settled = F.first("level", ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return (ranked.withColumn("settled", settled)
            .withColumn("share", F.coalesce(F.least("capacity", F.col("weight") * F.col("settled")), F.col("capacity")))
            .drop("level", "settled"))


def leaf_budgets(leaves: DataFrame, weights: dict[tuple[str, ...], float], budget: float | None,
                 max_epochs: float) -> DataFrame:
    """Token budget of every leaf: ``leaves`` has the three levels and ``tokens``. Without a
    ``budget`` as many tokens are chosen as there are."""
    listed = F.create_map(*[x for path, w in weights.items() for x in (F.lit("\x1f".join(path)), F.lit(float(w)))]) \
        if weights else F.create_map().cast("map<string,double>")
    total = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0)).cast("double").alias("budget"))
    if budget is not None:
        total = total.select(F.lit(float(budget)).alias("budget"))
    shares = total.withColumn("_one", F.lit(1))
    parent: list[str] = []
    for depth in range(1, len(LEVELS) + 1):
        levels = list(LEVELS[:depth])
        nodes = leaves.groupBy(*levels).agg((F.sum("tokens") * max_epochs).cast("double").alias("capacity"))
        nodes = nodes.withColumn("weight", F.coalesce(listed[F.concat_ws("\x1f", *levels)], F.lit(1.0)))
        nodes = nodes.withColumn("_one", F.lit(1)).join(shares, ["_one", *parent])
        shares = share_budget(nodes, ["_one", *parent]).select("_one", *levels, F.col("share").alias("budget"))
        parent = levels
    return shares.drop("_one")


def _place(seed: int) -> Column:
    """A document's place in its leaf's current epoch, from 0 to 2^63."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epochs", "key"), 1)


def plan_mix(docs: DataFrame, domain: Column, weights: dict[tuple[str, ...], float] = WEIGHTS,
             budget: float | None = None, max_epochs: float = MAX_EPOCHS, seed: int = 11) -> DataFrame:
    """One row per leaf: the levels, ``tokens``, ``budget``, whole ``epochs``, and ``last``: the
    place up to which the next epoch is read (-1: not at all)."""
    narrow = materialize(_keyed(docs, domain).drop("row"))
    leaves = materialize(narrow.groupBy(*LEVELS).agg(F.sum("tokens").alias("tokens"), F.count("*").alias("n")))
    plan = leaves.join(leaf_budgets(leaves, weights, budget, max_epochs), list(LEVELS))
    plan = materialize(plan.withColumn("epochs", F.floor(F.col("budget") / F.greatest("tokens", F.lit(1)) + 1e-9))
                       .withColumn("rest", F.col("budget") - F.col("epochs") * F.col("tokens")))
    # Totals of slices of the epoch find the slice in which the budget ends; only there are
    # documents added up one by one. A leaf of n documents has about the square root of n
    # slices, of as many documents each, so neither sum is long however large the leaf.
    slices = F.ceil(F.sqrt("n"))
    place = narrow.join(broadcast_if_small(plan.select(*LEVELS, "n", "epochs", "rest")), list(LEVELS)).withColumn("place", _place(seed))
    part = F.floor(F.col("place") / F.lit(2.0 ** 63) * slices)
    place = place.withColumn("part", part)
    totals = place.groupBy(*LEVELS, "part").agg(F.sum("tokens").alias("t"), F.first("rest").alias("rest"))
    before = F.coalesce(F.sum("t").over(Window.partitionBy(*LEVELS).orderBy("part")
                                        .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ends = broadcast_if_small(materialize(
        totals.withColumn("before", before).where("before < rest AND before + t >= rest").select(*LEVELS, "part", "before")))
    running = F.sum("tokens").over(Window.partitionBy(*LEVELS).orderBy("place"))
    # A document belongs to the prefix if at least half of it fits.
    last = (place.join(ends, [*LEVELS, "part"])
            .withColumn("middle", F.col("before") + running - F.col("tokens") / 2).where("middle <= rest")
            .groupBy(*LEVELS).agg(F.max("place").alias("found")))
    edge = ends.join(plan.select(*LEVELS, "n"), list(LEVELS)).select(
        *LEVELS, (F.col("part") / slices * F.lit(2.0 ** 63)).cast("long").alias("edge"))
    return materialize(plan.join(last, list(LEVELS), "left").join(edge, list(LEVELS), "left").select(
        *LEVELS, "tokens", "budget", "epochs", F.coalesce("found", F.col("edge") - 1, F.lit(-1)).alias("last")))


def _keyed(docs: DataFrame, domain: Column) -> DataFrame:
    return docs.select(
        domain.alias("domain"), F.coalesce("lang", F.lit("")).alias("lang"), F.coalesce("source", F.lit("")).alias("source"),
        word_count("text").alias("tokens"), F.xxhash64("doc_id", "text").alias("key"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))


def with_copies(docs: DataFrame, domain: Column, plan: DataFrame, seed: int = 11) -> DataFrame:
    """Every document (struct ``row``) with its leaf, ``tokens`` and how many ``copies`` the mix takes."""
    copies = F.col("epochs") + F.when(_place(seed) <= F.col("last"), 1).otherwise(0)
    return _keyed(docs, domain).join(broadcast_if_small(plan.select(*LEVELS, "epochs", "last")), list(LEVELS)).withColumn(
        "copies", copies.cast("int"))


def mix_documents(docs: DataFrame, domain: Column | None = None, **options) -> DataFrame:
    """The mixed documents, with all their columns; one that is read in several epochs is repeated.

    NULL languages and sources are nodes of their own. Documents without words use no budget;
    they come along with the epochs of their source. Repeated rows are taken or left together.
    An empty table gives an empty table. Texts are not shuffled: the plan is one row per source.
    """
    domain = domain_of(F.col("text")) if domain is None else domain
    chosen = with_copies(docs, domain, plan_mix(docs, domain, **options), options.get("seed", 11)).where("copies > 0")
    return chosen.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        *[F.col("row")[c].alias(c) for c in docs.columns])


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the mix takes each document (0: left out), with its place in the tree."""
    docs, domain = read_documents(spark, data_dir), domain_of(F.col("text"))
    return with_copies(docs, domain, plan_mix(docs, domain)).select("row.doc_id", *LEVELS, "tokens", "copies")
