"""Documents whose sets of word n-grams are nearly the same, by prefix filters in several orders.

Sort the n-grams of two sets by any one order: if the sets are similar enough, the first few
n-grams of both have one in common. That holds in every order, so a pair of documents must pass
the test in each of several unrelated orders before its sets are compared.

1. Every document's first n-grams in one hashed order are counted over the corpus. A similar
   pair shares not one but a known number of them; documents that share fewer with all others
   together are settled at once. Most of a corpus ends here.
2. The rest are given prefixes in several orders, in each of which n-grams that many documents
   hold come last. So a passage found everywhere brings no documents together, and neither does
   an original whose copies were edited too much: their edits come first, and are their own.
3. Documents that meet at n-grams are first compared with the most central one there, the one
   whose n-grams most others hold: the original among its edited copies. These links merge most
   near copies. Of the rest, documents near the same central one are paired by what they differ
   from it in, and others if they share as many early n-grams as a similar pair must. So a group
   of a thousand near copies costs thousands of comparisons, not a million, and no link between
   components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components
from eventide.llm.tables import broadcast_if_small, hand_over_few, read_documents
from eventide.llm.wordscan import find_words, hash_runs, hash_words, mix
from eventide.session import materialize

SHINGLE_WORDS = 3
PERCENT = 90
ORDERS = 3
COMMON_SHARE = 8          # an n-gram is common if this many of the documents still compared hold it
COMMON_LIMIT = 1_000_000  # most common n-grams to put last; only affects speed
NEAR_LEAD = 4             # a document is near its lead up to this many times a link's differences
BATCH_BYTES = 2 << 20
BATCH_NGRAMS = 1 << 20

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def shingle_sets(texts: list[str | None], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashed word ``k``-grams of every text (A-Z lower-cased): hashes, the text each
    belongs to (ascending), and set sizes. A text of fewer words is one n-gram as a whole."""
    words = find_words([(t or "").encode().translate(_LOWER) for t in texts])
    hashes, sizes = hash_words(words), np.diff(words.first)
    owner = np.repeat(np.arange(len(texts)), sizes)
    runs = hash_runs(hashes, k)
    inside = owner[:len(runs)] == owner[k - 1:] if len(runs) else np.empty(0, bool)
    short = np.flatnonzero((sizes > 0) & (sizes < k))
    whole = [hash_runs(hashes[words.first[i]:words.first[i + 1]], sizes[i])[0] ^ np.uint64(sizes[i]) for i in short]
    tokens = np.concatenate([runs[inside], np.array(whole, np.uint64)])
    owner = np.concatenate([owner[:len(runs)][inside], short])
    order = np.lexsort((tokens, owner))
    tokens, owner = tokens[order], owner[order]
    if len(tokens):
        new = np.append(True, (tokens[1:] != tokens[:-1]) | (owner[1:] != owner[:-1]))
        tokens, owner = tokens[new], owner[new]
    return tokens, owner, np.bincount(owner, minlength=len(texts))


def _fingerprints(tokens: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    total = np.zeros(len(sizes), np.uint64)
    np.add.at(total, owner, mix(tokens + np.uint64(1)))
    return mix(total + sizes.astype(np.uint64)).view(np.int64)


def _room(sizes, percent: int):
    """How many n-grams of a set may be missing from a similar one, plus one."""
    return sizes - -(-percent * sizes // 100) + 1


def _reserve(sizes, percent: int):
    """How many further n-grams the first prefix takes, and so how many a pair shares."""
    return -(-_room(sizes, percent) // 4)


def _first_reserve(sizes, percent: int):
    """The same for the first test of all. It asks for about half of a document's first n-grams, since
    in a large corpus many n-grams are shared by chance."""
    room = _room(sizes, percent)
    return np.minimum(room, sizes - room + 1)


def _prefixes(tokens, owner, sizes, rank, length) -> list[np.ndarray]:
    """Each text's first ``length`` n-grams by ``rank``."""
    order = np.lexsort((rank, owner))
    begin = np.cumsum(sizes) - sizes
    ranked = tokens[order].view(np.int64)
    return [ranked[b:b + n] for b, n in zip(begin, np.minimum(length, sizes))]


def _in_parts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut batches so that each holds a few megabytes of text (or one long text)."""
    for pdf in batches:
        part = pdf["text"].str.len().fillna(0).cumsum() // BATCH_BYTES
        for _, rows in pdf.groupby(part, sort=False):
            yield rows


def _links(pairs: DataFrame, prefixes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that share enough early n-grams (``needs`` in the first order, one in every
    other) and are similar enough."""
    def beside(pairs, table, column):
        """The pairs with both documents' ``column``; small tables of pairs are sent to it."""
        pairs = broadcast_if_small(materialize(pairs))
        b = table.select(F.col("node").alias("b"), F.col(column).alias("of_b"))
        b = b.join(broadcast_if_small(materialize(pairs.select("b").distinct())), "b", "left_semi")
        return table.select(F.col("node").alias("a"), F.col(column).alias("of_a")).join(pairs, "a").join(b, "b")

    early = prefixes.select("node", F.struct("prefix", "others").alias("early"))
    met = beside(pairs, early, "early").where(F.size(F.array_intersect("of_a.prefix", "of_b.prefix")) >= F.col("needs"))
    for i in range(ORDERS - 1):
        met = met.where(F.arrays_overlap(F.col("of_a.others")[i], F.col("of_b.others")[i]))
    sizes, common = F.size("of_a") + F.size("of_b"), F.size(F.array_intersect("of_a", "of_b"))
    similar = 100 * common >= percent * (sizes - common)
    return materialize(beside(met.select("a", "b"), sets, "set").where(similar).select("a", "b"))


def _against_leads(follows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """node, ``lead``, set sizes and ``d``, in how many n-grams they differ; ``near`` if that is not
    too many and ``linked`` if they are similar. For near ones also the n-grams that ``node`` has
    beyond its lead's (``more``) and lacks (``fewer``)."""
    follows = materialize(follows)
    leads = sets.join(broadcast_if_small(materialize(follows.select(F.col("lead").alias("node")).distinct())), "node", "left_semi")
    leads = materialize(leads.select(F.col("node").alias("lead"), F.col("set").alias("lead_set")))
    both = sets.select("node", "set").join(broadcast_if_small(follows), "node").join(leads, "lead")
    parts = both.select("node", "lead", F.size("set").alias("n"), F.size("lead_set").alias("n_lead"),
                        F.array_except("set", "lead_set").alias("more"), F.array_except("lead_set", "set").alias("fewer"))
    differ = F.size("more") + F.size("fewer")
    allowed = (100 - percent) * (F.col("n") + F.col("n_lead"))
    near = (100 + percent) * differ <= NEAR_LEAD * allowed
    return materialize(parts.select("node", "lead", "n", "n_lead", differ.alias("d"), near.alias("near"),
                                    ((100 + percent) * differ <= allowed).alias("linked"),
                                    F.when(near, F.col("more")).alias("more"), F.when(near, F.col("fewer")).alias("fewer")))


def _links_beside_leads(near: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links between documents near the same lead that are not in one component yet.

    What two documents differ in is what their differences from the lead differ in. If one of
    them is not linked with the lead, they must share over half of the other's difference. So
    the prefix filter works on the differences alone, those that few others near the lead have
    first: most are a document's own, and bring few documents together.
    """
    open_leads = near.where("NOT linked").select("lead").distinct()
    rows = near.join(open_leads, "lead", "left_semi")
    diffs = materialize(rows.select("lead", "node", F.explode(F.concat("more", "fewer")).alias("token")))
    held = diffs.groupBy("lead", "token").agg(F.count("*").alias("held"))
    ranked = diffs.join(held, ["lead", "token"]).groupBy("node").agg(
        F.array_sort(F.collect_list(F.struct("held", "token")))["token"].alias("diff"))
    differs = F.size("more") + F.size("fewer")
    rows = materialize(rows.join(ranked, "node").join(roots, "node", "left").select(
        "node", "lead", "n", "linked", F.coalesce("root", "node").alias("root"), "diff", differs.alias("d"),
        # More than this many differences are shared with any similar document not linked with the lead.
        F.floor(((100 + percent) * differs + (100 - percent) * (F.col("n_lead") - F.col("n")))
                / (2 * (100 + percent))).cast("int").alias("half")))
    allowed = F.floor((100 - percent) * F.col("n") / percent).cast("int")    # differences from a similar set, at most
    probe = rows.where("NOT linked").select(
        "lead", F.col("node").alias("x"), F.col("root").alias("rx"), F.col("n").alias("n_x"), F.col("d").alias("d_x"),
        F.posexplode(F.slice("diff", 1, F.least("d", allowed + 1))).alias("at_x", "token"))
    index = rows.select("lead", "node", "root", "n", "d", F.posexplode(F.slice("diff", 1, F.col("d") - F.col("half"))).alias("at", "token"))
    # The first difference that two documents share leaves room for the others they need.
    room = F.least(F.col("d") - F.col("at"), F.col("d_x") - F.col("at_x"))
    enough = (100 + percent) * (F.col("d") + F.col("d_x") - 2 * room) <= (100 - percent) * (F.col("n") + F.col("n_x"))
    pairs = materialize(probe.join(index, ["lead", "token"]).where("rx != root").where(enough).select(
        F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).distinct())
    a, b = (rows.select(F.col("node").alias(s), F.col("n").alias(f"n_{s}"), F.col("diff").alias(f"diff_{s}")) for s in "ab")
    differ = F.size("diff_a") + F.size("diff_b") - 2 * F.size(F.array_intersect("diff_a", "diff_b"))
    similar = (100 + percent) * differ <= (100 - percent) * (F.col("n_a") + F.col("n_b"))
    return materialize(broadcast_if_small(pairs).join(a, "a").join(b, "b").where(similar).select("a", "b"))


def similar_documents(docs: DataFrame, k: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """doc_id, ``n_shingles`` (distinct word ``k``-grams) and ``component_id``: the smallest
    doc_id reached by links, itself included, of every row of ``docs`` (doc_id, text). ``row``
    is a hash of doc_id and text, and ``lead`` that of the component's first row.

    Two documents are linked when their sets' intersection is at least ``percent`` % of their
    union. NULL and wordless texts have an empty set and no links. Repeated rows and texts with
    equal sets are linked. NULL doc_ids count only if a component has no other. Other columns are
    ignored; an empty table gives an empty table.
    """
    hand_over_few(docs.sparkSession)
    source = docs.select(F.col("doc_id").alias("id"), "text", F.xxhash64("doc_id", "text").alias("row"))

    def first_prefix(batches):
        for pdf in _in_parts(batches):
            tokens, owner, sizes = shingle_sets(list(pdf["text"]), k)
            length = _room(sizes, percent) - 1 + _first_reserve(sizes, percent)
            yield pd.DataFrame({
                "id": pdf["id"].astype("Int64").array, "row": pdf["row"].array, "n": sizes,
                "node": pd.array(_fingerprints(tokens, owner, sizes), "Int64"),
                "prefix": _prefixes(tokens, owner, sizes, mix(tokens), length)})

    read = materialize(source.mapInPandas(
        first_prefix, "id long, row long, n long, node long, prefix array<long>"))
    nodes = read.where("n > 0").groupBy("node").agg(F.min("row").alias("row"), F.min(F.struct(F.isnull("id").alias("no_id"), "id", "row")).alias("lead"))

    # 1. Documents that share enough of their first n-grams with others (one per distinct set).
    distinct = read.where("n > 0").join(nodes.select("node", "row"), ["node", "row"], "left_semi")
    early = distinct.select("node", "n", F.explode("prefix").alias("token"))
    held = materialize(early.groupBy("token").agg(F.count("*").alias("held")).where("held > 1"))
    smallest = -F.floor(-F.lit(percent) * F.col("n") / 100)              # size of a similar set, at least
    kept = -F.floor(-F.lit(percent) * smallest / 100)                    # n-grams that it has in common, at least
    room = smallest - kept + 1
    shares = F.ceil(room / 4).cast("int")
    alive = materialize(early.join(held.select("token"), "token").groupBy("node", "n").agg(F.count("*").alias("shared"))
                        .where(F.col("shared") >= F.least(room, kept)).join(nodes, "node").select("row"))

    # 2. Their sets, and prefixes in several orders with common n-grams last.
    def whole_sets(batches):
        for pdf in _in_parts(batches):
            tokens, owner, sizes = shingle_sets(list(pdf["text"]), k)
            yield pd.DataFrame({"node": _fingerprints(tokens, owner, sizes),
                                "set": np.split(tokens.view(np.int64), np.cumsum(sizes)[:-1])})

    sets = materialize(source.join(broadcast_if_small(alive), "row").mapInPandas(whole_sets, "node long, set array<long>"))
    often = materialize(
        sets.select(F.explode("set").alias("token")).groupBy("token").agg(F.count("*").alias("held"))
        .where(F.col("held") >= COMMON_SHARE).orderBy(F.desc("held"), "token").limit(COMMON_LIMIT).select("token"))
    common = often.toPandas()["token"].to_numpy(np.int64).view(np.uint64)

    def all_prefixes(batches):
        parts = (rows for pdf in batches for _, rows in pdf.groupby(pdf["set"].str.len().cumsum() // BATCH_NGRAMS, sort=False))
        for pdf in parts:
            sizes = pdf["set"].str.len().to_numpy(np.int64)
            tokens = np.concatenate(list(pdf["set"])).view(np.uint64)
            owner = np.repeat(np.arange(len(pdf)), sizes)
            late = np.isin(tokens, common).astype(np.uint64) << np.uint64(63)
            room = _room(sizes, percent)
            lengths = [room - 1 + _reserve(sizes, percent)] + [room] * (ORDERS - 1)
            by_order = [_prefixes(tokens, owner, sizes, late | (mix(tokens ^ np.uint64(i + 1)) >> np.uint64(1)), length)
                        for i, length in enumerate(lengths)]
            yield pd.DataFrame({"node": pdf["node"], "n": sizes, "prefix": by_order[0],
                                "others": [[o[i] for o in by_order[1:]] for i in range(len(sizes))]})

    prefixes = materialize(sets.mapInPandas(
        all_prefixes, "node long, n long, prefix array<long>, others array<array<long>>"))

    # 3. Compare with the most central document met, then across components.
    meet = prefixes.select("node", "n", F.size("prefix").alias("early"), F.posexplode("prefix").alias("at", "token")).distinct()
    groups = meet.groupBy("token").agg(F.count("*").alias("m")).where("m > 1")
    meet = materialize(meet.join(groups, "token").select("token", "node", "m", "n", "at", "early", shares.alias("needs")))
    # All n-grams that a document shares with one it meets come after its own first ones.
    central = materialize(meet.groupBy("node").agg(F.sum("m").alias("score"), (F.first("n") - F.min("at")).alias("reach")))
    leads = meet.join(central, "node").groupBy("token").agg(F.max_by("node", F.struct("score", "node")).alias("lead"))
    followed = meet.join(leads, "token").where("node != lead").groupBy("node", "lead").agg(F.count("*").alias("times"))
    follows = followed.groupBy("node").agg(F.max_by("lead", F.struct("times", "lead")).alias("lead"))
    compared = _against_leads(follows, sets, percent)
    near = compared.where("near")
    links = near.where("linked").select(F.col("lead").alias("a"), F.col("node").alias("b"))
    roots = materialize(connected_components(links))
    # Distances from a lead, in steps of what similar sets may differ in. One that is far from its lead
    # can't be similar to others of the same lead unless they are nearly as far from it.
    step = F.greatest(F.lit(1), F.floor((100 - percent) * F.col("n_lead") / percent))
    beyond = F.col("d") - F.floor((100 - percent) * F.col("n") / percent)
    distant = F.when(~F.col("near"), F.struct("lead", F.floor(beyond / step).alias("steps")))
    by_lead = compared.select("node", F.when(F.col("near"), F.col("lead")).alias("lead"),
                              F.when(F.col("near"), F.floor(F.col("d") / step)).alias("steps"), distant.alias("far"))
    # The first n-gram that two similar documents share has the others that they need after it, so
    # the last of each prefix, which are the common ones, bring no further documents together.
    placed = materialize(
        meet.where("at + needs <= early").join(roots, "node", "left").join(by_lead, "node", "left").join(central, "node")
        .select("token", "node", "m", "needs", "n", "reach", F.coalesce("root", "node").alias("root"),
                F.coalesce("lead", "node").alias("lead"), F.coalesce("steps", F.lit(0)).alias("steps"), "far"))
    # Documents of one component need no comparison, and those near one lead are compared below.
    # Leave out pairs within the larger of these groups at every n-gram: it is never spelled out.
    sizes = placed.groupBy("token", "root").agg(F.count("*").alias("held"), F.first("m").alias("m")).select(
        "token", "m", "held", F.col("root").alias("main_root"), F.lit(None).cast("long").alias("main_lead"))
    sizes = sizes.unionByName(placed.groupBy("token", "lead").agg(F.count("*").alias("held"), F.first("m").alias("m")).select(
        "token", "m", "held", F.lit(None).cast("long").alias("main_root"), F.col("lead").alias("main_lead")))
    main = F.struct("held", "main_root", "main_lead")
    largest = sizes.groupBy("token").agg(F.max(main).alias("main"), F.first("m").alias("all")).where("main.held < all")
    inside = F.coalesce(F.col("root") == F.col("main.main_root"), F.col("lead") == F.col("main.main_lead"))
    apart = placed.join(largest, "token").withColumn("inside", inside)
    small = apart.where("NOT inside").select(
        "token", F.col("node").alias("x"), F.col("root").alias("rx"), F.col("lead").alias("lx"), F.col("needs").alias("nx"),
        F.col("n").alias("n_x"), F.col("reach").alias("reach_x"), "far")
    # Meet the leads first, and only then the documents near them.
    groups = apart.select("token", "lead", "steps").distinct()
    hopeless = F.coalesce((F.col("lead") == F.col("far.lead")) & (F.col("steps") < F.col("far.steps")), F.lit(False))
    small = small.join(groups, "token").where((F.col("lx") != F.col("lead")) & ~hopeless).drop("far")
    enough = (100 + percent) * F.least("reach", "reach_x") >= percent * (F.col("n") + F.col("n_x"))
    across = small.join(apart.drop("far"), ["token", "lead", "steps"]).where("rx != root AND (inside OR x < node)").where(enough).groupBy(
        F.least("x", "node").alias("a"), F.greatest("x", "node").alias("b")).agg(
        F.max(F.greatest("nx", "needs")).alias("needs"))
    links = (links.unionByName(_links(across, prefixes, sets, percent))
             .unionByName(_links_beside_leads(near, roots, percent)))

    roots = connected_components(links)
    member = nodes.join(roots, "node", "left").select("node", "lead", F.coalesce("root", "node").alias("root"))
    first = member.groupBy("root").agg(F.min("lead").alias("first"))
    component = materialize(member.join(first, "root").select("node", "first"))
    own = F.when(F.col("n") > 0, F.col("node"))
    return read.select("id", "row", "n", own.alias("node")).join(component, "node", "left").select(
        F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
        F.when(F.col("first").isNull(), F.col("id")).otherwise(F.col("first.id")).alias("component_id"),
        "row", F.coalesce("first.row", "row").alias("lead"))


def keep_one_of_each(docs: DataFrame, k: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of near copies, the one with the smallest doc_id, and all
    documents without near copies; with all their columns. A repeated row is kept once."""
    found = materialize(similar_documents(docs, k, percent).select("row", "lead"))
    copies = broadcast_if_small(materialize(found.where("row != lead").select("row").distinct()))
    repeated = broadcast_if_small(materialize(
        found.where("row = lead").groupBy("row").agg(F.count("*").alias("n")).where("n > 1").select("row")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
                       F.xxhash64("doc_id", "text").alias("row")).join(copies, "row", "left_anti")
    once = rows.join(repeated, "row", "left_anti").unionByName(
        rows.join(repeated, "row", "left_semi").dropDuplicates(["row"]))
    return once.select(*[F.col("doc")[c].alias(c) for c in docs.columns])


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose three-word phrases overlap by at least 90%."""
    return similar_documents(read_documents(spark, data_dir)).select("doc_id", "n_shingles", "component_id")
