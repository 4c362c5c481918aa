"""Iterative graph jobs over the retweet edges, as rounds of joins and aggregates.

Every round's result is written as a table under the shared work folder,
so the lineage stays one round long and a lost executor recomputes at most
one round.  The driver only sees one or two numbers per round (emptiness, a
convergence measure), never the data.
"""

from __future__ import annotations

import uuid
import zlib
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from stockwave.session import new_run_path, save_table


def _write_round(df: DataFrame, path: str, **metrics) -> tuple[DataFrame, dict]:
    """Write one round as a table, gathering ``metrics`` (name -> aggregate) in the same job.

    Reading the round back from files cuts the lineage, so later rounds may
    refer to it more than once without the plan growing.
    """
    observed = Observation(path.rsplit("/", 1)[-1])
    if metrics:
        df = df.observe(observed, *[expr.alias(name) for name, expr in metrics.items()])
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), (observed.get if metrics else {})


def cascade_reach(authors: DataFrame, retweets: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Users reached by each message's cascade with the fewest hops from an author.

    A breadth-first search run for all messages at once: the frontier of
    (message, user) pairs at hop h joins the message's de-duplicated edges,
    and pairs already reached are removed with an anti-join.  Each level is
    written as a table whose row count is observed in the same job; the
    search stops at the first empty level.  Joins are left to adaptive
    execution, which broadcasts a small frontier or splits a user with a
    huge share of a message's edges.  Returns (message_id, user_id, hop),
    roots at hop 0.
    """
    spark = retweets.sparkSession
    root = new_run_path(spark, "cascade_reach")
    edges, _ = _write_round(
        retweets.filter(F.col("subscriber_id").isNotNull() & (F.col("subscriber_id") != F.col("user_id")))
        .select("message_id", F.col("user_id").alias("src"), F.col("subscriber_id").alias("user_id"))
        .distinct(), f"{root}/edges")
    level, _ = _write_round(
        authors.select("message_id", F.col("author_id").alias("user_id")).distinct()
        .withColumn("hop", F.lit(0)), f"{root}/hop=0")
    levels = [level]
    hop = 0
    while max_hops is None or hop < max_hops:
        hop += 1
        seen = levels[0].select("message_id", "user_id")
        for done in levels[1:]:
            seen = seen.unionByName(done.select("message_id", "user_id"))
        step = (level.select("message_id", F.col("user_id").alias("src"))
                .join(edges, ["message_id", "src"], "inner")
                .select("message_id", "user_id").distinct()
                .join(seen, ["message_id", "user_id"], "left_anti")
                .withColumn("hop", F.lit(hop)))
        level, measured = _write_round(step, f"{root}/hop={hop}", rows=F.count(F.lit(1)))
        if not measured["rows"]:
            break
        levels.append(level)
    out = levels[0]
    for done in levels[1:]:
        out = out.unionByName(done)
    return out.select("message_id", "user_id", F.col("hop").cast("int"))


def cascade_depth_stats(reach: DataFrame) -> DataFrame:
    """Size and depth of each message's cascade from its reach table."""
    hop = F.col("hop")
    return reach.groupBy("message_id").agg(
        F.count(F.when(hop >= 1, 1)).alias("reached_users"),
        F.max(hop).cast("int").alias("max_hop"),
        F.count(F.when(hop == 1, 1)).alias("first_wave_users"),
        F.count(F.when(hop == 2, 1)).alias("second_wave_users"),
        F.count(F.when(hop >= 3, 1)).alias("deeper_users"))


def retweet_nodes(retweets: DataFrame) -> DataFrame:
    """All user ids of the retweet graph: retweeted users and non-NULL subscribers."""
    return (retweets.select(F.col("user_id").alias("id"))
            .unionByName(retweets.filter(F.col("subscriber_id").isNotNull())
                         .select(F.col("subscriber_id").alias("id")))
            .distinct())


def _write_buckets(df: DataFrame, path: str, *keys: str) -> DataFrame:
    """Write ``df`` in buckets of ``keys``, as many as shuffles have partitions, so joins on them leave it in place.

    ``df`` should come partitioned by some of ``keys``, or every task writes a file for every bucket.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"buckets_{uuid.uuid4().hex}"
    df.write.bucketBy(buckets, *keys).sortBy(*keys).option("path", path).saveAsTable(name)
    stored = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # only the catalog's entry: the files have a path of their own
    return stored


def weighted_links(retweets: DataFrame, part_edges: int) -> tuple[DataFrame, DataFrame]:
    """Who passes which share of credit to whom, and who passes any.

    The first table has (src, part, dst, p), where the shares p of a source
    sum to 1, stored in buckets of source and part.  A source with more than
    ``part_edges`` links has them in several parts, so no bucket holds them
    all.  The second table has (src, out_w, parts), one row for each source.
    """
    root = new_run_path(retweets.sparkSession, "links")
    links = save_table(
        retweets.filter(F.col("subscriber_id").isNotNull() & (F.col("subscriber_id") != F.col("user_id")))
        .groupBy(F.col("subscriber_id").alias("src"), F.col("user_id").alias("dst"))
        .agg(F.count(F.lit(1)).alias("w")), "links", f"{root}/weights")
    # Written before it is joined, so that adaptive execution can split a source with very many links.
    sources = save_table(
        links.groupBy("src").agg(F.sum("w").alias("out_w"),
                                 F.ceil(F.count(F.lit(1)) / part_edges).cast("int").alias("parts")),
        "sources", f"{root}/sources")
    shares = links.join(sources, "src", "inner").select(
        "src", F.pmod(F.xxhash64("dst"), F.col("parts")).cast("int").alias("part"), "dst",
        (F.col("w") / F.col("out_w")).alias("p"))
    buckets = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _write_buckets(shares.repartition(buckets, "src", "part"), f"{root}/shares", "src", "part"), sources


def passed_credit(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """Credit that nodes receive in one round, a row for each link: (id, c).

    ``links`` stay where they are stored; the ranks of sources, one row for
    each part of their links, move to them.
    """
    sent = ranks.filter(F.col("parts") > 0).select(
        F.col("id").alias("src"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), "rank")
    return links.join(sent, ["src", "part"], "inner").select(
        F.col("dst").alias("id"), (F.col("p") * F.col("rank")).alias("c"))


def _block(node: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(node), F.lit(blocks)).cast("int")


def _to_every_block(rows: DataFrame, blocks: int) -> DataFrame:
    return rows.withColumnRenamed("block", "source").withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))


def _roster(nodes: pa.Table) -> pa.Table:
    """One row for a block: its nodes' ids in order (packed steps from one to the next, a null id last) and parts."""
    nodes = nodes.sort_by("id")
    ids = nodes["id"].drop_null().to_numpy()
    return pa.table({"block": nodes["block"][:1],
                     "ids": pa.array([zlib.compress(np.diff(ids, prepend=0).tobytes(), 1)]),
                     "parts": pa.array([nodes["parts"].to_numpy().astype(np.int32).tobytes()])})


def _ids(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zlib.decompress(packed), np.int64))


def _tile(links: pa.Table, rosters: pa.Table) -> pa.Table:
    """The links from one block of nodes to another, with places in the blocks' rosters instead of ids."""
    ends = {r["role"]: r for r in rosters.to_pylist()}
    if len(ends) < 2:  # one of the blocks has no nodes
        return pa.table({"block": pa.array([], pa.int32()), "source": pa.array([], pa.int32()),
                         **{c: pa.array([], pa.binary()) for c in ("src", "dst", "p", "idle")}})
    to = ends["dst"]
    src, dst = (np.searchsorted(_ids(ends[end]["ids"]), links[end].to_numpy()).astype(np.int32)
                for end in ("src", "dst"))
    order = np.lexsort((src, dst))
    idle = (np.frombuffer(to["parts"], np.int32) == 0).tobytes() if to["block"] == to["source"] else None
    return pa.table({"block": pa.array([to["block"]], pa.int32()), "source": pa.array([to["source"]], pa.int32()),
                     "src": pa.array([src[order].tobytes()]), "dst": pa.array([dst[order].tobytes()]),
                     "p": pa.array([links["p"].to_numpy()[order].tobytes()]), "idle": pa.array([idle], pa.binary())})


def _next_state(tiles: pa.Table, mail: pa.Table, before: float, now: float, damping: float) -> pa.Table:
    """One round of a block: its nodes' credit with the news of all blocks, and its own news for the next round.

    A rank is ``damping`` times the node's credit plus what every node gets,
    which was ``before`` and is ``now``.
    """
    own = next((r for r in mail.select(["block", "credit", "owed"]).to_pylist() if r["credit"] is not None), None)
    if own is None:  # a block without nodes
        return pa.table({"block": pa.array([], pa.int32()),
                         **{c: pa.array([], pa.binary()) for c in ("credit", "owed", "news")},
                         **{c: pa.array([], pa.float64()) for c in ("unit", "delta", "idle_rank")}})
    old = np.frombuffer(own["credit"])
    credit = old.copy()
    told = {source.as_py(): np.frombuffer(news.as_py(), np.float16).astype(np.float64) * unit.as_py()
            for source, news, unit in zip(mail["source"], mail["news"], mail["unit"])}
    for source, src, dst, p, flags in zip(*(tiles[c] for c in ("source", "src", "dst", "p", "idle"))):
        src, dst = (np.frombuffer(places.as_py(), np.int32) for places in (src, dst))
        credit += np.bincount(dst, told[source.as_py()][src] * np.frombuffer(p.as_py()), len(credit))
        if flags.is_valid:
            idle = np.frombuffer(flags.as_py(), bool)
    rank = now + damping * credit
    change = rank - (before + damping * old)
    owed = np.where(idle, 0.0, change + np.frombuffer(own["owed"], np.float32))
    delta = (np.maximum(np.abs(change), np.abs(owed)) / rank).max()
    unit = float(np.abs(owed).max()) / 2 ** 15 or 1.0
    news = (owed / unit).astype(np.float16)
    owed -= news.astype(np.float64) * unit
    # What is still owed spreads like the rank of idle nodes meanwhile: if it were missing from the sum, rounds would
    # converge much more slowly.
    return pa.table({"block": pa.array([own["block"]], pa.int32()), "credit": [credit.tobytes()],
                     "owed": [owed.astype(np.float32).tobytes()], "news": [news.tobytes()],
                     "unit": [unit], "delta": [float(delta)], "idle_rank": [float(rank[idle].sum() + owed.sum())]})


def settled_ranks(links: DataFrame, nodes: DataFrame, n: int, idle: int, damping: float, tol: float,
                  blocks: int = 12) -> tuple[DataFrame, float]:
    """Ranks that a round changes by no more than ``tol`` relative to themselves, and the rank of all idle nodes.

    Nodes are dealt to ``blocks``.  The links to a block's nodes stay where
    they are stored, and in each round the block gets from every block how
    much its ranks changed, packed in half precision.  What that rounds off
    is owed and goes with a later round, so the ranks keep full precision.
    A round moves a few bytes for each node and block, however many links
    there are and however many tasks read them.  Returns (id, parts, rank).
    """
    root = new_run_path(links.sparkSession, "settled_ranks")
    rosters = save_table(nodes.withColumn("block", _block("id", blocks)).groupBy("block")
                         .applyInArrow(_roster, "block int, ids binary, parts binary"), "rosters", f"{root}/rosters")
    givers = _to_every_block(rosters, blocks)
    takers = givers.select(F.col("source").alias("block"), F.col("block").alias("source"), "ids", "parts")
    ends = givers.withColumn("role", F.lit("src")).unionByName(takers.withColumn("role", F.lit("dst")))
    tiles = _write_buckets(
        links.select(_block("dst", blocks).alias("block"), _block("src", blocks).alias("source"), "src", "dst", "p")
        .groupBy("block", "source").cogroup(ends.groupBy("block", "source"))
        .applyInArrow(_tile, "block int, source int, src binary, dst binary, p binary, idle binary"),
        f"{root}/tiles", "block")

    def first(batches):  # every rank is 1, the mean, until the last step
        for batch in batches:
            sizes = [len(parts.as_py()) // 4 for parts in batch["parts"]]
            yield pa.RecordBatch.from_pydict({
                "block": batch["block"], "credit": [bytes(8 * k) for k in sizes], "owed": [bytes(4 * k) for k in sizes],
                "news": [np.ones(k, np.float16).tobytes() for k in sizes], "unit": [1.0] * len(sizes)})

    state = rosters.select("block", "parts").mapInArrow(
        first, "block int, credit binary, owed binary, news binary, unit double")
    before, idle_rank = 1.0, float(idle)
    for i in count():
        now = 1.0 - damping + damping * idle_rank / n
        own = F.col("block") == F.col("source")
        mail = _to_every_block(state, blocks).select(
            "block", "source", "news", "unit", F.when(own, F.col("credit")).alias("credit"),
            F.when(own, F.col("owed")).alias("owed"))
        state, measured = _write_round(
            tiles.groupBy("block").cogroup(mail.groupBy("block")).applyInArrow(
                partial(_next_state, before=before, now=now, damping=damping),
                "block int, credit binary, owed binary, news binary, unit double, delta double, idle_rank double"),
            f"{root}/round={i}", delta=F.max("delta"), idle_rank=F.sum("idle_rank"))
        before, idle_rank = now, measured["idle_rank"]
        if measured["delta"] < tol:
            break

    def ranks(batches):
        for batch in batches:
            for ids, parts, credit in zip(batch["ids"], batch["parts"], batch["credit"]):
                rank = (before + damping * np.frombuffer(credit.as_py())) / n
                known = _ids(ids.as_py())
                yield pa.RecordBatch.from_pydict({
                    "id": pa.array(np.resize(known, len(rank)) if len(known) else np.zeros(len(rank), np.int64),
                                   mask=np.arange(len(rank)) >= len(known)),
                    "parts": np.frombuffer(parts.as_py(), np.int32), "rank": rank})

    rows = rosters.join(state.select("block", "credit"), "block").select("ids", "parts", "credit").mapInArrow(
        ranks, "id bigint, parts int, rank double")
    return save_table(rows, "ranks", f"{root}/ranks"), idle_rank / n


def user_pagerank(retweets: DataFrame, damping: float = 0.85, tol: float = 1e-9,
                  part_edges: int = 1_000_000) -> DataFrame:
    """PageRank where each retweet passes credit from the subscriber to the user.

    Repeated rows and rows of different messages add edge weight; self
    retweets are not edges.  Nodes without out-edges spread their rank
    evenly over all nodes.  Power iteration stops when no rank changes by
    more than ``tol`` relative to itself.  Returns (user_id, rank) summing
    to 1.

    ``settled_ranks`` does most rounds on packed blocks of nodes.  The last
    round or rounds go over the single links in double precision and so
    confirm the result: links are stored in buckets of their source, only
    ranks move to them, and what a node receives is summed in the same
    aggregate that carries its old rank over.  Each round's ranks are written
    as a table; the largest change and the rank of nodes without out-edges
    are observed during that write, so a round is one job and the lineage
    never grows.
    """
    spark = retweets.sparkSession
    root = new_run_path(spark, "pagerank")
    links, sources = weighted_links(retweets, part_edges)
    nodes = (retweet_nodes(retweets)
             .join(sources.select(F.col("src").alias("id"), "parts"), "id", "left")
             .select("id", F.coalesce("parts", F.lit(0)).alias("parts")))
    idle = F.col("parts") == 0
    ranks, counted = _write_round(nodes, f"{root}/nodes", n=F.count(F.lit(1)), d=F.count_if(idle))
    n = counted["n"]
    if n == 0:
        return ranks.select(F.col("id").alias("user_id"), F.lit(0.0).alias("rank"))
    ranks, idle_rank = settled_ranks(links, ranks, n, counted["d"], damping, tol)
    base = (1.0 - damping) / n
    for i in count():
        carried = ranks.select("id", F.lit(0.0).alias("c"), "parts", F.col("rank").alias("old"))
        new = (passed_credit(links, ranks).unionByName(carried, allowMissingColumns=True)
               .groupBy("id").agg(F.sum("c").alias("c"), F.max("parts").alias("parts"), F.max("old").alias("old"))
               .select("id", "parts", (F.lit(base + damping * idle_rank / n) + F.lit(damping) * F.col("c")).alias("rank"),
                       "old"))
        ranks, measured = _write_round(
            new, f"{root}/round={i}",
            delta=F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")),
            dm=F.sum(F.when(idle, F.col("rank"))))
        ranks = ranks.drop("old")
        idle_rank = measured["dm"] or 0.0
        if measured["delta"] < tol:
            break
    return ranks.select(F.col("id").alias("user_id"), "rank")


def _canonical(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo, self-loops dropped, de-duplicated."""
    return (edges.filter(F.col("a") != F.col("b"))
            .select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo"))
            .distinct())


def _large_star(edges: DataFrame, path: str) -> DataFrame:
    """Link each node's larger neighbours to the smallest node of its neighbourhood."""
    adj = (edges.select(F.col("hi").alias("u"), F.col("lo").alias("v"))
           .unionByName(edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))))
    low, _ = _write_round(adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m")), path)
    larger = edges.select(F.col("lo").alias("u"), F.col("hi").alias("v"))
    return _canonical(larger.join(low, "u", "inner").select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame, path: str) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    low, _ = _write_round(edges.groupBy("hi").agg(F.min("lo").alias("m")), path)
    spokes = edges.join(low, "hi", "inner").select(F.col("lo").alias("a"), F.col("m").alias("b"))
    centre = low.select(F.col("hi").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionByName(centre))


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable id of every node that has an edge: (id, component_id).

    ``edges`` has columns a and b, in either direction, repeats allowed.
    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    contract every component to a star around its smallest id; they run
    until a round leaves the edge set unchanged, which a count and a
    checksum gathered during the write tell.  Neighbourhood minima are
    written as a table before they are joined, so both join sides come
    straight from a shuffle and adaptive execution splits the node at which
    a giant component gathers.
    """
    root = new_run_path(edges.sparkSession, "components")
    marks = {"n": F.count(F.lit(1)),
             "mark": F.sum(F.xxhash64("hi", "lo").cast("decimal(20,0)"))}
    links, before = _write_round(_canonical(edges), f"{root}/round=0", **marks)
    i = 0
    while before["n"]:
        i += 1
        large, _ = _write_round(_large_star(links, f"{root}/large-low={i}"), f"{root}/large={i}")
        links, now = _write_round(_small_star(large, f"{root}/small-low={i}"), f"{root}/round={i}", **marks)
        if now == before:
            break
        before = now
    star = links.groupBy(F.col("hi").alias("id")).agg(F.min("lo").alias("component_id"))
    centres = links.select(F.col("lo").alias("id"), F.col("lo").alias("component_id")).distinct()
    return star.unionByName(centres)


def retweet_components(retweets: DataFrame) -> DataFrame:
    """Connected components of users linked by retweets in either direction.

    Returns (user_id, component_id) with the smallest user id of the
    component; isolated users are their own component.
    """
    label = save_table(connected_components(
        retweets.filter(F.col("subscriber_id").isNotNull())
        .select(F.col("user_id").alias("a"), F.col("subscriber_id").alias("b"))), "component-labels")
    return (retweet_nodes(retweets).join(label, "id", "left")
            .select(F.col("id").alias("user_id"),
                    F.coalesce("component_id", F.col("id")).alias("component_id")))
