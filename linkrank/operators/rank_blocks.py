"""The links of a graph in blocks of pages, for rounds that move one number per page and block.

Pages are numbered; a block is up to 2**16 neighbours in that numbering. A block's links are
stored once, sorted by target, so that a round is a few vector operations on each block.

Plan shape. A round joins every block's ranks to its links in place, sums what its pages give to
each target and sends every other block one row of bare sums. Which pages the sums are for is
stored with the block that receives them and does not travel. The links of a page with very many
lie in several rows, by target, so that no row grows with the largest page.

Pages that nothing links to all hold the same rank after any round. Their links lie in rows of
their own, which later rounds need not follow: what such pages give is that rank times a number
stored with the receiving page.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators import storage

_BITS = 16  # of a page number tell its place in the block
_ROW_LINKS = 1 << 18  # a page with more links has them in several rows

_LINKS = "block bigint, sender bigint, linked boolean, sources binary, weights binary, starts binary, to array<bigint>, ends array<int>, places array<binary>"
_SUMS = "block bigint, sender bigint, sums binary"
_STEADY = "block bigint, steady array<double>"
_RANKS = "block bigint, rank array<double>, l1 double, mass double, total double, rows bigint"
_CHANGES = "block bigint, weight array<double>, rank array<double>, held array<double>, change double, followed bigint"


def _pack(links: pa.Table) -> pa.Table:
    """One row of links, sorted by target, from ``(block, sender, src, dst, weight)``."""
    links = links.sort_by([("dst", "ascending"), ("src", "ascending")])
    src, dst = links["src"].to_numpy(), links["dst"].to_numpy()
    starts = np.flatnonzero(np.diff(dst, prepend=-1))
    targets = dst[starts]
    first = np.flatnonzero(np.diff(targets >> _BITS, prepend=-1))
    places = (targets & ((1 << _BITS) - 1)).astype(np.uint16)
    return pa.table({
        "block": links["block"][:1], "sender": links["sender"][:1], "linked": links["linked"][:1],
        "sources": [(src & ((1 << _BITS) - 1)).astype(np.uint16).tobytes()],
        "weights": [links["weight"].to_numpy().tobytes()],
        "starts": [starts.astype(np.int32).tobytes()],
        "to": [targets[first] >> _BITS],
        "ends": pa.array([np.append(first[1:], len(targets))], pa.list_(pa.int32())),
        "places": [[part.tobytes() for part in np.split(places, first[1:])]],
    })


def _by_byte(values: np.ndarray) -> bytes:
    """Doubles as all their first bytes, then all their second ones and so on, which compress better."""
    return values.view(np.uint8).reshape(-1, 8).T.tobytes()


def _doubles(data: bytes) -> np.ndarray:
    return np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(np.float64).ravel()


def _send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the pages of each row give to their targets; NaN where no source holds a rank."""
    for batch in batches:
        for i in range(batch.num_rows):
            read = lambda name, kind: np.frombuffer(batch[name][i].as_buffer(), kind)
            given = batch["rank"][i].values.to_numpy()[read("sources", np.uint16)] * read("weights", np.float64)
            lost = np.isnan(given)
            starts = read("starts", np.int32)
            sums = np.add.reduceat(np.where(lost, 0.0, given), starts)
            if lost.any():
                sums[np.logical_and.reduceat(lost, starts)] = np.nan
            parts = np.split(sums, batch["ends"][i].values.to_numpy()[:-1])
            yield pa.RecordBatch.from_pydict({
                "block": batch["to"][i].values, "sender": pa.repeat(batch["sender"][i], len(parts)), "sums": [_by_byte(part) for part in parts],
            })


def _gather(sums: pa.Table, kept: pa.Table, size: int) -> tuple[np.ndarray, np.ndarray]:
    """What each of the ``size`` pages of a block gets in all, and whether it gets anything."""
    total, reached = np.zeros(size), np.zeros(size, bool)
    places = dict(zip(kept["sender"][0].as_py() or [], kept["places"][0].values or []))
    sums = sums.sort_by("sender")
    for sender, values in zip(sums["sender"].to_pylist(), sums["sums"].to_pylist()):
        at, values = np.frombuffer(places[sender].as_buffer(), np.uint16), _doubles(values)
        held = ~np.isnan(values)
        total[at[held]] += values[held]
        reached[at[held]] = True
    return total, reached


class RankBlocks:
    """The stored links of a graph in blocks, and ``pages(page, id, out_degree)`` to tell the names.

    The pages outlast the links, since the ranks get their names from them. ``deg`` has the pages'
    ``id``, ``out_degree`` and, if known, ``in_degree``.
    """

    def __init__(self, deg: DataFrame, edges: DataFrame, partitions: int, workdir: str):
        spark = deg.sparkSession
        self.partitions, self.path = partitions, storage.new_attempt(f"{workdir}/links")
        pages = storage.new_attempt(f"{workdir}/pages")
        linked = F.lit(True)
        if "in_degree" in deg.columns:
            # One after the other, so that blocks of pages with equal ranks take next to no space.
            linked, deg = F.col("in_degree") > 0, deg.where("in_degree > 0").union(deg.where("in_degree = 0"))
        deg.select(F.monotonically_increasing_id().alias("page"), "id", "out_degree", linked.alias("linked")).write.parquet(pages)
        self.pages = spark.read.schema("page bigint, id string, out_degree bigint, linked boolean").parquet(pages)
        block = lambda page: F.shiftright(page, _BITS)
        src = self.pages.where("out_degree > 0").select(F.col("id").alias("src"), F.col("page").alias("s"), "out_degree", "linked")
        dst = self.pages.select(F.col("id").alias("dst"), F.col("page").alias("d"))
        parts = F.ceil(F.col("out_degree") / _ROW_LINKS)
        sender = F.shiftleft(block("s"), 21) + F.shiftleft(F.col("linked").cast("bigint"), 20) + F.pmod(F.xxhash64(block("d")), parts)
        links = (
            edges.select("src", "dst").join(dst, "dst").join(src, "src")
            .select(block("s").alias("block"), sender.alias("sender"), "linked", F.col("s").alias("src"), F.col("d").alias("dst"), "out_degree")
            .repartition(partitions, "block").groupBy("block", "sender", "linked", "src", "dst", "out_degree").count()
            .select("block", "sender", "linked", "src", "dst", (F.col("count") / F.col("out_degree")).alias("weight"))
        )
        self.links = self._store(links.groupBy("block", "sender").applyInArrow(_pack, _LINKS), "sent")
        inbox = self.links.select("sender", F.explode(F.arrays_zip("to", "places")).alias("m")).groupBy(F.col("m.to").alias("block")).agg(
            F.collect_list(F.struct("sender", "m.places")).alias("inbox")
        )
        in_order = F.sort_array(F.collect_list(F.struct("page", "out_degree")))
        blocks = self.pages.groupBy(block("page").alias("block")).agg(in_order["out_degree"].alias("degree"))
        self.blocks = self._store(
            blocks.join(inbox, "block", "left").select("block", "degree", "inbox.sender", "inbox.places").repartition(partitions, "block"), "received"
        )
        self.steady = None

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.path}/{name}"
        df.write.bucketBy(self.partitions, "block").option("path", path).saveAsTable(storage.table_name(path))
        return df.sparkSession.table(storage.table_name(path))

    def release(self) -> None:
        """Forget the links and delete their files, which no result reads."""
        spark = self.pages.sparkSession
        for name in ("sent", "received", "steady"):
            spark.sql(f"DROP TABLE IF EXISTS {storage.table_name(f'{self.path}/{name}')}")
        storage.remove(spark, self.path)

    def constant(self, rank: float) -> DataFrame:
        """``(block, rank)`` with the same rank for all pages."""
        return self.blocks.select("block", F.transform("degree", lambda _: F.lit(rank)).alias("rank"))

    def given(self, ranks: DataFrame, absent: float) -> DataFrame:
        """``(block, rank)`` from ``(id, rank)``; pages without a rank get ``absent``."""
        known = self.pages.join(ranks.select("id", "rank"), "id", "left").select("page", F.coalesce("rank", F.lit(absent)).alias("rank"))
        in_order = F.sort_array(F.collect_list(F.struct("page", "rank")))
        return known.groupBy(F.shiftright("page", _BITS).alias("block")).agg(in_order["rank"].alias("rank"))

    def named(self, state: DataFrame) -> DataFrame:
        """``(id, rank)`` of the pages that hold a rank."""
        ranks = state.select("block", F.posexplode("rank").alias("place", "rank")).where(~F.isnan("rank"))
        # Equal ranks take little space in their files, by which Spark would choose to broadcast them.
        numbered = ranks.select((F.shiftleft("block", _BITS) + F.col("place")).alias("page"), "rank").hint("merge")
        return numbered.join(self.pages, "page").select("id", "rank")

    def _with_steady(self) -> DataFrame:
        """The blocks, with what the pages that nothing links to give to each page if their rank is 1."""
        if self.steady is None:

            def receive(sums: pa.Table, kept: pa.Table) -> pa.Table:
                return pa.table({"block": kept["block"][:1], "steady": [_gather(sums, kept, len(kept["degree"][0]))[0]]})

            ones = F.array_repeat(F.lit(1.0), 1 << _BITS).alias("rank")
            sums = self.links.where("not linked").select("*", ones).mapInArrow(_send, _SUMS)
            given = sums.groupBy("block").cogroup(self.blocks.groupBy("block")).applyInArrow(receive, _STEADY)
            self.steady = self._store(given, "steady")
        return self.blocks.join(self.steady.hint("merge"), "block")

    def step(self, state: DataFrame, damping: float, base: float, drop: bool, unlinked: float | None = None) -> DataFrame:
        """The ranks after a round, ``base`` plus the damped sums, with figures on every block.

        With ``drop``, a page that gets nothing loses its rank for good. ``unlinked`` is the rank in
        ``state`` of all pages that nothing links to, NaN if they hold none, None if they may differ.
        """
        links, blocks = self.links, self.blocks
        if unlinked is not None:
            links = links.where("linked")
            if not math.isnan(unlinked):
                blocks = self._with_steady()

        def receive(sums: pa.Table, kept: pa.Table) -> pa.Table:
            old = kept["rank"][0].values.to_numpy()
            total, reached = _gather(sums, kept, len(old))
            if "steady" in kept.column_names:
                steady = kept["steady"][0].values.to_numpy()
                total, reached = total + unlinked * steady, reached | (steady > 0)
            rank = damping * total + base
            if drop:
                rank[~reached | np.isnan(old)] = np.nan
            dangling = kept["degree"][0].values.to_numpy() == 0
            return pa.table({
                "block": kept["block"][:1], "rank": [rank], "l1": [np.nansum(np.abs(rank - old))], "mass": [np.nansum(rank[dangling])],
                "total": [np.nansum(rank)], "rows": [int(np.sum(~np.isnan(rank)))],
            })

        sums = links.join(state.select("block", "rank").hint("merge"), "block").mapInArrow(_send, _SUMS)
        kept = blocks.join(state.select("block", "rank").hint("merge"), "block")
        return sums.groupBy("block").cogroup(kept.groupBy("block")).applyInArrow(receive, _RANKS)

    def changes(self, start: DataFrame) -> DataFrame:
        """The state for :meth:`pass_on` from ``start(id, weight, change)``; other pages have zeros."""
        zero = F.lit(0.0)
        known = self.pages.join(start, "id", "left").select("page", F.coalesce("weight", zero).alias("weight"), F.coalesce("change", zero).alias("held"))
        in_order = F.sort_array(F.collect_list(F.struct("page", "weight", "held")))
        return known.groupBy(F.shiftright("page", _BITS).alias("block")).agg(in_order.alias("p")).select(
            "block", "p.weight", F.transform("p", lambda _: zero).alias("rank"), "p.held", F.lit(0).cast("bigint").alias("followed")
        )

    def pass_on(self, state: DataFrame, damping: float, least: float, ahead: float = 1.0, before: float = 1.0) -> DataFrame:
        """Pass the changes ``rank`` on along the links, and find those to pass on next.

        A page adds a change to its ``weight`` when it is to be passed on. Small changes are ``held``
        until they come to more than ``least`` of the weight. Changes to pass on are taken ``ahead``
        times, in expectation of more; what was too much or too little the last time, when they were
        taken ``before`` times, is made good. ``followed`` counts the links that the next call
        follows; blocks without any send nothing.
        """

        def receive(sums: pa.Table, kept: pa.Table) -> pa.Table:
            weight, last, held, degree = (kept[name][0].values.to_numpy() for name in ("weight", "rank", "held", "degree"))
            size = np.maximum(weight, 1.0)
            due = np.where(np.abs(held) > least * size, held, 0.0)
            change = damping * _gather(sums, kept, len(held))[0] + (1 / before - 1) * last + due
            passed = np.where(np.abs(change) > (1 - damping) * least * size, change, 0.0)
            return pa.table({
                "block": kept["block"][:1], "weight": [weight + ahead * passed], "rank": [ahead * passed], "held": [held - due + change - passed],
                "change": [passed.sum()], "followed": [int(degree[passed != 0].sum())],
            })

        sums = self.links.join(state.where("followed > 0").select("block", "rank").hint("merge"), "block").mapInArrow(_send, _SUMS)
        kept = self.blocks.join(state.select("block", "weight", "rank", "held").hint("merge"), "block")
        return sums.groupBy("block").cogroup(kept.groupBy("block")).applyInArrow(receive, _CHANGES)
