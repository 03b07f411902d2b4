"""Near-duplicate embeddings by an exact range join in a metric space.

Unit vectors whose cosine reaches a threshold lie within a chord of length r. Pivots taken from
the data split every label into cells, and the triangle inequality says who can meet whom:

- Vectors within r/2 of a dense pivot are its core. They all link to each other, so a tight group
  of any size costs one count; other vectors meet a core only within 3r/2 of its pivot.
- The rest go to the cell of the nearest pivot, and as guests to cells before it whose pivot is at
  most 2r further away.

Cells are split into blocks with a bounded number of residents; guests stream past them.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkrank.operators.components import connected_components
from linkrank.session import shared_dir

_SLACK = 1e-6  # widens every bound so that rounding loses no pair; links are decided by cosine
_RESIDENTS = 2000  # of a block


def _unit(vectors) -> np.ndarray:
    """Rows scaled to length 1 in double precision."""
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of extreme values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * a @ b.T))


class Pivots(NamedTuple):
    """Pivots of one label: centres of tight groups, and centres of the cells for all others."""

    dense: np.ndarray
    cells: np.ndarray


def choose_pivots(rows: DataFrame, radius: float, most: int = 4096) -> dict[tuple, Pivots]:
    """Pivots by (label, dims) from a sample of ``most`` vectors, drawn by a hash of their ids.

    Pivots decide only where pairs are compared, so the sample's bound costs no result.
    """
    total = rows.count()
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(most).toPandas()
    pivots = {}
    for key, found in sample.groupby(["label", "dims"]):
        units = _unit(found["v"])
        dense: list[np.ndarray] = []
        for unit in units:
            near = (_distances(unit[None], units)[0] <= radius / 2).sum()
            if near > 2 and not (dense and _distances(unit[None], np.array(dense)).min() <= radius / 2):
                dense.append(unit)
        cells = max(1, round(total / len(sample) * len(found) / (2 * _RESIDENTS)))
        pivots[key] = Pivots(np.array(dense).reshape(-1, units.shape[1]), units[:cells])
    return pivots


def _placed(frame: pd.DataFrame, pivots: Pivots | None, radius: float) -> pd.DataFrame:
    """Every cell that each vector of one label belongs to (``guest`` false) or visits."""
    units = _unit(frame["v"])
    n = len(units)
    core = np.full(n, -1)
    found = []  # row, core cell?, cell, guest
    if pivots is not None and len(pivots.dense):
        far = _distances(units, pivots.dense)
        nearest = far.argmin(axis=1)
        inside = far[np.arange(n), nearest] <= radius / 2 - _SLACK
        core[inside] = nearest[inside]
        row, cell = np.nonzero(far <= 1.5 * radius + _SLACK)
        # Two cores meet once: the one with the higher number visits.
        visits = (core[row] < 0) | (core[row] > cell)
        found.append((row[visits], True, cell[visits], True))
        found.append((np.flatnonzero(inside), True, core[inside], False))
    rest = np.flatnonzero(core < 0)
    if pivots is None:
        found.append((rest, False, np.zeros(len(rest), int), False))
    else:
        far = _distances(units[rest], pivots.cells)
        home = far.argmin(axis=1)
        found.append((rest, False, home, False))
        reach = far <= far.min(axis=1, keepdims=True) + 2 * radius + _SLACK
        row, cell = np.nonzero(reach & (np.arange(far.shape[1]) < home[:, None]))
        found.append((rest[row], False, cell, True))
    parts = [
        pd.DataFrame({"id": frame["id"].to_numpy()[r], "core": c, "cell": k, "guest": g, "v": list(units[r])})
        for r, c, k, g in found if len(r)
    ]
    return pd.concat(parts).assign(label=frame["label"].iloc[0], dims=frame["dims"].iloc[0])


class _Block:
    """The residents of one block, their links so far, and which of them hang together."""

    def __init__(self, core: bool, cosine: float):
        self.core, self.cosine = core, cosine
        self.parts: list[tuple[np.ndarray, np.ndarray]] = []
        self.ids = None

    def settle(self) -> None:
        """All residents are here: compare them with each other, unless a core links them anyway."""
        if self.ids is not None:
            return
        self.ids = np.concatenate([p[0] for p in self.parts]) if self.parts else np.zeros(0, np.int64)
        self.units = np.concatenate([p[1] for p in self.parts]) if self.parts else None
        self.links, self.root = np.zeros(len(self.ids), np.int64), np.arange(len(self.ids))
        if not self.core:
            for start in range(0, len(self.ids), 500):
                near = self.units[start : start + 500] @ self.units.T >= self.cosine
                rows = np.arange(len(near))
                near[rows, start + rows] = False
                self.links[start : start + 500] = near.sum(axis=1)
                near[rows, start + rows] = True
                self._join(near)

    def _join(self, near: np.ndarray) -> None:
        for row in np.flatnonzero(near.sum(axis=1) > 1):
            roots = np.unique(self.root[near[row]])
            if len(roots) > 1:
                self.root[np.isin(self.root, roots)] = roots[0]

    def meet(self, ids: np.ndarray, units: np.ndarray):
        """Compare guests with the residents; yields their links."""
        self.settle()
        for start in range(0, len(ids) if len(self.ids) else 0, 500):
            near = units[start : start + 500] @ self.units.T >= self.cosine
            linked = near.any(axis=1)
            self.links += near.sum(axis=0)
            self._join(near)
            if linked.any():
                yield ids[start : start + 500][linked], near[linked].sum(axis=1), self.ids[near[linked].argmax(axis=1)]

    def residents(self):
        self.settle()
        linked = self.links > 0
        if linked.any():
            yield self.ids[linked], self.links[linked], self.ids[self.root[linked]]


def _compare(batches, cosine: float):
    """Links within every block of a partition sorted by block, residents first."""
    frame = lambda found: pd.DataFrame(dict(zip(("id", "links", "other"), found)))
    key, block = None, None
    for batch in batches:
        if batch.empty:
            continue
        new = (batch["block"] != batch["block"].shift()) | (batch["guest"] != batch["guest"].shift())
        for _, run in batch.groupby(new.cumsum(), sort=False):
            if run["block"].iloc[0] != key:
                if block:
                    yield from map(frame, block.residents())
                key, block = run["block"].iloc[0], _Block(bool(run["core"].iloc[0]), cosine)
            ids, units = run["id"].to_numpy(), np.stack(run["v"])
            if run["guest"].iloc[0]:
                yield from map(frame, block.meet(ids, units))
            else:
                block.parts.append((ids, units))
    if block:
        yield from map(frame, block.residents())


def near_duplicate_vectors(
    vectors: DataFrame, cosine: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """``(id, n_links, component_id, kept)`` for every distinct id.

    Two vectors link when their labels are equal and their cosine is at least ``cosine`` (above 0).
    ``component_id`` is the lowest id reachable over links, and the row with that id is kept.
    Null, zero and non-finite vectors, vectors without a label and vectors of another length
    link with nothing. If rows repeat an id, the one with the lowest label and vector stands for it.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    radius = float(np.sqrt(2.0 - 2.0 * cosine))
    v = F.col("v")
    usable = (
        F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(v, lambda x: x != 0) & F.col("label").isNotNull()
    )
    rows = (
        vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).cast("array<double>").alias("v"))
        .groupBy("id").agg(F.min(F.when(usable, F.struct("label", "v"))).alias("r")).checkpoint()
    )
    valid = rows.where("id is not null and r is not null").select("id", "r.label", F.size("r.v").alias("dims"), "r.v")
    # A bounded number of vectors, see choose_pivots.
    pivots = spark.sparkContext.broadcast(choose_pivots(valid, radius))

    def place(batches):
        for batch in batches:
            for key, group in batch.groupby(["label", "dims"]):
                yield _placed(group, pivots.value.get(key), radius)

    label_type = valid.schema["label"].dataType.simpleString()
    cell = ["label", "dims", "core", "cell"]
    placed = valid.mapInPandas(
        place, f"id bigint, core boolean, cell int, guest boolean, v array<double>, label {label_type}, dims int"
    ).checkpoint()
    sizes = placed.groupBy(*cell).agg(
        F.count_if(~F.col("guest")).alias("residents"), F.count_if("guest").alias("guests"),
        F.min(F.when(~F.col("guest"), F.col("id"))).alias("lowest"),
    )
    # A core's members all link to each other.
    cores = (
        placed.where("core and not guest").select("id", *cell).join(sizes.where("residents > 1"), cell)
        .select("id", (F.col("residents") - 1).alias("links"), F.col("lowest").alias("other"))
    )
    blocks = F.ceil(F.col("residents") / _RESIDENTS).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    # Residents visit the later blocks of their own cell; guests visit all.
    visited = F.when(F.col("guest"), F.sequence(F.lit(0), F.col("blocks") - 1)).when(
        F.col("core"), F.array(own)).otherwise(F.sequence(own, F.col("blocks") - 1))
    dealt = (
        placed.join(sizes.where("residents > 0 and (guests > 0 or not core)").withColumn("blocks", blocks), cell)
        .withColumn("own", own).withColumn("part", F.explode(visited))
        .select("id", "core", "v", (F.col("guest") | (F.col("part") != F.col("own"))).alias("guest"),
                F.concat_ws("/", *cell, "part").alias("block"))
    )
    compared = dealt.repartition("block").sortWithinPartitions("block", "guest").mapInPandas(
        lambda batches: _compare(batches, cosine), "id bigint, links bigint, other bigint"
    )
    links = compared.union(cores).checkpoint()
    counts = links.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(links, "id", "other")
    component = F.coalesce("component", "id")
    return (
        rows.select("id").join(counts, "id", "left").join(groups, "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
                component.alias("component_id"), (component == F.col("id")).alias("kept"))
    )
