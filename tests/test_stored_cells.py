"""The clustered cell table: ranges, clean-up, and the index from values to row keys."""

from collections import defaultdict

import pytest

from linkrank.operators import cells as C
from linkrank.operators import storage, stored_cells
from linkrank.plans import cells


@pytest.fixture(scope="module")
def puts(spark, tiny):
    return cells.puts(spark, tiny)


@pytest.fixture(scope="module")
def versions(puts):
    """Distinct valid versions as plain tuples ``(row_key, family, qualifier, ts, value)``."""
    rows = set()
    for r in puts.collect():
        family, *rest = r.column_name.split(":")
        if len(rest) == 1 and family and rest[0]:
            rows.add((r.row_key, family, rest[0], r.ts, r.value))
    return rows


def newest_first(rows):
    return sorted(rows, key=lambda v: (v[3], v[4] is not None, v[4] or ""), reverse=True)


def newest(rows):
    found = defaultdict(list)
    for v in rows:
        found[v[:3]].append(v)
    return {cell: newest_first(own)[0] for cell, own in found.items()}


@pytest.fixture(scope="module")
def table(spark, puts, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("cells") / "table")
    good = C.split_puts(puts)[0]
    for _ in range(2):  # a repeated delivery adds nothing
        stored_cells.add_versions(spark, path, good, files=8)
    return path


def test_range_opens_few_files(spark, tiny, table, versions):
    assert {tuple(r) for r in stored_cells.read_cells(spark, table).collect()} == versions
    assert stored_cells.read_cells(spark, table).count() == len(versions)
    some = stored_cells.read_range(spark, table, "3", "4")
    assert len(some.inputFiles()) <= len(stored_cells.read_cells(spark, table).inputFiles()) / 2
    got = {tuple(r) for r in cells.scan_range(spark, tiny, "3", "4", table=table).collect()}
    assert got == set(newest(v for v in versions if "3" <= v[0] < "4").values())
    assert cells.latest_cells(spark, tiny, table=table).count() == len(newest(versions))


def test_unfinished_state_is_ignored(spark, versions, table):
    family = next(f for f in storage.list_dirs(spark, table))
    spark.range(3).write.parquet(f"{table}/{family}/state=999999.stopped/rows")
    assert stored_cells.read_cells(spark, table).count() == len(versions)


def test_clean_up(spark, tiny, versions, tmp_path):
    now, ttl = cells.EXPIRY_NOW, 7776000000
    want = defaultdict(lambda: [0, 0, 0, 0])
    by_cell = defaultdict(list)
    for v in versions:
        want[v[1:3]][0] += 1
        want[v[1:3]][1] += v[3] < now - ttl
        if v[3] >= now - ttl:
            by_cell[v[:3]].append(v)
    for cell, own in by_cell.items():
        want[cell[1:]][2] += max(0, len(own) - 2)
        want[cell[1:]][3] += min(2, len(own))
    rows = cells.cell_table_cleanup(spark, tiny, out=str(tmp_path)).collect()
    assert {(r.family, r.qualifier): list(r)[2:] for r in rows} == want
    kept = {v for own in by_cell.values() for v in newest_first(own)[:2]}
    assert {tuple(r) for r in stored_cells.read_cells(spark, f"{tmp_path}/table").collect()} == kept
    again = stored_cells.clean_up(spark, f"{tmp_path}/table", now, ttl, 2).collect()
    assert all(r.expired == r.surplus == 0 for r in again)


def names(rows):
    found = defaultdict(set)
    for (key, family, qualifier), v in newest(rows).items():
        if (family, qualifier) == ("info", "name") and v[4] is not None:
            found[v[4]].add(key)
    return found


def test_namesakes(spark, tiny, versions):
    latest = newest(versions)
    value = lambda key, q: latest.get((key, "info", q), (None,) * 5)[4]
    want = {
        (name, key, *(value(key, q) for q in ("gender", "age", "class", "email")), len(keys) - 1)
        for name, keys in names(versions).items() if len(keys) > 1 for key in keys
    }
    assert {tuple(r) for r in cells.student_namesakes(spark, tiny).collect()} == want and want


def test_index_upkeep(spark, puts, versions, tmp_path):
    before, after = names(v for v in versions if v[3] % 2 == 0), names(versions)
    want = {
        name: (sorted(after[name]), sorted(after[name] - before[name]), sorted(before[name] - after[name]))
        for name in set(before) | set(after) if before[name] != after[name]
    }
    rows = cells.student_index_upkeep(puts.where("ts % 2 = 0"), puts.where("ts % 2 <> 0"), str(tmp_path)).collect()
    assert {r.name: (r.row_keys, r.added, r.removed) for r in rows} == want and want
    stored = {(r.value, r.row_key) for r in stored_cells.read_index(spark, f"{tmp_path}/names").collect()}
    assert stored == {(name, key) for name, keys in after.items() for key in keys}
