"""Parse in-link text into a :class:`~linkrank.operators.graph.Graph`.

Each line reads ``target src1 src2 ...``: the first token is a page and every later token is a
page linking to it. Tokens are split on runs of Unicode whitespace; a line without tokens is
skipped, and a lone token declares a vertex without edges. Repeated sources and self-loops
are kept as separate edges, and names are compared exactly.

Each line is tokenised once. The vertex table comes from a single aggregate over token
occurrences that yields, per page, its first occurrence and both degrees: the out-degree of
a page is the number of its occurrences after the first token of a line, and the in-degree
of a target is the number of sources listed after it.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from linkrank.functions.text import tokens
from linkrank.operators.graph import Graph
from linkrank.operators.keyed import side_by_side
from linkrank.sources.tables import in_small_tasks

_POSITIONS = Decimal(2**31)  # more than a line has tokens
_NO_LINE = Decimal(-(2**63) - 1)  # below every line number


def line_tokens(lines: DataFrame, line: str = "line", order: str = "line_no") -> DataFrame:
    """``(line_no, t)``: the token array of every line (empty for a blank line)."""
    return lines.select(F.col(order).alias("line_no"), tokens(line).alias("t"))


def occurrences(lines: DataFrame, line: str = "line", order: str = "line_no") -> DataFrame:
    """``(line_no, pos, id, listed)``: every token occurrence, 0-based ``pos`` in its line.

    ``listed`` is the number of sources after the first token, set on the first token only.
    """
    t = line_tokens(lines, line, order)
    # The outer form yields one null row for a blank line, filtered out here; the inner form
    # would make Spark infer a "has tokens" filter below any repartition of the lines and
    # tokenise every line twice, once before the rows are spread over the tasks.
    return (
        t.select("line_no", F.size("t").alias("n"), F.posexplode_outer("t").alias("pos", "id"))
        .where(F.col("id").isNotNull())
        .select("line_no", "pos", "id", F.when(F.col("pos") == 0, F.col("n") - 1).alias("listed"))
    )


def inlink_edges(lines: DataFrame, line: str = "line", order: str = "line_no") -> DataFrame:
    """``(src, dst, line_no, pos)``: one row per source token, ``pos`` being its position."""
    t = line_tokens(lines, line, order)
    rest = F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0)))
    pairs = t.select("line_no", F.get("t", 0).alias("dst"), F.posexplode_outer(rest).alias("i", "src"))
    return pairs.where(F.col("src").isNotNull()).select("src", "dst", "line_no", (F.col("i") + 1).alias("pos"))


def inlink_lists(lines: DataFrame, line: str = "line", order: str = "line_no") -> DataFrame:
    """``(line_no, id, sources)``: the first token of every line, and the others joined by spaces."""
    t = line_tokens(lines, line, order)
    rest = F.slice("t", 2, F.greatest(F.size("t") - 1, F.lit(0)))
    return t.select("line_no", F.get("t", F.lit(0)).alias("id"), F.array_join(rest, " ").alias("sources"))


def _place(line_no: str, pos: str) -> Column:
    """One number that orders tokens by line and position; a null line comes first.

    Spark keeps the lowest number of each page in a hash table. For the lowest struct it would
    sort all tokens of a task, which takes memory for each token instead of each page.
    """
    line = F.coalesce(F.col(line_no).cast("decimal(20,0)"), F.lit(_NO_LINE).cast("decimal(20,0)"))
    return (line * F.lit(_POSITIONS).cast("decimal(10,0)") + F.col(pos)).cast("decimal(38,0)")


def _line_and_pos(place: str) -> tuple[Column, Column]:
    """The line and the position that make up a place."""
    pos = F.pmod(F.col(place), F.lit(_POSITIONS).cast("decimal(38,0)"))
    line = ((F.col(place) - pos) / F.lit(_POSITIONS).cast("decimal(10,0)")).cast("decimal(20,0)")
    return F.when(line > F.lit(_NO_LINE).cast("decimal(20,0)"), line).cast("bigint"), pos.cast("int")


def inlink_vertices(lines: DataFrame, line: str = "line", order: str = "line_no") -> DataFrame:
    """``(id, first_line, first_pos, in_degree, out_degree)`` for every distinct token."""
    occ = occurrences(in_small_tasks(lines.select(order, line)), line, order)
    whole = occ.schema["line_no"].dataType == LongType()
    agg = occ.groupBy("id").agg(
        F.min(_place("line_no", "pos") if whole else F.struct("line_no", "pos")).alias("f"),
        F.coalesce(F.sum("listed"), F.lit(0)).cast("bigint").alias("in_degree"),
        F.count_if(F.col("pos") > 0).alias("out_degree"),
    )
    first_line, first_pos = _line_and_pos("f") if whole else (F.col("f.line_no"), F.col("f.pos"))
    return agg.select(
        "id",
        first_line.alias("first_line"),
        first_pos.alias("first_pos"),
        "in_degree",
        "out_degree",
    )


def read_inlinks(lines: DataFrame, line: str = "line", order: str = "line_no") -> Graph:
    """Parse a table of in-link lines; ``order`` gives file order and breaks first-seen ties."""
    return Graph(
        inlink_vertices(lines, line, order), inlink_edges(lines, line, order), inlink_lists(lines, line, order)
    )


def line_audit(lines: DataFrame, line: str = "line", order: str = "line_no") -> DataFrame:
    """Profile raw in-link lines in one row.

    Columns: ``lines``, ``blank_lines`` (no token), ``lone_lines`` (one token), ``edges``,
    ``self_loops``, ``repeated_edges`` (edges minus distinct pairs), ``vertices``, ``dangling``
    (no out-edge) and ``no_inlink`` (never the target of an edge).
    """
    n_tokens = F.size(tokens(line))
    per_line = lines.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(n_tokens == 0).alias("blank_lines"),
        F.count_if(n_tokens == 1).alias("lone_lines"),
    )
    pairs = inlink_edges(in_small_tasks(lines.select(order, line)), line, order).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("m"))
    per_pair = pairs.agg(
        F.coalesce(F.sum("m"), F.lit(0)).alias("edges"),
        F.coalesce(F.sum(F.when(F.col("src") == F.col("dst"), F.col("m"))), F.lit(0)).alias("self_loops"),
        (F.coalesce(F.sum("m"), F.lit(0)) - F.count(F.lit(1))).alias("repeated_edges"),
    )
    per_vertex = inlink_vertices(lines, line, order).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count_if(F.col("out_degree") == 0).alias("dangling"),
        F.count_if(F.col("in_degree") == 0).alias("no_inlink"),
    )
    return side_by_side(per_line, per_pair, per_vertex).select(
        *[
            F.col(c).cast("bigint").alias(c)
            for c in (
                "lines", "blank_lines", "lone_lines", "edges", "self_loops",
                "repeated_edges", "vertices", "dangling", "no_inlink",
            )
        ]
    )
