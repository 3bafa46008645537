"""An exact Jaccard self-join, as a blocked sparse product of the incidence matrix with itself.

The matrix has a row per different shingle set and a column per shingle, so its product with its
transpose holds every overlap. Bounds derived from the sets' sizes rule out most of that product:

1. A row of size n that links at similarity t shares at least ceil(t * n) of its columns. One block
   of columns is enough to find too many private ones in most rows, which go no further.
2. Two linked rows share one of their n - ceil(t * n) + 1 rarest columns, and the later the first
   of these comes, the smaller the partner must be. Rows are grouped into panels of bounded size by
   these columns. The tile of two panels gets only the rows that such a column admits.
3. A task multiplies a tile, and keeps the pairs whose overlap is t / (1 + t) of their two sizes.

Pairs never leave their task: a tile reports a link count and a local root per row. Equal sets are
one row, however many documents have them. Shingles are told apart by 64-bit hashes.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.llm.components import connected_components
from tillsight.llm.frames import Store, settle, unique_column_name, working_tables
from tillsight.llm.hot_keys import skew_join
from tillsight.llm.incidence import Panel, local_connected_components, shingle_set
from tillsight.relational import get_top_n_per_group

# The first block of columns is this many times the share of a row that may be private.
_SCREEN_MARGIN = 1.5


@dataclass(frozen=True)
class JaccardSettings:
    """Documents link if ``percent`` of the ``width``-word shingles in either are in both.

    ``panel_rows`` and ``panel_entries`` bound a task's memory and have no bearing on the result.
    """

    width: int = 5
    percent: int = 80
    panel_rows: int = 1000
    panel_entries: int = 500_000

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")

    def least_overlap(self, size: str) -> Column:
        """How many shingles a set of this size shares with any set it links to."""
        return F.expr(f"({size} * {self.percent} + 99) div 100")

    def most_sizes(self, overlap: str) -> Column:
        """The largest sum of two sets' sizes at which this overlap links them."""
        return F.expr(f"{overlap} * {100 + self.percent} div {self.percent}")


def link_similar(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """One row per document, with its place in the graph of links.

    ``n_shingles`` is the size of its set and ``n_links`` the number of other documents it links to.
    ``class_id`` is the least id with the same set, ``component_id`` the least id that links lead
    to, and ``n_rows`` the number of input rows with this id.

    A null, empty or blank text links to nothing, and a similarity of exactly ``percent`` links.
    Rows with the same id are one document; should their texts differ, the set with the least digest
    counts. Rows with a null id are left out, other columns are ignored, and no rows give no rows.
    """
    texts = docs.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long"), "text"
    )
    with working_tables(docs.sparkSession) as store:
        members, classes = _screen_candidates(texts, settings, store)
        rows = store(_build_matrix_rows(texts, classes.filter("linkable"), settings))
        reports = store(
            _multiply(_assign_tiles(rows, settings, store), settings.percent)
        )
        roots = connected_components(reports.select("row", "root"), store).toDF(
            "row", "root"
        )
        links = reports.groupBy("row").agg(F.sum("links").alias("links"))
        placed = (
            classes.drop("size").join(links, "row", "left").join(roots, "row", "left")
        )
        n_links = F.coalesce("links", F.lit(0)) + F.coalesce(
            F.col("copies") - 1, F.lit(0)
        )
        return settle(
            skew_join(members, placed, ["key", "check"], "doc_id", "left").select(
                "doc_id",
                F.col("size").alias("n_shingles"),
                F.coalesce("root", "row", "doc_id").alias("component_id"),
                n_links.alias("n_links"),
                F.coalesce("row", "doc_id").alias("class_id"),
                "n_rows",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, settings: JaccardSettings = JaccardSettings()
) -> DataFrame:
    """One row of each component of ``link_similar``, that with the least id, with all its columns.

    Of several rows with that id, the one with the least hash stays. Rows with a null id or without
    words are in no group, and stay.
    """
    linked = link_similar(docs, settings)
    leads = F.col("doc_id") == F.col("component_id")
    repeated = F.col("n_rows") > 1

    def having(condition: Column, how: str) -> DataFrame:
        name = unique_column_name(docs, "listed")
        # Stored, the ids have a known size, and texts are shuffled only if there are many.
        listed = settle(linked.filter(condition).select(F.col("doc_id").alias(name)))
        return docs.join(listed, F.col("doc_id") == F.col(name), how)

    single = having(~leads | repeated, "left_anti")
    if linked.filter(leads & repeated).isEmpty():
        return single
    place = unique_column_name(docs, "place")
    order = unique_column_name(docs, "order")
    rivals = having(leads & repeated, "left_semi")
    rivals = rivals.withColumn(order, F.xxhash64(F.to_json(F.struct("*"))))
    return single.union(
        get_top_n_per_group(rivals, ["doc_id"], [order], 1, place).drop(place, order)
    )


def _screen_candidates(
    texts: DataFrame, settings: JaccardSettings, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Each document's set digest; and each different set, with whether it may link to another."""
    share = _SCREEN_MARGIN * (100 - settings.percent) / 100
    shingled = texts.select(
        "doc_id", shingle_set("text", settings.width, share).alias("set")
    )
    with working_tables(texts.sparkSession) as store_briefly:
        block = store_briefly(shingled.select("doc_id", "set.*"))
        members = store(
            block.groupBy("doc_id")
            .agg(
                F.min(F.struct("key", "check", "size")).alias("set"),
                F.count("*").alias("n_rows"),
            )
            .select("doc_id", "set.*", "n_rows")
        )
        private = (
            block.select("key", F.explode("columns").alias("column"))
            .groupBy("column")
            .agg(F.min("key").alias("key"), F.max("key").alias("last"))
            .filter(F.col("key") == F.col("last"))
            .groupBy("key")
            .agg(F.count("*").alias("private"))
        )
        classes = (
            members.filter(F.col("size") > 0)
            .groupBy("key", "check", "size")
            .agg(F.min("doc_id").alias("row"), F.count("*").alias("copies"))
            .join(private, "key", "left")
        )
        shared = F.col("size") - F.coalesce("private", F.lit(0))
        # Private columns were counted by half the digest, which two sets may have in common.
        confused = F.count("*").over(Window.partitionBy("key")) > 1
        linkable = (shared >= settings.least_overlap("size")) | confused
        return members, store(classes.withColumn("linkable", linkable).drop("private"))


def _build_matrix_rows(
    texts: DataFrame, classes: DataFrame, settings: JaccardSettings
) -> DataFrame:
    """The classes' rows of the matrix, with all their columns."""
    wanted = classes.select(F.col("row").alias("doc_id"), "size", "copies")
    return (
        texts.join(wanted, "doc_id")
        .withColumn("set", shingle_set("text", settings.width))
        .groupBy(F.col("doc_id").alias("row"), "size", "copies")
        .agg(F.min_by("set.columns", F.struct("set.key", "set.check")).alias("columns"))
    )


def _select_prefix_columns(
    rows: DataFrame, settings: JaccardSettings, store: Store
) -> DataFrame:
    """The shared columns among each row's rarest, each with the ``first`` row that has it.

    ``admits`` is the largest size that a linked row can have if it shares no rarer column.
    """
    entries = rows.select("row", "size", F.explode("columns").alias("column"))
    counted = entries.groupBy("column").agg(
        F.count("*").alias("n"), F.min("row").alias("first")
    )
    shared = skew_join(
        entries, store(counted.filter(F.col("n") > 1)), ["column"], "row"
    )
    commonest_first = Window.partitionBy("row").orderBy(F.desc("n"), "column")
    bounded = shared.withColumn(
        "overlap", F.row_number().over(commonest_first).cast("long")
    )
    admits = (settings.most_sizes("overlap") - F.col("size")).alias("admits")
    rarest = bounded.filter(F.col("overlap") >= settings.least_overlap("size"))
    return rarest.select("row", "size", "column", "first", admits)


def _assign_panels(
    rarest: DataFrame, settings: JaccardSettings, store: Store
) -> DataFrame:
    """Each ``row`` with its ``panel``.

    Any grouping is correct. This one brings near copies together, so that tiles are few, and cuts a
    large group by size, so that the bounds can rule out whole tiles.
    """
    grouped = rarest.groupBy("row", "size").agg(F.min("first").alias("group"))
    load = F.greatest(
        F.count("*") / settings.panel_rows, F.sum("size") / settings.panel_entries
    )
    filled = F.sum("load").over(Window.partitionBy("group").orderBy("size"))
    overflowing = (
        grouped.groupBy("group", "size")
        .agg(load.alias("load"))
        .withColumn("filled", filled)
        .filter(F.col("filled") > 1)
    )
    part = F.floor(F.col("filled") - F.col("load")) + F.pmod(
        F.xxhash64("row"), F.ceil("load")
    )
    split = skew_join(grouped, store(overflowing), ["group", "size"], "row", "left")
    return split.select(
        "row", F.xxhash64("group", F.coalesce(part, F.lit(0))).alias("panel")
    )


def _assign_tiles(
    rows: DataFrame, settings: JaccardSettings, store: Store
) -> DataFrame:
    """Each row once for every tile, named by two panels, in which it may have a link."""
    rarest = store(_select_prefix_columns(rows, settings, store))
    placed = store(rarest.join(_assign_panels(rarest, settings, store), "row"))
    extremes = placed.groupBy("column", "panel").agg(F.min("size"), F.max("admits"))
    partners = store(extremes.toDF("column", "other", "other_size", "other_admits"))
    fits = (F.col("size") <= F.col("other_admits")) & (
        F.col("other_size") <= F.col("admits")
    )
    sides = [
        F.least("panel", "other").alias("left"),
        F.greatest("panel", "other").alias("right"),
    ]
    wanted = skew_join(placed, partners, ["column"], "row").filter(fits)
    return rows.join(wanted.select("row", "panel", *sides).distinct(), "row")


def _multiply(tiles: DataFrame, percent: int) -> DataFrame:
    """Per tile and linked row: the documents it links to there, and the least row it reaches."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("row")
        ids, sizes, copies = (
            tile[name].to_numpy() for name in ("row", "size", "copies")
        )
        columns = tile["columns"].combine_chunks()
        panel = tile["panel"].to_numpy()
        left, right = (
            np.flatnonzero(panel == tile[side][0].as_py()) for side in ("left", "right")
        )
        diagonal = tile["left"][0] == tile["right"][0]
        first = Panel(columns.take(left))
        overlaps = first.overlaps(first if diagonal else Panel(columns.take(right)))
        linked = overlaps * (100 + percent) >= percent * np.add.outer(
            sizes[left], sizes[right]
        )
        i, j = np.nonzero(np.triu(linked, 1) if diagonal else linked)
        left, right = left[i], right[j]
        links = np.bincount(left, copies[right], len(ids)) + np.bincount(
            right, copies[left], len(ids)
        )
        roots = ids[local_connected_components(len(ids), left, right)]
        report = pa.table({"row": ids, "root": roots, "links": links.astype(np.int64)})
        return report.filter(links > 0)

    return tiles.groupBy("left", "right").applyInArrow(
        multiply_tile, "row long, root long, links long"
    )
