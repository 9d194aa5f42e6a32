"""Drop lines that most pages of a site repeat: navigation, banners, footers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genehood.session import materialize


#: Frequent lines of all hosts that are broadcast at most; with more, texts and lines meet in a shuffle.
BROADCAST_LINES = 1_000_000


def drop_boilerplate_lines(docs: DataFrame, host_col: str = "source", text_col: str = "text",
                           ratio: float = 0.1, min_pages: int = 5, mirrored: float = 0.9,
                           dropped_col: str | None = None) -> DataFrame:
    """``docs`` without the lines that more than ``ratio`` of their host's pages hold.

    A line counts once per page and without the white space around it; it must stand on at
    least ``min_pages`` pages, so small hosts lose nothing by chance.

    A page that would lose more than ``mirrored`` of its characters is either a copy of other pages or
    a stub that holds little but the frame.  The frame also surrounds the host's other pages,
    copied text doesn't.  So lines are counted again over the pages that keep more of their text,
    and such a page loses only those that exceed the ratio and ``min_pages`` there too.

    Blank lines always stay.  Pages without a host form one host; null texts stay null but count
    as pages.  ``dropped_col`` adds the lines dropped.  At most (lines per page / ratio) lines of a
    host can exceed the ratio, so its list is short, however many pages it has.
    """
    columns = docs.columns
    site, frequent, frame = "__boilerplate_site", "__boilerplate_frequent", "__boilerplate_frame"
    host, lines = F.col(host_col), F.split(text_col, "\n")
    key = lambda line: F.xxhash64(F.trim(line))
    keys = F.array_distinct(F.transform(F.filter(lines, lambda line: F.trim(line) != ""), key))
    without = lambda listed: F.array_join(F.filter(lines, lambda line: ~F.array_contains(listed, key(line))), "\n")

    common = materialize(_common_lines(docs.select(host.alias(site)), docs.select(host.alias(site), keys.alias("keys")),
                                       ratio, min_pages).withColumnRenamed("listed", frequent))
    few = (common.agg(F.sum(F.size(frequent))).first()[0] or 0) <= BROADCAST_LINES
    # Short lists are sent to the texts, not the texts to the lists.
    with_lists = lambda lists: docs.join(F.broadcast(lists) if few else lists, host.eqNullSafe(F.col(site)), "left")
    marked = with_lists(common)
    mostly_common = F.coalesce(F.length(without(frequent)) < (1 - mirrored) * F.length(text_col), F.lit(False))
    others = marked.where(~mostly_common).select(host.alias(site), F.array_intersect(keys, frequent).alias("keys"))
    frames = _common_lines(others, others, ratio, min_pages).withColumnRenamed("listed", frame)
    lists = materialize(common.join(frames.withColumnRenamed(site, "framed"), F.col(site).eqNullSafe(F.col("framed")), "left")
                              .select(site, frequent, F.coalesce(frame, F.array().cast("array<bigint>")).alias(frame)))
    # The list is bound once; named in the inner condition, it would be chosen anew for every line.
    listed = F.array(F.when(mostly_common, F.col(frame)).otherwise(F.col(frequent)))
    kept = F.transform(listed, lambda these: F.filter(lines, lambda line: ~F.array_contains(these, key(line))))[0]
    cut = with_lists(lists).withColumn("__boilerplate_kept", F.when(F.col(frequent).isNotNull(), kept))
    text = F.coalesce(F.array_join("__boilerplate_kept", "\n"), F.col(text_col))
    dropped = F.coalesce(F.size(lines) - F.size("__boilerplate_kept"), F.lit(0))
    return cut.select(*[text.alias(c) if c == text_col else F.col(f"`{c}`") for c in columns],
                      *([dropped.alias(dropped_col)] if dropped_col else []))


def _common_lines(pages: DataFrame, held: DataFrame, ratio: float, min_pages: int) -> DataFrame:
    """Per host of ``pages``, the ``keys`` on more than ``ratio`` of its pages, as ``listed``."""
    site = pages.columns[0]
    counted = (held.select(site, F.explode("keys").alias("line")).groupBy(site, "line").agg(F.count("*").alias("holding"))
                   .where(F.col("holding") >= min_pages))
    sizes = pages.groupBy(F.col(site).alias("host")).agg(F.count("*").alias("pages"))
    return (counted.join(sizes, F.col(site).eqNullSafe(F.col("host"))).where(F.col("holding") > ratio * F.col("pages"))
                   .groupBy(site).agg(F.collect_list("line").alias("listed")))


#: The number of lines that drop_boilerplate_lines drops from each document at its default settings, for DuckDB.
BOILERPLATE_SQL = """
WITH lines AS (
    SELECT doc_id, source, trim(line, ' ') AS line, length(line) + 1 AS chars
    FROM (SELECT doc_id, source, unnest(string_split(text, chr(10))) AS line FROM documents)
), holding AS (
    SELECT source, line, count(DISTINCT doc_id) AS n FROM lines WHERE line <> '' GROUP BY ALL
), sites AS (
    SELECT source, count(*) AS pages FROM documents GROUP BY ALL
), frequent AS (
    SELECT h.source, h.line FROM holding h JOIN sites s ON h.source IS NOT DISTINCT FROM s.source
    WHERE h.n >= 5 AND h.n > 0.1 * s.pages
), held AS (
    SELECT l.* FROM lines l JOIN frequent f ON l.source IS NOT DISTINCT FROM f.source AND l.line = f.line
), pages AS (
    SELECT d.doc_id, d.source,
           coalesce(greatest(length(text) - coalesce(x.lost, 0), 0) < (1 - 0.9::DOUBLE) * length(text), false) AS mostly
    FROM documents d LEFT JOIN (SELECT doc_id, sum(chars) AS lost FROM held GROUP BY ALL) x USING (doc_id)
), others AS (
    SELECT source, count(*) AS pages FROM pages WHERE NOT mostly GROUP BY ALL
), frame AS (
    SELECT h.source, h.line FROM held h JOIN pages p USING (doc_id) JOIN others o ON h.source IS NOT DISTINCT FROM o.source
    WHERE NOT p.mostly GROUP BY h.source, h.line
    HAVING count(DISTINCT doc_id) >= 5 AND count(DISTINCT doc_id) > 0.1 * any_value(o.pages)
)
SELECT p.doc_id, count(h.line) FILTER (NOT p.mostly OR EXISTS (
           SELECT 1 FROM frame f WHERE f.source IS NOT DISTINCT FROM h.source AND f.line = h.line)) AS dropped_lines
FROM pages p LEFT JOIN held h USING (doc_id) GROUP BY p.doc_id
"""
