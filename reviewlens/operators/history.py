"""What a review said at any time: its stored row and later pulls, put together as versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import bool_to_flag
from reviewlens.operators.ingest import ACCEPTED_OCCURRENCES_SQL, ARRIVAL, REJECTED_PAGE_REVIEWS_SQL, complete


def review_versions(stored: DataFrame, occurrences: DataFrame) -> DataFrame:
    """(recommendation_id, version, review_text, voted_up, seen_from, seen_until) of every review.

    A version begins whenever text or verdict differ from what was seen before;
    going back to an earlier text is a new version. What a pull leaves out is
    taken to be unchanged. The stored row comes first and has no ``seen_from``,
    and the latest version no ``seen_until``.
    """
    pulled = complete(occurrences).select(
        F.col("recommendationid").alias("recommendation_id"), F.lit(1).alias("_source"), "fetched_at", *ARRIVAL,
        F.col("review.review").alias("review_text"), bool_to_flag("review.voted_up", None).alias("voted_up"))
    nothing = {c: F.lit(None).cast(pulled.schema[c].dataType) for c in ("fetched_at", *ARRIVAL)}
    first = stored.select("recommendation_id", "review_text", "voted_up").withColumns({"_source": F.lit(0), **nothing})
    order = Window.partitionBy("recommendation_id").orderBy("_source", "fetched_at", *ARRIVAL)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    known = {c: F.last(c, ignorenulls=True).over(so_far) for c in ("review_text", "voted_up")}
    state = F.struct("review_text", "voted_up")
    changed = F.row_number().over(order).alias("_place"), F.lag(state).over(order).alias("_before")
    return (first.unionByName(pulled).withColumns(known).select("*", *changed)
            .filter((F.col("_place") == 1) | ~state.eqNullSafe(F.col("_before")))
            .select("recommendation_id", F.row_number().over(order).alias("version"), "review_text", "voted_up",
                    F.col("fetched_at").alias("seen_from"), F.lead("fetched_at").over(order).alias("seen_until")))


REVIEW_VERSIONS_SQL = f"""
WITH o AS (
  SELECT struct_extract(a.review, 'recommendationid') AS id, 1 AS source, CAST(p.fetched_at AS TIMESTAMP) AS fetched_at, a.run_id, a.page_no, a.position,
         struct_extract(a.review, 'review') AS text, CAST(struct_extract(a.review, 'voted_up') AS BIGINT) AS vote
  FROM ({ACCEPTED_OCCURRENCES_SQL}) a
  JOIN (SELECT DISTINCT run_id, page_no, fetched_at FROM review_pages) p USING (run_id, page_no)
  ANTI JOIN ({REJECTED_PAGE_REVIEWS_SQL}) x ON a.run_id = x.run_id AND a.page_no = x.page_no AND a.position = x.position
  UNION ALL SELECT recommendation_id, 0, NULL, NULL, NULL, NULL, review_text, voted_up FROM reviews),
k AS (SELECT id, source, fetched_at, row_number() OVER w AS place,
             last_value(text IGNORE NULLS) OVER w AS text, last_value(vote IGNORE NULLS) OVER w AS vote
      FROM o WINDOW w AS (PARTITION BY id ORDER BY source, fetched_at, run_id, page_no, position
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
v AS (SELECT *, lag(text) OVER w AS old_text, lag(vote) OVER w AS old_vote FROM k WINDOW w AS (PARTITION BY id ORDER BY place))
SELECT id AS recommendation_id, CAST(row_number() OVER w AS INTEGER) AS version, text AS review_text, vote AS voted_up,
       fetched_at AS seen_from, lead(fetched_at) OVER w AS seen_until
FROM v WHERE place = 1 OR text IS DISTINCT FROM old_text OR vote IS DISTINCT FROM old_vote
WINDOW w AS (PARTITION BY id ORDER BY place)
"""
