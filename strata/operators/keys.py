"""Gap-free surrogate keys that do not funnel a table through one task.

``row_number()`` over a window without ``PARTITION BY`` numbers rows 1..N, but sorts
the whole table in one task.  Here rows are numbered inside ordered buckets of the
first order column, and a row's key is its number plus the rows in all earlier
buckets.  Those counts are themselves added up bucket by bucket, then group of
buckets by group of buckets, so no task sees more than the counts of one group.

A bucket is a function of the value alone.  So the rows and the counts always agree
on it, and the numbering is a plain query that a view can hold as text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

# Bucket of a value and group of a bucket.  Both keep the order, with NULL first.
# Numbers: 4,096 neighbouring values, and 2^26 buckets.  Text: its first four characters, and one.
NUMBER_BUCKETS = ("coalesce(shiftright(CAST({} AS BIGINT), 12), -2251799813685249)", "shiftright({}, 26)")
TEXT_BUCKETS = ("coalesce(concat('-', left({}, 4)), '')", "left({}, 2)")


# Rows in all buckets before each one, from the rows of every bucket (sk_counts).
OFFSETS = """
sk_groups AS (
  SELECT sk_group, sum(sk_n) OVER (ORDER BY sk_group ROWS UNBOUNDED PRECEDING) - sk_n AS sk_before
  FROM (SELECT sk_group, sum(sk_n) AS sk_n FROM sk_counts GROUP BY sk_group)),
sk_offsets AS (
  SELECT sk_bucket AS sk_at, sk_before - sk_n
           + sum(sk_n) OVER (PARTITION BY sk_group ORDER BY sk_bucket ROWS UNBOUNDED PRECEDING)
         AS sk_offset
  FROM sk_counts JOIN sk_groups USING (sk_group))"""


def sort_order(cols: Sequence[str | Column]) -> list[Column]:
    """Ascending, NULLs-first sort expressions for column names (Columns pass through)."""
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in cols]


def numbering_sql(
    rows: str, order: Sequence[str], name: str, buckets: tuple[str, str] = NUMBER_BUCKETS
) -> str:
    """A query that puts ``name``, the place 1..N in ``order``, before the columns of ``rows``.

    ``rows`` is a query, or the name of a table or view.
    """
    bucket, group = buckets[0].format(f"`{order[0]}`"), buckets[1].format("sk_bucket")
    ascending = ", ".join(f"`{c}` ASC NULLS FIRST" for c in order)
    return f"""
WITH sk_rows AS (SELECT *, {bucket} AS sk_bucket FROM {rows}),
sk_counts AS (
  SELECT sk_bucket, {group} AS sk_group, count(*) AS sk_n FROM sk_rows GROUP BY sk_bucket),{OFFSETS}
SELECT sk_offset + row_number() OVER (PARTITION BY sk_bucket ORDER BY {ascending}) AS `{name}`,
       * EXCEPT (sk_bucket, sk_at, sk_offset)
FROM sk_rows JOIN sk_offsets ON sk_bucket = sk_at"""


def add_surrogate_key(df: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number the rows 1..N in ascending ``order`` (NULLs first) and put the key first.

    ``order`` should be a total order over the output columns (all of them, key
    columns first) so that equal keys can only go to identical rows.  Its first
    column is a whole number or text.  Nothing runs before the result is read.
    """
    kind = df.schema[order[0]].dataType
    if not isinstance(kind, (IntegralType, StringType)):
        raise TypeError(f"{order[0]} is neither a whole number nor text")
    buckets = TEXT_BUCKETS if isinstance(kind, StringType) else NUMBER_BUCKETS
    return df.sparkSession.sql(numbering_sql("{df}", order, name, buckets), df=df)


def rows_below(df: DataFrame, column: str) -> DataFrame:
    """Every value of the whole-number ``column`` and how many rows of ``df`` have a lower one.

    NULL is the lowest.  Rows are counted by value first, so a value that most
    rows share costs no more than any other.
    """
    bucket, group = NUMBER_BUCKETS[0].format(f"`{column}`"), NUMBER_BUCKETS[1].format("sk_bucket")
    query = f"""
WITH sk_rows AS (
  SELECT `{column}`, {bucket} AS sk_bucket, count(*) AS sk_n FROM {{df}} GROUP BY `{column}`),
sk_counts AS (
  SELECT sk_bucket, {group} AS sk_group, sum(sk_n) AS sk_n FROM sk_rows GROUP BY sk_bucket),{OFFSETS}
SELECT `{column}`, sk_offset - sk_n + sum(sk_n) OVER (
         PARTITION BY sk_bucket ORDER BY `{column}` ASC NULLS FIRST ROWS UNBOUNDED PRECEDING
       ) AS rows_below
FROM sk_rows JOIN sk_offsets ON sk_bucket = sk_at"""
    return df.sparkSession.sql(query, df=df)
