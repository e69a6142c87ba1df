"""Read landed tables by name from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kavosh import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema.

    Columns are selected in declared order so the rest of the plan sees stable
    types; Catalyst still prunes unused columns at the scan.
    """
    df = spark.read.parquet(table_path(root, name))
    ddl = schemas.TABLES.get(name)
    if ddl is None:
        return df
    cols = [c.strip().split(" ")[0] for c in _split_top(ddl)]
    types = [c.strip().split(" ", 1)[1] for c in _split_top(ddl)]
    return df.selectExpr(*[f"cast(`{c}` as {t}) as `{c}`" for c, t in zip(cols, types)])


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """The columns declared in ``ddl`` with their types; those that ``df`` lacks are null."""
    fields = [c.strip().split(" ", 1) for c in _split_top(ddl)]
    return df.select(*[(F.col(f"`{c}`") if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in fields])


def read_store(spark: SparkSession, root: str) -> DataFrame:
    """The listing store with all fields of a canonical listing, whatever fields its files have."""
    files = spark.read.option("mergeSchema", "true").parquet(table_path(root, "stored_listings"))
    return conform(files, f"{schemas.STORED_LISTINGS}, {schemas.LISTING_DETAILS}")


def _split_top(ddl: str) -> list[str]:
    """Split a DDL column list on top-level commas."""
    out, depth, cur = [], 0, []
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    if cur:
        out.append("".join(cur))
    return out


def newest(df: DataFrame, col: str) -> Column:
    """The newest value of a column as a scalar subquery.

    Jobs stamp what they write "as of" their input's newest time, so reruns
    over the same tables give the same tables.  As a subquery the value is
    computed inside the job that uses it, not by a separate action.
    """
    return df.select(F.max(col)).scalar()
