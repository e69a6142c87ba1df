"""Pages set aside because they cannot yield a listing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kavosh import vocabulary as V
from kavosh.operators.pages import DEFAULT_MARKER, _fields_udf


def quarantine_pages(pages: DataFrame, marker: str = DEFAULT_MARKER) -> DataFrame:
    """Every page row that yields no valid listing, with the raw html and a reason.

    'fetch_failed': the fetch did not succeed or the html is null or empty.
    'empty_id': the token is empty.  'no_title': no title markup has text.
    Every other row is accepted, so quarantined plus accepted rows are the
    input rows.
    """
    ok = F.coalesce(F.col("success"), F.lit(False)) & F.col("html").isNotNull() & (F.length("html") > 0)
    title = F.when(ok, _fields_udf(marker)(F.col("html"))["title"])
    judged = pages.select("token", "fetched_at", "html", ok.alias("_ok"), title.alias("_title"))
    reason = (F.when(~F.col("_ok"), "fetch_failed").when(F.length("token") == 0, "empty_id")
              .when(F.col("_title") == V.NO_TITLE, "no_title"))
    return (judged.select("token", "fetched_at", reason.alias("reason"), "html").where(F.col("reason").isNotNull()))
