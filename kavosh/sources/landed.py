"""Decode landed responses: feed pages, detail payloads and rendered pages.

Bodies are parsed with a declared schema.  A body that is not JSON, is
truncated or has the wrong shape yields nulls and a status, never an error.  If
some part of a valid body has an unexpected kind, the lists around it are decoded
element by element, so an odd element costs nothing but itself.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavosh import schemas

_JSON_OPTS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": schemas.CORRUPT,
              "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_object(body: Column) -> Column:
    """Whether a text is exactly one well-formed JSON object.

    The parser stops at the end of the first value, so anything after it is
    found by reading the text as the only element of an array.
    """
    read = F.from_json(body, f"_none string, {schemas.CORRUPT} string", _JSON_OPTS)
    alone = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1
    return F.coalesce(body.rlike(r"^\s*\{") & read[schemas.CORRUPT].isNull() & alone, F.lit(False))


def _read(text: Column, fields: str) -> Column:
    return F.from_json(text, f"struct<{fields}>", _JSON_OPTS)


def _decode_once(df: DataFrame, name: str, fields: str, take: Callable[[Column], Column],
                 repair: Callable[[Column], Column]) -> DataFrame:
    """Add what ``take`` reads from each body that is one JSON object; null for other bodies.

    A body is read as the only element of a list, which also shows text behind
    it.  Only if that fails do the slower tests run, and ``repair`` reads an object
    with parts of an unexpected kind.  The column comes out of a generator, so that
    the optimizer cannot copy the decoding into the filters of later steps.
    """
    body = F.col("body")
    whole = F.from_json(F.concat(F.lit('{"only": ['), body, F.lit("]}")),
                        f"only array<struct<{fields}>>, {schemas.CORRUPT} string", _JSON_OPTS)

    def judge(read: Column) -> Column:
        clean = body.rlike(r"^\s*\{") & read[schemas.CORRUPT].isNull() & (F.size(read["only"]) == 1)
        return F.when(clean, take(read["only"][0])).when(is_object(body), repair(body))

    return df.select("*", F.explode(F.transform(F.array(whole), judge)).alias(name))


def decode_feed(pages: DataFrame) -> DataFrame:
    """Add ``status`` and ``widgets`` to feed page rows.

    status is 'malformed' for a null, blank or non-object body, 'no_widgets'
    for an object without a ``list_widgets`` array, else 'ok'; ``widgets`` is
    the widget array of 'ok' pages and null otherwise.
    """
    def each(body: Column) -> Column:
        widgets = _read(body, "list_widgets: array<string>").list_widgets
        return F.struct(F.transform(widgets, lambda widget: _read(widget, schemas.FEED_WIDGET)).alias("widgets"))

    df = _decode_once(pages, "_feed", schemas.FEED_BODY, lambda feed: F.struct(feed["list_widgets"].alias("widgets")), each)
    widgets = F.col("_feed.widgets")
    status = F.when(F.col("_feed").isNull(), "malformed").when(widgets.isNull(), "no_widgets").otherwise("ok")
    return df.withColumns({"widgets": widgets, "status": status}).drop("_feed")


def read_feed(pages: DataFrame) -> DataFrame:
    """Per landed feed response: status, widget count and POST_ROW count."""
    df = decode_feed(pages)
    ok = F.col("status") == "ok"
    return df.select(
        "run_id", "page_num", "fetched_at", "status",
        F.when(ok, F.size("widgets")).cast("int").alias("n_widgets"),
        F.when(ok, F.size(F.filter("widgets", lambda w: F.coalesce(w["widget_type"] == "POST_ROW", F.lit(False)))))
        .cast("int").alias("n_posts"))


def _odd_sections(body: Column) -> Column:
    """The sections of a payload with an element of an unexpected kind somewhere."""
    def parts(text: Column) -> Column:
        items = _read(text, "data: struct<items: array<string>>").data["items"]
        modal = _read(text, "data: struct<action: struct<payload: struct<modal_page: struct<"
                            "widget_list: array<string>>>>>").data.action.payload.modal_page.widget_list
        return F.struct(_read(text, schemas.DETAIL_WIDGET).alias("widget"),
                        F.transform(items, lambda item: _read(item, schemas.DETAIL_ITEM)).alias("items"),
                        F.transform(modal, lambda part: _read(part, schemas.MODAL_WIDGET)).alias("modal"))

    def widget(read: Column) -> Column:
        return (read["widget"].withField("data.items", read["items"])
                .withField("data.action.payload.modal_page.widget_list", read["modal"]))

    return F.transform(_read(body, "sections: array<string>").sections, lambda section: F.struct(
        F.transform(F.transform(_read(section, "widgets: array<string>").widgets, parts), widget).alias("widgets")))


def decode_details(payloads: DataFrame) -> DataFrame:
    """Add ``payload`` (with its sections) and ``has_payload`` to payload rows.

    A payload counts only when the status is 200 and the body is a JSON
    object with at least one member; errors, rate limits, truncated or empty
    bodies and arrays give ``has_payload`` false and a null payload.
    """
    promising = (F.col("status") == 200) & F.col("body").rlike(r'^\s*\{\s*"')

    def sections(found: Column) -> Column:
        return F.when(promising, F.struct(found.alias("sections")))

    df = _decode_once(payloads, "payload", schemas.DETAIL_BODY, lambda body: sections(body["sections"]),
                      lambda body: sections(_odd_sections(body)))
    return df.withColumn("has_payload", F.col("payload").isNotNull())


def read_details(payloads: DataFrame) -> DataFrame:
    """Per payload fetch: whether it holds a payload, and its section and widget counts."""
    df = decode_details(payloads)
    sections = F.col("payload.sections")
    return df.select(
        "token", "fetched_at", "has_payload",
        F.when(F.col("has_payload") & sections.isNotNull(), F.size(sections)).cast("int").alias("n_sections"),
        F.when(F.col("has_payload"), F.coalesce(F.aggregate(
            sections, F.lit(0),
            lambda acc, s: acc + F.coalesce(F.size(s["widgets"]), F.lit(0))), F.lit(0)))
        .cast("int").alias("n_widgets"))


def read_pages(pages: DataFrame) -> DataFrame:
    """Successful, non-empty rendered pages: token, html and fetch time.

    Whitespace-only pages are kept; a null success flag counts as failed
    (a null predicate drops the row, and the bare test reaches the scan).
    """
    return (pages.where((F.col("success") == F.lit(True))
                        & F.col("html").isNotNull() & (F.length("html") > 0))
                 .select("token", "html", "fetched_at"))


def read_page_files(spark, folder: str, glob: str = "*.html") -> DataFrame:
    """Rendered pages landed as one HTML file per fetch, as a page table.

    Each file is read whole; the token is the file name up to its first '.'
    or '_' (``<token>.html`` or ``<token>_<fetch>.html``) and the fetch time
    is the file's modification time.  A landed file is a successful fetch.
    """
    df = spark.read.option("wholetext", "true").option("pathGlobFilter", glob).text(folder)
    name = F.col("_metadata.file_name")
    return df.select(F.regexp_extract(name, r"^([^._]+)", 1).alias("token"), F.lit(True).alias("success"),
                     F.col("value").alias("html"),
                     F.col("_metadata.file_modification_time").alias("fetched_at"))


def read_image_files(spark, folder: str, urls: DataFrame) -> DataFrame:
    """Images landed as files, as a blob table (source_url, content).

    A file is named by the SHA-256 of its source URL in hex; anything may follow
    (an extension, the number of the fetch).  ``urls`` holds the ``source_url`` of
    the wanted images.  Other files are left out, and so are empty ones.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).where("length > 0")
             .select(F.regexp_extract("path", r"([0-9a-f]{64})[^/]*$", 1).alias("_digest"), "content"))
    wanted = urls.select("source_url").distinct().withColumn("_digest", F.sha2("source_url", 256))
    return files.join(wanted, "_digest").select("source_url", "content")


def read_archive(spark, path: str, schema) -> DataFrame:
    """Extracted records read back from their JSON-lines archive with a declared schema."""
    return spark.read.schema(schema).json(path)
