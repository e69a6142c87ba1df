"""Detail payloads: the ordered attribute list and the fields read from it.

Rules here depend on order ("last match wins", "first match wins"), so they
work on the per-fetch attribute array with higher-order functions instead of
exploding and regrouping: no shuffle, and order is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kavosh import schemas
from kavosh import vocabulary as V
from kavosh.functions.text import STRIP_PATTERN, parse_number, ustrip
from kavosh.sources.landed import decode_details

_EMPTY = f"cast(array() as {schemas.ATTRIBUTES})"
_STRIP = STRIP_PATTERN.replace("\\", "\\\\")

# JSON truthiness of a feature's 'available': true, a non-zero number, or a
# string that reads as yes.
_AVAILABLE = (
    "(CASE WHEN {v} IS NULL THEN false "
    "WHEN schema_of_variant({v}) = 'BOOLEAN' THEN coalesce(try_variant_get({v}, '$', 'boolean'), false) "
    "WHEN schema_of_variant({v}) IN ('TINYINT','SMALLINT','INT','BIGINT','FLOAT','DOUBLE') "
    "  OR schema_of_variant({v}) LIKE 'DECIMAL%' "
    "  THEN coalesce(try_variant_get({v}, '$', 'double') != 0, false) "
    "WHEN schema_of_variant({v}) = 'STRING' "
    "  THEN coalesce(lower(try_variant_get({v}, '$', 'string')) IN ('true', '1', 'yes', '" + V.YES + "'), false) "
    "ELSE false END)")


def _attr(origin: str, title: str, value: str, available: str, icon: str) -> str:
    return (f"named_struct('origin', '{origin}', 'title', {title}, 'value', {value}, "
            f"'available', {available}, 'icon', {icon})")


def _stripped(expr: str) -> str:
    return f"regexp_replace(coalesce({expr}, ''), '{_STRIP}', '')"


_INFO = _attr("info", "coalesce(i.title, '')", "coalesce(i.value, '')",
              "cast(null as boolean)", "cast(null as string)")
_ROW = _attr("row", "coalesce(w.data.title, '')", "coalesce(w.data.value, '')",
             "cast(null as boolean)", "cast(null as string)")
_FEATURE = _attr("feature", _stripped("i.title"), "cast(null as string)",
                 _AVAILABLE.format(v="i.available"), "coalesce(i.icon.icon_name, '')")
_MODAL_ROW = _attr("modal_row", "coalesce(m.data.title, '')", "coalesce(m.data.value, '')",
                   "cast(null as boolean)", "cast(null as string)")
_MODAL_FEATURE = _attr("modal_feature", _stripped("m.data.title"), "cast(null as string)",
                       "true", "coalesce(m.data.icon.icon_name, '')")

ATTRIBUTES_SQL = f"""
coalesce(flatten(transform(coalesce(payload.sections, array()), s ->
  coalesce(flatten(transform(coalesce(s.widgets, array()), w ->
    CASE w.widget_type
      WHEN 'GROUP_INFO_ROW' THEN coalesce(transform(w.data.items, i -> {_INFO}), {_EMPTY})
      WHEN 'UNEXPANDABLE_ROW' THEN array({_ROW})
      WHEN 'GROUP_FEATURE_ROW' THEN concat(
        coalesce(transform(w.data.items, i -> {_FEATURE}), {_EMPTY}),
        CASE WHEN w.data.action.type = 'LOAD_MODAL_PAGE' THEN coalesce(transform(
          filter(w.data.action.payload.modal_page.widget_list,
                 m -> m.widget_type IN ('UNEXPANDABLE_ROW', 'FEATURE_ROW')),
          m -> CASE WHEN m.widget_type = 'UNEXPANDABLE_ROW' THEN {_MODAL_ROW} ELSE {_MODAL_FEATURE} END),
          {_EMPTY}) ELSE {_EMPTY} END)
      ELSE {_EMPTY}
    END)), {_EMPTY}))), {_EMPTY})
"""


def with_attributes(payloads: DataFrame) -> DataFrame:
    """Decode payload rows, keep those with a payload, and add ``attrs``.

    ``attrs`` is the ordered attribute array of the fetch: GROUP_INFO_ROW
    items as 'info', UNEXPANDABLE_ROW as 'row', GROUP_FEATURE_ROW items as
    'feature' followed by that widget's modal list as 'modal_row' and
    'modal_feature'.  Unknown widget kinds are skipped.
    """
    # The status test alone is pushed into the scan; has_payload then checks the body.
    good = decode_details(payloads.where(F.col("status") == 200)).where("has_payload")
    # A generator's column is computed once, however many later filters and fields read it.
    return good.select("*", F.explode(F.array(F.expr(ATTRIBUTES_SQL))).alias("attrs")).drop("payload")


def flatten_attributes(payloads: DataFrame) -> DataFrame:
    """Long form of the attribute list: one row per attribute with its position."""
    df = with_attributes(payloads)
    return (df.select("token", "fetched_at", F.posexplode("attrs").alias("pos", "a"))
              .select("token", "fetched_at", F.col("pos").cast("int").alias("pos"),
                      "a.origin", "a.title", "a.value", "a.available", "a.icon"))


def parse_numbers(payloads: DataFrame) -> DataFrame:
    """Every distinct value text of info, row and modal-row attributes, read as a number."""
    flat = flatten_attributes(payloads)
    return (flat.where(F.col("origin").isin("info", "row", "modal_row"))
                .select("value").distinct()
                .select("value", parse_number(F.col("value")).alias("number")))


# -- per-fetch field readers (all work on the ``attrs`` array) ---------------

def _last(attrs: Column, pred) -> Column:
    return F.try_element_at(F.filter(attrs, pred), F.lit(-1))


def _first(attrs: Column, pred) -> Column:
    return F.try_element_at(F.filter(attrs, pred), F.lit(1))


def _field_is(name: str, value: str):
    """A one-argument predicate: struct field ``name`` equals ``value``."""
    return lambda t: t[name] == value


def _titled(origin: str, title: str):
    return lambda a: (a["origin"] == origin) & (a["title"] == title)


def core_fields(attrs: Column) -> dict[str, Column]:
    """Numeric and text core fields; the last matching attribute wins."""
    info_num = {"area": V.AREA, "land_area": V.LAND_AREA, "year_built": V.BUILT, "bedrooms": V.ROOMS}
    out = {k: parse_number(_last(attrs, _titled("info", t))["value"]) for k, t in info_num.items()}
    out["property_type"] = _last(attrs, _titled("info", V.TYPE))["value"]
    out["price"] = parse_number(_last(attrs, _titled("row", V.PRICE))["value"])
    out["price_per_meter"] = parse_number(_last(attrs, _titled("row", V.UNIT_PRICE))["value"])
    out["floor_info"] = _last(attrs, _titled("row", V.FLOOR))["value"]
    return out


CORE_ORDER = ["area", "land_area", "year_built", "bedrooms", "property_type",
              "price", "price_per_meter", "floor_info"]


def amenity_fields(attrs: Column) -> dict[str, Column]:
    """Parking, storage and balcony flags from 'feature' items.

    Each item sets the first flag whose word its title contains; later items
    overwrite earlier ones; unset flags are false.
    """
    feats = F.filter(attrs, lambda a: a["origin"] == "feature")

    def which(a):
        expr = F.lit(None).cast("string")
        for col, word in reversed(V.AMENITY_RULES):
            expr = F.when(a["title"].contains(word), F.lit(col)).otherwise(expr)
        return expr

    tagged = F.transform(feats, lambda a: F.struct(which(a).alias("flag"), a["available"].alias("available")))
    return {col: F.coalesce(_last(tagged, _field_is("flag", col))["available"], F.lit(False))
            for col, _ in V.AMENITY_RULES}


def feature_fields(attrs: Column) -> dict[str, Column]:
    """Flooring, bathroom, cooling, heating and hot-water values.

    Items are available 'feature' attributes and all 'modal_feature' ones.
    Each meets the first rule that fits (label in title, and the icon where
    the rule needs one); the value is the title without the label, stripped.
    The last item per field wins.
    """
    items = F.filter(attrs, lambda a: ((a["origin"] == "feature") & F.coalesce(a["available"], F.lit(False)))
                     | (a["origin"] == "modal_feature"))

    def which(a):
        expr = F.lit(None).cast("string")
        for col, label, icon, _ in reversed(V.FEATURE_RULES):
            cond = a["title"].contains(label)
            if icon is not None:
                cond = cond & (a["icon"] == icon)
            expr = F.when(cond, F.lit(col)).otherwise(expr)
        return expr

    tagged = F.transform(items, lambda a: F.struct(which(a).alias("field"), a["title"].alias("title")))
    out = {}
    for col, label, _, _ in V.FEATURE_RULES:
        hit = _last(tagged, _field_is("field", col))
        out[col] = F.when(hit.isNotNull(), ustrip(F.replace(hit["title"], F.lit(label), F.lit(""))))
    return out


def modal_fields(attrs: Column) -> dict[str, Column]:
    """Deed, building direction and unit condition from modal rows, as is."""
    spec = {"title_deed_type": V.DEED, "building_direction": V.DIRECTION, "renovation_status": V.CONDITION}
    return {k: _last(attrs, _titled("modal_row", t))["value"] for k, t in spec.items()}


def fill_numbers(attrs: Column, bedrooms: Column, year_built: Column) -> tuple[Column, Column]:
    """Fill bedrooms and year built from the first attribute of any origin.

    Pass 1 applies when the field is null or 0 and reads the first attribute
    with the exact title.  Pass 2 applies when bedrooms is still null and
    reads the first such attribute whose value is non-empty.
    """
    first_rooms = parse_number(_first(attrs, lambda a: a["title"] == V.ROOMS)["value"])
    first_built = parse_number(_first(attrs, lambda a: a["title"] == V.BUILT)["value"])
    b1 = F.when(bedrooms.isNull() | (bedrooms == 0), first_rooms).otherwise(bedrooms)
    y1 = F.when(year_built.isNull() | (year_built == 0), first_built).otherwise(year_built)
    nonempty_rooms = parse_number(
        _first(attrs, lambda a: (a["title"] == V.ROOMS) & (F.length(a["value"]) > 0))["value"])
    return F.coalesce(b1, nonempty_rooms), y1


def _select_fields(df: DataFrame, fields: dict[str, Column], order=None) -> DataFrame:
    order = order or list(fields)
    return df.select("token", "fetched_at", *[fields[k].alias(k) for k in order])


def pivot_core_fields(payloads: DataFrame) -> DataFrame:
    """Core fields of each fetch with a payload."""
    return _select_fields(with_attributes(payloads), core_fields(F.col("attrs")), CORE_ORDER)


def amenity_flags(payloads: DataFrame) -> DataFrame:
    """Parking, storage and balcony flags of each fetch with a payload."""
    return _select_fields(with_attributes(payloads), amenity_fields(F.col("attrs")))


def feature_values(payloads: DataFrame) -> DataFrame:
    """Feature values of each fetch with a payload."""
    return _select_fields(with_attributes(payloads), feature_fields(F.col("attrs")))


def modal_details(payloads: DataFrame) -> DataFrame:
    """Deed, direction and condition of each fetch with a payload."""
    return _select_fields(with_attributes(payloads), modal_fields(F.col("attrs")))


def fill_values(payloads: DataFrame) -> DataFrame:
    """Bedrooms and year built after both fill passes."""
    df = with_attributes(payloads)
    core = core_fields(F.col("attrs"))
    # As columns, the core fields are read once a row, however often the passes look at them.
    df = df.select("token", "fetched_at", "attrs", core["bedrooms"].alias("bedrooms"), core["year_built"].alias("year_built"))
    b, y = fill_numbers(F.col("attrs"), F.col("bedrooms"), F.col("year_built"))
    return df.select("token", "fetched_at", b.alias("bedrooms"), y.alias("year_built"))


def attribute_fields(attrs: Column) -> dict[str, Column]:
    """Every field read from a payload, in listing-record order."""
    out = {}
    out.update(core_fields(attrs))
    out.update(amenity_fields(attrs))
    out.update(modal_fields(attrs))
    out.update(feature_fields(attrs))
    return out
