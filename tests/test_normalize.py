"""Records, normalisation, export and the store upsert."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from kavosh import vocabulary as V
from kavosh.operators import normalize, records
from kavosh.sources.tables import read_table

T0 = datetime(2026, 1, 1)


def odd_records(spark, odd_root):
    return records.extract_records(read_table(spark, odd_root, "html_pages"),
                                   read_table(spark, odd_root, "detail_payloads"))


def test_accepted_plus_rejected_is_everything(spark, odd_root):
    recs = odd_records(spark, odd_root)
    v = normalize.validate_listings(recs)
    total = recs.count()
    assert v.count() == total
    listings = normalize.canonical_listings(recs)
    assert listings.count() == v.where("accepted").count()
    assert v.where("not accepted and reason is null").count() == 0


def test_canonical_listing_rules(spark):
    attrs = [("اتاق", "", None, None), ("اتاق", "۳", None, None),
             (V.HEATING + " شوفاژ", None, True, "SUNNY"), (V.BATH, None, True, "WC")]
    rec = {"external_id": "t", "title": "ویلا کوچک", "description": None, "location": None,
           "attributes": attrs, "image_urls": [], "price": 12.0, "price_per_meter": float("nan"),
           "area": 80.0, "land_area": None, "year_built": 1390.7, "bedrooms": None,
           "has_parking": None, "has_storage": True, "has_balcony": False, "property_type": None,
           "title_deed_type": " سند ", "building_direction": None, "renovation_status": None,
           "floor_material": None, "bathroom_type": None, "cooling_system": None,
           "heating_system": "", "hot_water_system": None, "floor_info": None}
    schema = ("external_id string, title string, description string, location string, "
              "attributes array<struct<title:string,value:string,available:boolean,key:string>>, "
              "image_urls array<string>, price double, price_per_meter double, area double, land_area double, "
              "year_built double, bedrooms double, has_parking boolean, has_storage boolean, has_balcony boolean, "
              "property_type string, title_deed_type string, building_direction string, renovation_status string, "
              "floor_material string, bathroom_type string, cooling_system string, heating_system string, "
              "hot_water_system string, floor_info string")
    df = spark.createDataFrame([tuple(rec.values())], schema)
    r = normalize.canonical_listings(df).first()
    assert r.bedrooms == 3 and r.year_built == 1390 and r.price_per_meter is None
    assert r.has_parking is False and r.title_deed_type == "سند"
    assert r.heating_system == "شوفاژ" and r.bathroom_type == ""
    assert r.property_type == V.VILLA
    added = [(a.title, a.value) for a in r.attributes][4:]
    assert added[0] == (V.AREA, "80") and added[1] == (V.BUILT, "1390.7")
    assert added[2] == (V.PRICE, "12") and added[-1] == (V.TYPE, V.VILLA)
    # A blank explicit type is kept as a type attribute and then wins unstripped.
    blank = df.withColumn("property_type", F.lit("  "))
    assert normalize.canonical_listings(blank).first().property_type == "  "
    assert r.highlight_flags == [] and r.investment_score is None


def test_export_rows_json_columns(spark, odd_root):
    out = normalize.export_rows(normalize.canonical_listings(odd_records(spark, odd_root)))
    assert len(out.columns) == 25
    for r in out.limit(20).collect():
        assert isinstance(json.loads(r.attributes), list)
        assert json.loads(r.highlight_flags) == []
        assert r.location is None or len(r.location) > 0


def test_upsert_replace_ignore_and_idempotent(spark, odd_root):
    stored = read_table(spark, odd_root, "stored_listings")
    listings = normalize.canonical_listings(odd_records(spark, odd_root))
    once = normalize.upsert_listings(stored, listings, T0)
    twice = normalize.upsert_listings(once, listings, T0)
    assert once.count() == once.select("external_id").distinct().count()
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    keys = stored.select("external_id").union(listings.select("external_id")).distinct().count()
    assert once.count() == keys
    ignored = normalize.upsert_listings(stored, listings, T0, on_conflict="ignore")
    old = stored.join(listings.select("external_id"), "external_id", "left_semi").select(*stored.columns)
    kept = ignored.join(old.select("external_id"), "external_id", "left_semi")
    assert sorted(map(tuple, kept.select(*stored.columns).collect())) == sorted(map(tuple, old.collect()))
    replaced = once.join(old.select("external_id", F.col("id").alias("_old")), "external_id")
    assert replaced.where("id != _old").count() == 0


def test_coercion_steps_on_odd_values(spark):
    from kavosh.operators import normalize

    flags = spark.createDataFrame(
        [("TRUE", "1", "بله"), ("yes ", "0", None), ("Yes", "no", "true")],
        "has_parking string, has_storage string, has_balcony string")
    got = [tuple(r) for r in normalize.coerce_booleans(flags).collect()]
    # Strings count as true only for the yes words, untrimmed; null is false.
    assert got == [(True, True, True), (False, False, False), (True, False, True)]

    nums = spark.createDataFrame(
        [(float("nan"), float("inf"), -2.7, 3.9, 1.0, 2.0), (None, -float("inf"), 1399.99, -0.5, None, 0.0)],
        "price double, price_per_meter double, year_built double, bedrooms double, area double, land_area double")
    got = [tuple(r) for r in normalize.coerce_numerics(nums).collect()]
    assert got == [(None, None, -2, 3, 1.0, 2.0), (None, None, 1399, 0, None, 0.0)]


def test_archive_round_trips_every_record(spark, odd_root, tmp_path):
    from kavosh.operators import records
    from kavosh.plans.ingest import archive_records
    from kavosh.sources.landed import read_archive
    from kavosh.sources.tables import read_table

    recs = records.extract_records(read_table(spark, odd_root, "html_pages"),
                                   read_table(spark, odd_root, "detail_payloads"))
    path = str(tmp_path / "archive")
    archive_records(recs, path)
    back = read_archive(spark, path, recs.schema)
    assert sorted(back.collect()) == sorted(recs.collect())
    # Null fields are written, not dropped, and text stays UTF-8 (not escaped).
    line = spark.read.text(path).first().value
    assert '"location":' in line and "\\\\u06" not in line


def test_new_listings_never_share_an_id(spark):
    from pyspark.sql import functions as F

    new = spark.createDataFrame([("a",), ("b",), ("c",), ("d",)], "external_id string")
    taken = spark.createDataFrame([(0,), (11,)], "id long")

    def same(external_id, attempt):  # every listing hashes to one number per attempt
        return F.length(external_id) * 0 + F.lit(10 * attempt + min(attempt, 1)).cast("long")

    ids = {r.external_id: r.id for r in normalize.assign_ids(new, taken, same).collect()}
    assert ids == {"a": 21, "b": 31, "c": 41, "d": 51}


def test_a_new_listing_gets_its_type_from_the_store_classifier(spark, root):
    from kavosh.plans import listings

    store = listings.upsert_listings(spark, root)
    stored = {r.external_id for r in listings._stored(spark, root).select("external_id").collect()}
    new = [r for r in store.collect() if r.external_id not in stored]
    assert new and all(r.type == "vila" for r in new if "ویلا" in (r.title or ""))
    assert any(r.type for r in new)
