"""Persian literals the extraction and search rules match on.

They are data, kept together so a deployment can adjust them.  Each value
must equal what the classifieds site and the listing store use.
"""

# Attribute titles in detail payloads: the field each one fills.
AREA = "متراژ"                        # area
LAND_AREA = "متراژ زمین"              # land_area
BUILT = "ساخت"                        # year_built
ROOMS = "اتاق"                        # bedrooms
TYPE = "نوع ملک"                      # property_type
PRICE = "قیمت کل"                     # price
UNIT_PRICE = "قیمت هر متر"            # price_per_meter
FLOOR = "طبقه"                        # floor_info
DEED = "سند"                          # title_deed_type
DIRECTION = "جهت ساختمان"             # building_direction
CONDITION = "وضعیت واحد"              # renovation_status

# Amenity words in feature titles.
PARKING = "پارکینگ"
STORAGE = "انباری"
BALCONY = "بالکن"

# Feature labels and the icon each needs (None: any icon).
FLOORING = "جنس کف"
BATH = "سرویس بهداشتی"
COOLING = "سرمایش"
HEATING = "گرمایش"
HOT_WATER = "تأمین‌کننده آب گرم"  # contains a zero-width non-joiner

# A string that counts as true, besides true/1/yes.
YES = "بله"

# Property-type keywords and labels.
VILLA = "ویلا"
APARTMENT = "آپارتمان"
APARTMENT_ALT = "اپارتمان"
TOWER = "برج"
COMPLEX = "مجتمع مسکونی"
UNIT = "واحد"
LAND = "زمین"
PLOT = "قطعه"
GARDEN = "باغ"

# Search suggestions.
CITY = "تهران"       # default city
WITH = "با"          # "with"
UNDER = "زیر"        # "under"
MILLION = "میلیون"
BILLION = "میلیارد"

# Title given to pages where no title markup has text.
NO_TITLE = "N/A"

# Feature fields: (output column, label, icon required by the payload rules,
# icon required by the store-time fallback).  Order is rule precedence.
FEATURE_RULES = [
    ("floor_material", FLOORING, None, "TEXTURE"),
    ("bathroom_type", BATH, "WC", "WC"),
    ("cooling_system", COOLING, "SNOWFLAKE", "SNOWFLAKE"),
    ("heating_system", HEATING, "SUNNY", "SUNNY"),
    ("hot_water_system", HOT_WATER, "THERMOMETER", "THERMOMETER"),
]

# Amenity flags in rule precedence: (output column, word).
AMENITY_RULES = [
    ("has_parking", PARKING),
    ("has_storage", STORAGE),
    ("has_balcony", BALCONY),
]

# English labels the store's SQL classifier writes.
STORE_LABELS = {"villa": "vila", "apartment": "apartment", "land": "land"}
