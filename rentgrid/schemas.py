"""Declared schemas of every input and of the formatted zone.

Inputs are always read with these schemas, never inferred: inference over a
glob of files can drop columns that only some files carry, and it reorders
struct fields alphabetically, which breaks positional reads.
"""

from __future__ import annotations

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DoubleType()
_B = T.BooleanType()


def _fields(*pairs):
    return T.StructType([T.StructField(n, t, True) for n, t in pairs])


DETAILED_TYPE = _fields(("subTypology", _S), ("typology", _S))
SUGGESTED_TEXTS = _fields(("subtitle", _S), ("title", _S))

# Raw listing snapshot rows, as the scraper delivers them.
LISTINGS = _fields(
    ("propertyCode", _S), ("snapshot", _S), ("address", _S), ("bathrooms", _L),
    ("country", _S), ("detailedType", DETAILED_TYPE), ("distance", _S), ("district", _S),
    ("exterior", _B), ("externalReference", _S), ("floor", _S), ("has360", _B),
    ("has3DTour", _B), ("hasLift", _B), ("hasPlan", _B), ("hasStaging", _B),
    ("hasVideo", _B), ("latitude", _D), ("longitude", _D), ("municipality", _S),
    ("neighborhood", _S), ("newDevelopment", _B), ("numPhotos", _L), ("operation", _S),
    ("price", _D), ("priceByArea", _D), ("propertyType", _S), ("province", _S),
    ("rooms", _L), ("showAddress", _B), ("size", _D), ("status", _S),
    ("suggestedTexts", SUGGESTED_TEXTS), ("thumbnail", _S), ("topNewDevelopment", _B),
    ("url", _S),
)

RENT_LOOKUP = _fields(("_id", _S), ("ne", _S), ("ne_n", _S), ("di", _S), ("di_n", _S))

INCOME_LOOKUP = _fields(
    ("_id", _S), ("neighborhood", _S), ("neighborhood_n", _S), ("district", _S),
    ("district_n", _S),
)

INCOME_ENTRY = _fields(("year", _I), ("pop", _I), ("RFD", _D))

INCOME_OPENDATA = _fields(
    ("_id", _S), ("neigh_name", _S), ("district_id", _I), ("district_name", _S),
    ("info", T.ArrayType(INCOME_ENTRY, True)),
)

# Both incident file layouts side by side; a row normally fills one of them.
INCIDENTS = _fields(
    ("source_file", _S),
    ("Codi_Incident", _S), ("Descripcio_Incident", _S), ("Codi_Districte", _I),
    ("Codi_Barri", _I), ("Nom_barri", _S), ("NK_Any", _I), ("Mes_any", _I),
    ("Numero_incidents_GUB", _I),
    ("CodiIncident", _S), ("DescripcioIncident", _S), ("CodiDistricte", _I),
    ("CodiBarri", _I), ("NomBarri", _S), ("NKAny", _I), ("MesAny", _I),
    ("NumeroDIncidentsGUB", _I), ("NombreDIncidentsGUB", _I),
)

# A message topic in the broker's record layout.
RENT_MESSAGES = _fields(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", _S), ("partition", _I),
    ("offset", _L), ("timestamp", T.TimestampType()), ("timestampType", _I),
)

TABLE_SCHEMAS = {
    "listings": LISTINGS,
    "rent_lookup": RENT_LOOKUP,
    "income_lookup": INCOME_LOOKUP,
    "income_opendata": INCOME_OPENDATA,
    "incidents": INCIDENTS,
    "rent_messages": RENT_MESSAGES,
}

# Flattened listing columns: the raw leaves in order, nested ones as parent_child.
FLAT_LISTING_COLUMNS = [
    "address", "bathrooms", "country", "detailedType_subTypology", "detailedType_typology",
    "distance", "district", "exterior", "externalReference", "floor", "has360", "has3DTour",
    "hasLift", "hasPlan", "hasStaging", "hasVideo", "latitude", "longitude", "municipality",
    "neighborhood", "newDevelopment", "numPhotos", "operation", "price", "priceByArea",
    "propertyCode", "propertyType", "province", "rooms", "showAddress", "size", "status",
    "suggestedTexts_subtitle", "suggestedTexts_title", "thumbnail", "topNewDevelopment", "url",
]

PROFILE_COLUMNS = ["population", "rfd", "incidents"]

# The consolidated, one-row-per-(listing, neighborhood id) table.
FORMATTED_COLUMNS = FLAT_LISTING_COLUMNS + PROFILE_COLUMNS + ["neighborhood_id"]
