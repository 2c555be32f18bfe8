"""Declared schemas of the store tables.

The feeds are raw: every field may be NULL, ids may repeat, and text is not
cleaned. The first column of each of the eight core tables is its key; the
additional tables (formats, release reports, profiles, payments) are optional.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(10, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "genre": _schema(("genre_id", T.LongType()), ("name", T.StringType())),
    "artist": _schema(("artist_id", T.LongType()), ("name", T.StringType())),
    "album": _schema(("album_id", T.LongType()), ("title", T.StringType()),
                     ("artist_id", T.LongType())),
    "track": _schema(("track_id", T.LongType()), ("name", T.StringType()),
                     ("album_id", T.LongType()), ("media_type_id", T.LongType()),
                     ("genre_id", T.LongType()), ("composer", T.StringType()),
                     ("milliseconds", T.LongType()), ("bytes", T.LongType()),
                     ("unit_price", MONEY)),
    "playlist": _schema(("playlist_id", T.LongType()), ("name", T.StringType())),
    "shopper": _schema(("customer_id", T.LongType()), ("first_name", T.StringType()),
                       ("last_name", T.StringType()), ("company", T.StringType()),
                       ("address", T.StringType()), ("city", T.StringType()),
                       ("state", T.StringType()), ("country", T.StringType()),
                       ("postal_code", T.StringType()), ("phone", T.StringType()),
                       ("email", T.StringType()), ("support_rep_id", T.LongType()),
                       ("updated_at", T.TimestampNTZType())),
    "invoice": _schema(("invoice_id", T.LongType()), ("customer_id", T.LongType()),
                       ("invoice_date", T.TimestampNTZType()),
                       ("billing_address", T.StringType()), ("billing_city", T.StringType()),
                       ("billing_state", T.StringType()), ("billing_country", T.StringType()),
                       ("billing_postal_code", T.StringType()), ("total", MONEY),
                       ("loaded_at", T.TimestampNTZType())),
    "invoice_line": _schema(("invoice_line_id", T.LongType()), ("invoice_id", T.LongType()),
                            ("track_id", T.LongType()), ("unit_price", MONEY),
                            ("quantity", T.IntegerType())),
}

TABLES: tuple[str, ...] = tuple(SCHEMAS)

KEYS: dict[str, str] = {name: schema.fields[0].name for name, schema in SCHEMAS.items()}

SCHEMAS |= {
    "media_type": _schema(("media_type_id", T.LongType()), ("name", T.StringType())),
    "album_release": _schema(("album_id", T.LongType()), ("release_year", T.IntegerType()),
                             ("reported_at", T.TimestampNTZType())),
    "shopper_profile": _schema(("customer_id", T.LongType()), ("birth_date", T.DateType()),
                               ("gender", T.StringType())),
    "payment": _schema(("payment_id", T.LongType()), ("invoice_id", T.LongType()),
                       ("method", T.StringType()), ("amount", MONEY), ("paid_at", T.TimestampNTZType())),
}

# Column that orders the versions of one key; the newest version is current.
VERSION_COLUMN: dict[str, str] = {"invoice": "loaded_at", "shopper": "updated_at"}


class SchemaMismatch(ValueError):
    """A table lacks a declared column or holds it with another type."""


def check_schema(name: str, actual: T.StructType) -> None:
    """Raise :class:`SchemaMismatch` unless ``actual`` has every declared column and type."""
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in SCHEMAS[name].fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))
