"""The source tables and their declared schemas."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from forecourt.sources.catalog import Table


def _schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# The seven columns of a listing, in source file order.
ADVERT_TYPES = {
    "model": StringType(),
    "year": IntegerType(),
    "price": IntegerType(),
    "transmission": StringType(),
    "mileage": IntegerType(),
    "fuel_type": StringType(),
    "engine_size": FloatType(),
}
ADVERT_SCHEMA = _schema(**ADVERT_TYPES)
ADVERT_NUMERIC_COLUMNS = ("year", "price", "mileage", "engine_size")

# All listings, before cleaning. listing_id is unique.
LISTINGS = Table("listings", _schema(listing_id=LongType(), **ADVERT_TYPES))

# Raw listing uploads, with only string columns and no key.
LISTING_UPLOADS = Table(
    "listing_uploads", _schema(**dict.fromkeys(ADVERT_TYPES, StringType()))
)

# Each message holds the full record of a new or updated listing. Redeliveries are exact duplicates.
LISTING_FEED = Table(
    "listing_feed",
    _schema(
        message_id=LongType(),
        listing_id=LongType(),
        sent_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
        **ADVERT_TYPES,
    ),
)

# Price estimates from external valuation services. Redeliveries are exact duplicates.
APPRAISALS = Table(
    "appraisals",
    _schema(
        appraisal_id=LongType(),
        listing_id=LongType(),
        appraiser=StringType(),
        appraised_at=TimestampNTZType(),
        price=IntegerType(),
        estimate=DoubleType(),
    ),
)
