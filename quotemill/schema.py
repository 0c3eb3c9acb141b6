"""Explicit schemas for the raw feed, the history table and supporting tables."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_struct(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The numeric fields of a record, named and typed as the data provider sends them.
NUMERIC_FIELDS = {
    "current_price": DoubleType(),
    "market_cap": LongType(),
    "market_cap_rank": LongType(),
    "fully_diluted_valuation": LongType(),
    "total_volume": DoubleType(),
    "high_24h": DoubleType(),
    "low_24h": DoubleType(),
    "price_change_24h": DoubleType(),
    "price_change_percentage_24h": DoubleType(),
    "market_cap_change_24h": DoubleType(),
    "market_cap_change_percentage_24h": DoubleType(),
    "circulating_supply": DoubleType(),
    "total_supply": DoubleType(),
    "max_supply": DoubleType(),
    "ath": DoubleType(),
    "ath_change_percentage": DoubleType(),
    "atl": DoubleType(),
    "atl_change_percentage": DoubleType(),
}

# Strings in the raw feed, timestamps in the history table.
TIME_FIELDS = ("ath_date", "atl_date", "last_updated")

# Hourly prices for the last seven days, oldest first.
SPARKLINE_PRICES = "sparkline_in_7d.price"

PROVIDER_RECORD = _build_struct(
    id=StringType(),
    symbol=StringType(),
    name=StringType(),
    image=StringType(),
    **NUMERIC_FIELDS,
    **dict.fromkeys(TIME_FIELDS, StringType()),
    roi=_build_struct(
        currency=StringType(), percentage=DoubleType(), times=DoubleType()
    ),
    sparkline_in_7d=_build_struct(price=ArrayType(DoubleType())),
)

SNAPSHOTS = StructType([*PROVIDER_RECORD, StructField("source_file", StringType())])

HISTORY = _build_struct(
    id=StringType(),
    name=StringType(),
    **NUMERIC_FIELDS,
    **dict.fromkeys(TIME_FIELDS, TimestampType()),
    avg_7d=DoubleType(),
    max_7d=DoubleType(),
    low_7d=DoubleType(),
    updated_date=DateType(),
)

LANDED_FILES = _build_struct(file_name=StringType(), body=StringType())

FETCH_LOG = _build_struct(
    fetch_id=LongType(),
    feed=StringType(),
    requested_at=TimestampType(),
    status_code=IntegerType(),
    source_file=StringType(),
)
