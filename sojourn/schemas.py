"""Table schemas and key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampType()


def schema_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def extend_schema(schema: StructType, **columns: DataType) -> StructType:
    """Return `schema` with the given columns appended."""
    return StructType(schema.fields + schema_of(**columns).fields)


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of `schema`. Raise ValueError if any is missing or has the wrong type."""
    actual_types = dict(df.dtypes)
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
        for field in schema
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise ValueError(f"rows do not fit the table's schema: {'; '.join(mismatches)}")
    return df if df.columns == schema.names else df.select(*schema.names)


CITY_YEAR_KEY = ("destination", "definition", "year")
HISTORY_KEY = ("destination", "definition", "market")
SERIES_KEY = (*HISTORY_KEY, "year")
FACT_KEY = (*SERIES_KEY, "month")
OBSERVATION_COLUMNS = (*FACT_KEY, "value")
POPULATION_KEY = ("destination", "definition", "year")
REQUEST_KEY = ("destination_code", "definition", "year")
SLICE_KEY = (*REQUEST_KEY, "page")
CODED_SERIES_KEY = ("destination_code", "definition", "market_code", "year")
EXTRACT_KEY = (*CODED_SERIES_KEY, "month")

PAYLOADS = schema_of(
    payload_id=LONG,
    destination_code=TEXT,
    definition=TEXT,
    year=LONG,
    page=LONG,
    fetched_at=TIMESTAMP,
    body=TEXT,
)
CODE_LISTS = schema_of(list_id=LONG, kind=TEXT, body=TEXT)
EXTRACT = schema_of(
    destination_code=TEXT,
    definition=TEXT,
    market_code=TEXT,
    year=TEXT,
    month=TEXT,
    value=TEXT,
)
SOURCED_EXTRACT = StructType([PAYLOADS["payload_id"], *EXTRACT])
FETCHED_EXTRACT = StructType([PAYLOADS["payload_id"], PAYLOADS["fetched_at"], *EXTRACT])
FACTS = schema_of(
    destination=TEXT,
    definition=TEXT,
    market=TEXT,
    year=LONG,
    month=LONG,
    value=LONG,
    date=DATE,
    city_category=TEXT,
    season=TEXT,
    country=TEXT,
    latitude=DOUBLE,
    longitude=DOUBLE,
)
STAGED_FACTS = extend_schema(FACTS, batch_id=LONG)
POPULATION = schema_of(
    destination=TEXT, year=LONG, date=DATE, definition=TEXT, population=LONG
)
GEO_CACHE = schema_of(destination=TEXT, country=TEXT, latitude=DOUBLE, longitude=DOUBLE)
GAZETTEER = schema_of(query=TEXT, display_name=TEXT, latitude=DOUBLE, longitude=DOUBLE)
PLACE_ALIASES = schema_of(destination=TEXT, query=TEXT)
CORRECTION_REQUESTS = schema_of(destination_code=TEXT, year=LONG)
QUARANTINE = schema_of(stage=TEXT, reason=TEXT, record=TEXT)

# Lineage columns stored with each row written by a stream, identifying its source batch or response.
FACT_TRACES = schema_of(last_batch=LONG, first_batch=LONG, first_value=LONG)
POPULATION_TRACES = schema_of(fetched_at=TIMESTAMP, payload_id=LONG)
