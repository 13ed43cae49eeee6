"""Avro container files through Spark's built-in Avro file format.

The format class ships inside Spark's SQL module, so it is addressed by
class name and needs no extra package.  Writers declare the record
schema with ``avroSchema``; readers pass a reader schema, which may drop
fields or add fields with defaults.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"

# Record schema of a country: code and name, both required strings.
COUNTRY_SCHEMA = {
    "namespace": "linework.avro",
    "type": "record",
    "name": "Country",
    "fields": [
        {"name": "countryCode", "type": "string"},
        {"name": "countryName", "type": "string"},
    ],
}

# Record schema of a city: three required strings, then nullable region
# code (int), population (long), latitude and longitude (float).
CITY_SCHEMA = {
    "namespace": "linework.avro",
    "type": "record",
    "name": "City",
    "fields": [
        {"name": "countryCode", "type": "string"},
        {"name": "cityName", "type": "string"},
        {"name": "cityFullName", "type": "string"},
        {"name": "regionCode", "type": ["int", "null"]},
        {"name": "population", "type": ["long", "null"]},
        {"name": "latitude", "type": ["float", "null"]},
        {"name": "longitude", "type": ["float", "null"]},
    ],
}


def schema_json(schema: dict) -> str:
    return json.dumps(schema)


def field_names(schema: dict) -> list[str]:
    return [f["name"] for f in schema["fields"]]


def write_avro(df: DataFrame, out: str, schema: dict, compression: str = "uncompressed") -> None:
    """Write the schema's fields of ``df`` as Avro container files to a new folder."""
    (
        df.select(*field_names(schema))
        .write.format(AVRO)
        .option("avroSchema", schema_json(schema))
        .option("compression", compression)
        .mode("errorifexists")
        .save(out)
    )


def read_avro(spark: SparkSession, path: str, reader_schema: dict | None = None) -> DataFrame:
    """Read Avro container files, resolving each record to ``reader_schema``."""
    reader = spark.read.format(AVRO)
    if reader_schema is not None:
        reader = reader.option("avroSchema", schema_json(reader_schema))
    return reader.load(path)


def with_default_field(schema: dict, keep: list[str], name: str, default: str) -> dict:
    """A reader schema keeping ``keep`` and adding a nullable string with a default."""
    by_name = {f["name"]: f for f in schema["fields"]}
    fields = [by_name[k] for k in keep] + [{"name": name, "type": ["string", "null"], "default": default}]
    return {**schema, "fields": fields}


def population_total(records: DataFrame, key: str = "countryCode", value: str = "population") -> DataFrame:
    """Sum of non-NULL values per key; keys with only NULLs are absent."""
    return records.where(F.col(value).isNotNull()).groupBy(key).agg(F.sum(value).alias(value))
