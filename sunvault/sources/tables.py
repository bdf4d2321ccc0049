"""Readers for the raw input tables of a data folder.

Each raw table is one Parquet dataset ``{root}/{name}.parquet``.  Readers declare
the schema so that no inference job runs and column pruning reaches the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "pv_systems": "ss_id bigint, owner_name string, latitude_rounded double, "
    "longitude_rounded double, kwp double, orientation double, tilt double",
    "pv_readings": "ss_id bigint, date string, generation_wh double, period_mins int, "
    "fetched_at timestamp",
    "api_responses": "request_id bigint, period_mins int, start_at string, end_at string, "
    "status int, body string",
    "sat_products": "product_id bigint, satellite string, collection string, "
    "sensing_start timestamp, sensing_end timestamp, published_at timestamp, "
    "entries array<string>",
    "sat_images": "product_id bigint, satellite string, channel string, end_time timestamp, "
    "ny int, nx int, x_first double, y_first double, dx double, dy double, "
    "pixels array<float>, attrs map<string,string>",
    "nwp_cells": "model string, init_time timestamp, step_hours int, member int, "
    "level_type string, level int, variable string, step_type string, cell bigint, "
    "value double",
    "grid_cells": "cell bigint, latitude double, longitude double",
    "decoded_fields": "message_id bigint, model string, file_variable string, short_name string, "
    "step_type string, level_type string, level int, time timestamp, step_hours int, "
    "valid_time timestamp, ny int, nx int, lat_first double, lon_first double, dlat double, "
    "dlon double, values array<float>",
    "provider_files": "target string, dataset string, source_url string, content_length bigint, "
    "replies array<struct<status int, body binary>>",
    "backfill_orders": "order_id bigint, dataset string, start_at timestamp, end_at timestamp",
    "landing_index": "path string, size_bytes bigint, modified_at timestamp",
    "scan_metadata": "product_id bigint, channel string, platform_name string, sensor string, reader string, start_time timestamp, "
    "end_time timestamp, georef_offset_corrected boolean, orbital_parameters map<string,double>",
    "landed_files": "path string, size_bytes bigint, modified_at timestamp, content binary",
}


def table_path(root: str, name: str) -> str:
    """Location of raw table ``name`` in data folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from data folder ``root``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))
