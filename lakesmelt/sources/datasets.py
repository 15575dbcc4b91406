"""Schemas of the job input tables."""

_CUSTOMER_SCHEMA = "id bigint, name string, email string, age string, country string, revenue string, signup_date string"

# All timestamps are in UTC.
SCHEMAS = {
    # Forecast records with their source file name and landing timestamp.
    "raw_forecasts": """
        point_id bigint, point_type_id bigint, date_text string, forecast_value double, source_file string,
        landed_at timestamp_ntz""",
    # Location file records. A point is identified by the composite key (point_id, point_type_id).
    "raw_points": """
        point_id bigint, point_type_id bigint, point_name string, postal_code string, point_height_masl double,
        point_coordinates_lv95_east double, point_coordinates_lv95_north double,
        point_coordinates_wgs84_lat double, point_coordinates_wgs84_lon double""",
    # Catalogue of forecast parameters and their valid ranges.
    "forecast_parameters": """
        parameter_code string, description string, unit string, step_minutes int, valid_min double,
        valid_max double""",
    # Places with a WKB geometry in the same planar coordinate system as the forecast points.
    "stored_places": "place_id bigint, place_name string, geometry_wkb binary",
    # The full customer export, followed by incremental exports of new and updated customers.
    "raw_customers": _CUSTOMER_SCHEMA,
    "customer_updates": f"update_seq bigint, {_CUSTOMER_SCHEMA}, exported_at timestamp_ntz",
    # JSON payloads of order IDs and amounts.
    "order_payloads": "payload_id bigint, customer_id bigint, received_at timestamp_ntz, payload string",
    # One row per flow run, with its output tables.
    "flow_runs": """
        dag_id string, run_id string, logical_date timestamp_ntz, data_interval_start timestamp_ntz,
        started_at timestamp_ntz, ended_at timestamp_ntz, run_state string, bronze_table string,
        silver_table string, gold_table string""",
    # Raw messages consumed from the event topic.
    "topic_messages": "msg_partition int, msg_offset bigint, msg_time timestamp_ntz, msg_key binary, msg_value binary",
    # Whole CSV files as uploaded to the raw zone.
    "csv_objects": """
        upload_id bigint, object_key string, dataset string, modified_at timestamp_ntz, csv_sep string,
        csv_encoding string, body binary""",
}
