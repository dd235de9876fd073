"""Schema definitions for all input tables."""

from collections.abc import Mapping

LOAD_COLUMNS = {
    "load_id": "string",
    "pickup": "string",
    "delivery": "string",
    "pickup_lat": "double",
    "pickup_lon": "double",
    "delivery_lat": "double",
    "delivery_lon": "double",
    "distance": "double",
    "equipment": "string",
    "weight": "double",
    "load_date": "string",
    "market_index": "double",
    "quote_signal": "double",
    "posted_rate": "double",
}
UNPRICED_LOAD_COLUMNS = {
    name: dtype for name, dtype in LOAD_COLUMNS.items() if name != "posted_rate"
}
PRICE_FILE_COLUMNS = {"load_id": "string", "predicted_rate": "double"}
SCENARIO_FILE_COLUMNS = {
    "pickup": "string",
    "delivery": "string",
    "distance": "int",
    "equipment": "string",
    "weight": "int",
    "load_date": "string",
    "predicted_rate": "double",
}

LOAD_NUMERIC_COLUMNS = tuple(
    name for name, dtype in LOAD_COLUMNS.items() if dtype == "double"
)
LOAD_ATTRIBUTE_COLUMNS = {
    name: dtype for name, dtype in LOAD_COLUMNS.items() if name != "load_id"
}
COORDINATE_COLUMNS = ("pickup_lat", "pickup_lon", "delivery_lat", "delivery_lon")
ROUTE_KEYS = ("pickup", "delivery")

_ROW_NO_COLUMN = {"row_no": "bigint"}
_SCENARIO_ROW_COLUMNS = _ROW_NO_COLUMN | {"scenario_id": "bigint"}
_EVENT_COLUMNS = {
    "event_id": "bigint",
    "changed_at": "timestamp_ntz",
    "received_at": "timestamp_ntz",
}

TABLE_SCHEMAS = {
    "load_history": _ROW_NO_COLUMN | LOAD_COLUMNS,
    "loads_to_score": _ROW_NO_COLUMN | UNPRICED_LOAD_COLUMNS,
    "prediction_template": _ROW_NO_COLUMN | PRICE_FILE_COLUMNS,
    "scenario_inputs": _SCENARIO_ROW_COLUMNS | SCENARIO_FILE_COLUMNS,
    "submitted_rates": _ROW_NO_COLUMN
    | {"submitter": "string"}
    | dict.fromkeys(PRICE_FILE_COLUMNS, "string"),
    "submitted_scenarios": _SCENARIO_ROW_COLUMNS
    | dict.fromkeys(SCENARIO_FILE_COLUMNS, "string"),
    "load_file_lines": _ROW_NO_COLUMN | {"file_name": "string", "line_text": "string"},
    "load_feed": _EVENT_COLUMNS | LOAD_COLUMNS,
}

LOAD_TABLES = ("load_history", "loads_to_score")
WORKFLOW_INPUTS = (*LOAD_TABLES, "prediction_template", "scenario_inputs")


def to_ddl(columns: Mapping[str, str]) -> str:
    """Convert a mapping of column names to types into a DDL schema string."""
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())
