"""Input table schemas, as mappings from column name to Spark SQL type."""

from collections.abc import Mapping

ACTION_SCHEMA = {
    "date": "string",
    "user_id": "bigint",
    "session_id": "string",
    "page_id": "bigint",
    "action_time": "string",
    "search_keyword": "string",
    "click_category_id": "bigint",
    "click_product_id": "bigint",
    "order_category_ids": "string",
    "order_product_ids": "string",
    "pay_category_ids": "string",
    "pay_product_ids": "string",
}
ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)

DEMOGRAPHICS_SCHEMA = {
    "age": "int",
    "professional": "string",
    "city": "string",
    "sex": "string",
}
PROFILE_SCHEMA = {"username": "string", "name": "string", **DEMOGRAPHICS_SCHEMA}

TASK_SCHEMA = {
    "task_id": "bigint",
    "task_name": "string",
    "create_time": "string",
    "start_time": "string",
    "finish_time": "string",
    "task_type": "string",
    "task_status": "string",
    "task_param": "string",
}

INPUT_TABLES = {
    "user_visit_action": ACTION_SCHEMA,
    "user_info": {"user_id": "bigint", **PROFILE_SCHEMA},
    "analysis_task": TASK_SCHEMA,
    "user_info_change": {
        "change_id": "bigint",
        "changed_at": "timestamp_ntz",
        "op": "string",
        "user_id": "bigint",
        **PROFILE_SCHEMA,
    },
    "action_upload": {
        "upload_id": "bigint",
        "received_at": "timestamp_ntz",
        "sent_time": "string",
        "payload": "string",
    },
    "session_archive": {"record_id": "bigint", "aggr_info": "string"},
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Format a column mapping as a DDL schema string for Spark readers."""
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())
