"""The declared schemas of the input tables."""

SCHEMAS = {
    "item": (
        "item_id bigint, submitter_id bigint, in_archive boolean, withdrawn boolean, "
        "owning_collection bigint"
    ),
    "bitstream": (
        "bitstream_id bigint, deleted boolean, bitstream_format_id bigint, size_bytes bigint, "
        "checksum string, store_path string"
    ),
    "eperson": (
        "eperson_id bigint, email string, can_log_in boolean, netid string, password string, "
        "firstname string, lastname string"
    ),
    "handle": "handle string, resource_type_id int, resource_id bigint",
    "metadatavalue": (
        "metadata_value_id bigint, resource_type_id int, resource_id bigint, "
        "metadata_field_id bigint, text_value string"
    ),
    "resourcepolicy": (
        "policy_id bigint, resource_type_id int, resource_id bigint, action_id int, "
        "epersongroup_id bigint, start_date date"
    ),
    "named_resource": "resource_id bigint, resource_type_id int, name string",
    "catalog_link": "link_id bigint, link_table string, parent_id bigint, child_id bigint",
    "registry_entry": (
        "entry_id bigint, kind string, short_id string, element string, qualifier string, "
        "short_description string, mimetype string, support_level int, internal boolean, "
        "extensions array<string>"
    ),
    "asset_file": "store_path string, file_bytes binary",
    "log_line": "host string, file_name string, line_no bigint, line string",
    "host_check": (
        "check_id bigint, run_id bigint, host string, ts timestamp_ntz, tool string, list_pos int, "
        "url string, description string, timeout_s int, exit_code int, stdout_text string"
    ),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from an input or has the wrong type."""
