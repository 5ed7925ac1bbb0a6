"""Request parameters and the values derived from them.

``request_params`` is a ``map<string,string>`` once the log has been
conformed (see ``auditlens.sources.audit``).  A missing key and a key whose
value is JSON null both read as NULL; an empty string is a present value.

Stored maps can hold a key more than once; the last entry is the value, as a
JSON object with a repeated key reads, and as the other feed encodes the same
events.  Spark's own map lookup returns the first entry, so lookups here find
the last one with array functions that stay inside code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Request-parameter keys that name the object a request asks for, in the order
# a securable is chosen: the first present one wins.
SECURABLE_KEYS = (
    "table_full_name",
    "volume_full_name",
    "name",
    "url",
    "table_url",
    "table_id",
    "volume_id",
)

# Every request-parameter key the detections read.
DETECTION_PARAM_KEYS = (
    "metastore_id",
    "workspace_id",
    *SECURABLE_KEYS,
    "workspaceConfKeys",
    "workspaceConfValues",
)


def request_param(key: str, params: str = "request_params") -> Column:
    """The value of one request parameter (its last entry); NULL when absent or NULL."""
    m = F.col(params)
    from_end = F.array_position(F.reverse(F.map_keys(m)), F.lit(key))
    index = (F.size(m) - from_end + 1).cast("int")
    return F.when(from_end > 0, F.try_element_at(F.map_values(m), index))


def last_entries(m: Column) -> Column:
    """A map with each key once, holding the key's last entry; other maps unchanged."""
    keys = F.array_distinct(F.map_keys(m))
    values = F.transform(
        keys,
        lambda k: F.try_element_at(
            F.map_values(m), (F.size(m) - F.array_position(F.reverse(F.map_keys(m)), k) + 1).cast("int")
        ),
    )
    return F.when(F.size(keys) < F.size(m), F.map_from_arrays(keys, values)).otherwise(m)


def effective_workspace(params: str = "request_params", column: str = "workspace_id") -> Column:
    """The request's own workspace_id when present (``''`` included), else the event's."""
    return F.coalesce(request_param("workspace_id", params), F.col(column).cast("string"))


def securable(params: str = "request_params") -> Column:
    """The object a request names: the first present of ``SECURABLE_KEYS``."""
    return F.coalesce(*(request_param(k, params) for k in SECURABLE_KEYS))


def email() -> Column:
    """The acting user's email."""
    return F.col("user_identity.email")


def status_code() -> Column:
    """The HTTP-like status of the response."""
    return F.col("response.status_code")


def error_message() -> Column:
    """The error text of the response."""
    return F.col("response.error_message")
