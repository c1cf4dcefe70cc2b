"""DuckDB SQL for the final state of the request-driven index. The other document streams each match a batch job."""

from shelfwright.plans.indexing_sql import (
    BUILT_INDEX,
    NEWEST_RELEASE,
    deletes_sql,
    synced_sql,
)
from shelfwright.plans.logs_sql import ROUTED_REQUESTS

INDEX_AFTER_FILE_REQUESTS = synced_sql(
    BUILT_INDEX,
    deletes_sql(NEWEST_RELEASE),
    f"doc_id IN (SELECT argument FROM ({ROUTED_REQUESTS}) WHERE route = 'file' AND status = 'ok')",
)
