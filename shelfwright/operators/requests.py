"""Routing of logged requests to the indexer's four API endpoints."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwright.functions.versions import NUMBER_PATTERN

# API endpoint paths. The last two are prefixes, followed by a public id or a version.
ALL_FILES_PATH = "/api/v1/index/file_cases"
REPOSITORY_PATH = "/api/v1/index/repository_index"
ONE_FILE_PATH = "/api/v1/index/file_cases/file_id/"
ONE_RELEASE_PATH = "/api/v1/index/file_cases/release_ver/"


def route_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``route``, ``argument``, ``status`` and ``version_number``. Supports streaming input.

    Path matching is exact and case-sensitive, and the argument is extracted verbatim. The repository route
    accepts only GET; the other routes also accept PUT.
    """
    path = F.col("url_path")
    method = F.col("http_method")
    route = F.col("route")
    matched_route = (
        F.when(path == ALL_FILES_PATH, "all")
        .when(path == REPOSITORY_PATH, "repository")
        .when(path.rlike(rf"\A{ONE_FILE_PATH}[^/]+\z"), "file")
        .when(path.rlike(rf"\A{ONE_RELEASE_PATH}[^/]+\z"), "release")
        .otherwise("unknown")
    )
    argument = F.when(route.isin("file", "release"), F.substring_index(path, "/", -1))
    version_number = argument.try_cast("double")
    is_finite_number = argument.rlike(rf"\A{NUMBER_PATTERN}\z") & (
        F.abs(version_number) < float("inf")
    )
    status = (
        F.when(route == "unknown", "not_found")
        .when(
            (method != "GET") & ((method != "PUT") | (route == "repository")),
            "bad_method",
        )
        .when((route == "release") & ~is_finite_number, "bad_version")
        .otherwise("ok")
    )
    return (
        requests.withColumn("route", matched_route)
        .withColumns({"argument": argument, "status": status})
        .withColumn(
            "version_number",
            F.when((route == "release") & (F.col("status") == "ok"), version_number),
        )
    )


def get_accepted_file_requests(requests: DataFrame) -> DataFrame:
    """Return the valid single-file requests, with the requested public id as ``doc_id``."""
    accepted = route_requests(requests).where(
        (F.col("route") == "file") & (F.col("status") == "ok")
    )
    return accepted.select(
        "request_id", "received_at", F.col("argument").alias("doc_id")
    )
