"""Reader for raw vendor responses, which the fetcher stores unmodified with one body per file.

    landing/2024-01-31/poll-0030/
      7001.body         exactly the bytes that the vendor sent
      7002.body
      fetches.jsonl     {"response_id": 7001, "kind": "markets", ..., "body_file": "7001.body"}

Each poll folder contains the body files, under any names that Spark does not treat as hidden, and a fetch log with
one line per response. The log is written last, so a poll only becomes visible once it is complete.
"""

from collections.abc import Collection
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddspulse.schemas import API_RESPONSE, FETCH_METADATA_TYPES, TableSpec
from oddspulse.sources.small_files import is_reachable, with_content

FETCH_LOG = TableSpec(
    "fetches", FETCH_METADATA_TYPES, required=("response_id", "kind", "fetched_at")
).plus(body_file="string")
FETCH_LOG_NAME = f"{FETCH_LOG.name}.jsonl"


def read_raw_responses(spark: SparkSession, logs: Collection[str]) -> DataFrame:
    """Read the responses listed in the fetch logs, returning the `API_RESPONSE` columns plus `body_bytes`.

    Each file is read as one body, regardless of size or line breaks. A response without a `body_file` has a null body.
    Tasks open body files directly by name, falling back to a folder scan if Arrow cannot access the file system.
    The scan skips empty files, so for consistency both methods treat a logged but missing file as an empty body.
    A malformed log fails the job, since it indicates a fetcher bug rather than bad vendor data.
    """
    logs_df = (
        spark.read.schema(FETCH_LOG.ddl)
        .options(mode="FAILFAST", timeZone="UTC")
        .json(list(logs))
    )
    metadata_df = logs_df.select(
        *map(_require_non_null, FETCH_LOG.columns), _source_folder_column()
    )
    if all(is_reachable(unquote(log)) for log in logs_df.inputFiles()):
        responses_df = with_content(metadata_df, "folder", "body_file")
    else:
        responses_df = metadata_df.join(
            _scan_bodies(spark, logs), ["folder", "body_file"], "left"
        )
    content = F.when(F.col("body_file").isNotNull(), F.coalesce("content", F.lit(b"")))
    body_columns = {
        "body": content.cast("string"),
        "body_bytes": F.octet_length(content).cast("bigint"),
    }
    return responses_df.withColumns(body_columns).select(
        *API_RESPONSE.columns, "body_bytes"
    )


def _scan_bodies(spark: SparkSession, logs: Collection[str]) -> DataFrame:
    folders = sorted({log.rpartition("/")[0] for log in logs})
    files_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(folders)
    )
    return files_df.select(
        _source_folder_column(),
        F.substring_index("path", "/", -1).alias("body_file"),
        "content",
    )


def _source_folder_column() -> Column:
    return F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")


def _require_non_null(column: str) -> Column:
    if column not in FETCH_LOG.required:
        return F.col(column)
    error_message = F.concat(
        F.lit(f"a line lacks its {column} in "), F.col("_metadata.file_path")
    )
    return F.coalesce(column, F.raise_error(error_message)).alias(column)
