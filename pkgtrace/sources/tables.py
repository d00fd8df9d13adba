"""Reading the input tables.

``Tables`` opens a folder holding one Parquet file (or directory) per table,
``<root>/<name>.parquet``, and checks that each table carries the columns the
jobs rely on.  Nothing is read until a job runs: column pruning and filters
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns each input table must provide.
REQUIRED_COLUMNS = {
    "run_reports": ("report_id", "round", "priority", "file_name", "mtime", "package", "analysis", "raw_text"),
    "export_reports": ("row_number", "chunk", "package", "created_ts", "analysis"),
    "run_attempts": ("attempt_seq", "round", "timestamp_utc", "ecosystem", "name", "version", "source",
                     "local_archive", "returncode", "timed_out"),
    "attack_metrics": ("metric_seq", "pkg_type", "name", "version", "attack_type", "location", "function",
                       "trigger_mechanism", "hide"),
    "advisories": ("advisory_id", "modified", "affected", "references"),
    "archive_files": ("file_id", "root_rank", "path", "relative_path", "length", "is_symlink", "content"),
    "sidecars": ("sidecar_path", "name", "versions"),
    "package_requests": ("request_seq", "ecosystem", "name", "version"),
    "registry_responses": ("response_id", "service", "ecosystem", "name", "version", "url", "status", "body"),
    "fetched_artifacts": ("url", "final_url", "status", "declared_length", "content"),
    "archive_store": ("archive_path", "sha256"),
    "released_dataset": ("row_id", "ecosystem", "name", "version", "label", "sub_label"),
}


class Tables:
    """Lazy access to the input tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._cache: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in REQUIRED_COLUMNS:
            raise AttributeError(name)
        return self.table(name)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            df = self.spark.read.parquet(self.path(name))
            missing = [c for c in REQUIRED_COLUMNS.get(name, ()) if c not in df.columns]
            if missing:
                raise ValueError(f"table {name} lacks columns: {', '.join(missing)}")
            self._cache[name] = df
        return self._cache[name]
