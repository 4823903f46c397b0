"""Versioned storage for job outputs.

Every write goes to a new version folder, e.g. ``<root>/<name>/v000001``, and is then committed with a marker file.
Readers see only committed versions, so a job that fails mid-write leaves the previous result in place,
a rerun never duplicates rows, and nothing is ever deleted.
"""

import json
import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabscout.runtime import (
    run_concurrently,
    create_file,
    resolve_hadoop_path,
    new_shared_path,
)

COMPLETE = "_COMPLETE"
CHANGES = "_CHANGES"
MAX_CHANGE_FOLDERS = 16

_CSV = {"header": True, "escape": '"', "lineSep": "\n"}
WRITE_OPTIONS = {
    "csv": _CSV | {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False},
    "json": {"ignoreNullFields": False, "timeZone": "UTC"},
}
# Use a nullValue that never occurs in the data, so only unquoted empty fields are null and "" stays an empty string.
READ_OPTIONS = {"csv": _CSV | {"multiLine": True, "nullValue": chr(0xFFFF) * 2}}


class Store:
    """Named, versioned results under ``root``, which defaults to a new folder inside the shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root) if root else new_shared_path(spark)

    @contextmanager
    def new_version(self, name: str, marker: str = COMPLETE) -> Iterator[str]:
        """Yield the next version folder and commit it if the enclosed writes succeed."""
        existing_versions = [_parse_version(folder) for folder in self._versions(name)]
        folder = f"{self.root}/{name}/v{max(existing_versions, default=0) + 1:06d}"
        yield folder
        create_file(self.spark, f"{folder}/{marker}", b"")

    def latest(self, name: str) -> str | None:
        """Return the glob-escaped path of the latest complete version, or None if there is none."""
        complete = (
            folder
            for folder in reversed(self._versions(name))
            if self._marked(folder, COMPLETE)
        )
        return next(map(_escape_glob, complete), None)

    def write(
        self, name: str, df: DataFrame, file_format: str = "parquet"
    ) -> DataFrame:
        """Write ``df`` as a new version of ``name`` and return it as read back from storage."""
        with self.new_version(name) as folder:
            df.write.format(file_format).options(
                **WRITE_OPTIONS.get(file_format, {})
            ).save(folder)
        return self.read(name, file_format, df.schema)

    def write_all(
        self, file_format: str = "parquet", **dfs: DataFrame
    ) -> list[DataFrame]:
        """Write several DataFrames concurrently, using each keyword as the result name."""
        return run_concurrently(
            self.spark,
            [partial(self.write, name, df, file_format) for name, df in dfs.items()],
        )

    def read(
        self,
        name: str,
        file_format: str = "parquet",
        schema: StructType | str | None = None,
    ) -> DataFrame:
        folder = self.latest(name)
        if folder is None:
            raise FileNotFoundError(f"{self.root} holds no complete '{name}'.")
        return self.spark.read.load(
            folder, file_format, schema, **READ_OPTIONS.get(file_format, {})
        )

    def write_document(self, name: str, content: dict) -> None:
        """Write a single small JSON file as a new version of ``name``."""
        with self.new_version(name) as folder:
            create_file(
                self.spark,
                f"{folder}/{name}.json",
                json.dumps(content, indent=2).encode(),
            )

    def upsert(
        self, name: str, updates_df: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert rows by ``keys`` and return the upserted rows as read back from storage.

        Only the delta is written. Once enough deltas accumulate, they are compacted into a full snapshot.
        """
        folder = self._write_rows(name, updates_df, CHANGES)
        if len(self._live_versions(name)) > MAX_CHANGE_FOLDERS:
            self._write_rows(
                name, self.read_upserted(name, keys, updates_df.schema), COMPLETE
            )
        return self.spark.read.schema(updates_df.schema).parquet(_escape_glob(folder))

    def read_upserted(
        self, name: str, keys: Sequence[str], schema: StructType | str
    ) -> DataFrame:
        """Return the latest row for each key, or an empty DataFrame if the table was never written."""
        folders = self._live_versions(name)
        if not folders:
            return self.spark.createDataFrame([], schema).limit(0)
        rows = self.spark.read.parquet(*map(_escape_glob, folders))
        if len(folders) > 1:
            newest_first = Window.partitionBy(*keys).orderBy(F.desc("_version"))
            rows = rows.withColumn("_age", F.row_number().over(newest_first)).filter(
                "_age = 1"
            )
        return rows.drop("_version", "_age")

    def _write_rows(self, name: str, rows: DataFrame, marker: str) -> str:
        with self.new_version(name, marker) as folder:
            rows.withColumn("_version", F.lit(_parse_version(folder))).write.parquet(
                folder
            )
        return folder

    def _live_versions(self, name: str) -> list[str]:
        """Return the folders of the latest full snapshot and the deltas committed after it, newest first."""
        delta_folders = []
        for folder in reversed(self._versions(name)):
            if self._marked(folder, COMPLETE):
                return [*delta_folders, folder]
            if self._marked(folder, CHANGES):
                delta_folders.append(folder)
        return delta_folders

    def _versions(self, name: str) -> list[str]:
        fs, pattern = resolve_hadoop_path(
            self.spark, _escape_glob(f"{self.root}/{name}") + "/v[0-9]*"
        )
        return sorted(
            (status.getPath().toString() for status in fs.globStatus(pattern) or []),
            key=_parse_version,
        )

    def _marked(self, folder: str, marker: str) -> bool:
        fs, marker_path = resolve_hadoop_path(self.spark, f"{folder}/{marker}")
        return fs.exists(marker_path)


def _escape_glob(folder: str) -> str:
    """Escape glob metacharacters, since Spark readers treat paths as globs while writers take them literally."""
    return re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", folder)


def _parse_version(folder: str) -> int:
    return int(folder.rsplit("/v", 1)[1])
