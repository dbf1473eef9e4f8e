"""List, filter and number landed files without opening them."""

import re
from dataclasses import dataclass, field
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from grainsight.functions.names import text_literal
from grainsight.operators.joins import lookup
from grainsight.sources import filesystem
from grainsight.sources.tables import FILE_NO


@dataclass(frozen=True)
class FileListing:
    """Selected files under ``root``, numbered from ``first_no``. ``folders`` holds the partition filters applied.

    It keeps no more data on the driver than Spark's own file index for the directory does.
    """

    root: str
    uris: list[str]
    first_no: int = 1
    folders: dict[str, str] = field(default_factory=dict)

    def __str__(self) -> str:
        return self.root

    def has_folders(self, spark: SparkSession, partition_col: str) -> bool:
        """Return whether ``root`` contains ``<partition_col>=<value>`` partition directories."""
        return any(
            child.startswith(f"{partition_col}=")
            for child in filesystem.list_child_names(spark, self.root)
        )

    def numbers(self, spark: SparkSession) -> DataFrame:
        """Return a lookup table from ``_uri`` to file number."""
        file_numbers = range(self.first_no, self.first_no + len(self.uris))
        arrow_table = pa.table(
            {
                "_uri": pa.array(self.uris, pa.string()),
                FILE_NO: pa.array(file_numbers, pa.int64()),
            }
        )
        return spark.createDataFrame(arrow_table)

    def numbered(self, df: DataFrame) -> DataFrame:
        """Replace the ``_uri`` column of ``df`` with the corresponding file number."""
        return lookup(df, self.numbers(df.sparkSession), ["_uri"]).drop("_uri")


# A file path, a directory path (read recursively), or an existing listing.
FileSource = FileListing | str


def list_files(
    spark: SparkSession,
    files: FileSource,
    name_glob: str = "*",
    **partition_filters: object,
) -> FileListing:
    """List files in path order, skipping ``name=value`` partitions that don't match ``partition_filters``."""
    if isinstance(files, FileListing):
        return files
    files_df = spark.read.load(
        str(files), "binaryFile", pathGlobFilter=name_glob, recursiveFileLookup=True
    )
    filters = {
        name: str(value)
        for name, value in partition_filters.items()
        if value is not None
    }

    def matches_filters(uri: str) -> bool:
        # Decode twice: Spark escapes partition values in directory names, and the URI escapes them again.
        segments = (
            unquote(unquote(segment)).partition("=") for segment in uri.split("/")[:-1]
        )
        return all(
            filters.get(name, value) == value
            for name, separator, value in segments
            if separator
        )

    # Strip the empty URI authority that inputFiles() includes, to match _metadata.file_path.
    uris = (re.sub(r"^(\w+):///", r"\1:/", uri) for uri in files_df.inputFiles())
    return FileListing(
        str(files), sorted(filter(matches_filters, uris), key=unquote), folders=filters
    )


def filter_to_files(df: DataFrame, uris: list[str]) -> DataFrame:
    """Prune a file scan to ``uris`` so that other files aren't opened, and add ``_uri`` and ``modified_at``."""
    uri_literals = ", ".join(map(text_literal, uris)) or "NULL"
    return df.filter(f"_metadata.file_path IN ({uri_literals})").selectExpr(
        "*",
        "CAST(_metadata.file_modification_time AS timestamp_ntz) AS modified_at",
        "_metadata.file_path AS _uri",
    )
