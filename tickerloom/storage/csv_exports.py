"""CSV exports at stable paths for external consumers.

An export is a directory of `part-00000.csv`, `part-00001.csv` and so on, each with a header row.
New exports are written to a staging directory, then replace the existing files of the same name.
"""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickerloom.storage.filesystem import FileSystem

# Use standard quoting and preserve whitespace so strings round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_PART_FILE_PATTERN = re.compile(r"part-\d{5,}\.csv")


def stage_export(df: DataFrame, staging_dir: str) -> str:
    """Write `df` as CSV under an empty staging directory and return the output path."""
    df.write.csv(f"{staging_dir}/rows", **_CSV_OPTIONS)
    return f"{staging_dir}/rows"


def commit_export(
    filesystem: FileSystem, staged_path: str, folder: str, columns: list[str]
) -> None:
    """Move the staged part files into `folder`, leaving unrelated files untouched.

    Extra part files from the previous export are overwritten with just the header.
    """
    parts = sorted(
        name for name in filesystem.names_in(staged_path) if name.startswith("part-")
    )
    target_names = [f"part-{index:05d}.csv" for index in range(len(parts))]
    for part, name in zip(parts, target_names):
        filesystem.replace(f"{staged_path}/{part}", f"{folder}/{name}")
    for name in set(
        filter(_PART_FILE_PATTERN.fullmatch, filesystem.names_in(folder))
    ) - set(target_names):
        filesystem.write_text(
            f"{folder}/{name}", ",".join(columns) + "\n", overwrite=True
        )


def read_export(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read a CSV export with an explicit schema, failing on malformed records."""
    # Only string columns can contain line breaks; otherwise skip multiLine to keep files splittable.
    has_string_columns = any(field.dataType.typeName() == "string" for field in schema)
    return spark.read.csv(
        folder, schema, multiLine=has_string_columns, mode="FAILFAST", **_CSV_OPTIONS
    )
