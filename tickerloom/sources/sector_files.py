"""Parse sector lists: CSV files with a header row and company, sector and symbol columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_csv,
    lit,
    make_valid_utf8,
    posexplode,
    regexp_extract_all,
    regexp_replace,
)

from tickerloom.functions.text import ticker_of_symbol
from tickerloom.schemas import SECTOR_RECORD_SCHEMA
from tickerloom.sources.folders import read_folder

# A record spans from the start of a non-empty line to the first line break outside a quoted field.
_FIELD_PATTERN = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?<![^\n])(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"
_BYTE_ORDER_MARK = "^\ufeff"


def read_sector_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the CSV files under a directory, or a single CSV file, as `path` and `content`."""
    return read_folder(spark, folder, ".csv")


def sector_records(files: DataFrame) -> DataFrame:
    """Return one row per data record, with its file position and the ticker parsed from its symbol.

    Listings are deduplicated by position, which Spark's CSV reader does not expose, so files are
    split into records first and each record is parsed with `from_csv`.
    """
    text = make_valid_utf8(col("content").cast("string"))
    records = regexp_extract_all(
        regexp_replace(text, _BYTE_ORDER_MARK, ""), lit(_RECORD_PATTERN), 0
    )
    fields = from_csv("record", SECTOR_RECORD_SCHEMA, {"escape": '"'})
    return (
        files.select("path", posexplode(records).alias("position", "record"))
        .filter(col("position") > 0)
        .select("path", "position", fields.alias("fields"))
        .select("path", "position", "fields.*")
        .withColumn("ticker", ticker_of_symbol(col("symbol")))
    )
