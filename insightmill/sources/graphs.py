"""Readers and writers for edge lists and adjacency lists.

Raw format in a data folder: ``friend_edges.csv`` (format ``commas``) or ``friend_edges.txt`` (format ``spaces``), and
``contact_edges.csv`` with two names per line and no header.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    col,
    explode,
    get,
    size,
    translate,
    when,
)

from insightmill.functions.strings import has_word, words
from insightmill.sources.lines import (
    attach_file_headers,
    read_numbered_lines,
    read_csv,
    read_lines,
    cast_fields,
)
from insightmill.sources.tables import read_parquet_or_raw
from insightmill.storage import files

EDGES_SCHEMA = "src bigint, dst bigint"
CONTACTS_SCHEMA = "src_name string, dst_name string"
EDGE_FORMATS = ("commas", "spaces", "spaces-header", "matrix", "adjacency")


def _drop_blank_and_comment_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(has_word("value") & ~col("value").startswith("#"))


def read_adjacency_lines(
    spark: SparkSession, path: str, id_type: str = "bigint"
) -> DataFrame:
    """Parse ``vertex neighbour ...`` lines into ``id`` and ``neighbours``. A vertex may have multiple lines."""
    ids = _drop_blank_and_comment_lines(read_lines(spark, path)).select(
        words("value").try_cast(f"array<{id_type}>").alias("ids")
    )
    return ids.select(
        get("ids", 0).alias("id"), F.slice("ids", 2, size("ids")).alias("neighbours")
    )


def read_edge_file(
    spark: SparkSession, path: str, edge_format: str, id_type: str = "bigint"
) -> DataFrame:
    """Read edges as listed into ``src`` and ``dst`` columns of type ``id_type`` (bigint or string).

    ``commas`` and ``spaces`` have one pair per line, ``spaces-header`` adds a header line, ``matrix`` has the
    ``row column value`` entries of a sparse matrix, and ``adjacency`` has a vertex followed by its neighbours. Blank
    lines and lines starting with ``#`` are skipped. Endpoints that are missing or cannot be cast are null.
    """
    if edge_format not in EDGE_FORMATS:
        raise ValueError(
            f"unknown edge format {edge_format!r}; choose from {', '.join(EDGE_FORMATS)}"
        )
    if edge_format == "adjacency":
        # Represent a vertex without neighbours as a self-loop so that it appears in the edge list.
        dst_ids = when(size("neighbours") > 0, col("neighbours")).otherwise(array("id"))
        return read_adjacency_lines(spark, path, id_type).select(
            col("id").alias("src"), explode(dst_ids).alias("dst")
        )
    schema = f"src {id_type}, dst {id_type}"
    if edge_format == "commas":
        return read_csv(
            spark,
            path,
            schema,
            comment="#",
            ignoreLeadingWhiteSpace=True,
            ignoreTrailingWhiteSpace=True,
        )
    lines = (
        attach_file_headers(read_numbered_lines(spark, path))
        if edge_format == "spaces-header"
        else read_lines(spark, path)
    )
    if edge_format == "matrix":
        entries = _drop_blank_and_comment_lines(lines).select(
            cast_fields(words(translate("value", ",", " ")), f"{schema}, entry double")
        )
        return entries.filter(~col("entry").eqNullSafe(0)).drop("entry")
    return _drop_blank_and_comment_lines(lines).select(
        cast_fields(words("value"), schema)
    )


def read_edges(
    spark: SparkSession,
    data: str,
    edge_format: str | None = None,
    id_type: str = "bigint",
) -> DataFrame:
    """Read a data folder's friendship edges or, if ``edge_format`` is set, the edge file or folder at ``data``."""
    if edge_format:
        return read_edge_file(spark, data, edge_format, id_type)

    def read_raw() -> DataFrame:
        if files.exists(spark, f"{data}/friend_edges.csv"):
            return read_edge_file(spark, f"{data}/friend_edges.csv", "commas")
        return read_edge_file(spark, f"{data}/friend_edges.txt", "spaces")

    return read_parquet_or_raw(spark, data, "friend_edges", EDGES_SCHEMA, read_raw)


def read_contacts(spark: SparkSession, data: str, path: str | None = None) -> DataFrame:
    """Read contacts as ``src`` and ``dst`` from a data folder or the CSV file at ``path``. Empty names become null.

    Case and whitespace are preserved. Names containing commas or quotes must be quoted.
    """
    if path:
        contacts = read_csv(spark, path, CONTACTS_SCHEMA)
    else:
        read_raw = partial(
            read_csv, spark, f"{data}/contact_edges.csv", CONTACTS_SCHEMA
        )
        contacts = read_parquet_or_raw(
            spark, data, "contact_edges", CONTACTS_SCHEMA, read_raw
        )
    return contacts.selectExpr(
        "nullif(src_name, '') AS src", "nullif(dst_name, '') AS dst"
    )


def write_adjacency_lines(adjacency: DataFrame, path: str) -> None:
    """Write rows of ``id`` and ``neighbours`` as space-separated text."""
    ids = array_prepend("neighbours", col("id")).cast("array<string>")
    adjacency.select(array_join(ids, " ")).write.text(path)
