"""Readers and writers for social network members and community files.

Raw format: ``member_traits.csv`` with a header. All columns other than ``member_id`` and ``district_id`` are traits.
If there is no ``member_id`` column, the 0-based row index is used as the id.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    expr,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    when,
)

from insightmill.functions.strings import has_word
from insightmill.operators.joins import join_aggregate
from insightmill.operators.ordering import with_row_number, with_running_totals
from insightmill.sources.lines import add_file_row_number, read_numbered_lines, read_csv
from insightmill.sources.tables import read_parquet_or_raw
from insightmill.storage.files import literal
from insightmill.storage.scratch import materialize

MEMBERS_SCHEMA = "member_id bigint, district_id bigint, traits array<double>"


def read_members(spark: SparkSession, data: str) -> DataFrame:
    """Read members with their district and traits."""

    def read_raw() -> DataFrame:
        path = f"{data}/member_traits.csv"
        header = spark.read.csv(literal(path), header=True).columns
        columns = [
            name if name in ("member_id", "district_id") else f"trait_{i}"
            for i, name in enumerate(header)
        ]
        trait_cols = [name for name in columns if name.startswith("trait_")]
        schema = ", ".join(
            f"{name} {'double' if name in trait_cols else 'bigint'}" for name in columns
        )
        members = read_csv(spark, path, schema, header=True)
        if "member_id" not in columns:
            members = add_file_row_number(members).withColumn(
                "member_id", col("line_no") - 1
            )
        if "district_id" not in columns:
            members = members.withColumn("district_id", lit(None))
        return members.filter(col("member_id").isNotNull()).withColumn(
            "traits", array(*trait_cols)
        )

    return read_parquet_or_raw(
        spark, data, "member_traits", MEMBERS_SCHEMA, read_raw, "member_id"
    )


def write_communities(
    membership: DataFrame, path: str, ids_per_line: int | None = None
) -> None:
    """Write ``member_id`` and ``community`` as one line of ascending, comma-separated ids per community.

    Lines are sorted by their first id across all files. Set ``ids_per_line`` to wrap large communities onto
    continuation lines, each starting with a comma.
    """
    first_ids = membership.groupBy("community").agg(
        F.min("member_id").alias("first_id")
    )
    members = join_aggregate(membership, first_ids, "community").select(
        "member_id", "first_id"
    )
    chunk_index = lit(0)
    if ids_per_line:
        members = with_row_number(members, "place", ["member_id"], ["first_id"])
        chunk_index = expr(f"place div {ids_per_line}")
    ids = array_join(sort_array(collect_list("member_id")).cast("array<string>"), ",")
    lines = (
        members.withColumn("part", chunk_index)
        .groupBy("first_id", "part")
        .agg(ids.alias("ids"))
    )
    text = when(col("part") > 0, concat(lit(","), "ids")).otherwise(col("ids"))
    lines.orderBy("first_id", "part").select(text).write.text(path)


def read_communities(spark: SparkSession, path: str) -> DataFrame:
    """Read community files as ``member_id``, ``community_no``, ``place`` and ``community_size``.

    ``community_no`` and ``place`` are 1-based. Raises ValueError on duplicate or non-numeric member ids.
    """
    lines = (
        read_numbered_lines(spark, path)
        .filter(has_word("value"))
        .select(
            "line_no",
            (~col("value").startswith(",")).cast("long").alias("opens"),
            regexp_extract_all("value", lit(r"[^,\s]+"), 0)
            .try_cast("array<bigint>")
            .alias("ids"),
        )
    )
    lines = with_running_totals(
        lines.withColumn("n", size("ids")),
        {"community_no": "opens", "end": "n"},
        ["line_no"],
    )
    lines = lines.withColumn("start", col("end") - col("n"))
    sizes = lines.groupBy("community_no").agg(
        F.min("start").alias("first"), F.sum("n").alias("community_size")
    )
    members = join_aggregate(lines, sizes, "community_no").select(
        "*", posexplode("ids").alias("offset", "member_id")
    )
    position = col("start") - col("first") + col("offset") + 1
    members = materialize(
        members.select(
            "member_id", "community_no", position.alias("place"), "community_size"
        )
    )
    invalid_row = (
        members.groupBy("member_id")
        .count()
        .filter("count > 1 OR member_id IS NULL")
        .first()
    )
    if invalid_row:
        reason = (
            "an id that is not a number"
            if invalid_row.member_id is None
            else f"member {invalid_row.member_id} twice"
        )
        raise ValueError(f"the community files in {path} list {reason}")
    return members
