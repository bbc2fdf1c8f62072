"""Mix sources to target weights using pivotal dependent rounding (Deville and Tillé, 1998).

All documents in a source have the same fractional expected number of copies. Rounding them independently would miss
the source's target by about the square root of its size. Instead, pairs of undecided documents randomly exchange
probability mass until one is decided, preserving each one's expectation and their combined word count. This leaves one
undecided document per leaf of a reduction tree, and the process repeats at each higher level.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    struct,
    when,
)

from insightmill.functions.numbers import seeded_hash, seeded_uniform
from insightmill.llm.rows import (
    WORD_PATTERN,
    document_key,
    join_results,
    temp_column_name,
    sanitize_text,
)
from insightmill.operators.ordering import with_row_number
from insightmill.session import compute_task_count
from insightmill.storage.scratch import materialize, materialize_with_metrics

FAN_IN = 1024

_DOCUMENTS_PER_TASK = 1_000_000


def _source_key() -> Column:
    """Return a null-safe join key for ``source``."""
    return struct("source")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Materialize one row per ``document`` and ``source`` with its ``size`` in words and its rows' total ``words``."""
    size = regexp_count(sanitize_text(), lit(WORD_PATTERN)).cast("long")
    row_sizes = docs.select(
        document_key().alias("document"), "source", size.alias("size")
    )
    return materialize(
        row_sizes.groupBy("document", "source", "size").agg(
            F.sum("size").alias("words")
        )
    )


def assign_cyclic_weights(sources: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    ranked = with_row_number(
        sources.select("source").distinct(), "rank", [asc_nulls_last("source")]
    )
    weight = get(array(*map(lit, cycle)), (col("rank") % len(cycle)).cast("int"))
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Compute the ``source_size`` in words, number of ``documents`` and ``target`` in words per source (``key``).

    A budget of ``share`` of all words is allocated by weight. Each target is capped at ``max_copies`` times the
    source's size, and the excess is redistributed to the other sources by weight until none exceeds its cap.
    """
    totals = sizes.groupBy(_source_key().alias("key")).agg(
        F.sum("words").alias("source_size"), F.count("*").alias("documents")
    )
    source_weights = weights.groupBy(_source_key().alias("key")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources, metrics = materialize_with_metrics(
        totals.join(source_weights, "key", "left").fillna(0.0, ["weight"]),
        words=F.sum("source_size"),
    )
    budget = share * (metrics["words"] or 0)
    cap = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        is_capped = cap <= col("weight") * words_per_weight
        sums = F.sum(when(is_capped, cap)), F.sum(when(~is_capped, col("weight")))
        capped_words, uncapped_weight = sources.agg(*sums).first()
        next_words_per_weight = (
            (budget - (capped_words or 0)) / uncapped_weight if uncapped_weight else 0
        )
        if next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target", least(cap, col("weight") * words_per_weight)
            ).drop("weight")
        words_per_weight = next_words_per_weight


def pivotal_sampling_step(left: dict, right: dict, draw: float) -> tuple[dict, dict]:
    """Redistribute the extra-copy probability (``chance``) between two documents and return the decided one first.

    Each of the two outcomes shifts as many expected ``words`` as possible to one document. The outcome is sampled with
    probabilities that preserve both documents' expectations.
    """
    mass = left["chance"] * left["words"] + right["chance"] * right["words"]
    lower = max(0.0, mass - right["words"])
    upper = min(left["words"], mass)
    winner, loser = (
        (left, right)
        if draw * (upper - lower) < left["chance"] * left["words"] - lower
        else (right, left)
    )
    if mass >= winner["words"]:
        return winner | {"chance": 1.0}, loser | {
            "chance": min((mass - winner["words"]) / loser["words"], 1.0)
        }
    return loser | {"chance": 0.0}, winner | {"chance": mass / winner["words"]}


def _sample_tree_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run sequential pivotal sampling within each tree node.

    A node's rows must be contiguous. At most one undecided row is buffered at a time.
    """
    pending = None
    for batch in batches:
        output_rows = []
        for row in batch.to_pylist():
            if not 0 < row["chance"] < 1:
                output_rows.append(row)
            elif pending and (pending["key"], pending["node"]) == (
                row["key"],
                row["node"],
            ):
                decided, pending = pivotal_sampling_step(pending, row, row["draw"])
                output_rows.append(decided)
            else:
                output_rows += [pending] if pending else []
                pending = row
        yield pa.RecordBatch.from_pylist(output_rows, batch.schema)
    if pending:
        yield pa.RecordBatch.from_pylist([pending], batch.schema)


def plan_mixture(
    sizes: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Compute the number of ``copies`` to sample for each row of ``sizes``, the output of ``compute_document_sizes``.

    The result also includes ``source_size`` and ``target`` (see ``compute_source_targets``). ``weights`` maps each
    ``source`` to a ``weight``; unlisted sources are excluded from the mixture, and null counts as its own source.
    Documents with no words get no copies. The last undecided document of each source is rounded to the nearest integer,
    so a source misses its target by at most half a document. The plan is deterministic for a given input and seed,
    regardless of partitioning.
    """
    targets = compute_source_targets(sizes, weights, share, max_copies)
    expected_copies = when(
        col("words") > 0, col("target") / col("source_size")
    ).otherwise(0.0)
    undecided = (
        sizes.withColumn("key", _source_key())
        .join(targets, "key")
        .select(
            *("document", "key", "size", "words", "source_size", "target"),
            floor(expected_copies).alias("sure"),
            (expected_copies - floor(expected_copies)).alias("chance"),
            pmod(seeded_hash(seed, "document"), "documents").alias("node"),
        )
    )
    num_nodes, num_docs = (
        count or 1
        for count in targets.agg(F.max("documents"), F.sum("documents")).first()
    )
    decided = []
    num_partitions = compute_task_count(
        sizes.sparkSession, num_docs, _DOCUMENTS_PER_TASK
    )
    while num_nodes > 1:
        level = undecided.withColumns(
            {
                "node": expr(f"node div {fan_in}"),
                "draw": seeded_uniform(seed, "document", lit(len(decided))),
            }
        )
        partitioned = level.repartition(num_partitions, "key", "node")
        ordered = partitioned.sortWithinPartitions(
            "key", "node", desc("words"), "document"
        )
        sampled = materialize(
            ordered.mapInArrow(_sample_tree_nodes, level.schema.toNullable()).drop(
                "draw"
            )
        )
        decided.append(sampled.filter("chance IN (0, 1)"))
        undecided = sampled.filter("chance NOT IN (0, 1)")
        num_nodes = -(-num_nodes // fan_in)
    copies = (col("sure") + F.round("chance")).cast("int")
    return reduce(DataFrame.unionByName, decided, undecided).select(
        "document",
        "key.source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def apply_mixture(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` per ``plan``. Rows with the same id, text and source get the same copy count."""
    copies_col = temp_column_name()
    counts = plan.filter("copies > 0").select(
        struct("document", "source").alias("key"), col("copies").alias(copies_col)
    )
    selected = join_results(
        docs, struct(document_key().alias("document"), "source"), counts, "inner"
    )
    return selected.withColumn(copies_col, explode(sequence(lit(1), copies_col))).drop(
        copies_col
    )
