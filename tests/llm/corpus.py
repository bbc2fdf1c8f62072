"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import pyarrow as pa

from insightmill.session import arrow_schema

# Names the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "all bucket chunks copies count digest document first group id key kind line number predicted quality "
    "removed_lines score secrets size weight word words"
).split()

SYLLABLES = {
    "aa": "ka ke ki ko ku ta te ti to tu na ne ni no nu".split(),
    "bb": "sch ung heit ber lich tz ach pf ül ör äh ßen".split(),
    "cc": "при ост ник ова ель жду щий ция ный ест".split(),
}


def words(draw, count, lang="aa"):
    """Generate ``count`` random, mostly distinct words in a synthetic language."""
    return [
        "".join(draw.choices(SYLLABLES[lang], k=draw.randint(2, 5)))
        for _ in range(count)
    ]


def prose(draw, count, lang="aa"):
    """Generate a single line of ``count`` synthetic words."""
    return " ".join(words(draw, count, lang))


def replace_random_words(draw, text, num_replacements):
    """Replace ``num_replacements`` randomly chosen words in ``text`` with synthetic words."""
    tokens = text.split(" ")
    for i in draw.sample(range(len(tokens)), num_replacements):
        tokens[i] = prose(draw, 1, "bb")
    return " ".join(tokens)


def edge_case_rows():
    """Return (id, text) rows with nulls, blanks, duplicate rows and ids, extreme ids, Unicode and a very long text."""
    draw = random.Random(99)
    duplicate_text = prose(draw, 12)
    long_text = "\n".join(prose(draw, 30) for _ in range(700))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "12 345 !?"),
        (9005, duplicate_text),
        (9005, duplicate_text),
        (9006, prose(draw, 9)),
        (9006, prose(draw, 9)),
        (None, prose(draw, 7)),
        (None, None),
        (-(2**63), "One wide \U0001f600 ÉTÉ\x00 text"),
        (2**63 - 1, long_text),
    ]


def make_test_dataframe(spark, rows, schema="doc_id bigint, text string"):
    """Create a three-partition DataFrame with extra columns whose names collide with those the operators use."""
    pa_schema = arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row, strict=True)) for row in rows], pa_schema
    )
    for name in set(CONFLICTING_COLUMNS) - set(pa_schema.names):
        table = table.append_column(name, pa.array(["extra"] * len(rows), pa.string()))
    return spark.createDataFrame(table).repartition(3)


def components(count, edges):
    """Return the connected component of each of the ``count`` vertices, as a list of sets."""
    component_by_vertex = [{vertex} for vertex in range(count)]
    for src, dst in edges:
        if component_by_vertex[src] is not component_by_vertex[dst]:
            component_by_vertex[src] |= component_by_vertex[dst]
            for vertex in component_by_vertex[dst]:
                component_by_vertex[vertex] = component_by_vertex[src]
    return component_by_vertex
