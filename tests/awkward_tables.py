"""Small input tables consisting mostly of edge cases. All names, texts and corrupt values are synthetic."""

import itertools
import math
import random
from datetime import UTC, datetime, timedelta
from decimal import Decimal

LOWEST, HIGHEST = -(2**63), 2**63 - 1
BASE_TIMESTAMP = datetime(2025, 3, 3, 12, tzinfo=UTC)


def _number_and_shuffle(rows, draw):
    """Prefix the rows with increasing, non-contiguous sequence numbers and return them shuffled."""
    numbered_rows = [(3 * position - 20, *row) for position, row in enumerate(rows)]
    draw.shuffle(numbered_rows)
    return numbered_rows


def _generate_random_rows(draw, num_rows, *column_choices):
    return [
        tuple(draw.choice(choices) for choices in column_choices)
        for _ in range(num_rows)
    ]


def _to_decimals(*amounts):
    return [None if amount is None else Decimal(amount) for amount in amounts]


def _generate_ad_tables(draw):
    keywords = ["tea", "tea", "Tea", "tea ", "green tea", "mug", "", None]
    bids = _generate_random_rows(
        draw,
        90,
        [1, 1, 2, HIGHEST],
        [LOWEST, -1, 5, 6, 7, HIGHEST],
        keywords,
        _to_decimals("0.10", "0.10", "0.20", "0.30", "0.70", "0", "-0.50", None),
        _to_decimals(
            "0", "0.30", "1.00", "1.00", "2.50", "-1.00", None, None, None, None
        ),
    )
    bids += [
        (1, 8, "kettle", *_to_decimals("0.40", "0.80")),
        (4, 5, "tea", *_to_decimals("0.10", None)),
    ]
    query_texts = [
        *keywords,
        "kettle",
        "\ttea ",
        "　mug\n",
        "green  tea",
        "unknown",
        " ",
    ]
    return {
        "ad_bids": _number_and_shuffle(bids, draw),
        "ad_queries": _number_and_shuffle(
            _generate_random_rows(draw, 260, [1, 1, 2, 3, 4], query_texts), draw
        ),
    }


def _generate_quiz_tables(draw):
    marks = [
        "0",
        "0.00",
        "-0",
        "1",
        "2.00",
        "2",
        " 2.0 ",
        "0.10",
        "9.5",
        "-1",
        "-",
        " - ",
        "",
        None,
        "1,5",
        "n/a",
        "1\n",
        "1e0",
    ]
    durations = [
        "7 mins 12 secs",
        "12 mins 48 secs",
        "12 mins 47 secs",
        "1 min 5 secs",
        "75 mins",
        "1 hour 5 mins",
        "9 secs",
    ]
    durations += ["5 secs 3 mins", "3 mins\n", "-", None]
    headers = [
        "Q. 1 /2.00",
        "Q.1/2.00",
        "Q. 2 /1",
        "Q. 3",
        "Q. 4 /x",
        "Unnamed: 9",
        "time",
        "Bonus/a/2",
        "",
        None,
    ]
    file_names = [
        "a Tuples.csv",
        "a Tuples.csv",
        "b Tuples.csv",
        "Taxonomy [1].csv",
        "Taxonomy [1].csv",
        "Ünï tuples.csv",
    ]

    def generate_cells():
        cells = [
            {"header": draw.choice(headers), "mark": draw.choice(marks)}
            for _ in range(draw.randrange(5))
        ]
        return draw.choice([cells, cells, cells, [*cells, None], None])

    def build_row(file_name, student_id, duration, grade, cells):
        return (
            file_name,
            student_id,
            "Finished",
            None,
            "-",
            duration,
            draw.choice(["Grade/8.00"] * 3 + [None]),
            grade,
            cells,
        )

    rows = [
        build_row(*fields, generate_cells())
        for fields in _generate_random_rows(
            draw, 90, file_names, [1, 2, 3, 4, 2**62, None], durations, marks
        )
    ]
    rows += draw.sample(rows, 15)
    grades_by_file = {
        "one.csv": ["2.675"],
        "equal.csv": ["0.1", "0.1", "0.10", "-"],
        "ties.csv": ["1.00", "1.00", "1.00", "1.05"],
        "edges.csv": ["0.1", "0.3", "0.5", "0.7", "0.9", "1.1", "-"],
        "fences.csv": ["-9", "0.1", "0.4", "0.4", "0.5", "0.6", "0.6", "0.9", "99"],
        "~$lock.csv": [None],
    }
    rows += [
        build_row(file_name, None, None, grade, None)
        for file_name, grades in grades_by_file.items()
        for grade in grades
    ]
    return {"quiz_rows": _number_and_shuffle(rows, draw)}


def _generate_network_tables(draw):
    vertex_ids = [LOWEST, HIGHEST, *range(-5, 25)]
    edges = _generate_random_rows(draw, 45, vertex_ids, vertex_ids) + list(
        itertools.pairwise(range(24, 46))
    )
    edges += [(50, leaf) for leaf in range(51, 58)] + [
        (60, 61),
        (61, 62),
        (62, 60),
        (63, 64),
        (70, 70),
    ]
    edges += [
        (None, 1),
        (71, None),
        (None, None),
        *edges[:5],
        *((dst, src) for src, dst in edges[5:10]),
    ]

    def generate_traits():
        active_indices = draw.sample(range(12), 3)
        return [float(index in active_indices) for index in range(48)]

    shared_traits = generate_traits()
    edge_case_traits = [
        None,
        [],
        shared_traits[:47],
        [*shared_traits, 1.0],
        [0.0] * 48,
        [None, *shared_traits[1:]],
        [math.nan, *shared_traits[1:]],
        [math.inf] * 48,
    ]
    edge_case_traits += [
        shared_traits,
        shared_traits,
        shared_traits,
        [3 * flag for flag in shared_traits],
    ]
    member_ids = [*vertex_ids[:-3], *range(24, 58), 70, 80, 81]
    members = [
        (
            member_id,
            draw.choice([-7, 1, 1, 2, 3, None]),
            draw.choice([generate_traits(), draw.choice(edge_case_traits)]),
        )
        for member_id in member_ids
    ]
    members += [
        (60, 8, shared_traits),
        (61, 8, [-flag for flag in shared_traits]),
        (62, 9, None),
    ]
    return {"friend_edges": edges, "member_traits": members}


def _generate_price_tables(draw):
    def generate_random_walk(span):
        return list(
            itertools.accumulate(
                (draw.gauss(0, 0.1) for _ in range(span - 1)), initial=400.0
            )
        )

    windows = {
        key: (generate_random_walk(key[2]), draw.gauss(0, 1))
        for key in itertools.product(
            range(-2, 10), ["train1", "train2", "test"], [90, 180, 360]
        )
    }
    for dataset in ("train1", "train2", "test"):
        valid_prices, _ = windows[8, "train1", 90]
        windows[0, dataset, 90] = (draw.choice([None, [], valid_prices[1:]]), 1.0)
        windows[1, dataset, 90] = (
            [draw.choice([None, math.nan, -math.inf]), *valid_prices[1:]],
            None,
        )
        windows[2, dataset, 180] = ([7.0] * 180, 0.5)
        windows[3, dataset, 360] = (
            generate_random_walk(360),
            draw.choice([None, math.nan, math.inf]),
        )
        windows[4, dataset, 90] = (valid_prices, -0.25)
        windows[5, dataset, 45] = (generate_random_walk(45), 0.1)
        del windows[6, dataset, 180]
    return {"price_windows": [(*key, *value) for key, value in windows.items()]}


def _generate_music_tables(draw):
    user_ids = [LOWEST, HIGHEST, *range(-3, 9), None]
    artist_ids = [LOWEST, HIGHEST, *range(1, 16), 1, 1, 1, None]
    plays = _generate_random_rows(
        draw, 260, user_ids, artist_ids, [1, 2, 5, 40, 300, 2**31 - 1, 0, -1, None]
    )
    lines = [
        (artist_id, draw.choice([f"Band {artist_id}", ' "Bånd" ', ""]), None)
        for artist_id in artist_ids[:12] + artist_ids[:4]
    ]
    aliases = [
        (2, 3),
        (3, 4),
        (5, 6),
        (6, 5),
        (7, 7),
        (8, 999),
        (9, 1),
        (9, 10),
        (None, 1),
        (9, None),
    ]
    lines += [(alias_id, None, target_id) for alias_id, target_id in aliases]
    return {
        "artist_plays": plays + plays[:20],
        "artist_lines": _number_and_shuffle(lines, draw),
    }


def _generate_movie_tables(draw):
    movie_ids = [-4, 1, 10, 11, 12, HIGHEST]
    entries = [
        "ann\tAnn A",
        " bo\tBo B\t2",
        "Bo",
        "çé x",
        "𝒳",
        "Ａ",
        'q"uote',
        "",
        " \t",
        None,
    ]
    lines = [
        ("movies", movie_id, f"Title{movie_id} (1999)") for movie_id in movie_ids[:5]
    ] + [("movies", 1, "Second title")]
    lines += _generate_random_rows(
        draw,
        50,
        ["directors", "actors", "actors", "genres"],
        [*movie_ids[1:], None],
        entries,
    )
    lines += [
        ("movies", HIGHEST, " "),
        ("movies", None, "Lost"),
        ("actors", 77, "nobody"),
    ]
    rating_values = [
        0.5,
        1.0,
        1.5,
        2.5,
        3.0,
        3.5,
        4.5,
        5.0,
        5.49,
        5.5,
        0.0,
        9.0,
        1e300,
        math.nan,
        None,
    ]
    timestamps = [BASE_TIMESTAMP, BASE_TIMESTAMP - timedelta(days=9), None]
    ratings = _generate_random_rows(
        draw,
        150,
        ["train", "train", "test"],
        [LOWEST, 1, 2, 3, 4, None],
        [*movie_ids, None],
        rating_values,
        timestamps,
    )
    return {
        "movie_lines": _number_and_shuffle(lines, draw),
        "movie_ratings": _number_and_shuffle(
            [*ratings, ("test", 99, 1, 4.0, BASE_TIMESTAMP)], draw
        ),
    }


def _generate_text_tables(draw):
    common_words = [
        "the",
        "The",
        "and",
        "film",
        "ok",
        "🙂🙂",
        "🙂🙂🙂",
        "ÄÖÜ",
        "ДОМ",
        "both",
        "good!",
        "Good",
        "ＡＢＣ",
    ]
    words_by_label = {"pos": ["good", "fine", "fine"], "neg": ["bad", "dull", "dull"]}

    def generate_body(label):
        tokens = draw.choices(
            common_words + words_by_label.get(label, ["good", "dull"]) * 2,
            k=draw.randrange(1, 9),
        )
        text = "".join(
            token + draw.choice([" "] * 6 + ["  ", "\t", "\n", " ", "　"])
            for token in tokens
        )
        return draw.choice([text] * 8 + [None, "", "a b"])

    timestamps = [
        BASE_TIMESTAMP + timedelta(seconds=offset)
        for offset in (0, 9.999999, 10, 35, -7200)
    ]
    timestamps += [datetime(1969, 12, 31, 23, 59, 55, tzinfo=UTC), None]
    post_metadata = _generate_random_rows(
        draw,
        160,
        timestamps,
        ["train", "train", "test", "other", None],
        ["pos", "pos", "neg", "neg", "Pos", None],
    )
    word_lists = {
        "positive": ["good", " fine\t", "both", "", None],
        "negative": ["bad", "dull", "both", "Bad", " "],
    }
    word_lists["stop"] = ["the ", "And", "bad", None]
    word_rows = [
        (word, list_name, None)
        for list_name, words in word_lists.items()
        for word in words
    ]
    vectors = {
        word: [draw.gauss(0, 1) for _ in range(50)]
        for word in ["good", "fine", "bad", "dull", "the", "Film"]
    }
    vectors |= {
        "and": [None, math.nan, math.inf, *[0.5] * 47],
        "both": [1.0] * 49,
        "дом": None,
        None: [1.0] * 50,
    }
    word_rows += [(word, "vectors", vector) for word, vector in vectors.items()]
    return {
        "posts": _number_and_shuffle(
            [(*metadata, generate_body(metadata[2])) for metadata in post_metadata],
            draw,
        ),
        "word_lists": word_rows + word_rows[::3],
    }


def generate_edge_case_tables(seed=1):
    """Return all twelve input tables as lists of tuples, keyed by table name."""
    rng = random.Random(seed)
    table_generators = (
        _generate_ad_tables,
        _generate_quiz_tables,
        _generate_network_tables,
        _generate_price_tables,
        _generate_music_tables,
        _generate_movie_tables,
        _generate_text_tables,
    )
    return {
        name: rows
        for generate_tables in table_generators
        for name, rows in generate_tables(rng).items()
    }
