"""Synthetic labelled tokens for training the secret scanner when no labelled data is available."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat,
    greatest,
    initcap,
    left,
    lit,
    lower,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sha2,
    size,
    split,
    substr,
    transform,
    translate,
    unhex,
    upper,
    when,
    xxhash64,
)

from insightmill.functions.numbers import seeded_hash, seeded_uniform
from insightmill.llm.expressions import bind

SAMPLE_ROWS = 4000

# Words commonly found in code identifiers, config keys and URLs.
PROGRAMMING_WORDS = """
    abstract access account action adapter add address api application archive array async attribute auth backup base
    batch block body buffer build button cache callback change channel check class click client close code column
    command config connection content context controller copy count create current data database debug default delete
    display document download element enable error event exception execute export factory field file filter find
    format function get global group handler header helper html http image import index initialize input instance
    interface item java job json key layout length library list load local lock log manager map max message method
    model module name network next node number object offset option output package page parse path policy pool process
    project property provider proxy public query queue read remove request resource response result review row schema
    search security server service session set settings size source start state static status storage stream string
    system table target task template test thread timeout type update url user util validate value version view widget
    window worker write xml zone
""".split()


def _random_index(seed: int, upper_bound: int, *keys: Column | str) -> Column:
    return pmod(seeded_hash(seed, "id", *keys), lit(upper_bound)).cast("int")


def _random_choice(seed: int, *options: Column) -> Column:
    return array(*options)[_random_index(seed, len(options))]


def _format_identifier(words: Column) -> Column:
    """Join words using a randomly chosen naming convention, occasionally adding a numeric suffix."""
    pascal_case = array_join(transform(words, lambda word: initcap(word)), "")
    styles = [
        array_join(words, separator) for separator in ("", "_", "-", "/", "__", "--")
    ]
    camel_case = concat(lower(left(pascal_case, lit(1))), substr(pascal_case, lit(2)))
    styles += [upper(styles[1]), pascal_case, camel_case]
    suffix = concat(
        _random_choice(1, *map(lit, ("", "_", "-", "/"))),
        left(_random_index(2, 10**9), _random_index(3, 9) + 1),
    )
    return concat(
        _random_choice(4, *styles), when(_random_index(5, 4) == 0, suffix).otherwise("")
    )


def _random_string() -> Column:
    """Generate pseudorandom bytes in an encoding commonly used for secret keys."""
    hex_digest = sha2(col("id").cast("string"), 256)
    base64 = F.base64(unhex(hex_digest))
    alphanumeric = regexp_replace(base64, "[+/=]", "")
    encodings = (
        base64,
        translate(base64, "+/", "-_"),
        alphanumeric,
        upper(alphanumeric),
        lower(alphanumeric),
    )
    return _random_choice(6, left(hex_digest, lit(40)), *encodings)


def generate_labelled_samples(
    docs: DataFrame, sample_rows: int = SAMPLE_ROWS
) -> DataFrame:
    """Generate identifiers and random strings as training rows with ``token`` and ``is_random`` columns.

    Produces about ``sample_rows`` identifiers from corpus words, as many from programming words, and twice as many
    random strings. Each sampled document contributes three words from a random offset, so the model of ordinary tokens
    learns the languages of the corpus.
    """
    sample_fraction = sample_rows / max(docs.count(), 1)
    sampled_df = docs.filter(seeded_uniform(0, "doc_id") < sample_fraction).select(
        xxhash64("doc_id", "text").alias("id"), "text"
    )
    corpus_phrase = bind(
        regexp_extract_all(lower("text"), lit(r"\b[a-z]{2,24}\b"), 0),
        lambda words: F.slice(
            words, _random_index(7, 10**9) % greatest(size(words) - 2, lit(1)) + 1, 3
        ),
    )
    vocabulary = split(lit(" ".join(PROGRAMMING_WORDS)), " ")
    synthetic_phrase = array(
        *(
            vocabulary[_random_index(8, len(PROGRAMMING_WORDS), lit(i))]
            for i in range(3)
        )
    )
    ids_df = docs.sparkSession.range(2 * sample_rows)
    synthetic_df = ids_df.filter(col("id") < sample_rows).select("id", synthetic_phrase)
    phrases_df = sampled_df.select("id", corpus_phrase.alias("words")).union(
        synthetic_df
    )
    identifiers_df = phrases_df.select(
        _format_identifier(col("words")).alias("token"), lit(False).alias("is_random")
    )
    return identifiers_df.union(ids_df.select(_random_string(), lit(True)))
