"""Generate labelled strings for training the secret scanner on an unlabelled corpus."""

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertill.llm.corpus import hash_sample, sanitized_text
from tendertill.llm.secret_scan import ACCESS_KEY, HEX_STRING
from tendertill.runtime import materialize

MAX_DOCUMENTS = 1000
STRINGS_PER_ORIGIN = 10_000

# Common alphabets for keys and tokens.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)

# Common words in source code identifiers, config keys and paths.
IDENTIFIER_WORDS = """
    abstract access account action add address application array async attribute backup base block
    body buffer build button by cache callback change check child class client close column command
    config connection content context controller convert copy count create current customer data
    default delete dialog directory display document download dynamic element empty enable error
    event exception execute export factory field file filter find first flag for format from
    function get global graph group handler has header height helper http id image index info
    initialize input instance invalid is item job json key label layout length library limit link
    list load local lock log manager map max message method min model module name network new next
    node null number object of offset on open option order output package page parse path payment
    policy port process project property provider public query queue range read record remove
    request resource response result row save schema search security select send server service
    session set settings show size source start state status stream string switch system table task
    test text thread time to type update url user utils value version view widget window with work
    write zone
""".split()

# Cap the length so that one very long string cannot outweigh all other samples.
_MAX_SAMPLE_LENGTH = 256

_PLAIN_WORD_PATTERN = (
    r"(?<![A-Za-z0-9+/_=-])(?:[A-Z]?[a-z]{3,}|[A-Z]{4,})(?![A-Za-z0-9+/_=-])"
)


def build_labelled_strings(
    docs: DataFrame,
    max_documents: int = MAX_DOCUMENTS,
    max_per_source: int = STRINGS_PER_ORIGIN,
) -> DataFrame:
    """Return ``(string, is_random)`` samples from five sources, up to ``max_per_source`` from each.

    Positives are keys matched by the fixed patterns in a sample of ``max_documents`` documents, and
    random strings over ``KEY_ALPHABETS``. Negatives are words from those documents (to avoid false
    positives on the corpus's own languages), identifiers built from ``IDENTIFIER_WORDS``, and
    formatted strings: timestamps, digit groups and separator lines.
    """
    texts = docs.select("doc_id", sanitized_text().alias("text"))
    sample = materialize(hash_sample(texts, max_documents, "doc_id"))
    text = F.col("text")

    def sample_distinct(strings: Column) -> DataFrame:
        exploded = sample.select(F.explode(strings).alias("id"))
        distinct = exploded.filter(F.length("id") <= _MAX_SAMPLE_LENGTH).distinct()
        return distinct.orderBy(F.xxhash64("id"), "id").limit(max_per_source)

    keys = sample_distinct(F.concat(ACCESS_KEY.values(text), HEX_STRING.values(text)))
    prose = F.regexp_replace(text, ACCESS_KEY.pattern, " ")
    words = sample_distinct(F.regexp_extract_all(prose, F.lit(_PLAIN_WORD_PATTERN), 0))
    seeds = docs.sparkSession.range(max_per_source)
    sources = (
        keys.select("id", F.lit(True)),
        seeds.select(_random_key(), F.lit(True)),
        words.select(
            _random_choice(F.array("id", "id", F.upper("id")), "case"), F.lit(False)
        ),
        seeds.select(_random_identifier(), F.lit(False)),
        seeds.filter(F.col("id") < max_per_source / 8).select(
            _random_formatted_string(), F.lit(False)
        ),
    )
    return reduce(DataFrame.union, sources).toDF("string", "is_random")


def _random_key() -> Column:
    alphabet = _random_choice(F.lit(list(KEY_ALPHABETS)), "alphabet")

    def random_char(position: Column) -> Column:
        return alphabet.substr(1 + _random_int(F.length(alphabet), position), F.lit(1))

    return F.concat_ws("", F.transform(F.sequence(F.lit(1), F.lit(32)), random_char))


def _random_identifier() -> Column:
    """Join two to four random words and an optional number using a common naming convention."""
    vocabulary = F.split(F.lit(" ".join(IDENTIFIER_WORDS)), " ")
    positions = F.sequence(F.lit(0), 1 + _random_int(F.lit(3), "length"))
    suffix = F.when(
        _random_int(F.lit(5), "numbered") == 0,
        _random_int(F.lit(10_000), "number").cast("string"),
    )
    parts = F.array_append(
        F.transform(positions, lambda i: _random_choice(vocabulary, i)), suffix
    )
    phrase = F.concat_ws(" ", parts)
    pascal_case = F.translate(F.initcap(phrase), " ", "")
    styles = F.array(
        pascal_case,
        F.concat(F.left(phrase, F.lit(1)), F.substr(pascal_case, F.lit(2))),
        F.upper(F.translate(phrase, " ", "_")),
        *(F.translate(phrase, " ", separator) for separator in ("_", "-", "/", "")),
    )
    return _random_choice(styles, "style")


def _random_formatted_string() -> Column:
    """Generate a long non-secret string: a timestamp, digit groups or a repeated character."""
    timestamp = F.timestamp_add(
        "SECOND", _random_int(F.lit(2**30), "time"), F.expr("TIMESTAMP_NTZ '2000'")
    )
    groups = (_random_int(F.lit(10_000), f"group {i}") for i in range(4))
    separator = F.repeat(_random_choice(F.lit(list("-_+/xX0aA")), "sign"), 16)
    formats = (
        F.date_format(timestamp, "yyyy-MM-dd'T'HH-mm-ss"),
        F.concat_ws("-", *groups),
        separator,
    )
    return _random_choice(F.array(*formats), "form")


def _random_choice(options: Column, salt: Column | str) -> Column:
    return F.get(options, _random_int(F.size(options), salt))


def _random_int(bound: Column, salt: Column | str) -> Column:
    """Hash the row's ``id`` with ``salt`` to a deterministic integer in ``[0, bound)``."""
    return F.pmod(F.xxhash64("id", F.lit(salt)), bound).cast("int")
