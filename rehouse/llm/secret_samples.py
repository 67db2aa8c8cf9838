"""Default labelled training samples for the secret scanner."""

from __future__ import annotations

import string

from pyspark.sql import DataFrame, SparkSession

from rehouse.functions.sql_text import literal

N_SAMPLES = 6_000

# Common key alphabets: hexadecimal, base32, base36, base62, and standard and URL-safe base64.
KEY_ALPHABETS = (
    string.digits + "abcdef",
    string.digits + "ABCDEF",
    string.ascii_uppercase + "234567",
    string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase,
    string.digits + string.ascii_letters,
    string.digits + string.ascii_letters + "+/",
    string.digits + string.ascii_letters + "-_",
)

# Words common in source code and paths, followed by everyday English, German, French and Spanish words.
WORDS = """
abstract access account adapter address array async backup binary block buffer build byte cache callback channel check
class client column config connection context count create current data default delete directory display document
element error event exception execute factory field file filter format function get group handler header image index
input item job json key layout length level library list load lock manager max message method module name network node
number object offset option output package parser path position project property provider proxy query queue read request
result row schema server service session set size source status stream string support system table task test thread time
type update user util value version view widget window worker write xml zone
about and another before between could enough everything from have however nothing of people that the there through
which with would your
ausgezeichnet bezeichnung einheit geschwindigkeit nicht pflicht schutz und verantwortlich zwischen
aujourdhui beaucoup chaque heureux nouveaux pourquoi quelle toujours
desarrollo ciudad llegado mujeres rapidamente trabajo
""".split()

# Identifier naming styles, as (SQL case function applied to each word, separator).
IDENTIFIER_STYLES = (
    ("initcap", ""),
    ("initcap", "-"),
    ("initcap", "/"),
    ("lower", ""),
    ("lower", "_"),
    ("lower", "-"),
    ("lower", "/"),
    ("upper", ""),
    ("upper", "_"),
)
# Characters repeated to form divider lines or masked values.
FILLER_CHARS = "-_+/xX0"


def generate_labelled_samples(
    spark: SparkSession, n_samples: int = N_SAMPLES
) -> DataFrame:
    """Generate ``n_samples`` random keys and as many non-secrets (mostly identifiers) as ``sample``, ``is_random``."""

    def choice_sql(choices: list[str], *seeds: str) -> str:
        return f"array({', '.join(choices)})[pmod(hash({', '.join(seeds)}), {len(choices)})]"

    character = "substring(alphabet, 1 + pmod(hash(id, place), length(alphabet)), 1)"
    key = f"array_join(transform(sequence(1, 32), place -> {character}), '')"
    number = choice_sql(
        ["pmod(hash(id), 10)", "pmod(hash(id), 300)", "1990 + pmod(hash(id), 40)"],
        "place",
        "id",
    )
    word = f"IF(pmod(hash(id, place, 0), 12) = 0, string({number}), {choice_sql(list(map(literal, WORDS)), 'id', 'place')})"
    identifiers = [
        f"array_join(transform(words, word -> {case}(word)), '{sep}')"
        for case, sep in IDENTIFIER_STYLES
    ]
    filler = f"repeat({choice_sql(list(map(literal, FILLER_CHARS)), 'id', '0')}, 30)"
    non_secret = f"IF(id % 50 = 0, {filler}, {choice_sql(identifiers, 'id')})"
    sample_inputs = spark.range(n_samples, numPartitions=1).selectExpr(
        "id",
        f"{choice_sql(list(map(literal, KEY_ALPHABETS)), 'id')} AS alphabet",
        f"transform(sequence(1, 4), place -> {word}) AS words",
    )
    return sample_inputs.selectExpr(
        f"stack(2, {key}, true, {non_secret}, false) AS (sample, is_random)"
    )
