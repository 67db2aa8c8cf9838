"""Credential detection in text using only Spark SQL expressions.

Three regexes match well-known secret formats. Other long tokens are scored by two character-level Markov chains,
one trained on random strings and one on ordinary identifiers. A token is flagged as a secret if it is far more
likely under the random chain.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rehouse.llm.frames import sanitize_utf8, with_fields

# Well-known formats: a value assigned to a sensitive name, a cloud access key id, and a long hexadecimal number.
ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
MIN_ASSIGNED_LENGTH = 12
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX_NUMBER = "[0-9a-f]{16,}"
KINDS = ("assign", "access", "hex", "random")

CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(CHARACTER_CLASSES)
TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"
MIN_TOKEN_LENGTH = 20
MIN_BITS = 12.0
# Interpolation weight of the character-class backoff model, which covers bigrams missing from the training samples.
BACKOFF = 0.3

MASK = "[SECRET]"
UTF32_BOM = b"\x00\x00\xfe\xff"


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios, in bits, of the random chain to the ordinary chain for each character bigram."""

    log_ratios: tuple[float, ...]

    def bits(self, token: Column) -> Column:
        """Return a token's log-likelihood ratio. Transitions to or from characters outside ``ALPHABET`` score 0."""
        ratios = F.split(
            F.lit(",".join(f"{ratio:.2f}" for ratio in self.log_ratios)), ","
        ).cast("array<double>")
        codes = F.transform(
            F.split(token, ""),
            lambda character: F.instr(F.lit(ALPHABET), character) - 1,
        )

        def add_transition(acc: Column, code: Column) -> Column:
            ratio = F.when(
                F.least(acc["last"], code) >= 0,
                ratios[acc["last"] * len(ALPHABET) + code],
            )
            return F.struct(
                code.alias("last"), (acc["bits"] + ratio.otherwise(0.0)).alias("bits")
            )

        return F.aggregate(
            codes, F.expr("struct(-1 AS last, 0D AS bits)"), add_transition
        )["bits"]


def train_randomness_model(samples: DataFrame) -> RandomnessModel:
    """Fit both chains on all rows of ``sample`` and ``is_random``. Nulls are ignored; empty input gives zero ratios."""
    bigrams = F.regexp_extract_all("sample", F.lit(f"(?=({TOKEN_CHARACTER}{{2}}))"))
    transitions = samples.select(
        F.col("is_random").cast("boolean").alias("label"),
        F.explode(bigrams).alias("pair"),
    )
    counts = transitions.groupBy("label", "pair").count().collect()
    random_probs, ordinary_probs = (
        _transition_probabilities(
            {pair: n for label, pair, n in counts if label is target}
        )
        for target in (True, False)
    )
    return RandomnessModel(
        tuple(math.log2(p / q) for p, q in zip(random_probs, ordinary_probs))
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_bits: float = MIN_BITS,
    *,
    with_names: bool = False,
) -> DataFrame:
    """Add a ``secrets`` column with the ``kind``, ``start`` and ``end`` of each secret in ``text``.

    Offsets are zero-based code points, and the end is exclusive. Spans are ordered by start, then by kind as in
    ``KINDS``; spans of different kinds may overlap. An assignment's span covers only its value (the part to redact),
    or the whole match including the name if ``with_names`` is set. Null and empty texts have no spans, texts are
    never truncated, and duplicate rows get the same spans.
    """
    text = F.coalesce(sanitize_utf8("text"), F.lit(""))

    def extract_assigned_value(match: Column) -> Column:
        value = F.regexp_extract(match, ASSIGNMENT, 2)
        return F.when(
            F.length(value) >= MIN_ASSIGNED_LENGTH, match if with_names else value
        )

    def extract_random_token(match: Column) -> Column:
        return F.when(model.bits(match) >= min_bits, match)

    spans = F.concat(
        _find_spans(text, "assign", ASSIGNMENT, extract_assigned_value),
        _find_spans(text, "access", ACCESS_KEY),
        _find_spans(text, "hex", HEX_NUMBER),
        _find_spans(
            text,
            "random",
            f"{TOKEN_CHARACTER}{{{MIN_TOKEN_LENGTH},}}={{0,2}}",
            extract_random_token,
        ),
    )
    sorted_spans = F.transform(
        F.sort_array(spans),
        lambda span: F.struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return with_fields(docs, F.struct(sorted_spans.alias("secrets")))


def redact_secrets(text: Column, secrets: Column, mask: str = MASK) -> Column:
    """Replace each contiguous range covered by secrets with a single ``mask``. Null text stays null."""

    def apply_mask(bindings: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            encoded = F.substring(bindings["wide"], 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(UTF32_BOM), encoded), "UTF-32")

        starts = F.slice(secrets["start"], 2, F.size(secrets))
        gaps = F.zip_with(
            bindings["ends"],
            starts,
            lambda end, start: F.when(start > end, slice_text(end, start)),
        )
        head = slice_text(F.lit(0), secrets[0]["start"])
        tail = slice_text(F.element_at(bindings["ends"], -1), F.length(text))
        return F.concat_ws(mask, head, gaps, tail)

    # UTF-32 uses four bytes per code point, so slicing does not need to scan the preceding text.
    utf32_text = F.encode(F.make_valid_utf8(text), "UTF-32").alias("wide")
    ends = _prefix_scan(secrets["end"], F.greatest).alias("ends")
    return F.when(
        F.size(secrets) > 0, _let(F.struct(utf32_text, ends), apply_mask)
    ).otherwise(text)


def _find_spans(
    text: Column,
    kind: str,
    pattern: str,
    extract_secret: Callable[[Column], Column] = lambda match: match,
) -> Column:
    """Find the spans of one kind of secret. ``extract_secret`` returns the secret suffix of a match, or null."""

    def build_span(match: Column, end: Column) -> Column:
        fields = {
            "start": end - F.length(extract_secret(match)),
            "order": KINDS.index(kind),
            "end": end,
            "kind": kind,
        }
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def locate_matches(matches: Column) -> Column:
        end_deltas = F.zip_with(
            F.split(text, pattern),
            matches,
            lambda gap, match: F.length(gap) + F.length(match),
        )
        spans = F.zip_with(
            matches, _prefix_scan(end_deltas, lambda a, b: a + b), build_span
        )
        valid_spans = F.filter(spans, lambda candidate: candidate["start"].isNotNull())
        return F.when(F.size(matches) > 0, valid_spans).otherwise(F.array())

    return _let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers by doubling (a Hillis-Steele scan).

    Appending one element at a time would take quadratic time.
    """

    def apply_step(acc: Column, power: Column) -> Column:
        stride = F.pow(2, power).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    return _let(
        values,
        lambda arr: F.aggregate(
            F.sequence(F.lit(0), F.floor(F.log2(F.size(arr)))), arr, apply_step
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _transition_probabilities(counts: Mapping[str, int]) -> list[float]:
    """Estimate smoothed character transition probabilities from bigram counts."""
    class_of = {
        character: members for members in CHARACTER_CLASSES for character in members
    }
    char_totals = Counter()
    class_counts = Counter()
    class_totals = Counter()
    for (first, second), n in counts.items():
        char_totals[first] += n
        class_counts[class_of[first], class_of[second]] += n
        class_totals[class_of[first]] += n

    def estimate_probability(first: str, second: str) -> float:
        source, target = class_of[first], class_of[second]
        backoff_prob = (
            (class_counts[source, target] + 1)
            / (class_totals[source] + len(CHARACTER_CLASSES))
            / len(target)
        )
        bigram_prob = (counts.get(first + second, 0) + backoff_prob) / (
            char_totals[first] + 1
        )
        return (1 - BACKOFF) * bigram_prob + BACKOFF * backoff_prob

    return [
        estimate_probability(first, second) for first in ALPHABET for second in ALPHABET
    ]
