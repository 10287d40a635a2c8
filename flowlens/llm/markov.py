"""Character-level Markov models that distinguish random strings from ordinary identifiers.

Each class has a first-order chain over the characters used in secret keys. Training counts bigrams
in one aggregation and scoring sums lookup table entries, both with built-in Spark functions.
"""

from __future__ import annotations

import math
import string
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.llm.columns import let, sanitize_text
from flowlens.llm.samples import bounded_sample

_CHARACTER_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    "+/_-",
)
ALPHABET = "".join(_CHARACTER_CLASSES)

# Interpolation weight of the character-class chain. This smoothing prevents unfamiliar words
# from scoring as random just because they contain unseen bigrams.
_CLASS_WEIGHT = 0.25

# Common source code words, so that code scores as ordinary even when the corpus is prose.
_CODE_WORDS = """
    abstract access account action adapter address application archive array async attribute
    authentication background backup base batch block body buffer builder button cache callback
    change channel check class click client column command component config connection container
    content context controller copy count create current customer database debug default delete
    dependency description development directory display document download dynamic element empty
    enable environment error event exception execute export factory field file filter find first
    format framework function get global group handler header helper image implementation index
    initialize input instance interface internal item java job json key language layout length
    library limit list listener load local lookup manager mapping maximum memory message method
    model module name network next node number object option output package page parameter parse
    password path policy private process product project property provider proxy public query queue
    read reference register remove repository request resource response result return row schedule
    search security select server service session settings size source start status storage stream
    string style support system table task template test text thread timeout token transaction type
    update user util validate value version view visible widget window worker wrapper write zone
""".split()
_NUM_CODE_PHRASES = 20_000


@dataclass(frozen=True)
class RandomnessModel:
    """Stores log P(bigram | random) - log P(bigram | ordinary) for each ``ALPHABET`` bigram."""

    log_ratios: tuple[float, ...]

    def log_likelihood_ratio(self, token: Column) -> Column:
        """Return the token's log-likelihood ratio of random string to identifier, in nats."""
        ratios_csv = ",".join(f"{ratio:.2f}" for ratio in self.log_ratios)

        def sum_log_ratios(ratios: Column) -> Column:
            return F.aggregate(
                _bigram_indices(token),
                F.lit(0.0),
                lambda acc, bigram: acc + ratios[bigram],
            )

        return let(
            F.split(F.lit(ratios_csv), ",").cast("array<double>"), sum_log_ratios
        )


def train_randomness_model(samples_df: DataFrame) -> RandomnessModel:
    """Fit both chains to ``token`` strings labelled by the boolean ``is_random``.

    Rows with nulls and characters outside ``ALPHABET`` are ignored. At most one count per class
    and bigram is collected to the driver. With no samples, every log ratio is zero.
    """
    bigrams_df = samples_df.select(
        "is_random", F.explode(_bigram_indices(F.col("token"))).alias("pair")
    )
    counts = {True: Counter(), False: Counter()}
    for is_random, bigram, count in (
        bigrams_df.dropna().groupBy("is_random", "pair").count().collect()
    ):
        first, second = divmod(bigram, len(ALPHABET))
        counts[is_random][ALPHABET[first], ALPHABET[second]] = count
    prob_pairs = zip(
        _transition_probabilities(counts[True]),
        _transition_probabilities(counts[False]),
        strict=True,
    )
    return RandomnessModel(
        tuple(math.log(p_random / p_ordinary) for p_random, p_ordinary in prob_pairs)
    )


def generate_labelled_tokens(docs: DataFrame, max_documents: int = 300) -> DataFrame:
    """Generate synthetic training samples for a corpus without hand-labelled data.

    Phrases from at most ``max_documents`` documents and from a programming vocabulary are formatted
    in common identifier styles. Their digests, in common key encodings, are labelled as random.
    """
    trigrams = F.regexp_extract_all(
        sanitize_text(), F.lit(r"\b[A-Za-z]++(?: [A-Za-z]++){2}\b"), 0
    )
    prose_df = bounded_sample(docs, max_documents).select(
        F.explode(trigrams).alias("phrase")
    )
    vocabulary = F.split(F.lit(" ".join(_CODE_WORDS)), " ")
    words = (
        _choose(vocabulary, F.xxhash64("id", F.lit(position))) for position in range(3)
    )
    code_df = docs.sparkSession.range(_NUM_CODE_PHRASES).select(
        F.concat_ws(" ", *words).alias("phrase")
    )
    phrase = F.lower("phrase")
    tokens_by_label = F.create_map(
        F.lit(False),
        _generate_identifier(phrase),
        F.lit(True),
        _generate_random_string(phrase),
    )
    return (
        prose_df.union(code_df)
        .distinct()
        .select(F.explode(tokens_by_label).alias("is_random", "token"))
    )


def _generate_identifier(phrase: Column) -> Column:
    number = F.pmod(F.hash(phrase), F.lit(10_000)).cast("string")
    separators = F.lit(
        [symbol * length for symbol in _CHARACTER_CLASSES[-1] for length in (2, 8)]
    )
    styles = F.array(
        F.replace(phrase, F.lit(" "), _choose(separators, F.hash(phrase))),
        F.translate(phrase, " ", ""),
        F.translate(phrase, " ", "_"),
        F.translate(phrase, " ", "-"),
        F.translate(F.initcap(phrase), " ", ""),
        F.translate(F.upper(phrase), " ", "_"),
        F.concat(F.translate(F.initcap(phrase), " ", ""), number),
        F.replace(F.initcap(phrase), F.lit(" "), F.left(number, F.lit(2))),
        F.translate(F.concat_ws(" ", number, phrase), " ", "/"),
        F.translate(F.concat_ws(" ", phrase, number, F.reverse(number)), " ", "-"),
    )
    return _choose(styles, F.xxhash64(phrase))


def _generate_random_string(phrase: Column) -> Column:
    digest = F.left(F.sha2(phrase, 256), F.lit(30))
    base64 = F.base64(F.unhex(digest))
    alphanumeric = F.translate(base64, "+/", "")
    encodings = F.array(
        digest,
        F.upper(digest),
        base64,
        F.translate(base64, "+/", "-_"),
        alphanumeric,
        F.upper(alphanumeric),
        F.lower(alphanumeric),
    )
    return _choose(encodings, F.xxhash64(phrase))


def _choose(options: Column, hash_value: Column) -> Column:
    return F.get(options, F.pmod(hash_value, F.size(options)).cast("int"))


def _bigram_indices(token: Column) -> Column:
    """Return each character bigram's index into the flattened transition matrix."""
    char_ids = F.transform(
        F.split(token, ""), lambda char: F.instr(F.lit(ALPHABET), char) - 1
    )
    return let(
        F.filter(char_ids, lambda char_id: char_id >= 0),
        lambda valid_ids: F.transform(
            F.slice(valid_ids, 2, F.size(valid_ids)),
            lambda char_id, i: valid_ids[i] * len(ALPHABET) + char_id,
        ),
    )


def _transition_probabilities(counts: Counter) -> list[float]:
    """Return P(second | first) in ``ALPHABET`` order, smoothed with character-class priors."""
    probabilities = []
    for first_class in _CHARACTER_CLASSES:
        class_counts = [
            1 + sum(counts[a, b] for a in first_class for b in second_class)
            for second_class in _CHARACTER_CLASSES
        ]
        priors = {
            second: count / sum(class_counts) / len(second_class)
            for count, second_class in zip(
                class_counts, _CHARACTER_CLASSES, strict=True
            )
            for second in second_class
        }
        for first in first_class:
            total = sum(counts[first, second] for second in ALPHABET)
            for second, prior in priors.items():
                bigram_prob = (counts[first, second] + prior) / (total + 1)
                probabilities.append(
                    (1 - _CLASS_WEIGHT) * bigram_prob + _CLASS_WEIGHT * prior
                )
    return probabilities
