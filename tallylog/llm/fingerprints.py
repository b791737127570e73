"""A homomorphic hash of a text's paragraphs, based on Bellare and Micciancio, 1997.

Each paragraph is hashed to a wide integer vector, and a fingerprint is the sum of these vectors
modulo 2**32. Fingerprints are therefore independent of paragraph order and can be updated
incrementally: adding or removing a paragraph needs only that paragraph and the old fingerprint.

Vector components are small and zero-centred, so the sum is also a random projection of the
paragraph counts (Alon, Matias and Szegedy, 1996), which `dice_similarity` uses to estimate overlap.
The hash detects accidental changes; it is not designed to resist collision attacks.

Everything is implemented as column expressions using built-in functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 128
MODULUS = 2**32

_DIMENSIONS_PER_DIGEST = 64


def fingerprint(text: Column) -> Column:
    """Hash the multiset of a text's paragraphs to an array of `DIMENSIONS` integers.

    A paragraph is a non-empty line, and every occurrence counts. Null and empty texts have no
    paragraphs and hash to all zeros. Runtime is linear in the text length.
    """
    paragraphs = F.array_remove(F.split(F.coalesce(text, F.lit("")), r"\r?\n"), "")
    vector_sum = F.aggregate(
        F.transform(paragraphs, _digest),
        F.array_repeat(F.lit(0).cast("bigint"), DIMENSIONS),
        lambda acc, digest: F.zip_with(
            acc, _digest_to_vector(digest), lambda a, b: a + b
        ),
    )
    return F.transform(vector_sum, _wrap_to_int32)


def with_fingerprint(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``, replacing any existing one.

    All rows are preserved, including duplicates and nulls. Empty input gives empty output.
    """
    return docs.withColumn("fingerprint", fingerprint(F.col("text")))


def insert(old_fingerprint: Column, paragraphs: Column) -> Column:
    """Return ``old_fingerprint`` updated to include the paragraphs of the given text."""
    return F.zip_with(
        old_fingerprint,
        fingerprint(paragraphs),
        lambda a, b: _wrap_to_int32(a.cast("bigint") + b),
    )


def delete(old_fingerprint: Column, paragraphs: Column) -> Column:
    """Return ``old_fingerprint`` with the paragraphs of the given text removed."""
    return F.zip_with(
        old_fingerprint,
        fingerprint(paragraphs),
        lambda a, b: _wrap_to_int32(a.cast("bigint") - b),
    )


def combine(fingerprints: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate document fingerprints into one ``fingerprint`` per group of ``keys``.

    Use this to check that two copies of a shard or source have the same content in any order.
    Partial aggregation keeps large groups cheap. The global aggregate of empty input is all zeros.
    """
    sums = (
        F.sum(F.col("fingerprint")[dim].cast("decimal(10)"))
        for dim in range(DIMENSIONS)
    )
    combined = F.transform(
        F.array(*sums), lambda total: _wrap_to_int32(F.coalesce(total, F.lit(0)))
    )
    return fingerprints.groupBy(*keys).agg(combined.alias("fingerprint"))


def dice_similarity(left: Column, right: Column) -> Column:
    """Estimate the fraction of paragraphs, from 0 to 1, that two texts have in common.

    This is the Dice coefficient of the vectors. It is exactly 1 for equal fingerprints, and
    otherwise has an error of about 0.09, the inverse square root of `DIMENSIONS`.
    """

    def array_sum(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)

    left = left.cast("array<double>")
    right = right.cast("array<double>")
    squared_distance = array_sum(
        F.zip_with(left, right, lambda a, b: (a - b) * (a - b))
    )
    sum_of_squares = array_sum(F.zip_with(left, right, lambda a, b: a * a + b * b))
    return F.greatest(
        1 - squared_distance / F.greatest(sum_of_squares, F.lit(1.0)), F.lit(0.0)
    )


def to_hex(vector: Column) -> Column:
    """Format a fingerprint as a string with eight lowercase hex digits per dimension."""
    return F.lower(F.array_join(F.transform(vector, _int32_to_hex), ""))


def _digest(paragraph: Column) -> Column:
    """Hash a paragraph to a hex digest with one byte per dimension."""
    salts = range(DIMENSIONS // _DIMENSIONS_PER_DIGEST)
    return F.concat(
        *(F.sha2(F.concat(F.lit(str(salt)), paragraph), 512) for salt in salts)
    )


def _digest_to_vector(digest: Column) -> Column:
    """Map each digest byte to an odd integer from -255 to 255, parsing four bytes at a time."""
    words = F.transform(
        F.sequence(F.lit(1), F.lit(2 * DIMENSIONS), F.lit(8)),
        lambda start: F.conv(F.substring(digest, start, 8), 16, 10).cast("bigint"),
    )

    def unpack_word(word: Column) -> Column:
        return F.array(
            *(
                F.shiftright(word, shift).bitwiseAND(255) * 2 - 255
                for shift in (24, 16, 8, 0)
            )
        )

    return F.flatten(F.transform(words, unpack_word))


def _wrap_to_int32(total: Column) -> Column:
    return (F.pmod(total + MODULUS // 2, F.lit(MODULUS)) - MODULUS // 2).cast("int")


def _int32_to_hex(value: Column) -> Column:
    return F.lpad(F.hex(F.pmod(value, F.lit(MODULUS))), 8, "0")
