"""Column expressions shared by several operators."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from couchvote.defaults import RATING_SCALE

_TERMS_PER_CHUNK = 10


def is_in_rating_scale(col_name: str) -> Column:
    """Check whether a column is within ``RATING_SCALE``. Null and NaN never pass."""
    return F.col(col_name).between(*RATING_SCALE)


def is_valid_rating() -> Column:
    """Check whether a row has both ids and an in-range rating. The result is never null."""
    has_ids = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    return has_ids & F.col("rating").isNotNull() & is_in_rating_scale("rating")


def invalid_rating_reason() -> Column:
    """Return the reason a rating row fails validation, or null if it is valid."""
    return (
        F.when(F.col("user_id").isNull(), "null_user")
        .when(F.col("movie_id").isNull(), "null_movie")
        .when(F.col("rating").isNull() | F.isnan("rating"), "missing_rating")
        .when(~is_in_rating_scale("rating"), "off_scale")
    )


def is_liked(threshold: float) -> Column:
    """Check ``rating >= threshold``, excluding NaN, which Spark orders above every number."""
    return (F.col("rating") >= threshold) & ~F.isnan("rating")


def mean_squared_error(prediction: Column | None = None) -> Column:
    """Aggregate the mean squared error of ``prediction`` (default: ``est``) against ``rating``."""
    error = (F.col("est") if prediction is None else prediction) - F.col("rating")
    return F.avg(error * error)


def dot(left: str, right: str, length: int) -> Column:
    """Return the dot product of two array columns of the given length, or null if either is null.

    ``zip_with`` runs interpreted, as does a single sum of a hundred terms, which is too large for
    the JVM to compile. Subexpression elimination gives each repeated expression its own method, so
    every chunk of the sum is deliberately referenced twice. This makes scoring about 3x faster.
    """
    terms = [f"get({left}, {i}) * get({right}, {i})" for i in range(length)]
    chunks = (
        " + ".join(terms[i : i + _TERMS_PER_CHUNK])
        for i in range(0, length, _TERMS_PER_CHUNK)
    )
    return F.expr(" + ".join(f"least({chunk}, {chunk})" for chunk in chunks) or "0D")


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to ``[low, high]``. Fill nulls first, otherwise they become ``low``."""
    return F.least(F.lit(high), F.greatest(F.lit(low), value))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, staying exact beyond the 53-bit precision of a double."""
    return F.call_function("div", dividend, F.lit(divisor))


def exact_sum(values: Column) -> Column:
    """Sum 64-bit integers into a decimal without overflow, for up to a hundred trillion rows.

    Each 16-bit limb is summed separately, which is much faster than summing decimals.
    """
    shifts = range(0, 64, 16)
    *low_limbs, high_limb = (F.shiftright(values, shift) for shift in shifts)
    limbs = [*(limb.bitwiseAND(0xFFFF) for limb in low_limbs), high_limb]
    totals = (F.sum(limb).cast("decimal(19)") for limb in limbs)
    return sum(total * 2**shift for total, shift in zip(totals, shifts, strict=True))


def hash_bucket(n_buckets: Column | int, *key_cols: Column | str) -> Column:
    """Hash the key columns to a deterministic bucket id in ``[0, n_buckets)``."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(n_buckets)).cast("int")


def explode_buckets(n_buckets: Column | int) -> Column:
    """Replicate each row once per bucket id."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))


def deterministic_uniform(seed: int, namespace: str, *key_cols: str) -> Column:
    """Return a uniform value in [0, 1) derived from the seed, namespace and key columns.

    Unlike ``rand``, it is stable across row orders, partitionings and task retries. Different
    namespaces give independent values.
    """
    hashed = F.xxhash64(F.lit(f"{namespace}:{seed}"), *key_cols)
    return F.shiftrightunsigned(hashed, 11) / float(2**53)


def split_evenly(
    position: Column, n_rows: Column, n_parts: Column | int
) -> tuple[Column, Column]:
    """Split zero-based positions into contiguous parts of near-equal size, larger parts first.

    Returns the part index and the offset within that part, both zero-based.
    """
    base_size = integer_divide(n_rows, n_parts)
    remainder = n_rows % n_parts
    part = F.when(
        position < remainder * (base_size + 1), integer_divide(position, base_size + 1)
    ).otherwise(integer_divide(position - remainder, F.greatest(base_size, F.lit(1))))
    return part, position - part * base_size - F.least(part, remainder)
