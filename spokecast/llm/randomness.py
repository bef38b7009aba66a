"""Statistical randomness tests for tokens, implemented as Spark SQL expressions.

Each test returns the probability that a random token of the same encoding and length would have a
test statistic at least as extreme. Generated keys have p-values uniformly distributed over [0, 1];
words, paths and counters have very small ones.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    cbrt,
    coalesce,
    col,
    exp,
    length,
    lit,
    log,
    pi,
    position,
    regexp_count,
    replace,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

DIGITS = string.digits
LOWER = string.ascii_lowercase
UPPER = string.ascii_uppercase

# Character classes per encoding. A token is assigned the first encoding that matches it.
ENCODINGS = {
    "hex": (DIGITS, "abcdef"),
    "upper_hex": (DIGITS, "ABCDEF"),
    "base32": ("234567", UPPER),
    "base36": (DIGITS, LOWER),
    "upper_base36": (DIGITS, UPPER),
    "base62": (DIGITS, UPPER, LOWER),
    "base64": (DIGITS, UPPER, LOWER, "+/"),
    "base64url": (DIGITS, UPPER, LOWER, "_-"),
}
CLASS_RUN = "[0-9]+|[A-Z]+|[a-z]+|[^0-9A-Za-z]+"


def normal_tail(z: Column) -> Column:
    """Approximate P(Z > z) for a standard normal Z to within 0.5% (Börjesson and Sundberg 1979)."""
    abs_z = F.abs(z)
    tail = (
        exp(-z * z / 2) / (0.661 * abs_z + 0.339 * sqrt(z * z + 5.51)) / sqrt(2 * pi())
    )
    return when(z >= 0, tail).otherwise(1 - tail)


def add_randomness_scores(tokens: DataFrame) -> DataFrame:
    """Add the detected ``encoding`` and combined ``p_value`` for each multi-character ``token``.

    The individual p-values, ``p_uniform``, ``p_runs`` and ``p_serial``, are combined with Fisher's
    method. All added columns are null for a token that matches no encoding.
    """
    token = col("token")
    encoding = coalesce(
        *(
            when(
                token.rlike(rf"\A[{''.join(classes)}]+\z"),
                _encoding_struct(name, classes),
            )
            for name, classes in ENCODINGS.items()
        )
    )
    alphabet = col("_encoding.alphabet")
    size = length("_encoding.alphabet")
    centred = transform(
        split(token, ""), lambda c: position(c, alphabet) - (size + 1) / 2
    )
    z_scores = {
        "_uniform": _uniformity_z_score(),
        "_runs": _runs_z_score(),
        "_serial": _serial_correlation_z_score(),
    }
    neg_log_p = -log(col("p_uniform") * col("p_runs") * col("p_serial") + 1e-300)
    return (
        tokens.withColumn("_encoding", encoding)
        .withColumn("_values", centred)
        .withColumns(z_scores)
        .withColumns(
            {
                "encoding": col("_encoding.name"),
                "p_uniform": normal_tail(col("_uniform")),
                "p_runs": 2 * normal_tail(F.abs("_runs")),
                "p_serial": 2 * normal_tail(F.abs("_serial")),
            }
        )
        .withColumn(
            "p_value", exp(-neg_log_p) * (1 + neg_log_p + neg_log_p * neg_log_p / 2)
        )
        .drop("_encoding", "_values", *z_scores)
    )


def _encoding_struct(name: str, classes: tuple[str, ...]) -> Column:
    alphabet = "".join(classes)
    class_probs = [len(chars) / len(alphabet) for chars in classes]
    return struct(
        lit(name).alias("name"),
        lit(alphabet).alias("alphabet"),
        lit(sum(prob**2 for prob in class_probs)).alias("two_alike"),
        lit(sum(prob**3 for prob in class_probs)).alias("three_alike"),
    )


def _uniformity_z_score() -> Column:
    """Return Pearson's chi-squared statistic for symbol counts as a z-score (Wilson-Hilferty)."""
    token = col("token")
    alphabet = col("_encoding.alphabet")
    n, dof = length(token), length(alphabet) - 1
    sum_squares = aggregate(
        split(alphabet, ""),
        lit(0.0),
        lambda acc, symbol: acc + F.pow(n - length(replace(token, symbol)), 2),
    )
    chi_squared = (dof + 1) * sum_squares / n - n
    variance = 2 / (9 * dof)
    return (cbrt(chi_squared / dof) - 1 + variance) / sqrt(variance)


def _runs_z_score() -> Column:
    """Return the z-score of the number of digit, uppercase, lowercase and punctuation runs."""
    n = length("token")
    p2 = col("_encoding.two_alike")
    p3 = col("_encoding.three_alike")
    variance = (n - 1) * p2 * (1 - p2) + 2 * (n - 2) * (p3 - p2 * p2)
    deviation = regexp_count("token", lit(CLASS_RUN)) - 1 - (n - 1) * (1 - p2)
    return try_divide(deviation, sqrt(variance))


def _serial_correlation_z_score() -> Column:
    """Return the lag-1 autocorrelation of the symbol values as a z-score."""
    values = col("_values")
    n_pairs = length("token") - 1
    products = zip_with(
        F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), lambda a, b: a * b
    )
    total = aggregate(products, lit(0.0), lambda acc, product: acc + product)
    return try_divide(
        total, sqrt(n_pairs) * (F.pow(length("_encoding.alphabet"), 2) - 1) / 12
    )
