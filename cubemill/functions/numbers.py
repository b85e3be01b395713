"""Numeric SQL expressions for amounts and counts."""

from collections.abc import Iterable


def is_finite(value: str) -> str:
    """Check that a value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return f"(abs({value}) < DOUBLE('Infinity'))"


def all_finite(values: Iterable[str]) -> str:
    """Check that none of the values is NaN or infinite."""
    return f"({' AND '.join(is_finite(value) for value in values)})"


def ratio(dividend: str, divisor: str) -> str:
    """Return the quotient if the divisor is positive, otherwise null."""
    return f"CASE WHEN {divisor} > 0 THEN ({dividend}) / ({divisor}) END"


def signed_log(value: str) -> str:
    """Apply a signed log transform that is monotonic across negative, zero and positive values."""
    return f"(signum({value}) * log1p(abs({value})))"


def to_cents(amount: str) -> str:
    """Convert an amount to cents as ``DECIMAL(34, 0)``, rounding half away from zero."""
    decimal_amount = _cast_or_fail(amount, "DECIMAL(34, 2)")
    return f"CAST({decimal_amount} * 100 AS DECIMAL(34, 0))"


def as_bigint(value: str) -> str:
    """Cast an integral value to bigint. Overflow fails the query regardless of ANSI mode."""
    return _cast_or_fail(value, "BIGINT")


def _cast_or_fail(value: str, data_type: str) -> str:
    error_expr = f"raise_error(concat({value}, ' does not fit {data_type}'))"
    return f"coalesce(try_cast({value} AS {data_type}), IF({value} IS NULL, NULL, {error_expr}))"


def ceil_div(dividend: str, divisor: int) -> str:
    """Divide a non-negative integer, rounding up."""
    return f"((({dividend}) + {divisor - 1}) DIV {divisor})"


def seeded_uniform(seed: int, key: str) -> str:
    """Hash the seed and key to a deterministic pseudorandom number in [0, 1).

    Unlike ``rand``, the result is stable across task retries and changes in input partitioning.
    """
    return f"(shiftrightunsigned(xxhash64({seed}, {key}), 11) / {2**53})"
