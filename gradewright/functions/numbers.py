"""Numeric expressions that handle nulls, NaN and infinities."""

from gradewright.functions.sql import literal


def is_finite(value: str) -> str:
    """Test for a finite value, using a range check to allow predicate pushdown. Spark orders NaN above infinity."""
    return f"({value} > double('-inf') AND {value} < double('inf'))"


def finite(value: str) -> str:
    """Cast the value to double, returning null if it is NaN or infinite."""
    return f"IF({is_finite(value)}, double({value}), NULL)"


def clamp(value: str, low: float, high: float) -> str:
    """Clamp the value to ``[low, high]``. Null and NaN yield null, whereas ``least`` alone would return ``high``."""
    clamped = f"greatest({literal(float(low))}, least({literal(float(high))}, {value}))"
    return f"IF({value} <= double('inf'), {clamped}, NULL)"


def fast_round(value: str, decimals: int) -> str:
    """Round a value of moderate magnitude, avoiding the per-row decimal allocation of the built-in ``round``."""
    return f"(rint({value} * {10**decimals}) / {10**decimals})"


def round_to_significant_bits(value: str, bits: int) -> str:
    """Round the value to ``bits`` significant bits using Veltkamp splitting. Infinities are unchanged."""

    def round_expr(operand: str) -> str:
        scaled = f"({operand} * {literal(2.0 ** (53 - bits) + 1)})"
        return f"({scaled} - ({scaled} - {operand}))"

    # Scale large values down to avoid intermediate overflow. Dividing by a power of two preserves the significand.
    scale_factor = literal(2.0**64)
    return f"""CASE
        WHEN abs({value}) < 1e280 THEN {round_expr(value)}
        WHEN {is_finite(value)} THEN {round_expr(f"{value} / {scale_factor}")} * {scale_factor}
        ELSE {value}
    END"""


def equal_width_bin(value: str, low: str, high: str, n_bins: str | int) -> str:
    """Return the value's index among ``n_bins`` equal-width bins from ``low`` to ``high``. The last bin is closed."""
    return f"int(IF({high} = {low}, 0, least(floor(({value} - {low}) * {n_bins} / ({high} - {low})), {n_bins} - 1)))"
