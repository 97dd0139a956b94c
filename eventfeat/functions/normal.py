"""Standard normal PDF and inverse survival function, neither of which is built into Spark SQL."""

from __future__ import annotations

from collections.abc import Sequence

from eventfeat.functions import Sql, literal

# Numerator and denominator coefficients, lowest power first, of the three rational functions in
# M. J. Wichura, "Algorithm AS 241: The Percentage Points of the Normal Distribution" (1988).
CENTRAL_COEFFICIENTS = (
    (
        3.3871328727963666080e0,
        1.3314166789178437745e2,
        1.9715909503065514427e3,
        1.3731693765509461125e4,
        4.5921953931549871457e4,
        6.7265770927008700853e4,
        3.3430575583588128105e4,
        2.5090809287301226727e3,
    ),
    (
        1.0,
        4.2313330701600911252e1,
        6.8718700749205790830e2,
        5.3941960214247511077e3,
        2.1213794301586595867e4,
        3.9307895800092710610e4,
        2.8729085735721942674e4,
        5.2264952788528545610e3,
    ),
)
NEAR_TAIL_COEFFICIENTS = (
    (
        1.42343711074968357734e0,
        4.63033784615654529590e0,
        5.76949722146069140550e0,
        3.64784832476320460504e0,
        1.27045825245236838258e0,
        2.41780725177450611770e-1,
        2.27238449892691845833e-2,
        7.74545014278341407640e-4,
    ),
    (
        1.0,
        2.05319162663775882187e0,
        1.67638483018380384940e0,
        6.89767334985100004550e-1,
        1.48103976427480074590e-1,
        1.51986665636164571966e-2,
        5.47593808499534494600e-4,
        1.05075007164441684324e-9,
    ),
)
FAR_TAIL_COEFFICIENTS = (
    (
        6.65790464350110377720e0,
        5.46378491116411436990e0,
        1.78482653991729133580e0,
        2.96560571828504891230e-1,
        2.65321895265761230930e-2,
        1.24266094738807843860e-3,
        2.71155556874348757815e-5,
        2.01033439929228813265e-7,
    ),
    (
        1.0,
        5.99832206555887937690e-1,
        1.36929880922735805310e-1,
        1.48753612908506148525e-2,
        7.86869131145613259100e-4,
        1.84631831751005468180e-5,
        1.42151175831644588870e-7,
        2.04426310338993978564e-15,
    ),
)


def normal_density(z: Sql) -> Sql:
    """Return the standard normal density at `z`."""
    return f"(exp(-pow({z}, 2) / 2) / sqrt(2 * pi()))"


def normal_inverse_survival(tail_prob: Sql) -> Sql:
    """Return z such that P(Z > z) = `tail_prob` for a standard normal Z, for 0 < tail_prob <= 0.5.

    This is the absolute value of the quantile, accurate to about 16 digits.
    """
    q = f"abs(0.5D - ({tail_prob}))"
    r = f"sqrt(-ln({tail_prob}))"
    central = _rational(f"(0.180625D - {q} * {q})", *CENTRAL_COEFFICIENTS)
    near_tail = _rational(f"({r} - 1.6D)", *NEAR_TAIL_COEFFICIENTS)
    far_tail = _rational(f"({r} - 5)", *FAR_TAIL_COEFFICIENTS)
    return f"if({q} <= 0.425D, {q} * {central}, if({r} <= 5, {near_tail}, {far_tail}))"


def _rational(x: Sql, numerator: Sequence[float], denominator: Sequence[float]) -> Sql:
    return f"({_polynomial(x, numerator)} / {_polynomial(x, denominator)})"


def _polynomial(x: Sql, coefficients: Sequence[float]) -> Sql:
    constant, *higher_order = coefficients
    if not higher_order:
        return literal(constant)
    return f"({literal(constant)} + {x} * {_polynomial(x, higher_order)})"
