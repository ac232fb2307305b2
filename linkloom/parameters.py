"""Defaults and validation for ranking parameters."""

DEFAULT_PRUNE_ROUNDS = 10
DEFAULT_ITERATIONS = 10
# Weight of link contributions in a rank. With the default, ranks mostly reflect direct in-links
# and converge in a few iterations; with the textbook value, rank propagates much further.
DEFAULT_DAMPING = 0.15
TEXTBOOK_DAMPING = 0.85


def teleport_probability(damping: float) -> float:
    """Return 1 - damping, rounded to remove floating-point error such as 0.15000000000000002."""
    return round(1 - damping, 15)


def check_count(name: str, count: int) -> int:
    """Validate that a round or iteration count is non-negative and return it."""
    if count < 0:
        raise ValueError(f"{name} must not be negative, not {count}")
    return count


def check_damping(damping: float) -> float:
    """Validate that the damping factor is in [0, 1] and return it as a float."""
    if not 0 <= damping <= 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    return float(damping)


def check_convergent_damping(damping: float) -> float:
    """Like `check_damping`, but also reject 1, for computations that would never converge."""
    if check_damping(damping) == 1:
        raise ValueError("damping must be below 1 for ranks to settle")
    return float(damping)


def check_ranking_parameters(
    prune_rounds: int | None, iterations: int, damping: float
) -> None:
    """Validate all ranking parameters before any work starts."""
    if prune_rounds is not None:
        check_count("prune_rounds", prune_rounds)
    check_count("iterations", iterations)
    check_damping(damping)
