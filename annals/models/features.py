"""Shared model helpers: the training cutoff, convergence check and feature expressions."""

# Models are trained on earlier years and applied to this year.
NEWEST_YEAR = 2022


def check_converged(model_name: str, iterations: int, max_iterations: int) -> None:
    """Raise an error if training stopped at the iteration limit rather than at the convergence tolerance."""
    if iterations >= max_iterations:
        raise RuntimeError(
            f"The {model_name} has not converged after {max_iterations} iterations"
        )


def log_amount_sql(amount: str) -> str:
    """Build SQL for ln(1 + amount), treating negative amounts as 0 and preserving nulls."""
    return f"IF({amount} < 0, 0D, log1p(double({amount})))"


def clean(column: str) -> str:
    """Build SQL that trims and lowercases a categorical column, mapping nulls to their own category."""
    return f"coalesce(lower(trim({column})), '?')"
