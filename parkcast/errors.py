"""Custom exceptions raised by jobs."""


class InputError(ValueError):
    """An input is missing, empty or too corrupt for the job to produce a reliable result."""


class ConvergenceError(ArithmeticError):
    """A model fit did not converge, so its estimates are unreliable."""
