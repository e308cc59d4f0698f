"""Data quality checks that fail a job when its output violates an invariant."""


class DataCheckError(RuntimeError):
    """Raised when a written table fails a data quality check and should not be used."""


def require(condition: bool, message: str) -> None:
    if not condition:
        raise DataCheckError(message)
