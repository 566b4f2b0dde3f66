"""Expression builders for composite and surrogate keys."""

from collections.abc import Iterable


def key_text(parts: Iterable[str]) -> str:
    """Concatenate `parts` with `-`, skipping null parts and their separators."""
    return f"concat_ws({', '.join([repr('-'), *parts])})"


def surrogate_key(natural_key: str) -> str:
    """Hash a natural key to a 64-bit surrogate key that is deterministic across tasks and runs."""
    return f"IF({natural_key} IS NULL, NULL, xxhash64({natural_key}))"
