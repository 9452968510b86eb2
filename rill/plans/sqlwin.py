"""SQL fragments for epoch-aligned half-open windows, used by the DuckDB
statements that restate windowed jobs."""


def window_starts(ts: str, size_s: int, slide_s: int) -> str:
    """SQL expression listing the start of every window of ``size_s``
    seconds, sliding every ``slide_s`` seconds, that contains ``ts``."""
    size_us, slide_us = size_s * 1_000_000, slide_s * 1_000_000
    k = size_s // slide_s
    return (f"list_transform(range(0, {k}), lambda i: make_timestamp("
            f"(floor(epoch_us({ts}) / {slide_us}) * {slide_us} - i * {slide_us})::BIGINT))")


def bucket(ts: str, size_s: int) -> str:
    size_us = size_s * 1_000_000
    return f"make_timestamp((floor(epoch_us({ts}) / {size_us}) * {size_us})::BIGINT)"
