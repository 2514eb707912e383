"""Slow and simple versions to compare with."""


def plain_runs(words: list, copies: int = 4, least: int = 6) -> list[tuple[int, int, int]]:
    """Runs as (start, length, smallest period), found by walking along the words once for each period."""
    runs: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // copies + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i + period == len(words) or words[i] != words[i + period]:
                length = i + period - start
                if length >= max(least, copies * period):
                    runs.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in runs.items())
