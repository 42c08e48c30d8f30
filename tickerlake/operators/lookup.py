"""Joins against a dictionary table (symbols) whose size is checked before it is broadcast.

Exploded words are far more numerous than symbols, and a few words ("the",
or a meme stock's symbol) may make up a large share of them. A shuffle join
on the word would send every copy of such a word to one task. Broadcasting
the dictionary keeps the join map-side, with no shuffle of the words at all.
It is done only after counting the dictionary. A dictionary over the bound
falls back to a shuffle join, where adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Up to this many rows a dictionary is broadcast: a million short symbols
# take a few tens of megabytes on each executor.
MAX_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(dictionary: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``dictionary`` marked for broadcast if it has at most ``max_rows`` rows, else as it is."""
    return F.broadcast(dictionary) if dictionary.count() <= max_rows else dictionary
