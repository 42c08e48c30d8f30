"""Words of texts, and stated sets of short items taken block by block.

A set of items (benchmark questions, queries) is compared with all documents. It is
small beside them but has no fixed size, so it is dealt into blocks of a bounded
size: only one block at a time is on the driver and in the memory of a task.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of UTF-8 text, mapped so that words stay and all else is a space: A-Z become lower case; digits, letters and non-ASCII are kept.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))

BLOCK_BYTES = 8_000_000


def item_blocks(items: DataFrame, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.Table]:
    """``item_id`` and ``text`` (UTF-8, not null) of ``items`` in tables of about ``block_bytes``; rows that share an id are in one."""
    texts = items.where("text is not null").select("item_id", F.col("text").cast("binary").alias("text"))
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(size / block_bytes)
    for i in range(blocks):
        yield texts.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == i).toArrow()
