"""Column expressions shared by the jobs (all JVM-side built-ins)."""

from tickerlake.functions.columns import (
    after_first_underscore,
    epoch_of_date,
    thread_of,
    utc_date_of_epoch,
    utc_date_of_epoch_millis,
)
from tickerlake.functions.text import (
    STOP_WORDS,
    article_text,
    match_text,
    match_text_for_lookup,
    tokens_of,
)

__all__ = [
    "STOP_WORDS",
    "after_first_underscore",
    "article_text",
    "epoch_of_date",
    "match_text",
    "match_text_for_lookup",
    "thread_of",
    "tokens_of",
    "utc_date_of_epoch",
    "utc_date_of_epoch_millis",
]
