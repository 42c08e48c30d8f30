"""Remembered results are right, and their memory is bounded."""

from tickerlake.llm.worker_memory import LONGEST_KEY, Remembered, held


def test_long_words_and_old_words_are_not_kept():
    lengths = Remembered(len, 10)
    words = [b"x" * n for n in (3, LONGEST_KEY, LONGEST_KEY + 1, 1_000_000)] + [str(i).encode() for i in range(100)]
    assert [lengths[w] for w in words * 2] == [len(w) for w in words * 2]
    assert len(lengths) <= 10 and len(lengths.before) <= 10
    assert max(map(len, [*lengths, *lengths.before])) <= LONGEST_KEY


def test_only_the_latest_memory_is_held():
    first = held("one", list)
    assert held("one", list) is first
    held("two", list)
    assert held("one", list) is not first
