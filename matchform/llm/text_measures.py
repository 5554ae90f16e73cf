"""Counts that describe a text, as built-in SQL expressions over the text and its list of words."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchform.functions.text import bind_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WINDOW_WORDS = 5
# Common English insults.
ABUSIVE_WORDS = """
    asshole bastard bitch clown cretin disgusting dumbass idiot imbecile jerk loser moron pathetic scum scumbag
    stupid trash worthless
""".split()


def split_words(text: Column) -> Column:
    """The runs of anything but ASCII white space."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _count_duplicate_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    return bind_once(
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
        _count_duplicates,
    )


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """The entries whose key occurs more than once. Entries must sort by their key first."""

    def among(ordered: Column) -> Column:
        ties = F.transform(
            ordered,
            lambda entry, at: F.when(key(entry) == key(F.get(ordered, at + 1)), at),
        )
        tied = F.flatten(
            F.transform(F.array_compact(ties), lambda at: F.array(at, at + 1))
        )
        return F.transform(F.array_distinct(tied), lambda at: ordered[at])

    return bind_once(F.sort_array(entries), among)


def _count_repeated_window_words(words: Column) -> Column:
    """Words within any window that occurs twice or more.

    Sorting numbers is cheap, so windows are first sorted by a hash of three of their words, with their place in the
    low bits. Only those that tie there are spelt out and sorted as text, which makes the count exact.
    """

    def numbered(word: Column, place: Column) -> Column:
        some_words = (
            word,
            F.get(words, place + WINDOW_WORDS // 2),
            F.get(words, place + (WINDOW_WORDS - 1)),
        )
        return F.shiftleft(F.xxhash64(*some_words), 32) + place

    def spelt_out(number: Column) -> Column:
        place = number.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.array_join(F.slice(words, place + 1, WINDOW_WORDS), " ").alias("text"),
            place.alias("place"),
        )

    def covered_words(starts: Column) -> Column:
        added = F.transform(
            starts,
            lambda start, at: F.least(
                start - F.get(starts, at - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(added, F.lit(0), lambda total, more: total + more)

    # The windows that the end of the text cuts short all differ in length, so they have no twin.
    suspects = _filter_duplicate_entries(
        F.transform(words, numbered), lambda number: F.shiftright(number, 32)
    )
    repeated = _filter_duplicate_entries(
        F.transform(suspects, spelt_out), lambda window: window["text"]
    )
    return bind_once(F.sort_array(repeated["place"]), covered_words)


def _count_consecutive_duplicates(words: Column) -> Column:
    """Words that equal the word before them."""
    return F.size(F.filter(words, lambda word, at: word == F.get(words, at - 1)))


def _count_abusive_words(text: Column) -> Column:
    """Insults that stand as whole words. The costly pattern runs only where a substring search finds one."""

    def count(lowered: Column) -> Column:
        occurs = F.exists(F.lit(ABUSIVE_WORDS), lambda word: lowered.contains(word))
        return F.when(
            occurs,
            F.regexp_count(lowered, F.lit(rf"\b(?:{'|'.join(ABUSIVE_WORDS)})s?\b")),
        ).otherwise(0)

    return bind_once(F.lower(text), count)


TEXT_METRICS: dict[str, Callable[[Column, Column], Column]] = {
    "n_words": lambda text, words: F.size(words),
    "word_chars": lambda text, words: F.length(F.concat_ws("", words)),
    "n_symbols": lambda text, words: F.regexp_count(text, F.lit("[#*$%&|<>]")),
    "n_dup_lines": lambda text, words: _count_duplicate_lines(text),
    "n_repeat_words": lambda text, words: _count_repeated_window_words(words),
    "n_lines": lambda text, words: F.size(F.split(text, "\n")),
    "n_capitals": lambda text, words: F.regexp_count(text, F.lit(r"\p{Lu}")),
    "n_digits": lambda text, words: F.regexp_count(text, F.lit("[0-9]")),
    "n_echoed_words": lambda text, words: _count_consecutive_duplicates(words),
    "n_abusive_words": lambda text, words: _count_abusive_words(text),
}


def measure(name: str, text: Column, words: Column) -> Column:
    """One of `MEASURES`, as a long."""
    return TEXT_METRICS[name](text, words).cast("long")
