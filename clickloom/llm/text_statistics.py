"""Per-row text statistics: counts and ratios."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.sql import with_expression_barrier
from clickloom.llm.expressions import WORD_PATTERN, text_or_empty, words

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 3

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
)

# Numerator and denominator of each ratio. The ratios are largely independent of text length.
RATIO_COLUMNS = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}


def with_statistics(df: DataFrame, keep: str) -> DataFrame:
    """Return the ``keep`` column with the ``COUNT_COLUMNS`` and ``RATIO_COLUMNS`` for ``text``.

    - ``word_chars`` counts the code points in words. Among these, ``n_symbols`` counts
      ``SYMBOLS``, ``n_capitals`` uppercase letters and ``n_non_letters`` non-letters.
    - ``n_lines`` counts lines containing a word, and ``n_dup_lines`` those that duplicate an
      earlier line.
    - ``n_repeat_words`` counts the words covered by word trigrams that occur more than once.

    All statistics are 0 for a text without words.
    """
    tokenized_df = df.select(
        keep,
        words().alias("words"),
        F.filter(
            F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
        ).alias("lines"),
        # Strip lowercase letters and whitespace; only the few remaining characters need counting.
        F.regexp_replace(text_or_empty(), r"[\p{Ll}\s]+", "").alias("unusual"),
    )
    count_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _length_without("unusual", f"[^{SYMBOLS}]"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("windows")),
        "n_lines": F.size("lines"),
        "n_capitals": _length_without("unusual", r"\P{Lu}"),
        "n_non_letters": _length_without("unusual", r"[\p{L}\p{M}]"),
    }
    counts_struct = F.struct(
        *(count_exprs[name].cast("long").alias(name) for name in COUNT_COLUMNS)
    )
    windows_df = tokenized_df.withColumn("windows", _sorted_windows(F.col("words")))
    counts_df = with_expression_barrier(
        windows_df.select(keep, counts_struct.alias("all")), "counts", "all"
    )
    return counts_df.select(keep, "counts.*").withColumns(
        {
            name: F.zeroifnull(F.try_divide(*operands))
            for name, operands in RATIO_COLUMNS.items()
        }
    )


def _length_without(column: str, char_class: str) -> Column:
    return F.length(F.regexp_replace(column, f"{char_class}+", ""))


def _sorted_windows(tokens: Column) -> Column:
    """Return the sliding word windows with their start indices, sorted so duplicates are adjacent.

    Windows that extend past the end of the text are padded with nulls.
    """
    shifted = (
        F.slice(tokens, n + 1, F.size(tokens)).alias(f"w{n}")
        for n in range(WINDOW_WORDS)
    )
    return F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(0), F.size(tokens)).alias("start"))
    )


def _count_repeated_words(windows: Column) -> Column:
    def duplicate_positions(left: Column, right: Column) -> Column:
        is_equal = F.lit(True)
        for n in reversed(range(WINDOW_WORDS)):
            is_equal &= left[f"w{n}"] == right[f"w{n}"]
        starts = (left["start"], right["start"])
        return F.when(
            is_equal,
            F.array(*(start + n for start in starts for n in range(WINDOW_WORDS))),
        )

    positions = F.zip_with(
        windows, F.slice(windows, 2, F.size(windows)), duplicate_positions
    )
    return F.size(F.array_distinct(F.flatten(F.array_compact(positions))))
