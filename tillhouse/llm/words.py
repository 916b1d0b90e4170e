"""Column expressions for words delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]++"


def words(text: Column) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("bigint")


def first_words(text: Column, num_words: Column) -> Column:
    """Truncate the text after ``num_words`` words. It must contain at least that many."""
    pattern = F.concat(
        F.lit(rf"\A(?:{SPACE}*+{WORD}){{"), num_words.cast("string"), F.lit("}+")
    )
    return F.regexp_substr(text, pattern)
