"""Stop words, sentiment lexicons and vocabularies, from tables or from built-in defaults."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from postlens.primitives.word_table import WordLookup
from postlens.schemas import TABLES

VOCABULARY_SIZE = 10_000

# A starter lexicon of everyday English: words by polarity, and modifiers by intensity.
_POLARITIES = {
    1.0: "awesome best brilliant excellent outstanding perfect superb wonderful",
    0.8: "amazing beautiful delighted fantastic great happy love loved thrilled win",
    0.6: "enjoy enjoyed excited fun glad good impressive lovely nice proud thanks",
    0.4: "better clever cool easy friendly helpful hope interesting kind safe",
    0.2: "calm decent fair fine fresh ok okay",
    -0.2: "confused expensive late meh odd slow tired",
    -0.4: "difficult poor problem rude unfair weak worried worse wrong",
    -0.6: "angry annoying bad boring broken fail failed sad scared sick ugly",
    -0.8: "cruel disappointed disappointing hate hated nasty painful stupid useless",
    -1.0: "awful disaster disgusting dreadful horrible terrible worst",
}
_INTENSITIES = {
    0.5: "barely hardly slightly",
    0.8: "fairly somewhat",
    1.3: "really so too very",
    1.6: "absolutely extremely incredibly totally utterly",
}


def load_english_stop_words(spark: SparkSession) -> DataFrame:
    """Load Spark's default English stop words as a DataFrame with a ``word`` column."""
    words = StopWordsRemover.loadDefaultStopWords("english")
    return spark.createDataFrame([(word,) for word in words], "word string")


def load_starter_lexicon(spark: SparkSession) -> DataFrame:
    """Load a small English starter lexicon. Use a larger or learned one in production."""
    polarity_rows = [
        (w, value, 1.0, False) for value, ws in _POLARITIES.items() for w in ws.split()
    ]
    modifier_rows = [
        (w, 0.0, value, True) for value, ws in _INTENSITIES.items() for w in ws.split()
    ]
    return spark.createDataFrame(polarity_rows + modifier_rows, TABLES["lexicon"])


def build_stop_word_lookup(
    stop_words: DataFrame, custom_words: Iterable[str] = ()
) -> WordLookup:
    """Build a lookup of stop words plus ``custom_words``, trimming entries and preserving case."""
    words = stop_words.select("word")
    custom_rows = [(word,) for word in custom_words]
    if custom_rows:
        words = words.union(
            words.sparkSession.createDataFrame(custom_rows, "word string")
        )
    return WordLookup.of_words(words.selectExpr("trim(word) AS word"))


def build_lexicon_lookup(lexicon: DataFrame) -> WordLookup:
    """Build a scoring lookup that maps modifiers to intensity and other words to polarity."""
    entry = expr("""struct(
            IF(is_modifier, NULL, polarity) AS polarity,
            IF(is_modifier, intensity, NULL) AS intensity
        ) AS value""")
    return WordLookup(lexicon.select("word", entry))


def build_vocabulary_lookup(
    common_words: DataFrame, max_rank: int = VOCABULARY_SIZE
) -> WordLookup:
    """Build a lookup of the words whose frequency rank is at most ``max_rank``."""
    return WordLookup.of_words(common_words.filter(col("word_rank") <= max_rank))
