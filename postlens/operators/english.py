"""A full English stemmer and singulariser, as column expressions over arrays of words.

The stemmer follows Martin Porter's published description of the Porter2 algorithm.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, get

from postlens.operators.stemming import ArrayStemmer
from postlens.primitives.reuse import with_column_evaluated_once

# Character classes. A y that acts as a consonant is marked as Y during stemming.
_VOWEL = "[aeiouy]"
_CONSONANT = "[^aeiouy]"
_SYLLABLE = f".*?{_VOWEL}{_CONSONANT}"
_FIRST_REGION = f"(?>gener|commun|arsen|{_SYLLABLE})"
_SHORT_SYLLABLE_END = f"({_CONSONANT}{_VOWEL}[^aeiouywxY]|^{_VOWEL}{_CONSONANT})$"

# Exceptions: words with a fixed stem, and words that are invariant after the plural step.
_STEM_EXCEPTIONS = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    "sky": "sky",
    "news": "news",
    "howe": "howe",
    "atlas": "atlas",
    "cosmos": "cosmos",
    "bias": "bias",
    "andes": "andes",
}
_INVARIANT_FORMS = (
    "inning",
    "outing",
    "canning",
    "herring",
    "earring",
    "proceed",
    "exceed",
    "succeed",
)


@dataclass(frozen=True)
class _SuffixStep:
    """A step that replaces the longest matching suffix in ``endings`` if ``condition`` holds.

    ``condition`` is a SQL predicate over the ``ending``, the ``base`` before it, and ``w.r1`` and
    ``w.r2``, the start offsets of the word's R1 and R2 regions. ``outcome`` is a SQL expression
    that can post-process the resulting ``form``.
    """

    endings: dict[str, str]
    condition: str
    outcome: str = "form"


def _build_removal_rules(suffixes: str) -> dict[str, str]:
    return dict.fromkeys(suffixes.split(), "")


# Fix-ups after removing a participle suffix: hop(p)ing -> hop, hoping -> hope, conflated -> conflate.
_PARTICIPLE_FIXUP_SQL = f"""
    CASE
        WHEN form != base THEN form
        WHEN form RLIKE '(at|bl|iz)$' THEN concat(form, 'e')
        WHEN form RLIKE '(bb|dd|ff|gg|mm|nn|pp|rr|tt)$' THEN left(form, length(form) - 1)
        WHEN length(form) <= w.r1 AND form RLIKE '{_SHORT_SYLLABLE_END}' THEN concat(form, 'e')
        ELSE form
    END
"""

# Suffix replacement rules for each Porter2 step.
_PLURAL_STEP = _SuffixStep(
    {"sses": "ss", "ied": "i", "ies": "i", "us": "us", "ss": "ss", "s": ""},
    f"ending != 's' OR base RLIKE '{_VOWEL}.'",
    "IF(ending LIKE 'ie_' AND length(base) < 2, concat(form, 'e'), form)",
)
_PARTICIPLE_STEP = _SuffixStep(
    {"eed": "ee", "eedly": "ee", **_build_removal_rules("ed edly ing ingly")},
    f"IF(ending LIKE 'eed%', length(base) >= w.r1, base RLIKE '{_VOWEL}')",
    _PARTICIPLE_FIXUP_SQL,
)
_LATER_STEPS = (
    _SuffixStep({"y": "i", "Y": "i"}, f"base RLIKE '.{_CONSONANT}$'"),
    _SuffixStep(
        {
            "tional": "tion",
            "enci": "ence",
            "anci": "ance",
            "abli": "able",
            "entli": "ent",
            "izer": "ize",
            "ization": "ize",
            "ational": "ate",
            "ation": "ate",
            "ator": "ate",
            "alism": "al",
            "aliti": "al",
            "alli": "al",
            "fulness": "ful",
            "ousli": "ous",
            "ousness": "ous",
            "iveness": "ive",
            "iviti": "ive",
            "biliti": "ble",
            "bli": "ble",
            "ogi": "og",
            "fulli": "ful",
            "lessli": "less",
            "li": "",
        },
        """length(base) >= w.r1
        AND (ending != 'ogi' OR base LIKE '%l')
        AND (ending != 'li' OR base RLIKE '[cdeghkmnrt]$')""",
    ),
    _SuffixStep(
        {
            "tional": "tion",
            "ational": "ate",
            "alize": "al",
            "icate": "ic",
            "iciti": "ic",
            "ical": "ic",
            **_build_removal_rules("ful ness ative"),
        },
        "length(base) >= IF(ending = 'ative', w.r2, w.r1)",
    ),
    _SuffixStep(
        _build_removal_rules(
            "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion"
        ),
        "length(base) >= w.r2 AND (ending != 'ion' OR base RLIKE '[st]$')",
    ),
    _SuffixStep(
        _build_removal_rules("e l"),
        f"""IF(
            ending = 'l',
            length(base) >= w.r2 AND base LIKE '%l',
            length(base) >= IF(base RLIKE '{_SHORT_SYLLABLE_END}', w.r2, w.r1)
        )""",
    ),
)

# Singularisation rules: irregular plurals, already singular words and suffix replacements.
_IRREGULAR_PLURALS = {
    "alumni": "alumnus",
    "bacteria": "bacterium",
    "cacti": "cactus",
    "criteria": "criterion",
    "curricula": "curriculum",
    "data": "datum",
    "fungi": "fungus",
    "lice": "louse",
    "lives": "life",
    "media": "medium",
    "men": "man",
    "mice": "mouse",
    "movies": "movie",
    "nuclei": "nucleus",
    "oxen": "ox",
    "phenomena": "phenomenon",
    "radii": "radius",
    "stimuli": "stimulus",
    "strata": "stratum",
    "ties": "tie",
    "pies": "pie",
    "lies": "lie",
}
_ALREADY_SINGULAR = (
    "abdomen|acumen|amen|andes|atlas|bias|canvas|chaos|cosmos|gas|lens|news|omen|ramen|regimen"
    "|series|species|specimen|yemen|yes"
)
_SINGULARISE_STEP = _SuffixStep(
    {
        "children": "child",
        "feet": "foot",
        "geese": "goose",
        "men": "man",
        "people": "person",
        "teeth": "tooth",
        "knives": "knife",
        "wives": "wife",
        "leaves": "leaf",
        "loaves": "loaf",
        "thieves": "thief",
        "alves": "alf",
        "elves": "elf",
        "wolves": "wolf",
        "yses": "ysis",
        "crises": "crisis",
        "theses": "thesis",
        "indices": "index",
        "matrices": "matrix",
        "vertices": "vertex",
        "buses": "bus",
        "statuses": "status",
        "viruses": "virus",
        "quizzes": "quiz",
        "shoes": "shoe",
        "oes": "o",
        "ches": "ch",
        "shes": "sh",
        "sses": "ss",
        "xes": "x",
        "ies": "y",
        "is": "is",
        "ss": "ss",
        "us": "us",
        "s": "",
    },
    "true",
)


def _map_lookup_sql(key: str, mapping: dict[str, str]) -> str:
    entries = ", ".join(f"'{source}', '{target}'" for source, target in mapping.items())
    return f"try_element_at(map({entries}), {key})"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _suffix_step_sql(step: _SuffixStep, word: str) -> str:
    """Build SQL that applies one suffix step to ``word``."""
    suffix_lengths = sorted({len(suffix) for suffix in step.endings}, reverse=True)
    when_clauses = " ".join(
        f"WHEN right({word}, {length}) IN ({', '.join(map(repr, step.endings))}) "
        f"THEN right({word}, {length})"
        for length in suffix_lengths
    )
    replace_sql = _let_sql(
        "form", f"concat(base, {_map_lookup_sql('ending', step.endings)})", step.outcome
    )
    base_sql = f"left({word}, length({word}) - length(ending))"
    conditional_sql = _let_sql(
        "base", base_sql, f"IF({step.condition}, {replace_sql}, {word})"
    )
    return _let_sql(
        "ending",
        f"CASE {when_clauses} END",
        f"IF(ending IS NULL, {word}, {conditional_sql})",
    )


def _transform_words(df: DataFrame, words_col: str, element_sql: str) -> DataFrame:
    """Apply ``element_sql`` to each element ``w`` of an array column."""
    return df.withColumn(words_col, expr(f"transform({words_col}, w -> {element_sql})"))


def _region_start_sql(prefix_pattern: str) -> str:
    return f"length(ifnull(regexp_substr(form, '^{prefix_pattern}'), form))"


class EnglishStemmer(ArrayStemmer):
    """Stemmer for lower-case English tokens that needs no external rule table."""

    def stem(self, df: DataFrame, words_col: str) -> DataFrame:
        # Between steps, each word is a struct of its current form, region offsets and any fixed stem.
        def build_state_sql(form_sql: str, fixed_sql: str = "w.fixed") -> str:
            return f"struct({form_sql} AS form, w.r1 AS r1, w.r2 AS r2, {fixed_sql} AS fixed)"

        strip_apostrophes_sql = """regexp_replace(w, "^'|'s'?$|'$", '')"""
        initial_state_sql = f"""struct(
            form AS form,
            {_region_start_sql(_FIRST_REGION)} AS r1,
            {_region_start_sql(_FIRST_REGION + _SYLLABLE)} AS r2,
            IF(length(w) < 3, w, {_map_lookup_sql("w", _STEM_EXCEPTIONS)}) AS fixed
        )"""
        fixed_stem_sql = (
            f"ifnull(w.fixed, IF(w.form IN {_INVARIANT_FORMS}, w.form, NULL))"
        )
        for element_sql in (
            _let_sql(
                "form",
                f"regexp_replace({strip_apostrophes_sql}, '(^|{_VOWEL})y', '$1Y')",
                initial_state_sql,
            ),
            build_state_sql(_suffix_step_sql(_PLURAL_STEP, "w.form")),
            build_state_sql(
                _suffix_step_sql(_PARTICIPLE_STEP, "w.form"), fixed_stem_sql
            ),
            *(
                build_state_sql(_suffix_step_sql(step, "w.form"))
                for step in _LATER_STEPS
            ),
            "ifnull(w.fixed, replace(w.form, 'Y', 'y'))",
        ):
            df = _transform_words(df, words_col, element_sql)
        return with_column_evaluated_once(df, words_col, col(words_col))

    def singularise(self, df: DataFrame, words_col: str) -> DataFrame:
        unchanged_sql = f"regexp_substr(w, '^({_ALREADY_SINGULAR})$')"
        irregular_sql = _map_lookup_sql("w", _IRREGULAR_PLURALS)
        regular_sql = _suffix_step_sql(_SINGULARISE_STEP, "w")
        return _transform_words(
            df, words_col, f"coalesce({irregular_sql}, {unchanged_sql}, {regular_sql})"
        )


def with_stem(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the Porter2 stem of the lower-case word in ``input_col`` as ``output_col``."""
    stemmed_df = EnglishStemmer().stem(
        df.withColumn(output_col, array(input_col)), output_col
    )
    return stemmed_df.withColumn(output_col, get(output_col, 0))


def with_singular(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add the singular form of the lower-case noun in ``input_col`` as ``output_col``."""
    singular_df = EnglishStemmer().singularise(
        df.withColumn(output_col, array(input_col)), output_col
    )
    return singular_df.withColumn(output_col, get(output_col, 0))
