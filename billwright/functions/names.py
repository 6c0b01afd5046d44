"""Employee names on subcontractor lines: company detection and name splitting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from billwright.functions.text import collapse_spaces

# Last words that mark a company name, compared ignoring case, trailing period allowed.
COMPANY_ENDINGS = [
    "llc", "inc", "group", "service", "services", "consulting", "corporation", "corp",
    "company", "co", "associate", "associates", "partner", "partners", "solution",
    "solutions", "staffing", "security",
]

# Phrases anywhere in the text that mark a non-person charge line, as regexes ignoring case.
COMPANY_PHRASES = [r"special buyback", r"vacation.*buyback", r"credit hours"]

# Characters or fragments that never occur in a person's name.
COMPANY_FRAGMENTS = ["(", ")", "@", "-credit"]

# Name suffixes kept on the surname in ``Last, First`` form.
NAME_SUFFIX = r"(?i)\s+(Jr\.?|Sr\.?|III|II|IV)$"


def is_company_name(col: Column | str) -> Column:
    """True when the name text names a company rather than a person."""
    name = collapse_spaces(col)
    lower = F.lower(name)
    words = F.split(name, " ")
    last_word = F.regexp_replace(F.lower(F.try_element_at(words, F.lit(-1))), r"\.$", "")
    by_ending = last_word.isin(COMPANY_ENDINGS)
    by_phrase = F.lit(False)
    for phrase in COMPANY_PHRASES:
        by_phrase = by_phrase | lower.rlike(phrase)
    by_fragment = F.lit(False)
    for frag in COMPANY_FRAGMENTS:
        by_fragment = by_fragment | (F.instr(lower, frag) > 0)
    long_words = F.filter(words, lambda w: F.length(w) > 2)
    shouting = (~name.contains(",")) & (F.size(words) >= 3) & F.forall(
        long_words, lambda w: w == F.upper(w))
    return F.when(name.isNull() | (name == ""), F.lit(None).cast("boolean")).otherwise(
        by_ending | by_phrase | by_fragment | shouting)


def split_person_name(col: Column | str) -> Column:
    """Struct of ``last_name``, ``first_name``, ``middle_initial``.

    ``Last, First M`` keeps a ``Jr``/``Sr``/``II``/``III``/``IV`` suffix on the
    surname; in ``First [Middle...] Last [M]`` it is a word like any other. Companies keep the whole
    text as the surname.
    """
    name = collapse_spaces(col)
    company = is_company_name(name)
    suffix = F.regexp_extract(name, NAME_SUFFIX, 1)
    core = F.regexp_replace(name, NAME_SUFFIX, "")
    has_comma = name.contains(",")

    before = F.trim(F.substring_index(core, ",", 1))
    return _assemble(name, company, suffix, core, has_comma, before)


def _initial(token: Column) -> Column:
    bare = F.regexp_replace(token, r"\.", "")
    return F.when((F.length(bare) >= 1) & (F.length(bare) <= 2), bare)


def _assemble(name, company, suffix, core, has_comma, before):
    after = F.trim(F.regexp_replace(core, r"^[^,]*,", ""))
    after_words = F.filter(F.split(after, " "), lambda w: w != "")
    comma_first = F.try_element_at(after_words, F.lit(1))
    comma_initial = F.when(F.size(after_words) >= 2,
                           _initial(F.try_element_at(after_words, F.lit(-1))))
    comma_last = F.when(suffix != "", F.concat_ws(" ", before, suffix)).otherwise(before)

    words = F.filter(F.split(name, " "), lambda w: w != "")
    n = F.size(words)
    plain_first = F.try_element_at(words, F.lit(1))
    plain_initial = F.when(n >= 3, _initial(F.try_element_at(words, F.lit(-1))))
    between = F.array_join(F.slice(words, 2, F.greatest(n - 2, F.lit(1))), " ")
    rest = F.array_join(F.slice(words, 2, F.greatest(n - 1, F.lit(1))), " ")
    plain_last = F.when(n < 2, F.lit(None).cast("string")).when(
        plain_initial.isNotNull(), between).otherwise(rest)

    empty = name.isNull() | (name == "")
    null_s = F.lit(None).cast("string")
    last = (F.when(empty, null_s).when(company, name)
            .when(has_comma, F.when(comma_last == "", null_s).otherwise(comma_last))
            .otherwise(plain_last))
    first = (F.when(empty | company, null_s)
             .when(has_comma, comma_first).otherwise(plain_first))
    initial = (F.when(empty | company, null_s)
               .when(has_comma, comma_initial).otherwise(plain_initial))
    return F.struct(last.alias("last_name"), first.alias("first_name"),
                    initial.alias("middle_initial"))
