"""Generate a synthetic value of the same kind for each PII entity, using Spark built-in functions.

Generation is seeded by a keyed hash of the entity. Surrogates that collide with each other or with a real value
are regenerated, so the mapping from entities to surrogates is one-to-one.
"""

import hmac
import re
from functools import reduce
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.llm.entities import iban, with_luhn_digit
from townsift.llm.names import FEMALE, HAN_SURNAMES, MALE, GivenNames
from townsift.llm.rows import stored
from townsift.operators.skew import salted_join

ENTITY_KEY_COLUMNS = ["kind", "value"]
MAX_ATTEMPTS = 64

# After this many consecutive collisions, treat the format as saturated and lengthen the surrogate by one symbol.
_ATTEMPTS_PER_LENGTH = 4
# Names collide often, so each attempt generates several candidates of increasing length.
_NAMES_PER_ATTEMPT = 8
# Characters that are common in Chinese given names of both genders.
_HAN_GIVEN_NAME_CHARS = "华明文平安宁晨宇嘉欣子涵清云海林春秋立新思远乐天"


class _WritingSystem(NamedTuple):
    """A script's detection regex, consonants, vowels and synthetic name suffixes. Russian suffixes are uninflected."""

    letters: str
    consonants: str
    vowels: str
    female: str
    male: str
    surname: str


_WRITING_SYSTEMS = {
    "cyrillic": _WritingSystem(
        r"\p{IsCyrillic}", "бвгдзклмнпрстф", "аеиоу", "лин", "слав", "нов"
    ),
    "greek": _WritingSystem(
        r"\p{IsGreek}", "βγδζθκλμνπρτφχ", "αειο", "νη", "κος", "τος"
    ),
    "latin": _WritingSystem(r"\p{L}", "bcdfghklmnprstvw", "aeiou", "lina", "bert", "n"),
}


def generate_surrogates(
    entities: DataFrame, reserved_df: DataFrame, key: str, given_names: GivenNames
) -> DataFrame:
    """Generate a unique ``surrogate`` for each ``kind`` and ``value``, excluding the values in ``reserved_df``.

    Name entities also have a ``role``. On a collision, the smallest value keeps the surrogate and the others retry.
    """
    pending_df = entities
    reserved_df = reserved_df.toDF("kind", "surrogate")
    assigned_dfs = []
    for attempt in range(MAX_ATTEMPTS):
        secret = hmac.digest(key.encode(), str(attempt).encode(), "sha256").hex()
        seeded_df = pending_df.withColumn(
            "seed", F.sha2(F.concat_ws("\n", F.lit(secret), *ENTITY_KEY_COLUMNS), 256)
        )
        candidates_df = stored(
            _generate_candidates(
                seeded_df,
                attempt // _ATTEMPTS_PER_LENGTH,
                {} if attempt > 1 else given_names,
            )
        )
        available_df = salted_join(
            candidates_df, reserved_df, ["kind", "surrogate"], "left_anti"
        )
        selected_df = available_df.groupBy(*ENTITY_KEY_COLUMNS).agg(
            F.min_by("surrogate", "choice").alias("surrogate")
        )
        assigned_dfs.append(
            stored(
                selected_df.groupBy("kind", "surrogate").agg(
                    F.min("value").alias("value")
                )
            )
        )
        pending_df = stored(
            pending_df.join(assigned_dfs[-1], ENTITY_KEY_COLUMNS, "left_anti")
        )
        reserved_df = reserved_df.union(assigned_dfs[-1].drop("value"))
        if pending_df.isEmpty():
            return reduce(DataFrame.unionByName, assigned_dfs)
    raise RuntimeError(
        "the corpus has more entities of one kind than there are surrogates for"
    )


def _generate_candidates(
    entities: DataFrame, extra_length: int, given_names: GivenNames
) -> DataFrame:
    """Generate ``surrogate`` candidates from each entity's ``seed``, numbered by ``choice``."""
    kind = F.col("kind")
    value = F.col("value")
    scrambled = F.col("scrambled")
    house_number = F.translate(F.substring_index(scrambled, " ", 1), "0", "1")
    surrogate = (
        F.when(
            kind == "name",
            F.coalesce(
                _sample_given_name(given_names),
                _generate_han_name(extra_length),
                "invented",
            ),
        )
        .when(
            kind == "address",
            F.concat_ws(
                " ",
                house_number,
                F.initcap("invented"),
                F.substring_index(value, " ", -1),
            ),
        )
        .when(
            kind == "ipv4",
            F.concat_ws(
                ".",
                _random_index(223, F.lit(0)) + 1,
                *(_random_index(256, F.lit(n)) for n in (1, 2, 3)),
            ),
        )
        .when(
            kind == "email",
            F.regexp_replace(
                scrambled, F.lit(r"[^.]+\z"), F.substring_index(value, ".", -1)
            ),
        )
        .when(
            kind == "card",
            with_luhn_digit(
                F.concat(F.left(value, F.lit(2)), F.substr(scrambled, F.lit(4)))
            ),
        )
        .when(
            kind == "iban", iban(F.left(value, F.lit(2)), F.substr(scrambled, F.lit(5)))
        )
        .otherwise(scrambled)
    )
    candidate_index = F.explode(
        F.sequence(
            F.lit(0), F.when(kind == "name", _NAMES_PER_ATTEMPT - 1).otherwise(0)
        )
    )
    templates = entities.withColumn("choice", candidate_index).withColumns(
        {
            "seed": F.concat_ws("\n", "seed", "choice"),
            "template": F.concat(
                F.repeat(F.left(value, F.lit(1)), extra_length), value
            ),
            "is_hex": value.rlike(r"\A[\p{XDigit}:]+\z"),
        }
    )
    source_name = F.when(kind == "name", value).when(
        kind == "address", F.split_part(value, F.lit(" "), F.lit(2))
    )
    generated_columns = {
        "scrambled": F.when(kind != "name", _randomize_template()),
        "invented": _generate_synthetic_name(source_name, extra_length),
    }
    return templates.withColumns(generated_columns).select(
        *ENTITY_KEY_COLUMNS, "choice", surrogate.alias("surrogate")
    )


def _random_index(upper_bound: int | Column, *salts: Column) -> Column:
    return F.pmod(F.xxhash64("seed", *salts), F.lit(upper_bound)).cast("int")


def _pick(alphabet: str | Column, *salts: Column) -> Column:
    return F.substr(
        F.lit(alphabet), _random_index(F.length(F.lit(alphabet)), *salts) + 1, F.lit(1)
    )


def _randomize_template() -> Column:
    """Replace each digit or letter in ``template`` with a random one of the same script and case."""

    def randomize_char(char: Column, position: Column) -> Column:
        alphabet = F.when(char.between("0", "9"), digits)
        for letters in (ascii_lowercase, ascii_uppercase):
            allowed_letters = F.when(F.col("is_hex"), letters[:6]).otherwise(letters)
            alphabet = alphabet.when(
                char.between(letters[0], letters[-1]), allowed_letters
            )
        for script in _WRITING_SYSTEMS.values():
            alphabet = alphabet.when(
                char.rlike(script.letters), script.consonants + script.vowels
            )
        # Punctuation in a secret is also sensitive, so mask all of it except internal separators.
        alphabet = alphabet.when(
            (F.col("kind") == "secret") & ((position == 0) | ~char.isin("-", "_", ".")),
            digits,
        )
        return _pick(alphabet.otherwise(char), position)

    return F.array_join(F.transform(F.split("template", ""), randomize_char), "")


def _sample_given_name(given_names: GivenNames) -> Column:
    """Sample a real given name matching the entity's script and gender. Russian names need a hard stem to inflect."""
    candidates = []
    for (script, gender), names in given_names.items():
        stems = [name.lower() for name in names]
        if script == "cyrillic":
            stems = [
                stem_match[1]
                for name in stems
                if (stem_match := re.fullmatch("(.*[вднр])а?", name))
            ]
        if stems:
            matches_entity = F.col("value").rlike(rf"\p{{Is{script}}}") & (
                F.col("role") == gender
            )
            candidates.append(
                F.when(
                    matches_entity,
                    F.split(F.lit(" ".join(stems)), " ")[_random_index(len(stems))],
                )
            )
    return F.coalesce(*candidates, F.lit(None))


def _generate_han_name(extra_length: int) -> Column:
    positions = F.sequence(
        F.lit(2), F.length("value") + F.expr("int(choice / 4)") + extra_length
    )
    given_name = F.array_join(
        F.transform(positions, lambda position: _pick(_HAN_GIVEN_NAME_CHARS, position)),
        "",
    )
    return F.when(
        F.col("value").rlike(r"\p{IsHan}"), F.concat(_pick(HAN_SURNAMES), given_name)
    )


def _generate_synthetic_name(source_name: Column, extra_length: int) -> Column:
    """Generate a pronounceable name of similar length, with the same script and hyphens and a role-specific suffix."""

    def generate_name_part(part: Column, part_index: Column) -> Column:
        num_syllables = (
            F.greatest(F.lit(2), (F.length(part) / 2).cast("int") - 1)
            + F.expr("int(choice / 2)")
            + extra_length
        )
        role = F.col("role")
        positions = F.sequence(
            F.when(role.isin(FEMALE, MALE), 2).otherwise(1), num_syllables
        )

        def generate_for_script(script: _WritingSystem) -> Column:
            def generate_syllable(position: Column) -> Column:
                return F.concat(
                    _pick(script.consonants, part_index, position),
                    _pick(script.vowels, part_index, -position),
                )

            suffix = F.when(role == FEMALE, script.female).when(
                role == MALE, script.male
            )
            # Greek feminine surnames use the genitive of the masculine form.
            suffix = suffix.when(part.rlike(r"[\p{IsGreek}&&[^ς]]\z"), "του").otherwise(
                script.surname
            )
            return F.when(
                part.rlike(script.letters),
                F.concat(
                    F.array_join(F.transform(positions, generate_syllable), ""), suffix
                ),
            )

        return F.coalesce(*map(generate_for_script, _WRITING_SYSTEMS.values()))

    return F.array_join(F.transform(F.split(source_name, "-"), generate_name_part), "-")
