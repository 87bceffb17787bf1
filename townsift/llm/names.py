"""Person name detection from corpus word statistics, using only built-in Spark functions.

Two consecutive capitalised words are a name if they follow a title or the first is a given name. Given names are
learned from the corpus: a word qualifies if it starts such pairs more often than it appears in lower case, and
those pairs do not mostly follow an article or a preposition of place. Capitalisation seen only at the start of a
sentence is not evidence, so such a pair must also be spelled unlike the corpus's common words. A name learned from
one document is then also detected in others, where it is written in upper case or surname first.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from townsift.llm.rows import stored
from townsift.operators.skew import salted_join

FEMALE = "female"
MALE = "male"
SURNAME = "surname"

GivenNames = Mapping[tuple[str, str], Sequence[str]]

# Common given names by script and gender. Used as surrogates, and recognised as names without corpus evidence.
GIVEN_NAMES: GivenNames = {
    ("latin", "female"): (
        "Alice Amanda Anna Barbara Camille Carmen Catherine Claire Elena Elizabeth Emily Emma Hannah Isabel Jane "
        "Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Michelle Monika "
        "Nancy Nathalie Olivia Patricia Rachel Sabine Sarah Sophie Susan Ursula"
    ).split(),
    ("latin", "male"): (
        "Andrew Anthony Antonio Bob Brian Carlos Charles Christopher Daniel David Edward François George Hans "
        "Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel "
        "Nicolas Paul Peter Pierre Richard Robert Stefan Steven Thomas William"
    ).split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("greek", "male"): "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Χρήστος".split(),
}
# Honorifics by the gender they imply. A capitalised word that follows one is a name.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Señora Sra Госпожа".split(),
    MALE: "Mr Herr Monsieur Señor Sr Господин".split(),
    None: "Dr Prof Professor".split(),
}
# Lower-case particles that can appear within a name.
PARTICLES = "van von der den de del della di da du la le al el bin ibn ten ter".split()
# Words that start a sentence or greeting. Never part of a name, even if the corpus is too small to learn that.
SENTENCE_STARTERS = (
    "The This That And But Or If When While After Before Then Today Yesterday In On At To For From With By Of As"
    " Is Was It We You They She His Her Our Dear Hello Hi Thanks Ask Call Contact"
).split()
# Articles and prepositions that suggest the following capitalised pair is an object or a place.
ARTICLES = "the The a an in at near der die das le la les el los".split()
# Words that mark a capitalised sequence as the name of an organisation, a place or a work.
NON_PERSON_WORDS = (
    "Inc Ltd Corp Company Group Bank University College School Institute Hospital Museum Foundation Department"
    " Street Road Avenue City County State States Kingdom Republic River Island Airport License Licence Version"
).split()
# The most common Chinese surnames, and the context words that precede or follow a Chinese name.
HAN_SURNAMES = "王李张刘陈杨黄赵吴周徐孙马朱胡郭何高林罗郑梁谢宋唐许韩冯邓曹彭曾肖田董袁潘蒋蔡余杜叶程苏魏吕丁沈張劉陳楊黃趙吳孫"
HAN_LEADS = "姓名|联系人|我叫"
HAN_TAILS = "先生|女士|小姐|老师|医生|的?电话|的?手机|的?邮箱"
# Case endings of Russian names, keyed by the form each takes after a stem ending in a hard consonant.
RUSSIAN_ENDINGS = {
    "": "й|ь|(?<=[сц]к)ий",
    "а": "а|я|(?<=[сц]к)(?:ая|ого)",
    "у": "у|ю|(?<=[сц]к)(?:ому|ую)",
    "е": "е",
    "ы": "ы|и",
    "ой": "ой|(?<=[иьшж])ей",
    "ом": "ом|ем",
    "ым": "ым|(?<=[сц]к)им",
}


def _regex_alternation(words: Iterable[str]) -> str:
    return f"(?:{'|'.join(words)})"


CAPITALISED = r"(?:\p{Lu}['’])?\p{Lu}[\p{Lu}\p{Ll}]++(?:-\p{Lu}[\p{Lu}\p{Ll}]++)?"

_TITLE = _regex_alternation(title for titles in TITLES.values() for title in titles)
_WORD = rf"(?=\p{{Lu}})(?!(?iu:{_TITLE}|{_regex_alternation(SENTENCE_STARTERS)})(?!\p{{L}})){CAPITALISED}"
_NEXT_WORD = rf"(?: \p{{Lu}}\.){{0,2}}(?: |(?: {_regex_alternation(PARTICLES)}){{1,2}}[ -]){_WORD}"
_HONORIFIC_PREFIX = rf"(?:(?iu:{_TITLE})\.? ){{1,3}}+"
# Start with a cheap lookahead for a second capital, which rejects nearly every sentence-initial word.
_CAPITALISED_SEQUENCE = (
    rf"(?=\p{{Lu}}\S{{0,64}}+ (?:\p{{Ll}}{{2,5}}+[ -]){{0,2}}+\p{{Lu}})"
    rf"(?:{_HONORIFIC_PREFIX}{_WORD}(?:{_NEXT_WORD})*+|{_WORD}(?:(?:{_NEXT_WORD})++|, {_WORD}(?!{_NEXT_WORD})))"
)
_HAN_NAME = (
    rf"(?=[{HAN_SURNAMES}])(?:(?<=(?:{HAN_LEADS})[:： ]?)\p{{IsHan}}{{2,3}}?(?!\p{{IsHan}})"
    rf"|\p{{IsHan}}{{2,3}}?(?={HAN_TAILS}|[ ,，:：(（]{{0,2}}(?:电话|手机|\+\d|1[3-9]\d[ -]?\d{{4}})))"
)
_LOWER_CASE_WORD = r"(?<!\S)\p{Ll}++(?=\p{P}*+(?!\S))"
_RUSSIAN_STEM = r"(?<=\p{IsCyrillic}{2})"


def has_name_candidate(text: Column) -> Column:
    """Return whether the text contains a sequence of capitalised words or a Chinese name."""
    return text.rlike(_CAPITALISED_SEQUENCE) | (F.size(extract_han_names(text)) > 0)


def extract_han_names(text: Column) -> Column:
    """Extract distinct Chinese names next to a context word or phone number, each sorted before its prefixes."""
    matches = F.sort_array(
        F.array_distinct(F.regexp_extract_all(text, F.lit(_HAN_NAME), 0)), asc=False
    )
    return F.when(text.rlike("[一-鿿]"), matches).otherwise(F.array())


def stem(word: Column) -> Column:
    """Normalise a name by lower-casing it and stripping any Russian case ending."""
    return F.regexp_replace(
        F.lower(word),
        rf"{_RUSSIAN_STEM}{_regex_alternation(RUSSIAN_ENDINGS.values())}\z",
        "",
    )


def get_inflection_suffix(word: Column) -> Column:
    """Return the suffix that inflects another stem to this word's grammatical case and gender."""
    longest_first = sorted(RUSSIAN_ENDINGS, key=len, reverse=True)
    matches = (
        F.lower(word).rlike(rf"{_RUSSIAN_STEM}(?:{RUSSIAN_ENDINGS[ending]})\z")
        for ending in longest_first
    )
    return F.coalesce(*map(F.when, matches, longest_first), F.lit(""))


def extract_person_names(
    texts: DataFrame, corpus: DataFrame, given_names: GivenNames
) -> DataFrame:
    """Extract name words from ``text`` as rows of document ``number``, :func:`stem` (``value``) and a ``role`` vote.

    For a given name the vote is ``female`` or ``male``, inferred from ``given_names``, a title or the word's suffix.
    These are in decreasing order of confidence, which the vote's ``weight`` reflects.
    """
    pairs = stored(_extract_name_pairs(texts))
    word_stats = stored(_compute_word_stats(pairs, corpus, given_names))
    for side in ("first", "second"):
        side_stats = word_stats.select(
            F.col("word").alias(side), F.struct("*").alias(f"{side}_use")
        )
        pairs = stored(salted_join(pairs, side_stats, side, "left", deal_by=["number"]))
    first = F.col("first_use")
    second = F.col("second_use")
    is_plain = F.col("plain")
    # Accept an ambiguous given name if the surname is distinctive or it is capitalised mid-sentence.
    has_evidence = F.when(
        first["ordinary"], F.col("inside") & ~second["ordinary"]
    ).otherwise(second["foreign"])
    is_likely_name = first["given"] | is_plain & has_evidence & ~first["of_things"]
    person_pairs = pairs.where(F.col("titled") | is_likely_name & ~F.col("thing"))

    suffix_gender = F.when(
        F.col("first").rlike(r"(?:[aаяαη]h?|ie|[iy]ne|(?:tt|nn|ll)e|ko)\z"), FEMALE
    ).otherwise(MALE)
    weight = (
        F.when(first["listed"].isNotNull(), 10**6)
        .when(F.col("gender").isNotNull(), 100)
        .otherwise(1)
    )
    is_surname = F.col("titled") | is_plain | ~second["ordinary"]
    votes = [
        (F.col("first"), F.coalesce(first["listed"], "gender", suffix_gender), weight),
        (
            F.when(is_surname, F.col("second")),
            F.coalesce(second["listed"], F.lit(SURNAME)),
            F.lit(1),
        ),
    ]
    vote_structs = F.array(
        *(
            F.struct(stem(v).alias("value"), r.alias("role"), w.alias("weight"))
            for v, r, w in votes
        )
    )
    han_votes = texts.select(
        "number", F.explode(extract_han_names(F.col("text"))), F.lit(SURNAME), F.lit(1)
    )
    return (
        person_pairs.select("number", F.inline(vote_structs))
        .where(F.col("value").isNotNull())
        .union(han_votes)
    )


def _extract_name_pairs(texts: DataFrame) -> DataFrame:
    """Extract pairs of adjacent capitalised words with context features, lower-cased and given name ``first``."""
    matches = F.regexp_extract_all(
        "text",
        F.lit(rf"(?<![\p{{L}}0-9])(?:(?:\p{{Ll}}++,?|The) )?{_CAPITALISED_SEQUENCE}"),
        0,
    )
    span = F.col("run")
    words = F.col("words")
    position = F.col("place")
    name = F.regexp_replace(span, r"\A\p{Ll}++,? ", "")
    is_surname_first = name.contains(",")
    tokens = F.regexp_extract_all(name, F.lit(rf"(?<!\p{{L}}){_WORD}"), 0)
    title_genders = (
        F.when(name.rlike(rf"\A(?iu:{_regex_alternation(TITLES[gender])})\.? "), gender)
        for gender in (FEMALE, MALE)
    )
    spans = texts.select("number", F.explode(matches).alias("run")).select(
        "number",
        F.transform(
            F.when(is_surname_first, F.reverse(tokens)).otherwise(tokens),
            lambda word: F.lower(word),
        ).alias("words"),
        name.rlike(rf"\A{_HONORIFIC_PREFIX}").alias("titled"),
        F.coalesce(*title_genders).alias("gender"),
        (~is_surname_first & ~name.rlike(r"\p{Lu}{2}")).alias("plain"),
        span.rlike(rf"\A{_regex_alternation(ARTICLES)} ").alias("after_article"),
        span.rlike(r"\A\p{Ll}").alias("after_word"),
        name.rlike(rf" {_regex_alternation(NON_PERSON_WORDS)}(?!\p{{L}})").alias(
            "thing"
        ),
    )
    padded = F.when(
        F.size(words) == 1, F.array_prepend(words, F.lit(None).cast("string"))
    ).otherwise(words)
    is_mid_sentence = (
        F.col("after_word") & ~F.col("after_article") & (F.size(words) == 2)
    )
    spans = spans.withColumns(
        {
            "inside": is_mid_sentence,
            "plain": F.col("plain") & (F.size(words) <= 4),
            "words": padded,
        }
    )
    bigrams = F.arrays_zip(
        *(F.slice(words, start, F.size(words) - 1) for start in (1, 2))
    )
    pairs = spans.select("*", F.posexplode(bigrams).alias("place", "pair"))
    pair_cols = {
        "first": F.col("pair")["0"],
        "second": F.col("pair")["1"],
        "gender": F.when(position == 0, F.col("gender")),
    }
    return (
        pairs.withColumns(pair_cols)
        .drop("words", "pair")
        .where(~F.col("first").eqNullSafe(F.col("second")))
    )


def _compute_word_stats(
    pairs: DataFrame, corpus: DataFrame, given_names: GivenNames
) -> DataFrame:
    """Compute corpus-level features for each word that occurs in a pair.

    A word is ``ordinary`` if it is mostly lower case, ``foreign`` if it has a character trigram that no lower-case
    word has, ``of_things`` if its pairs mostly follow an article, and ``given`` if it is a given name.
    """
    stats = pairs.select(
        "*", F.posexplode(F.array("first", "second")).alias("side", "word")
    )
    is_leading = F.col("plain") & (F.col("side") == 0)
    stats = stats.where(F.col("word").isNotNull()).groupBy("word")
    stats = stored(
        stats.agg(
            F.count_if("plain").alias("capitalised"),
            F.count_if(is_leading).alias("leading"),
            F.count_if(is_leading & F.col("after_article")).alias("after_article"),
            F.max(is_leading & (F.col("after_word") | F.col("titled"))).alias(
                "attested"
            ),
        )
    )
    lowercase_words = corpus.select(
        F.explode(F.regexp_extract_all("text", F.lit(_LOWER_CASE_WORD), 0)).alias(
            "word"
        )
    )
    vocabulary = stored(lowercase_words.groupBy("word").count())
    known_trigrams = stored(_explode_trigrams(vocabulary).select("trigram").distinct())
    unseen_trigrams = salted_join(
        _explode_trigrams(stats), known_trigrams, "trigram", "left_anti"
    )
    foreign_words = unseen_trigrams.select(
        "word", F.lit(True).alias("foreign")
    ).distinct()
    stats = (
        stats.join(vocabulary, "word", "left")
        .join(foreign_words, "word", "left")
        .fillna(False, "foreign")
    )
    is_common_word = F.coalesce(F.col("count") >= F.col("capitalised"), F.lit(False))
    # Allow for a few incidental occurrences after an article, as in "the Sharma report".
    is_non_person = 2 * F.col("after_article") > F.col("leading") + 3
    listed_genders = (
        F.when(stem(F.col("word")).isin([stem(F.lit(name)) for name in names]), gender)
        for (_, gender), names in given_names.items()
    )
    stats = stats.withColumn(
        "listed", F.coalesce(*listed_genders, F.lit(None).cast("string"))
    )
    is_learned_name = (
        (F.col("attested") | F.col("foreign") & (F.col("leading") > 0))
        & ~is_common_word
        & ~is_non_person
    )
    features = {
        "ordinary": is_common_word,
        "of_things": is_non_person,
        "given": F.col("listed").isNotNull() | is_learned_name,
    }
    return stats.withColumns(features).select("word", "listed", "foreign", *features)


def _explode_trigrams(words: DataFrame) -> DataFrame:
    return words.select(
        "word",
        F.explode(F.regexp_extract_all("word", F.lit("(?=(...))"), 1)).alias("trigram"),
    )
