"""Detects personal names and generates surrogates of the same script and gender.

A name is a sequence of capitalised words that begins with a title or a known given name, ends in a known or typical
surname, or is adjacent to a speech verb. This module only builds regular expressions and Spark expressions.
"""

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetlens.llm.entities import WORD_START, RandomDraw, keyed_seed

NamePools = Mapping[tuple[str, str], Sequence[str]]

# Common given names by Unicode script and gender.
GIVEN_NAMES: NamePools = {
    group: tuple(names.split())
    for group, names in {
        (
            "Latin",
            "female",
        ): """Aisha Alice Amanda Amelia Amy Ana Angela Ann Anna Anne Barbara Camille Carmen Caroline
            Catherine Charlotte Christine Claire Claudia Deborah Diana Elena Elizabeth Emily Emma Eva Fatima Hannah
            Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucía Margaret Maria María Marie
            Martha Mary Melissa Michelle Monika Nancy Nathalie Nicole Olivia Patricia Priya Rachel Rebecca Sabine
            Sandra Sarah Sofia Sophie Stephanie Susan Ursula""",
        (
            "Latin",
            "male",
        ): """Adam Ahmed Albert Alejandro Alexander Ali Andreas Andrew Anthony Antonio Benjamin Bob
            Brian Carlos Charles Christopher Daniel David Donald Edward Emmanuel Eric François George Hans Henry Ivan
            Jacques James Javier Jean John José Joseph Juan Jürgen Kevin Klaus Louis Luis Manuel Marco Matthew Michael
            Miguel Mohammed Nicolas Omar Patrick Paul Pedro Peter Pierre Rahul Richard Robert Ronald Samuel Stefan
            Stephen Steven Thomas William Wolfgang""",
        (
            "Cyrillic",
            "female",
        ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        (
            "Cyrillic",
            "male",
        ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
        (
            "Greek",
            "male",
        ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
    }.items()
}
# Common surnames that are not also ordinary words, and suffixes that identify many other surnames.
_SURNAMES = """Bernard Chen Davies Davis Dubois Evans Fischer Garcia García Jones Khan Kim Kumar Lopez López Meyer Moore
    Müller Nguyen Patel Perez Pérez Roberts Rossi Sato Schmidt Schneider Silva Singh Smith Suzuki Taylor Wagner Wang
    Williams Zhang""".split()
_SURNAME_ENDING = "(?<=[lmnrsk])(?<!Per|Les|Crim)s[oe]n|sk[iy]|[oe]va|mann|berg|stein|(?<=[dgnrh]|gu)ez|[оеё]ва?|ский"
# Capitalised words excluded from names: sentence openers, salutations, and place or organisation suffixes.
_STOPWORDS = """A About After All Also An And Are As At Because Before But By Dear For From Hello Her Here Hi His How
    However If In Is It Its He Later Meanwhile My No Not Now Of On Or Our Please Regards Sincerely She So Sorry Thanks
    That The Their Then There These They This To Today Was We Well What When Where While Who Why With Yes Yesterday You
    Your Das Der Die Und El La Las Le Les Los Un Une
    Avenue College Company Foundation Hospital Inc Institute Ltd Road School Street University""".split()
_TITLES = {
    "female": r"(?:Mrs|MRS|Ms|Mme|Mlle|Sra)\.?|Miss|Frau|Madame|Señora|[Гг](?:-жа|оспожа)|[Κκ]υρία",
    "male": r"(?:Mr|Sr)\.?|MR\.|Sir|Herrn?|Monsieur|Señor|[Гг](?:-н|осподин)|[Κκ]ύριος",
    "": r"(?:Dr|Prof)\.?|DR\.",
}
_TITLE = f"(?:{'|'.join(_TITLES.values())})"
_PARTICLE = "van der|van|von|de la|de|di|da|bin"
_SPEECH_VERBS = "said|says|told|wrote"
# Gender-marking suffixes of Slavic and Greek surnames, and the suffixes of most female given names.
_GENDER_ENDING = r"(?<=..)(?:[oe]v[aá]?|sk(?:i|y|aya|a)|[оеё]ва?|ина?|ск(?:ий|ая)|[οό]ς|ο[υύ]|[ηήαά]ς?)$"
_FEMALE_ENDING = "(?:a|ine|ette|elle|ie|[аяαάηή])$"
# Common Chinese surnames, and the honorifics that follow a name in Chinese and Japanese.
_HAN_SURNAMES = "王李张張刘劉陈陳杨楊黄赵吴周徐孙朱胡郭何林罗郑梁宋唐韩佐鈴田渡伊"
_HAN_HONORIFICS = "先生|女士|小姐|太太|教授|医生|老师|博士|さん|様"


def build_alternation(words: Iterable[str]) -> str:
    """Build a regex matching any of ``words``, grouped by first character so that only one group is tried."""
    by_initial = groupby(sorted(set(words)), key=lambda word: word[0])
    branches = [
        f"{re.escape(initial)}(?:{'|'.join(re.escape(word[1:]) for word in group)})"
        for initial, group in by_initial
    ]
    return f"(?:{'|'.join(branches) or '(?!)'})"


def _alternation_with_uppercase(words: Sequence[str]) -> str:
    return build_alternation([*words, *map(str.upper, words)])


_WORD_END = r"(?![\p{LC}\p{N}])"
_MIXED_CASE_PART = r"(?:\p{Lu}['’]|Ma?c)?\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)*+"
NAME_PART = rf"(?:{_MIXED_CASE_PART}|(?:\p{{Lu}}['’])?\p{{Lu}}{{2,}}+(?:-\p{{Lu}}{{2,}}+)*+){_WORD_END}"
HAN_NAME = rf"[{_HAN_SURNAMES}]\p{{IsHan}}{{0,2}}?(?={_HAN_HONORIFICS})"
_PART = f"(?!{_alternation_with_uppercase(_STOPWORDS)}{_WORD_END}|{_TITLE} ){NAME_PART}"
_NEXT_PART = rf" (?:\p{{Lu}}\. ?){{0,3}}(?:(?:{_PARTICLE}) )?{_PART}"


def build_person_pattern(given_names: Sequence[str]) -> str:
    """Build a regex matching a full name in a cased script, including any leading titles."""
    given_name = _alternation_with_uppercase(given_names) + _WORD_END
    surname = rf"(?:{_alternation_with_uppercase(_SURNAMES)}|\p{{Lu}}\p{{Ll}}{{2,30}}?(?:{_SURNAME_ENDING})){_WORD_END}"
    next_part = f"(?:{_NEXT_PART})"
    patterns = [
        rf"{_TITLE}(?: {_TITLE}(?= )){{0,2}}+{next_part}++",
        rf"{given_name}(?:-{NAME_PART})?{next_part}++",
        rf"{surname}, {given_name}{next_part}*+",
        rf"(?<=(?:{_SPEECH_VERBS}|Dear|name is) ){_PART}{next_part}++",
        rf"{_PART}(?:(?= {surname}){next_part}++|{next_part}{{1,2}}(?= (?:{_SPEECH_VERBS})\b)|, {given_name}(?= \p{{Lu}}\.| ?[;(\n]|\z))",
    ]
    # The leading lookahead is a cheap prefilter that rejects any capitalised word not followed by another.
    return rf"(?=[\p{{Lu}}гκ][\p{{L}}'’.-]{{0,64}}+,? (?:\p{{Lu}}|(?:{_PARTICLE}) \p{{Lu}}))(?:{'|'.join(patterns)})"


def extract_name_parts(full_names: Column) -> Column:
    """Extract the distinct name parts, excluding titles, initials and particles."""
    return F.array_distinct(
        F.regexp_extract_all(full_names, F.lit(WORD_START + _PART), 0)
    )


def extract_first_names(full_names: Column) -> Column:
    """Extract the lowercased first part of each multi-part name (one name per line), grouped by its title's gender."""

    def extract_after(prefix: str) -> Column:
        pattern = f"(?m)^{prefix}(?:{_TITLE} )*+({NAME_PART}) "
        return F.transform(
            F.array_distinct(F.regexp_extract_all(full_names, F.lit(pattern), 1)),
            F.lower,
        )

    by_gender = [
        extract_after(f"(?:{_TITLES[gender]}) ").alias(gender)
        for gender in ("female", "male")
    ]
    return F.struct(*by_gender, extract_after("").alias("any"))


def generate_given_name(
    value: Column, gender: Column, draw: RandomDraw, pools: NamePools
) -> Column:
    """Sample a given name from the pool with the same script and gender, or return null if no pool matches.

    Falls back to hyphenated names once the pool is exhausted. If no title supplied ``gender``, it is inferred from
    the name's suffix.
    """
    inferred_gender = F.coalesce(
        gender, F.when(value.rlike(_FEMALE_ENDING), "female").otherwise("male")
    )

    def sample_from(names: Sequence[str]) -> Column:
        pool = F.split(F.lit("\n".join(names).lower()), "\n")
        samples = F.transform(
            F.sequence(F.lit(0), draw.extra),
            lambda index: pool[draw.number(index, len(names))],
        )
        return F.array_join(samples, "-")

    candidates = [
        F.when(
            value.rlike(rf"^\p{{Is{script}}}") & (inferred_gender == pool_gender),
            sample_from(names),
        )
        for (script, pool_gender), names in pools.items()
    ]
    return F.coalesce(*candidates, F.lit(None).cast("string"))


def generate_surname(value: Column, draw: RandomDraw) -> Column:
    """Generate a surname of the same script and length, preserving any gender-marking suffix."""
    return F.concat(
        draw.like(F.regexp_replace(value, _GENDER_ENDING, "")),
        F.regexp_extract(value, _GENDER_ENDING, 0),
    )


def invent_han_name(value: Column, draw: RandomDraw) -> Column:
    """Generate a surrogate Han name. Names that share a surname get the same surrogate surname."""
    surname = F.substring(value, 1, 1)
    other_surnames = F.replace(F.lit(_HAN_SURNAMES), surname)
    index = RandomDraw(draw.key, keyed_seed(draw.key, surname), F.lit(0)).number(
        F.lit(0), len(_HAN_SURNAMES) - 1
    )
    return F.concat(
        F.substr(other_surnames, index + 1, F.lit(1)),
        F.substr(draw.like(value), F.lit(2)),
    )


def render_name(mention: Column, surrogate: Column) -> Column:
    """Uppercase the surrogate if the mention is uppercase; otherwise capitalise each of its segments."""
    segments = F.transform(F.split(surrogate, "(?<=[-'’])"), F.initcap)
    return F.when(mention == F.upper(mention), F.upper(surrogate)).otherwise(
        F.array_join(segments, "")
    )
