"""Synthetic test documents, including edge cases."""

import random
import re
import string

from pyspark.sql.functions import lit

from tallyloom.session import create_local_df

SCHEMA = "doc_id long, text string, lang string, source string"

# Three synthetic languages, each defined by its stopwords and the syllables for all other words.
LANGUAGES = {
    "en": (
        "the of and to in is that for".split(),
        "th er on an re ing ed es ou ly wh st".split(),
    ),
    "de": (
        "der die und von das mit ist".split(),
        "sch ei ung keit ä ö ch be ge tz pf au".split(),
    ),
    "ru": (
        "и в не на что он как".split(),
        "ст но то ен ов ни ра во ко ли ть ый".split(),
    ),
}

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "score kept n_tokens n_words severity grade token_ids domain epoch lang_pred row others giant "
    "document number block text_hash component_id firsts full_epochs license folder lines a.b"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def generate_prose(seed, length=120, lang="en"):
    rng = random.Random(f"{lang}{seed}")
    stopwords, syllables = LANGUAGES[lang]
    words = []
    for position in range(length):
        rare_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(stopwords) if rng.random() < 0.35 else rare_word
        words.append({0: word.capitalize(), 11: word + "."}.get(position % 12, word))
    return " ".join(words)


EDGE_CASE_ROWS = [
    (9000, None, "en", "a"),
    (9001, "", "en", "a"),
    (9002, " \t\r\n\x0b\x0c", None, None),
    (9003, "One", "en", None),
    (9004, "É é 😀 漢字\x00 ▁  x", None, "b"),
    (None, generate_prose("no id"), "en", "a"),
    (None, None, None, None),
    (9005, generate_prose("twice"), "en", "b"),
    (9005, generate_prose("twice"), "en", "b"),
    (9006, generate_prose("same id"), "en", "b"),
    (9006, generate_prose("same id", lang="de"), "de", "b"),
    (9007, generate_prose("long", 200_000), "en", "c"),
    (9008, "=" * 50_000, "en", "c"),
]


def documents(spark, records):
    return create_local_df(spark, records, SCHEMA).repartition(3)


def with_conflicting_columns(df):
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def assert_other_columns_preserved(df, output_columns):
    assert len(set(df.columns)) == len(df.columns)
    dtypes = dict(df.dtypes)
    assert all(
        dtypes[name] == "string"
        for name in CONFLICTING_COLUMNS
        if name not in output_columns
    )
