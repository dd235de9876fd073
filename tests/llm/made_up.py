"""A small synthetic test corpus with three artificial languages, junk text, duplicates and edge cases."""

import random

from haulcast.runtime import create_local_df

SYLLABLES = {
    "aa": ("th", "er", "on", "ing", "ble", "sh", "ed", "wh"),
    "bb": ("sch", "ung", "keit", "ü", "pf", "ein", "tz", "ge"),
    "cc": ("ción", "ñ", "ado", "ll", "os", "que", "í", "ja"),
}
# Column names that collide with those the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "ids",
    "fingerprint",
    "block",
    "count",
    "start",
    "document",
    "found",
    "n",
    "draw",
    "label",
    "a.b",
)
COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "two words",
    "12345 !!! ... ###",
    "END end End",
    "It's they're I'LL 'd ''s 3.14",
    "é ́a ΟΔΟΣ İstanbul ﬁn K 가",
    "no break em\u0085next\x1cfile​zero ﻿mark\x00null",
    "😀😀 漢字かな交じり文 👩‍👩‍👧",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|><|endoftext|",
    "one line\n\n  \none line\r\none line\nother\n  \nother",
    "a b c d e a b c d e f g a a a a a a",
    "a" * 3000 + " " + "ab" * 1501 + " " + "!" * 777,
)


def prose(draw, lang, words):
    def make_word():
        return "".join(draw.choices(SYLLABLES[lang], k=draw.randint(1, 3)))

    sentences = (
        " ".join(make_word() for _ in range(min(8, words - offset)))
        for offset in range(0, words, 8)
    )
    return "".join(
        f"{sentence.capitalize()}.{draw.choice('  \n')}" for sentence in sentences
    ).strip()


def junk(draw, lang, words):
    clean_words = prose(draw, lang, words).split()
    return draw.choice(
        [
            " ".join(word + draw.choice(("###", "***", "$$$")) for word in clean_words),
            " ".join(word.upper() + "!!" for word in clean_words),
            " | ".join(clean_words),
            " ".join([clean_words[0]] * words),
        ]
    )


def document(doc_id, text, lang="aa", source="web"):
    return dict(zip(COLUMNS, (doc_id, text, lang, source, text and len(text) or 0)))


def is_junk(doc_id):
    return doc_id % 5 == 0


def make_corpus(size, seed=1):
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), (6, 3, 1), k=size)
    return [
        document(
            doc_id,
            (junk if is_junk(doc_id) else prose)(rng, lang, rng.randint(30, 150)),
            lang,
        )
        for doc_id, lang in enumerate(languages)
    ]


def make_edge_case_corpus():
    """Build a corpus with regular rows, all edge-case texts, a very long text, nulls and duplicate rows.

    Every column contains a null, and a third of the rows share the same text.
    """
    rng = random.Random(2)
    rows = make_corpus(60) + [
        document(100 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [
        document(-7, prose(rng, "bb", 40_000), "bb"),
        document(2**62, prose(rng, "cc", 40), None, None),
    ]
    rows += [
        document(None, prose(rng, "aa", 40)),
        dict.fromkeys(COLUMNS),
        rows[1],
        rows[1],
        rows[61],
    ]
    rows += [
        document(200 + i, rows[3]["text"], rows[3]["lang"], "mirror") for i in range(40)
    ]
    rng.shuffle(rows)
    return rows


def create_corpus_df(spark, rows, partitions=3):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    df = create_local_df(spark, (row.values() for row in rows), schema).coalesce(
        partitions
    )
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)
