"""Small synthetic test corpora, including some deliberately malformed texts."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq

from forecourt.session import create_local_df

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "na", "ko", "la"],
    "bb": ["sch", "ür", "ge", "ung", "ze", "ber", "ä"],
    "cc": ["да", "ни", "ро", "ст", "во", "ль", "ж"],
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    "12 34 -- !!",
    "ÉCOLE İstanbul ΣΟΦΟΣ é ́e 龘 🂡 ﬁ",
    "no break em\u0085next\x1cfile \x00nul",
    "▁marked ▁ <s> </s> <|endoftext|> <0x41> it's",
    "  spaced   out \r\n\r\n ends\n",
    "x" * 3000,
    "echo " * 400,
]

# Names that collide with the operators' internal columns or require escaping.
CLASHING_COLUMNS = [
    "doc",
    "variant",
    "size",
    "position",
    "place",
    "kept",
    "lines",
    "key",
    "starts",
    "_carried_0",
    "a.b`c",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def generate_prose(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = generate_prose(
            rng, rng.randint(1, 2)
        ).split()
    return " ".join(words)


def generate_mixed_texts(n_texts: int = 150) -> list[tuple[str | None, str | None]]:
    """Generate (text, lang) pairs: prose, exact and near duplicates, shared lines, a very long text and edge cases."""
    rng = random.Random(1)
    shared_lines = [generate_prose(rng, length) for length in (3, 15, 60)]
    texts = []
    for _ in range(n_texts):
        if texts and rng.random() < 0.3:
            text, lang = rng.choice(texts)
            texts.append((apply_random_edits(rng, text, rng.randint(0, 2)), lang))
        else:
            lang = rng.choice(list(SYLLABLES))
            lines = [
                generate_prose(rng, rng.randint(30, 70), lang)
                for _ in range(rng.randint(3, 6))
            ]
            texts.append(
                ("\n".join(lines + rng.sample(shared_lines, rng.randint(0, 1))), lang)
            )
    long_text = (
        "\n".join(generate_prose(rng, 400) for _ in range(60)) + "\n" + shared_lines[2]
    )
    return [*texts, (long_text, "aa"), *((text, None) for text in EDGE_CASE_TEXTS)]


def make_clean_rows() -> list[tuple]:
    """Build rows with unique, unordered ids, skewed so that about a third come from one source."""
    rng = random.Random(2)
    texts = generate_mixed_texts()
    ids = rng.sample(range(-50, 5000), len(texts))
    sources = rng.choices(["web", "web", "Books", "é", "", None], k=len(texts))
    return [
        (doc_id, text, lang, source, len(text or ""))
        for doc_id, (text, lang), source in zip(ids, texts, sources)
    ]


def make_dirty_rows() -> list[tuple]:
    """Build the clean rows plus duplicate rows, duplicate ids and nulls in every column."""
    rows = make_clean_rows()
    duplicate_id_rows = [(rows[i][0], *rows[i + 20][1:]) for i in range(5)]
    null_id_rows = [(None, *row[1:]) for row in rows[30:34]] + [
        (None, generate_prose(random.Random(3), 40), None, None, None)
    ] * 2
    return (
        rows
        + rows[10:16]
        + rows[10:12]
        + duplicate_id_rows
        + null_id_rows
        + [(None,) * 5]
    )


def create_test_df(spark, rows, schema: str = SCHEMA):
    return create_local_df(spark, rows, schema).coalesce(3)


def with_clashing_columns(docs, *extra_columns: str):
    return docs.selectExpr(
        "*",
        *(
            f"'own' AS `{name.replace('`', '``')}`"
            for name in [*CLASHING_COLUMNS, *extra_columns]
        ),
    )


def write_documents(folder, rows) -> str:
    types = [pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64()]
    schema = pa.schema(zip(re.findall(r"(\w+) \w+", SCHEMA), types))
    records = [dict(zip(schema.names, row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), folder / "documents.parquet")
    return str(folder)


def read_documents(source: str) -> list[dict]:
    return pq.read_table(f"{source}/documents.parquet").to_pylist()
