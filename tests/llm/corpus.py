"""Small test corpora. All texts, insults, names, numbers and secrets are synthetic."""

import random

import pyarrow as pa

COMMON_WORDS = {
    "en": "the of and to a in is that it for was on".split(),
    "de": "der die und den von zu das mit sich des auf für".split(),
}
SYLLABLES = {
    "en": "th er on an re he ed nd ha at ou ing ly st wh ble".split(),
    "de": "en ch ein ung sch ge be keit lich ü ä tz pf ver au ie".split(),
}
DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def generate_prose(seed, num_words=120, lang="en"):
    """Generate deterministic synthetic text with a few sentences per line."""
    rng = random.Random(f"{seed} {lang}")
    parts, is_sentence_start = [], True
    for _ in range(num_words):
        rare_word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)))
        word = rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.3 else rare_word
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 5, 7, 3])[0]
        parts.append((word.capitalize() if is_sentence_start else word) + separator)
        is_sentence_start = separator[0] == "."
    return "".join(parts).rstrip()


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "word",
    "\nleading and trailing\n\n",
    "no\u00a0break\u2003spaces\x1cand\x00controls\x85",
    "İSTANBUL ΟΔΟΣ straße e\u0301 \u0301 𝄞𝄞 漢字のテキスト。",
    "it's <|endoftext|> <|ENDOFTEXT|>x 1234 !!! 'll",
    "x" * 30_000,
    "one two three " * 3_000,
    generate_prose("long", 60_000),
]


def make_documents(spark, texts, lang="en"):
    """Create a documents DataFrame from texts (assigned IDs from 0) or ``(doc_id, text)`` pairs."""
    pairs = [
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    ]
    rows = [{"doc_id": doc_id, "text": text, "lang": lang} for doc_id, text in pairs]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS))


def collect_by_doc_id(df, *columns):
    """Collect values ordered by ``doc_id``: single values for one column, tuples for several."""
    rows = (
        df.select("doc_id", *columns)
        .toArrow()
        .sort_by("doc_id")
        .drop_columns("doc_id")
        .to_pylist()
    )
    return [
        tuple(row.values()) if len(columns) > 1 else row[columns[0]] for row in rows
    ]
