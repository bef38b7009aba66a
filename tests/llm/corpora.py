"""Helpers for building small synthetic corpora with edge-case rows."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Each synthetic language builds its words from its own syllables.
SYLLABLES = {
    "en": "th er on an re he in ed nd ing tion ly".split(),
    "de": "sch ung keit ver ge be ü ä ch ein zu tz".split(),
    "fr": "eau eux oi é è ment que elle ai ou ç tre".split(),
}

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "count row key spans start shard block dropped score offset component_id".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "x",
    "12 34",
    "İSTANBUL ẞ Ǆ 😀 é\u00a0b\x00c",
    "a\r\nA",
]


def prose(seed: int, num_words: int, lang: str = "en") -> str:
    """Generate sentences of random synthetic words."""
    rng, words = random.Random(seed), []
    for _ in range(num_words):
        word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        starts_sentence = not words or words[-1].endswith(".")
        words.append(
            (word.capitalize() if starts_sentence else word)
            + "." * (rng.random() < 0.1)
        )
    return " ".join(words)


def make_near_duplicate(text: str, seed: int, num_edits: int) -> str:
    """Return a near-duplicate of ``text`` with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(10**6)}"
    return " ".join(words)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def write_parquet_parts(table: pa.Table, folder, parts: int = 3) -> str:
    """Write a table as multiple Parquet part files and return the folder path."""
    folder.mkdir(exist_ok=True)
    for part in range(parts):
        row_indices = pa.array(range(part, len(table), parts), pa.int64())
        pq.write_table(table.take(row_indices), folder / f"{part}.parquet")
    return str(folder)


def collect_by_key(df, key: str = "doc_id") -> dict:
    """Collect rows as dictionaries indexed by ``key``, asserting that the key is unique."""
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key
