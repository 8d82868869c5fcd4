"""Small test corpora. All text, names and numbers are synthetic."""

import random
import re
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import create_arrow_table, create_df
from tidemark.llm.corpus import DOCUMENTS_SCHEMA, WORD_PATTERN

_SYLLABLES = "ka lo mi ne su ta vo re bi du é ß ñu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words",
    "\n leading and trailing \n",
    "İstanbul ΟΔΟΣ ǅ ﬁne é Å   x y\x85z \x1c\x00 日本語 😀👍🏽 ٣½",
    "it's 'RE we'll ''s <|endoftext|>a<|startoftext|> <|ENDOFTEXT|> </w> a</w>b",
    "aaaaaaa aaaaaaaa abababab !!!!!!!!! ....... hahahahaha",
]


def extract_words(text):
    return re.findall(WORD_PATTERN, text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed, n_words, line_words=12):
    """Generate lines of random-syllable words, in which short words recur most often."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[i : i + line_words]) for i in range(0, n_words, line_words)
    )


def make_document(doc_id, text, source="web"):
    length = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": "xx",
        "source": source,
        "n_chars": length,
    }


def documents(texts, source="web"):
    return [make_document(doc_id, text, source) for doc_id, text in enumerate(texts)]


def make_edge_case_corpus():
    """Build a corpus with duplicate texts and rows, shared passages, nulls and boundary IDs.

    It also includes one very long text.
    """
    footer = "Visit us again in 2020 for more"
    passage = generate_text("passage", 60)
    texts = [generate_text(seed, 30 + 7 * seed) for seed in range(24)]
    texts += [f"{generate_text(seed, 70)}\n{footer}" for seed in range(100, 125)]
    texts += [
        f"{generate_text(seed, 40)} {passage} {generate_text(-seed, 5)}"
        for seed in range(200, 204)
    ]
    texts += [texts[20], texts[20], texts[23] + " tail", texts[22].upper()]
    texts += [
        f"{generate_text(300, 60)} ask Quillon at q.x@example.org or +1 (555) 010-0199 today"
    ]
    texts += ["spam and eggs\n" * 40, generate_text("long", 30_000), *EDGE_CASE_TEXTS]
    sources = ["web", "books", None, "Éa"]
    rows = [
        make_document(3 * i + 1, text, sources[i % 4]) for i, text in enumerate(texts)
    ]
    rows += [
        make_document(-(2**63), texts[5]),
        make_document(2**63 - 1, texts[6]),
        make_document(None, texts[7]),
    ]
    rows += [
        rows[10],
        rows[10],
        dict.fromkeys(rows[0]),
        {**dict.fromkeys(rows[0]), "doc_id": 0},
    ]
    random.Random(0).shuffle(rows)
    return rows


def filter_rows_with_id(rows):
    return [row for row in rows if row["doc_id"] is not None]


def create_documents_df(spark, rows, num_partitions=3):
    return create_df(spark, DOCUMENTS_SCHEMA, rows).repartition(num_partitions)


def write_documents(folder, rows, num_files=3):
    """Write ``rows`` as the ``documents`` Parquet table in ``folder`` and return the folder."""
    table_path = Path(folder) / "documents.parquet"
    table_path.mkdir(parents=True)
    for index in range(num_files):
        pq.write_table(
            create_arrow_table(DOCUMENTS_SCHEMA, rows[index::num_files]),
            table_path / f"{index}.parquet",
        )
    return str(folder)


def read_document_rows(folder):
    return pq.read_table(Path(folder) / "documents.parquet").to_pylist()
