"""Test data and helpers for the corpus operators. All text is synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Names that collide with the operators' internal columns, and some that need quoting.
CONFLICTING_COLUMNS = (
    "doc Doc_ found key piece rank copy row rows count spans start good a.b a`b".split()
)

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
    | dict.fromkeys(CONFLICTING_COLUMNS, pa.string())
)
SCHEMAS = {
    "documents": DOCUMENTS,
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
    "labels": pa.schema(
        {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
    ),
}

_SYLLABLES = "ka lo mi ne su ta ré vi po du ß an el or it".split()


def generate_text(seed, num_words, words_per_line=12):
    """Generate lines of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + words_per_line]) + "."
        for i in range(0, num_words, words_per_line)
    )


def document(doc_id, text, source="web", lang="en"):
    extra_columns = {name: f"own {name}" for name in CONFLICTING_COLUMNS}
    return {
        "doc_id": doc_id,
        "text": text,
        "source": source,
        "lang": lang,
    } | extra_columns


def make_documents(texts):
    return [document(doc_id, text) for doc_id, text in enumerate(texts)]


def edge_case_documents():
    """Build documents with duplicate texts and rows, shared passages, nulls, ties and extreme lengths."""
    base = generate_text("base", 400)
    passage = generate_text("passage", 100)
    long_text = generate_text("long", 40_000)
    texts = [
        None,
        None,
        "",
        " \t\r\n",
        "one",
        "ONE",
        "Éa b c",
        "éa b c",
        "İx 😀 y z",
        "\n\n\n\n",
    ]
    texts += [
        base,
        base,
        base.upper(),
        base.replace("\n", "\r\n"),
        base.replace("\n", "\n\n"),
    ]
    texts += [base + f" tail{i}" for i in range(8)]
    texts += [
        f"{generate_text(i, 30)}\n{passage}\n{generate_text(-i - 1, 50)}"
        for i in range(40)
    ]
    texts += [generate_text(f"own {i}", 5 + 7 * i) for i in range(40)]
    texts += [generate_text("hot", 90)] * 30
    texts += [
        "a" * 2_000,
        "ab " * 700,
        "line\n" * 50,
        f"{long_text}\n{passage}\n{long_text[:3_000]}",
    ]
    sources = ["web", "web", "books", "Web", None, "ñews"]
    rows = [
        document(1_000 - 7 * i, text, sources[i % 6], [None, "en", "de"][i % 3])
        for i, text in enumerate(texts)
    ]
    rows += [document(-5, generate_text("twice", 120))] * 2 + [
        document(5_000, base)
    ] * 3
    rows += [
        document(3, generate_text("first", 80)),
        document(3, generate_text("second", 80)),
    ]
    rows += [
        document(None, generate_text("no id", 80)),
        document(None, base),
        document(None, None, None),
    ]
    return rows


def edge_case_benchmark():
    passage = generate_text("passage", 100).split()
    doc_words = generate_text("own 30", 215).split()
    texts = [
        " ".join(passage[5:30]).upper(),
        " ".join(passage[10:20]),
        ", ".join(doc_words[40:52]),
    ]
    texts += [
        " ".join(doc_words[44:47]),
        "one",
        "Éa",
        None,
        "",
        "?!",
        generate_text("absent", 40),
    ]
    texts += [" ".join(generate_text("long", 40_000).split()[250:262])]
    rows = [{"item_id": 12 - i, "text": text} for i, text in enumerate(texts)]
    return rows + [rows[0], {"item_id": None, "text": generate_text("first", 80)}]


def write_table(folder, name, rows, schema=None, files=3):
    """Write rows as a multi-file Parquet table and return its path."""
    path = Path(folder, f"{name}.parquet")
    path.mkdir(parents=True)
    for part in range(files):
        table = pa.Table.from_pylist(rows[part::files], schema or SCHEMAS[name])
        pq.write_table(table, path / f"{part}.parquet")
    return str(path)


def read_rows(folder, name="documents"):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def id_order(row):
    return row["doc_id"] is None, row["doc_id"]


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def positions_to_spans(positions):
    """Merge consecutive positions into half-open [start, end) spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    ends = sorted(pos + 1 for pos in positions if pos + 1 not in positions)
    return [{"start": start, "end": end} for start, end in zip(starts, ends)]


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_text_shuffles(df):
    """Count the exchanges in a DataFrame's plan that shuffle document text."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    plan = sql_utils.explainString(df._jdf.queryExecution(), "formatted")
    return len(re.findall(r"\) Exchange\nInput .*[\[ ](?:text|row)#", plan))
