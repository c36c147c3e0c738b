"""Helpers for small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": pa.schema(
        dict(
            doc_id=pa.int64(),
            text=pa.string(),
            lang=pa.string(),
            source=pa.string(),
            n_chars=pa.int64(),
        )
    ),
    "labels": pa.schema(dict(doc_id=pa.int64(), quality=pa.int32(), toxic=pa.int32())),
    "pages": pa.schema(dict(page_id=pa.int64(), url=pa.string(), html=pa.string())),
    "embeddings": pa.schema(
        dict(vec_id=pa.int64(), embedding=pa.list_(pa.float32()), label=pa.int32())
    ),
}

SYLLABLES = {
    "aa": "ka ki ko ma mi mo na ni ta ti to ra".split(),
    "bb": "schl ung ver ber eich keit pf ür än tz".split(),
    "cc": "да ну во ст ры жи пол ск ой ем".split(),
}


def write_table(
    output_dir: Path,
    table_name: str,
    rows: list[tuple],
    extra_columns: tuple[str, ...] = (),
) -> str:
    """Write null-padded rows and dummy ``extra_columns`` to Parquet. Return the directory."""
    schema = SCHEMAS[table_name]
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    for column in extra_columns:
        table = table.append_column(column, pa.array(["junk"] * len(rows), pa.string()))
    pq.write_table(table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def read_rows(tables_dir: str, table_name: str) -> list[dict]:
    """Read all rows of a table as dicts."""
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def generate_text(seed: int, num_words: int = 60, language: str = "aa") -> str:
    """Generate random words of two to four syllables in a synthetic language."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def get_component_min_ids(ids: list, edges) -> list:
    """Return the minimum non-null id in each node's connected component. Nodes index ``ids``."""
    components = [{node} for node in range(len(ids))]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return [
        min({ids[i] for i in component} - {None}, default=None)
        for component in components
    ]
