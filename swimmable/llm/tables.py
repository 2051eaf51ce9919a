"""Corpus table schemas, limited to the columns that the jobs require."""

from __future__ import annotations

from pyspark.sql import DataFrame

from swimmable.sources.tables import Table


class CorpusTable(Table):
    """A table whose columns are cast to the declared types, as corpora differ in integer widths."""

    def conform(self, rows: DataFrame) -> DataFrame:
        casts = [
            rows[name].cast(self.columns[name])
            for name in self.columns.keys() & rows.columns
        ]
        return super().conform(rows.select(casts))


TEXTS = CorpusTable("documents", {"doc_id": "bigint", "text": "string"})
DOCUMENTS = CorpusTable(
    "documents",
    TEXTS.columns | {"lang": "string", "source": "string", "n_chars": "bigint"},
)
PAGES = CorpusTable("pages", {"page_id": "bigint", "url": "string", "html": "string"})
LABELS = CorpusTable("labels", {"doc_id": "bigint", "toxic": "int"})
CONVERSATIONS = CorpusTable(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)
EMBEDDINGS = CorpusTable(
    "embeddings", {"vec_id": "bigint", "embedding": "array<double>"}
)
