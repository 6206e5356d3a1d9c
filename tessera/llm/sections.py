"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one gives other tokens than the model sees. Here each text is
encoded once; every token covers a span of bytes, every section too, and the spans are
joined. A token that crosses a boundary is counted once, by a stated rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table
from tessera.llm.tokens import load_tokenizer, tokenizer_path

#: A token across a boundary belongs to the section of its first byte, of its last byte,
#: or to the one that holds most of its bytes (the earlier on a tie).
RULES = ("first", "last", "most")


def attribute(lengths: np.ndarray, ends: np.ndarray, rule: str = "first") -> np.ndarray:
    """Tokens per section, from the tokens' byte lengths and the sections' end offsets.

    Sections follow each other from byte 0; empty ones get no token.
    """
    stop = np.cumsum(lengths)
    start = stop - lengths
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop - 1, "right")
    if rule == "first":
        own = first
    elif rule == "last":
        own = last
    else:
        own = first.copy()
        for i in np.flatnonzero(first != last):
            edges = np.array([start[i], *ends[first[i] : last[i]], stop[i]])
            own[i] += int(np.argmax(np.diff(edges)))
    return np.bincount(own, minlength=len(ends))


def section_tokens(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", separator: str = "\n", rule: str = "first", tokenizer: str | None = None) -> DataFrame:
    """Rows (id, section, n_chars, n_tokens), one per section of each document.

    Sections are the parts of the text that end with ``separator`` (kept with the part
    before it) and are counted from 0; the counts of a document add up to the tokens of
    its whole text. A null or empty text is one empty section.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = load_tokenizer(tokenizer_path(tokenizer))
        for batch in batches:
            rows, sections, chars, tokens = [], [], [], []
            for i, text in enumerate(batch.column(1)):
                text = text.as_py() or ""
                *closed, tail = text.split(separator)
                parts = [p + separator for p in closed] + ([tail] if tail or not closed else [])
                ends = np.cumsum([len(p.encode("utf-8", "replace")) for p in parts])
                rows.append(np.full(len(parts), i))
                sections.append(np.arange(len(parts)))
                chars.append(np.array([len(p) for p in parts]))
                tokens.append(attribute(known.lengths[known.encode(text)], ends, rule))
            if rows:
                columns = [pa.array(np.concatenate(c).astype(np.int64)) for c in (sections, chars, tokens)]
                yield pa.record_batch([batch.column(0).take(pa.array(np.concatenate(rows))), *columns], names=["id", "section", "n_chars", "n_tokens"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, section long, n_chars long, n_tokens long").withColumnRenamed("id", id_col)


def line_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(read_table(spark, folder, "documents"))
