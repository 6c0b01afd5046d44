"""Token counts of the sections of a document.

Encoding sections one by one gives other tokens than encoding the document, so a
document is encoded once, whole, and its tokens' character spans are joined to the
sections' spans. A token that crosses a boundary goes to one section by a stated
rule, so the sections' counts always add up to the document's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from billwright.llm.tokens import encoder, tokenizer_definition

RULES = ("most", "first", "last")
_COUNTS_DDL = ("array<struct<section: int, start: long, end: long, n_tokens: long,"
               " n_crossing: long>>")


def line_starts(text: str) -> list[int]:
    """Where each line begins."""
    lengths = np.array([len(line) + 1 for line in text.split("\n")])
    return [0, *np.cumsum(lengths)[:-1].tolist()]


def sections_of_tokens(spans: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """The number of the section that each token counts for, and whether it crosses a boundary.

    ``most``: the section that holds most of the token's characters, the earlier one at a tie;
    ``first`` and ``last``: the section of its first or last character.
    """
    first = np.searchsorted(starts, spans[:, 0], side="right") - 1
    last = np.searchsorted(starts, np.maximum(spans[:, 1] - 1, spans[:, 0]), side="right") - 1
    owner = (last if rule == "last" else first).copy()
    if rule == "most":
        for k in np.flatnonzero(first != last):
            edges = np.clip(starts[first[k]:last[k] + 2], *spans[k])
            edges = np.append(edges, spans[k, 1])[:last[k] - first[k] + 2]
            owner[k] += int(np.argmax(np.diff(edges)))
    return np.stack([owner, first != last])


def section_token_counts(docs: DataFrame, rule: str = "most", starts: Column | None = None,
                         tokenizer_file: str | None = None, id_column: str = "doc_id",
                         text_column: str = "text") -> DataFrame:
    """One row per section: its span in characters, its tokens, and how many of them cross over.

    ``starts`` holds the ascending offsets at which sections begin, as an array; by default each
    line is a section. What precedes the first start belongs to the first section. Null and empty
    texts have one section without tokens. Rows that repeat an id are separate documents.
    """
    if rule not in RULES:
        raise ValueError(f"the rule must be one of {RULES}")
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_definition(tokenizer_file))

    @F.arrow_udf(_COUNTS_DDL)
    def count(texts: pa.Array, given: pa.Array) -> pa.Array:
        known, parts, cuts = encoder(definition.value), [np.empty((5, 0), np.int64)], [0]
        for text, begins in zip(texts, given, strict=True):
            text = text.as_py() or ""
            begins = np.array([0, *(begins.as_py() or line_starts(text))[1:]], np.int64)
            owner, crossing = sections_of_tokens(known.spans(text), begins, rule)
            parts.append(np.stack([
                np.arange(len(begins)), begins, np.append(begins[1:], len(text)),
                np.bincount(owner, minlength=len(begins)),
                np.bincount(owner[crossing > 0], minlength=len(begins))]))
            cuts.append(cuts[-1] + len(begins))
        section, *columns = map(pa.array, np.concatenate(parts, axis=1))
        return pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.StructArray.from_arrays(
            [section.cast(pa.int32()), *columns],
            ["section", "start", "end", "n_tokens", "n_crossing"]))

    given = F.lit(None).cast("array<long>") if starts is None else starts.cast("array<long>")
    return docs.select(F.col(id_column).alias("doc_id"), F.explode(
        count(F.col(text_column), given)).alias("part")).select("doc_id", "part.*")
