"""Substring search between two tables, as an equi-join on n-grams."""

from __future__ import annotations

from pyspark.sql import DataFrame

from siltworks.operators.joins import lookup_join, salted_join
from siltworks.operators.keyed import first_per_key

# Each term uses the longest n-gram length that fits it, to keep the join key selective.
GRAM_LENGTHS = (1, 2, 4, 8, 16)


def substring_join(terms: DataFrame, texts: DataFrame, text_id: str) -> DataFrame:
    """Join each row of `texts` to every distinct, non-empty `term` that its `text` contains.

    A text that contains a term also contains all of the term's n-grams, so only texts with the
    rarest one need checking. No match is missed, and a term is only compared with every text if
    its rarest n-gram occurs in all of them.
    """
    length_cases = " ".join(
        f"WHEN length(term) >= {n} THEN {n}" for n in reversed(GRAM_LENGTHS)
    )
    term_ngrams = _explode_ngrams(
        terms.where("term <> ''")
        .selectExpr("term", f"CASE {length_cases} END AS _length")
        .distinct(),
        "term",
    )
    text_ngrams = _explode_ngrams(
        texts.selectExpr("*", f"explode(array{GRAM_LENGTHS}) AS _length"), "text"
    )
    frequencies = text_ngrams.groupBy("_gram").count()
    term_ngram_counts = salted_join(
        term_ngrams, frequencies, ["_gram"], "inner", ["term"]
    )
    rarest_ngrams = first_per_key(
        term_ngram_counts, ["term"], ["count", "_gram"], ["_gram"]
    )
    candidates = lookup_join(text_ngrams, rarest_ngrams, ["_gram"], "inner", [text_id])
    return candidates.where("contains(text, term)").drop("_gram")


def _explode_ngrams(df: DataFrame, column: str) -> DataFrame:
    """Return one row per distinct n-gram of `column` that is `_length` characters long."""
    start_positions = f"sequence(1, length({column}) - _length + 1)"
    ngrams = (
        f"transform({start_positions}, start -> substring({column}, start, _length))"
    )
    return df.where(f"length({column}) >= _length").selectExpr(
        "* EXCEPT (_length)", f"explode(array_distinct({ngrams})) AS _gram"
    )
