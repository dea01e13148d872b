"""Match URLs against allowlists and blocklists of any size.

Matching uses key lookups instead of comparing URLs with rules pairwise. Each suffix of a URL's host
is looked up and, if that suffix has rules, so is each prefix of the suffix plus path that has the
length of one of those rules. Small rule sets are broadcast and large ones are joined.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    regexp_extract,
    substring_index,
    translate,
)

from siltworks.llm.passes import with_lookup_column
from siltworks.llm.tasks import ROW_BYTES, shared, with_computed
from siltworks.operators.joins import lookup_join
from siltworks.session import checkpoint, measured_checkpoint, create_local_df

ALLOW, BLOCK = "allow", "block"
# Broadcast threshold for the estimated rule set size (about 200,000 rules).
BROADCAST_RULE_BYTES = 16 << 20

Rules = Mapping[str, str] | DataFrame

_RULE_SCHEMA = "rule string, verdict string"


def apply_rules(pages: DataFrame, rules: Rules) -> DataFrame:
    """Add `host`, `path`, the longest `rule` that matches `url`, and its `verdict` to `pages`.

    `rules` is either a mapping from a host and path, such as `example.org/ads/`, to `allow` or
    `block`, or a DataFrame of `rule` and `verdict`. Null rules are ignored, and `block` takes
    precedence if a rule has both verdicts. A rule matches its host and all subdomains when its path
    is a prefix of the URL's path. Ties in rule length go to the longer host. If no rule matches,
    `rule` and `verdict` are null.

    The host is the text from the first `://` up to `/`, `?` or `#`, with ASCII letters lowercased.
    The path is the remainder up to `?` or `#`. Both are empty if the URL is null or has no `://`.
    """
    if not isinstance(rules, DataFrame):
        rule_rows = [
            {"rule": rule, "verdict": verdict} for rule, verdict in rules.items()
        ]
        rules = create_local_df(pages.sparkSession, _RULE_SCHEMA, rule_rows)
    is_valid = col("verdict").isin(ALLOW, BLOCK).eqNullSafe(True)
    grouped_rules = rules.where("rule IS NOT NULL").groupBy("rule")
    rules, metrics = measured_checkpoint(
        grouped_rules.agg(
            F.max("verdict").alias("verdict"), bool_and(is_valid).alias("is_valid")
        ),
        invalid="count_if(NOT is_valid)",
        size=f"coalesce(sum(octet_length(rule) + {ROW_BYTES}), 0)",
        longest="coalesce(max(length(rule)), 0)",
    )
    if metrics["invalid"]:
        raise ValueError(f"a rule's verdict is {ALLOW} or {BLOCK}")

    url, url_pattern = coalesce("url", lit("")), r"://([^/?#]*)([^?#]*)"
    host = translate(
        regexp_extract(url, url_pattern, 1), ascii_uppercase, ascii_lowercase
    )
    pages = pages.withColumns(
        {"host": host, "path": regexp_extract(url, url_pattern, 2)}
    )
    match_fn = (
        _match_by_broadcast
        if metrics["size"] <= BROADCAST_RULE_BYTES
        else _match_by_joins
    )
    return match_fn(pages, rules.drop("is_valid"), metrics["longest"])


@dataclass(frozen=True)
class _RuleIndex:
    verdicts: dict[str, str]
    # Distinct rule lengths per host, and the maximum rule length overall.
    lengths: dict[str, tuple[int, ...]]
    longest: int

    def longest_fitting(self, host: str, path: str) -> str | None:
        labels = host[-self.longest - 1 :].split(".")
        best_match = None
        for start in range(len(labels)):
            suffix = ".".join(labels[start:])
            for length in self.lengths.get(suffix, ()):
                candidate = suffix + path[: length - len(suffix)]
                if candidate in self.verdicts and (
                    best_match is None or len(candidate) > len(best_match)
                ):
                    best_match = candidate
        return best_match


def _match_by_broadcast(pages: DataFrame, rules: DataFrame, longest: int) -> DataFrame:
    verdicts, lengths_by_host = dict(
        zip(*rules.toArrow().to_pydict().values())
    ), defaultdict(set)
    for rule in verdicts:
        lengths_by_host[rule.partition("/")[0]].add(len(rule))
    lengths_by_host = {
        host: tuple(lengths) for host, lengths in lengths_by_host.items()
    }
    get_index = shared(
        pages.sparkSession, _RuleIndex(verdicts, lengths_by_host, longest)
    )

    def match_batch(paths: pa.Array, hosts: pa.Array) -> Sequence:
        index = get_index()
        matched_rules = list(
            map(index.longest_fitting, hosts.to_pylist(), paths.to_pylist())
        )
        return matched_rules, list(map(index.verdicts.get, matched_rules))

    return with_computed(pages, _RULE_SCHEMA, match_batch, "path", "host")


def _match_by_joins(pages: DataFrame, rules: DataFrame, longest: int) -> DataFrame:
    url_cols = ["host", "path"]
    lengths_by_host = rules.groupBy(substring_index("rule", "/", 1).alias("suffix"))
    lengths_by_host = lengths_by_host.agg(
        collect_set(F.length("rule")).alias("lengths")
    )
    label_counts_expr = f"sequence(1, size(split(right(host, {longest + 1}), '[.]')))"
    suffixes = checkpoint(pages.select(*url_cols).distinct()).selectExpr(
        *url_cols,
        f"explode(transform({label_counts_expr}, n -> substring_index(host, '.', -n))) AS suffix",
    )
    prefixes = lookup_join(
        suffixes, lengths_by_host, ["suffix"], "inner", url_cols
    ).selectExpr(
        *url_cols,
        "suffix",
        "explode(transform(lengths, n -> left(suffix || path, n))) AS rule",
    )
    matches_by_url = lookup_join(prefixes, rules, ["rule"], "inner", url_cols).groupBy(
        *url_cols
    )
    best_match_expr = (
        "max_by(struct(rule, verdict), struct(length(rule), length(suffix))) AS value"
    )
    temp_col = f"_{uuid4().hex}"
    join_keys = {name: col(name) for name in url_cols}
    matched_pages = with_lookup_column(
        pages, matches_by_url.agg(expr(best_match_expr)), temp_col, **join_keys
    )
    return matched_pages.withColumns(
        {name: col(temp_col)[name] for name in rules.columns}
    ).drop(temp_col)
