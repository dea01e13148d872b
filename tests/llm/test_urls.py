"""Test URL rules on handwritten cases, and the Markov models on invariants and held-out hosts."""

from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from math import exp, log

import numpy as np
import pyarrow as pa
import pytest

from siltworks.llm import url_rules
from siltworks.llm.arrays import unique_counts
from siltworks.llm.url_rules import apply_rules
from siltworks.llm.urls import (
    MarkovModel,
    classify_urls,
    train_url_model,
    extract_url_ngrams,
)
from tests.llm.corpus import generate_text
from tests.support import create_df, values

PAGES_SCHEMA = "page_id bigint, url string"
RULES = {
    "org/": "allow",
    "a.org/en/1": "block",
    "b.a.org/en": "allow",
    "com/de/": "block",
}


@pytest.fixture(params=["broadcast", "joined"])
def any_list_size(request, monkeypatch) -> None:
    if request.param == "joined":
        monkeypatch.setattr(url_rules, "BROADCAST_RULE_BYTES", 0)


@pytest.mark.usefixtures("any_list_size")
def test_large_rule_table_matches_brute_force(spark):
    rng = random.Random(1)

    def generate_host_and_path(max_segments: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "é", ""], k=rng.randint(1, max_segments))
        )
        return host, "".join(
            rng.choices(["/a", "/", "/b."], k=rng.randint(0, max_segments))
        )

    def find_longest_match(host: str, path: str) -> tuple:
        matches = [
            (len(domain + path_prefix), len(domain), domain + path_prefix, verdict)
            for domain, path_prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
        ]
        return max(matches, default=(None,) * 4)[2:]

    rules = [
        (*generate_host_and_path(3), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    url_parts = [generate_host_and_path(5) for _ in range(400)] + [
        ("a." * 50_000 + "b", "/a" * 50_000)
    ]
    rules_df = create_df(
        spark, "rule string, verdict string", [(h + p, v) for h, p, v in rules]
    )
    filler_rules_df = spark.range(100_000).selectExpr(
        "nullif(id, 0) || '.b/a'", "'block'"
    )
    pages_df = create_df(
        spark,
        PAGES_SCHEMA,
        enumerate(f"x://{host}{path}?a" for host, path in url_parts),
    )
    result_df = apply_rules(
        pages_df.selectExpr("*", "1 AS value", "2 AS rule"),
        rules_df.union(filler_rules_df),
    )
    expected = [
        (page_id, *find_longest_match(*parts))
        for page_id, parts in enumerate(url_parts)
    ]
    assert values(result_df, "page_id", "rule", "verdict") == expected


def test_unknown_verdict_raises(spark):
    with pytest.raises(ValueError, match="allow or block"):
        apply_rules(create_df(spark, PAGES_SCHEMA, []), {"org/": "maybe"})


@pytest.mark.usefixtures("any_list_size")
def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "HTTP://WWW.A.ORG/en/12?x=/#y": ("www.a.org", "/en/12", "a.org/en/1", "block"),
        "http://b.a.org/en/1": ("b.a.org", "/en/1", "b.a.org/en", "allow"),
        "http://a.org/EN/1": ("a.org", "/EN/1", "org/", "allow"),
        "http://aa.org/en/1#z": ("aa.org", "/en/1", "org/", "allow"),
        "x://org/": ("org", "/", "org/", "allow"),
        "http://a.org": ("a.org", "", None, None),
        "http://a.org:80/": ("a.org:80", "/", None, None),
        "http://É.com?u=http://x.com/de/": ("É.com", "", None, None),
        "http://x.com/de/\nmore": ("x.com", "/de/\nmore", "com/de/", "block"),
        "a.org/en/1": ("", "", None, None),
        None: ("", "", None, None),
    }
    result_df = apply_rules(create_df(spark, PAGES_SCHEMA, enumerate(cases)), RULES)
    assert [row[2:] for row in values(result_df)] == list(cases.values())


def test_byte_probabilities_sum_to_one_for_any_context():
    training_ngrams, _ = extract_url_ngrams(
        pa.array(["http://abc.org/abd", "http://abd.com/", None]), 3
    )
    model = MarkovModel.of(3, *unique_counts(np.concatenate(training_ngrams)))
    query_ngrams, _ = extract_url_ngrams(pa.array(["http://abz"]), 3)
    for position in range(11):
        continuations = [
            ngrams[position] >> 8 << 8 | np.arange(256) for ngrams in query_ngrams
        ]
        assert model.probabilities(continuations).sum() == pytest.approx(1)


def generate_urls(suffixes: tuple[str, str], seeds: range) -> list[tuple]:
    """Generate article URLs for even seeds and spam URLs for odd seeds, with a suffix per class."""
    paths = ("/library/article-", "/win-free-casino-bonus/")
    return [
        (n, f"https://{generate_text(n, 1)}.{suffixes[n % 2]}{paths[n % 2]}{n}")
        for n in seeds
    ]


def test_model_generalizes_from_rules_to_unmatched_urls(spark):
    rows = generate_urls(("org", "biz"), range(300)) + generate_urls(
        ("net", "net"), range(300, 400)
    )
    rows.append((401, "https://fine.org/win-free-casino-bonus/1"))
    classified_df = classify_urls(
        create_df(spark, PAGES_SCHEMA, rows), {"org/": "allow", "biz/": "block"}
    )
    for page_id, verdict, probability in values(
        classified_df, "page_id", "verdict", "block_probability"
    )[300:]:
        assert probability > 0.8 if page_id % 2 else probability < 0.2
        assert verdict == ("block" if page_id % 2 and page_id != 401 else "allow")


def test_training_sample_respects_byte_limit_and_retains_all_ngrams(spark):
    pages_df = create_df(spark, PAGES_SCHEMA, generate_urls(("org", "biz"), range(300)))
    labelled_df = apply_rules(pages_df, {"org/": "allow", "biz/": "block"})
    model = train_url_model(labelled_df, order=2, min_count=1, sample_bytes=2_000)
    counts_by_length = Counter()
    for class_model in (model.allowed, model.blocked):
        for ngram, count in zip(
            class_model.grams.tolist(), class_model.counts, strict=True
        ):
            counts_by_length[ngram.bit_length() // 8] += count
    assert (
        1_000
        < counts_by_length[1]
        == counts_by_length[2]
        == counts_by_length[3]
        <= 2_000
    )


def get_byte_contexts(url: str, order: int) -> list[tuple[list[bytes], int]]:
    """Return (contexts, byte) for each URL byte and the end marker, shortest context first."""
    padded = b"\xff" * order + url.encode().lower() + b"\xff"
    positions = range(order, len(padded))
    return [
        ([padded[i - n : i] for n in range(order + 1)], padded[i]) for i in positions
    ]


def build_reference_model(urls: list[str], order: int):
    """Build a Witten-Bell scorer (mean log-probability per byte) from n-grams seen at least twice."""
    observations = [
        observation for url in urls for observation in get_byte_contexts(url, order)
    ]
    counts_by_context = defaultdict(Counter)
    for (context, byte), count in Counter(
        (c, byte) for contexts, byte in observations for c in contexts
    ).items():
        if count >= 2:
            counts_by_context[context][byte] = count

    def compute_log_probability(contexts: list[bytes], byte: int) -> float:
        probability = 1 / 256
        for counts in filter(None, map(counts_by_context.get, contexts)):
            probability = (counts[byte] + len(counts) * probability) / (
                counts.total() + len(counts)
            )
        return log(probability)

    return lambda url: np.mean(
        [
            compute_log_probability(*observation)
            for observation in get_byte_contexts(url, order)
        ]
    )


def test_evidence_calibration_and_verdicts_match_reference_model(spark):
    alphabets = {"org": "abcdeF", "biz": "cdefgé", "net": "abcdefg"}
    rules = {
        f"{tld}/": verdict for tld, verdict in (("org", "allow"), ("biz", "block"))
    }
    urls = [
        f"x://{tld}/{generate_text(n, 3, alphabet)}"
        for n in range(150)
        for tld, alphabet in alphabets.items()
    ]
    pages_df = create_df(spark, PAGES_SCHEMA, enumerate(urls))
    model = train_url_model(apply_rules(pages_df.union(pages_df), rules), order=3)
    classified_df = classify_urls(pages_df, rules, model)

    labelled_urls = [url for url in urls if "net/" not in url]
    held_out_urls = [url for url in labelled_urls if zlib.crc32(url.encode()) % 5 == 0]
    score_allowed, score_blocked = (
        build_reference_model(
            [url for url in labelled_urls if rule in url and url not in held_out_urls],
            order=3,
        )
        for rule in rules
    )
    evidence = {url: score_blocked(url) - score_allowed(url) for url in urls}
    probabilities = {
        url: 1 / (1 + exp(-model.slope * evidence[url] - model.intercept))
        for url in urls
    }
    for url, *actual, verdict in values(
        classified_df, "url", "evidence", "block_probability", "verdict"
    ):
        assert actual == pytest.approx([evidence[url], probabilities[url]])
        assert (verdict == "block") == (
            "biz/" in url if url in labelled_urls else probabilities[url] > 0.5
        )

    # At the Platt scaling optimum, the loss gradient on smoothed targets cancels that of the prior.
    n_blocked = sum("biz/" in url for url in held_out_urls)
    targets = {
        True: (n_blocked + 1) / (n_blocked + 2),
        False: 1 / (len(held_out_urls) - n_blocked + 2),
    }
    residuals = [probabilities[url] - targets["biz/" in url] for url in held_out_urls]
    gradient = np.array(residuals) @ [[evidence[url], 1] for url in held_out_urls]
    assert gradient == pytest.approx(
        [0.01 * (1 - model.slope), -0.01 * model.intercept], abs=0.005
    )


@pytest.mark.parametrize("rules", [RULES, {}])
def test_edge_case_urls_are_allowed_without_blocked_training_examples(spark, rules):
    urls = [None, "", "://", "http://a.org/", "http://é.net/" + "𝄞" * 100_000]
    pages_df = create_df(spark, PAGES_SCHEMA, [*enumerate(urls)] * 2)
    pages_df = pages_df.selectExpr("*", "1 AS rule", "2 AS evidence")
    assert (
        values(classify_urls(pages_df, rules), "verdict", "evidence")
        == [("allow", 0)] * 10
    )
