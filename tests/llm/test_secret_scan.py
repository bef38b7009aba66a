"""All credentials in this file are synthetic test data."""

import hashlib
import itertools
import random
import re
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col

from spokecast.llm.queries import secret_spans
from spokecast.llm.randomness import ENCODINGS, normal_tail, add_randomness_scores
from spokecast.llm.secret_scan import SecretScanner, redact
from spokecast.sources.tables import create_small_dataframe
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_key, prose
from tests.support import values

SECRET_ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def brute_force_spans(text):
    text = text or ""
    matches_by_kind = {
        "assign": [
            m
            for m in re.finditer(SECRET_ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 6
        ],
        "access": [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
        "hex": [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24],
    }
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def random_token(rng, encoding, length):
    return "".join(rng.choices("".join(ENCODINGS[encoding]), k=length))


def test_normal_tail(spark):
    scores_df = create_small_dataframe(
        spark, [(z / 2,) for z in range(-10, 11)], "z double"
    )
    for z, tail in values(scores_df.select("z", normal_tail(col("z")))):
        assert tail == pytest.approx(NormalDist().cdf(-z), rel=0.005)


def test_p_values_are_uniform_for_random_tokens_and_low_for_nonrandom_tokens(spark):
    rng = random.Random(0)
    tokens = [
        random_token(rng, encoding, n)
        for encoding in ENCODINGS
        for n in (24, 40, 200) * 100
    ]
    nonrandom_cases = {
        "a1" * 4 + "1a1aa11a" * 4: "p_uniform",
        "QWERTYUIOPlkjhgfdsaz7391": "p_runs",
    }
    nonrandom_cases["0123456789abcdeffedcba9876543210"] = "p_serial"
    tokens_df = create_small_dataframe(
        spark, [(token,) for token in [*tokens, *nonrandom_cases]], "token string"
    )
    scores_pdf = add_randomness_scores(tokens_df).toPandas().set_index("token")
    for alpha in (0.01, 0.2, 0.5):
        assert (scores_pdf.p_value[tokens] < alpha).mean() == pytest.approx(
            alpha, abs=0.01 + alpha / 8
        )
    assert all(
        scores_pdf[p_value_col][token] < 1e-3
        for token, p_value_col in nonrandom_cases.items()
    )


def test_fixed_patterns_match_brute_force(corpus):
    texts = [
        *EDGE_CASE_TEXTS,
        "😀é PassWord : 'hunter22' token=abc secret=token=abcdef API_KEY\"=a/b+c=.d ſecret=abcdef",
        "token=token: abcdefgh AKIA"
        + "X" * 15
        + " AKIAAKIA"
        + "7" * 30
        + " "
        + "f" * 23,
        "apikey=" + "0a" * 12 + "\n" + "0a" * 50_000,
        " é ".join(["passwd=123456"] * 3000),
    ]
    actual = collect_by_key(SecretScanner().scan(corpus(dict(enumerate(texts)))))
    assert set(actual) == set(range(len(texts)))
    for doc_id, text in enumerate(texts):
        assert [
            tuple(span.values()) for span in actual[doc_id]["spans"]
        ] == brute_force_spans(text)


def test_detects_standalone_keys_and_ignores_long_words(corpus):
    rng = random.Random(1)
    keys = [
        random_token(rng, encoding, 40)
        for encoding in ("base62", "base64", "base32", "upper_hex") * 50
    ]
    words = [
        prose(seed, 6).replace(".", "").replace(" ", sep)
        for seed in range(200)
        for sep in ("", "_")
    ]
    words += [
        "AbstractSingletonProxyFactoryBean",
        "/usr/local/share/documents",
        "-" * 40,
        "1" * 22,
    ]
    docs_df = corpus(
        {doc_id: f"né {token} end" for doc_id, token in enumerate(keys + words)},
        untidy=False,
    )
    scanned_df = docs_df.select("doc_id", "text").join(
        SecretScanner().scan(docs_df), "doc_id"
    )
    redacted = dict(
        values(scanned_df.select("doc_id", redact(col("text"), col("spans"))))
    )
    flagged = [redacted[doc_id] == "né [SECRET] end" for doc_id in range(len(redacted))]
    assert (
        sum(flagged[: len(keys)]) >= 0.98 * len(keys) and sum(flagged[len(keys) :]) <= 2
    )


def test_detects_full_span_of_short_and_prefixed_keys(corpus):
    rng = random.Random(2)
    cases = [
        ("https://x.test/my-app/", "base62", 40),
        ("https://x.test/my-app/", "base64url", 40),
        ("my_app-", "base64", 40),
        *(("né ", "base62", length) for length in range(16, 20)),
    ] * 50
    texts = [
        prefix + random_token(rng, encoding, length)
        for prefix, encoding, length in cases
    ]
    actual = collect_by_key(SecretScanner().scan(corpus(dict(enumerate(texts)))))
    hits = dict.fromkeys(cases, 0)
    for doc_id, case in enumerate(cases):
        spans = [(span["start"], span["end"]) for span in actual[doc_id]["spans"]]
        assert all(left[1] <= right[0] for left, right in itertools.pairwise(spans))
        hits[case] += any(
            start <= len(case[0]) and end == len(texts[doc_id]) for start, end in spans
        )
    assert min(hits.values()) >= 48, hits


def test_empty_input_returns_no_rows(corpus):
    assert SecretScanner().scan(corpus({})).count() == 0


def test_report_matches_brute_force(spark, plain):
    actual = collect_by_key(secret_spans(spark, plain.path))
    for doc_id, text in plain["documents"][["doc_id", "text"]].values:
        expected_spans = ",".join(
            ":".join(map(str, span)) for span in brute_force_spans(text)
        )
        assert (
            actual[doc_id]["base_sha256"]
            == hashlib.sha256(expected_spans.encode()).hexdigest()
        )
        assert actual[doc_id]["spans"] == expected_spans and actual[doc_id][
            "n_hex"
        ] == expected_spans.count("hex")
