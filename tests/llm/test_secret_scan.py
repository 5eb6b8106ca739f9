# All keys, passwords and tokens in this file are fake test data.
import hashlib
import math
import random
import re
from collections import Counter

import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tests.llm.support import make_documents, evaluate, is_native_plan, sample
from tests.support import collect_rows, sample_tables_dir
from tickertone.llm.queries import secret_findings
from tickertone.llm.secret_scan import (
    ALLOW_LIST,
    CHARACTER_CLASSES,
    peak_entropy,
    secret_spans,
)

RANDOM_SECRET = "q7Zx2LmP9vKd4RtY8bNc3WsH6gJf"
HEX_SECRET = "9f2c4e7a1b8d3056fe4a7c21d9b0"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def plain_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def reference_peak_entropy(text, size):
    window_counts = (
        Counter(text[i : i + size]).values() for i in range(len(text) - size + 1)
    )
    return max(
        (
            -sum(n / size * math.log2(n / size) for n in counts)
            for counts in window_counts
        ),
        default=None,
    )


def plain_scan(text):
    """Return rule-based spans plus high-entropy spans not contained in another span."""
    spans = plain_spans(text)
    allow_pattern = "|".join(ALLOW_LIST)
    runs = [
        (kind, *run.span())
        for kind, alphabet, window_size, min_entropy in CHARACTER_CLASSES
        for run in re.finditer(f"[{re.escape(alphabet)}]{{{window_size},}}", text or "")
        for parts in [regex.sub(allow_pattern, " ", run[0]).split()]
        if any(
            (reference_peak_entropy(part, window_size) or 0) >= min_entropy
            for part in parts
        )
    ]
    for run in sorted(runs, key=lambda run: run[1] - run[2]):
        if not any(start <= run[1] and run[2] <= end for _, start, end in spans):
            spans.append(run)
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts, **options):
    results = evaluate(spark, texts, secret_spans("text", **options))
    return [[tuple(span.values()) for span in spans] for spans in results]


def test_rules_match_reference_on_edge_cases(spark):
    parts = [
        "token",
        "API_key",
        "paſſword",
        "toKen",
        "=",
        ":",
        " ",
        '"',
        "🙂",
        "\n",
        "abc",
        "AKIA",
    ]
    parts += [
        "ABCDEFGH",
        "12345678",
        HEX_SECRET[:12],
        "secret=",
        "token=token = abcdefgh",
    ]
    rng = random.Random(0)
    texts = [None, "", *("".join(rng.choices(parts, k=40)) for _ in range(400))]
    expected = list(map(plain_spans, texts))
    assert {span[0] for spans in expected for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert scan(spark, texts, classes=()) == expected
    with_entropy = scan(spark, texts)
    assert [
        [s for s in spans if "entropy" not in s[0]] for spans in with_entropy
    ] == expected


@pytest.mark.parametrize("characters", CHARACTER_CLASSES)
def test_incremental_entropy_matches_brute_force(spark, characters):
    window_size = characters.window
    rng = random.Random(1)
    alphabets = [characters.alphabet[-n:] for n in (1, 2, 5, 16, 64)]
    texts = [
        "".join(rng.choices(alphabet, k=window_size + n))
        for alphabet in alphabets
        for n in (-1, 0, 1, 90)
    ]
    expected = [reference_peak_entropy(text, window_size) for text in texts]
    actual = evaluate(spark, texts, peak_entropy(col("text"), characters))
    assert actual == pytest.approx(expected, abs=1e-7)


def test_entropy_adds_spans_and_allow_list_suppresses_only_entropy_spans(spark):
    cases = {
        f"é🙂 {RANDOM_SECRET}.": [("entropy_base64", 3, 31)],
        "z" * 200 + RANDOM_SECRET: [("entropy_base64", 0, 228)],
        HEX_SECRET.upper(): [("entropy_hex", 0, 28)],
        f"token = {RANDOM_SECRET}": [("assign", 0, 36)],
        "password: example123": [("assign", 0, 20)],
        f"sha256-{RANDOM_SECRET} {RANDOM_SECRET}EXAMPLE 3f2b8c1d-9e4a-4b7c-8d6f-1a2b3c4d5e6f": [],
        "Donaudampfschifffahrtsgesellschaft x1x1x1x1x1x1x1x1x1x1x1x1x1x1": [],
    }
    assert scan(spark, list(cases)) == list(cases.values())
    assert scan(spark, [f"{RANDOM_SECRET}EXAMPLE"], allow_list=()) == [
        [("entropy_base64", 0, 35)]
    ]


def test_allow_list_ignores_benign_paths_without_hiding_adjacent_secrets(spark):
    keys = [RANDOM_SECRET, "qKZxwLmPbvFdsRtYhjNcGWuHe"]
    secrets = [
        prefix + key
        for key in keys
        for prefix in ("", "GET /v1/example/keys/", "dummy_")
    ]
    benign = [
        "https://a.example.org/wiki/List_of_Formula_1_World_Champions",
        "src/main/java/org/project/v2/AbstractSingletonProxyFactoryBean",
        "/news/2024/03/15/markets-rally-as-q4-earnings-beat-forecasts",
        "MAX_RETRIES_PER_JOB_BEFORE_GIVING_UP_V2",
    ]
    actual = scan(spark, secrets + benign)
    assert [len(spans) for spans in actual] == [1] * len(secrets) + [0] * len(benign)

    parts = [
        *keys,
        HEX_SECRET,
        HEX_SECRET.upper(),
        RANDOM_SECRET.upper(),
        *"/_- ",
        "Example",
        "word",
        "token=",
        "42",
    ]
    texts = ["".join(random.Random(seed).choices(parts, k=12)) for seed in range(300)]
    assert scan(spark, texts) == list(map(plain_scan, texts))


def test_detects_high_entropy_window_at_any_offset_in_long_run(spark):
    texts = [
        "_" * n + RANDOM_SECRET[:20] + "_" * (9000 - n)
        for n in (0, 4080, 4086, 4092, 8185, 9000)
    ]
    assert scan(spark, [*texts, "x1" * 5000]) == [
        *[[("entropy_base64", 0, 9020)]] * 6,
        [],
    ]


def test_detects_all_secrets_in_long_text(spark):
    text = f"ü {HEX_SECRET} and {RANDOM_SECRET}\n" * 3000
    (spans,) = scan(spark, [text])
    assert spans[::2] == plain_spans(text)
    assert {text[start:end] for _, start, end in spans[1::2]} == {
        RANDOM_SECRET
    } and len(spans) == 6000


def test_handles_empty_input_null_ids_and_duplicate_rows(spark):
    assert make_documents(spark, []).select(secret_spans("text")).isEmpty()
    result_df = make_documents(spark, [(None, HEX_SECRET)] * 2).select(
        "doc_id", F.size(secret_spans("text"))
    )
    assert collect_rows(result_df) == [(None, 1)] * 2


def test_secret_findings_matches_reference_without_python_udfs(spark):
    def format_spans(spans):
        return ",".join(":".join(map(str, span)) for span in spans)

    def build_expected_row(doc):
        spans = plain_spans(doc["text"])
        counts = [
            sum(span[0] == kind for span in spans) for kind, *_ in REFERENCE_RULES
        ]
        digest = hashlib.sha256(format_spans(spans).encode()).hexdigest()
        return doc["doc_id"], *counts, digest, format_spans(plain_scan(doc["text"]))

    result_df = secret_findings(spark, sample_tables_dir("sf0.01"))
    assert is_native_plan(result_df)
    assert Counter(collect_rows(result_df)) == Counter(
        map(build_expected_row, sample())
    )
