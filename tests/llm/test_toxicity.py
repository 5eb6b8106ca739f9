# The insults and their obfuscated variants are synthetic test data.
import random
import re
import zlib
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import row_counts, make_documents, evaluate, sample
from tests.support import collect_rows, sample_tables_dir
from tickertone.llm.queries import toxicity_scores
from tickertone.llm.toxicity import Lexicon, Matcher, TextNormaliser
from tickertone.llm.toxicity_training import learn_lexicon

LEXICON = Lexicon(
    {
        "idiot": 1.0,
        "idiot*": 0.5,
        "loser": 1.0,
        "trash": 0.8,
        "shut up": 0.6,
        "ass": 1.0,
    },
    exceptions=["trash can", "the idiot by"],
)
MATCHER = Matcher(LEXICON.terms, LEXICON.exceptions)


def matched_terms(text):
    return sorted({term for *_, term in MATCHER.hits(MATCHER.fold(text))})


@pytest.mark.parametrize(
    "disguised",
    [
        "IDIOT!!",
        "1d10t",
        "id!ot",
        "іdіоt",
        "ＩＤＩＯＴ",
        "id\u200biot",
        "𝐢𝐝𝐢𝐨𝐭",
        "idiot$$$",
        "(idiot)",
    ],
)
def test_normalises_obfuscated_words(disguised):
    assert TextNormaliser()(disguised) == " idiot "


def test_normalisation_is_case_insensitive_for_non_latin_scripts():
    normalise = TextNormaliser()
    assert normalise("ВРАГ НАРОДА ΗΛΙΘΙΟΣ") == normalise("враг народа ηλιθιος")


@pytest.mark.parametrize(
    "text, terms",
    [
        ("what a 1os3r", ["loser"]),
        ("tr@$h, SHUT\n  up, a$$", ["ass", "shut up", "trash"]),
        ("idiotic", ["idiot*"]),
        ("@loser trash1 @1oser99", ["loser", "trash"]),
        ("ídiot", ["idiot", "idiot*"]),
        ("ioser c1oser", []),
        ("a classic assessment of room 455, closer", []),
        ("put it in the TRASH can", []),
        ("trash in a trash can", ["trash"]),
        ("trash cannot", ["trash"]),
        ("The Idiot, by a novelist", []),
    ],
)
def test_matcher_handles_whole_words_stems_phrases_and_exceptions(text, terms):
    assert matched_terms(text) == terms


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(["trash", "can", "shut", "up", "loser", "closer", "x"]))
)
def test_automaton_matches_regex_reference(words):
    text = f" {' '.join(words)} "
    regex_matches = re.finditer("(?= (?:trash(?! can )|shut up|loser) )", text)
    assert sorted(start for start, *_ in MATCHER.hits(text)) == [
        match.start() for match in regex_matches
    ]


def test_scores_match_brute_force_over_word_variants(spark):
    substitutions = {"1": "il", "@": "a", "0": "o", "í": "i", "к": "k"}

    def generate_variants(word):
        letter_indices = [i for i, char in enumerate(word) if char.isalpha()]
        for start, end in product(
            range(letter_indices[0] + 1), range(letter_indices[-1], len(word))
        ):
            chars = word[start : end + 1]
            yield from map(
                "".join, product(*(substitutions.get(char, char) for char in chars))
            )

    def reference_score(text):
        words = text.split()
        total = sum(
            max(terms.get(variant, 0) for variant in generate_variants(word))
            for word in words
        )
        odds = (total / (len(words) + 50) / 0.02) ** 3
        return odds / (1 + odds)

    terms = {"kill": 1.0, "ill": 0.3, "akil": 0.5, "kilo": 0.7}
    rng = random.Random(0)
    char_choices = [
        ["", "@", "1"],
        ["k", "к"],
        [*"i1íl"],
        [*"l1i"],
        ["", *"l10"],
        ["", "", "1", "s"],
    ]
    texts = [
        " ".join("".join(map(rng.choice, char_choices)) for _ in range(6))
        for _ in range(200)
    ]
    actual = evaluate(spark, texts, Lexicon(terms, midpoint=0.02).score("text").score)
    assert (
        actual == pytest.approx(list(map(reference_score, texts)))
        and len(set(actual)) > 10
    )


def test_lexicon_is_not_truncated_by_term_count_or_length(spark):
    insults = [
        "q" * 90 + "".join(letters) for letters in product("abcdefghjk", repeat=2)
    ]
    neutral_words = ["".join(letters) for letters in product("mnprstuvwx", repeat=2)]
    toxic_texts = [
        f"{word} {insult}" for word in neutral_words[:12] for insult in insults
    ]
    texts = toxic_texts + [" ".join(neutral_words)] * 900
    label_rows = [(i, int(i < len(toxic_texts))) for i in range(len(texts))]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    lexicon = learn_lexicon(make_documents(spark, list(enumerate(texts))), labels_df)
    assert set(lexicon.terms) == set(insults)


def test_scores_decrease_with_length_and_are_zero_for_clean_empty_or_null_text(spark):
    texts = ["you idiot", "you idiot " + "fine " * 100, "fine " * 200_000 + "idiot"]
    results = evaluate(spark, [*texts, "fine", "", None], LEXICON.score("text"))
    scores = [result["score"] for result in results]
    assert results[0]["density"] == pytest.approx(1 / 52)
    assert 1 > scores[0] > scores[1] > 0.3 > scores[2] >= 0 and scores[3:] == [0, 0, 0]
    assert results[2]["terms"] == ["idiot"]


def test_learns_terms_and_exceptions_ignoring_duplicate_documents(spark):
    rng = random.Random(0)
    neutral_words = [a + b for a in "bcdfg" for b in "aeiou"]

    def make_text(*extra_words):
        words = rng.choices(neutral_words, k=40)
        for word in extra_words:
            words.insert(rng.randrange(40), word)
        return " ".join(words)

    toxic_texts = [make_text("grob", "grob", "zank") for _ in range(30)] + [
        make_text("grob", "bystander")
    ] * 20
    clean_texts = (
        [make_text("grob stone") for _ in range(8)]
        + [make_text() for _ in range(300)]
        + [None, ""]
    )
    docs_df = make_documents(
        spark, [*enumerate(toxic_texts + clean_texts), (None, "zank")]
    )
    label_rows = [
        (i, int(i < len(toxic_texts))) for i in range(len(toxic_texts + clean_texts))
    ]
    label_rows += [(0, 0), (60, None), (None, 1)]
    labels_df = spark.createDataFrame(label_rows, "doc_id long, toxic int")
    lexicon = learn_lexicon(docs_df, labels_df)
    assert {term.rstrip("*") for term in lexicon.terms} == {"grob", "zank"}
    assert lexicon.exceptions == ("grob stone",)
    eval_texts = [
        make_text("gr0b", "ZANK"),
        make_text("grob stone"),
        make_text("bystander"),
    ]
    assert [
        s > 0.3 for s in evaluate(spark, eval_texts, lexicon.score("text").score)
    ] == [1, 0, 0]


@pytest.mark.parametrize("marks", [[], [(1, 0)], [(1, 1)]])
def test_empty_or_single_class_labels_yield_zero_score(spark, marks):
    labels_df = spark.createDataFrame(marks, "doc_id long, toxic int")
    lexicon = learn_lexicon(
        make_documents(spark, [(1, "some words")] * len(marks)), labels_df
    )
    assert evaluate(spark, ["some words"], lexicon.score("text").score) == [0]


def test_insufficient_training_data_yields_no_terms(spark):
    labels_df = spark.createDataFrame([(1, 1), (2, 0)], "doc_id long, toxic int")
    assert not learn_lexicon(
        make_documents(spark, [(1, "bad"), (2, "good")]), labels_df
    ).terms


def test_held_out_precision_and_recall_meet_threshold(spark):
    true_labels = {row["doc_id"]: row["toxic"] for row in sample("labels", "sf0.1")}
    rows = collect_rows(toxicity_scores(spark, sample_tables_dir("sf0.1")))
    assert all(
        0 <= score <= 1 and label == (score >= 0.3) for _, _, score, label, _ in rows
    )
    confusion_matrix = row_counts(
        [
            (true_labels[row[0]], row[3])
            for row in rows
            if row[1] and row[0] in true_labels
        ]
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.9
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[0, 1])
        >= 0.9
    )


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    def flip_if_held_out(label):
        is_held_out = zlib.crc32(str(label["doc_id"]).encode()) % 4 == 2
        return label | {"toxic": label["toxic"] ^ is_held_out}

    labels = list(map(flip_if_held_out, sample("labels", "sf0.001")))
    for name, rows in ("documents", sample(scale="sf0.001")), ("labels", labels):
        pq.write_table(pa.Table.from_pylist(rows), tmp_path / f"{name}.parquet")
    original_df = toxicity_scores(spark, sample_tables_dir("sf0.001"))
    assert row_counts(toxicity_scores(spark, str(tmp_path))) == row_counts(original_df)
