import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import row_counts, make_documents, evaluate, sample
from tests.support import collect_rows, sample_tables_dir
from tickertone.llm.language import LanguageProfiles, filter_by_language
from tickertone.llm.queries import language_predictions

ENGLISH = (
    "the weather is nice and the children are playing in the garden with their friends"
)
GERMAN = (
    "das wetter ist schön und die kinder spielen mit ihren freunden im großen garten"
)
RUSSIAN = "погода хорошая и дети играют в саду со своими друзьями"
EXAMPLES = [
    (1, ENGLISH, "en"),
    (1, ENGLISH, "en"),
    (None, GERMAN, "de"),
    (3, RUSSIAN, "ru"),
    (4, "zzz zzz", None),
    (5, None, "xx"),
    (6, "123", "yy"),
    (7, "qqq", "und"),
]


@pytest.fixture(scope="module")
def profiles(spark):
    return LanguageProfiles.learn(make_documents(spark, EXAMPLES))


def test_trains_only_on_labelled_texts_with_letters(profiles):
    assert profiles.languages == ("de", "en", "ru")


def test_classifies_unseen_sentences_and_edge_cases(spark, profiles):
    cases = {
        "The friends are in the garden.": "en",
        "DIE KINDER UND IHRE FREUNDE": "de",
        "Дети в саду": "ru",
        "1 2 3 " * 100_000 + GERMAN: "de",
        "": "und",
        None: "und",
        "12 + 3 = 15 🙂": "und",
    }
    predictions = evaluate(spark, list(cases), profiles.identify("text"))
    assert [pred["language"] for pred in predictions] == list(cases.values())
    assert [pred["score"] > 0.3 for pred in predictions[:4]] == [True] * 4
    assert [pred["score"] for pred in predictions[4:]] == [0, 0, 0]


def test_binding_is_order_sensitive_and_text_matches_own_prototype(spark, profiles):
    texts = [RUSSIAN, RUSSIAN[::-1], "x"]
    original_pred, reversed_pred, letter_pred = evaluate(
        spark, texts, profiles.identify("text")
    )
    assert original_pred["score"] == pytest.approx(1)
    assert reversed_pred["score"] < 0.3
    assert letter_pred["language"] in profiles.languages


def plain_profile(text):
    """Compute a reference profile as the L2-normalized, weighted sum of trigram hypervectors.

    Each trigram is bound by multiplying its position-rotated character vectors element-wise.
    """

    def encode_char(char, position):
        hash_bytes = np.frombuffer(
            hashlib.shake_128(b"0:%d" % ord(char)).digest(256), np.uint8
        )
        return np.roll(1.0 - 2 * np.unpackbits(hash_bytes), 8 * position)

    words = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(word[i : i + 3] for word in words for i in range(len(word) - 2))
    total = sum(
        round(4 * n**0.5)
        * np.prod([encode_char(c, pos) for pos, c in enumerate(trigram)], axis=0)
        for trigram, n in counts.items()
    )
    return total / np.linalg.norm(total)


def test_scores_match_reference_cosine_similarity(spark, profiles):
    prototypes = np.array(
        list(map(plain_profile, [GERMAN, f"{ENGLISH} {ENGLISH}", RUSSIAN]))
    )
    rng = random.Random(0)
    texts = [
        "".join(chr(0x4E00 + rng.randrange(3000)) for _ in range(300))
        for _ in range(20)
    ]
    texts += [doc["text"] for doc in sample()[:20]]
    cosines = [prototypes @ plain_profile(text) for text in texts]
    predictions = evaluate(spark, texts, profiles.identify("text"))
    assert [pred["language"] for pred in predictions] == [
        profiles.languages[c.argmax()] for c in cosines
    ]
    assert [pred["score"] for pred in predictions] == pytest.approx(
        [max(*c, 0) for c in cosines], abs=1e-8
    )


def test_bundling_is_exact_across_text_lengths_and_weights(spark, profiles):
    words = [chr(0x4E00 + n) for n in range(1000)]
    texts = [" ".join(words[:n]) for n in [*range(1, 33), 959, 960, 961]]
    texts.append("".join(f"{word} " * n for n, word in enumerate(words[:200])))
    cosines = [profiles.prototypes @ plain_profile(text) for text in texts]
    interleaved_texts = [item for text in texts for item in (text, "42")]
    scores = evaluate(spark, interleaved_texts, profiles.identify("text").score)
    assert scores[::2] == pytest.approx([max(*c, 0) for c in cosines], abs=1e-8)
    assert not any(scores[1::2])


def test_exceeding_max_languages_raises(spark):
    with pytest.raises(ValueError, match="more than 2 languages"):
        LanguageProfiles.learn(make_documents(spark, EXAMPLES), max_languages=2)


def test_held_out_labels_do_not_leak_into_predictions(spark, tmp_path):
    def corrupt_held_out_label(doc):
        return (
            doc | {"lang": "xx"}
            if zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2
            else doc
        )

    docs = pa.Table.from_pylist(
        list(map(corrupt_held_out_label, sample(scale="sf0.001")))
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    baseline_df = language_predictions(spark, sample_tables_dir("sf0.001"))
    assert row_counts(language_predictions(spark, str(tmp_path))) == row_counts(
        baseline_df
    )


def test_language_ties_are_broken_alphabetically(spark):
    tied_profiles = LanguageProfiles.learn(
        make_documents(spark, [(1, "same", "b"), (2, "same", "a")])
    )
    assert evaluate(spark, ["same"], tied_profiles.identify("text").language) == ["a"]


def test_prototypes_are_independent_of_partitioning(spark, profiles):
    retrained = LanguageProfiles.learn(
        make_documents(spark, EXAMPLES[::-1]).coalesce(1)
    )
    assert np.array_equal(retrained.prototypes, profiles.prototypes)


def test_filter_drops_letterless_texts_and_unknown_or_excluded_languages(
    spark, profiles
):
    docs = make_documents(
        spark,
        list(enumerate([ENGLISH, GERMAN, None, "42", "完全に別の言語の文章です"])),
    )
    assert filter_by_language(docs, profiles).columns == docs.columns
    assert sorted(
        row[0] for row in collect_rows(filter_by_language(docs, profiles))
    ) == [0, 1]
    assert [
        row[0]
        for row in collect_rows(filter_by_language(docs, profiles, languages=["de"]))
    ] == [1]


def test_empty_profiles_predict_undetermined_and_keep_texts_with_letters(spark):
    empty_profiles = LanguageProfiles.learn(make_documents(spark, []))
    assert evaluate(spark, [ENGLISH], empty_profiles.identify("text")) == [
        {"language": "und", "score": 0}
    ]
    assert (
        filter_by_language(
            make_documents(spark, [(1, ENGLISH), (2, "42")]), empty_profiles
        ).count()
        == 1
    )


def test_held_out_accuracy(spark):
    labels = {doc["doc_id"]: doc["lang"] for doc in sample()}
    predictions = collect_rows(language_predictions(spark, sample_tables_dir("sf0.01")))
    assert len(predictions) == len(labels) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    correct = [
        labels[doc_id] == language
        for doc_id, held_out, language, _ in predictions
        if held_out
    ]
    assert len(correct) > 200 and np.mean(correct) >= 0.98
