from collections import Counter

import corpus_pipeline
from tests.llm.support import make_documents, sample
from tests.support import collect_rows, sample_tables_dir
from tickertone.cli import main
from tickertone.llm.queries import JOBS
from tickertone.llm.relational import stored


def test_each_stage_processes_previous_stage_output(spark):
    clean_docs = {
        doc["text"][:60]: doc for doc in sample() if 600 < len(doc["text"]) < 1200
    }
    clean_docs = [
        doc for doc in clean_docs.values() if len(set(doc["text"].split())) > 60
    ][:90]
    rows = [
        (i, doc["text"], doc["lang"], "abc"[i % 3]) for i, doc in enumerate(clean_docs)
    ]
    long_text = " ".join(doc["text"] for doc in sample()[:100] if doc["lang"] == "en")
    rows += [
        (100, None, "en", "a"),
        (101, "", None, None),
        (102, "1234 5678", "en", "a"),
    ]
    rows += [(103, "совсем другой язык и другие буквы", None, "a")]
    rows += [(104, rows[0][1].encode().upper().decode(), None, "a"), rows[1]]
    rows += [(105, long_text, "en", None), (106, f"{long_text} more", "en", "b")]

    docs_df, ids_by_stage = make_documents(spark, rows), []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == make_documents(spark, []).dtypes
        docs_df = stored(stage(spark, docs_df, "unused"), name)
        ids_by_stage.append(
            Counter(row[0] for row in collect_rows(docs_df.select("doc_id")))
        )

    after_language_id, after_exact_dedup, after_near_dedup, after_mixing, _ = (
        ids_by_stage
    )
    assert after_language_id == Counter([*range(90), 1, 104, 105, 106])
    assert after_exact_dedup == Counter([*range(1, 90), 104, 105, 106])
    assert after_near_dedup == Counter([*range(1, 90), 104, 105])
    assert (
        set(after_mixing) <= set(after_near_dedup)
        and 1 < max(after_mixing.values()) <= 3
    )
    assert (
        Counter(row[0] for row in collect_rows(docs_df.filter("piece = 0")))
        == after_mixing
    )


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns


def test_corpus_job_runs_from_cli(spark, tmp_path):
    main(
        [
            "packed_layout",
            sample_tables_dir("sf0.001"),
            "--save",
            str(tmp_path / "out"),
        ],
        spark,
        JOBS,
    )
    assert spark.read.parquet(str(tmp_path / "out")).filter("piece = 0").count() == 200
